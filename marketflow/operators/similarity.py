"""Tickers whose daily gains move alike, from the correlation of every pair.

Every ticker is compared with every other.  Their series are dealt into blocks of tickers,
and each pair of blocks is one group of bounded size, in which matrix products give the
sums behind all correlations at once.  A group passes on only the best peers of each
ticker, so no table of all pairs is ever made.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tickers in a block.
BLOCK_TICKERS = 1_000
# Gains no further apart than this are equal, and a series of equal gains correlates with none.
FLAT = 1e-9


def correlations(x: np.ndarray, y: np.ndarray, min_dates: int) -> tuple[np.ndarray, np.ndarray]:
    """The correlation of every row of ``x`` with every row of ``y``, and the dates both have.

    NaN marks a missing gain.  Only dates that both rows have count; the correlation is NaN
    where these are fewer than ``min_dates`` or either row is flat on them.
    """
    has_x, has_y = ~np.isnan(x), ~np.isnan(y)
    # Around its median a series is small, so that sums of squares keep their digits.
    x, y = (np.where(has, rows - np.nanmedian(rows, axis=1, keepdims=True), 0)
            for has, rows in ((has_x, x), (has_y, y)))
    on_x, on_y = has_x.astype(float), has_y.astype(float)
    dates = on_x @ on_y.T
    n = np.maximum(dates, 1)
    sum_x, sum_y = x @ on_y.T, on_x @ y.T
    squares_x, squares_y = (x * x) @ on_y.T, on_x @ (y * y).T
    var_x, var_y = squares_x - sum_x * sum_x / n, squares_y - sum_y * sum_y / n
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (x @ y.T - sum_x * sum_y / n) / np.sqrt(var_x) / np.sqrt(var_y)
    # A series that isn't flat has a gain over half of FLAT away from its median.
    found[(dates < min_dates) | (np.minimum(squares_x, squares_y) < FLAT * FLAT / 4)] = np.nan
    # Where a difference of sums lost most digits, or may be flat, take the pair by itself.
    unsure = ((var_x < 1e-5 * squares_x) | (var_y < 1e-5 * squares_y)
              | (np.minimum(var_x, var_y) < dates * FLAT * FLAT))
    unsure &= (dates >= min_dates) & (np.minimum(squares_x, squares_y) >= FLAT * FLAT / 4)
    for i, j in zip(*np.nonzero(unsure)):
        both = has_x[i] & has_y[j]
        a, b = x[i, both], y[j, both]
        flat = min(np.ptp(a), np.ptp(b)) <= FLAT
        found[i, j] = np.nan if flat else np.corrcoef(a, b)[0, 1]
    return found, dates.astype(np.int64)


def similar_movers(gains: DataFrame, k: int = 5, min_dates: int = 60,
                   block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """``ticker, peer, correlation, dates, rank``: the ``k`` tickers that moved most like each one.

    ``gains`` has one ``gain`` for a ``ticker`` and ``date``.  Two tickers are compared on the
    dates that both have, at least ``min_dates``.  Ranks go by the correlation rounded to
    six decimals; equal ones share a rank and all stay, so there can be more than ``k``.
    """
    tickers = gains.select("ticker").distinct().count()
    blocks = tickers // block_tickers + 1
    own, other = F.col("block"), F.col("other")
    series = (gains.groupBy("ticker")
              .agg(F.collect_list(F.struct(F.unix_date("date").alias("day"), "gain")).alias("series"))
              .withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks)))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
              .select("ticker", "series", "block", F.least(own, other).alias("low"),
                      F.greatest(own, other).alias("high")))

    def best(found: np.ndarray, dates: np.ndarray, names: np.ndarray, peers: np.ndarray) -> pa.Table:
        ranked = -np.sort(-np.where(np.isnan(found), -np.inf, found), axis=1)
        least = ranked[:, min(k, len(peers)) - 1]
        i, j = np.nonzero(found >= least[:, None] - 1e-6)
        return pa.table({"ticker": pa.array(names[i], pa.string()),
                         "peer": pa.array(peers[j], pa.string()),
                         "correlation": found[i, j], "dates": dates[i, j]})

    def compared(group: pa.Table) -> pa.Table:
        lists = group["series"].combine_chunks()
        cells = lists.flatten()
        days, column = np.unique(cells.field("day").to_numpy(), return_inverse=True)
        table = np.full((len(lists), len(days)), np.nan)
        table[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), column] = (
            cells.field("gain").to_numpy())
        names = group["ticker"].to_numpy()
        first = group["block"].to_numpy() == group["low"][0].as_py()
        if group["low"][0] == group["high"][0]:
            found, dates = correlations(table, table, min_dates)
            found = (found + found.T) / 2
            np.fill_diagonal(found, np.nan)
            return best(found, dates, names, names)
        if first.all() or not first.any():
            return best(np.zeros((0, 1)), np.zeros((0, 1), np.int64), names[:0], names[:1])
        found, dates = correlations(table[first], table[~first], min_dates)
        return pa.concat_tables([best(found, dates, names[first], names[~first]),
                                 best(found.T, dates.T, names[~first], names[first])])

    rank = F.rank().over(Window.partitionBy("ticker").orderBy(F.round("correlation", 6).desc()))
    return (series.groupBy("low", "high")
            .applyInArrow(compared, "ticker string, peer string, correlation double, dates long")
            .withColumn("rank", rank.cast("long")).where(F.col("rank") <= k))
