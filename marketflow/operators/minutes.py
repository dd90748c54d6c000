"""Minute closes of the watched symbols: unpivoting and replay as ticks.

The minute table is wide: a ``ts`` column and one price column per watched
symbol, named by the symbol with '.' written as '_'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.bars import safe_ratio
from marketflow.functions.forecast import next_price_from_lags
from marketflow.functions.ticks import is_finite_number
from marketflow.operators.points import PREDICTION, PRICE
from marketflow.operators.sequences import (DEFAULT_ROWS_PER_BLOCK, lag_name, offset_blocks,
                                            with_neighbors, with_position)


def symbol_of_column(name: str) -> str:
    """The symbol a price column stands for: each '_' read back as '.'."""
    return name.replace("_", ".")


def unpivot_minutes(wide: DataFrame, time_col: str = "ts") -> DataFrame:
    """``ts, ticker, price, column_pos``: one row per minute and price column.

    NULL and NaN cells are kept; ``column_pos`` is the column's 1-based place
    among the price columns.
    """
    names = [c for c in wide.columns if c != time_col]
    cells = F.explode(F.array(*[
        F.struct(F.lit(symbol_of_column(c)).alias("ticker"),
                 F.col(f"`{c}`").cast("double").alias("price"),
                 F.lit(i + 1).alias("column_pos"))
        for i, c in enumerate(names)]))
    return (wide.select(F.col(time_col).alias("ts"), cells.alias("cell"))
            .select("ts", "cell.ticker", "cell.price", "cell.column_pos"))


def intraday_growth(wide: DataFrame, start: str, end: str, time_col: str = "ts") -> DataFrame:
    """``ts, ticker, price, growth`` for minutes from ``start`` up to, not including, ``end``.

    ``growth`` is the price over its ticker's first price in the range, null
    where that is 0.  Cells that are NULL, NaN or infinite give no row.
    """
    in_range = wide.where((F.col(time_col) >= F.lit(start).cast("timestamp"))
                          & (F.col(time_col) < F.lit(end).cast("timestamp")))
    cells = unpivot_minutes(in_range, time_col).where(is_finite_number("price"))
    # One row per price column of the table, so it can be sent to every task.
    first = F.broadcast(cells.groupBy("ticker").agg(F.min_by("price", "ts").alias("_first")))
    return cells.join(first, "ticker").select("ts", "ticker", "price",
                                              safe_ratio("price", "_first").alias("growth"))


def replay_ticks(wide: DataFrame, time_col: str = "ts",
                 rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``seq, ts, ticker, price``: the cells that hold a price, as a tick sequence.

    NULL and NaN cells are skipped, with no forward fill.  Ticks are ordered
    by minute and then by column; ``seq`` is the 1-based place in that order.
    """
    cells = unpivot_minutes(wide, time_col)
    priced = cells.filter(F.col("price").isNotNull() & ~F.isnan("price"))
    minute = priced.withColumn("_minute", F.unix_micros("ts"))
    block = offset_blocks(minute, "_minute", rows_per_block)
    numbered = with_position(minute, ["_minute", "column_pos"], "seq", block=block)
    return numbered.select("seq", "ts", "ticker", "price")


def replay_forecast_points(ticks: DataFrame, n: int = 3,
                           rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``type, ticker, ts, price``: a price row per tick plus a forecast per full window."""
    lagged = with_neighbors(ticks, ["ticker"], ["seq"], ["price"], lags=n - 1,
                            rows_per_block=rows_per_block)
    newest_first = [F.col("price")] + [F.col(lag_name("price", j)) for j in range(1, n)]
    forecasts = (lagged.filter(F.col(lag_name("price", n - 1)).isNotNull())
                 .select(F.lit(PREDICTION).alias("type"), "ticker", "ts",
                         next_price_from_lags(newest_first).alias("price")))
    prices = ticks.select(F.lit(PRICE).alias("type"), "ticker", "ts", "price")
    return prices.unionByName(forecasts)
