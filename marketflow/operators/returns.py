"""Daily gains, cumulative total returns and the date-by-ticker return matrix.

Gains and returns are computed per ticker in date order after keeping one
line per (ticker, date).  That leaves at most one row per calendar day per
ticker, so a ticker's window partition is bounded by the length of its
history (about 260 rows a year) however large the table grows: more data
means more tickers, which hash-partition evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.bars import safe_ratio


def latest_line_per_day(prices: DataFrame, price_col: str = "close") -> DataFrame:
    """One row per (ticker, date): the price of the line with the highest ``line_no``.

    The lines are shuffled once, by ticker: the aggregate runs on that
    partitioning, and so do the per-ticker windows that follow it, which
    then need no second shuffle.  A ticker's daily lines are bounded by its
    trading days, so no ticker makes a hot partition.
    """
    return (prices.repartition("ticker").groupBy("ticker", "date")
            .agg(F.max_by(price_col, "line_no").alias(price_col)))


def _by_ticker() -> Window:
    return Window.partitionBy("ticker").orderBy("date")


def daily_gains(daily: DataFrame, price_col: str = "close") -> DataFrame:
    """Add ``prev_close`` (the previous trading row's price, however long the gap)
    and ``gain``: 1.0 on a ticker's first row, else price / previous price,
    NULL when the previous price is 0."""
    w = _by_ticker()
    prev = F.lag(price_col, 1).over(w)
    return daily.select("*", prev.alias("prev_close")).withColumn(
        "gain", F.when(F.col("prev_close").isNull(), F.lit(1.0))
        .otherwise(safe_ratio(price_col, "prev_close")))


def cumulative_return(gains: DataFrame) -> DataFrame:
    """Add ``ctsr``: the running product of the non-NULL gains in date order.

    A zero gain makes every later value 0; a NULL gain (after a zero price) is
    skipped.  Closes 10, 0, 5, 10 give 1, 0, 0, 0 and closes 0, 5, 10 give 1, 1, 2.
    The gains of a ticker share one sort with the gains themselves.
    """
    frame = _by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return gains.withColumn("ctsr", F.product("gain").over(frame))


def returns_table(daily: DataFrame, price_col: str = "close") -> DataFrame:
    """``ticker, date, ctsr`` from one price per (ticker, date)."""
    w = _by_ticker()
    gain = F.when(F.lag(price_col, 1).over(w).isNull(), F.lit(1.0)) \
        .otherwise(safe_ratio(F.col(price_col), F.lag(price_col, 1).over(w)))
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_gain = daily.select("ticker", "date", gain.alias("gain"))
    return with_gain.select("ticker", "date", F.product("gain").over(frame).alias("ctsr"))


def pivot_returns(returns: DataFrame, tickers: Sequence[str] | None = None) -> DataFrame:
    """One row per date and one column per ticker, NULL where a ticker has no bar.

    Passing ``tickers`` fixes the columns and skips the job that lists them.
    Columns are named exactly as the tickers, which may differ in case alone.
    """
    if tickers is None:
        tickers = [r[0] for r in returns.select("ticker").where("ticker is not null")
                   .distinct().orderBy("ticker").toLocalIterator()]
    # Tickers stand in the plan by number, so that none clashes with another or with the date.
    # The numbers are a small table, one row for each column.
    numbers = returns.sparkSession.createDataFrame(
        [(t, i) for i, t in enumerate(tickers)], "ticker string, _ticker int")
    return (returns.join(F.broadcast(numbers), "ticker")
            .select(F.col("date").alias("_date"), "_ticker", "ctsr")
            .groupBy("_date").pivot("_ticker", list(range(len(tickers))))
            .agg(F.first("ctsr")).orderBy("_date").toDF("date", *tickers))


def unpivot_returns(matrix: DataFrame, tickers: Sequence[str] | None = None) -> DataFrame:
    """Turn a return matrix back into ``ticker, date, ctsr`` rows, skipping empty cells."""
    names = list(tickers) if tickers is not None else [c for c in matrix.columns if c != "date"]
    cells = F.explode(F.array(*[
        F.struct(F.lit(n).alias("ticker"), F.col(f"`{n}`").cast("double").alias("ctsr"))
        for n in names]))
    long = matrix.select("date", cells.alias("cell")).select("cell.ticker", "date", "cell.ctsr")
    return long.filter(F.col("ctsr").isNotNull())


def period_growth(daily: DataFrame, period_names: Sequence[str], as_of,
                  price_col: str = "close") -> DataFrame:
    """``ticker, period, first_date, last_date, dates, growth`` per ticker and history period.

    ``growth`` is the cumulative return at the period's last date computed
    on the period's prices alone: 1.0 at its first date times every later
    non-NULL gain.  Periods are intervals ending at ``as_of``, so a row is the
    first of its period exactly when its previous trading date falls outside
    the period.  Gains are therefore computed once per ticker, each row is
    copied into the periods that hold it, and one aggregate (partial on each
    executor) finishes every period; no window runs per period.
    """
    from marketflow.operators.periods import period_condition, tag_periods

    w = _by_ticker()
    prev_date = F.lag("date", 1).over(w)
    gained = daily.select("ticker", "date", prev_date.alias("_prev_date"),
                          safe_ratio(F.col(price_col), F.lag(price_col, 1).over(w)).alias("gain"))
    tagged = tag_periods(gained, list(period_names), as_of)
    # The same condition, tested on the previous date, tells whether this row
    # continues the period or opens it.
    continues = F.coalesce(*[F.when(F.col("period") == p, period_condition(p, as_of, "_prev_date"))
                             for p in period_names])
    factor = F.when(continues, F.col("gain"))
    return (tagged.groupBy("ticker", "period")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("dates"),
                 F.coalesce(F.product(factor), F.lit(1.0)).alias("growth")))
