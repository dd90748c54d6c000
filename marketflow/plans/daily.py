"""Batch jobs over daily bars: cleansing, gains, cumulative returns and the return matrix.

The stages follow the deployed batch pipeline: raw bar lines are cleansed
into a long closes table, the closes of the five-year lookback become a
long cumulative-returns table, and the returns are pivoted last into the
date-by-ticker matrix.  Stages are written as Parquet below the shared
work folder and read back, which both hands them to later jobs and cuts
the lineage of long plans.

Each SQL constant here states, for DuckDB over the input tables, what the
job beside it returns with its default parameters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow import schemas
from marketflow.operators import cleanse, periods, returns
from marketflow.session import new_work_dir
from marketflow.sources import ledger
from marketflow.sources import return_matrix as return_matrix_file
from marketflow.sources.bar_files import (read_bars_by_ticker, scan_bar_files,
                                         write_bar_files, write_bars_by_ticker)
from marketflow.sources.stages import read_stage, write_quarantine, write_stage
from marketflow.sources.tables import read_table

AS_OF = "2026-12-31"
# The curated tables, by their names in the ledger.
RETURNS, MATRIX = "returns", "matrix"
LOOKBACK_DAYS = periods.DEFAULT_LOOKBACK_DAYS
# Periods of the period report: the download's choices longer than a week.
REPORT_PERIODS = ["1mo", "3mo", "6mo", "1y", "2y", "5y", "10y", "ytd", "max"]


def bar_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily bar lines, read with their fixed text schema."""
    return read_table(spark, tables_dir, "daily_bars")


def _closes_stage(spark: SparkSession, tables_dir: str, price_col: str = "close") -> DataFrame:
    """Write the clean prices stage and read it back (``ticker, date, <price>, line_no``).

    Rows are sorted by ticker and date within each file, so later range
    filters on date and per-ticker windows read tight row groups.
    """
    clean = cleanse.clean_prices(bar_lines(spark, tables_dir), price_col)
    path = new_work_dir(spark, f"clean_{price_col}")
    write_stage(clean, path, sort_within=["ticker", "date"])
    schema = schemas.CLOSES if price_col == "close" else None
    return read_stage(spark, path, schema)


def cleanse_bar_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw bar lines as one long table of ``ticker, date, close``.

    A line is clean when its date starts with a real calendar date and its
    close is a finite number; zero closes and repeated lines stay.  The
    closes table is written as a stage and returned as read back.
    """
    return _closes_stage(spark, tables_dir).select("ticker", "date", "close")


CLEAN_CLOSES_SQL = """
SELECT ticker, date, close FROM clean_closes
"""

# Clean lines of daily_bars in DuckDB: ticker from the file name, the date
# the text starts with and a finite numeric close.  Shared by the SQL below.
CLEAN_LINES_CTE = r"""
clean_lines AS (
  SELECT regexp_replace(file_name, '\.csv$', '') AS ticker, line_no,
         try_cast(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})( .*)?$', 1) AS DATE) AS date,
         CASE WHEN regexp_matches(close, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
              AND isfinite(try_cast(close AS DOUBLE)) THEN try_cast(close AS DOUBLE) END AS close,
         CASE WHEN regexp_matches(adj_close, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
              AND isfinite(try_cast(adj_close AS DOUBLE)) THEN try_cast(adj_close AS DOUBLE) END
           AS adj_close,
         file_name
  FROM daily_bars
),
clean_closes AS (
  SELECT ticker, date, close, line_no FROM clean_lines
  WHERE date IS NOT NULL AND close IS NOT NULL
)"""

CLEANSE_BAR_FILES_SQL = f"WITH {CLEAN_LINES_CTE}\nSELECT ticker, date, close FROM clean_closes"


def bar_lines_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar line with typed values and the ticker from its file name; nothing dropped."""
    return cleanse.typed_bar_lines(bar_lines(spark, tables_dir))


_DECIMAL = r"'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def _duck_decimal(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, {_DECIMAL}) AND isfinite(try_cast({c} AS DOUBLE)) "
            f"THEN try_cast({c} AS DOUBLE) END AS {c}")


BAR_LINES_TYPED_SQL = (
    r"SELECT regexp_replace(file_name, '\.csv$', '') AS ticker, line_no, "
    r"try_cast(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})( .*)?$', 1) AS DATE) AS date, "
    + ", ".join(_duck_decimal(c) for c in ["open", "high", "low", "close", "adj_close"])
    + r", CASE WHEN regexp_matches(volume, '^[+-]?[0-9]+$') THEN try_cast(volume AS BIGINT) END"
      " AS volume FROM daily_bars")


def cleanse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar lines cleansing drops, ``file_name, line_no, reason``, from the quarantine table.

    ``reason`` is 'bad_date' when the line has no valid date, else 'bad_close'.
    """
    rejects = cleanse.cleanse_rejects(bar_lines(spark, tables_dir))
    path = new_work_dir(spark, "bar_rejects")
    write_quarantine(rejects, path)
    return read_stage(spark, path)


CLEANSE_REJECTS_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT file_name, line_no, CASE WHEN date IS NULL THEN 'bad_date' ELSE 'bad_close' END AS reason
FROM clean_lines WHERE date IS NULL OR close IS NULL
"""


def duplicate_bar_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ticker, date) pairs with two or more clean lines, with their number of distinct closes."""
    clean = cleanse.clean_closes(bar_lines(spark, tables_dir))
    return cleanse.duplicate_bar_keys(clean)


DUPLICATE_BAR_KEYS_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT ticker, date, count(*) AS lines, count(DISTINCT close) AS distinct_closes
FROM clean_closes GROUP BY ticker, date HAVING count(*) >= 2
"""


def land_bars_by_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the bar history as one folder per ticker and read it back with the ticker restored."""
    path = new_work_dir(spark, "bars_by_ticker")
    write_bars_by_ticker(bar_lines(spark, tables_dir), path)
    return read_bars_by_ticker(spark, path)


LAND_BARS_BY_TICKER_SQL = r"""
SELECT regexp_replace(file_name, '\.csv$', '') AS ticker, line_no, date, open, high, low, close,
       adj_close, volume
FROM daily_bars
"""


def landed_bar_files(spark: SparkSession, tables_dir: str, as_of: str | dt.date = AS_OF,
                     days: int = LOOKBACK_DAYS) -> DataFrame:
    """Cumulative returns from CSV files: land one file per ticker, then read only those."""
    path = new_work_dir(spark, "bar_files")
    write_bar_files(bar_lines(spark, tables_dir), path)
    recent = periods.lookback(cleanse.clean_closes(scan_bar_files(spark, path)), as_of, days)
    return (returns.cumulative_return(returns.daily_gains(returns.latest_line_per_day(recent)))
            .select("ticker", "date", "close", "ctsr"))


LANDED_BAR_FILES_SQL = f"""
WITH {CLEAN_LINES_CTE},
kept AS (
  SELECT ticker, date, arg_max(close, line_no) AS close FROM clean_lines
  WHERE date IS NOT NULL AND close IS NOT NULL
    AND date > DATE '{AS_OF}' - INTERVAL {LOOKBACK_DAYS} DAY
  GROUP BY ticker, date
),
gains AS (
  SELECT *, CASE WHEN lag(close) OVER w IS NULL THEN 1.0
                 ELSE close / nullif(lag(close) OVER w, 0) END AS gain
  FROM kept WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, close, product(gain) OVER (PARTITION BY ticker ORDER BY date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ctsr
FROM gains
"""


def adjusted_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's adjusted close rounded to cents, ties to even; lines without one are left out."""
    return cleanse.adjusted_closes(bar_lines(spark, tables_dir))


ADJUSTED_CLOSES_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT ticker, date, round_even(adj_close * 100, 0) / 100 AS adj_price
FROM clean_lines WHERE date IS NOT NULL AND adj_close IS NOT NULL
"""


def lookback_closes(spark: SparkSession, tables_dir: str, as_of: str | dt.date = AS_OF,
                    days: int = LOOKBACK_DAYS) -> DataFrame:
    """Clean closes dated strictly after ``as_of - days``; dates after ``as_of`` stay."""
    clean = cleanse.clean_closes(bar_lines(spark, tables_dir))
    return periods.lookback(clean, as_of, days).select("ticker", "date", "close")


LOOKBACK_CLOSES_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT ticker, date, close FROM clean_closes WHERE date > DATE '{AS_OF}' - INTERVAL {LOOKBACK_DAYS} DAY
"""


def history_period_closes(spark: SparkSession, tables_dir: str, period: str = "max",
                          as_of: str | dt.date = AS_OF) -> DataFrame:
    """Clean closes inside a named history period (1d ... 10y, ytd, max) ending at ``as_of``."""
    clean = cleanse.clean_closes(bar_lines(spark, tables_dir))
    return periods.history_period(clean, period, as_of).select("ticker", "date", "close")


HISTORY_PERIOD_CLOSES_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT ticker, date, close FROM clean_closes WHERE date <= DATE '{AS_OF}'
"""


def daily_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's daily gain over its whole history: close over the previous row's close.

    Of several clean lines for one (ticker, date) the one with the highest
    ``line_no`` counts.
    """
    clean = cleanse.clean_closes(bar_lines(spark, tables_dir))
    daily = returns.latest_line_per_day(clean)
    return returns.daily_gains(daily).select("ticker", "date", "close", "prev_close", "gain")


DAILY_CLOSES_CTE = """
daily AS (
  SELECT ticker, date, arg_max(close, line_no) AS close FROM clean_closes GROUP BY ticker, date
)"""

DAILY_GAINS_SQL = f"""
WITH {CLEAN_LINES_CTE}, {DAILY_CLOSES_CTE},
lagged AS (
  SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close
  FROM daily
)
SELECT ticker, date, close, prev_close,
       CASE WHEN prev_close IS NULL THEN 1.0 ELSE close / nullif(prev_close, 0) END AS gain
FROM lagged
"""


def returns_from_prices(prices: DataFrame, as_of: str | dt.date, days: int,
                        price_col: str = "close") -> DataFrame:
    """``ticker, date, ctsr`` from clean prices: lookback first, one line per day, then returns."""
    kept = periods.lookback(prices, as_of, days)
    daily = returns.latest_line_per_day(kept, price_col)
    return returns.returns_table(daily, price_col)


def returns_long(spark: SparkSession, tables_dir: str, as_of: str | dt.date = AS_OF,
                 days: int = LOOKBACK_DAYS, tickers: Sequence[str] | None = None) -> DataFrame:
    """The long cumulative-returns table, of all or some tickers, without writing stages."""
    clean = cleanse.clean_closes(bar_lines(spark, tables_dir))
    if tickers is not None:
        clean = clean.where(F.col("ticker").isin(*tickers))
    return returns_from_prices(clean, as_of, days)


def stored_returns(spark: SparkSession, tables_dir: str, path: str,
                   as_of: str | dt.date = AS_OF, days: int = LOOKBACK_DAYS,
                   until: str | dt.date | None = None) -> DataFrame:
    """Cleanse the bar lines, write the long returns table to ``path`` and read it back.

    Only bars dated up to ``until`` count, if it is given.
    """
    closes = _closes_stage(spark, tables_dir)
    if until is not None:
        closes = periods.history_period(closes, "max", until)
    long = returns_from_prices(closes, as_of, days)
    write_stage(long, path, sort_within=["ticker", "date"])
    return read_stage(spark, path, schemas.RETURNS)


def curate(spark: SparkSession, tables_dir: str, root: str, as_of: str | dt.date = AS_OF,
           days: int = LOOKBACK_DAYS, until: str | dt.date | None = None) -> None:
    """Replace the curated tables below ``root``: the long returns and the matrix made from them.

    Both are entered in the ledger together once both are complete; until then,
    and if the run fails, readers keep the pair from the run before.
    """
    returns_path, matrix_path = (ledger.new_part(root, name) for name in (RETURNS, MATRIX))
    long = stored_returns(spark, tables_dir, returns_path, as_of, days, until)
    return_matrix_file.write_return_matrix(long, matrix_path)
    run = f"{as_of} {days}"
    ledger.commit(spark, root, [ledger.Entry(RETURNS, returns_path, run),
                                ledger.Entry(MATRIX, matrix_path, run)])


def curated_returns(spark: SparkSession, root: str) -> DataFrame:
    """The long returns of the last complete run below ``root``."""
    return read_stage(spark, ledger.newest(ledger.entries(spark, root), RETURNS), schemas.RETURNS)


def curated_matrix(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """The matrix of the last complete run below ``root``: its lines, and its tickers in order."""
    path = ledger.newest(ledger.entries(spark, root), MATRIX)
    tickers = return_matrix_file.matrix_tickers(spark, path)
    return return_matrix_file.matrix_lines(spark, path, tickers), tickers


def cumulative_returns(spark: SparkSession, tables_dir: str, as_of: str | dt.date = AS_OF,
                       days: int = LOOKBACK_DAYS) -> DataFrame:
    """The curated returns: each ticker's cumulative total return over the lookback.

    Runs the whole batch pipeline: cleanse the bar lines into the closes stage,
    write the long returns table and the return matrix, and return the former
    as read back.
    """
    root = new_work_dir(spark, "curated")
    curate(spark, tables_dir, root, as_of, days)
    return curated_returns(spark, root)


def cumulative_returns_sql(price: str = "close", as_of: str = AS_OF,
                           days: int = LOOKBACK_DAYS) -> str:
    """DuckDB SQL of the long returns table for a price column, as CTEs ending in ``r``."""
    return f"""{CLEAN_LINES_CTE},
kept AS (
  SELECT ticker, date, arg_max({price}, line_no) AS price FROM clean_lines
  WHERE date IS NOT NULL AND {price} IS NOT NULL AND date > DATE '{as_of}' - INTERVAL {days} DAY
  GROUP BY ticker, date
),
gains AS (
  SELECT ticker, date,
         CASE WHEN lag(price) OVER w IS NULL THEN 1.0 ELSE price / nullif(lag(price) OVER w, 0) END
           AS gain
  FROM kept WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
r AS (
  SELECT ticker, date,
         product(gain) OVER (PARTITION BY ticker ORDER BY date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ctsr
  FROM gains
)"""


CUMULATIVE_RETURNS_SQL = f"WITH {cumulative_returns_sql()}\nSELECT ticker, date, ctsr FROM r"


def adjusted_cumulative_returns(spark: SparkSession, tables_dir: str,
                                as_of: str | dt.date = AS_OF,
                                days: int = LOOKBACK_DAYS) -> DataFrame:
    """Cumulative returns over the lookback from adjusted closes, so splits don't distort them."""
    clean = cleanse.clean_prices(bar_lines(spark, tables_dir), "adj_close")
    return returns_from_prices(clean, as_of, days, "adj_close")


ADJUSTED_CUMULATIVE_RETURNS_SQL = (
    f"WITH {cumulative_returns_sql('adj_close')}\nSELECT ticker, date, ctsr FROM r")


def return_matrix(spark: SparkSession, tables_dir: str, as_of: str | dt.date = AS_OF,
                  days: int = LOOKBACK_DAYS) -> DataFrame:
    """The curated matrix: one row per date, one column per ticker, NULL where there is no bar.

    The tickers are listed first and
    passed to the pivot, which then aggregates in one pass.
    """
    long = returns_long(spark, tables_dir, as_of, days)
    return returns.pivot_returns(long)


def export_return_matrix(spark: SparkSession, tables_dir: str, as_of: str | dt.date = AS_OF,
                         days: int = LOOKBACK_DAYS) -> DataFrame:
    """``date, ticker, row_no, column_no, ctsr``: every filled cell of the matrix's CSV.

    The matrix is written as one CSV with a header and read back by place; the
    tickers come from the header.
    """
    root = new_work_dir(spark, "curated")
    curate(spark, tables_dir, root, as_of, days)
    lines, tickers = curated_matrix(spark, root)
    # One row for each date of the lookback.
    numbers = lines.select("date", F.row_number().over(Window.orderBy("date")).cast("long")
                           .alias("row_no"))
    return (return_matrix_file.matrix_cells(lines, tickers).join(numbers, "date")
            .select("date", "ticker", "row_no", "column_no", "ctsr"))


EXPORT_RETURN_MATRIX_SQL = f"""
WITH {cumulative_returns_sql()}
SELECT date, ticker, dense_rank() OVER (ORDER BY date) AS row_no,
       dense_rank() OVER (ORDER BY ticker) AS column_no, ctsr
FROM r
"""


def period_returns(spark: SparkSession, tables_dir: str, as_of: str | dt.date = AS_OF,
                   period_names: list[str] | None = None) -> DataFrame:
    """Each ticker's growth over each standard history period ending at ``as_of``."""
    clean = cleanse.clean_closes(bar_lines(spark, tables_dir))
    daily = returns.latest_line_per_day(periods.history_period(clean, "max", as_of))
    return returns.period_growth(daily, period_names or REPORT_PERIODS, as_of)


def _period_cutoff_sql(period: str) -> str:
    """DuckDB condition on ``date`` for one history period ending at the report date."""
    ref = f"DATE '{AS_OF}'"
    months = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "2y": 24, "5y": 60, "10y": 120}
    if period == "max":
        return "TRUE"
    if period == "ytd":
        return f"date >= date_trunc('year', {ref})"
    return f"date > {ref} - INTERVAL {months[period]} MONTH"


PERIOD_RETURNS_SQL = f"""
WITH {CLEAN_LINES_CTE}, {DAILY_CLOSES_CTE},
tagged AS (
  {" UNION ALL ".join(
      f"SELECT '{p}' AS period, ticker, date, close FROM daily "
      f"WHERE date <= DATE '{AS_OF}' AND {_period_cutoff_sql(p)}" for p in REPORT_PERIODS)}
),
gains AS (
  SELECT period, ticker, date,
         CASE WHEN lag(close) OVER w IS NULL THEN 1.0 ELSE close / nullif(lag(close) OVER w, 0) END
           AS gain
  FROM tagged WINDOW w AS (PARTITION BY ticker, period ORDER BY date)
)
SELECT ticker, period, min(date) AS first_date, max(date) AS last_date, count(*) AS dates,
       product(gain) AS growth
FROM gains GROUP BY ticker, period
"""
