"""Jobs over the symbol listing: the download universe, its coverage and pages, the watch list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators import universe
from marketflow.session import new_work_dir
from marketflow.sources.symbol_listing import read_symbol_listing, write_symbol_listing
from marketflow.sources.tables import read_table

WATCHLIST_SIZE = 20


def _tradable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return universe.tradable_symbols(read_table(spark, tables_dir, "symbol_directory"))


def tradable_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, ticker, position``: listed symbols that are not test issues, in listing order."""
    return _tradable(spark, tables_dir)


def symbols_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, ticker``: tradable symbols with at least one bar line."""
    lines = read_table(spark, tables_dir, "daily_bars")
    return universe.symbols_with_history(_tradable(spark, tables_dir), lines)


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of tradable symbols and of those with bar history."""
    lines = read_table(spark, tables_dir, "daily_bars")
    return universe.symbol_coverage(_tradable(spark, tables_dir), lines)


def symbol_slice(spark: SparkSession, tables_dir: str, offset: int = 0,
                 limit: int = 0) -> DataFrame:
    """A page of the tradable list: positions after ``offset``, at most ``limit`` (0: all)."""
    return universe.symbol_slice(_tradable(spark, tables_dir), offset, limit)


def index_watchlist(spark: SparkSession, tables_dir: str, n: int = WATCHLIST_SIZE) -> DataFrame:
    """``seq, ticker, position``: the first ``n`` index members in listing order."""
    return universe.index_watchlist(read_table(spark, tables_dir, "index_members"), n)


def symbol_listing_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the listing as its pipe-delimited file and read every record back."""
    path = new_work_dir(spark, "symbol_listing")
    write_symbol_listing(read_table(spark, tables_dir, "symbol_directory"), path)
    return read_symbol_listing(spark, path)


SYMBOL_LISTING_FILE_SQL = """
SELECT row_number() OVER (ORDER BY seq) AS line_no, nullif(nasdaq_traded, ''), nullif(symbol, ''),
       nullif(security_name, ''), nullif(listing_exchange, ''),
       CASE WHEN market_category <> '' THEN market_category END, nullif(etf, ''), round_lot_size,
       nullif(test_issue, ''), nullif(financial_status, ''), nullif(cqs_symbol, ''),
       nullif(nasdaq_symbol, ''), nullif(nextshares, '')
FROM symbol_directory"""

TRADABLE_CTE = """
tradable AS (
  SELECT seq, nasdaq_symbol AS ticker, row_number() OVER (ORDER BY seq) AS position
  FROM symbol_directory WHERE test_issue = 'N'
),
stems AS (SELECT DISTINCT regexp_replace(file_name, '\\.csv$', '') AS ticker FROM daily_bars)"""

TRADABLE_SYMBOLS_SQL = f"WITH {TRADABLE_CTE}\nSELECT seq, ticker, position FROM tradable"

SYMBOLS_WITH_HISTORY_SQL = f"""WITH {TRADABLE_CTE}
SELECT seq, ticker FROM tradable WHERE ticker IN (SELECT ticker FROM stems)"""

SYMBOL_COVERAGE_SQL = f"""WITH {TRADABLE_CTE}
SELECT count(*) AS tradable,
       count(*) FILTER (WHERE ticker IN (SELECT ticker FROM stems)) AS with_history
FROM tradable"""

SYMBOL_SLICE_SQL = f"WITH {TRADABLE_CTE}\nSELECT seq, ticker, position FROM tradable WHERE position > 0"

INDEX_WATCHLIST_SQL = f"""
SELECT seq, symbol AS ticker, row_number() OVER (ORDER BY seq) AS position
FROM index_members ORDER BY seq LIMIT {WATCHLIST_SIZE}"""
