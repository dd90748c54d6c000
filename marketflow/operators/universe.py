"""The symbol universe: tradable symbols, coverage, download pages and the watch list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.bars import ticker_from_file_name
from marketflow.operators.sequences import DEFAULT_ROWS_PER_BLOCK, with_position


def tradable_symbols(symbols: DataFrame,
                     rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``seq, ticker, position``: listed symbols whose test flag is exactly 'N'.

    'n', 'N ' and NULL are not tradable, so the listing's closing creation-time
    line drops out.  ``position`` is the 1-based rank by ``seq``, numbered per
    block of the listing rather than in one task.
    """
    kept = (symbols.filter(F.col("test_issue") == "N")
            .select("seq", F.col("nasdaq_symbol").alias("ticker")))
    return with_position(kept, ["seq"], "position", rows_per_block=rows_per_block)


def bar_file_tickers(lines: DataFrame) -> DataFrame:
    """The distinct tickers that have a bar file, clean lines or not."""
    return lines.select(ticker_from_file_name("file_name").alias("ticker")).distinct()


def symbols_with_history(tradable: DataFrame, lines: DataFrame) -> DataFrame:
    """``seq, ticker``: tradable symbols whose name is exactly the stem of a bar file."""
    return tradable.join(bar_file_tickers(lines), "ticker", "left_semi").select("seq", "ticker")


def symbol_coverage(tradable: DataFrame, lines: DataFrame) -> DataFrame:
    """One row: how many tradable rows there are and how many have bar history."""
    flagged = tradable.join(bar_file_tickers(lines).withColumn("_has", F.lit(1)), "ticker", "left")
    return flagged.agg(F.count(F.lit(1)).alias("tradable"),
                       F.count("_has").alias("with_history"))


def symbol_slice(tradable: DataFrame, offset: int = 0, limit: int = 0) -> DataFrame:
    """A positional page: positions after ``offset``, at most ``limit`` of them (0: no limit)."""
    page = F.col("position") > F.lit(offset)
    if limit > 0:
        page = page & (F.col("position") <= F.lit(offset + limit))
    return tradable.filter(page).select("seq", "ticker", "position")


def index_watchlist(members: DataFrame, n: int = 20) -> DataFrame:
    """``seq, ticker, position``: the first ``n`` index members in listing order.

    A top-n: each task keeps its own first ``n`` rows, so at most ``n`` rows
    per task meet in the final step.
    """
    first = members.select("seq", F.col("symbol").alias("ticker")).orderBy("seq").limit(n)
    return first.withColumn("position", F.row_number().over(Window.orderBy("seq")).cast("bigint"))


def restrict_to_watchlist(ticks: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Ticks whose ticker equals a watch-list ticker exactly.

    The watch list has at most ``n`` rows by construction, so it is broadcast
    to every task; this also works against a stream.
    """
    return ticks.join(F.broadcast(watchlist.select("ticker")), "ticker", "left_semi") \
        .select(*ticks.columns)
