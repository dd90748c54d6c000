"""Cleansing daily bar lines into typed rows and clean closes.

A line is clean when its date starts with a real calendar date and its close
(or whichever price column is asked for) is a finite decimal number.  Nothing
needs a shuffle except the duplicate check, which aggregates map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.bars import (adjusted_price, parse_decimal, parse_integer,
                                       parse_trade_date, ticker_from_file_name)

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]


def typed_bar_lines(lines: DataFrame) -> DataFrame:
    """Every bar line with typed values; unparsable values become NULL, nothing is dropped."""
    return lines.select(
        ticker_from_file_name("file_name").alias("ticker"), F.col("line_no"),
        parse_trade_date("date").alias("date"),
        *[parse_decimal(c).alias(c) for c in PRICE_COLUMNS],
        parse_integer("volume").alias("volume"))


def clean_prices(lines: DataFrame, price_col: str = "close") -> DataFrame:
    """Clean lines as ``ticker, date, <price_col>, line_no``; repeated lines all stay.

    Other columns, an empty volume included, play no part.
    """
    typed = lines.select(ticker_from_file_name("file_name").alias("ticker"),
                         parse_trade_date("date").alias("date"),
                         parse_decimal(price_col).alias(price_col), F.col("line_no"))
    return typed.filter(F.col("date").isNotNull() & F.col(price_col).isNotNull())


def clean_closes(lines: DataFrame) -> DataFrame:
    """The closes table: ``ticker, date, close, line_no`` for every clean line."""
    return clean_prices(lines, "close")


def cleanse_rejects(lines: DataFrame, price_col: str = "close") -> DataFrame:
    """Lines cleansing drops, with ``reason`` 'bad_date' or else 'bad_close'."""
    date = parse_trade_date("date")
    price = parse_decimal(price_col)
    reason = F.when(date.isNull(), F.lit("bad_date")).when(price.isNull(), F.lit("bad_close"))
    return (lines.select("file_name", "line_no", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def duplicate_bar_keys(closes: DataFrame) -> DataFrame:
    """(ticker, date) pairs with two or more clean lines, and how many distinct closes.

    Copies of one line are merged by the partial aggregate on each executor
    before anything is shuffled, so a large group of copies costs one row.
    """
    return (closes.groupBy("ticker", "date")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("close").alias("distinct_closes"))
            .filter(F.col("lines") >= 2))


def adjusted_closes(lines: DataFrame, decimals: int = 2) -> DataFrame:
    """Each line's adjusted close rounded to cents (ties to even); repeats stay."""
    clean = clean_prices(lines, "adj_close")
    return clean.select("ticker", "date", adjusted_price("adj_close", decimals).alias("adj_price"))
