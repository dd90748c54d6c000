"""One-minute bars from price ticks, as parts that can be merged in any order.

A partial bar keeps the places of its first and last tick beside their prices.  So bars
of one minute that come from different batches add up to the same bar as all of the
minute's ticks at once, however late some of them arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partial_bars(ticks: DataFrame) -> DataFrame:
    """One partial bar for each ticker and UTC minute of ``msg_offset, ts, ticker, price`` ticks.

    Ticks are ordered by time, and by offset where that is equal.
    """
    end = F.struct("ts", "msg_offset", "price")
    return (ticks.groupBy("ticker", F.date_trunc("minute", "ts").alias("minute"))
            .agg(F.min(end).alias("first"), F.max(end).alias("last"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.count("*").alias("ticks")))


def merge_bars(partial: DataFrame) -> DataFrame:
    """Partial bars with those of the same ticker and minute put together."""
    return (partial.groupBy("ticker", "minute")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                 F.max("high").alias("high"), F.min("low").alias("low"),
                 F.sum("ticks").alias("ticks")))


def finished_bars(partial: DataFrame) -> DataFrame:
    """``ticker, minute, open, high, low, close, ticks`` for each ticker and minute."""
    return merge_bars(partial).select(
        "ticker", "minute", F.col("first.price").alias("open"), "high", "low",
        F.col("last.price").alias("close"), "ticks")
