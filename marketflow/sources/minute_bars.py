"""The store of minute bars: partial bars in parts, put together when they are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow import schemas
from marketflow.operators.minute_bars import finished_bars, merge_bars
from marketflow.sources import ledger

BARS = "minute_bars"
# Parts that a reader has to put together, at most, before they are merged.
MOST_PARTS = 20


def add_bars(partial: DataFrame, root: str, source: str, most_parts: int = MOST_PARTS) -> None:
    """Add partial bars to the store, once for each ``source``, and merge it if it has many parts.

    Late ticks only add a part; no stored bar is rewritten for them.
    """
    spark = partial.sparkSession
    found = ledger.entries(spark, root)
    if any(e.name == BARS and e.source == source for e in found):
        return
    path = ledger.new_part(root, BARS)
    partial.write.parquet(path)
    new = [ledger.Entry(BARS, path, source)]
    old = ledger.parts(found, BARS)
    if len(old) >= most_parts:
        merged = ledger.new_part(root, BARS)
        merge_bars(_read(spark, [path, *[e.path for e in old]])).write.parquet(merged)
        # The new part is named although it is merged already: its source has been taken in.
        new += [ledger.Entry(BARS, merged, "merged")] + [
            ledger.Entry(BARS, e.path, e.source, dropped=True) for e in [*new, *old]]
    ledger.commit(spark, root, new)


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    """``ticker, minute, open, high, low, close, ticks`` for every minute with a tick."""
    return finished_bars(_read(
        spark, [e.path for e in ledger.parts(ledger.entries(spark, root), BARS)]))


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schemas.PARTIAL_BARS)
    return spark.read.schema(schemas.PARTIAL_BARS).parquet(*paths)
