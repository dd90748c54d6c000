"""Price topics kept as parts with a ledger: published once, and followed in order.

A topic's records arrive in batches.  Each batch becomes one part, entered in the
ledger in ranges of offsets that hold a bounded number of records.  A subscription is
a stream of these entries, of one or several topics, in the order of publication;
every range is one step of work.  So a step's size doesn't depend on how
the records arrived, and a step that ran before is known by what it published.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketflow.schemas import TOPIC_PARTS
from marketflow.sources import ledger

# Records in one range of offsets, about.
RECORDS_PER_STEP = 20_000_000


def publish(records: DataFrame, root: str, topic: str, source: str,
            records_per_step: int = RECORDS_PER_STEP) -> None:
    """Add records to a topic, once for each ``source``; columns that are lacking stay NULL.

    Records without a payload are kept beside the topic's own and don't count for its entries.
    """
    spark = records.sparkSession
    if any(e.name == topic and e.source == source for e in ledger.entries(spark, root)):
        return
    path = ledger.new_part(root, topic)
    columns = [F.col(f.name) if f.name in records.columns else F.lit(None).cast(f.dataType)
               .alias(f.name) for f in TOPIC_PARTS.fields if f.name != "received_at"]
    seen = ledger.write_part(records.select(*columns, F.current_timestamp().alias("received_at")),
                             path, F.when(F.col("payload").isNotNull(), F.col("msg_offset")))
    rows, low, high = seen["rows"], seen["low"], seen["high"]
    steps = math.ceil(rows / records_per_step)
    edges = []
    if steps > 1:
        shares = [i / steps for i in range(1, steps)]
        part = spark.read.schema(TOPIC_PARTS).parquet(path)
        edges = part.agg(F.percentile_approx("msg_offset", shares, 100 * steps)).first()[0]
    lows = sorted({low, *[edge + 1 for edge in edges if low <= edge < high]}) if rows else [None]
    ends = [*[x - 1 for x in lows[1:]], high]
    ledger.commit(spark, root, [
        ledger.Entry(topic, path, source, rows=math.ceil(rows / len(lows)), low=a, high=b)
        for a, b in zip(lows, ends)])


def read_range(spark: SparkSession, entry: ledger.Entry) -> DataFrame:
    """The records of one entry."""
    return (spark.read.schema(TOPIC_PARTS).parquet(entry.path)
            .where(F.col("msg_offset").between(F.lit(entry.low), F.lit(entry.high))))


def read_topic(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """All records that a topic holds now."""
    paths = {e.path: None for e in ledger.parts(ledger.entries(spark, root), topic)}
    if not paths:
        return spark.createDataFrame([], TOPIC_PARTS)
    return spark.read.schema(TOPIC_PARTS).parquet(*paths)


def follow(spark: SparkSession, root: str, topics: Sequence[str], checkpoint: str,
           step: Callable[[ledger.Entry, str], None]) -> StreamingQuery:
    """Call ``step`` with every range of ``topics`` and a name for it, in order of publication.

    Goes through what is there now and resumes from ``checkpoint``.  After a failure the
    last steps may be called again with the same names.
    """
    def each(batch: DataFrame, _: int) -> None:
        rows = batch.where(F.col("name").isin(*topics)).collect()  # one for each range
        for entry in sorted((ledger.Entry(**row.asDict()) for row in rows),
                            key=lambda e: (e.number, e.low or 0)):
            if entry.rows:
                step(entry, f"{entry.path} {entry.low}")

    return (spark.readStream.schema(ledger.ENTRY_SCHEMA).parquet(f"{root}/ledger")
            .writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
