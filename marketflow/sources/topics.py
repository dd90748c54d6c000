"""Price topics: the raw tick topic, the republished price topic and forecasts.

Two transports are supported.  ``files`` keeps a topic as a folder of Parquet
files, appended by a streaming file sink, whose rows carry the message offset,
the broker time, an optional key and the JSON payload.  ``kafka`` binds the
same columns to a Kafka topic; it needs the Kafka connector on the classpath.

Ordering matters to the count window downstream: each ticker's messages must
arrive in rising offset order across micro-batches.  A file sink commits whole
batches in order, and Kafka keeps order within a partition, so topics are
keyed by ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketflow import schemas

# Kafka offsets are per partition; the partition goes in the high bits so the
# combined offset is unique and still rises within each partition.
_PARTITION_SHIFT = 40


def _kafka_records(raw: DataFrame) -> DataFrame:
    header_offset = F.filter(F.col("headers"), lambda h: h["key"] == F.lit("msg_offset"))
    carried = F.element_at(header_offset, 1)["value"].cast("string").cast("bigint")
    own = F.shiftleft(F.col("partition").cast("bigint"), _PARTITION_SHIFT) + F.col("offset")
    return raw.select(F.coalesce(carried, own).alias("msg_offset"),
                      F.col("timestamp").alias("received_at"),
                      F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("payload"))


def read_topic_stream(spark: SparkSession, location: str, transport: str = "files",
                      schema: StructType = schemas.PRICE_MESSAGES, glob: str | None = None,
                      max_files_per_trigger: int | None = None,
                      kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a topic as a stream of ``msg_offset, received_at, payload`` rows.

    For ``files``, ``location`` is the topic folder and ``glob`` optionally
    picks its files; ``max_files_per_trigger`` bounds each micro-batch.  For
    ``kafka``, ``location`` is the topic name and ``kafka_options`` holds the
    connection settings (``kafka.bootstrap.servers``, ``maxOffsetsPerTrigger``...).
    """
    if transport == "kafka":
        raw = (spark.readStream.format("kafka").option("subscribe", location)
               .option("includeHeaders", "true").options(**(kafka_options or {})).load())
        return _kafka_records(raw)
    if transport != "files":
        raise ValueError(f"unknown topic transport {transport!r}")
    reader = spark.readStream.schema(schema).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(location)


def read_topic(spark: SparkSession, location: str,
               schema: StructType = schemas.TOPIC_RECORDS) -> DataFrame:
    """Read everything a file-backed topic holds, as a batch."""
    return spark.read.schema(schema).parquet(location)


def write_topic_stream(records: DataFrame, location: str, checkpoint: str,
                       transport: str = "files", available_now: bool = True,
                       kafka_options: dict[str, str] | None = None) -> StreamingQuery:
    """Publish ``msg_offset, key, payload`` rows to a topic; returns the running query.

    The file sink is exactly-once: a batch's files become visible only when the
    batch commits, and a restart resumes from ``checkpoint``.
    """
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 second"}
    if transport == "kafka":
        out = records.select(
            F.col("key").cast("binary").alias("key"),
            F.col("payload").cast("binary").alias("value"),
            F.array(F.struct(F.lit("msg_offset").alias("key"),
                             F.col("msg_offset").cast("string").cast("binary").alias("value")))
            .alias("headers"))
        return (out.writeStream.format("kafka").option("topic", location)
                .options(**(kafka_options or {})).option("checkpointLocation", checkpoint)
                .trigger(**trigger).start())
    if transport != "files":
        raise ValueError(f"unknown topic transport {transport!r}")
    # Records keep the input's partitioning: a reader orders each key's
    # records by offset, and batches commit in order, so no shuffle by key is
    # needed (one would put a hot key's share of every batch in one task).
    out = records.select("msg_offset", F.current_timestamp().alias("received_at"),
                         "key", "payload")
    return (out.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**trigger).start(location))


def publish_records(records: DataFrame, location: str) -> None:
    """Append a batch of ``msg_offset, key, payload`` rows to a file-backed topic.

    Rows are clustered by key, as a keyed topic partitions them, and ordered
    by offset within each file, so a reader sees each key's records in order.
    """
    (records.select("msg_offset", F.current_timestamp().alias("received_at"), "key", "payload")
     .hint("rebalance", "key").sortWithinPartitions("key", "msg_offset")
     .write.mode("append").parquet(location))
