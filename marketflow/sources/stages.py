"""Writing and reading the stage tables between jobs, quarantines and exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Header first; quotes doubled inside quotes; outer spaces kept.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def write_stage(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Sequence[str] | None = None,
                sort_within: Sequence[str] | None = None) -> None:
    """Overwrite a stage's output; CSV stages get a header.

    ``sort_within`` sorts rows inside each output file, which keeps row groups
    tight for later range filters without a global sort.
    """
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_stage(spark: SparkSession, path: str, schema: StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read a stage back; CSV stages are read by header with the given schema."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Store rejected rows, with their reason, for inspection and replay."""
    write_stage(rejects, path, "parquet")


def export_single_csv(df: DataFrame, path: str, order_by: Sequence[str],
                      drop: Sequence[str] = (), options: dict[str, str] | None = None) -> None:
    """Write a small result as one ordered CSV file with a header.

    Only for results whose size is bounded by the request (dates of a period
    times requested tickers): the whole result passes through one task.
    Columns in ``drop`` only serve the order; ``options`` add to the CSV format.
    """
    (df.repartition(1).sortWithinPartitions(*order_by).drop(*drop)
     .write.mode("overwrite").options(**CSV_OPTIONS, **(options or {})).csv(path))
