"""The point store: time-series points in parts, each of one UTC day.

A ledger says which parts count, so a batch of points appears at once and only once, and
the many small parts of a finished day can be merged while the stream and its
readers go on.  Readers filter by tag (type, ticker); one value per series and timestamp is
chosen at read time (see :func:`marketflow.operators.points.latest_points`).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow import schemas
from marketflow.session import remove_folder
from marketflow.sources import ledger

POINTS = "points"
POINTS_PER_FILE = 1_000_000
# Points that one job merges, but for a single larger day.
POINTS_PER_RUN = 200_000_000


def _day(entry: ledger.Entry) -> str:
    """The UTC day of a part, which its folder is named by."""
    return entry.path.rpartition("day=")[2]


def write_points(points: DataFrame, root: str, source: str = "") -> None:
    """Add points to the store, once for each ``source`` that isn't empty.

    Rows are clustered by day before writing, so each task writes few day folders.  The
    clustering is a rebalance, not a plain repartition, so adaptive execution splits a
    day that holds a large share of the points over several tasks instead of one.
    """
    spark = points.sparkSession
    found = ledger.entries(spark, root)
    if source and any(e.name == POINTS and e.source == source for e in found):
        return
    path = ledger.new_part(root, POINTS)
    (points.withColumn("day", F.to_date("ts"))
     .hint("rebalance", "day").sortWithinPartitions("day", "type", "ticker", "ts")
     .write.partitionBy("day").parquet(path))
    stored = spark.read.schema(schemas.STORED_POINTS).parquet(path)
    days = stored.groupBy(F.col("day").cast("string")).count().collect()  # one for each day
    if days:
        ledger.commit(spark, root, [ledger.Entry(POINTS, f"{path}/day={day}", source, rows=rows)
                                    for day, rows in days])


def read_points(spark: SparkSession, root: str) -> DataFrame:
    """All stored points, with the columns of :data:`marketflow.schemas.POINTS`."""
    paths = [e.path for e in ledger.parts(ledger.entries(spark, root), POINTS)]
    if not paths:
        return spark.createDataFrame([], schemas.POINTS)
    return spark.read.schema(schemas.POINTS).parquet(*paths)


def compact_points(spark: SparkSession, root: str, per_file: int = POINTS_PER_FILE,
                   per_run: int = POINTS_PER_RUN) -> None:
    """Merge the parts of each finished day into one with a file per started ``per_file`` points.

    A day is finished once the store has a later one.  Days are merged together until they
    hold ``per_run`` points, so a long history takes few jobs and its old and new files
    never lie side by side as a whole.  The merged parts and the end of the old ones are
    entered together, so every reader sees each point once, and a run that stops midway
    changes nothing.  Parts that come later are merged next time.
    The old folders stay for readers that still use them, unless this session made them.
    """
    days: dict[str, list[ledger.Entry]] = {}
    for entry in ledger.parts(ledger.entries(spark, root), POINTS):
        days.setdefault(_day(entry), []).append(entry)
    runs, size = [], per_run
    for day in sorted(days)[:-1]:
        old = days[day]
        if len(old) == 1 and old[0].source == "merged":
            continue
        if size >= per_run:
            runs.append({})
            size = 0
        runs[-1][day] = sum(e.rows for e in old)
        size += runs[-1][day]
    for rows in runs:
        old = [entry for day in rows for entry in days[day]]
        path = ledger.new_part(root, POINTS)
        files = spark.createDataFrame([(day, math.ceil(n / per_file)) for day, n in rows.items()],
                                      "day string, files long")
        day = F.regexp_extract("_metadata.file_path", ".*/day=([^/]+)/", 1)
        (spark.read.schema(schemas.POINTS).parquet(*[e.path for e in old]).withColumn("day", day)
         .join(F.broadcast(files), "day")
         .withColumn("file", F.monotonically_increasing_id() % F.col("files"))
         .repartition("day", "file").sortWithinPartitions("day", "type", "ticker", "ts")
         .select("day", *schemas.POINTS.names).write.partitionBy("day").parquet(path))
        ledger.commit(spark, root, [
            *[ledger.Entry(POINTS, f"{path}/day={day}", "merged", rows=n) for day, n in rows.items()],
            *[ledger.Entry(POINTS, e.path, e.source, dropped=True) for e in old]])
        for entry in old:
            remove_folder(spark, entry.path)


def day_files(spark: SparkSession, root: str) -> DataFrame:
    """``day, prices, predictions, files``: what the store holds of each day, and in how many files."""
    points = read_points(spark, root)
    return (points.select(F.to_date("ts").alias("day"), "type", F.input_file_name().alias("file"))
            .groupBy("day").agg(F.count_if(F.col("type") == "price").alias("prices"),
                                F.count_if(F.col("type") == "prediction").alias("predictions"),
                                F.count_distinct("file").alias("files")))
