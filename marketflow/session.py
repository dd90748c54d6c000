"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps and adaptive execution, which
# coalesces small shuffle partitions, splits skewed join partitions and turns
# joins into broadcasts only after measuring the real size of a side.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "marketflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for work files, as named by ``spark.checkpoint.dir``.

    Streaming checkpoints, stage tables and quarantines are written below it,
    so that every executor and a restarted driver see the same files.  Only a
    local session may leave it unset; it then gets a new temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder on shared storage")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketflow-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


# Folders named by this process, in order; no others are ever removed.
made_folders: list[str] = []


def new_folder(parent: str, prefix: str = "") -> str:
    """The path of a new folder below ``parent``, which nothing else uses."""
    made_folders.append(f"{parent}/{prefix}{uuid.uuid4().hex}")
    return made_folders[-1]


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return new_folder(f"{checkpoint_root(spark)}/marketflow", f"{job}-")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder if this process made it or the one above it; leave others alone."""
    if path in made_folders or path.rpartition("/")[0] in made_folders:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
