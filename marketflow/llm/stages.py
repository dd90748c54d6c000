"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.session import new_work_dir

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


# Whether Spark deletes shuffle files when a query ends, not some time after nothing refers to them.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` to a new folder below the shared one and read it back.

    The result has no lineage to recompute: an executor lost later costs only
    its running tasks.  With ``free_shuffles`` what was shuffled for it is deleted at once.
    """
    path = new_work_dir(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, str(free_shuffles or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_words(text: Column) -> Column:
    """The words of a text, as an array: runs of characters other than white space.

    A null, empty or blank text has no words.
    """
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, BLANK_RUN))


def unit_random(*parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone, so reruns agree."""
    bits = F.shiftrightunsigned(F.xxhash64(*parts), 11)
    return bits.cast("double") / F.lit(float(1 << 53))
