"""The corpus pipeline: from raw documents to token files, in five stages.

Each stage takes all documents that the one before it kept and returns those that it
keeps, with the columns of the documents table and, up to the mixing, a number for
each row; the last one writes token files and
returns where each document lies in them.

What a stage decides is stored first, as a table of the rows that don't stay as they
are.  Spark sends that table to the documents while it is small, and sorts both only
beyond its broadcast limit, so the texts are rarely moved.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm import decontamination, mixing, quality, simhash, token_files
from marketflow.llm.stages import store
from marketflow.session import made_folders, remove_folder
from marketflow.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# The tables behind the result of the last stage.
_spent: list[str] = []


def stage(work: Stage) -> Stage:
    """A stage that first removes the tables of the one before it, whose result is written by now."""
    @wraps(work)
    def after_the_last(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for path in _spent:
            remove_folder(spark, path)
        already = len(made_folders)
        kept = work(spark, docs, sf_dir)
        _spent[:] = made_folders[already:]
        return kept
    return after_the_last


def by_row(docs: DataFrame) -> DataFrame:
    """The documents with ``row_id`` in place of their doc_id."""
    return docs.withColumn("doc_id", F.col("row_id"))


@stage
def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and number the others in ``row_id``.

    The next stages tell rows apart by that number, as some may share a doc_id or have none.
    """
    kept = quality.judged_documents(docs).where("kept").select(*docs.columns)
    return kept.withColumn("row_id", F.monotonically_increasing_id())


@stage
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate component: the one with the smallest doc_id.

    A row without doc_id stays if its component has no row with one; of several
    such rows, or of rows that share the smallest doc_id, one stays.
    """
    found = store(simhash.near_duplicates(by_row(docs)).withColumnRenamed("doc_id", "row_id"),
                  "components")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "fp", "row_id")
    kept = (found.join(docs.select("row_id", "doc_id"), "row_id").groupBy("component_id")
            .agg(F.min_by("row_id", order).alias("row_id")))
    copies = store(found.select("row_id").join(kept, "row_id", "left_anti"), "copies")
    return docs.join(copies, "row_id", "left_anti").select(*docs.columns)


@stage
def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark table."""
    found = decontamination.contamination(by_row(docs), read_table(spark, sf_dir, "benchmark"))
    leaked = store(found.where("n_hit > 0").select(F.col("doc_id").alias("row_id")), "leaked")
    return docs.join(leaked, "row_id", "left_anti").select(*docs.columns)


@stage
def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source comes near its target share.

    A document taken twice is two rows, so ``row_id`` ends here.
    """
    others = store(mixing.mix(docs, keep=["row_id"]).where("copies != 1").select(
        "row_id", F.col("copies").cast("int").alias("_copies")), "copies")
    times = F.coalesce("_copies", F.lit(1))
    return (docs.join(others, "row_id", "left")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), times)))
            .select(*docs.columns).drop("row_id"))


@stage
def token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode all documents into token files and read them back."""
    return token_files.read_token_shards(
        token_files.write_token_shards(docs, token_files.tokenizer_text()))


STAGES = [
    ("quality rules", good_quality),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", free_of_benchmarks),
    ("mixing sources to target weights", mixed_sources),
    ("token-ID output", token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, work in STAGES:
        docs = store(work(spark, docs, sf_dir), "pipeline")
    return docs
