"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target number of words.  A document's expected number of
copies is its source's target over its size; the whole part is taken as it is
and the fractional parts are rounded together, so that the number of rounded-up
documents in any stretch of similar sizes stays within one of its expectation.

Rounding works on pairs.  Two fractions meet, and probability moves at random
from one to the other until one of them is 0 or 1 and so decided; the other goes
on to meet the next document.  Along an ordered block the *value* that goes on
is always the fractional part of the running total, only its owner is random.
So a block is two passes of window functions, and each block hands one
undecided document to the next level of the reduction tree.

Random numbers are hashes of the document and the level: reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.llm.stages import split_words, store, unit_random
from marketflow.sources.tables import read_table

# Probabilities are integers out of this, so that sums of them are exact.
ONE = 1 << 32
# Most documents of one block, which one task rounds in order.
BLOCK = 4096
# Sizes within this many steps per doubling count as similar.
SIZE_STEPS = 4


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0),
                   max_repeat: float = 3.0) -> DataFrame:
    """Each source's size and target: ``source, source_size, target``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    all words by weight.  No source is used more than ``max_repeat`` times;
    what is above that goes to the others by weight.  That sharing has one
    fixed point: fill sources in order of how soon they reach their limit, and
    stop at the first that doesn't.

    The windows run over one row per source.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    sources = (sizes.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"))
               .withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn)))
    limit = F.col("source_size") * max_repeat
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything)
                - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = (sources.withColumn("limit", limit).withColumn("level", level)
              .withColumn("rank", F.row_number().over(soonest)))
    full = F.col("limit") < F.col("level") * F.col("weight")
    final = F.min(F.when(~full, F.struct("rank", "level"))).over(everything)["level"]
    return levels.select("source", F.col("source_size").cast("long"), F.least(
        "limit", F.coalesce(final, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def _round_block(units: DataFrame, keys: Sequence[str], level: int) -> DataFrame:
    """Let the units of each block meet in order of size.

    Adds ``up`` (0 or 1, null for the block's one undecided unit, whose new
    probability is in ``p``).
    """
    order = [F.col("size"), F.col("doc_id"), F.col("_tie")]
    block = Window.partitionBy(*keys).orderBy(*order)
    so_far = F.sum("p").over(block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = unit_random(F.col("doc_id"), F.col("_tie"), F.lit(level))
    a, b = (F.col("_sum") - F.col("p")) % ONE, F.col("p")
    full = (a + b) >= ONE
    goes_on = F.when(full, u * (2 * ONE - a - b) < ONE - b).otherwise(u * (a + b) < b)
    met = (units.withColumn("_sum", so_far).withColumn("_full", full.cast("int"))
           .withColumn("_on", (a == 0) & (b > 0) & ~full | goes_on))
    # A unit that goes on is decided where the next one takes over from it.
    met = met.withColumn("_taken", F.when(F.col("_on"), F.col("_full")))
    names = ", ".join(keys)
    later = F.expr(f"lead(_taken) ignore nulls over (partition by {names} "
                   "order by size, doc_id, _tie)")
    total = F.sum("p").over(Window.partitionBy(*keys)) % ONE
    return (met.withColumn("_later", later).withColumn("_total", total)
            .withColumn("up", F.when(F.col("_on"), F.col("_later")).otherwise(F.col("_full")))
            .withColumn("p", F.when(F.col("up").isNull(), F.col("_total")).otherwise(F.col("p")))
            .drop("_sum", "_full", "_on", "_taken", "_later", "_total"))


def dependent_copies(units: DataFrame, block: int = BLOCK) -> DataFrame:
    """Add ``copies`` to rows of ``doc_id, source, size, rate``.

    Blocks hold documents of one source and similar size, so a source's words,
    not just its number of documents, come near their expectation.  The number
    of levels follows from the largest group of similar documents.
    """
    similar = F.floor(F.log2(F.greatest(F.col("size"), F.lit(1))) * SIZE_STEPS)
    whole = F.floor("rate")
    p = F.round((F.col("rate") - whole) * ONE).cast("long")
    units = (units.withColumn("_bin", similar).withColumn("_whole", whole.cast("long"))
             .withColumn("p", p).withColumn("_tie", F.xxhash64("doc_id", "size", "source")))
    groups = units.groupBy("source", "_bin").agg(
        F.ceil(F.count("*") / block).alias("_blocks")).cache()
    blocks = groups.agg(F.max("_blocks")).first()[0] or 1
    spread = F.pmod(F.xxhash64("doc_id", "_tie", F.lit("block")), F.col("_blocks"))
    left = (units.alias("u").join(groups.alias("g"), F.col("u.source").eqNullSafe(F.col("g.source"))
                                  & (F.col("u._bin") == F.col("g._bin")))
            .select("u.*", "_blocks").withColumn("_block", spread).drop("_blocks"))
    level, decided = 0, []
    keys = [["source", "_bin", "_block"]]
    while blocks > 1:
        blocks = -(-blocks // block)
        keys.append(["source", "_bin", "_block"])
    for by in [*keys, ["source"]]:
        met = store(_round_block(left, by, level), "mixing")
        decided.append(met.where("up is not null"))
        left = met.where("up is null").drop("up").withColumn(
            "_block", F.floor(F.col("_block") / block))
        level += 1
    last = unit_random(F.col("doc_id"), F.col("_tie"), F.lit("last")) * ONE < F.col("p")
    decided.append(left.withColumn("up", last.cast("int")))
    return (reduce(DataFrame.unionByName, decided)
            .withColumn("copies", F.col("_whole") + F.col("up"))
            .drop("_bin", "_whole", "p", "_tie", "_block", "up"))


def mix(docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0),
        max_repeat: float = 3.0, keep: Sequence[str] = ()) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    One row per input row, with its columns ``keep`` as well.  Empty and null texts have size 0; a null source is
    a source of its own.  Rows alike in all but their text are rounded in an
    arbitrary order among themselves.  An empty table gives an empty result.
    """
    sizes = store(docs.select("doc_id", "source", *keep,
                              F.size(split_words(F.col("text"))).cast("long").alias("size")),
                  "sizes")
    targets = source_targets(sizes, weights, max_repeat)
    units = (sizes.alias("d").join(targets.alias("t"),
                                   F.col("d.source").eqNullSafe(F.col("t.source")))
             .select("d.*", "t.source_size", "t.target")
             .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))))
    return dependent_copies(units).drop("rate")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document when all sources are mixed to their targets."""
    docs = read_table(spark, tables_dir, "documents")
    return mix(docs).select("doc_id", "size", "source_size", "target",
                            (F.col("size") * F.col("copies")).alias("taken"))
