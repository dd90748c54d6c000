"""What the bar history tells beside growth: missing days, deepest falls and changed returns.

Every window and aggregate here runs per ticker over at most one row a day, so no
ticker makes a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Two returns are the same when they are no further apart than this share of the larger one.
SAME_RETURN = 1e-9


def history_gaps(closes: DataFrame) -> DataFrame:
    """``ticker, from_date, to_date, days`` for each stretch of trading days a ticker lacks.

    A trading day is a date on which any ticker has a close.  Days before a ticker's
    first and after its last close are no gap.
    """
    held = closes.select("ticker", "date").distinct()
    order = Window.orderBy("date")
    # One row for each trading day of the market, so one task can number them.
    calendar = closes.select("date").distinct().select(
        "date", F.row_number().over(order).cast("long").alias("_no"),
        F.lag("date").over(order).alias("_before"), F.lead("date").over(order).alias("_after"))
    last = Window.partitionBy("ticker").orderBy("date")
    return (held.join(calendar, "date")
            .select("ticker", F.lag("_after").over(last).alias("from_date"),
                    F.col("_before").alias("to_date"),
                    (F.col("_no") - F.lag("_no").over(last) - 1).alias("days"))
            .where("days > 0"))


def deepest_falls(returns: DataFrame) -> DataFrame:
    """``ticker, fall, high_date, low_date, recovered_date`` from ``ticker, date, ctsr``.

    ``fall`` is the largest share lost since the highest value so far, first reached on
    ``low_date``.  That high was last seen on ``high_date`` and is reached again on
    ``recovered_date``, if ever.  A ticker that never fell has a fall of 0 and no dates.

    Each date that reaches the highest value so far opens a new stretch, so a stretch's
    first date is its high and the next stretch's first date is its recovery.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = (returns.select("ticker", "date", F.round("ctsr", 9).alias("_value"))
                 .withColumn("_high", F.max("_value").over(so_far))
                 .withColumn("_stretch", F.count_if(F.col("_value") == F.col("_high")).over(so_far))
                 .withColumn("_fall", 1 - F.col("_value") / F.col("_high"))
                 .groupBy("ticker", "_stretch")
                 .agg(F.min("date").alias("high_date"), F.max("_fall").alias("fall"),
                      F.max_by("date", F.struct("_fall", -F.unix_date("date"))).alias("low_date"))
                 .withColumn("recovered_date", F.lead("high_date").over(
                     Window.partitionBy("ticker").orderBy("_stretch"))))
    deepest = F.max_by(F.struct("fall", "high_date", "low_date", "recovered_date"),
                       F.struct("fall", -F.col("_stretch")))
    dates = [F.when(F.col("deepest.fall") > 0, F.col(f"deepest.{name}")).alias(name)
             for name in ("high_date", "low_date", "recovered_date")]
    return (stretches.groupBy("ticker").agg(deepest.alias("deepest"))
            .select("ticker", "deepest.fall", *dates))


def changed_returns(old: DataFrame, new: DataFrame) -> DataFrame:
    """``ticker, date, change, old_ctsr, new_ctsr``: what turns one table of returns into another.

    ``change`` is 'added', 'removed' or 'changed'; rows that stay the same are left out.
    """
    before = old.select("ticker", "date", F.col("ctsr").alias("old_ctsr"), F.lit(True).alias("_old"))
    after = new.select("ticker", "date", F.col("ctsr").alias("new_ctsr"), F.lit(True).alias("_new"))
    apart = F.abs(F.col("old_ctsr") - F.col("new_ctsr")) > SAME_RETURN * F.greatest(
        F.abs("old_ctsr"), F.abs("new_ctsr"))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(apart, "changed"))
    return (before.join(after, ["ticker", "date"], "full")
            .select("ticker", "date", change.alias("change"), "old_ctsr", "new_ctsr")
            .where("change IS NOT NULL"))
