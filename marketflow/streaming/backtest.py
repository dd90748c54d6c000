"""Whether acting on the forecasts would have paid off, kept up to date from both topics.

A forecast can be judged once its tick has an outcome: the price then and the ticker's next
one.  Prices and forecasts come in any order, so each side is kept for the other: the
outcomes in parts, and the forecasts that still wait for theirs, which are few once the
prices are ahead.  What has been judged is one row of totals for each ticker.  A step
enters all three in the ledger at once, so one that is tried again counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators.sequences import lead_name, with_neighbors
from marketflow.sources import ledger

OUTCOMES, WAITING, SCORES = "outcomes", "waiting_forecasts", "forecast_scores"
OUTCOME_SCHEMA = "ticker string, msg_offset long, price double, next double"
FORECAST_SCHEMA = "ticker string, msg_offset long, forecast double, price double, next double"
SCORE_SCHEMA = "ticker string, forecasts long, rises long, hits long, growth double"
# Prices less than this apart are level.
LEVEL = 1e-6


def direction(value: Column, now: Column) -> Column:
    """1 where ``value`` is above ``now``, -1 where it is below and 0 where they are level."""
    return F.when(F.abs(value - now) < LEVEL, 0.0).otherwise(F.signum(value - now))


def score(judged: DataFrame) -> DataFrame:
    """``ticker, forecasts, rises, hits, growth`` from forecasts with ``price`` and ``next``.

    ``growth`` is what 1.0 becomes if it is in the stock from each forecast of a rise to the
    next price, and idle otherwise.
    """
    now = F.col("price")
    said, came = direction(F.col("forecast"), now), direction(F.col("next"), now)
    return judged.groupBy("ticker").agg(
        F.count("*").alias("forecasts"), F.count_if(said > 0).alias("rises"),
        F.count_if(said == came).alias("hits"),
        F.coalesce(F.product(F.when((said > 0) & (now != 0), F.col("next") / now)),
                   F.lit(1.0)).alias("growth"))


def _read(spark: SparkSession, schema: str, paths: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _between(outcomes: DataFrame, low: int | None, high: int | None) -> DataFrame:
    return outcomes.where(F.col("msg_offset").between(F.lit(low), F.lit(high)))


def _last(spark: SparkSession, schema: str, found: list[ledger.Entry], name: str) -> DataFrame:
    return _read(spark, schema, [e.path for e in ledger.parts(found, name)[-1:]])


def read_scores(spark: SparkSession, root: str) -> DataFrame:
    """The totals of all forecasts judged so far, one row for each ticker."""
    return _last(spark, SCORE_SCHEMA, ledger.entries(spark, root), SCORES)


def add_prices(ticks: DataFrame, root: str, source: str, count: int | None = None) -> None:
    """Take in a step of prices: ``ticker, msg_offset, price``, once for each ``source``.

    A ticker's prices must come in rising offset order from step to step.  Its last one has
    no outcome yet and is carried from part to part until it does.  ``count`` is about the
    number of prices, if it is known.
    """
    spark = ticks.sparkSession
    found = ledger.entries(spark, root)
    if _done(found, source):
        return
    columns = ["ticker", "msg_offset", "price"]
    edge = _last(spark, OUTCOME_SCHEMA, found, OUTCOMES).where("next IS NULL")
    path = ledger.new_part(root, OUTCOMES)
    # In order of offset, so that a reader of one range skips most of a later part.
    near = with_neighbors(ticks.select(*columns).union(edge.select(*columns)), ["ticker"],
                          ["msg_offset"], ["price"], leads=1, rows=count)
    seen = ledger.write_part(near.withColumnRenamed(lead_name("price", 1), "next")
                             .sortWithinPartitions("msg_offset"), path, F.col("msg_offset"))
    outcomes = _read(spark, OUTCOME_SCHEMA, [path])
    held = ledger.parts(found, WAITING)[-1:]
    if not held:
        outcomes = _between(outcomes, None, None)  # no forecast waits for one
    elif held[0].rows is not None:  # older entries don't say which offsets wait
        outcomes = _between(outcomes, held[0].low, held[0].high)
    waiting = _last(spark, FORECAST_SCHEMA, found, WAITING).where("next IS NULL")
    _judge(waiting, outcomes, None, root, source, found,
           [ledger.Entry(OUTCOMES, path, **seen)])


def add_forecasts(forecasts: DataFrame, root: str, source: str, low: int, high: int) -> None:
    """Take in a step of forecasts: ``ticker, msg_offset, forecast``, once for each ``source``.

    ``low`` and ``high`` bound their offsets.
    """
    spark = forecasts.sparkSession
    found = ledger.entries(spark, root)
    if _done(found, source):
        return
    paths = [e.path for e in ledger.parts(found, OUTCOMES) if e.low <= high and e.high >= low]
    outcomes = _between(_read(spark, OUTCOME_SCHEMA, paths), low, high)
    waiting = _last(spark, FORECAST_SCHEMA, found, WAITING).where("next IS NULL")
    _judge(forecasts, outcomes, waiting, root, source, found, [])


def _done(found: list[ledger.Entry], source: str) -> bool:
    return any(e.name == SCORES and e.source == source for e in found)


def _judge(forecasts: DataFrame, outcomes: DataFrame, others: DataFrame | None, root: str,
           source: str, found: list[ledger.Entry], new: list[ledger.Entry]) -> None:
    """Join forecasts with their outcomes, add up those that have one and keep the rest waiting."""
    spark = forecasts.sparkSession
    joined = (forecasts.select("ticker", "msg_offset", "forecast")
              .join(outcomes.where("next IS NOT NULL"), ["ticker", "msg_offset"], "left"))
    waiting, scores = ledger.new_part(root, WAITING), ledger.new_part(root, SCORES)
    seen = ledger.write_part(joined if others is None else joined.unionByName(others), waiting,
                             F.when(F.col("next").isNull(), F.col("msg_offset")))
    judged = _read(spark, FORECAST_SCHEMA, [waiting]).where("next IS NOT NULL")
    (_last(spark, SCORE_SCHEMA, found, SCORES).unionByName(score(judged)).groupBy("ticker")
     .agg(*[F.sum(c).alias(c) for c in ("forecasts", "rises", "hits")],
          F.product("growth").alias("growth")).write.parquet(scores))
    ledger.commit(spark, root, [*new, ledger.Entry(WAITING, waiting, **seen),
                                ledger.Entry(SCORES, scores, source)])
