"""The tick path as streaming queries joined by topics.

1. ``publish_prices``: raw topic -> drop oversize, malformed and incomplete
   messages -> (optionally) keep watched tickers -> price topic, as JSON
   ``{time, ticker, price}`` keyed by ticker.  Every valid tick is forwarded,
   warm-up ticks included.
2. ``publish_forecasts``: price topic -> count window that goes on from the last
   batch -> next-price forecast -> prediction topic.
3. ``store_points``: price and prediction topics, in one subscription -> tagged
   points -> point store, kept by day.
4. ``roll_up_bars``: price topic -> one-minute bars per ticker, in their own store.
5. ``judge_forecasts``: price and prediction topics, in one subscription -> what acting
   on the forecasts would have brought, per ticker.

Each stage has its own checkpoint, and what it writes counts once however often a
batch is tried.  So stopping and restarting any stage at any point changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketflow.functions.forecast import next_price_from_window
from marketflow.functions.ticks import MAX_PAYLOAD_BYTES, encode_tick
from marketflow.operators.messages import decode_ticks
from marketflow.operators.minute_bars import partial_bars
from marketflow.operators.points import PREDICTION, PRICE, to_points
from marketflow.operators.universe import restrict_to_watchlist
from marketflow.schemas import TICKS
from marketflow.sources import ledger
from marketflow.sources.minute_bars import add_bars
from marketflow.sources.points import write_points
from marketflow.streaming.backtest import add_forecasts, add_prices
from marketflow.streaming.count_window import TICK_COLUMNS, last_n_prices
from marketflow.streaming.topics import RECORDS_PER_STEP, follow, publish, read_range


@dataclass(frozen=True)
class TickPaths:
    """Where one deployment of the tick path keeps its topics, points and checkpoints."""
    root: str

    def checkpoint(self, stage: str) -> str:
        return f"{self.root}/checkpoints/{stage}"


def as_topic_records(ticks: DataFrame) -> DataFrame:
    """Ticks as topic records: the source offset, the ticker as key and the JSON tick."""
    return ticks.select("msg_offset", F.col("ticker").alias("key"),
                        encode_tick("ts", "ticker", "price").alias("payload"))


def publish_prices(raw: DataFrame, paths: TickPaths, watchlist: DataFrame | None = None,
                   max_bytes: int = MAX_PAYLOAD_BYTES,
                   records_per_step: int = RECORDS_PER_STEP) -> StreamingQuery:
    """Forward every valid raw tick to the price topic."""
    def forward(batch: DataFrame, number: int) -> None:
        ticks = decode_ticks(batch, max_bytes)
        if watchlist is not None:
            ticks = restrict_to_watchlist(ticks, watchlist)
        records = ticks.select("msg_offset", F.col("ticker").alias("key"), "ts", "price",
                               encode_tick("ts", "ticker", "price").alias("payload"))
        publish(records, paths.root, PRICE, f"raw {number}", records_per_step)

    return (raw.writeStream.foreachBatch(forward)
            .option("checkpointLocation", paths.checkpoint("prices"))
            .trigger(availableNow=True).start())


def publish_forecasts(spark: SparkSession, paths: TickPaths, n: int = 3) -> StreamingQuery:
    """Forecast each ticker's next price from its last ``n`` ticks into the prediction topic.

    A part of that topic also holds the ticks at its edge, without a payload: the
    state from which the next step goes on, entered together with the forecasts.
    """
    def forecast(entry: ledger.Entry, source: str) -> None:
        ticks = read_range(spark, entry).withColumnRenamed("key", "ticker")
        before = ledger.parts(ledger.entries(spark, paths.root), PREDICTION)
        if any(e.source == source for e in before):
            return
        edge = spark.createDataFrame([], TICKS)
        if before:
            edge = (spark.read.parquet(before[-1].path).where("edge")
                    .withColumnRenamed("key", "ticker").select(*TICK_COLUMNS))
        windows = last_n_prices(ticks, edge, n, count=entry.rows).withColumn(
            "forecast", next_price_from_window("prices", n))
        payload = F.when(F.col("forecast").isNotNull(), encode_tick("ts", "ticker", "forecast"))
        publish(windows.withColumn("payload", payload).withColumnRenamed("ticker", "key"),
                paths.root, PREDICTION, source)

    return follow(spark, paths.root, [PRICE], paths.checkpoint("forecasts"), forecast)


def store_points(spark: SparkSession, paths: TickPaths,
                 precision: str = "second") -> StreamingQuery:
    """Append price and forecast points to the point store."""
    def store(entry: ledger.Entry, source: str) -> None:
        value = {PRICE: "price", PREDICTION: "forecast"}[entry.name]
        ticks = (read_range(spark, entry).where(F.col(value).isNotNull())
                 .select("msg_offset", "ts", F.col("key").alias("ticker"),
                         F.col(value).alias("price")))
        write_points(to_points(ticks, entry.name, precision), paths.root, source)

    return follow(spark, paths.root, [PRICE, PREDICTION], paths.checkpoint("points"), store)


def roll_up_bars(spark: SparkSession, paths: TickPaths) -> StreamingQuery:
    """Add every price tick to the bar of its ticker and minute, however late it arrives."""
    def roll_up(entry: ledger.Entry, source: str) -> None:
        ticks = read_range(spark, entry).withColumnRenamed("key", "ticker").select(*TICK_COLUMNS)
        add_bars(partial_bars(ticks), paths.root, source)

    return follow(spark, paths.root, [PRICE], paths.checkpoint("bars"), roll_up)


def judge_forecasts(spark: SparkSession, paths: TickPaths) -> StreamingQuery:
    """Compare every forecast with the price that came next, as soon as both are known."""
    def judge(entry: ledger.Entry, source: str) -> None:
        records = read_range(spark, entry).withColumnRenamed("key", "ticker")
        if entry.name == PRICE:
            add_prices(records, paths.root, source, entry.rows)
        else:
            add_forecasts(records.where("forecast IS NOT NULL"), paths.root, source, entry.low,
                          entry.high)

    return follow(spark, paths.root, [PRICE, PREDICTION], paths.checkpoint("backtest"), judge)


def run_tick_pipeline(spark: SparkSession, raw: DataFrame, paths: TickPaths, n: int = 3,
                      watchlist: DataFrame | None = None, precision: str = "second",
                      stages: tuple[str, ...] = ("prices", "forecasts", "points"),
                      records_per_step: int = RECORDS_PER_STEP) -> None:
    """Process everything the raw stream holds now through the chosen stages, in order.

    Each stage resumes from its checkpoint, so calling this again after more
    messages arrive continues where the last call stopped.
    """
    ledger.create(spark, paths.root)
    for stage in stages:
        if stage == "prices":
            query = publish_prices(raw, paths, watchlist, records_per_step=records_per_step)
        elif stage == "forecasts":
            query = publish_forecasts(spark, paths, n)
        elif stage == "points":
            query = store_points(spark, paths, precision)
        elif stage == "bars":
            query = roll_up_bars(spark, paths)
        elif stage == "backtest":
            query = judge_forecasts(spark, paths)
        else:
            raise ValueError(f"unknown stage {stage!r}")
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
