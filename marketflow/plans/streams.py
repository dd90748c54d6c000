"""Streaming jobs over the raw price topic, run to completion of what the topic holds now.

Each job subscribes to the raw messages as a stream, runs the stages of the
tick path (:mod:`marketflow.streaming.pipeline`) with ``availableNow``
triggers into a fresh deployment folder below the shared checkpoint folder,
and returns what its final sink stored.  Running a job again on the same
folder resumes from the checkpoints, so nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators import messages, universe
from marketflow.operators.points import PREDICTION, PRICE
from marketflow.session import new_work_dir
from marketflow.sources.minute_bars import read_bars
from marketflow.sources.points import compact_points as merge_point_files
from marketflow.sources.points import day_files, read_points
from marketflow.sources.tables import read_table, read_table_stream
from marketflow.sources.topics import read_topic, write_topic_stream
from marketflow.plans.ticks import (DECODE_PRICE_MESSAGES_SQL, FORECAST_BATCH_SQL,
                                    MESSAGE_CHECKS_CTE, TICK_POINTS_SQL, WATCHLIST_POINTS_SQL)
from marketflow.streaming import topics
from marketflow.streaming.backtest import read_scores
from marketflow.streaming.pipeline import TickPaths, as_topic_records, run_tick_pipeline

WINDOW_SIZE = 3
WATCHLIST_SIZE = 20


def raw_messages_stream(spark: SparkSession, tables_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw price messages table as a stream of appended files."""
    return read_table_stream(spark, tables_dir, "price_messages", max_files_per_trigger)


def topic_ticks(spark: SparkSession, paths: TickPaths, topic: str) -> DataFrame:
    """Everything a topic of a deployment holds, decoded into ``msg_offset, ts, ticker, price``."""
    return messages.decode_ticks(topics.read_topic(spark, paths.root, topic))


def run_deployment(spark: SparkSession, tables_dir: str, paths: TickPaths,
                   stages: tuple[str, ...], n: int = WINDOW_SIZE,
                   watch_n: int | None = None) -> None:
    """Run the chosen stages of the tick path over the raw topic into ``paths``."""
    watchlist = None
    if watch_n is not None:
        watchlist = universe.index_watchlist(read_table(spark, tables_dir, "index_members"),
                                             watch_n)
    run_tick_pipeline(spark, raw_messages_stream(spark, tables_dir), paths, n,
                      watchlist=watchlist, stages=stages)


def forward_prices_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republish every valid raw tick to the price topic; returns the topic's ticks."""
    paths = TickPaths(new_work_dir(spark, "ticks"))
    run_deployment(spark, tables_dir, paths, ("prices",))
    return topic_ticks(spark, paths, PRICE)


def forecast_stream(spark: SparkSession, tables_dir: str, n: int = WINDOW_SIZE) -> DataFrame:
    """Forecast each ticker's next price in checkpointed state; returns the prediction topic."""
    paths = TickPaths(new_work_dir(spark, "ticks"))
    run_deployment(spark, tables_dir, paths, ("prices", "forecasts"), n)
    return topic_ticks(spark, paths, PREDICTION)


def tick_points_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole streaming job: raw ticks to price and forecast points in the point store."""
    paths = TickPaths(new_work_dir(spark, "ticks"))
    run_deployment(spark, tables_dir, paths, ("prices", "forecasts", "points"))
    return read_points(spark, paths.root)


def compact_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole streaming job, merge the files of finished days and count what each day holds."""
    paths = TickPaths(new_work_dir(spark, "ticks"))
    run_deployment(spark, tables_dir, paths, ("prices", "forecasts", "points"))
    merge_point_files(spark, paths.root)
    return day_files(spark, paths.root)


def watchlist_points_stream(spark: SparkSession, tables_dir: str,
                            watch_n: int = WATCHLIST_SIZE) -> DataFrame:
    """Points of the watched index members only, as the dashboard shows them."""
    paths = TickPaths(new_work_dir(spark, "watched_ticks"))
    run_deployment(spark, tables_dir, paths, ("prices", "forecasts", "points"), watch_n=watch_n)
    return read_points(spark, paths.root)


def minute_bars_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll the valid ticks up into one-minute bars per ticker; returns the stored bars."""
    paths = TickPaths(new_work_dir(spark, "ticks"))
    run_deployment(spark, tables_dir, paths, ("prices", "bars"))
    return read_bars(spark, paths.root)


def forecast_backtest_stream(spark: SparkSession, tables_dir: str,
                             n: int = WINDOW_SIZE) -> DataFrame:
    """Judge the forecasts by the prices that followed; returns each ticker's totals.

    ``growth`` is what 1.0 becomes when it is in the stock only after forecasts of a rise.
    """
    paths = TickPaths(new_work_dir(spark, "ticks"))
    run_deployment(spark, tables_dir, paths, ("prices", "forecasts", "backtest"), n)
    return read_scores(spark, paths.root)


def quotes_to_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish live quotes as ticks to the raw price topic; returns the topic's ticks.

    The arrival time stands in for a missing quote time, so a restart gives the same ticks.
    """
    root = new_work_dir(spark, "quotes")
    ticks = messages.quotes_to_ticks(raw_messages_stream(spark, tables_dir))
    write_topic_stream(as_topic_records(ticks), f"{root}/topic",
                       f"{root}/checkpoint").awaitTermination()
    return messages.decode_ticks(read_topic(spark, f"{root}/topic"))


# DuckDB SQL of the streaming jobs' final tables: the stream gives the same
# rows as the batch jobs over everything the raw topic holds.
FORWARD_PRICES_STREAM_SQL = DECODE_PRICE_MESSAGES_SQL
FORECAST_STREAM_SQL = FORECAST_BATCH_SQL
TICK_POINTS_STREAM_SQL = TICK_POINTS_SQL
COMPACT_POINTS_COUNTS_SQL = f"""
SELECT CAST(ts AS DATE) AS day, count(*) FILTER (type = 'price') AS prices,
       count(*) FILTER (type = 'prediction') AS predictions
FROM ({TICK_POINTS_SQL}) GROUP BY day
"""
WATCHLIST_POINTS_STREAM_SQL = WATCHLIST_POINTS_SQL
MINUTE_BARS_STREAM_SQL = f"""
SELECT ticker, date_trunc('minute', ts) AS minute, arg_min(price, (ts, msg_offset)) AS open,
       max(price) AS high, min(price) AS low, arg_max(price, (ts, msg_offset)) AS close,
       count(*) AS ticks
FROM ({DECODE_PRICE_MESSAGES_SQL}) GROUP BY ALL
"""
FORECAST_BACKTEST_STREAM_SQL = f"""
WITH {MESSAGE_CHECKS_CTE},
judged AS (
  SELECT ticker, price AS now, next_price AS next, 3 * price - 3 * p1 + p2 AS forecast
  FROM windows WHERE p2 IS NOT NULL AND next_price IS NOT NULL
),
sides AS (
  SELECT *, CASE WHEN abs(forecast - now) < 1e-6 THEN 0 ELSE sign(forecast - now) END AS said,
         CASE WHEN abs(next - now) < 1e-6 THEN 0 ELSE sign(next - now) END AS came
  FROM judged
)
SELECT ticker, count(*) AS forecasts, count(*) FILTER (said > 0) AS rises,
       count(*) FILTER (said = came) AS hits,
       coalesce(product(next / now) FILTER (said > 0 AND now <> 0), 1.0) AS growth
FROM sides GROUP BY ticker
"""
