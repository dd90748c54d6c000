"""Time-series points: tagging prices and forecasts, and reading one value per series.

A point has a fixed measurement, the tags ``type`` ('price' or 'prediction')
and ``ticker``, the field ``price`` and the payload time cut to the store's
precision.  The store keeps every write; a reader sees, per series and
timestamp, the write with the highest message offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.bars import safe_ratio
from marketflow.functions.ticks import event_time
from marketflow.operators.universe import restrict_to_watchlist

MEASUREMENT = "telegraf"
PRICE = "price"
PREDICTION = "prediction"


def to_points(ticks: DataFrame, kind: str, precision: str = "second",
              measurement: str = MEASUREMENT) -> DataFrame:
    """Shape ticks or forecasts as points of type ``kind``; works on streams too."""
    return ticks.select(F.lit(measurement).alias("measurement"), F.lit(kind).alias("type"),
                        "ticker", event_time("ts", precision).alias("ts"), "price", "msg_offset")


def merge_points(prices: DataFrame, forecasts: DataFrame, precision: str = "second") -> DataFrame:
    """Price points and forecast points together; duplicates are kept."""
    return to_points(prices, PRICE, precision).unionByName(to_points(forecasts, PREDICTION, precision))


def latest_points(points: DataFrame, precision: str | None = None) -> DataFrame:
    """One value per (measurement, type, ticker, ts): the point with the highest offset.

    With ``precision`` the timestamps are first cut coarser (for example to
    the hour).  ``max_by`` aggregates partially on each executor, so a busy
    series costs one row per task before the shuffle.
    """
    ts = event_time("ts", precision) if precision else F.col("ts")
    return (points.withColumn("ts", ts)
            .groupBy("measurement", "type", "ticker", "ts")
            .agg(F.max_by("price", "msg_offset").alias("price")))


def dashboard(latest: DataFrame, watchlist: DataFrame) -> DataFrame:
    """``position, ticker, ts, price, day_growth, forecast`` for every watched ticker.

    ``latest`` has the columns of :func:`latest_points`.  ``day_growth`` is the
    newest price over the first one of its UTC day, null where that is 0.
    Newest goes by ``ts``; a ticker without points has nulls.
    """
    price_ts = F.when(F.col("type") == PRICE, F.col("ts"))
    forecast_ts = F.when(F.col("type") == PREDICTION, F.col("ts"))
    days = (restrict_to_watchlist(latest, watchlist)
            .groupBy("ticker", F.to_date("ts").alias("day"))
            .agg(F.max(price_ts).alias("ts"), F.max_by("price", price_ts).alias("price"),
                 F.min_by("price", price_ts).alias("first"),
                 F.max(forecast_ts).alias("forecast_ts"),
                 F.max_by("price", forecast_ts).alias("forecast")))
    newest = days.groupBy("ticker").agg(
        F.max_by(F.struct("ts", "price", safe_ratio("price", "first").alias("day_growth")), "ts")
        .alias("newest"), F.max_by("forecast", "forecast_ts").alias("forecast"))
    return watchlist.join(newest, "ticker", "left").select("position", "ticker", "newest.*",
                                                           "forecast")
