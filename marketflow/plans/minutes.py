"""Jobs over the watched symbols' minute closes: unpivoting, replay as ticks, replayed forecasts.

The replay is the tick producer's offline mode: the wide minute table is
read cell by cell in time order, missing prices are skipped and each price
is published to the raw price topic as a JSON tick stamped with its minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.ticks import encode_tick
from marketflow.operators import messages, minutes
from marketflow.session import new_work_dir
from marketflow.sources.tables import table_path
from marketflow.sources.topics import publish_records, read_topic

WINDOW_SIZE = 3
INTRADAY_START = "2026-10-27 14:00:00"
INTRADAY_END = "2026-10-29 14:00:00"


def watch_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide minute-close table: ``ts`` and one price column per watched symbol."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(tables_dir, "watch_minutes"))


def unpivot_watch_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ts, ticker, price``: one row per minute and watched symbol, NULL and NaN kept."""
    return minutes.unpivot_minutes(watch_minutes(spark, tables_dir)).select("ts", "ticker", "price")


def intraday_comparison(spark: SparkSession, tables_dir: str, start: str = INTRADAY_START,
                        end: str = INTRADAY_END) -> DataFrame:
    """How each watched symbol moved between two instants, as growth of 1.0."""
    return minutes.intraday_growth(watch_minutes(spark, tables_dir), start, end)


def replay_watch_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the minute closes to the raw price topic; ``seq, ts, ticker, price`` as published.

    Each tick's offset in the topic is its place in the replay, and the rows
    are returned as decoded back from the topic.
    """
    ticks = minutes.replay_ticks(watch_minutes(spark, tables_dir))
    topic = new_work_dir(spark, "replay_topic")
    publish_records(ticks.select(F.col("seq").alias("msg_offset"), F.col("ticker").alias("key"),
                                 encode_tick("ts", "ticker", "price").alias("payload")), topic)
    decoded = messages.decode_ticks(read_topic(spark, topic))
    return decoded.select(F.col("msg_offset").alias("seq"), "ts", "ticker", "price")


def replay_forecast_points(spark: SparkSession, tables_dir: str,
                           n: int = WINDOW_SIZE) -> DataFrame:
    """``type, ticker, ts, price``: a price row per replayed tick and a forecast per full window."""
    ticks = minutes.replay_ticks(watch_minutes(spark, tables_dir))
    return minutes.replay_forecast_points(ticks, n)


# DuckDB SQL of the jobs above.  The price columns are read in table order
# from the catalog, so the SQL holds for any set of watched symbols.
CELLS_CTE = """
cols AS (
  SELECT column_name AS name, ordinal_position AS pos FROM information_schema.columns
  WHERE table_name = 'watch_minutes' AND column_name <> 'ts'
),
cells AS (
  SELECT u.ts, replace(u.name, '_', '.') AS ticker, u.price, cols.pos
  FROM (FROM watch_minutes
        UNPIVOT INCLUDE NULLS (price FOR name IN (COLUMNS(* EXCLUDE (ts))))) u
  JOIN cols ON cols.name = u.name
)"""

UNPIVOT_WATCH_MINUTES_SQL = f"WITH {CELLS_CTE}\nSELECT ts, ticker, price FROM cells"

INTRADAY_COMPARISON_SQL = f"""WITH {CELLS_CTE}
SELECT ts, ticker, price,
       price / nullif(first_value(price) OVER (PARTITION BY ticker ORDER BY ts), 0) AS growth
FROM cells WHERE isfinite(price)
  AND ts >= TIMESTAMP '{INTRADAY_START}' AND ts < TIMESTAMP '{INTRADAY_END}'"""

REPLAY_WATCH_MINUTES_SQL = f"""WITH {CELLS_CTE}
SELECT row_number() OVER (ORDER BY ts, pos) AS seq, ts, ticker, price FROM cells
WHERE price IS NOT NULL AND NOT isnan(price)"""

REPLAY_FORECAST_POINTS_SQL = f"""WITH t AS ({REPLAY_WATCH_MINUTES_SQL}),
w AS (
  SELECT ticker, ts, price,
         lag(price, 1) OVER (PARTITION BY ticker ORDER BY seq) AS p1,
         lag(price, 2) OVER (PARTITION BY ticker ORDER BY seq) AS p2
  FROM t
)
SELECT 'price' AS type, ticker, ts, price FROM t
UNION ALL
SELECT 'prediction', ticker, ts, 3 * price - 3 * p1 + p2 FROM w WHERE p2 IS NOT NULL"""
