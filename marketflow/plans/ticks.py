"""Batch jobs over the stored raw price messages: decoding, quarantine, windows and forecasts.

These read the raw topic's table directly and give the same rows as the
streaming jobs in :mod:`marketflow.plans.streams`, so they serve as backfill
and as a check of the stream.  The point store can also be backfilled from
them and read as it answers queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.operators import forecast, messages, points, universe
from marketflow.session import new_work_dir
from marketflow.sources.points import read_points, write_points
from marketflow import schemas
from marketflow.sources.stages import read_stage, write_quarantine, write_stage
from marketflow.sources.tables import read_table

WINDOW_SIZE = 3
WATCHLIST_SIZE = 20


def valid_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decode_ticks(read_table(spark, tables_dir, "price_messages"))


def ticks_stage(spark: SparkSession, tables_dir: str, watch_n: int | None = None) -> DataFrame:
    """The valid ticks decoded once and stored as a narrow typed stage, then read back.

    The sequence jobs read their input several times (block statistics,
    per-block windows, the rows that cross block edges); reading the stage
    instead of the raw messages parses every payload once.  With ``watch_n``,
    only ticks of that many index members are kept.
    """
    path = new_work_dir(spark, "valid_ticks")
    write_stage(watchlist_ticks(spark, tables_dir, watch_n) if watch_n
                else valid_ticks(spark, tables_dir), path)
    return read_stage(spark, path, schemas.TICKS)


def decode_price_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msg_offset, ts, ticker, price`` for every message that is a valid tick."""
    return valid_ticks(spark, tables_dir)


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msg_offset, reason`` for every message that is not a valid tick, from the quarantine."""
    rejects = messages.message_rejects(read_table(spark, tables_dir, "price_messages"))
    path = new_work_dir(spark, "message_rejects")
    write_quarantine(rejects, path)
    return read_stage(spark, path)


def watchlist_ticks(spark: SparkSession, tables_dir: str, n: int = WATCHLIST_SIZE) -> DataFrame:
    """Valid ticks of the first ``n`` index members only, tickers compared exactly."""
    watch = universe.index_watchlist(read_table(spark, tables_dir, "index_members"), n)
    return universe.restrict_to_watchlist(valid_ticks(spark, tables_dir), watch)


def recent_price_windows(spark: SparkSession, tables_dir: str, n: int = WINDOW_SIZE) -> DataFrame:
    """``msg_offset, ts, ticker, prices``: each tick's last ``n`` prices of its ticker."""
    return forecast.recent_price_windows(ticks_stage(spark, tables_dir), n)


def forecast_batch(spark: SparkSession, tables_dir: str, n: int = WINDOW_SIZE) -> DataFrame:
    """``msg_offset, ts, ticker, price``: the next-price forecast made at each full window."""
    return forecast.forecast_batch(ticks_stage(spark, tables_dir), n)


def forecast_vs_actual(spark: SparkSession, tables_dir: str, n: int = WINDOW_SIZE) -> DataFrame:
    """Each forecast beside the price that came next for its ticker, and the error."""
    return forecast.forecast_vs_actual(ticks_stage(spark, tables_dir), n)


def forecast_accuracy(spark: SparkSession, tables_dir: str, n: int = WINDOW_SIZE) -> DataFrame:
    """Per ticker: forecasts that had a next price, mean, largest and RMS absolute error,
    and mean error relative to the actual price; a measure for choosing the window size."""
    return forecast.forecast_accuracy(forecast.forecast_vs_actual(ticks_stage(spark, tables_dir), n))


def forecast_model_comparison(spark: SparkSession, tables_dir: str,
                              n: int = WINDOW_SIZE) -> DataFrame:
    """Per ticker, how the polynomial forecast and a straight line through the same prices err."""
    return forecast.compare_models(ticks_stage(spark, tables_dir), n)


def watchlist_dashboard(spark: SparkSession, tables_dir: str, n: int = WINDOW_SIZE,
                        watch_n: int = WATCHLIST_SIZE) -> DataFrame:
    """Each watched stock's newest price, its growth that day and its next-price forecast."""
    ticks = ticks_stage(spark, tables_dir, watch_n)
    latest = points.latest_points(points.merge_points(ticks, forecast.forecast_batch(ticks, n)))
    watch = universe.index_watchlist(read_table(spark, tables_dir, "index_members"), watch_n)
    return points.dashboard(latest, watch)


def backfill_points(spark: SparkSession, tables_dir: str, path: str, n: int = WINDOW_SIZE,
                    precision: str = "second") -> None:
    """Write the price and forecast points of all stored messages into a point store."""
    ticks = ticks_stage(spark, tables_dir)
    write_points(points.merge_points(ticks, forecast.forecast_batch(ticks, n), precision), path)


def _latest(spark: SparkSession, tables_dir: str, precision: str) -> DataFrame:
    path = new_work_dir(spark, "points")
    backfill_points(spark, tables_dir, path)
    return points.latest_points(read_points(spark, path), precision)


def latest_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The point store read at second precision: the last write per series and second."""
    return _latest(spark, tables_dir, "second")


def latest_points_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The point store read at hour precision: the last write per series and hour."""
    return _latest(spark, tables_dir, "hour")


# DuckDB SQL of the jobs above, over the ``price_messages`` and
# ``index_members`` tables, with the default window of 3 prices.  DuckDB's
# JSON reader rejects a bare NaN token, which counts here as a number that is
# not finite, so the token is read as null before the type checks.
MESSAGE_CHECKS_CTE = r"""
parsed AS (
  SELECT msg_offset, payload,
         regexp_replace(payload, ':\s*-?NaN\s*([,}])', ': null\1', 'g') AS doc
  FROM price_messages
),
checked AS (
  SELECT msg_offset,
         CASE WHEN payload IS NULL THEN 'empty'
              WHEN strlen(payload) > 1000000 THEN 'oversize'
              WHEN NOT json_valid(doc) OR json_type(doc) <> 'OBJECT' THEN 'bad_json'
              WHEN coalesce(json_type(doc, '$.time'), 'NULL')
                   NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'no_time'
              WHEN coalesce(json_type(doc, '$.ticker'), 'NULL') <> 'VARCHAR' THEN 'no_ticker'
              WHEN coalesce(json_type(doc, '$.price'), 'NULL')
                   NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR NOT isfinite(CAST(json_extract_string(doc, '$.price') AS DOUBLE))
                THEN 'no_price'
         END AS reason,
         doc
  FROM parsed
),
ticks AS (
  SELECT msg_offset,
         make_timestamp(CAST(CAST(json_extract_string(doc, '$.time') AS DECIMAL(38, 9))
                             * 1000000 AS BIGINT)) AS ts,
         json_extract_string(doc, '$.ticker') AS ticker,
         CAST(json_extract_string(doc, '$.price') AS DOUBLE) AS price
  FROM checked WHERE reason IS NULL
),
windows AS (
  SELECT msg_offset, ts, ticker, price,
         lag(price, 1) OVER w AS p1, lag(price, 2) OVER w AS p2,
         lead(msg_offset) OVER w AS next_offset, lead(price) OVER w AS next_price
  FROM ticks WINDOW w AS (PARTITION BY ticker ORDER BY msg_offset)
),
forecasts AS (
  SELECT msg_offset, ts, ticker, 3 * price - 3 * p1 + p2 AS price, next_offset, next_price
  FROM windows WHERE p2 IS NOT NULL
),
points AS (
  SELECT 'telegraf' AS measurement, 'price' AS type, ticker, ts, price, msg_offset FROM ticks
  UNION ALL
  SELECT 'telegraf', 'prediction', ticker, ts, price, msg_offset FROM forecasts
),
watch AS (SELECT symbol FROM index_members ORDER BY seq LIMIT 20)"""

DECODE_PRICE_MESSAGES_SQL = (f"WITH {MESSAGE_CHECKS_CTE}\n"
                             "SELECT msg_offset, ts, ticker, price FROM ticks")

MESSAGE_REJECTS_SQL = (f"WITH {MESSAGE_CHECKS_CTE}\n"
                       "SELECT msg_offset, reason FROM checked WHERE reason IS NOT NULL")

WATCHLIST_TICKS_SQL = (f"WITH {MESSAGE_CHECKS_CTE}\n"
                       "SELECT msg_offset, ts, ticker, price FROM ticks "
                       "WHERE ticker IN (SELECT symbol FROM watch)")

RECENT_PRICE_WINDOWS_SQL = (f"WITH {MESSAGE_CHECKS_CTE}\n"
                            "SELECT msg_offset, ts, ticker, [p2, p1, price] AS prices "
                            "FROM windows WHERE p2 IS NOT NULL")

FORECAST_BATCH_SQL = (f"WITH {MESSAGE_CHECKS_CTE}\n"
                      "SELECT msg_offset, ts, ticker, price FROM forecasts")

FORECAST_VS_ACTUAL_SQL = (f"WITH {MESSAGE_CHECKS_CTE}\n"
                          "SELECT msg_offset, ticker, price AS forecast, next_offset, "
                          "next_price AS actual, next_price - price AS error FROM forecasts")

FORECAST_ACCURACY_SQL = (f"WITH {MESSAGE_CHECKS_CTE}\n"
                         "SELECT ticker, count(*) AS forecasts, "
                         "avg(abs(next_price - price)) AS mean_abs_error, "
                         "max(abs(next_price - price)) AS max_abs_error, "
                         "sqrt(avg((next_price - price) * (next_price - price))) AS rms_error, "
                         "avg(CASE WHEN next_price <> 0 "
                         "THEN abs(next_price - price) / abs(next_price) END) AS mean_rel_error "
                         "FROM forecasts WHERE next_price IS NOT NULL GROUP BY ticker")

TICK_POINTS_SQL = (f"WITH {MESSAGE_CHECKS_CTE}\n"
                   "SELECT measurement, type, ticker, date_trunc('second', ts) AS ts, price, "
                   "msg_offset FROM points")

WATCHLIST_POINTS_SQL = (f"WITH {MESSAGE_CHECKS_CTE}\n"
                        "SELECT measurement, type, ticker, date_trunc('second', ts) AS ts, price, "
                        "msg_offset FROM points WHERE ticker IN (SELECT symbol FROM watch)")


def latest_points_sql(precision: str = "second") -> str:
    """DuckDB SQL of the point store read at ``precision``: last write per series and time."""
    return (f"WITH {MESSAGE_CHECKS_CTE}\n"
            f"SELECT measurement, type, ticker, date_trunc('{precision}', ts) AS ts, "
            "arg_max(price, msg_offset) AS price FROM points GROUP BY ALL")


LATEST_POINTS_SQL = latest_points_sql("second")
LATEST_POINTS_HOURLY_SQL = latest_points_sql("hour")

FORECAST_MODEL_COMPARISON_SQL = f"""WITH {MESSAGE_CHECKS_CTE},
errors AS (
  SELECT ticker, 3 * price - 3 * p1 + p2 - next_price AS polynomial,
         (4 * price + p1 - 2 * p2) / 3 - next_price AS linear
  FROM windows WHERE p2 IS NOT NULL AND next_price IS NOT NULL
),
rms AS (
  SELECT ticker, count(*) AS forecasts, sqrt(avg(polynomial * polynomial)) AS polynomial,
         sqrt(avg(linear * linear)) AS linear
  FROM errors GROUP BY ticker
)
SELECT ticker, forecasts, CASE WHEN polynomial < 1e-9 THEN 0 ELSE polynomial END,
       CASE WHEN linear < 1e-9 THEN 0 ELSE linear END
FROM rms"""

WATCHLIST_DASHBOARD_SQL = f"""WITH {MESSAGE_CHECKS_CTE},
latest AS (
  SELECT type, ticker, date_trunc('second', ts) AS ts, arg_max(price, msg_offset) AS price
  FROM points GROUP BY ALL
),
newest AS (
  SELECT ticker, max(ts) AS ts, arg_max(price, ts) AS price FROM latest
  WHERE type = 'price' GROUP BY ticker
),
opened AS (
  SELECT n.ticker, arg_min(l.price, l.ts) AS first
  FROM newest n JOIN latest l ON l.ticker = n.ticker AND l.type = 'price'
    AND CAST(l.ts AS DATE) = CAST(n.ts AS DATE)
  GROUP BY n.ticker
),
predicted AS (
  SELECT ticker, arg_max(price, ts) AS forecast FROM latest WHERE type = 'prediction' GROUP BY ticker
)
SELECT row_number() OVER (ORDER BY m.seq) AS position, m.symbol, n.ts, n.price,
       n.price / nullif(o.first, 0) AS day_growth, p.forecast
FROM (FROM index_members ORDER BY seq LIMIT 20) m
LEFT JOIN newest n ON n.ticker = m.symbol LEFT JOIN opened o ON o.ticker = m.symbol
LEFT JOIN predicted p ON p.ticker = m.symbol"""
