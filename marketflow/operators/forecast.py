"""Count windows over each ticker's ticks and next-price forecasts, in batch.

Each ticker's valid ticks are taken in message-offset order; a tick that is
at least the ``n``-th of its ticker has a window of its ticker's last ``n``
prices and a forecast.  These batch versions backfill stored messages and
give the same rows as the streaming job.  They use the skew-safe sequence
operator, so a ticker with a large share of all ticks is spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.forecast import linear_next_price, next_price_from_lags
from marketflow.operators.sequences import (DEFAULT_ROWS_PER_BLOCK, lag_name, lead_name,
                                            with_neighbors)


def _check_n(n: int) -> None:
    if n < 2:
        raise ValueError("the count window needs at least 2 prices")


def _lagged(ticks: DataFrame, n: int, leads: int, rows_per_block: int) -> DataFrame:
    values = ["price", "msg_offset"] if leads else ["price"]
    return with_neighbors(ticks, ["ticker"], ["msg_offset"], values, lags=n - 1,
                          leads=leads, rows_per_block=rows_per_block)


def recent_price_windows(ticks: DataFrame, n: int = 3,
                         rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``msg_offset, ts, ticker, prices``: the last ``n`` prices up to each tick, oldest first.

    A ticker's first ``n - 1`` ticks have no row.
    """
    _check_n(n)
    lagged = _lagged(ticks, n, 0, rows_per_block)
    prices = F.array(*[F.col(lag_name("price", j)) for j in range(n - 1, 0, -1)], F.col("price"))
    return (lagged.filter(F.col(lag_name("price", n - 1)).isNotNull())
            .select("msg_offset", "ts", "ticker", prices.alias("prices")))


def forecast_batch(ticks: DataFrame, n: int = 3,
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``msg_offset, ts, ticker, price``: the forecast made at each tick from its window.

    The row keeps the newest tick's offset, time and ticker; ``price`` is the
    extrapolated next price, unclamped.
    """
    _check_n(n)
    lagged = _lagged(ticks, n, 0, rows_per_block)
    newest_first = [F.col("price")] + [F.col(lag_name("price", j)) for j in range(1, n)]
    return (lagged.filter(F.col(lag_name("price", n - 1)).isNotNull())
            .select("msg_offset", "ts", "ticker", next_price_from_lags(newest_first).alias("price")))


def forecast_vs_actual(ticks: DataFrame, n: int = 3,
                       rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Each forecast with the price that came next for its ticker, and the error.

    ``next_offset``, ``actual`` and ``error`` (actual minus forecast) are NULL
    when the ticker has no later tick.
    """
    _check_n(n)
    lagged = _lagged(ticks, n, 1, rows_per_block)
    newest_first = [F.col("price")] + [F.col(lag_name("price", j)) for j in range(1, n)]
    forecast = next_price_from_lags(newest_first)
    return (lagged.filter(F.col(lag_name("price", n - 1)).isNotNull())
            .select("msg_offset", "ticker", forecast.alias("forecast"),
                    F.col(lead_name("msg_offset", 1)).alias("next_offset"),
                    F.col(lead_name("price", 1)).alias("actual"))
            .withColumn("error", F.col("actual") - F.col("forecast")))


def compare_models(ticks: DataFrame, n: int = 3,
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Per ticker, the RMS error of the polynomial and of a straight-line forecast.

    Only windows followed by a later tick of their ticker count.  Errors below
    1e-9 are rounding and given as 0.
    """
    _check_n(n)
    newest_first = [F.col("price")] + [F.col(lag_name("price", j)) for j in range(1, n)]
    actual = F.col(lead_name("price", 1))

    def rms(forecast: Column) -> Column:
        error = F.sqrt(F.avg((forecast - actual) * (forecast - actual)))
        return F.when(error < 1e-9, F.lit(0.0)).otherwise(error)

    return (_lagged(ticks, n, 1, rows_per_block)
            .where(newest_first[-1].isNotNull() & actual.isNotNull())
            .groupBy("ticker").agg(F.count("*").alias("forecasts"),
                                   rms(next_price_from_lags(newest_first)).alias("polynomial_rms"),
                                   rms(linear_next_price(newest_first)).alias("linear_rms")))


def forecast_accuracy(paired: DataFrame) -> DataFrame:
    """Per ticker, how far the forecasts fell from the price that came next.

    ``paired`` has the columns of :func:`forecast_vs_actual`.  Only forecasts
    followed by a later tick count; a ticker with none has no row.  The
    relative error divides by the actual price and skips actual prices of 0.
    The grouping aggregates partially before the shuffle, so a ticker with a
    large share of the ticks sends one partial row per task.
    """
    abs_error = F.abs(F.col("error"))
    rel_error = F.when(F.col("actual") != 0, abs_error / F.abs(F.col("actual")))
    return (paired.filter(F.col("actual").isNotNull())
            .groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("forecasts"),
                 F.avg(abs_error).alias("mean_abs_error"),
                 F.max(abs_error).alias("max_abs_error"),
                 F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rms_error"),
                 F.avg(rel_error).alias("mean_rel_error")))
