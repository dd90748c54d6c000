"""Spark-native market price analytics.

Batch jobs turn per-ticker daily bar lines into clean closes, daily gains,
cumulative returns and return comparisons rebased to 1.0.  Streaming jobs
decode raw price ticks, keep each ticker's most recent prices in checkpointed
state, forecast the next price and store prices and forecasts as time-series
points.  Every operator is a lazy ``DataFrame -> DataFrame`` function; the
jobs in :mod:`marketflow.plans` read tables, compose operators and write
their stages.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
