"""Every job against its DuckDB SQL over the same small tables."""

from __future__ import annotations

import os

import pytest

from marketflow.plans import compare, daily, history, minutes, streams, ticks, universe
from tests.conftest import assert_same_rows

CASES = [
    (daily.cleanse_bar_files, daily.CLEANSE_BAR_FILES_SQL),
    (daily.bar_lines_typed, daily.BAR_LINES_TYPED_SQL),
    (daily.cleanse_rejects, daily.CLEANSE_REJECTS_SQL),
    (daily.duplicate_bar_keys, daily.DUPLICATE_BAR_KEYS_SQL),
    (daily.land_bars_by_ticker, daily.LAND_BARS_BY_TICKER_SQL),
    (daily.landed_bar_files, daily.LANDED_BAR_FILES_SQL),
    (daily.adjusted_closes, daily.ADJUSTED_CLOSES_SQL),
    (daily.lookback_closes, daily.LOOKBACK_CLOSES_SQL),
    (daily.history_period_closes, daily.HISTORY_PERIOD_CLOSES_SQL),
    (daily.daily_gains, daily.DAILY_GAINS_SQL),
    (daily.cumulative_returns, daily.CUMULATIVE_RETURNS_SQL),
    (daily.adjusted_cumulative_returns, daily.ADJUSTED_CUMULATIVE_RETURNS_SQL),
    (daily.export_return_matrix, daily.EXPORT_RETURN_MATRIX_SQL),
    (daily.period_returns, daily.PERIOD_RETURNS_SQL),
    (compare.compare_returns, compare.COMPARE_RETURNS_SQL),
    (compare.matrix_growth_ranking, compare.MATRIX_GROWTH_RANKING_SQL),
    (compare.comparison_summary, compare.COMPARISON_SUMMARY_SQL),
    (compare.compare_requests, compare.COMPARE_REQUESTS_SQL),
    (compare.request_rejects, compare.REQUEST_REJECTS_SQL),
    (compare.portfolio_growth, compare.PORTFOLIO_GROWTH_SQL),
    (history.history_gaps, history.HISTORY_GAPS_SQL),
    (history.deepest_falls, history.DEEPEST_FALLS_SQL),
    (history.refresh_returns, history.REFRESH_RETURNS_SQL),
    (history.similar_movers, history.SIMILAR_MOVERS_SQL),
    (universe.tradable_symbols, universe.TRADABLE_SYMBOLS_SQL),
    (universe.symbols_with_history, universe.SYMBOLS_WITH_HISTORY_SQL),
    (universe.symbol_coverage, universe.SYMBOL_COVERAGE_SQL),
    (universe.symbol_slice, universe.SYMBOL_SLICE_SQL),
    (universe.index_watchlist, universe.INDEX_WATCHLIST_SQL),
    (universe.symbol_listing_file, universe.SYMBOL_LISTING_FILE_SQL),
    (minutes.intraday_comparison, minutes.INTRADAY_COMPARISON_SQL),
    (minutes.unpivot_watch_minutes, minutes.UNPIVOT_WATCH_MINUTES_SQL),
    (minutes.replay_watch_minutes, minutes.REPLAY_WATCH_MINUTES_SQL),
    (minutes.replay_forecast_points, minutes.REPLAY_FORECAST_POINTS_SQL),
    (ticks.decode_price_messages, ticks.DECODE_PRICE_MESSAGES_SQL),
    (ticks.message_rejects, ticks.MESSAGE_REJECTS_SQL),
    (ticks.watchlist_ticks, ticks.WATCHLIST_TICKS_SQL),
    (ticks.recent_price_windows, ticks.RECENT_PRICE_WINDOWS_SQL),
    (ticks.forecast_batch, ticks.FORECAST_BATCH_SQL),
    (ticks.forecast_vs_actual, ticks.FORECAST_VS_ACTUAL_SQL),
    (ticks.forecast_accuracy, ticks.FORECAST_ACCURACY_SQL),
    (ticks.forecast_model_comparison, ticks.FORECAST_MODEL_COMPARISON_SQL),
    (ticks.watchlist_dashboard, ticks.WATCHLIST_DASHBOARD_SQL),
    (ticks.latest_points, ticks.LATEST_POINTS_SQL),
    (ticks.latest_points_hourly, ticks.LATEST_POINTS_HOURLY_SQL),
    (streams.forward_prices_stream, streams.FORWARD_PRICES_STREAM_SQL),
    (streams.forecast_stream, streams.FORECAST_STREAM_SQL),
    (streams.tick_points_stream, streams.TICK_POINTS_STREAM_SQL),
    (streams.watchlist_points_stream, streams.WATCHLIST_POINTS_STREAM_SQL),
    (streams.minute_bars_stream, streams.MINUTE_BARS_STREAM_SQL),
    (streams.forecast_backtest_stream, streams.FORECAST_BACKTEST_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)


def test_odd_tables_match_sql(spark, data_root):
    """The tables with nulls, repeated rows and repeated keys, for the core jobs."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the test data")
    for job, sql in [(daily.cumulative_returns, daily.CUMULATIVE_RETURNS_SQL),
                     (daily.export_return_matrix, daily.EXPORT_RETURN_MATRIX_SQL),
                     (compare.matrix_growth_ranking, compare.MATRIX_GROWTH_RANKING_SQL),
                     (compare.compare_requests, compare.COMPARE_REQUESTS_SQL),
                     (compare.portfolio_growth, compare.PORTFOLIO_GROWTH_SQL),
                     (history.history_gaps, history.HISTORY_GAPS_SQL),
                     (history.deepest_falls, history.DEEPEST_FALLS_SQL),
                     (history.refresh_returns, history.REFRESH_RETURNS_SQL),
                     (history.similar_movers, history.SIMILAR_MOVERS_SQL),
                     (streams.minute_bars_stream, streams.MINUTE_BARS_STREAM_SQL),
                     (streams.forecast_backtest_stream, streams.FORECAST_BACKTEST_STREAM_SQL),
                     (ticks.message_rejects, ticks.MESSAGE_REJECTS_SQL),
                     (ticks.forecast_batch, ticks.FORECAST_BATCH_SQL),
                     (ticks.forecast_accuracy, ticks.FORECAST_ACCURACY_SQL)]:
        assert_same_rows(job(spark, odd), odd, sql)
