"""Physical plan checks: column pruning at the scan, shuffles and no Python in batch jobs."""

from __future__ import annotations

import re

import pytest

from marketflow.plans import compare, daily, ticks, universe


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleanse_reads_only_needed_columns(spark, tables):
    plan = physical(daily.lookback_closes(spark, tables))
    schemas_read = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas_read == ["struct<file_name:string,date:string,close:string>"]


def test_returns_need_one_sort_per_ticker(spark, tables):
    plan = physical(daily.returns_long(spark, tables))
    # Both windows (previous close and running product) share one ordering.
    assert plan.count("Sort [ticker") == 1
    assert "Exchange hashpartitioning(ticker" in plan


@pytest.mark.parametrize("job", [daily.cumulative_returns, daily.return_matrix,
                                 compare.compare_requests, ticks.decode_price_messages,
                                 ticks.forecast_batch, ticks.latest_points,
                                 universe.symbols_with_history])
def test_batch_jobs_stay_in_the_jvm(spark, tables, job):
    plan = physical(job(spark, tables))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_comparison_reads_narrow_rows(spark, tables):
    plan = physical(compare.compare_returns(spark, tables, ["A", "B"]))
    for read in re.findall(r"ReadSchema: (struct<[^>]*>)", plan):
        assert "open" not in read and "volume" not in read
