"""Correlated tickers, compared pair by pair with plain arithmetic."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from marketflow.operators.similarity import similar_movers

START = dt.date(2026, 1, 1)


def made_up_gains() -> dict[str, dict[int, float]]:
    """Gains made up for the test: noise, copies, flat series, an outlier and short histories."""
    random = np.random.default_rng(5)
    market = random.normal(1, 0.01, 40)
    gains = {f"T{i}": dict(enumerate(market * random.normal(1, 0.002 * (i + 1), 40)))
             for i in range(12)}
    gains["t0"] = dict(gains["T0"])
    gains["flat"] = dict.fromkeys(range(40), 1.0)
    gains["nearly flat"] = {d: 1.0 + 4e-10 * (d % 2) for d in range(40)}
    gains["flat but once"] = {d: 1.0 + 0.5 * (d == 3) for d in range(40)}
    gains["outlier"] = gains["T1"] | {39: 1e7}
    gains["gone by then"] = {d: g for d, g in gains["T2"].items() if d < 39}
    gains["short"] = {d: gains["T3"][d] for d in range(9)}
    gains["odd days"] = {d: gains["T4"][d] for d in range(1, 40, 2)}
    return gains


def plain_ranks(gains: dict[str, dict[int, float]], k: int, min_dates: int) -> dict:
    want = {}
    for ticker, mine in gains.items():
        found = {}
        for peer, other in gains.items():
            days = sorted(mine.keys() & other.keys())
            a, b = np.array([mine[d] for d in days]), np.array([other[d] for d in days])
            if peer != ticker and len(days) >= min_dates and min(np.ptp(a), np.ptp(b)) > 1e-9:
                found[peer] = np.corrcoef(a, b)[0, 1], len(days)
        for peer, (value, dates) in found.items():
            rank = 1 + sum(round(v, 6) > round(value, 6) for v, _ in found.values())
            if rank <= k:
                want[ticker, peer] = pytest.approx(value, abs=1e-9), dates, rank
    return want


@pytest.mark.parametrize("block_tickers", [1, 7, 1000])
def test_every_pair_is_compared(spark, block_tickers):
    gains = made_up_gains()
    table = spark.createDataFrame([(t, START + dt.timedelta(days=d), float(g)) for t, row in gains.items()
                                   for d, g in row.items()], "ticker string, date date, gain double")
    got = similar_movers(table, 3, 10, block_tickers).collect()
    want = plain_ranks(gains, 3, 10)
    assert {(r.ticker, r.peer): tuple(r)[2:] for r in got} == want
    assert len(got) == len(want)


def test_no_gains(spark):
    assert similar_movers(spark.createDataFrame([], "ticker string, date date, gain double")).count() == 0
