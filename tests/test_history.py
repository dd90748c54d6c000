"""Gaps, falls and changed returns on small made-up histories."""

from __future__ import annotations

import datetime as dt

from marketflow.operators import history
from tests.conftest import rows

DAYS = [dt.date(2026, 3, d) for d in (2, 3, 4, 5, 6, 9)]


def table(spark, values, column="ctsr"):
    return spark.createDataFrame(
        [(ticker, day, value) for ticker, series in values.items()
         for day, value in zip(DAYS, series) if value is not None],
        f"ticker string, date date, {column} double")


def test_falls_and_recoveries(spark):
    returns = table(spark, {
        "A": [1.0, 2.0, 1.5, 2.0, 1.0, 3.0], "up": [1.0, 1.0, 2.0], "down": [1.0, 0.5, 0.25],
        "twice": [1.0, 0.5, 1.0, 0.5, 1.0], "zero": [1.0, 0.0, 0.0]})
    assert {r.ticker: tuple(r)[1:] for r in history.deepest_falls(returns).collect()} == {
        "A": (0.5, DAYS[3], DAYS[4], DAYS[5]), "up": (0.0, None, None, None),
        "down": (0.75, DAYS[0], DAYS[2], None), "twice": (0.5, DAYS[0], DAYS[1], DAYS[2]),
        "zero": (1.0, DAYS[0], DAYS[1], None)}


def test_gaps_lie_inside_a_history(spark):
    closes = table(spark, {"all": [1.0] * 6, "holes": [1.0, None, None, 0.0, None, 2.0],
                           "late": [None, None, 1.0, 1.0]}, "close")
    assert sorted(rows(history.history_gaps(closes.union(closes)))) == [
        ("holes", DAYS[1], DAYS[2], 2), ("holes", DAYS[4], DAYS[4], 1)]


def test_changes_turn_the_old_table_into_the_new(spark):
    old = table(spark, {"A": [1.0, 2.0, 3.0], "a": [1.0]})
    new = table(spark, {"A": [None, 1.0, 3.0 + 1e-12, 4.0], "a": [1.0]})
    assert sorted(rows(history.changed_returns(old, new))) == [
        ("A", DAYS[0], "removed", 1.0, None), ("A", DAYS[1], "changed", 2.0, 1.0),
        ("A", DAYS[3], "added", None, 4.0)]
