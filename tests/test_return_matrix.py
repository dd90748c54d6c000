"""The stored return matrix: any ticker names, exact numbers, and replacement as a pair."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from marketflow.operators import compare
from marketflow.plans import daily
from marketflow.sources import ledger, return_matrix
from marketflow.sources.stages import read_stage
from tests.conftest import rows

# Made-up tickers that are hard to keep apart or to write.
ODD_NAMES = ["AB", "ab", "Ab", "Date", "date", "A.B", 'A"B', " A ", "A,B", "é", "", "Z\nZ"]


@pytest.fixture
def stored(spark, scratch):
    days = [dt.date(2026, 1, d) for d in (2, 5, 6)]
    returns = [(name, day, (i + 1) / 3 + 1e-17 * j) for i, name in enumerate(ODD_NAMES)
               for j, day in enumerate(days) if (i + j) % 4]
    path = f"{scratch}/matrix"
    return_matrix.write_return_matrix(
        spark.createDataFrame(returns, "ticker string, date date, ctsr double"), path)
    return returns, path


def test_names_and_digits_survive(spark, stored):
    returns, path = stored
    tickers = return_matrix.matrix_tickers(spark, path)
    assert tickers == sorted(ODD_NAMES)
    lines = return_matrix.matrix_lines(spark, path, tickers)
    cells = return_matrix.matrix_cells(lines, tickers)
    assert sorted((r.ticker, r.date, r.ctsr) for r in cells.collect()) == sorted(returns)
    assert len(glob.glob(f"{path}/part-*")) == 1


def test_chosen_tickers(spark, stored):
    returns, path = stored
    tickers = return_matrix.matrix_tickers(spark, path)
    lines = return_matrix.matrix_lines(spark, path, tickers)
    values = {(t, d): v for t, d, v in returns}
    chosen = ["ab", "Date", "A.B"]
    got = return_matrix.select_tickers(lines, tickers, chosen).orderBy("date").collect()
    assert [tuple(r) for r in got] == [
        (r[0], *[values.get((t, r[0])) for t in chosen]) for r in got] and len(got) == 3
    with pytest.raises(ValueError):
        return_matrix.select_tickers(lines, tickers, ["aB"])


def test_ranks_are_shared_and_missing_values_have_none(spark, scratch):
    first, last = dt.date(2026, 3, 2), dt.date(2026, 3, 9)
    values = {"A": (1.0, 2.0), "B": (2.0, 4.0000001), "C": (0.0, 1.0), "D": (None, 3.0),
              "E": (1.0, 5.0), "F": (2.0, 1.0)}
    returns = [(t, d, v) for t, pair in values.items() for d, v in zip((first, last), pair)
               if v is not None]
    return_matrix.write_return_matrix(
        spark.createDataFrame(returns, "ticker string, date date, ctsr double"), f"{scratch}/m")
    tickers = return_matrix.matrix_tickers(spark, f"{scratch}/m")
    lines = return_matrix.matrix_lines(spark, f"{scratch}/m", tickers)
    ranking = compare.growth_ranking(lines, tickers, "2026-03-01", "2026-03-31")
    assert {r.ticker: r["rank"] for r in ranking.collect()} == {
        "E": 1, "A": 2, "B": 2, "F": 4, "C": None, "D": None}
    assert rows(compare.growth_ranking(lines, tickers, "2025-01-01", "2025-12-31")) == []


def test_both_tables_change_together(spark, tables, scratch, monkeypatch):
    root = f"{scratch}/curated"
    daily.curate(spark, tables, root, "2026-06-30")
    old = sorted(rows(daily.curated_returns(spark, root)))

    def fail(returns, path):
        raise OSError("made up: the matrix can't be written")

    with monkeypatch.context() as patch:
        patch.setattr(return_matrix, "write_return_matrix", fail)
        with pytest.raises(OSError):
            daily.curate(spark, tables, root, "2026-12-31", 30)
    assert sorted(rows(daily.curated_returns(spark, root))) == old
    daily.curate(spark, tables, root, "2026-12-31", 30)
    new = sorted(rows(daily.curated_returns(spark, root)))
    lines, tickers = daily.curated_matrix(spark, root)
    cells = return_matrix.matrix_cells(lines, tickers).select("ticker", "date", "ctsr")
    assert new != old and sorted(rows(cells)) == new
    before = ledger.entries(spark, root)[0].path
    assert sorted(rows(read_stage(spark, before))) == old
