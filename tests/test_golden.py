"""Hand-worked cases for the edge rules of each operator, on rows built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marketflow import schemas
from marketflow.functions.forecast import extrapolation_weights
from marketflow.operators import (cleanse, compare, forecast, messages, minutes, periods, points,
                                  returns, universe)
from marketflow.sources.bar_files import read_bars_by_ticker, write_bars_by_ticker
from tests.conftest import rows

D = dt.date


def bar_lines(spark, lines):
    """Bar lines as (file_name, line_no, date, close) with the other text columns empty."""
    full = [(f, n, d, "", "", "", c, c, "") for f, n, d, c in lines]
    return spark.createDataFrame(full, schemas.DAILY_BARS)


def test_clean_lines_rules(spark):
    lines = bar_lines(spark, [
        ("ABC-A.csv", 1, "2024-01-02", "10.5"),
        ("ABC-A.csv", 2, "2024-01-03 00:00:00-05:00", "0.0"),
        ("ABC-A.csv", 3, "2024-01-04", "nan"),
        ("ABC-A.csv", 4, "2024-01-05", ""),
        ("ABC-A.csv", 5, "", "12"),
        ("ABC-A.csv", 6, "2024-02-30", "12"),
        ("B.B+.csv", 1, "2024-01-02", "1e2"),
        ("B.B+.csv", 2, "2024-01-02", "1e2"),
        ("B.B+.csv", 3, "2024-01-02", "Infinity"),
    ])
    got = sorted(rows(cleanse.clean_closes(lines).select("ticker", "date", "close")))
    assert got == [("ABC-A", D(2024, 1, 2), 10.5), ("ABC-A", D(2024, 1, 3), 0.0),
                   ("B.B+", D(2024, 1, 2), 100.0), ("B.B+", D(2024, 1, 2), 100.0)]
    rejects = sorted(rows(cleanse.cleanse_rejects(lines)))
    assert rejects == [("ABC-A.csv", 3, "bad_close"), ("ABC-A.csv", 4, "bad_close"),
                       ("ABC-A.csv", 5, "bad_date"), ("ABC-A.csv", 6, "bad_date"),
                       ("B.B+.csv", 3, "bad_close")]
    dup = rows(cleanse.duplicate_bar_keys(cleanse.clean_closes(lines)))
    assert dup == [("B.B+", D(2024, 1, 2), 2, 1)]


def daily_closes(spark, ticker, closes, start=D(2024, 1, 1)):
    data = [(ticker, start + dt.timedelta(days=i), float(c), 1) for i, c in enumerate(closes)]
    return spark.createDataFrame(data, schemas.CLOSES)


@pytest.mark.parametrize("closes,expected", [
    ([10, 0, 5, 10], [1.0, 0.0, 0.0, 0.0]),
    ([0, 5, 10], [1.0, 1.0, 2.0]),
    ([10, 11, 22], [1.0, 1.1, 2.2]),
])
def test_cumulative_return_through_zero(spark, closes, expected):
    table = returns.returns_table(daily_closes(spark, "X", closes))
    got = [r["ctsr"] for r in table.orderBy("date").collect()]
    assert got == pytest.approx(expected)


def test_latest_line_of_a_day_counts(spark):
    data = [("X", D(2024, 1, 1), 10.0, 1), ("X", D(2024, 1, 2), 11.0, 2),
            ("X", D(2024, 1, 2), 12.0, 3), ("X", D(2024, 1, 3), 24.0, 4)]
    daily = returns.latest_line_per_day(spark.createDataFrame(data, schemas.CLOSES))
    gains = rows(returns.daily_gains(daily).orderBy("date").select("close", "prev_close", "gain"))
    assert gains == [(10.0, None, 1.0), (12.0, 10.0, 1.2), (24.0, 12.0, 2.0)]


def test_lookback_is_strictly_after_cutoff(spark):
    data = [("X", D(2019, 1, 26), 1.0, 1), ("X", D(2019, 1, 27), 2.0, 2),
            ("X", D(2025, 1, 1), 3.0, 3)]
    kept = periods.lookback(spark.createDataFrame(data, schemas.CLOSES), "2024-01-25", 1825)
    assert [r["date"] for r in kept.orderBy("date").collect()] == [D(2019, 1, 27), D(2025, 1, 1)]


HISTORY_DAYS = [D(2023, 2, 27), D(2023, 2, 28), D(2023, 3, 1), D(2023, 12, 31), D(2024, 1, 1),
                D(2024, 2, 28), D(2024, 2, 29), D(2024, 3, 1), D(2024, 3, 26), D(2024, 3, 27),
                D(2024, 3, 31), D(2024, 4, 1)]


@pytest.mark.parametrize("period,as_of,first_kept", [
    # One month before March 31 is February 29, the month's last day; it is dropped.
    ("1mo", "2024-03-31", D(2024, 3, 1)),
    # One year before February 29 lands on February 28 of 2023, dropped.
    ("1y", "2024-02-29", D(2023, 3, 1)),
    ("ytd", "2024-03-31", D(2024, 1, 1)),
    ("5d", "2024-03-31", D(2024, 3, 27)),
    ("max", "2024-03-31", D(2023, 2, 27)),
])
def test_history_period_cutoffs(spark, period, as_of, first_kept):
    data = [("X", d, 1.0, i) for i, d in enumerate(HISTORY_DAYS)]
    kept = periods.history_period(spark.createDataFrame(data, schemas.CLOSES), period, as_of)
    got = sorted(r["date"] for r in kept.collect())
    end = D.fromisoformat(as_of)
    assert got == [d for d in HISTORY_DAYS if first_kept <= d <= end]


def returns_rows(spark, data):
    return spark.createDataFrame([(t, d, float(v)) for t, d, v in data], schemas.RETURNS)


def test_compare_uses_first_date_of_any_ticker(spark):
    r = returns_rows(spark, [
        ("A", D(2024, 1, 1), 2.0), ("A", D(2024, 1, 3), 4.0),
        ("B", D(2024, 1, 2), 5.0), ("B", D(2024, 1, 3), 10.0),
        ("C", D(2024, 1, 1), 0.0), ("C", D(2024, 1, 3), 1.0),
    ])
    got = sorted(rows(compare.compare_returns(r, ["A", "B", "C", "Z"], "2024-01-01", "2024-01-31")))
    assert got == sorted([
        (D(2024, 1, 1), "A", 1.0), (D(2024, 1, 2), "A", None), (D(2024, 1, 3), "A", 2.0),
        (D(2024, 1, 1), "B", None), (D(2024, 1, 2), "B", None), (D(2024, 1, 3), "B", None),
        (D(2024, 1, 1), "C", None), (D(2024, 1, 2), "C", None), (D(2024, 1, 3), "C", None),
        (D(2024, 1, 1), "Z", None), (D(2024, 1, 2), "Z", None), (D(2024, 1, 3), "Z", None),
    ], key=lambda t: (t[0], t[1]))


@pytest.mark.parametrize("names", [["A", "a"], ["A", "Date"], []])
def test_compare_refuses_bad_lists(spark, names):
    r = returns_rows(spark, [("A", D(2024, 1, 1), 1.0)])
    assert compare.compare_returns(r, names, "2024-01-01", "2024-12-31").count() == 0


def test_compare_empty_period(spark):
    r = returns_rows(spark, [("A", D(2024, 1, 1), 1.0)])
    assert compare.compare_returns(r, ["A"], "2025-01-01", "2025-12-31").count() == 0
    summary = rows(compare.comparison_summary(r, ["A", "B"], "2025-01-01", "2025-12-31"))
    assert summary == [("A, B", None, None, 0)]


def test_requests_rejects_and_answers(spark):
    r = returns_rows(spark, [("AB.C", D(2024, 1, 1), 2.0), ("AB.C", D(2024, 1, 2), 3.0),
                             ("XY", D(2024, 1, 2), 1.0)])
    ts = dt.datetime(2026, 12, 1)
    req = spark.createDataFrame([
        (1, ts, " ab.c , XY", "2024-01-01", "2024-01-31"),
        (2, ts, "", "2024-01-01", "2024-01-31"),
        (3, ts, "AB.C", "2024-13-01", "2024-01-31"),
        (4, ts, "XY,xy", "2024-01-01", "2024-01-31"),
        (5, ts, "date", "2024-01-01", "2024-01-31"),
        (6, ts, "NOPE", "2024-01-01", "2024-01-31"),
        (7, ts, "XY", "2024-02-01", "2024-01-01"),
        (8, ts, "XY", "2024-01-01", None),
        (9, ts, None, "2024-01-01", "2024-01-31"),
        (10, ts, "ab.c", "0001-01-01", "9999-12-31"),
    ], schemas.COMPARISON_REQUESTS)
    rejects = dict(rows(compare.request_rejects(req, r)))
    assert rejects == {2: "no_tickers", 3: "bad_date", 4: "repeated_ticker", 5: "reserved_name",
                       6: "unknown_ticker", 8: "bad_date", 9: "no_tickers"}
    answers = sorted(rows(compare.compare_requests(req, r)))
    assert answers == [(1, D(2024, 1, 1), "AB.C", 1.0), (1, D(2024, 1, 1), "XY", None),
                       (1, D(2024, 1, 2), "AB.C", 1.5), (1, D(2024, 1, 2), "XY", None),
                       (10, D(2024, 1, 1), "AB.C", 1.0), (10, D(2024, 1, 2), "AB.C", 1.5)]


def test_pivot_and_unpivot_round_trip(spark):
    r = returns_rows(spark, [("A.B", D(2024, 1, 1), 1.0), ("A.B", D(2024, 1, 2), 1.5),
                             ("C", D(2024, 1, 2), 1.0)])
    matrix = returns.pivot_returns(r)
    assert matrix.columns == ["date", "A.B", "C"]
    back = returns.unpivot_returns(matrix).filter(F.col("ctsr").isNotNull())
    assert sorted(rows(back.select("ticker", "date", "ctsr"))) == sorted(rows(r))


def test_land_by_ticker_keeps_odd_names(spark, scratch):
    names = ["AB.C.csv", "D-E.csv", "F+.csv", "G=.csv", "H$I.csv", "J K.csv", "L%20.csv"]
    lines = bar_lines(spark, [(n, 1, "2024-01-02", "") for n in names])
    write_bars_by_ticker(lines, f"{scratch}/bars")
    back = read_bars_by_ticker(spark, f"{scratch}/bars")
    assert sorted(r["ticker"] for r in back.collect()) == sorted(n[:-4] for n in names)
    assert {r["close"] for r in back.collect()} == {""}


def test_universe_rules(spark):
    sym = spark.createDataFrame(
        [(i, "Y", s, "name", "Q", "Q", "N", 100, t, None, None, s, "")
         for i, (s, t) in enumerate([("A", "N"), ("B", "n"), ("C", "N "), ("D", "N"), ("E", "N"),
                                     ("F", "N"), ("G", "N"), ("H", None)], start=10)],
        schemas.SYMBOL_DIRECTORY)
    tradable = universe.tradable_symbols(sym)
    assert rows(tradable.orderBy("seq")) == [(10, "A", 1), (13, "D", 2), (14, "E", 3),
                                             (15, "F", 4), (16, "G", 5)]
    assert rows(universe.symbol_slice(tradable, 3, 0).orderBy("seq")) == [(15, "F", 4), (16, "G", 5)]
    assert rows(universe.symbol_slice(tradable, 1, 2).orderBy("seq")) == [(13, "D", 2), (14, "E", 3)]
    lines = bar_lines(spark, [("A.csv", 1, "", ""), ("E.csv", 1, "2024-01-01", "1"),
                              ("b.csv", 1, "2024-01-01", "1"), ("ZZ.csv", 1, "2024-01-01", "1")])
    assert sorted(rows(universe.symbols_with_history(tradable, lines))) == [(10, "A"), (14, "E")]
    assert rows(universe.symbol_coverage(tradable, lines)) == [(5, 2)]


def message_rows(spark, payloads):
    ts = dt.datetime(2026, 11, 2, 15, 0)
    return spark.createDataFrame([(i, ts, p) for i, p in enumerate(payloads, start=1)],
                                 schemas.PRICE_MESSAGES)


def test_message_validity_and_reasons(spark):
    head = '{"time": 1, "ticker": "A", "price": 1, "pad": "'
    big_ok = head + "x" * (1_000_000 - len(head) - 2) + '"}'
    assert len(big_ok.encode()) == 1_000_000
    too_big = big_ok[:-2] + 'x"}'
    payloads = [
        '{"time": 1793630766.287041, "ticker": " abc ", "price": 82.6, "x": [1]}',
        '{"price":5,"time":1793630766,"ticker":"A"}',
        None,
        too_big,
        big_ok,
        '{"time": 1793630766.2, "ticker"',
        '[1, 2]',
        '{"ticker": "A", "price": 1}',
        '{"time": "1793630766", "ticker": "A", "price": 1}',
        '{"time": 1, "ticker": 5, "price": 1}',
        '{"time": 1, "ticker": "A", "price": NaN}',
        '{"time": 1, "ticker": "A", "price": "63.03"}',
        '{"time": 1, "ticker": "A", "price": null}',
        '{"time": 1, "ticker": "A"}',
    ]
    msgs = message_rows(spark, payloads)
    ticks = sorted(rows(messages.decode_ticks(msgs)))
    assert ticks == [
        (1, dt.datetime(2026, 11, 2, 14, 46, 6, 287041), " abc ", 82.6),
        (2, dt.datetime(2026, 11, 2, 14, 46, 6), "A", 5.0),
        (5, dt.datetime(1970, 1, 1, 0, 0, 1), "A", 1.0),
    ]
    reasons = dict(rows(messages.message_rejects(msgs)))
    assert reasons == {3: "empty", 4: "oversize", 6: "bad_json", 7: "bad_json", 8: "no_time",
                       9: "no_time", 10: "no_ticker", 11: "no_price", 12: "no_price",
                       13: "no_price", 14: "no_price"}


def tick_rows(spark, data):
    ts = dt.datetime(2026, 11, 2, 15, 0)
    return spark.createDataFrame([(o, ts + dt.timedelta(seconds=o), t, float(p)) for o, t, p in data],
                                 schemas.TICKS)


def test_forecast_examples(spark):
    ticks = tick_rows(spark, [(1, "A", 10), (2, "B", 1), (3, "A", 11), (4, "B", 10), (5, "A", 12),
                              (6, "B", 1), (7, "A", 13)])
    got = dict((o, p) for o, _, _, p in rows(forecast.forecast_batch(ticks, 3)))
    assert got == pytest.approx({5: 13.0, 7: 14.0, 6: -26.0})
    windows = {r["msg_offset"]: list(r["prices"]) for r in forecast.recent_price_windows(ticks, 3).collect()}
    assert windows == {5: [10.0, 11.0, 12.0], 7: [11.0, 12.0, 13.0], 6: [1.0, 10.0, 1.0]}
    paired = sorted(rows(forecast.forecast_vs_actual(ticks, 3)))
    assert paired[0] == (5, "A", 13.0, 7, 13.0, 0.0)
    assert paired[1][3:] == (None, None, None)


def test_forecast_accuracy_example(spark):
    # A: forecasts 16, 14, 31, -46 meet the next prices 14, 20, 0, 5; the last has no next price.
    # B has too few ticks for a forecast and C's only forecast has no next price: no rows.
    ticks = tick_rows(spark, [(1, "A", 10), (2, "B", 1), (3, "A", 11), (4, "C", 1), (5, "A", 13),
                              (6, "C", 2), (7, "A", 14), (8, "B", 2), (9, "A", 20), (10, "C", 3),
                              (11, "A", 0), (12, "A", 5)])
    got = rows(forecast.forecast_accuracy(forecast.forecast_vs_actual(ticks, 3)))
    assert len(got) == 1
    ticker, count, mean_abs, max_abs, rms, mean_rel = got[0]
    assert (ticker, count, max_abs) == ("A", 4, 51.0)
    assert mean_abs == pytest.approx(22.5)
    assert rms == pytest.approx((3602 / 4) ** 0.5)
    assert mean_rel == pytest.approx((2 / 14 + 0.3 + 10.2) / 3)


def test_forecast_needs_two_prices(spark):
    with pytest.raises(ValueError):
        forecast.forecast_batch(tick_rows(spark, [(1, "A", 1)]), 1)


@pytest.mark.parametrize("n", [2, 3, 4, 6])
def test_extrapolation_is_exact_on_polynomials(n):
    import numpy as np
    rng = np.random.default_rng(n)
    for _ in range(20):
        coef = rng.uniform(-5, 5, size=n)
        ys = np.polyval(coef, np.arange(n))
        newest_first = ys[::-1]
        got = sum(w * p for w, p in zip(extrapolation_weights(n), newest_first))
        assert got == pytest.approx(np.polyval(coef, n), rel=1e-9, abs=1e-6)


def test_points_last_write_wins(spark):
    ticks = tick_rows(spark, [(1, "A", 10), (2, "A", 11), (3, "A", 12)])
    same_second = ticks.withColumn("ts", F.lit(dt.datetime(2026, 11, 2, 15, 0, 0, 500)))
    merged = points.merge_points(same_second, forecast.forecast_batch(same_second, 3))
    got = sorted(rows(points.latest_points(merged).select("type", "price")))
    assert got == [("prediction", 13.0), ("price", 12.0)]


def test_unpivot_and_replay_minutes(spark):
    wide = spark.createDataFrame(
        [(dt.datetime(2026, 10, 26, 13, 31), 1.0, None, 3.0),
         (dt.datetime(2026, 10, 26, 13, 30), float("nan"), 2.0, 4.0)],
        "ts timestamp, AA double, BB_B double, CC double")
    cells = minutes.unpivot_minutes(wide)
    assert cells.count() == 6
    assert {r["ticker"] for r in cells.collect()} == {"AA", "BB.B", "CC"}
    replay = rows(minutes.replay_ticks(wide).orderBy("seq"))
    assert [(s, t, p) for s, _, t, p in replay] == [(1, "BB.B", 2.0), (2, "CC", 4.0),
                                                    (3, "AA", 1.0), (4, "CC", 3.0)]


def test_watchlist_is_exact(spark):
    members = spark.createDataFrame([(i, s, "n", "x", None, "0") for i, s in
                                     enumerate(["BRK.B", "AAPL", "MSFT"], start=1)],
                                    schemas.INDEX_MEMBERS)
    watch = universe.index_watchlist(members, 2)
    assert rows(watch) == [(1, "BRK.B", 1), (2, "AAPL", 2)]
    ticks = tick_rows(spark, [(1, "BRK.B", 1), (2, "aapl", 1), (3, " AAPL", 1), (4, "AAPL", 1),
                              (5, "MSFT", 1)])
    assert sorted(r["msg_offset"] for r in universe.restrict_to_watchlist(ticks, watch).collect()) \
        == [1, 4]


def test_encoded_tick_decodes_to_same_values(spark):
    from marketflow.functions.ticks import encode_tick
    ticks = tick_rows(spark, [(1, "A.B", 12.930000305175781)]).withColumn(
        "ts", F.lit(dt.datetime(2026, 11, 2, 15, 0, 1, 123456)))
    encoded = ticks.select("msg_offset", F.current_timestamp().alias("received_at"),
                           encode_tick("ts", "ticker", "price").alias("payload"))
    payload = json.loads(encoded.first()["payload"])
    assert set(payload) == {"time", "ticker", "price"}
    assert rows(messages.decode_ticks(encoded)) == rows(ticks)


def test_return_matrix_holds_every_return(spark, tables):
    from marketflow.plans import daily
    matrix = daily.return_matrix(spark, tables)
    long = daily.returns_long(spark, tables)
    assert matrix.columns[0] == "date"
    assert sorted(matrix.columns[1:]) == sorted(r["ticker"] for r in long.select("ticker").distinct().collect())
    back = returns.unpivot_returns(matrix)
    assert sorted(rows(back)) == sorted(rows(long.select("ticker", "date", "ctsr")))
    assert matrix.count() == long.select("date").distinct().count()
