"""The listing file, quotes, intraday growth, forecast models and comparisons, worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from marketflow import schemas
from marketflow.operators import compare, forecast, messages, minutes, points, returns
from marketflow.sources.bar_files import read_bars_by_ticker, write_bars_by_ticker
from marketflow.sources.stages import export_single_csv
from marketflow.sources.symbol_listing import read_symbol_listing, write_symbol_listing
from tests.conftest import rows

D, T = dt.date, dt.datetime


def test_listing_file_keeps_text(spark, scratch):
    names = ["A|B", 'say "x"', "back\\slash", "two\nlines", "cr\r\nlf", " padded ", "NA", "null", "", None, "é"]
    lines = [(i, "Y", "S", n, "Q", " ", "N", 100 if i % 2 else None, "N", None, None, "S", "N")
             for i, n in enumerate(names)]
    write_symbol_listing(spark.createDataFrame(lines[::-1], schemas.SYMBOL_DIRECTORY), f"{scratch}/x")
    got = sorted(rows(read_symbol_listing(spark, f"{scratch}/x")))
    assert [(r[0], r[3]) for r in got] == [(i + 1, n or None) for i, n in enumerate(names)]
    assert {r[5] for r in got} == {" "}
    assert [r[7] for r in got][:3] == [None, 100, None]


def test_quote_without_time_takes_arrival(spark):
    at = T(2026, 11, 2, 15)
    # Made-up quotes: one with its own time, three without a usable one, two unusable.
    texts = ['{"time": 1793631600.5, "ticker": "A", "price": 1}', '{"ticker": " a", "price": 2}',
             '{"time": null, "ticker": "A", "price": 3}', '{"time": "7", "ticker": "A", "price": 4}',
             '{"ticker": "A"}', None]
    quotes = spark.createDataFrame([(i, at, x) for i, x in enumerate(texts)], schemas.PRICE_MESSAGES)
    got = sorted(rows(messages.quotes_to_ticks(quotes)))
    assert [(r[0], r[2], r[3]) for r in got] == [(0, "A", 1.0), (1, " a", 2.0), (2, "A", 3.0),
                                                 (3, "A", 4.0)]
    assert {r[1] for r in got[1:]} == {at} and got[0][1] != at


def test_intraday_growth_starts_in_range(spark):
    wide = spark.createDataFrame(
        [(T(2026, 1, 1, 9, m), a, b) for m, (a, b) in enumerate(
            [(5.0, 1.0), (10.0, None), (20.0, 0.0), (float("nan"), 3.0), (40.0, 4.0)])],
        "ts timestamp, A_B double, C double")
    got = sorted(rows(minutes.intraday_growth(wide, "2026-01-01 09:01:00", "2026-01-01 09:04:00")))
    assert [(r[0].minute, *r[1:]) for r in got] == [(1, "A.B", 10.0, 1.0), (2, "A.B", 20.0, 2.0),
                                                    (2, "C", 0.0, None), (3, "C", 3.0, None)]


@pytest.mark.parametrize("prices,errors", [([1, 10, 1, 1], (27.0, 3.0)), ([10, 11, 12, 13], (0, 0))])
def test_forecast_models(spark, prices, errors):
    ticks = spark.createDataFrame([(i, T(2026, 1, 1), "A", float(p)) for i, p in enumerate(prices)],
                                  schemas.TICKS)
    [(ticker, n, *got)] = rows(forecast.compare_models(ticks, 3))
    assert (ticker, n) == ("A", 1) and got == pytest.approx(errors)


def test_dashboard_goes_by_time(spark):
    latest = spark.createDataFrame([
        ("m", "price", "A", T(2026, 1, 1, 9), 1.0), ("m", "price", "A", T(2026, 1, 2, 9), 4.0),
        ("m", "price", "A", T(2026, 1, 2, 10), 6.0), ("m", "prediction", "A", T(2026, 1, 1, 9), 7.0),
        ("m", "price", "a", T(2026, 1, 3), 9.0)],
        "measurement string, type string, ticker string, ts timestamp, price double")
    watch = spark.createDataFrame([(1, "A", 1), (2, "B", 2)], "seq long, ticker string, position long")
    assert sorted(rows(points.dashboard(latest, watch))) == [
        (1, "A", T(2026, 1, 2, 10), 6.0, 1.5, 7.0), (2, "B", None, None, None, None)]


def test_requests_with_padded_names_and_tickers(spark):
    table = spark.createDataFrame([("AB", D(2026, 1, d), float(d)) for d in (2, 4, 8)]
                                  + [(" C", D(2026, 1, 4), 5.0)], schemas.RETURNS)
    asked = spark.createDataFrame([(1, None, "\tab ", "2026-01-03", "2026-01-31")],
                                  schemas.COMPARISON_REQUESTS)
    assert sorted(rows(compare.compare_requests(asked, table))) == [
        (1, D(2026, 1, 4), "AB", 1.0), (1, D(2026, 1, 8), "AB", 2.0)]


def test_export_is_one_file_in_order(spark, tmp_path):
    days = spark.range(200).selectExpr("date_add(date'2026-01-01', cast(199 - id as int)) date",
                                       "' A' ticker", "1.0D growth").repartition(5)
    export_single_csv(days, str(tmp_path / "out"), ["date", "ticker"])
    [file] = (tmp_path / "out").glob("*.csv")
    lines = file.read_text().splitlines()
    assert lines[0] == "date,ticker,growth" and lines[1:] == sorted(lines[1:]) and len(lines) == 201
    assert lines[1] == "2026-01-01, A,1.0"


def test_file_without_stem_keeps_empty_ticker(spark, scratch):
    lines = spark.createDataFrame([(".csv", 1, *["1"] * 7), ("B.csv", 1, *["2"] * 7)],
                                  schemas.DAILY_BARS)
    write_bars_by_ticker(lines, f"{scratch}/bars")
    assert sorted(r[0] for r in rows(read_bars_by_ticker(spark, f"{scratch}/bars"))) == ["", "B"]


def test_period_growth_restarts_at_each_period(spark):
    closes = [(D(2025, 12, 1), 10.0), (D(2026, 1, 5), 20.0), (D(2026, 1, 30), 30.0)]
    daily = spark.createDataFrame([("A", d, c, 1) for d, c in closes], schemas.CLOSES)
    got = {r[1]: r[2:] for r in rows(returns.period_growth(daily, ["1mo", "max"], "2026-01-31"))}
    assert got == {"1mo": (D(2026, 1, 5), D(2026, 1, 30), 2, 1.5),
                   "max": (D(2025, 12, 1), D(2026, 1, 30), 3, 3.0)}
