"""The streaming tick path equals the batch jobs, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import math
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from marketflow.operators import forecast, messages, points
from marketflow.operators.minute_bars import partial_bars
from marketflow.operators.points import PREDICTION, PRICE
from marketflow.schemas import POINTS, TICKS
from marketflow.sources import ledger
from marketflow.sources.minute_bars import add_bars, read_bars
from marketflow.sources.points import compact_points, day_files, read_points, write_points
from marketflow.sources.tables import read_table, read_table_stream
from marketflow.plans.streams import FORECAST_BACKTEST_STREAM_SQL, topic_ticks
from marketflow.streaming.backtest import WAITING, add_forecasts, add_prices, read_scores
from marketflow.streaming.count_window import last_n_prices
from marketflow.streaming.pipeline import (TickPaths, judge_forecasts, publish_forecasts,
                                           run_tick_pipeline)
from marketflow.streaming.topics import publish
from tests.conftest import assert_same_rows, rows


def land_part(table, folder: str, part: int) -> None:
    """Land one part of the raw topic's table, newer than the parts before it."""
    path = os.path.join(folder, f"price_messages.parquet.{part}")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + part * 60, 1_700_000_000 + part * 60))


def test_stream_restart_equals_batch(spark, tables, scratch):
    raw = pq.read_table(os.path.join(tables, "price_messages.parquet")).sort_by("msg_offset")
    offsets = raw["msg_offset"]
    cut1, cut2 = int(pc.quantile(offsets, 0.3)[0].as_py()), int(pc.quantile(offsets, 0.7)[0].as_py())
    parts = [raw.filter(pc.less_equal(offsets, cut1)),
             raw.filter(pc.and_(pc.greater(offsets, cut1), pc.less_equal(offsets, cut2))),
             raw.filter(pc.greater(offsets, cut2))]
    topic_dir = os.path.join(scratch, "raw")
    os.makedirs(topic_dir)
    paths = TickPaths(os.path.join(scratch, "deploy"))

    land_part(parts[0], topic_dir, 0)
    land_part(parts[1], topic_dir, 1)
    run_tick_pipeline(spark, read_table_stream(spark, topic_dir, "price_messages", 1), paths, 3)
    # Stopped here; more messages arrive and the same deployment starts again.
    land_part(parts[2], topic_dir, 2)
    run_tick_pipeline(spark, read_table_stream(spark, topic_dir, "price_messages", 1), paths, 3)

    ticks = messages.decode_ticks(read_table(spark, tables, "price_messages"))
    expected_forecasts = forecast.forecast_batch(ticks, 3)
    assert sorted(rows(topic_ticks(spark, paths, PRICE))) == sorted(rows(ticks))
    assert sorted(rows(topic_ticks(spark, paths, PREDICTION))) == \
        sorted(rows(expected_forecasts))
    stored = read_points(spark, paths.root).select("measurement", "type", "ticker", "ts",
                                                      "price", "msg_offset")
    assert sorted(rows(stored)) == sorted(rows(points.merge_points(ticks, expected_forecasts)))


class TickPathsElsewhere(TickPaths):
    def checkpoint(self, stage: str) -> str:
        return f"{self.root}/new_checkpoints/{stage}"


def test_small_steps_give_the_same_forecasts(spark, tables, scratch):
    """However few records a step takes, and also when steps run again after a failure."""
    paths = TickPaths(f"{scratch}/deploy")
    raw = read_table_stream(spark, tables, "price_messages")
    ticks = messages.decode_ticks(read_table(spark, tables, "price_messages"))
    run_tick_pipeline(spark, raw, paths, 4, stages=("prices", "forecasts"),
                      records_per_step=math.ceil(ticks.count() / 3))
    assert len(ledger.parts(ledger.entries(spark, paths.root), PREDICTION)) >= 3
    # A lost checkpoint makes the stage go through all steps again.
    again = TickPathsElsewhere(paths.root)
    publish_forecasts(spark, again, 4).awaitTermination()
    assert sorted(rows(topic_ticks(spark, paths, PREDICTION))) == \
        sorted(rows(forecast.forecast_batch(ticks, 4)))


def test_backtest_goes_on_after_a_stop(spark, tables, scratch):
    """In small steps, with forecasts that wait for a later price, and with steps run again."""
    raw = pq.read_table(os.path.join(tables, "price_messages.parquet")).sort_by("msg_offset")
    topic_dir, half = os.path.join(scratch, "raw"), raw.num_rows // 2
    os.makedirs(topic_dir)
    paths = TickPaths(os.path.join(scratch, "deploy"))
    for part, messages_part in enumerate((raw.slice(0, half), raw.slice(half))):
        land_part(messages_part, topic_dir, part)
        run_tick_pipeline(spark, read_table_stream(spark, topic_dir, "price_messages"), paths, 3,
                          stages=("prices", "forecasts", "backtest"),
                          records_per_step=math.ceil(half / 2))
    judge_forecasts(spark, TickPathsElsewhere(paths.root)).awaitTermination()
    assert_same_rows(read_scores(spark, paths.root), tables, FORECAST_BACKTEST_STREAM_SQL)


def test_published_ticks_are_not_counted_again(spark, scratch):
    """Records made up for the test: each range's entry says how many its windows are to expect."""
    records = spark.createDataFrame([(i, "A", "{}") for i in range(10)],
                                    "msg_offset long, key string, payload string")
    publish(records, scratch, PRICE, "made up", records_per_step=5)
    found = sorted((e.low, e.high, e.rows) for e in ledger.entries(spark, scratch))
    assert found == [(0, 4, 5), (5, 9, 5)]
    ticks = spark.range(5).selectExpr("id AS msg_offset", "now() AS ts", "'A' AS ticker",
                                      "id * 1.5D AS price")
    edge = spark.createDataFrame([], TICKS)
    spark.sparkContext.setJobGroup("windows", "")
    windows = last_n_prices(ticks, edge, 3, count=5)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("windows")
    assert windows.where("prices IS NOT NULL").count() == 3


def test_a_forecast_waits_for_the_next_price(spark, scratch):
    """Prices made up for the test; older ledgers don't say which offsets wait."""
    tick, said = "ticker string, msg_offset long, price double", "ticker string, msg_offset long, forecast double"
    for older in (False, True):
        root = f"{scratch}/{older}"
        add_prices(spark.createDataFrame([("A", 1, 1.0), ("A", 2, 2.0)], tick), root, "prices 1")
        forecasts = spark.createDataFrame([("A", 1, 3.0), ("A", 2, 3.0)], said)
        add_forecasts(forecasts, root, "forecasts 1", 1, 2)
        held = ledger.parts(ledger.entries(spark, root), WAITING)[-1]
        assert (held.rows, held.low, held.high) == (1, 2, 2)
        if older:
            ledger.commit(spark, root, [ledger.Entry(WAITING, held.path)])
        add_prices(spark.createDataFrame([("A", 3, 4.0)], tick), root, "prices 2")
        assert rows(read_scores(spark, root)) == [("A", 2, 2, 2, 4.0)]


def test_late_offsets_are_refused(spark):
    tick = "msg_offset long, ts timestamp, ticker string, price double"
    held = spark.createDataFrame([(7, None, "A", 1.0), (8, None, "A", 2.0)], tick)
    late = spark.createDataFrame([(5, None, "A", 3.0)], tick)
    with pytest.raises(PySparkException, match="offset below one already consumed"):
        last_n_prices(late, held, 3).collect()


def test_late_ticks_mend_stored_bars(spark, scratch):
    """Ticks made up for the test arrive in four batches, some minutes late; one batch comes twice."""
    start = dt.datetime(2026, 11, 2, 15)
    ticks = [(i, start + dt.timedelta(seconds=(i * 37) % 200 // 10 * 10), "aA"[i % 2], float(i * i % 17))
             for i in range(40)]
    for most_parts in (1, 20):
        root = f"{scratch}/{most_parts}"
        for i in (0, 1, 2, 2, 3):
            batch = spark.createDataFrame(ticks[i::4], TICKS)
            add_bars(partial_bars(batch), root, f"batch {i}", most_parts)
        want = []
        for ticker, minute in {(t[2], t[1].replace(second=0)) for t in ticks}:
            mine = sorted((t[1], t[0], t[3]) for t in ticks
                          if (t[2], t[1].replace(second=0)) == (ticker, minute))
            prices = [t[2] for t in mine]
            want.append((ticker, minute, prices[0], max(prices), min(prices), prices[-1], len(mine)))
        assert sorted(rows(read_bars(spark, root))) == sorted(want)


def test_merged_days_keep_every_point(spark, scratch):
    """Points made up for the test: three days, each stored in many small parts."""
    root, start = f"{scratch}/store", dt.datetime(2026, 11, 2, 15)
    made = [("telegraf", "price", "A", start + dt.timedelta(hours=5 * i), float(i), i)
            for i in range(12)]
    for i in range(0, 12, 2):
        batch = spark.createDataFrame(made[i:i + 2] + made[:1], POINTS)
        for _ in range(2):  # the second time is a repeated attempt
            write_points(batch, root, f"batch {i}")
    before = sorted(rows(read_points(spark, root)))
    assert len(before) == 18
    compact_points(spark, root, per_file=3)
    after = {r.day: r for r in day_files(spark, root).collect()}
    assert sorted(rows(read_points(spark, root))) == before
    newest = max(after)
    assert all(r.files <= math.ceil(r.prices / 3) for day, r in after.items() if day < newest)
    files = set(read_points(spark, root).inputFiles())
    compact_points(spark, root, per_file=3)
    assert set(read_points(spark, root).inputFiles()) == files
    late = spark.createDataFrame(made[:1], POINTS)
    write_points(late, root, "late")
    compact_points(spark, root, per_file=3)
    assert read_points(spark, root).count() == 19


def test_many_days_are_merged_by_few_jobs(spark, scratch):
    """Points made up for the test: forty days in two parts each, one day larger than a file."""
    root, start = f"{scratch}/store", dt.datetime(2026, 9, 1, 15)
    made = [("telegraf", "price", "A", start + dt.timedelta(days=i % 40), float(i), i)
            for i in range(80)] + [("telegraf", "price", "A", start, 1.0, 7)] * 5
    for i in range(2):
        write_points(spark.createDataFrame(made[i::2], POINTS), root, f"batch {i}")
    before = sorted(rows(read_points(spark, root)))
    commits = max(e.number for e in ledger.entries(spark, root))
    compact_points(spark, root, per_file=4, per_run=50)
    assert max(e.number for e in ledger.entries(spark, root)) == commits + 2
    assert sorted(rows(read_points(spark, root))) == before
    files = {r.day: r.files for r in day_files(spark, root).collect()}
    assert len(files) == 40
    assert all(n <= (2 if day == start.date() else 1) for day, n in files.items() if day < max(files))
