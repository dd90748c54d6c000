"""Odd but legal inputs: part files, strict JSON, look-alike tickers, padded names."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from marketflow.operators import compare, messages, returns
from marketflow.plans.compare import compare_returns
from marketflow.schemas import DAILY_BARS, PRICE_MESSAGES
from marketflow.session import checkpoint_root
from marketflow.sources.stages import export_single_csv
from marketflow.sources.tables import read_table, read_table_stream


def test_stream_reads_a_folder_of_part_files(spark, tables, scratch):
    raw = read_table(spark, tables, "price_messages")
    raw.repartition(4).write.parquet(f"{scratch}/price_messages.parquet")
    for folder in (tables, scratch):
        stream = read_table_stream(spark, folder, "price_messages")
        (stream.writeStream.format("memory").queryName("parts").outputMode("append")
         .trigger(availableNow=True).start().awaitTermination())
        assert spark.table("parts").count() == raw.count()


@pytest.mark.parametrize("payload, reason", [
    ('{"time": 1, "ticker": "A", "price": 2}', None),
    ('{"time": 1, "ticker": "A", "price": NaN}', "no_price"),
    ("{'time': 1, 'ticker': 'A', 'price': 2}", "bad_json"),
    ('{"time": 1, "ticker": "A", "price": 2} xyz', "bad_json"),
    ('{"time": 1, "ticker": "A", "price": 2} {}', "bad_json"),
    ('{"time": 1, "ticker": "A", "price": 2}, {}', "bad_json"),
    ('{"time": 1, "ticker": "A"', "bad_json"),
    ("null", "bad_json"), ("[]", "bad_json"), ("7", "bad_json"), ("", "bad_json")])
def test_only_one_json_object_is_a_tick(spark, payload, reason):
    # Payloads are made up for the test, broken ones included.
    raw = spark.createDataFrame([(1, dt.datetime(2026, 1, 1), payload)],
                                "msg_offset long, received_at timestamp, payload string")
    rejects = [r["reason"] for r in messages.message_rejects(raw).collect()]
    assert rejects == ([reason] if reason else [])


def test_matrix_of_look_alike_tickers(spark):
    day = dt.date(2026, 1, 2)
    long = spark.createDataFrame([(t, day, float(i)) for i, t in enumerate(
        ["ABC", "abc", "DATE", "a.b"])], "ticker string, date date, ctsr double")
    spark.conf.set("spark.sql.pivotMaxValues", "2")
    try:
        matrix = returns.pivot_returns(long)
        assert matrix.columns == ["date", "ABC", "DATE", "a.b", "abc"]
        assert [tuple(r) for r in matrix.collect()] == [(day, 0.0, 2.0, 3.0, 1.0)]
    finally:
        spark.conf.unset("spark.sql.pivotMaxValues")


def test_names_are_trimmed_of_all_white_space(spark):
    requests = spark.createDataFrame([(1, "\tAB , c\n")], "request_id long, tickers string")
    assert [r["name_key"] for r in compare.request_names(requests).collect()] == ["ab", "c"]


def test_export_is_one_ordered_file_with_names_kept(spark, scratch):
    df = spark.createDataFrame([(3, "C"), (1, " AB"), (2, 'x "y"')], "n int, ticker string")
    export_single_csv(df.repartition(3), f"{scratch}/out", ["n"])
    (path,) = glob.glob(f"{scratch}/out/part-*")
    with open(path, encoding="utf-8") as file:
        assert file.read() == 'n,ticker\n1, AB\n2,"x ""y"""\n3,C\n'


def test_shared_folder_is_required_on_a_cluster():
    class Cluster:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        conf = {}
        sparkContext = Cluster()

    with pytest.raises(RuntimeError):
        checkpoint_root(Session())


def test_payload_that_closes_the_list_itself(spark):
    """Made-up payloads: text after the object makes a message invalid, whatever it says."""
    tick = '{"time": 1, "ticker": "A", "price": 2}'
    payloads = [tick, tick + ",{}] any text", tick + ',{"ticker":"x"}]', tick + " ", tick + "]",
                f"{tick},{tick}"]
    raw = spark.createDataFrame([(i, None, p) for i, p in enumerate(payloads)], PRICE_MESSAGES)
    assert sorted(r.msg_offset for r in messages.decode_ticks(raw).collect()) == [0, 3]
    assert {r.reason for r in messages.message_rejects(raw).collect()} == {"bad_json"}


def test_comparison_keeps_odd_names(spark, scratch):
    """Made-up tickers with quotes and line breaks come back from the comparison's CSV."""
    lines = [(f"{name}.csv", i, f"2026-01-0{i}", *[str(10.0 * i)] * 5, "1")
             for name in ('A"B', "A\nB", " A") for i in (5, 6)]
    spark.createDataFrame(lines, DAILY_BARS).write.parquet(f"{scratch}/daily_bars.parquet")
    got = compare_returns(spark, scratch, ['A"B', "A\nB", " A"])
    assert sorted((r.ticker, r.growth) for r in got.collect()) == sorted(
        (name, g) for name in ('A"B', "A\nB", " A") for g in (1.0, 1.2))
