"""The skew-safe neighbour and position operator equals plain per-key windows."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketflow.operators.sequences import (lag_name, lead_name, offset_blocks, with_neighbors,
                                            with_position)


def plain(df, lags, leads):
    w = Window.partitionBy("k").orderBy("o")
    cols = [F.lag("v", j).over(w).alias(lag_name("v", j)) for j in range(1, lags + 1)]
    cols += [F.lead("v", j).over(w).alias(lead_name("v", j)) for j in range(1, leads + 1)]
    cols.append(F.row_number().over(w).cast("bigint").alias("pos"))
    return df.select("k", "o", "v", *cols)


# Keys are skewed on purpose: key "a" takes most rows, as a hot ticker would.
keys = st.sampled_from(["a", "a", "a", "a", "b", "c"])
rows_strategy = st.lists(st.tuples(keys, st.floats(-1e6, 1e6, allow_nan=False)),
                         min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows_strategy, lags=st.integers(0, 3), leads=st.integers(0, 2),
       block_rows=st.integers(1, 7))
def test_neighbors_equal_plain_windows(spark, data, lags, leads, block_rows):
    df = spark.createDataFrame([(k, i * 3 + 1, v) for i, (k, v) in enumerate(data)],
                               "k string, o bigint, v double")
    got = with_neighbors(df, ["k"], ["o"], ["v"], lags=lags, leads=leads, position="pos",
                         rows_per_block=block_rows)
    want = plain(df, lags, leads)
    cols = want.columns
    assert sorted(map(tuple, got.select(*cols).collect())) == \
        sorted(map(tuple, want.collect()))


def test_rows_of_all_blocks_are_read_once(spark, scratch):
    """Also those without a key, which are neighbours of each other as in a plain window."""
    made = [("ab"[i % 2] if i % 5 else None, i, float(i) if i % 7 else None) for i in range(100)]
    spark.createDataFrame(made, "k string, o long, v double").write.parquet(f"{scratch}/rows")
    df = spark.read.parquet(f"{scratch}/rows")
    got, want = with_neighbors(df, ["k"], ["o"], ["v"], 2, 1, rows_per_block=9), plain(df, 2, 1)
    assert {r.o: tuple(r) for r in got.collect()} == \
        {r.o: tuple(r) for r in want.drop("pos").collect()}
    plan = got._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("FileScan") == 1


def test_global_position_without_keys(spark):
    df = spark.createDataFrame([(i * 7 % 101, ) for i in range(101)], "o bigint")
    got = with_position(df, ["o"], "pos", rows_per_block=9)
    assert sorted((r["o"], r["pos"]) for r in got.collect()) == [(i, i + 1) for i in range(101)]


def test_blocks_hold_about_as_many_rows_across_gaps(spark):
    """Made-up offsets with a partition in their high bits, most of them in one partition."""
    rows = [(p << 40) + i for p, n in ((0, 300), (1, 20), (7, 3000)) for i in range(n)]
    df = spark.createDataFrame([(x,) for x in rows], "msg_offset long")
    numbered = df.withColumn("block", offset_blocks(df, "msg_offset", 100)).orderBy("msg_offset")
    blocks = [r.block for r in numbered.collect()]
    assert blocks == sorted(blocks)
    assert max(Counter(blocks).values()) <= 200 and len(set(blocks)) >= 25
