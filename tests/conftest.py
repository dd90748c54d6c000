"""Shared fixtures: one local Spark session, the test tables and a DuckDB comparison."""

from __future__ import annotations

import glob
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}") if v != 0 else 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    """The DataFrame and the SQL give the same multiset of rows (doubles to 9 digits)."""
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in duck_rows(tables_dir, sql))
    only_got = list((got - want).elements())[:5]
    only_want = list((want - got).elements())[:5]
    assert got == want, f"only in Spark: {only_got}; only in SQL: {only_want}"


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
