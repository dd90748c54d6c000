"""Scanning per-ticker bar CSV files, with the ticker taken from each file's name."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketflow.operators import cleanse, returns
from marketflow.sources.bar_files import scan_bar_files
from tests.conftest import rows

HEADER = "Date,Open,High,Low,Close,Adj Close,Volume\n"


def write_file(folder: str, name: str, body: str, header: str = HEADER) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(header + body)


def test_scan_takes_ticker_from_file_name(spark, scratch):
    write_file(scratch, "AB.C.csv", "2024-01-02,1,2,0.5,1.5,1.4,100\n2024-01-03,,,,nan,,\n")
    write_file(scratch, "D-E.csv", "2024-01-02 00:00:00-05:00,1,1,1,2.5,2.5,\n")
    write_file(scratch, "F+.csv", "2024-01-02,1,1,1,0.0,0.0,7\n")
    lines = scan_bar_files(spark, os.path.join(scratch, "*.csv"))
    clean = cleanse.clean_closes(lines)
    got = sorted((t, str(d), c) for t, d, c, _ in rows(clean))
    assert got == [("AB.C", "2024-01-02", 1.5), ("D-E", "2024-01-02", 2.5), ("F+", "2024-01-02", 0.0)]
    typed = {r["ticker"]: r for r in cleanse.typed_bar_lines(lines)
             .filter(F.col("date") == F.lit("2024-01-02").cast("date")).collect()}
    assert typed["D-E"]["volume"] is None and typed["F+"]["volume"] == 7


def test_returns_from_files(spark, scratch):
    write_file(scratch, "A.csv", "2024-01-02,,,,10,,\n2024-01-03,,,,99,,\n2024-01-03,,,,20,,\n"
                                 "2024-01-04,\"1,\n2\",,,30,,\n")
    lines = scan_bar_files(spark, os.path.join(scratch, "*.csv"))
    daily = returns.latest_line_per_day(cleanse.clean_closes(lines))
    assert sorted(r["ctsr"] for r in returns.returns_table(daily).collect()) == [1, 2, 3]


def test_scan_refuses_reordered_header(spark, scratch):
    write_file(scratch, "X.csv", "1.5,2024-01-02,1,1,1,1,1\n",
               header="Close,Date,Open,High,Low,Adj Close,Volume\n")
    with pytest.raises(Exception):
        scan_bar_files(spark, os.path.join(scratch, "*.csv")).collect()
