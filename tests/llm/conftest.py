"""Documents of the test tables with odd rows added."""

import re

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def odd_docs(spark, tables):
    """All documents and made-up odd rows, with extra columns named like the operators' own."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id", "text", "lang", "source")
    first = docs.orderBy("doc_id").first()
    odd = [(-1, None, None, None), (-2, "", "en", None), (-3, " \t\n", "", "web"),
           (-4, "word " * 5000 + first["text"], "en", ""), (-5, first["text"], "en", "web"),
           (-6, first["text"].upper(), None, "odd"), (-6, first["text"].upper(), None, "odd"),
           (None, "one two", "xx", "odd"), (None, None, None, None)]
    extra = spark.createDataFrame(odd, docs.schema)
    return docs.union(extra).repartition(4).withColumns(
        {c: F.lit("x") for c in ("n", "size", "block", "doc", "rows", "paths", "component")})


@pytest.fixture(scope="session")
def odd_rows(odd_docs):
    return [tuple(r) for r in odd_docs.select("doc_id", "text", "lang", "source").collect()]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def ordered(rows):
    return sorted(rows, key=repr)
