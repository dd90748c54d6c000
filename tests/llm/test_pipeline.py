"""The corpus pipeline on rows that a doc_id doesn't tell apart."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketflow.llm import decontamination, mixing, simhash
from marketflow.llm.stages import store


@pytest.fixture(scope="module")
def docs(spark, tables):
    """Numbered documents of which a third share a doc_id and the others have none."""
    return spark.read.parquet(f"{tables}/documents.parquet").withColumns({
        "row_id": F.col("doc_id").cast("long"),
        "doc_id": F.when(F.col("doc_id") % 3 == 0, F.lit(7)).cast("long")})


def test_rows_are_numbered(spark, tables):
    table = spark.read.parquet(f"{tables}/documents.parquet").repartition(3)
    kept = store(corpus_pipeline.good_quality(spark, table, tables), "test")
    assert kept.columns == [*table.columns, "row_id"]
    assert 0 < kept.count() == kept.select("row_id").distinct().count()


def test_one_row_of_each_component_stays(spark, tables, docs):
    found = simhash.near_duplicates(corpus_pipeline.by_row(docs)).collect()
    component = {r.doc_id: r.component_id for r in found}
    named = {component[r.row_id] for r in docs.where("doc_id = 7").collect()}
    kept = corpus_pipeline.one_of_each_group(spark, docs, tables).collect()
    assert sorted(component[r.row_id] for r in kept) == sorted(set(component.values()))
    assert all((r.doc_id == 7) == (component[r.row_id] in named) for r in kept)


def test_only_leaked_rows_go(spark, tables, docs):
    found = decontamination.contamination(
        corpus_pipeline.by_row(docs), spark.read.parquet(f"{tables}/benchmark.parquet")).collect()
    kept = corpus_pipeline.free_of_benchmarks(spark, docs, tables).collect()
    clean = {r.doc_id for r in found if not r.n_hit}
    assert {r.row_id for r in kept} == clean and 0 < len(kept) == len(clean) < len(found)


def test_sources_come_near_their_targets(spark, tables, docs):
    rows = mixing.mix(docs).collect()
    mixed = corpus_pipeline.mixed_sources(spark, docs, tables)
    assert "row_id" not in mixed.columns
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(
        F.sum(F.size(F.split(F.trim("text"), r"\s+"))).alias("n")).collect()}
    for source, target in {(r.source, r.target) for r in rows}:
        assert abs(taken[source] - target) <= max(r.size for r in rows)


def test_whole_run(spark, tables, tmp_path):
    """All documents that stay are encoded; a table without rows gives none."""
    whole = corpus_pipeline.run(spark, tables)
    assert whole.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    rows = whole.orderBy("start").collect()
    total = spark.read.parquet(f"{tables}/documents.parquet").count()
    assert total / 4 < len({r.doc_id for r in rows}) < total
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
