"""Repeated passages, found among suffixes grouped by their first words.

Every position of a text starts a suffix, here a sequence of words.  Suffixes that
begin alike would share a path in a suffix tree.  No tree is built: repeats of a given
length are suffixes with equal 64-bit codes of that many words.  They are compared in
groups by first words: a rare first word is a group's whole prefix, a frequent one is
extended by the next words, and by all the words of a suffix where three still don't
make a group small enough.

Tasks send each distinct suffix of their documents once, packed into a few binary
rows for each group, which keeps frequent passages and the number of rows small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.sources.tables import read_table

# Suffixes in one group, and UTF-8 bytes of text that a task handles at once.
GROUP_SUFFIXES = 3_000_000
CHUNK_BYTES = 16 << 20
# Bits of a suffix's place in the tree that its first, second and third word decide.
PREFIX_BITS = (8, 5, 3)
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Codes of sequences put together from two parts."""
    x = a * _MIX[0] + b * _MIX[1]
    return x ^ (x >> np.uint64(29))


def path_codes(codes: np.ndarray, depth: int) -> np.ndarray:
    """The code of the ``depth`` symbols from each position on, as far as there are so many."""
    n = len(codes) - depth + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, length, done = None, 1, 0
    while True:
        if depth & length:
            part = codes[done:done + n]
            out = part if out is None else _join(out, part)
            done += length
        if 2 * length > depth:
            return out
        codes, length = _join(codes[:-length], codes[length:]), 2 * length


def split_codes(texts: list[str | None]) -> tuple[np.ndarray, list[list[bytes]]]:
    """Codes of all words between ASCII white space, and each text's words."""
    words = [(x or "").encode().split() for x in texts]
    flat = np.empty(sum(map(len, words)), dtype=object)
    flat[:] = [w for text in words for w in text]
    return (pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, np.uint64),
            words)


def tree_place(codes: np.ndarray) -> np.ndarray:
    """A suffix's place among all, from its first three words; suffixes with one prefix adjoin."""
    place = np.zeros(max(len(codes) - len(PREFIX_BITS) + 1, 0), np.uint32)
    for k, bits in enumerate(PREFIX_BITS):
        place = (place << np.uint32(bits)) | (codes[k:k + len(place)] >> np.uint64(64 - bits)
                                              ).astype(np.uint32)
    return place


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[str | None]]]:
    """Documents in chunks of bounded size, each in order of doc_id (null first)."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids.append(np.iinfo(np.int64).min if doc_id is None else doc_id)
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= CHUNK_BYTES:
                order = np.argsort(ids, kind="stable")
                yield np.array(ids)[order], [texts[i] for i in order.tolist()]
                ids, texts, size = [], [], 0
    if ids:
        order = np.argsort(ids, kind="stable")
        yield np.array(ids)[order], [texts[i] for i in order.tolist()]


def _suffixes(texts: list[str | None], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, place in the tree and path code of all suffixes of ``depth`` or more words."""
    codes, words = split_codes(texts)
    counts = np.array([len(w) for w in words], np.int64)
    doc = np.repeat(np.arange(len(texts)), counts)
    paths = path_codes(codes, depth)
    whole = doc[:len(paths)] == doc[depth - 1:] if len(paths) else np.zeros(0, bool)
    return doc[:len(paths)][whole], tree_place(codes)[:len(paths)][whole], paths[whole]


def group_table(docs: DataFrame, depth: int, group_suffixes: int = GROUP_SUFFIXES) -> np.ndarray:
    """The first and the last group of every place in the tree, so that groups are about equal.

    Counts all suffixes; the driver receives one number for each place.
    """
    places = 1 << sum(PREFIX_BITS)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(places, np.int64)
        for _, texts in _chunks(batches):
            counts += np.bincount(_suffixes(texts, depth)[1], minlength=places)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"place": pa.array(used, pa.int64()), "n": counts[used]})

    rows = (docs.select("doc_id", "text").mapInArrow(counted, "place long, n long")
            .groupBy("place").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(places, np.int64)
    counts[rows["place"]] = rows["n"]
    ends = np.cumsum(counts)
    return np.stack([(ends - counts) // group_suffixes,
                     np.maximum(ends - 1, 0) // group_suffixes]).astype(np.int32)


def spread(table: np.ndarray, place: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """The group of each suffix; those of a place with several groups go by their whole path."""
    first, last = table[0][place], np.maximum(table[1], table[0])[place]
    return first + (paths % (last - first + 1).astype(np.uint64)).astype(np.int32)


def repeated_paths(docs: DataFrame, depth: int,
                   group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Path codes of each document that an earlier document has too: ``doc_id, path``."""
    table = docs.sparkSession.sparkContext.broadcast(group_table(docs, depth, group_suffixes))

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _chunks(batches):
            doc, place, paths = _suffixes(texts, depth)
            # Rows with one doc_id are one document; they adjoin, and its first row stands for all.
            doc = np.searchsorted(ids, ids)[doc]
            group = spread(table.value, place, paths)
            order = np.lexsort((doc, paths))
            doc, group, paths = doc[order], group[order], paths[order]
            # One row for each path and document, then only the path's first document here
            # has to meet the other tasks'; the rest are repeats already and go to any group.
            same = np.concatenate(([False], paths[1:] == paths[:-1])) if len(paths) else paths > 0
            again = same & np.concatenate(([False], doc[1:] == doc[:-1])) if len(doc) else same
            group[same] = paths[same] % np.uint64(table.value.max() + 1)
            for seen, pick in ((False, ~same), (True, same & ~again)):
                order = np.lexsort((doc[pick], group[pick]))
                d, g, p = (x[pick][order] for x in (doc, group, paths))
                cuts = np.flatnonzero(np.diff(g)) + 1 if len(g) else []
                edges = [0, *cuts, len(g)] if len(g) else [0]
                for a, b in zip(edges, edges[1:]):
                    used, counts = np.unique(d[a:b], return_counts=True)
                    yield pa.record_batch({
                        "group": pa.array([g[a]], pa.int32()), "seen": pa.array([seen]),
                        "ids": pa.array([ids[used].tobytes()], pa.binary()),
                        "counts": pa.array([counts.astype("<u4").tobytes()], pa.binary()),
                        "paths": pa.array([p[a:b].tobytes()], pa.binary())})

    def met(table: pa.Table) -> pa.Table:
        doc, paths, seen = [], [], []
        for row in table.to_pylist():
            doc.append(np.repeat(np.frombuffer(row["ids"], np.int64),
                                 np.frombuffer(row["counts"], "<u4")))
            paths.append(np.frombuffer(row["paths"], np.uint64))
            seen.append(np.full(len(paths[-1]), row["seen"]))
        doc, paths, seen = (np.concatenate(x) for x in (doc, paths, seen))
        fresh = np.flatnonzero(~seen)
        order = fresh[np.lexsort((doc[fresh], paths[fresh]))]
        # Below a node, all leaves but those of its first document are repeats.
        later = np.concatenate(([False], (paths[order][1:] == paths[order][:-1])))
        start = np.maximum.accumulate(np.where(later, 0, np.arange(len(order))))
        later &= doc[order] != doc[order][start]
        flagged = np.concatenate([order[later], np.flatnonzero(seen)])
        flagged = flagged[np.argsort(doc[flagged], kind="stable")]
        return pa.table({"doc_id": doc[flagged], "path": paths[flagged].view(np.int64)})

    rows = docs.select("doc_id", "text").mapInArrow(
        sent, "group int, seen boolean, ids binary, counts binary, paths binary")
    return rows.groupBy("group").applyInArrow(met, "doc_id long, path long")


def without_repeats(docs: DataFrame, depth: int = 20,
                    group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Each document without the words covered by a repeat: ``doc_id, n_words, n_removed, kept``.

    A repeat is ``depth`` words in a row that also start earlier, in a document
    with a smaller doc_id or further up in the same one; ``kept`` is the rest,
    joined by spaces.  Null, empty and short texts hold no repeat.  Rows that
    share a doc_id, or have none, count as copies of one document and aren't
    repeats of each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    missing = F.lit(int(np.iinfo(np.int64).min))
    found = (repeated_paths(docs, depth, group_suffixes).groupBy("doc_id")
             .agg(F.collect_list("path").alias("paths"))
             .withColumnRenamed("doc_id", "_id"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, repeats in zip(batch["text"], batch["paths"]):
                codes, (words,) = split_codes([text.as_py()])
                paths = path_codes(codes, depth)
                bad = np.ones(len(paths), bool)
                bad[np.unique(paths, return_index=True)[1]] = False
                if repeats.is_valid:
                    bad |= np.isin(paths, repeats.values.to_numpy().view(np.uint64))
                edges = np.zeros(len(words) + 1, np.int64)
                edges[:len(bad)] += bad
                edges[depth:depth + len(bad)] -= bad
                keep = np.cumsum(edges[:len(words)]) == 0
                rows.append((len(words), len(words) - int(keep.sum()), b" ".join(
                    words if keep.all() else [words[i] for i in np.flatnonzero(keep).tolist()])
                    .decode()))
            n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    return (docs.join(found, F.coalesce("doc_id", missing) == F.col("_id"), "left")
            .select("doc_id", "text", "paths")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document when passages of 20 words seen before are removed."""
    return without_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
