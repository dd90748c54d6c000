"""Long strings that occur more than once, found by expanding intervals of a suffix array.

A window is a string of ``length`` bytes.  Its anchor is the 64-byte string in it with the
smallest hash, so equal windows have equal anchors wherever they stand.  Neighbouring
windows with one anchor form a segment.  Segments whose anchor occurs once hold no
repeat and equal segments are repeats as a whole; only different segments around one anchor
need their text compared.  Those are gathered in blocks of bounded size and cut to the
part whose window codes occur again, as equal strings have equal codes.  In each block
backward extension on the Burrows-Wheeler transform finds the common prefixes of
neighbouring suffixes in increasing order of their length, up to ``length``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.repeats import path_codes
from marketflow.llm.stages import store
from marketflow.sources.tables import read_table

ANCHOR_BYTES = 64
# Segments compared in one block; an anchor with more is settled by counting window codes.
BLOCK_SEGMENTS = 4_000
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)


def byte_codes(text: bytes) -> np.ndarray:
    """A code for each byte, from which those of longer strings are put together."""
    codes = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * _SPREAD
    return codes ^ (codes >> np.uint64(31))


def segments(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """First and last window, anchor code and content code of each segment, and all window codes."""
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    anchors = path_codes(byte_codes(text), ANCHOR_BYTES)
    # A window's code comes from those of the strings of anchor length that cover it.
    count = len(text) - length + 1
    windows = anchors[:count]
    for at in (*range(ANCHOR_BYTES, length - ANCHOR_BYTES, ANCHOR_BYTES), length - ANCHOR_BYTES):
        windows = (windows ^ (windows >> np.uint64(29))) * _SPREAD + anchors[at:at + count]
    # The smallest hash of all strings in a window; of equal ones, the first.
    least = (anchors & _HIGH) | np.arange(len(anchors), dtype=np.uint64)
    span, width = length - ANCHOR_BYTES + 1, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    place = (least & _LOW).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    last = np.append(first[1:], len(place)) - 1
    content = windows[first] * _SPREAD + windows[last] + (last - first).astype(np.uint64)
    return first, last, anchors[place[first]].view(np.int64), content.view(np.int64), windows


def suspects(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces with a string whose code occurs again, and the first and last start of such strings.

    Every string of ``length`` bytes that occurs again in the pieces lies between the two.
    """
    edges = np.cumsum([0] + [len(x) + 1 for x in pieces])
    codes = path_codes(byte_codes(b"".join(x + b"\0" for x in pieces)), length)
    piece = np.repeat(np.arange(len(pieces)), np.diff(edges))[:len(codes)]
    at = np.flatnonzero(np.arange(len(codes)) + length < edges[piece + 1])
    order = np.argsort(codes[at])
    same = codes[at[order[1:]]] == codes[at[order[:-1]]]
    at = np.unique(at[np.concatenate((order[1:][same], order[:-1][same]))])
    used, first = np.unique(piece[at], return_index=True)
    last = np.append(first[1:], len(at))[:len(first)] - 1
    return used, at[first] - edges[used], at[last] - edges[used]


def repeated_starts(pieces: list[bytes], length: int) -> np.ndarray:
    """Starts in the joined pieces, each with one separator after it, of strings that occur again."""
    text = np.concatenate([np.append(np.frombuffer(x, np.uint8).astype(np.int64) + 1, 0)
                           for x in pieces])
    n = len(text)
    # Sort all rotations, by seven symbols first and then by twice as many each time.
    rank, depth = np.zeros(n, np.int64), 7
    for k in range(depth):
        rank = (rank << 9) | np.roll(text, -k)
    rank = np.unique(rank, return_inverse=True)[1]
    while depth < length:
        rank = np.unique(rank * n + np.roll(rank, -depth), return_inverse=True)[1]
        depth *= 2
    order = np.argsort(rank, kind="stable")
    before = text[order - 1]
    symbols, sizes = np.unique(text, return_counts=True)
    rows = np.split(np.argsort(before, kind="stable"), np.cumsum(sizes)[:-1])
    starts = np.cumsum(sizes) - sizes
    # A boundary parts two neighbours with a shorter common prefix; put each symbol before both.
    parted = np.zeros(n + 1, bool)
    parted[[0, n]] = True
    fresh = starts[1:]
    parted[fresh] = True
    for _ in range(1, length):
        found = []
        for start, at in zip(starts, rows):
            k = np.searchsorted(at, fresh)
            p = start + k[(k > 0) & (k < len(at))]
            p = p[~parted[p]]
            parted[p] = True
            found.append(p)
        fresh = np.unique(np.concatenate(found))
        if not len(fresh):
            break
    return np.sort(order[~parted[:-1] | ~parted[1:]])


def _per_document(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``doc_id, text`` with the list of each document's ``rows``, which are keyed by ``doc``."""
    lists = rows.groupBy("doc").agg(F.collect_list(F.struct(
        *[c for c in rows.columns if c != "doc"])).alias("rows"))
    return docs.join(lists, "doc", "left")


def repeated_windows(docs: DataFrame, length: int, block_segments: int) -> DataFrame:
    """Windows of each document that occur elsewhere: ``doc, content, offsets``.

    ``offsets`` count from the first window of the segment with that content
    code; null means all of them.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [segments(text.as_py(), length)[2:4] for text in batch["text"]]
            if found:
                anchors, contents = zip(*found)
                yield pa.record_batch({
                    "doc": np.repeat(batch["doc"].to_numpy(), [len(x) for x in anchors]),
                    "anchor": np.concatenate(anchors), "content": np.concatenate(contents)})

    found = store(docs.mapInArrow(listed, "doc long, anchor long, content long"), "segments")
    # Stored, so that the join can split an anchor that very many segments share.
    again = store(found.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
        .where("n > 1"), "segments")
    met = store(found.join(again, "anchor").select(
        "doc", "anchor", "content", (F.col("low") != F.col("high")).alias("mixed")), "segments")
    # One document of each different segment lends its text.
    kinds = store(met.where("mixed").groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min("doc").alias("doc")), "segments")
    crowded = kinds.groupBy("anchor").count().where(F.col("count") > block_segments)
    lent = kinds.join(crowded.select("anchor", F.lit(True).alias("crowded")), "anchor", "left")
    blocks = 2 * kinds.count() // block_segments + 1

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, rows in zip(batch["text"], batch["rows"]):
                text, wanted = text.as_py(), {r["content"]: r for r in rows.as_py()}
                out = []
                first, last, anchor, content, windows = segments(text, length)
                for a, b, key, code in zip(first.tolist(), last.tolist(), anchor.tolist(),
                                           content.tolist()):
                    if row := wanted.pop(code, None):
                        crowd = bool(row["crowded"])
                        out.append((key % blocks, code, row["n"],
                                    None if crowd else text[a:b + length],
                                    windows[a:b + 1].view(np.int64).tolist() if crowd else None))
                if out:
                    block, code, n, piece, codes = zip(*out)
                    yield pa.record_batch({
                        "block": pa.array(block, pa.int64()), "content": pa.array(code, pa.int64()),
                        "n": pa.array(n, pa.int64()), "piece": pa.array(piece, pa.binary()),
                        "windows": pa.array(codes, pa.list_(pa.int64()))})

    texts = store(_per_document(docs, lent.select("doc", "content", "n", "crowded"))
                  .where("rows is not null").select("text", "rows").mapInArrow(
        pieces, "block long, content long, n long, piece binary, windows array<long>"), "segments")

    def compared(table: pa.Table) -> pa.Table:
        # Rows that share a doc_id may lend one segment twice.
        kept = {c: p for c, p in zip(table["content"].to_pylist(), table["piece"].to_pylist())}
        contents, strings = list(kept), list(kept.values())
        used, low, high = suspects(strings, length)
        contents = [contents[i] for i in used]
        strings = [strings[i][a:b + length] for i, a, b in zip(used, low, high)]
        edges = np.cumsum([0] + [len(x) + 1 for x in strings])
        hits = repeated_starts(strings, length) if strings else np.zeros(0, np.int64)
        piece = np.searchsorted(edges, hits, "right") - 1
        inside = hits + length < edges[piece + 1]
        hits, piece = hits[inside], piece[inside]
        used, starts = np.unique(piece, return_index=True)
        return pa.table({
            "content": pa.array([contents[i] for i in used], pa.int64()),
            "offsets": pa.ListArray.from_arrays(
                pa.array(np.append(starts, len(hits)), pa.int32()),
                pa.array((hits - edges[piece] + low[piece]).astype(np.int32)))})

    near = texts.where("piece is not null").groupBy("block").applyInArrow(
        compared, "content long, offsets array<int>")
    spread = (texts.where("windows is not null").dropDuplicates(["content"])
              .select("content", F.posexplode("windows").alias("offset", "window")))
    common = spread.groupBy("window").count().where("count > 1").select("window")
    far = spread.join(common, "window").groupBy("content").agg(
        F.collect_list("offset").alias("offsets"))
    whole = kinds.where("n > 1").select("content", F.lit(None).cast("array<int>").alias("offsets"))
    partly = near.unionByName(far).join(whole.select("content"), "content", "left_anti")
    return (met.where("not mixed").select("doc", "content",
                                          F.lit(None).cast("array<int>").alias("offsets"))
            .unionByName(met.where("mixed").join(partly.unionByName(whole), "content")
                         .select("doc", "content", "offsets")))


def without_common_strings(docs: DataFrame, length: int = 200,
                           block_segments: int = BLOCK_SEGMENTS) -> DataFrame:
    """Each document without bytes of strings that occur elsewhere.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: every byte covered by a string of
    ``length`` bytes (at least 64) that also starts anywhere else, in the same document or
    another one, is removed; ``n_spans`` counts the removed runs.  Null and short texts hold
    no such string.  Each row is a document, also where rows share a doc_id or have none.
    """
    missing = int(np.iinfo(np.int64).min)
    docs = docs.select(F.col("doc_id").cast("long"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(missing)).alias("doc"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = repeated_windows(docs.select("doc", "text"), length, block_segments)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, rows in zip(batch["text"], batch["rows"]):
                text, marks = text.as_py(), {r["content"]: r["offsets"] for r in rows.as_py() or []}
                edges = np.zeros(len(text) + 1, np.int64)
                if marks:
                    first, last, _, content, _ = segments(text, length)
                    for a, b, code in zip(first.tolist(), last.tolist(), content.tolist()):
                        if code in marks:
                            at = marks[code]
                            at = np.arange(a, b + 1) if at is None else a + np.array(at)
                            edges[at] += 1
                            edges[at + length] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                out.append((len(text), int(gone.sum()), spans,
                            np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text))
            n_bytes, n_removed, n_spans, kept = zip(*out) if out else ((),) * 4
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_bytes": pa.array(n_bytes, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "n_spans": pa.array(n_spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    return _per_document(docs, found).select("doc_id", "text", "rows").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_common_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document when strings of 200 bytes found elsewhere are removed."""
    return without_common_strings(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
