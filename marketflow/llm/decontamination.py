"""Benchmark decontamination with a positional inverted index of the training text.

The index is built in blocks of documents.  A block stores, for every term, the
ascending positions at which it occurs.  A phrase is looked up from its rarest
term in the block: that term's positions, moved back by its place in the phrase,
are candidate starts, and each further term, rarer ones first, keeps the starts
at which it stands in its own place too.  Most phrases hold a term that a block
lacks, and end there.  Blocks are independent, so no term's postings ever meet in
one task, however common the term is.

Benchmark items are searched in groups of bounded size, each group against all
blocks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.stages import store
from marketflow.sources.tables import read_table

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_SEPARATORS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
_TO_WORDS = bytes(32 if _SEPARATORS.match(bytes([b]).lower()) else bytes([b]).lower()[0]
                  for b in range(256))

# UTF-8 bytes of text in one block of the index, and of benchmark text in one group.
BLOCK_BYTES = 8 << 20
GROUP_BYTES = 16 << 20

INDEX_SCHEMA = ("block string, doc_ids array<long>, doc_ends array<long>, terms binary, "
                "term_ends binary, positions binary")
_SPANS = "array<struct<start:long,stop:long>>"


def word_codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit codes of all words of the texts, and where each text's words end."""
    words = [(x or "").encode().translate(_TO_WORDS).split() for x in texts]
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    flat = np.empty(int(ends[-1]) if len(ends) else 0, dtype=object)
    flat[:] = [w for text in words for w in text]
    codes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, np.uint64)
    return codes, ends


def build_index(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Index all documents: one row per block, with the postings of all its terms."""
    def block_row(name: str, ids: list, texts: list) -> pa.RecordBatch:
        codes, ends = word_codes(texts)
        order = np.argsort(codes, kind="stable")
        terms, starts = np.unique(codes[order], return_index=True)
        row = {"block": name, "doc_ids": ids, "doc_ends": ends, "terms": terms.tobytes(),
               "term_ends": np.append(starts[1:], len(codes)).astype("<u4").tobytes(),
               "positions": order.astype("<u4").tobytes()}
        kinds = (pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3)
        return pa.record_batch([pa.array([x], k) for x, k in zip(row.values(), kinds)],
                               names=list(row))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, n, ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= block_bytes:
                    yield block_row(f"{part}-{n}", ids, texts)
                    n, ids, texts, size = n + 1, [], [], 0
        if ids:
            yield block_row(f"{part}-{n}", ids, texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(indexed, INDEX_SCHEMA)


class Postings:
    """One block of the index, opened for search."""

    def __init__(self, row: dict) -> None:
        self.doc_ends = np.asarray(row["doc_ends"], np.int64)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.ends = np.frombuffer(row["term_ends"], "<u4").astype(np.int64)
        self.positions = np.frombuffer(row["positions"], "<u4")

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each term's postings start, and how many it has here (0: none)."""
        at = np.minimum(np.searchsorted(self.terms, codes), max(len(self.terms) - 1, 0))
        if not len(self.terms):
            return at, np.zeros(len(codes), np.int64)
        starts = np.where(at > 0, self.ends[at - 1], 0)
        return starts, np.where(self.terms[at] == codes, self.ends[at] - starts, 0)

    def phrase(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Positions at which the given terms stand next to each other in one document."""
        found = None
        for k in np.argsort(counts, kind="stable").tolist():
            places = self.positions[starts[k]:starts[k] + counts[k]].astype(np.int64)
            if found is None:
                found = places - k
            else:
                at = np.searchsorted(places, found + k)
                found = found[places[np.minimum(at, len(places) - 1)] == found + k]
            if not len(found):
                return found
        found = found[found >= 0]
        doc = np.searchsorted(self.doc_ends, found, "right")
        return found[found + len(counts) <= self.doc_ends[np.minimum(doc, len(self.doc_ends) - 1)]]

    def near(self, starts: np.ndarray, counts: np.ndarray, span: int) -> np.ndarray:
        """Where a stretch of ``span`` words of one document holds all given terms, in any order.

        Such a stretch lies around an occurrence of the rarest term, so the search starts there.
        """
        terms = [self.positions[starts[k]:starts[k] + counts[k]].astype(np.int64)
                 for k in np.argsort(counts, kind="stable").tolist()]
        found = terms[0]
        doc = np.searchsorted(self.doc_ends, found, "right")
        low = np.maximum(np.where(doc > 0, self.doc_ends[doc - 1], 0), found - span + 1)
        high = np.minimum(self.doc_ends[doc], found + span)
        for places in terms[1:]:
            at = np.searchsorted(places, low)
            keep = places[np.minimum(at, len(places) - 1)] < high
            keep &= at < len(places)
            found, low, high = found[keep], low[keep], high[keep]
            if not len(found):
                return found
        # All terms are close to these; now see which of them share a stretch.
        stretches = []
        for a, b in zip(low.tolist(), high.tolist()):
            close = [x[np.searchsorted(x, a):np.searchsorted(x, b)] for x in terms]
            first = np.unique(np.concatenate(close))
            last = np.max([np.append(x, b + span)[np.searchsorted(x, first)] for x in close], axis=0)
            stretches.append(first[last < np.minimum(first + span, b)])
        return np.unique(np.concatenate(stretches))


def _search(index: DataFrame, items: pd.DataFrame,
            lookup: Callable[[Postings, np.ndarray, np.ndarray], np.ndarray],
            window: int, span: int | None = None) -> DataFrame:
    """Look up the windows of some items in all blocks; one row per hit document and item.

    A match covers ``span`` words from its place on, or as many as the window has.
    """
    codes, ends = word_codes(items["text"].tolist())
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
    windows: dict[bytes, tuple[int, int, set[int]]] = {}
    for item, (a, b) in enumerate(zip(starts.tolist(), ends.tolist())):
        width = min(window, b - a)
        for at in range(a, b - width + 1) if width else ():
            windows.setdefault(codes[at:at + width].tobytes(), (at, width, set()))[2].add(item)
    sought = list(windows.values())
    edges = np.array([(at, at + width) for at, width, _ in sought], np.int64).reshape(-1)
    ids = items["item_id"].astype("Int64").tolist()
    shared = index.sparkSession.sparkContext.broadcast((codes, edges, sought, ids))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, edges, sought, ids = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                postings = Postings(row)
                first, counts = postings.find(codes)
                rarest = np.minimum.reduceat(np.append(counts, 0), edges)[::2] \
                    if len(edges) else np.zeros(0)
                hits: dict[tuple[int, int], list[dict]] = {}
                for k in np.flatnonzero(rarest).tolist():
                    at, width, owners = sought[k]
                    places = lookup(postings, first[at:at + width], counts[at:at + width])
                    docs = np.searchsorted(postings.doc_ends, places, "right")
                    for doc, place in zip(docs.tolist(), places.tolist()):
                        low = int(postings.doc_ends[doc - 1]) if doc else 0
                        stop = min(place + (span or width), int(postings.doc_ends[doc]))
                        match = {"start": place - low, "stop": stop - low}
                        for item in owners:
                            spans = hits.setdefault((doc, item), [])
                            if spans and spans[-1]["stop"] == match["stop"] - 1 \
                                    and spans[-1]["start"] <= match["start"]:
                                spans[-1]["stop"] = match["stop"]
                            else:
                                spans.append(match)
                keys = list(hits)
                yield pa.record_batch({
                    "block": pa.array([row["block"]] * len(keys), pa.string()),
                    "ordinal": pa.array([d for d, _ in keys], pa.int32()),
                    "doc_id": pa.array([row["doc_ids"][d] for d, _ in keys], pa.int64()),
                    "item_id": pa.array([None if pd.isna(ids[i]) else int(ids[i])
                                         for _, i in keys], pa.int64()),
                    "spans": pa.array([hits[k] for k in keys], pa.list_(pa.struct(
                        [("start", pa.int64()), ("stop", pa.int64())])))})

    return index.mapInArrow(
        found, f"block string, ordinal int, doc_id long, item_id long, spans {_SPANS}")


def _in_groups(benchmark: DataFrame, group_bytes: int,
               search: Callable[[pd.DataFrame], DataFrame]) -> DataFrame:
    """Run ``search`` for all items, of which the driver holds ``group_bytes`` at a time."""
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    groups = size // group_bytes + 1
    key = F.pmod(F.xxhash64("text", "item_id"), F.lit(groups))
    return reduce(DataFrame.union, [search(items.where(key == g).toPandas())
                                    for g in range(groups)])


def phrase_matches(index: DataFrame, benchmark: DataFrame, window: int = 10,
                   group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Exact matches of any ``window`` consecutive words of an item.

    One row per document and item, with the matched spans as word positions
    in the document.  A shorter item is one window; one without words or with
    null text matches nothing.
    """
    return _in_groups(benchmark, group_bytes, lambda items: _search(
        index, items, Postings.phrase, window))


def proximity_matches(index: DataFrame, benchmark: DataFrame, window: int = 10, span: int = 20,
                      group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Stretches of ``span`` words that hold all of ``window`` consecutive words of an item.

    The words may stand in any order with others between them, so these also find passages
    that were reordered or padded; a word that the window repeats is needed once.  Rows are
    as in :func:`phrase_matches`, whose matches are all found here too.
    """
    def near(postings: Postings, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return postings.near(starts, counts, span)

    return _in_groups(benchmark, group_bytes, lambda items: _search(
        index, items, near, window, span))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                  span: int | None = None) -> DataFrame:
    """Per document: its words, the words inside matches, and the items matched.

    With a ``span``, ``near_items`` counts the items with a proximity match too.  Null and empty texts have no words and are clean.  An item without
    item_id counts as a match but has no name to list.
    """
    index = store(build_index(docs), "postings")
    matches = phrase_matches(index, benchmark, window)
    merged = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda s, x: F.struct(
            (s["n"] + F.greatest(x["stop"] - F.greatest(x["start"], s["end"]), F.lit(0)))
            .alias("n"), F.greatest(x["stop"], s["end"]).alias("end")))
    hit = matches.groupBy("block", "ordinal").agg(
        merged["n"].alias("n_hit"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    end = F.col("doc_ends")
    every = (index.select("block", "doc_ends", F.posexplode("doc_ids").alias("ordinal", "doc_id"))
             .select("block", "ordinal", "doc_id",
                     (F.get(end, F.col("ordinal"))
                      - F.coalesce(F.get(end, F.col("ordinal") - 1), F.lit(0))).alias("n_words")))
    found = every.join(hit, ["block", "ordinal"], "left")
    more = []
    if span is not None:
        near = proximity_matches(index, benchmark, window, span).groupBy("block", "ordinal").agg(
            F.count_distinct("item_id").alias("near_items"))
        found = found.join(near, ["block", "ordinal"], "left")
        more = [F.coalesce("near_items", F.lit(0)).cast("long").alias("near_items")]
    return found.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), *more)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat ten or more consecutive words of a benchmark item.

    ``n_near`` counts the items of which ten such words stand within twenty, in any order.
    """
    found = contamination(read_table(spark, tables_dir, "documents"),
                          read_table(spark, tables_dir, "benchmark"), span=20)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.col("near_items").alias("n_near"))
