"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane.

A fingerprint holds, for each of 64 bits, whether most of a document's shingle
hashes have that bit.  Documents are linked when their fingerprints differ in
few bits.  Two fingerprints within ``radius`` bits agree in at least one of
``radius + 1`` bands of bits, so only fingerprints that share a band meet.

Where they meet, fingerprints are stored by bit plane: one machine word holds the
same bit of 64 fingerprints, and a few logical operations add that bit to 64
distances at once, kept as carry-save counters.  A word whose 64 distances have
all passed the radius is not looked at again.

Equal fingerprints are one node from the start, and each task reports the links of
a group as a tree, so the output grows with the documents, not with pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.components import components
from marketflow.llm.stages import store
from marketflow.sources.tables import read_table

BITS = 64
HASH_SEED = 42
# Most fingerprints of one band value that one task compares with each other.
TILE = 8192


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text's word shingles; 0 when it has no word.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:len(words) - width] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED)
                          for a, b in zip(starts, ends[width - 1:].tolist())),
                         np.dtype("<u8"), len(starts))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fp`` for every document; ``fp`` is the fingerprint as a signed number."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle) for x in batch["text"]], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fp": pa.array(found.view(np.int64))})

    ids = docs.select(F.col("doc_id").cast("long"), "text")
    return ids.mapInArrow(hashed, "doc_id long, fp long")


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of fingerprints: row b holds bit b of all of them, 64 to a word."""
    padded = np.zeros(-(-(len(values) + 1) // 64) * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def close_pairs(groups: np.ndarray, values: np.ndarray,
                radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in one group whose fingerprints differ in at most ``radius`` bits.

    ``groups`` is sorted.  Pairs come by their distance in position: all
    fingerprints meet the next one, then the one after, as long as any group
    reaches that far.
    """
    if radius > 6:
        raise ValueError("the counters hold distances up to 6")
    n = len(values)
    reach = np.searchsorted(groups, groups, "right") - np.arange(n)
    planes = _planes(values)
    n_words = planes.shape[1]
    spare = np.concatenate([planes, np.zeros((BITS, 1), np.uint64)], axis=1)
    open_lanes = np.zeros(n_words * 64, bool)
    for step in range(1, int(reach.max(initial=0))):
        open_lanes[:n] = reach > step
        open_words = np.packbits(open_lanes, bitorder="little").view(np.uint64)
        at = np.flatnonzero(open_words)
        over = ~open_words[at]
        ones, twos, fours = (np.zeros(len(at), np.uint64) for _ in range(3))
        skip, shift = step // 64, np.uint64(step % 64)
        for b in range(BITS):
            low = spare[b, np.minimum(at + skip, n_words)]
            if shift:
                high = spare[b, np.minimum(at + skip + 1, n_words)]
                low = (low >> shift) | (high << (np.uint64(64) - shift))
            carry = planes[b, at] ^ low
            ones, carry = ones ^ carry, ones & carry
            twos, carry = twos ^ carry, twos & carry
            fours, carry = fours ^ carry, fours & carry
            over |= carry
            if b % 8 == 7:
                past = over | _above(ones, twos, fours, radius)
                alive = np.flatnonzero(~past)
                if len(alive) < len(at):
                    at, over = at[alive], over[alive]
                    ones, twos, fours = ones[alive], twos[alive], fours[alive]
                if not len(at):
                    break
        if len(at):
            close = ~(over | _above(ones, twos, fours, radius))
            word, lane = np.nonzero(np.unpackbits(close.view(np.uint8).reshape(-1, 8), axis=1,
                                                  bitorder="little"))
            first = at[word] * 64 + lane
            yield first, first + step


def _above(ones: np.ndarray, twos: np.ndarray, fours: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose three-bit counter is larger than ``radius``."""
    above, equal = np.zeros_like(ones), ~np.zeros_like(ones)
    for plane, bit in ((fours, 4), (twos, 2), (ones, 1)):
        if radius & bit:
            equal = equal & plane
        else:
            above = above | (equal & plane)
            equal = equal & ~plane
    return above


def _trees(groups: np.ndarray, values: np.ndarray, ids: np.ndarray,
           radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Each position's smallest linked id within its group, where that isn't its own."""
    owner = np.arange(len(ids))  # points at the owner's position; owners point at themselves
    for first, second in close_pairs(groups, values, radius):
        new = owner[first] != owner[second]
        if not new.any():
            continue
        parent = dict[int, int]()

        def find(x: int) -> int:
            while x in parent:
                x = parent[x]
            return x

        met = np.unique(np.stack([owner[first[new]], owner[second[new]]]), axis=1)
        for a, b in met.T.tolist():
            a, b = find(a), find(b)
            if a != b:
                low, high = (a, b) if ids[a] <= ids[b] else (b, a)
                parent[high] = low
        moved = np.arange(len(ids))
        for x in parent:
            moved[x] = find(x)
        owner = moved[owner]
    linked = ids[owner] != ids
    return ids[linked], ids[owner][linked]


def fingerprint_links(nodes: DataFrame, radius: int = 4, tile: int = TILE) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``radius`` bits of each other.

    ``nodes`` has one row for each different fingerprint: ``fp, id``.  A band
    value shared by more than ``tile`` fingerprints is dealt out in tiles, and
    every two of its tiles meet in a task of their own.
    """
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    bands = F.array(*[F.struct(F.lit(i).alias("band"), F.expr(
        f"shiftrightunsigned(fp, {a}) & {(1 << (b - a)) - 1}L").alias("part"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))])
    banded = nodes.select("fp", "id", F.explode(bands).alias("x")).select("fp", "id", "x.*")
    crowded = store(banded.groupBy("band", "part").count().where(F.col("count") > tile)
                    .select("band", "part", F.ceil(F.col("count") / tile).alias("tiles")), "tiles")
    own = F.pmod(F.xxhash64("fp"), F.col("tiles"))
    dealt = (banded.join(crowded, ["band", "part"], "left")
             .withColumn("tiles", F.coalesce("tiles", F.lit(1))).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .select("fp", "id", F.xxhash64("band", "part", F.least("own", "other"),
                                            F.greatest("own", "other")).alias("meeting")))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[b[c].to_numpy() for c in ("meeting", "fp", "id")] for b in batches if b.num_rows]
        if parts:
            meeting, fp, ids = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(meeting, kind="stable")
            a, b = _trees(meeting[order], fp[order].view(np.uint64), ids[order], radius)
            yield pa.record_batch({"a": a, "b": b})

    return dealt.repartition("meeting").mapInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, fp, component_id`` for every document.

    ``component_id`` is the smallest doc_id reachable over links, the
    document's own included.  Texts without words, null and empty ones
    included, share fingerprint 0.  A document without doc_id links nothing; it
    gets the component of its fingerprint, null if no other document has one.
    """
    found = store(fingerprints(docs, shingle), "fingerprints")
    nodes = store(found.groupBy("fp").agg(F.min("doc_id").alias("id")), "fingerprints")
    labels = components(fingerprint_links(nodes.where("id is not null"), radius))
    named = store(nodes.join(labels, nodes.id == labels.node, "left")
                  .select("fp", F.coalesce("component", "id").alias("component_id")),
                  "fingerprints")
    return found.join(named, "fp").select("doc_id", "fp", "component_id")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document of the table."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")
