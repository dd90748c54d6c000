"""Byte-level BPE: texts to token ids by a file of merge ranks, and ids back to bytes.

A text is split into pieces by a pattern, and in each piece the adjacent tokens whose
union has the lowest rank are merged, the leftmost ones first, until no union is in
the file.  Merges wait in a queue with a bucket of places for each rank.  Words of 64
bits mark the buckets in use, and further words mark the words in use, so the next
rank is found by a few searches for the lowest set bit.  Entries whose tokens have
changed since are skipped when their bucket comes up.

All new pieces of a stretch of text are merged together as one long chain of tokens
that is cut between pieces.  So a bucket holds its rank's places in all of them, and
one piece of ten million bytes costs no more than a million short ones.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from marketflow.llm.pieces import PieceMemory, stretches
from marketflow.sources.tables import read_table

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Characters of text that are encoded at once, but for a single longer text.
STRETCH_CHARS = 6_000_000


class RankQueue:
    """Places waiting at small integer ranks; the lowest rank's bucket leaves first."""

    def __init__(self, ranks: int) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels: list[list[int]] = []
        while not self.levels or ranks > 1:
            ranks = -(-ranks // 64)
            self.levels.append([0] * ranks)

    def push(self, rank: int, places: np.ndarray) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            bucket.append(places)
            return
        self.buckets[rank] = [places]
        for level in self.levels:
            word = rank >> 6
            used = level[word]
            level[word] = used | 1 << (rank & 63)
            if used:
                return
            rank = word

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank in use with all its places, or None when nothing waits."""
        if not self.buckets:
            return None
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            rank = rank << 6 | (word & -word).bit_length() - 1
        at = rank
        for level in self.levels:
            level[at >> 6] ^= 1 << (at & 63)
            at >>= 6
            if level[at]:
                break
        return rank, np.concatenate(self.buckets.pop(rank))


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in rank_file.splitlines() if line)}


class PieceEncoder(PieceMemory):
    """Splits texts by a pattern and merges the bytes of each piece by rank."""

    def __init__(self, rank_file: bytes, pattern: str) -> None:
        super().__init__()
        self.split = regex.compile(pattern).findall
        self.ranks = ranks = read_ranks(rank_file)
        self.size = max(ranks.values(), default=0) + 1
        self.queue = RankQueue(self.size)
        self.single = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64)
        # Each pair of tokens whose union is a token, as one number, and that token.
        unions = sorted((ranks[token[:k]] * self.size + ranks[token[k:]], rank)
                        for token, rank in ranks.items() for k in range(1, len(token))
                        if token[:k] in ranks and token[k:] in ranks)
        self.pairs, self.unions = np.array([*unions, (np.iinfo(np.int64).max, -1)]).T

    def union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each two tokens' union, or -1; -1 stands for no token."""
        pair = left * self.size + right
        at = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.unions[at], -1)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of some pieces, none of them empty, each as 32-bit numbers."""
        firsts = np.cumsum([0, *map(len, pieces)])
        n = int(firsts[-1])
        # A token is known by its first byte.  Place n stands for the lack of a neighbour.
        tokens = np.append(self.single[np.frombuffer(b"".join(pieces), np.uint8)], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[firsts[1:] - 1], after[n], before[firsts[:-1]] = n, n, n
        waiting = self.union(tokens, tokens[after])
        queue = self.queue

        def push(places: np.ndarray) -> None:
            ranks = waiting[places]
            order = ranks.argsort(kind="stable")
            ranks, places = ranks[order], places[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(places)]
            for a, b in zip(cuts, cuts[1:]):
                if b:
                    queue.push(int(ranks[a]), places[a:b])

        push(np.flatnonzero(waiting >= 0))
        while (entry := queue.pop()) is not None:
            rank, left = entry
            left = np.sort(left[waiting[left] == rank])
            # A place may have been pushed twice.
            left = left[np.append(left[1:] != left[:-1], True)[:len(left)]]
            # Of pairs that share tokens, as in "aaa", every other one merges.
            shared = np.append(False, after[left[:-1]] == left[1:])
            if shared.any():
                number = np.arange(len(left))
                run = np.maximum.accumulate(np.where(shared, 0, number))
                left = left[(number - run) % 2 == 0]
            right = after[left]
            end = after[right]
            tokens[left], tokens[right], waiting[right] = rank, -1, -1
            after[left], before[end] = end, left
            changed = np.concatenate([left, before[left]])
            changed = changed[changed < n]
            waiting[changed] = self.union(tokens[changed], tokens[after[changed]])
            push(changed[waiting[changed] >= 0])
        alive = tokens[:n] >= 0
        ids = tokens[:n][alive].astype("<i4").tobytes()
        ends = 4 * np.append(0, np.cumsum(alive))[firsts]
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece: its own, if it is a token as a whole, or those of its parts."""
        spelt = [piece.encode() for piece in pieces]
        merged = iter(self.merge([piece for piece in spelt if piece not in self.ranks]))
        return [self.ranks[piece].to_bytes(4, "little") if piece in self.ranks else next(merged)
                for piece in spelt]


@lru_cache(maxsize=1)
def piece_encoder(rank_file: bytes, pattern: str) -> PieceEncoder:
    """The encoder that a Python worker keeps from one task to the next."""
    return PieceEncoder(rank_file, pattern)


def encode_texts(docs: DataFrame, rank_file: bytes, pattern: str = PATTERN) -> DataFrame:
    """``doc_id, ids`` for each row: its text as token ids, without special tokens.

    A null or empty text has no ids; rows may share a doc_id or have none.  Characters
    that are newer than the installed ``regex`` module count as neither letter nor digit.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value, pattern)
        for batch, texts in stretches(batches, STRETCH_CHARS):
            found = encoder.encode(texts)
            ids = pa.array(np.frombuffer(b"".join(found), "<i4"), pa.int32())
            offsets = pa.array(np.cumsum([0, *map(len, found)]) // 4, pa.int32())
            yield pa.record_batch({"doc_id": batch["doc_id"],
                                   "ids": pa.ListArray.from_arrays(offsets, ids)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encoded, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Add ``decoded``: the bytes that each row's ``ids`` stand for; null ids stand for none."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)
    rows = encoded.drop("decoded")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(shared.value)
        tokens = np.full(max(ranks.values(), default=0) + 1, b"", object)
        tokens[list(ranks.values())] = list(ranks)
        tokens = pa.array(tokens, pa.large_binary())
        for batch in batches:
            texts = [b"" if ids.values is None else b"".join(tokens.take(ids.values).to_pylist())
                     for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    return rows.mapInArrow(decoded, StructType(
        [*rows.schema.fields, StructField("decoded", BinaryType())]))


def rank_file_bytes(path: str | None = None) -> bytes:
    """A file of merge ranks; by default the multilingual one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again and give checksums of both."""
    ranks = rank_file_bytes()
    both = decode_ids(encode_texts(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"),
                              256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
