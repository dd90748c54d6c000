"""Two tokenizers' tokens of the same texts, aligned by the bytes they cover.

Tokenizer A is byte-level BPE, tokenizer B is BPE on characters with byte fallback.
Places where a token of both ends cut a text into groups of tokens that cover the
same bytes.  Most groups hold one token of each, so both lists of ends agree for long
stretches at a fixed shift.  Such a stretch is crossed by comparing blocks that double
in length; only where the lists differ does the search go token by token, up to the
next common end, which gives the new shift.

The last tokens of a group are linked.  They end at the same byte, so one is an ending
of the other.  The number of different linked pairs is therefore below the number of
bytes in both vocabularies, and the table that counts them is safe to broadcast.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.pieces import stretches
from marketflow.llm.stages import store
from marketflow.llm.token_files import PieceEncoder, tokenizer_text
from marketflow.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
# Characters of text that are aligned at once, but for a single longer text.
STRETCH_CHARS = 1_000_000
SUMMARY_SCHEMA = ("row_id long, doc_id long, n_a long, n_b long, n_groups long, "
                  "groups_sha256 string, links array<long>")


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in two rising arrays, with one last value, at which both hold the same value."""
    a, b, size = a.tolist(), b.tolist(), len(a)
    runs = []
    i = j = 0
    while i < size:
        start, step, growing = i, 1, True
        while step:
            if a[i:i + step] == b[j:j + step]:
                i, j = i + step, j + step
                if i >= size:
                    break
            else:
                growing = False
            step = step * 2 if growing else step // 2
        if i > start:
            runs.append((start, j - i + start, min(i, size) - start))
        if i < size:
            x, y = a[i], b[j]
            while x != y:
                if x < y:
                    i += 1
                    x = a[i]
                else:
                    j += 1
                    y = b[j]
            runs.append((i, j, 1))
            i, j = i + 1, j + 1
    first_a, first_b, lengths = np.array(runs, np.int64).reshape(-1, 3).T
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(first_a, lengths) + within, np.repeat(first_b, lengths) + within


def byte_level_tokens(tokenizer_json: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary.

    Its entries write a printable byte as itself and the others as the characters
    from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for entry, number in vocabulary.items():
        tokens[number] = bytes(byte[c] for c in entry) if set(entry) <= byte.keys() else b""
    return tokens


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a piece vocabulary; control pieces have none."""
    def piece(number: int) -> bytes:
        text = model.id_to_piece(number)
        if model.is_control(number) or model.is_unknown(number):
            return b""
        return bytes([int(text[3:-1], 16)]) if model.is_byte(number) else \
            text.replace("▁", " ").encode()
    return [piece(i) for i in range(model.get_piece_size())]


class Aligner:
    """Both tokenizers with the bytes of their tokens and their ids as text."""

    def __init__(self, tokenizer_json: str, piece_model: bytes) -> None:
        self.a = PieceEncoder(tokenizer_json)
        self.a.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        tokens = byte_level_tokens(tokenizer_json), piece_tokens(self.b)
        self.bytes_a, self.bytes_b = (pa.array(x, pa.large_binary()) for x in tokens)
        self.n_a, self.n_b = map(len, tokens)
        # Each id before a comma or, as its side's last token of a group, before another sign.
        self.written = pa.array([f"{i}{sign}" for size, end in ((self.n_a, "|"), (self.n_b, ";"))
                                 for sign in (",", end) for i in range(size)], pa.large_string())

    @staticmethod
    def _kept(ids: list[np.ndarray], tokens: pa.Array, texts: list[bytes]) -> list[bool]:
        """Which texts the ids of one tokenizer spell exactly."""
        spelt = tokens.take(pa.array(np.concatenate([*ids, np.zeros(0, np.int64)])))
        ends = np.frombuffer(spelt.buffers()[1], np.int64, len(spelt) + 1)
        cuts = ends[np.cumsum([0, *map(len, ids)])].tolist()
        data = memoryview(spelt.buffers()[2] or b"").cast("B")
        return [data[a:b] == text for a, b, text in zip(cuts, cuts[1:], texts)]

    def align(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids and group ends of A and B, each as one array, and the ends of texts in all four.

        A group's end is the place of its last token.  Texts that are empty or that a
        tokenizer doesn't spell exactly, with a space before them, have no tokens.
        """
        whole = [(" " + text).encode() for text in texts]
        ids_a = [np.frombuffer(ids, "<u4").astype(np.int64)
                 for ids in self.a.encode([" " + text for text in texts])]
        ids_b = [np.array(x, np.int64) for x in self.b.encode(texts, num_threads=1)]
        good = [bool(text) and a and b for text, a, b in zip(
            texts, self._kept(ids_a, self.bytes_a, whole), self._kept(ids_b, self.bytes_b, whole))]
        none = np.zeros(0, np.int64)
        ids_a = [x if ok else none for x, ok in zip(ids_a, good)]
        ids_b = [x if ok else none for x, ok in zip(ids_b, good)]
        a, b = np.concatenate([*ids_a, none]), np.concatenate([*ids_b, none])
        lengths_a, lengths_b = (pc.binary_length(tokens).to_numpy()
                                for tokens in (self.bytes_a, self.bytes_b))
        ends_a, ends_b = common_ends(np.cumsum(lengths_a[a]), np.cumsum(lengths_b[b]))
        texts_a, texts_b = np.cumsum([0, *map(len, ids_a)]), np.cumsum([0, *map(len, ids_b)])
        yield from (a, b, ends_a, ends_b, texts_a, texts_b, np.searchsorted(ends_a, texts_a))

    def written_groups(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray,
                       ends_b: np.ndarray) -> tuple[memoryview, np.ndarray]:
        """All groups as text, ``a1,a2|b1;a3|b2,b3;``, and where each id's text ends."""
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[ends_a], last_b[ends_b] = True, True
        before = np.append(0, ends_b + 1)
        place_a = np.arange(len(a)) + before[np.cumsum(last_a) - last_a]
        place_b = np.arange(len(b)) + (ends_a + 1)[np.cumsum(last_b) - last_b]
        order = np.empty(len(a) + len(b), np.int64)
        order[place_a] = a + self.n_a * last_a
        order[place_b] = 2 * self.n_a + b + self.n_b * last_b
        text = self.written.take(pa.array(order))
        return (memoryview(text.buffers()[2] or b""),
                np.frombuffer(text.buffers()[1], np.int64, len(text) + 1))


@lru_cache(maxsize=1)
def aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """The tokenizers that a Python worker keeps from one task to the next."""
    return Aligner(tokenizer_json, piece_model)


def align_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """``doc_id, a_ids, b_ids, a_ends, b_ends`` for each row.

    The ends say after how many tokens of A and of B each group ends.  All lists are
    empty where the text is null or empty or a tokenizer changes it.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(*shared.value)
        for batch, texts in stretches(batches, STRETCH_CHARS):
            a, b, ends_a, ends_b, texts_a, texts_b, groups = both.align(texts)
            counts = np.diff(groups)

            def lists(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()),
                                                pa.array(values, pa.int32()))

            yield pa.record_batch({
                "doc_id": batch["doc_id"], "a_ids": lists(a, texts_a), "b_ids": lists(b, texts_b),
                "a_ends": lists(ends_a + 1 - np.repeat(texts_a[:-1], counts), groups),
                "b_ends": lists(ends_b + 1 - np.repeat(texts_b[:-1], counts), groups)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        aligned, "doc_id long, a_ids array<int>, b_ids array<int>, a_ends array<int>, "
                 "b_ends array<int>")


def alignment_summary(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Counts, links and a checksum of the groups of each row, numbered in ``row_id``.

    A link is the id of A times the size of B's vocabulary plus the id of B.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(*shared.value)
        for batch, texts in stretches(batches, STRETCH_CHARS):
            a, b, ends_a, ends_b, texts_a, texts_b, groups = both.align(texts)
            text, ends = both.written_groups(a, b, ends_a, ends_b)
            cuts = ends[texts_a + texts_b].tolist()
            sums = [hashlib.sha256(text[x:y - 1]).hexdigest() if y > x else ""
                    for x, y in zip(cuts, cuts[1:])]
            links = pa.array(a[ends_a] * both.n_b + b[ends_b], pa.int64())
            yield pa.record_batch({
                "row_id": batch["row_id"], "doc_id": batch["doc_id"],
                "n_a": pa.array(np.diff(texts_a)), "n_b": pa.array(np.diff(texts_b)),
                "n_groups": pa.array(np.diff(groups)), "groups_sha256": pa.array(sums, pa.string()),
                "links": pa.ListArray.from_arrays(pa.array(groups, pa.int32()), links)})

    return docs.select(F.monotonically_increasing_id().alias("row_id"),
                       F.col("doc_id").cast("long"), "text").mapInArrow(summed, SUMMARY_SCHEMA)


def score_links(summary: DataFrame, b_size: int) -> DataFrame:
    """``row_id, n_best, count_sum``: how common each row's links are in all rows together.

    ``n_best`` counts links whose pair is as frequent as any other of its id of B.
    """
    links = summary.select("row_id", F.explode("links").alias("link"))
    counts = store(links.groupBy("link").agg(F.count("*").alias("n"))
                   .withColumn("b", F.col("link") % b_size), "link_counts")
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    known = counts.join(F.broadcast(highest), "b").select(
        "link", "n", (F.col("n") == F.col("highest")).alias("best"))
    return (links.join(F.broadcast(known), "link").groupBy("row_id")
            .agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum")))


def piece_model_bytes(path: str | None = None) -> bytes:
    """A piece model's file; by default the 32k one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as f:
        return f.read()


def alignment_scores(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """One row for each document: its tokens, groups and links, and how common the links are."""
    summary = store(alignment_summary(docs, tokenizer_json, piece_model), "alignment")
    size = sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    return (summary.join(score_links(summary, size), "row_id", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align both tokenizers on every document."""
    return alignment_scores(read_table(spark, tables_dir, "documents"), tokenizer_text(),
                            piece_model_bytes())
