"""Token ids on disk: one wavelet matrix per shard of documents.

A wavelet matrix stores a sequence of ids as bit planes, highest bit first; below
each plane the ids are parted, zeros first, in a stable way.  With counts of ones it
answers what stands at a position, how often an id occurs and where, straight from
the planes.  A shard's planes, document ends and document ids make one compressed
file, kept as one row of a Parquet dataset, so that any store Spark can write to
holds it and a lost task leaves no half-written file behind.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.llm.pieces import REMEMBERED, PieceTable, stretches
from marketflow.llm.stages import store
from marketflow.sources.tables import read_table

MAGIC = b"WMTX0001"
_HEAD = struct.Struct("<8sQQB")
SHARD_TOKENS = 1 << 22
END_ID = 2
SHARD_SCHEMA = "shard long, n_docs long, n_tokens long, data binary"

# Unicode white space.
_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + \
    "\u2028\u2029\u202f\u205f\u3000"
# Letters of the Latin blocks that hold nothing else, and a run of them, of digits or of signs
# that byte-level tokenizers never split further before they merge bytes.
_LATIN = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u01ff"
_UNIT = re.compile(f" ?(?:[{_LATIN}]+|[0-9]+|[!-&(-/:-@\\[-`{{-~]+)")
# Pieces between which no token reaches across, whatever their order.
_WHOLE = re.compile(f"[{_SPACE}]+[^{_SPACE}]+")
# Such pieces that are encoded as one text.
_TOGETHER = 2000
# Words whose ids a worker remembers while it writes shards.
WORDS = 600_000
# Characters of text that are encoded at once, but for a single longer text.
STRETCH_CHARS = 1_000_000


class WaveletMatrix:
    """A sequence of ids with access, counting and lookup of occurrences."""

    def __init__(self, planes: np.ndarray, n: int) -> None:
        """``planes``: packed bits, one row per bit of the ids, highest first."""
        self.planes, self.n = planes, n
        self.zeros = n - np.bitwise_count(planes).sum(axis=1, dtype=np.int64)

    @cached_property
    def before(self) -> np.ndarray:
        """Ones before each byte of a plane: eight times the planes' size, so only made for searches."""
        ones = np.cumsum(np.bitwise_count(self.planes), axis=1, dtype=np.int64)
        return np.concatenate([np.zeros((len(self.planes), 1), np.int64), ones], axis=1)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = max(int(ids.max(initial=0)).bit_length(), 1)
        planes = np.zeros((levels, -(-len(ids) // 8)), np.uint8)
        ids = ids.astype(np.min_scalar_type(1 << levels - 1))
        for k in range(levels):
            bits = (ids >> (levels - 1 - k)) & 1 == 1
            planes[k] = np.packbits(bits, bitorder="little")
            ids = np.concatenate([ids[np.flatnonzero(~bits)], ids[np.flatnonzero(bits)]])
        return cls(planes, len(ids))

    def _ones(self, k: int, i: int) -> int:
        """Ones among the first ``i`` bits of plane ``k``."""
        rest = int(self.planes[k, i // 8]) & ((1 << i % 8) - 1) if i % 8 else 0
        return int(self.before[k, i // 8]) + rest.bit_count()

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        value = 0
        for k in range(len(self.planes)):
            bit = int(self.planes[k, i // 8]) >> i % 8 & 1
            value = value << 1 | bit
            i = int(self.zeros[k]) + self._ones(k, i) if bit else i - self._ones(k, i)
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id among the first ``end`` stand below the last plane."""
        if value >> len(self.planes):
            return 0, 0
        low, high = 0, end
        for k in range(len(self.planes)):
            a, b = self._ones(k, low), self._ones(k, high)
            if value >> (len(self.planes) - 1 - k) & 1:
                low, high = int(self.zeros[k]) + a, int(self.zeros[k]) + b
            else:
                low, high = low - a, high - b
        return low, high

    def rank(self, value: int, end: int | None = None) -> int:
        """How often an id occurs, or does so before position ``end``."""
        low, high = self._range(value, self.n if end is None else end)
        return high - low

    def select(self, value: int, k: int) -> int:
        """The position of an id's ``k``-th occurrence, from 0."""
        low, high = self._range(value, self.n)
        if not 0 <= k < high - low:
            raise IndexError(k)
        at = low + k
        for level in reversed(range(len(self.planes))):
            one = value >> (len(self.planes) - 1 - level) & 1
            want = at - int(self.zeros[level]) if one else at
            low, high = 0, self.n - 1
            while low < high:  # the first position with more than ``want`` such bits up to it
                mid = (low + high) // 2
                ones = self._ones(level, mid + 1)
                if (ones if one else mid + 1 - ones) > want:
                    high = mid
                else:
                    low = mid + 1
            at = low
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence, put together from the lowest plane up."""
        out = np.zeros(self.n, np.uint32)
        for k in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[k], count=self.n, bitorder="little").view(bool)
            up = np.empty_like(out)
            zeros = int(self.zeros[k])
            up[~bits] = out[:zeros]
            up[bits] = out[zeros:] | np.uint32(1 << (len(self.planes) - 1 - k))
            out = up
        return out


def write_shard(ids: np.ndarray, doc_ids: list[int | None], doc_ends: np.ndarray) -> bytes:
    """The bytes of one shard's file."""
    matrix = WaveletMatrix.build(ids)
    known = np.array([x is not None for x in doc_ids], np.uint8)
    names = np.array([x or 0 for x in doc_ids], "<i8")
    body = b"".join([known.tobytes(), names.tobytes(), doc_ends.astype("<u8").tobytes(),
                     matrix.planes.tobytes()])
    head = _HEAD.pack(MAGIC, len(ids), len(doc_ids), len(matrix.planes))
    return head + zstandard.ZstdCompressor(level=1).compress(body)


def read_shard(data: bytes) -> tuple[WaveletMatrix, list[int | None], np.ndarray]:
    """A shard's matrix, document ids and document ends."""
    magic, n, docs, levels = _HEAD.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token file")
    body = zstandard.ZstdDecompressor().decompress(data[_HEAD.size:])
    known = np.frombuffer(body, np.uint8, docs)
    names = np.frombuffer(body, "<i8", docs, docs)
    ends = np.frombuffer(body, "<u8", docs, 9 * docs).astype(np.int64)
    planes = np.frombuffer(body, np.uint8, levels * -(-n // 8), 17 * docs).reshape(levels, -1)
    return (WaveletMatrix(planes, n),
            [x if k else None for x, k in zip(names.tolist(), known.tolist())], ends)


def _endings(characters: str) -> np.ndarray:
    """For each two bytes, as one number, whether they can end with one of some characters."""
    found = np.zeros((256, 256), bool)
    for spelt in re.findall(f"[{characters}]", "".join(map(chr, range(0x3001)))):
        spelt = spelt.encode()
        found[spelt[-2] if len(spelt) > 1 else slice(None), spelt[-1]] = True
    return found.ravel()


class PieceEncoder:
    """Encodes texts with the tokenizers library.

    Tokens never reach across a place where other text ends and white space begins.  With
    the usual split pattern of byte-level tokenizers they don't leave a word either, so
    texts are also cut where a Latin letter ends and an ASCII character other than a letter follows.
    """

    def __init__(self, tokenizer_json: str, remembered: int = REMEMBERED) -> None:
        self.known = PieceTable(remembered)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Byte-level entries have one character for each byte.
        sizes = {i: len(entry) for entry, i in self.tokenizer.get_vocab().items()}
        self.sizes = np.array([sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)])
        settings = json.loads(tokenizer_json)
        splitter = settings.get("pre_tokenizer") or {}
        added = [token["content"] for token in settings.get("added_tokens") or []]
        self.by_word = (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
                        and not splitter.get("add_prefix_space") and not settings.get("normalizer")
                        and not any(map(_UNIT.fullmatch, added)))
        # The same merges for pieces that need no splitting.
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.after_space = _endings(_SPACE)
        self.after_letter = _endings(_LATIN) & self.by_word
        self.added = re.compile(b"|".join(re.escape(token.encode()) for token in added) or b"(?!)")

    def cuts(self, data: bytes, ends: np.ndarray) -> np.ndarray:
        """Where the pieces of some texts begin in their bytes, and where the last one ends."""
        codes = np.frombuffer(data, np.uint8)
        space = (codes == 32) | (codes - np.uint8(9) < 5)
        letter = (codes | 32) - np.uint8(97) < 26
        at = np.flatnonzero(space | (codes < 128) & ~letter)
        at = at[at > 0]
        before = codes[np.maximum(at - 2, 0)].astype(np.uint16) << 8 | codes[at - 1]
        at = at[np.where(space[at], ~self.after_space[before], self.after_letter[before])]
        begins = np.zeros(len(data) + 1, bool)
        begins[at] = True
        for token in self.added.finditer(data):
            begins[token.start() + 1:token.end()] = False
        begins[ends] = True
        begins[0] = True
        return np.flatnonzero(begins)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        whole = pa.array(texts, pa.large_string())
        if not any(texts):
            return [b""] * len(texts)
        ends = np.frombuffer(whole.buffers()[1], np.int64, len(texts) + 1)
        data = whole.buffers()[2]
        cuts = self.cuts(data.slice(0, int(ends[-1])).to_pybytes(), ends)
        pieces = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), data).dictionary_encode()
        ids = self.known.look_up(pieces.dictionary, self.encode_pieces).take(pieces.indices)
        places = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)[np.searchsorted(cuts, ends)]
        found = memoryview(ids.buffers()[2])
        return [bytes(found[a:b]) for a, b in zip(places[:-1].tolist(), places[1:].tolist())]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece; most are encoded together and cut again by their bytes."""
        units, together, alone = [], [], []
        for piece in pieces:
            (units if self.by_word and _UNIT.fullmatch(piece) else
             together if _WHOLE.fullmatch(piece) else alone).append(piece)
        ids = dict(zip(alone, [np.array(e.ids, "<u4").tobytes() for e in
                               self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)]))
        for some, encoder, joined in ((units, self.merger, list), (together, self.tokenizer, "".join)):
            batches = [joined(some[i:i + _TOGETHER]) for i in range(0, len(some), _TOGETHER)]
            # One by one, as the library's results take far more memory than the ids.
            found = [np.array(encoder.encode_batch_fast(
                [batch], is_pretokenized=joined is list, add_special_tokens=False)[0].ids, "<u4")
                for batch in batches]
            tokens = np.concatenate([*found, np.zeros(0, "<u4")])
            ends = np.cumsum([len(piece.encode()) for piece in some])
            places = [0, *(4 * np.searchsorted(np.cumsum(self.sizes[tokens]), ends) + 4).tolist()]
            data = tokens.tobytes()
            ids.update(zip(some, [data[a:b] for a, b in zip(places, places[1:])]))
        return [ids[piece] for piece in pieces]


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder that a Python worker keeps from one task to the next."""
    return PieceEncoder(tokenizer_json, WORDS)


def write_token_shards(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID,
                       shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode all documents in ascending doc_id order and store them as shards.

    Shards are numbered in that order and hold whole documents.  ``end_id``
    closes each document, also a null or empty one.  Documents without doc_id
    come first; rows with one doc_id are in the order of their texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def shard(number: int, names: list, parts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), "<u4")
        ends = np.cumsum([len(p) // 4 for p in parts])
        return pa.record_batch({
            "shard": pa.array([number], pa.int64()), "n_docs": pa.array([len(names)], pa.int64()),
            "n_tokens": pa.array([len(ids)], pa.int64()),
            "data": pa.array([write_shard(ids, names, ends)], pa.binary())})

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, close = piece_encoder(shared.value), np.array([end_id], "<u4").tobytes()
        number, names, parts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch, texts in stretches(batches, STRETCH_CHARS):
            for name, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(texts)):
                names.append(name)
                parts.append(ids + close)
                size += len(parts[-1]) // 4
                if size >= shard_tokens:
                    yield shard(number, names, parts)
                    number, names, parts, size = number + 1, [], [], 0
            # What a stretch took would else stay with this worker, beside all later ones.
            pa.system_memory_pool().release_unused()
        if names:
            yield shard(number, names, parts)

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    return store(ordered.mapInArrow(encoded, SHARD_SCHEMA), "tokens")


def read_token_shards(shards: DataFrame) -> DataFrame:
    """Every document's place and checksum, from the files alone.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is taken
    over its ids as little-endian 32-bit numbers.
    """
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch["shard"].to_pylist(), batch["data"]):
                matrix, names, ends = read_shard(data.as_py())
                ids = memoryview(matrix.ids().astype("<u4").tobytes())
                starts = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.record_batch({
                    "shard": pa.array([number] * len(names), pa.int64()),
                    "doc_id": pa.array(names, pa.int64()), "local": pa.array(starts, pa.int64()),
                    "n_tokens": pa.array(ends - starts, pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64())})

    # Ids before each shard: before its writing task's first one, then within the task.
    task = F.shiftright("shard", 32)
    sizes = shards.select("shard", "n_tokens", task.alias("task"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("task").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    tasks = (sizes.groupBy("task").agg(F.sum("n_tokens").alias("n"))
             .select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    starts = (sizes.withColumn("so_far", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
              .join(tasks, "task").select("shard", (F.col("base") + F.col("so_far")).alias("base")))
    found = shards.select("shard", "data").mapInArrow(
        decoded, "shard long, doc_id long, local long, n_tokens long, ids_crc32 long")
    return found.join(starts, "shard").select(
        "doc_id", (F.col("base") + F.col("local")).alias("start"), "n_tokens", "ids_crc32")


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer's description; by default the 50k byte-level one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
              encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards and report each one as read back."""
    docs = read_table(spark, tables_dir, "documents")
    return read_token_shards(write_token_shards(docs, tokenizer_text()))
