"""Toxic passages by maximum-scoring segment search.

Each word weighs the log-odds of standing in a toxic rather than a clean document,
drawn towards zero by a Dirichlet prior in proportion to the word's overall
frequency, less a fixed toll per word, so that ordinary text scores below zero.  A
passage is toxic where the weights add up: one linear scan finds every maximal
segment.  By extreme-value theory the best segment of clean text of ``n`` words
exceeds a score S with an expected ``n exp(-lambda S)`` cases, so each segment
counts with its score beyond ``log(n) / lambda``, and long texts aren't suspected
for their length.

Words are hashed into a fixed number of buckets, which bounds the model whatever
the size of the corpus.  Weights and calibration are learned from separate rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.decontamination import word_codes
from marketflow.sources.tables import read_table

BUCKETS = 1 << 18
# Most labelled documents to learn from, taken in the order of a hash.
MAX_LABELLED = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights by bucket, the scale of their segments and the final logistic curve."""

    weights: np.ndarray
    scale: float
    slope: float = 1.0
    offset: float = 0.0

    def segments(self, codes: np.ndarray) -> list[tuple[int, int, float]]:
        """All maximal-scoring segments of a text's words: start, stop and score."""
        return maximal_segments(self.weights[codes % BUCKETS])

    def evidence(self, codes: np.ndarray) -> float:
        """What the significant segments add up to, in natural-log units."""
        if not len(codes):
            return 0.0
        scores = self.weights[codes % BUCKETS]
        sums = np.concatenate(([0.0], np.cumsum(scores)))
        toll = math.log(len(codes) + 1)
        if (sums - np.minimum.accumulate(sums)).max() * self.scale <= toll / 2:
            return (sums - np.minimum.accumulate(sums)).max() * self.scale - toll
        found = [s * self.scale - toll for _, _, s in maximal_segments(scores)]
        return max(max(found), sum(x for x in found if x > 0))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -500, 500)))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Every maximal-scoring segment, in order: ``start, stop, score``.

    No segment can be extended or cut to score more, and none overlap.  Each
    positive score starts a candidate; a candidate joins an earlier one when
    the text between them costs less than either brings.

    Each candidate remembers the nearest earlier one that starts from a lower sum.  Later
    ones follow these links past all that lies between, which keeps the scan linear.
    """
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    # Start, stop, sum before, sum at the end and place of the nearest lower candidate.
    found: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, left, right = i, float(sums[i]), float(sums[i + 1])
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= left:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= right:
                break
            start, _, left, _, link = found[lower]
            del found[lower:]
            lower = link
        found.append((start, i + 1, left, right, lower))
    return [(a, b, right - left) for a, b, left, right, _ in found]


def _fold(doc_id: str) -> F.Column:
    """A document's part of the data: 0 is held out, 4 calibrates, the others train."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5, F.lit(1))


def learn(docs: DataFrame, labels: DataFrame, prior: float = 0.02, toll: float = 0.5,
          max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from labelled documents outside the held-out fold.

    ``labels`` has ``doc_id, toxic``.  At most ``max_labelled`` rows are used,
    so they can be sent to every task.  Without examples of both kinds the
    result knows nothing and gives every text a score below one half.
    """
    sample = (labels.where("toxic is not null and doc_id is not null")
              .select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic"),
                      _fold("doc_id").alias("_fold"))
              .where("_fold > 0").orderBy(F.xxhash64("_id"), "_id", "_toxic").limit(max_labelled))
    known = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS + 1), np.int64)
        for batch in batches:
            codes, ends = word_codes(batch["text"].to_pylist())
            begin = 0
            for end, toxic in zip(ends.tolist(), batch["_toxic"].to_pylist()):
                counts[int(toxic > 0), np.unique(codes[begin:end] % BUCKETS)] += 1
                counts[int(toxic > 0), BUCKETS] += 1
                begin = end
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch({"bucket": pa.array(used, pa.int64()), "clean": counts[0, used],
                               "toxic": counts[1, used]})

    rows = (known.where("_fold < 4").select("text", "_toxic")
            .mapInArrow(counted, "bucket long, clean long, toxic long")
            .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .toPandas())
    counts = np.zeros((2, BUCKETS + 1))
    counts[0, rows["bucket"]], counts[1, rows["bucket"]] = rows["clean"], rows["toxic"]
    n_docs, seen = counts[:, BUCKETS], counts[:, :BUCKETS]
    if not n_docs.all():
        return ToxicityModel(np.full(BUCKETS, -toll), 1.0, 1.0, -1.0)
    weights = word_weights(seen, prior) - toll
    model = ToxicityModel(weights, _scale(weights, seen[0] / max(seen[0].sum(), 1)))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"x": pa.array(_evidence(shared.value, batch["text"]),
                                                 pa.float64()), "y": batch["_toxic"]})

    shared = docs.sparkSession.sparkContext.broadcast(model)
    points = (known.where("_fold = 4").select("text", "_toxic")
              .mapInArrow(weighed, "x double, y int").toPandas())
    slope, offset = _logistic(points["x"].to_numpy(), (points["y"] > 0).to_numpy(float))
    return ToxicityModel(weights, model.scale, slope, offset)


def word_weights(seen: np.ndarray, prior: float) -> np.ndarray:
    """Log-odds of each bucket, from its documents of either kind (rows: clean, toxic).

    The prior adds ``prior`` times all counts, dealt out by overall frequency.
    What is left after two standard errors counts, so rare words weigh nothing.
    """
    total = max(seen.sum(), 1.0)
    pseudo = prior * seen.sum(axis=0) + 1e-9
    sums = seen.sum(axis=1, keepdims=True) + prior * total
    odds = np.log((seen + pseudo) / sums)
    error = np.sqrt((1 / (seen + pseudo)).sum(axis=0))
    difference = odds[1] - odds[0]
    return np.sign(difference) * np.maximum(np.abs(difference) - 2 * error, 0)


def _scale(weights: np.ndarray, share: np.ndarray) -> float:
    """The positive root of ``sum(share * exp(scale * weight)) = 1`` over clean words."""
    low, high = 1e-3, 50.0
    for _ in range(60):
        mid = (low + high) / 2
        if (share * np.exp(np.minimum(mid * weights, 700))).sum() < 1:
            low = mid
        else:
            high = mid
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope (never negative) and offset of a slightly regularised logistic curve."""
    if not len(x):
        return 1.0, 0.0
    centre, width = x.mean(), x.std() or 1.0
    design = np.stack([(x - centre) / width, np.ones(len(x))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2) * 1e-2
        w = w + np.clip(np.linalg.solve(hessian, design.T @ (y - p) - 1e-2 * w), -2, 2)
    slope = max(w[0], 0.0) / width
    return slope, w[1] - slope * centre


def _evidence(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    codes, ends = word_codes(texts.to_pylist())
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
    return np.array([model.evidence(codes[a:b]) for a, b in zip(starts.tolist(), ends.tolist())])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, passages`` for every document.

    ``passages`` are the significant segments as word positions, with their
    evidence.  Null and empty texts have no passage and a low score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("evidence", pa.float64())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            codes, ends = word_codes(batch["text"].to_pylist())
            evidence, passages, begin = [], [], 0
            for end in ends.tolist():
                words, toll = codes[begin:end], math.log(end - begin + 1)
                evidence.append(model.evidence(words))
                passages.append([{"start": a, "stop": b, "evidence": s * model.scale - toll}
                                 for a, b, s in model.segments(words) if s * model.scale > toll]
                                if evidence[-1] > 0 else [])
                begin = end
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "score": pa.array(model.probability(np.array(evidence)), pa.float64()),
                "passages": pa.array(passages, pa.list_(span))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scored, "doc_id long, score double, "
                "passages array<struct<start:long,stop:long,evidence:double>>")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from the labels outside the held-out fold and score all documents."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn(docs, read_table(spark, tables_dir, "labels"))
    return score(docs, model).select(
        "doc_id", (_fold("doc_id") == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"))
