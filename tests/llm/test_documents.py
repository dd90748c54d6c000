"""Operators on documents, compared with plain versions on whole small tables."""

import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketflow.llm import (decontamination, mixing, quality, repeats, simhash, token_files,
                            toxicity)
from tests.llm.conftest import lower, ordered, split


def test_quality_counts(odd_docs, odd_rows):
    got = quality.judged_documents(odd_docs).select(
        "doc_id", "measured.n_words", "measured.word_chars", "measured.n_symbols",
        "measured.n_dup_lines", "measured.n_repeat_words", "base_failed", "kept").collect()
    want = []
    for doc_id, text, _, _ in odd_rows:
        words = split(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1
                 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if split(x)]
        want.append((doc_id, len(words), sum(map(len, words)),
                     sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
                     len(again), len(words) < 50 or 2 * len(again) > len(words)))
    assert ordered(tuple(r)[:-1] for r in got) == ordered(want)
    assert not any(r.kept and r.base_failed for r in got) and any(r.kept for r in got)


def test_long_text_of_different_words_repeats_nothing(spark):
    """A text made up of a million different words."""
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.array_join(
        F.sequence(F.lit(1), F.lit(1_000_000)).cast("array<string>"), " ").alias("text"))
    assert quality.measure(docs).select("measured.n_words", "measured.n_repeat_words").first() == (
        1_000_000, 0)


def test_common_junk_stays_rejected(odd_docs):
    """Verdicts don't change when most words of the table are junk made up for the test."""
    docs = odd_docs.where("doc_id >= 0")
    junk = docs.sparkSession.range(-2000, -1000).select(
        F.col("id").alias("doc_id"), F.array_join(F.transform(
            F.sequence(F.lit(1), F.lit(400)), lambda i: F.substring(F.translate(
                F.md5(F.concat("id", i.cast("string"))), "0123456789", "ghijklmnop"), 1, 6)), " ")
        .alias("text"), F.lit("en").alias("lang"))

    def verdicts(table):
        return {r.doc_id: r.kept for r in quality.judged_documents(table).collect()}

    alone = verdicts(docs.select("doc_id", "text", "lang"))
    mixed = verdicts(docs.select("doc_id", "text", "lang").union(junk))
    assert {i: mixed[i] for i in alone} == alone and any(alone.values())
    assert not any(kept for i, kept in mixed.items() if i < 0)


def test_unknown_languages_are_not_compared(odd_docs):
    docs = odd_docs.where("doc_id >= 0").withColumn("lang", F.lit("fi"))
    rows = quality.judged_documents(docs).collect()
    assert all(r.kept != r.base_failed and r.word_distance is None for r in rows)


def test_mix_comes_near_its_targets(odd_docs, odd_rows):
    rows = mixing.mix(odd_docs).collect()
    assert len(rows) == len(odd_rows)
    assert ordered(rows) == ordered(mixing.mix(odd_docs.repartition(7)).collect())
    longest = max(r.size for r in rows)
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert {r.source_size for r in mine} == {sum(r.size for r in mine)}
        taken = sum(r.size * r.copies for r in mine)
        assert abs(taken - mine[0].target) <= longest
        assert mine[0].target <= 3 * mine[0].source_size + 1e-6
        assert all(0 <= r.copies <= 3 for r in mine)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(
        sum(r.size for r in rows))


@pytest.mark.parametrize("partitions", [1, 4])
def test_repeated_passages(odd_docs, odd_rows, partitions):
    nameless = odd_docs.where("doc_id = -6").withColumns(
        {"doc_id": F.lit(None).cast("long"), "text": F.reverse("text")})
    docs = odd_docs.union(nameless).repartition(partitions)
    rows = odd_rows + [(None, r[1][::-1]) for r in odd_rows if r[0] == -6]
    got = repeats.without_repeats(docs, group_suffixes=5000).collect()
    first, want = {}, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        words, gone, own = split(text), set(), set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in own or first.setdefault(window, doc_id) != doc_id:
                gone.update(range(i, i + 20))
            own.add(window)
        want.append((doc_id, len(words), len(gone),
                     " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert ordered(tuple(r) for r in got) == ordered(want)


def test_near_duplicates(odd_docs, odd_rows):
    def fingerprint(text):
        words = split(lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42)
                  for i in range(max(len(words) - 3, 1))] if words else [0]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    named = [(r[0], fingerprint(r[1])) for r in odd_rows if r[0] is not None]
    group = {i: i for i, _ in named}
    before = None
    while before != group:
        before = dict(group)
        for i, a in named:
            group[i] = min(group[j] for j, b in named if (a ^ b).bit_count() <= 4)
    got = simhash.near_duplicates(odd_docs.where("doc_id is not null"))
    assert {(r.doc_id, r.component_id) for r in got.collect()} == set(group.items())


def test_benchmark_passages(spark, tables, odd_docs, odd_rows):
    def words(text):
        return "".join(c if c in "0123456789abcdefghijklmnopqrstuvwxyz" or ord(c) > 127 else " "
                       for c in lower(text)).split(" ")

    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    windows = set()
    for item in benchmark.collect():
        found = [w for w in words(item.text) if w]
        windows |= {tuple(found[i:i + 10]) for i in range(max(len(found) - 9, 1)) if found}
    lengths, want = {len(w) for w in windows}, []
    for doc_id, text, _, _ in odd_rows:
        found = [w for w in words(text) if w]
        hit = {i + k for n in lengths for i in range(len(found) - n + 1)
               if tuple(found[i:i + n]) in windows for k in range(n)}
        want.append((doc_id, len(found), len(hit)))
    got = decontamination.contamination(odd_docs, benchmark).select("doc_id", "n_words", "n_hit")
    unique = {r[0] for r in odd_rows} - {None, -6}
    assert ordered(tuple(r) for r in got.collect() if r.doc_id in unique) == ordered(
        r for r in want if r[0] in unique)
    assert any(r[2] for r in want)


def test_token_files_round_trip(odd_docs, odd_rows):
    # Made up for the test: a text that spells out the tokenizer's special token.
    marked = (-7, "one<|endoftext|>two  <|endoftext|>\n three <|endoftext|")
    odd_docs = odd_docs.select("doc_id", "text").union(
        odd_docs.sparkSession.createDataFrame([marked], "doc_id long, text string"))
    tokenizer, start, want = Tokenizer.from_str(token_files.tokenizer_text()), 0, []
    for doc_id, text in sorted([*((r[0], r[1]) for r in odd_rows), marked],
                               key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    shards = token_files.write_token_shards(odd_docs, token_files.tokenizer_text(),
                                            shard_tokens=5000)
    got = token_files.read_token_shards(shards).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert ordered(tuple(r) for r in got.collect()) == ordered(want)


def test_wavelet_matrix():
    ids = np.random.default_rng(1).integers(0, 40, 600).astype(np.uint32)
    matrix = token_files.WaveletMatrix.build(ids)
    assert (matrix.ids() == ids).all() and [matrix.access(i) for i in range(600)] == ids.tolist()
    for value in range(45):
        places = np.flatnonzero(ids == value)
        assert matrix.rank(value) == len(places)
        assert [matrix.select(value, k) for k in range(len(places))] == places.tolist()


def test_maximal_segments():
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0])
    assert toxicity.maximal_segments(scores) == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]


def test_maximal_segments_split_the_text_at_its_best_segment():
    """The best segment, then the best of what lies left and right of it, and so on."""
    def best(scores, begin, end):
        sums = np.concatenate(([0], np.cumsum(scores[begin:end])))
        score, size, a, b = max((sums[b] - sums[a], a - b, -a, b) for a in range(len(sums))
                                for b in range(a, len(sums)))
        if score <= 0:
            return []
        a = -a
        return [*best(scores, begin, begin + a), (begin + a, begin + b, score),
                *best(scores, begin + b, end)]

    rng = np.random.default_rng(5)
    for _ in range(200):
        # Powers of two with random signs: no two segments score the same.
        scores = rng.permutation(2.0 ** np.arange(12)) * rng.choice([-1, 1], 12)
        assert toxicity.maximal_segments(scores) == best(scores, 0, 12)


def test_maximal_segments_follow_few_links():
    """Alternating scores, which leave a candidate for every second word."""
    for scores in (np.tile([1.0, -2.0], 400_000), np.tile([2.0, -1.0], 400_000),
                   np.tile([1.0, -1.0], 400_000)):
        segments = toxicity.maximal_segments(scores)
        assert sum(s for *_, s in segments) >= 400_000


def test_toxicity_on_held_out_documents(spark, data_root, odd_docs, odd_rows):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    model = toxicity.learn(docs, labels)
    label = {r.doc_id: r.toxic for r in labels.collect()}
    held = [(r.score >= 0.5, label[r.doc_id]) for r in toxicity.score(docs, model).collect()
            if zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and label.get(r.doc_id) is not None]
    assert sum(p == t for p, t in held) >= 0.9 * len(held)
    odd = toxicity.score(odd_docs, model).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.score(odd_docs, toxicity.learn(docs.limit(0), labels)).first().score < 0.5


def test_empty_tables(odd_docs):
    none = odd_docs.limit(0)
    benchmark = odd_docs.selectExpr("doc_id AS item_id", "text").limit(0)
    for result in (quality.judged_documents(none), mixing.mix(none), repeats.without_repeats(none),
                   simhash.near_duplicates(none), decontamination.contamination(none, benchmark),
                   token_files.read_token_shards(token_files.write_token_shards(
                       none, token_files.tokenizer_text()))):
        assert result.count() == 0


def test_pieces_give_the_tokens_of_whole_texts():
    """Texts made up for the test from words, signs, special tokens' parts and rare white space."""
    encoder = token_files.PieceEncoder(token_files.tokenizer_text())
    parts = ["<|endoftext|>", "endoftext", "|>", "word", "'s", "'", " ", "  ", "\n", "\t", "\xa0",
             "\u3000", "\u2009", "\u00e9", "\u00d7", "a", "\u4e2d", "9", "\u00b2", "...", "\u0301", "\u201d",
             "\U0001f600", "\x1c", "\x85"]
    pick = np.random.default_rng(7)
    texts = ["".join(pick.choice(parts, pick.integers(0, 12))) for _ in range(20_000)]
    for as_text in (False, True):
        encoder.known.clear()
        encoder.tokenizer.encode_special_tokens = as_text
        whole = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        assert encoder.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in whole]


def test_a_word_is_encoded_once_whatever_sign_follows(monkeypatch):
    encoder = token_files.PieceEncoder(token_files.tokenizer_text())
    asked, encode = [], encoder.encode_pieces
    monkeypatch.setattr(encoder, "encode_pieces", lambda new: asked.extend(new) or encode(new))
    encoder.encode(["a word, a word. A word! (word)", "the word; word"])
    assert asked.count(" word") == 1 and not {" word,", " word.", " word!", " word;"} & {*asked}


def test_remembered_words_take_few_bytes_and_keep_their_ids():
    encoder = token_files.PieceEncoder(token_files.tokenizer_text(), remembered=25_000)
    texts = [" ".join(f"w{i}x" for i in range(a, a + 10_000)) for a in range(0, 40_000, 5_000)]
    tracemalloc.start()
    held = pa.total_allocated_bytes()
    got = [encoder.encode([text])[0] for text in texts]
    held = pa.total_allocated_bytes() - held + tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    whole = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert got == [np.array(e.ids, "<u4").tobytes() for e in whole]
    assert held - sum(map(len, got)) < 80 * len(encoder.known)


def test_a_shard_is_written_and_read_within_few_times_its_size():
    ids = np.random.default_rng(1).integers(0, 50_000, 1 << 20).astype("<u4")
    tracemalloc.start()
    data = token_files.write_shard(ids, [1], np.array([len(ids)]))
    matrix = token_files.read_shard(data)[0]
    assert (matrix.ids() == ids).all()
    assert tracemalloc.get_traced_memory()[1] < 8 * ids.nbytes
    tracemalloc.stop()
    assert matrix.rank(int(ids[5])) == (ids == ids[5]).sum()
