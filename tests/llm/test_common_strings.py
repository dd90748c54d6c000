"""Removal of repeated strings, compared with a count of all strings."""

from collections import Counter

import pytest

from marketflow.llm.common_strings import (repeated_starts, suspects,
                                            without_common_strings)


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    for t in data:
        gone = set()
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                gone.update(range(i, i + length))
        spans = sum(i - 1 not in gone for i in gone)
        yield len(t), len(gone), spans, bytes(b for i, b in enumerate(t) if i not in gone)


def test_interval_expansion_finds_repeats():
    text = b"abracadabra, said the abracadabra man"
    again = repeated_starts([text, b"xxcadabyy"], 6)
    joined = text + b"\0xxcadabyy\0"
    counts = Counter(joined[i:i + 6] for i in range(len(joined) - 5))
    assert again.tolist() == [i for i in range(len(joined) - 5) if counts[joined[i:i + 6]] > 1]


def test_suspects_hold_all_repeats():
    pieces = [b"abcdefgh", b"xxcdefyyyydefg", b"abc", b"nothing", b"zzzzzzz"]
    assert [x.tolist() for x in suspects(pieces, 4)] == [[0, 1, 4], [2, 2, 0], [3, 10, 3]]
    assert [x.tolist() for x in suspects([b"abcd", b"ab"], 4)] == [[], [], []]


# With one segment to a block every anchor is crowded; with many none is.
@pytest.mark.parametrize("block_segments", [1, 3, 4000])
def test_matches_brute_force(spark, tables, block_segments):
    real = [r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    passage = " ".join(f"common{i}" for i in range(60))
    texts = real + [None, "", "short", "a" * 500, "é" * 300, passage] + [
        f"{i} {i * 7} " * 20 + passage[i:] + f" end {i}" * 30 for i in range(12)]
    rows = [(None if i == 3 else i // 2, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, content int").repartition(5)
    got = without_common_strings(docs, block_segments=block_segments).collect()
    want = list(brute_force(texts, 200))
    assert sorted((r.doc_id or 0, *r[1:4], bytes(r.kept)) for r in got) == sorted(
        (rows[i][0] or 0, *w) for i, w in enumerate(want))


def test_empty_table(spark):
    assert without_common_strings(spark.createDataFrame([], "doc_id int, text string")).count() == 0
