"""Proximity matches, compared with a search of every stretch of every document."""

import random

import pytest

from marketflow.llm.decontamination import build_index, contamination, proximity_matches


@pytest.mark.parametrize("block_bytes", [1, 400, 1 << 20])
def test_every_stretch_is_searched(spark, block_bytes):
    """Documents of random letters, so that matches in any order, overlaps and repeats abound."""
    pick = random.Random(3)
    docs = [(i, " ".join(pick.choices("abcdefgh", k=pick.choice([1, 4, 9, 30]))))
            for i in range(60)] + [(60, None), (61, ""), (62, "a b c"), (62, "c, B! x a")]
    items = [(1, "a b c"), (2, "h g f e d"), (3, "a a b"), (4, "a"), (5, ""), (6, None), (7, "a zz b")]
    window, span = 3, 5
    want = set()
    for row, (_, text) in enumerate(docs):
        words = (text or "").lower().replace(",", "").replace("!", "").split()
        for item, passage in items:
            sought = (passage or "").split()
            for at in range(max(len(sought) - window + 1, 1) if sought else 0):
                need = set(sought[at:at + window])
                if any(need <= set(words[i:i + span]) for i in range(len(words))):
                    want.add((docs[row][0], item))
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = proximity_matches(build_index(table, block_bytes), benchmark, window, span).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    spans = {(r.doc_id, r.item_id): r.spans for r in found}
    assert all(0 <= s.start < s.stop for row in spans.values() for s in row)


def test_reordered_passage_is_near_but_no_phrase(spark):
    """Texts made up for the test."""
    docs = spark.createDataFrame([(1, "over the lazy dog, quick brown foxes jumped"),
                                  (2, "nothing of the kind")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, "quick brown foxes jumped over the lazy dog")],
                                      "item_id long, text string")
    got = contamination(docs, benchmark, span=12).collect()
    assert sorted((r.doc_id, r.n_hit, r.near_items) for r in got) == [(1, 0, 1), (2, 0, 0)]
