"""Byte-level BPE, compared with the tiktoken library on whole tables and odd texts."""

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from marketflow.llm import byte_pairs, pieces
from tests.llm.conftest import ordered


@pytest.fixture(scope="module")
def rank_file():
    return byte_pairs.rank_file_bytes()


@pytest.fixture(scope="module")
def library(rank_file):
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, special_tokens={},
                             mergeable_ranks=byte_pairs.read_ranks(rank_file))


def test_ids_match_library_and_decode(odd_docs, odd_rows, rank_file, library):
    both = byte_pairs.decode_ids(byte_pairs.encode_texts(odd_docs, rank_file), rank_file)
    got = ordered((r.doc_id, r.ids, bytes(r.decoded)) for r in both.collect())
    assert got == ordered((i, library.encode_ordinary(text or ""), (text or "").encode())
                          for i, text, *_ in odd_rows)


def test_long_and_repetitive_pieces(rank_file, library):
    """Pieces made up for the test, with runs whose pairs overlap."""
    encoder = byte_pairs.PieceEncoder(rank_file, byte_pairs.PATTERN)
    dice = random.Random(5)
    words = [bytes(dice.choice(letters) for _ in range(n))
              for letters in (b"a", b"ab", b"the ", " é世".encode(), bytes(range(256)))
              for n in (1, 2, 3, 7, 64, 5000)]
    words = [p for p in words if p not in encoder.ranks]
    got = [np.frombuffer(ids, "<i4").tolist() for ids in encoder.merge(words)]
    assert got == [library._core_bpe.encode_single_piece(p) for p in words]


def test_forgotten_pieces_are_encoded_again(monkeypatch, rank_file, library):
    monkeypatch.setattr(pieces, "REMEMBERED", 3)
    encoder = byte_pairs.PieceEncoder(rank_file, byte_pairs.PATTERN)
    texts = ["one two three fourteenth", "fivefold two one", "", "x" * 200 + " one"] * 2
    got = [np.frombuffer(encoder.encode([t])[0], "<i4").tolist() for t in texts]
    assert got == [library.encode_ordinary(t) for t in texts]


def test_queue_orders_ranks():
    queue, dice = byte_pairs.RankQueue(300_000), random.Random(1)
    waiting = {}
    for _ in range(500):
        if dice.random() < 0.6:
            rank, place = dice.randrange(300_000), dice.randrange(100)
            queue.push(rank, np.array([place]))
            waiting.setdefault(rank, set()).add(place)
        elif waiting:
            rank, places = queue.pop()
            assert rank == min(waiting) and set(places.tolist()) == waiting.pop(rank)
    assert (queue.pop() is None) == (not waiting)


def test_empty_table(odd_docs, rank_file):
    none = byte_pairs.encode_texts(odd_docs.where(F.lit(False)), rank_file)
    assert byte_pairs.decode_ids(none, rank_file).collect() == []
