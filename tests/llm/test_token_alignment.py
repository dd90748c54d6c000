"""Aligned tokens of two tokenizers, compared with a plain version token by token."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketflow.llm import token_alignment as alignment
from marketflow.llm.token_files import tokenizer_text
from tests.llm.conftest import ordered


@pytest.fixture(scope="module")
def files():
    return tokenizer_text(), alignment.piece_model_bytes()


@pytest.fixture(scope="module")
def plain_groups(files):
    """The groups of a text, each with its ids of both tokenizers."""
    a, b = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    bytes_a, bytes_b = alignment.byte_level_tokens(files[0]), alignment.piece_tokens(b)

    def groups(text):
        if not text:
            return []
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        whole = (" " + text).encode()
        if any(b"".join(t[i] for i in ids) != whole
               for t, ids in ((bytes_a, ids_a), (bytes_b, ids_b))):
            return []
        ends_b = np.cumsum([len(bytes_b[i]) for i in ids_b]).tolist()
        out, end, held, taken = [], 0, [], 0
        for i in ids_a:
            end += len(bytes_a[i])
            held.append(i)
            if end in ends_b:
                upto = ends_b.index(end) + 1
                out.append((held, ids_b[taken:upto]))
                held, taken = [], upto
        return out
    return groups


def test_scores_match_plain_version(odd_docs, files, plain_groups):
    """Some texts are made up: a tokenizer changes them, or they hold a special token's string."""
    extra = odd_docs.sparkSession.createDataFrame(
        [(-10, "a ▁ b"), (-11, "<|endoftext|> <s>x</s>"), (-12, " two  spaces\n\n\tè世\U0001f600"),
         (-12, "x")], "doc_id long, text string")
    docs = (odd_docs.select("doc_id", F.substring("text", 1, 3000).alias("text")).union(extra)
            .withColumns({c: F.lit("x") for c in ("row_id", "links", "n_a", "b")}))
    rows = [(r.doc_id, plain_groups(r.text)) for r in docs.collect()]
    counts = Counter((a[-1], b[-1]) for _, groups in rows for a, b in groups)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    want = []
    for doc_id, groups in rows:
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        want.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups),
                     len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links),
                     sum(counts[x] for x in links),
                     hashlib.sha256(text.encode()).hexdigest() if text else ""))
    assert ordered(map(tuple, alignment.alignment_scores(docs, *files).collect())) == ordered(want)
    assert sum(not groups for _, groups in rows) >= 4 and any(w[0] == -11 and w[1] for w in want)


def test_lists_of_groups(odd_docs, files, plain_groups):
    docs = odd_docs.where("doc_id < 20").withColumn("text", F.substring("text", 1, 500))
    texts = ordered((r.doc_id, plain_groups(r.text)) for r in docs.collect())
    got = []
    for r in alignment.align_tokens(docs, *files).collect():
        cuts_a, cuts_b = [0, *r.a_ends], [0, *r.b_ends]
        got.append((r.doc_id, [(r.a_ids[cuts_a[k]:cuts_a[k + 1]], r.b_ids[cuts_b[k]:cuts_b[k + 1]])
                               for k in range(len(r.a_ends))]))
    assert ordered(got) == texts


def test_common_ends_of_random_lists():
    dice = random.Random(3)
    for _ in range(300):
        last, share = dice.randrange(1, 400), dice.choice((0.02, 0.5, 0.98))
        both = [i for i in range(last) if dice.random() < share]
        a, b = (np.array(sorted({*both, last, *dice.choices(range(last), k=dice.randrange(9))}))
                for _ in range(2))
        at_a, at_b = alignment.common_ends(a, b)
        assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_empty_table(odd_docs, files):
    assert alignment.alignment_scores(odd_docs.where(F.lit(False)), *files).collect() == []
