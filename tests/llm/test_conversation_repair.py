"""Repair of conversations, compared with a search through all possible edits.

All conversations here are made up for the test.
"""

import hashlib
import random
import re
from itertools import groupby

import pytest

from marketflow.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """The least cheapest audit and its result, found by comparing whole audits.

    Of up to four turns, every possible audit is kept; of more, one for each order of roles.
    """
    best, seen, rows = {("", ""): (0, "", ())}, set(), []
    for role, text in turns:
        shown = text.strip(" \t\n\x0b\f\r")
        gone = not shown or (role, text) in seen
        rows.append((role, text, gone, not gone and shown[-1] not in ".!?"))
        seen.add((role, text))

    def inserted(found):
        for _ in range(2):
            for (letters, _), (cost, audit, out) in list(found.items()):
                for role in ("user", "assistant"):
                    consider(found, letters + role[0], cost + 5, audit + "I", (*out, (role, "")))

    def consider(found, letters, cost, audit, out):
        if re.fullmatch("s?(ua)*u?", letters):
            key = re.sub("(ua)+", "ua", letters), audit if len(turns) <= 4 else ""
            if key not in found or (cost, audit) < found[key][:2]:
                found[key] = cost, audit, out

    for role, text, gone, cut in rows:
        inserted(best)
        new = {}
        for (letters, _), (cost, audit, out) in best.items():
            consider(new, letters, cost + 2, audit + "D", out)
            if not gone:
                consider(new, letters + role[:1], cost + 5 * cut, audit + "K", (*out, (role, text)))
                for other in ("user", "assistant"):
                    consider(new, letters + other[0], cost + 1 + 5 * cut, audit + "R",
                             (*out, (other, text)))
        best = new
    inserted(best)
    cost, audit, out = min(v for (letters, _), v in best.items()
                           if re.fullmatch("(s?(ua)+)?", letters))
    return rows, cost, audit, out


def expected(rows):
    out = []
    for conv_id, group in groupby(rows, lambda r: r[0]):
        group = [r[1:] for r in group]
        told = [(role if role is not None else " ", text if text is not None else " ")
                for _, role, text in group]
        faults, cost, audit, repaired = cheapest(told)
        numbers = [t for t, _, _ in group if t is not None]
        blank = sum(not text.strip(" \t\n\x0b\f\r") for _, text in told)
        initials = [role[:1] for role, _ in told]
        out.append((conv_id, max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
                    blank, sum(f[2] for f in faults) - blank, sum(f[3] for f in faults),
                    sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                    cost, audit,
                    hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()))
    return out


def _rows(dice, conversations, longest):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    out = []
    for c in range(conversations):
        turns = sorted(dice.sample(range(2 * longest), dice.randrange(1, longest)))
        for place, t in enumerate(turns):
            text = dice.choice(["Yes.", "cut", "", " \n", None] + [f"{t}."] * 9 + [f"{t}"] * 3)
            out.append((c, None if not place and dice.random() < 0.1 else t,
                        dice.choice(roles), text))
    return out


def report(spark, rows, ids=()):
    turns = spark.createDataFrame(rows, SCHEMA)
    wanted = turns.select("conv_id").union(
        spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    return sorted(map(tuple, repair.repair_report(turns.repartition(3), wanted).collect()))


def test_repairs_match_full_search(spark):
    rows = _rows(random.Random(7), 300, 12)
    assert report(spark, rows) == expected(rows)


@pytest.mark.parametrize("bits", [1, 3])
def test_conversations_over_many_blocks(monkeypatch, bits):
    """Blocks are made and joined here, as the smaller size doesn't reach Spark's workers."""
    monkeypatch.setattr(repair, "BLOCK_BITS", bits)
    rows = _rows(random.Random(8), 20, 60)
    audits = []
    for conv_id, group in groupby(rows, lambda r: r[0]):
        seen, flagged = set(), []
        for row, (_, turn, role, text) in enumerate(group):
            role, text = role or " ", " " if text is None else text
            shown = text.strip(" \t\n\x0b\f\r")
            flagged.append({"conv_id": conv_id, "turn": turn, "initial": role[:1], "row": row,
                            "blank": not shown, "repeated": (role, text) in seen,
                            "truncated": bool(shown) and shown[-1] not in ".!?"})
            seen.add((role, text))
        blocks = [repair.audit_block(repair.pa.Table.from_pylist(list(part))).to_pylist()[0]
                  for _, part in groupby(flagged, lambda r: r["row"] >> bits)]
        audits.append(repair.join_blocks(blocks))
    names = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert [tuple(a[n] for n in names) for a in audits] == [r[:-1] for r in expected(rows)]


def test_equal_hashes_are_noticed(monkeypatch):
    monkeypatch.setattr(repair, "_PRIME", 3)
    rows = _rows(random.Random(9), 60, 14)
    want = {r[0]: r[7] for r in expected(rows)}
    for conv_id, group in groupby(rows, lambda r: r[0]):
        best, seen = {repair.START: (0, repair.Audit(None, ""), "")}, set()
        for _, _, role, text in group:
            role, text = role or " ", " " if text is None else text
            shown = text.strip(" \t\n\x0b\f\r")
            best = repair.add_turn(best, role[:1], not shown or (role, text) in seen,
                                   bool(shown) and shown[-1] not in ".!?")
            seen.add((role, text))
        ends = {}
        for last, (cost, audit, letters) in repair.with_inserts(best).items():
            if last in (repair.START, repair.ASSISTANT):
                repair.offer(ends, repair.START, cost, audit, letters)
        assert ends[repair.START][1].text() + ends[repair.START][2] == want[conv_id]


def test_repaired_turns_follow_the_rule(spark):
    rows = _rows(random.Random(10), 40, 9)
    turns = spark.createDataFrame(rows, SCHEMA)
    repaired = repair.repaired_turns(turns, repair.audit_conversations(turns)).collect()
    assert repaired
    for _, group in groupby(sorted(repaired), lambda r: r.conv_id):
        group = list(group)
        assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in group))
        assert [r.turn for r in group] == list(range(len(group)))


def test_missing_and_repeated_rows(spark):
    """Conversations without turns or id, and one turn repeated many times."""
    rows = [(None, None, None, None), (5, 1, "user", "Hi."), (5, 2, "assistant", "Hello.")]
    rows += [(5, 1, "user", "Hi.")] * 50
    empty = hashlib.sha256(b"").hexdigest()
    whole = hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest()
    turns = spark.createDataFrame(rows, SCHEMA)
    wanted = spark.createDataFrame([(None,), (5,), (6,), (6,)], "conv_id long")
    got = {tuple(r) for r in repair.repair_report(turns, wanted).collect()}
    assert got == {(None, 0, 1, 0, 0, 0, 2, "D", empty), (6, 0, 0, 0, 0, 0, 0, "", empty),
                   (5, 0, 0, 50, 0, 50, 100, "K" + "D" * 50 + "K", whole)}
    none = repair.repair_report(turns.limit(0), wanted.limit(0))
    assert none.collect() == []
