"""Repair of conversations whose turns were lost, repeated, cut off or mislabelled.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Four edits lead there:

========  ===========================================================  ====
K keep    the turn stays; 5 more if its text is cut off                   0
R rerole  the turn becomes a user or an assistant turn; 5 more as above   1
D delete  the only choice for a blank or repeated turn                    2
I insert  an empty user or assistant turn, before or after any other      5
========  ===========================================================  ====

The *audit* of a conversation is the string of its cheapest edits' letters in order;
of equally cheap ones the least string by ASCII counts.

The search goes turn by turn and keeps the best audit for each role that may come last.
Audits share their beginnings as linked nodes.  Each node knows its ancestors 1, 2, 4...
turns back and a rolling hash of the audit so far, so two equally cheap audits are
compared by a binary search for the end of their common beginning; the links below it
are then walked until they meet, which exposes an accidental equality of hashes.

A conversation of any length is spread over many tasks: all turns are sorted and cut
into blocks, a block gives the best audit between each two roles at its ends, and
those are joined in the same way as single turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.llm.stages import BLANKS, store

# Turns in one block, as a power of two.
BLOCK_BITS = 12

# What came last: nothing yet, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
RIGHT_PAIRS = {"su", "ua", "au"}
INSERT, DELETE, REROLE, CUT_OFF = 5, 2, 1, 5

_BASE, _PRIME = 1_000_003, (1 << 61) - 1

BLOCK_SCHEMA = ("conv_id long, block long, first string, last string, first_turn long, "
                "last_turn long, turns long, blank long, duplicate long, truncated long, "
                "illegal long, paths array<struct<entry:int,exit:int,cost:long,audit:string>>")
AUDIT_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, "
                "illegal long, cost long, audit string")


class Audit:
    """One more step of an audit; ``back[k]`` is the node 2**k steps before."""

    __slots__ = ("letters", "code", "back")

    def __init__(self, parent: Audit | None, letters: str) -> None:
        self.letters, self.back = letters, []
        self.code = (parent.code * _BASE + crc32(letters.encode())) % _PRIME if parent else 1
        while parent is not None:
            self.back.append(parent)
            level = len(self.back) - 1
            parent = parent.back[level] if level < len(parent.back) else None

    def text(self) -> str:
        parts, node = [], self
        while node.back:
            parts.append(node.letters)
            node = node.back[0]
        return "".join(reversed(parts))


def first_difference(a: Audit, b: Audit) -> tuple[str, str]:
    """The first letters in which two audits of the same turns differ (equal: the last ones)."""
    for level in reversed(range(len(a.back))):
        if level < len(a.back) and a.back[level].code != b.back[level].code:
            a, b = a.back[level], b.back[level]
    found = a.letters, b.letters
    while a.back and a.back[0] is not b.back[0]:
        a, b = a.back[0], b.back[0]
        if a.letters != b.letters:
            found = a.letters, b.letters
    return found


# For each last role: the cost so far and the audit, with letters still to be added to it.
Best = dict[int, tuple[int, Audit, str]]


def offer(best: Best, role: int, cost: int, audit: Audit, letters: str = "") -> None:
    """Keep an audit if it is the cheapest for its last role, or the least of the cheapest."""
    held = best.get(role)
    if held is None or cost < held[0]:
        best[role] = cost, audit, letters
    elif cost == held[0]:
        # Both hold the same turns, so neither is the beginning of the other.
        ours, theirs = first_difference(audit, held[1])
        if ours < theirs:
            best[role] = cost, audit, letters


def with_inserts(best: Best) -> Best:
    """The same audits, and those with turns inserted after them."""
    out = dict(best)
    for role in (START, SYSTEM, USER, ASSISTANT, USER):
        if role in out:
            cost, audit, letters = out[role]
            offer(out, NEXT[role], cost + INSERT, audit, letters + "I")
    return out


def add_turn(best: Best, initial: str, must_go: bool, truncated: bool) -> Best:
    """The best audits once the next turn is dealt with."""
    out: Best = {}
    extra = CUT_OFF if truncated else 0
    for role, (cost, audit, letters) in with_inserts(best).items():
        offer(out, role, cost + DELETE, Audit(audit, letters + "D"))
        if must_go:
            continue
        wanted = NEXT[role]
        offer(out, wanted, cost + REROLE + extra, Audit(audit, letters + "R"))
        if initial == ROLE_NAMES[wanted][0]:
            offer(out, wanted, cost + extra, Audit(audit, letters + "K"))
        elif initial == "s" and role == START:
            offer(out, SYSTEM, cost + extra, Audit(audit, letters + "K"))
    return out


def audit_block(turns: pa.Table) -> pa.Table:
    """For each conversation in a block: its faults, and the best audits between two roles.

    Only the block's first conversation may have begun before, after any role.
    """
    rows = turns.sort_by("row").to_pylist()
    out = []
    for conv_id, group in groupby(rows, lambda r: r["conv_id"]):
        group = list(group)
        numbers = [r["turn"] for r in group if r["turn"] is not None]
        initials = [r["initial"] for r in group]
        paths = []
        for entry in range(4) if not out else (START,):
            best: Best = {entry: (0, Audit(None, ""), "")}
            for r in group:
                best = add_turn(best, r["initial"], r["blank"] or r["repeated"], r["truncated"])
            paths += [{"entry": entry, "exit": role, "cost": cost, "audit": audit.text()}
                      for role, (cost, audit, _) in best.items()]
        out.append({
            "conv_id": conv_id, "block": group[0]["row"] >> BLOCK_BITS,
            "first": initials[0], "last": initials[-1],
            "first_turn": numbers[0] if numbers else None,
            "last_turn": numbers[-1] if numbers else None, "turns": len(set(numbers)),
            "blank": sum(r["blank"] for r in group),
            "duplicate": sum(r["repeated"] and not r["blank"] for r in group),
            "truncated": sum(r["truncated"] and not r["repeated"] for r in group),
            "illegal": sum(a + b not in RIGHT_PAIRS for a, b in zip(initials, initials[1:])),
            "paths": paths})
    return pa.Table.from_pylist(out, pa.schema([
        ("conv_id", pa.int64()), ("block", pa.int64()), ("first", pa.string()),
        ("last", pa.string()), *[(c, pa.int64()) for c in (
            "first_turn", "last_turn", "turns", "blank", "duplicate", "truncated", "illegal")],
        ("paths", pa.list_(pa.struct([("entry", pa.int32()), ("exit", pa.int32()),
                                      ("cost", pa.int64()), ("audit", pa.string())])))]))


def join_blocks(blocks: Iterable[dict]) -> dict:
    """The audit of one conversation from its blocks in order."""
    total = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
    best: Best = {START: (0, Audit(None, ""), "")}
    last = low = high = None
    turns = 0
    for block in blocks:
        for name in total:
            total[name] += block[name]
        if last is not None:
            total["illegal"] += last + block["first"] not in RIGHT_PAIRS
        last = block["last"]
        if block["turns"]:
            turns += block["turns"] - (high == block["first_turn"])
            low, high = block["first_turn"] if low is None else low, block["last_turn"]
        joined: Best = {}
        for path in block["paths"]:
            if path["entry"] in best:
                cost, audit, _ = best[path["entry"]]
                offer(joined, path["exit"], cost + path["cost"], Audit(audit, path["audit"]))
        best = joined
    # The conversation may end after an assistant turn or hold no turns at all.
    ends: Best = {}
    for role, (cost, audit, letters) in with_inserts(best).items():
        if role in (START, ASSISTANT):
            offer(ends, START, cost, audit, letters)
    cost, audit, letters = ends[START]
    return total | {"conv_id": block["conv_id"], "cost": cost, "audit": audit.text() + letters,
                    "gaps": high - low + 1 - turns if turns else 0}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            yield from batch.slice(start, 1000).to_pylist()


def turn_key(role: Column, text: Column) -> Column:
    """What turns with the same role and text have in common."""
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))


def _filled(turns: DataFrame) -> DataFrame:
    """The turns with a space for a missing role or text, and their key."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        turn_key(role, text).alias("key"), role.alias("role"), text.alias("text"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the cost and letters of its repair.

    A conversation's rows are taken by ``turn``, nulls first; rows with one turn in a
    fixed order that puts equal ones together.  A row's first fault counts:
    ``blank``, ``duplicate`` (role and text seen before) or ``truncated`` (the text doesn't
    end in ``.``, ``!`` or ``?``).  ``gaps`` counts missing turn numbers, ``illegal`` neighbours
    whose roles don't follow each other.  A missing role or text is read as one space.
    """
    shown = F.trim("text", F.lit(BLANKS))
    order = ["conv_id", "turn", "key", "part"]
    narrow = _filled(turns).select(
        "conv_id", "turn", "key", F.substring("role", 1, 1).alias("initial"),
        (shown == "").alias("blank"),
        ((shown != "") & ~F.right(shown, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
        # Spreads a turn that is repeated very often.
        F.monotonically_increasing_id().alias("part"))
    rows = store(narrow.repartitionByRange(*order).sortWithinPartitions(*order).drop("part")
                 .withColumn("row", F.monotonically_increasing_id()), "turns")
    firsts = (rows.groupBy("conv_id", "key").agg(F.min("row").alias("row"))
              .select("row", F.lit(True).alias("new")))
    blocks = (rows.drop("key").join(firsts, "row", "left")
              .withColumn("repeated", F.col("new").isNull()).drop("new")
              .groupBy(F.shiftright("row", BLOCK_BITS)).applyInArrow(audit_block, BLOCK_SCHEMA))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                            for name, kind in map(str.split, AUDIT_SCHEMA.split(", "))])
        held = []
        for _, group in groupby(_rows(batches), lambda r: r["conv_id"]):
            held.append(join_blocks(group))
            if len(held) == 1000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held = []
        yield pa.RecordBatch.from_pylist(held, schema)

    return (blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block")
            .mapInArrow(joined, AUDIT_SCHEMA))


def edited(rows: Iterator[dict]) -> Iterator[tuple[int | None, str, str]]:
    """``conv_id, role, text`` of the repaired turns; each conversation's audit comes first."""
    for conv_id, group in groupby(rows, lambda r: r["conv_id"]):
        audit, last = next(group)["audit"], START
        # One letter for each turn, after those of the turns inserted before it.
        steps = re.finditer("I*[KRD]|I+$", audit)
        for step in steps:
            for letter in step[0]:
                turn = next(group) if letter != "I" else None
                if letter == "D":
                    continue
                if letter == "K" and last == START and turn["role"][:1] == "s":
                    last = SYSTEM
                else:
                    last = NEXT[last]
                yield (conv_id, turn["role"] if letter == "K" else ROLE_NAMES[last],
                       turn["text"] if turn else "")


def _with_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Each conversation's audit and then its turns, in order and in one partition."""
    both = audits.select("conv_id", "audit").unionByName(_filled(turns), allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), "turn", "key")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text``: the turns after the edits of their audit, numbered from 0.

    Turns are read one after another, so a conversation needn't fit in memory.
    """
    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, group in groupby(edited(_rows(batches)), lambda r: r[0]):
            held = []
            for number, (_, role, text) in enumerate(group):
                held.append({"conv_id": conv_id, "turn": number, "role": role, "text": text})
                if len(held) == 1000:
                    yield pa.RecordBatch.from_pylist(held)
                    held = []
            if held:
                yield pa.RecordBatch.from_pylist(held)

    return _with_audits(turns, audits).mapInArrow(
        repaired, "conv_id long, turn long, role string, text string")


def repaired_checksums(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: of the repaired turns as ``role:text`` lines.

    Conversations that end up empty have no row.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, sums = [], []
        for conv_id, group in groupby(edited(_rows(batches)), lambda r: r[0]):
            whole, mark = hashlib.sha256(), ""
            for _, role, text in group:
                whole.update(f"{mark}{role}:{text}".encode())
                mark = "\n"
            names.append(conv_id)
            sums.append(whole.hexdigest())
        yield pa.record_batch({"conv_id": pa.array(names, pa.int64()),
                               "repaired_sha256": pa.array(sums, pa.string())})

    return _with_audits(turns, audits).mapInArrow(summed, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit and the repaired text's checksum for each ``conv_id`` of ``conversations``.

    One without turns has no faults, an empty audit and the checksum of an empty text.
    """
    audits = store(audit_conversations(turns), "audits")
    sums = repaired_checksums(turns, audits)
    wanted = conversations.select(F.col("conv_id").cast("long").alias("wanted")).distinct()
    found = (wanted.join(audits, F.col("wanted").eqNullSafe(F.col("conv_id")), "left")
             .drop("conv_id")
             .join(sums, F.col("wanted").eqNullSafe(F.col("conv_id")), "left"))
    counts = [F.coalesce(c, F.lit(0)).alias(c)
              for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(F.col("wanted").alias("conv_id"), *counts,
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256))
                        .alias("repaired_sha256"))
