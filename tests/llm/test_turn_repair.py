"""Repairs of small made-up conversations against a search over all edit sequences."""

from __future__ import annotations

import hashlib
import heapq
import random

from blotter.llm.turn_repair import audits, checked_turns, repair, repair_report

STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns: list[tuple[str, str]], faults: list[str]) -> tuple[int, str, str]:
    """The first complete repair when edit sequences are tried by cost, then by their initials."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(heap)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        if at == len(turns) and state in ("", "a"):
            return cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()
        ways = [(3, "I", at, r, f"{NAMES[r]}:") for r in NAMES]
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, state, out))
            if faults[at] not in ("blank", "duplicate"):
                more = 3 if faults[at] == "truncated" else 0
                ways += [(more, "K", at + 1, role[:1], f"{role}:{text}")] + [(3 + more, "R", at + 1, r, f"{NAMES[r]}:{text}") for r in NAMES]
        for extra, edit, to, role, line in ways:
            if (state, role) in STEPS:
                heapq.heappush(heap, (cost + extra, audit + edit, to, STEPS[state, role], (*out, line)))


def faults_of(turns: list[tuple[str, str]]) -> list[str]:
    found = []
    for k, (role, text) in enumerate(turns):
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in turns[:k] else "truncated" if end not in ".!?" else "")
    return found


def test_repairs_are_the_cheapest(spark):
    draw, data = random.Random(3), []
    for conv in range(300):
        for turn in range(draw.randint(1, 9)):
            text = draw.choice(["yes.", "no!", "cut off", " \t\x0b", "", f"number {turn}?", "ok.\f"])
            data.append((conv, turn, draw.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), text))
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(data, "conv_id long, turn int, role string, text string").repartition(7)).collect()}
    assert len(got) == 300
    for conv, row in got.items():
        turns = [(r, t) for c, _, r, t in data if c == conv]
        faults = faults_of(turns)
        assert (row.cost, row.audit, row.repaired_sha256) == cheapest(turns, faults), turns
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_odd_rows(spark):
    kind = "conv_id long, turn int, role string, text string, conv string, place int"
    assert repair_report(spark.createDataFrame([], kind)).count() == 0
    # Made-up turns: no conversation, no number, no role, no text, a repeated row, and a gap of one.
    data = [(None, 1, "user", "Hi."), (None, None, "assistant", "Hi."), (1, None, None, None), (2, 5, "user", "A?"), (2, 5, "user", "A?"), (2, 7, "assistant", "B" * 3_000_000 + ".")]
    rows = spark.createDataFrame([(*r, "x", 1) for r in data], kind)
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.cost, r.audit) for r in repair_report(rows).collect()}
    # A turn without a number comes first, so an answer stands before its question.
    assert got == {None: (0, 0, 0, 6, "IKKI"), 1: (0, 1, 0, 4, "D"), 2: (1, 0, 1, 4, "KDK")}
    turns = checked_turns(rows.where("conv_id = 2"))
    assert [(r.role, len(r.text), r.edit) for r in repair(turns, audits(turns)).collect()] == [("user", 2, "K"), ("assistant", 3_000_001, "K")]
