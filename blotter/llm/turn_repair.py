"""Repair of broken conversations at the least cost, through a word graph shared by all of them.

A conversation becomes a signature: one letter per turn for its role and fault. Signatures that
end alike share those ends as nodes of one automaton, minimised from the end. Each node keeps, for
each state of the role grammar ``(s?(ua)+)?``, the cost of the best repair of everything after it
and that repair's first edit, so every shared ending is solved once. Signatures are sorted by their
reversed text and split by it, which brings equal endings together and needs one path in memory.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.frames import BLANKS
from blotter.session import ensure_checkpoint_dir

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Grammar states: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after each role that may follow a state, and the role that a new or changed turn gets there.
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
NEEDED = ("u", "u", "a", "u")
ROLES = {"u": "user", "a": "assistant"}
#: The letter of a turn that has to go. Other turns have their role's first letter, in upper case if truncated.
GONE = "x"

Node = tuple[tuple[int, ...], tuple[tuple[str, int], ...]]


def _node(kept: list[dict[str, tuple[int, int]]]) -> Node:
    """The cheapest cost and first edit of each state, given the options of each state that use up a turn.

    An insertion leads to another state of the same node. Of equally cheap edits the one with the smallest initial counts.
    """
    plain = [min((c for c, _ in options.values()), default=1 << 60) for options in kept]
    after_user = min(plain[USER], INSERT + plain[ASSISTANT])
    cost = [min(plain[START], INSERT + after_user), min(plain[SYSTEM], INSERT + after_user), after_user, min(plain[ASSISTANT], INSERT + plain[USER])]
    edits = []
    for state, options in enumerate(kept):
        following = FOLLOWS[state][NEEDED[state]]
        edits.append(min((e, to) for e, (c, to) in [*options.items(), ("I", (INSERT + cost[following], following))] if c == cost[state]))
    return tuple(cost), tuple(edits)


#: After the last turn, a conversation may stop at the start or after an assistant turn.
END = _node([{"": (0, START)}, {}, {}, {"": (0, ASSISTANT)}])


def _before(letter: str, rest: Node) -> Node:
    """The node of an ending that starts with ``letter`` and goes on with ``rest``."""
    cost, options = rest[0], []
    for state in range(4):
        ways = {"D": (DELETE + cost[state], state)}
        if letter != GONE:
            role, extra = letter.lower(), TRUNCATED if letter.isupper() else 0
            if role in FOLLOWS[state]:
                to = FOLLOWS[state][role]
                ways["K"] = (extra + cost[to], to)
            if role != NEEDED[state]:
                to = FOLLOWS[state][NEEDED[state]]
                ways["R"] = (REROLE + extra + cost[to], to)
        options.append(ways)
    return _node(options)


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of signatures that arrive sorted by their reversed text."""
    path, before = [END], ""
    for batch in batches:
        costs, audits = [], []
        for ending in batch.column("ending").to_pylist():
            shared = len(os.path.commonprefix([before, ending]))
            del path[shared + 1 :]
            for letter in ending[shared:]:
                path.append(_before(letter, path[-1]))
            before = ending
            edits, at, state = [], len(path) - 1, START
            costs.append(path[at][0][START])
            while True:
                edit, state = path[at][1][state]
                if not edit:
                    break
                edits.append(edit)
                at -= edit != "I"
            audits.append("".join(edits))
        yield pa.RecordBatch.from_arrays([batch.column("ending"), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["ending", "cost", "audit"])


def _endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One reversed signature per conversation, from letters sorted by conversation and falling place."""
    current, letters, started = None, [], False
    done: list[tuple] = []

    def flush(kind):
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([t for _, t in done], pa.string())], ["conv", "ending"])

    kind = None
    for batch in batches:
        kind = batch.schema.field("conv").type
        for conv, letter in zip(batch.column("conv").to_pylist(), batch.column("letter").to_pylist(), strict=True):
            if started and conv != current:
                done.append((current, "".join(letters)))
                letters = []
            current, started = conv, True
            letters.append(letter)
        if len(done) > 10_000:
            yield flush(kind)
            done.clear()
    if started:
        done.append((current, "".join(letters)))
        yield flush(kind)


def checked_turns(turns: DataFrame) -> DataFrame:
    """Turns as conv, place, turn, role, text, fault, letter and illegal.

    Turns go by number, nulls first; equal numbers by role, then by text. A null role or text
    counts as one blank. The first fault counts: blank, duplicate (role and text seen earlier) or
    truncated (the last character that is no blank is none of ``.!?``). ``illegal`` marks a turn
    whose role may not follow the one before it.
    """
    rows = turns.select(F.col("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    in_order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    initial = F.substring("role", 1, 1)
    placed = rows.select("*", F.row_number().over(in_order).alias("place"), F.lag(initial).over(in_order).alias("before"))
    copy = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("place"))
    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    fault = F.when(last == "", "blank").when(copy > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    return placed.withColumn("fault", fault).select(
        "conv", "place", "turn", "role", "text", "fault", letter.alias("letter"), (~F.concat("before", initial).isin("su", "ua", "au")).alias("illegal")
    )


def audits(turns: DataFrame) -> DataFrame:
    """Each conversation's cheapest repair: conv, cost and audit, the initials of its edits in order.

    ``turns`` comes from :func:`checked_turns`. Edits are Keep, Rerole, Delete and Insert.
    """
    kind = turns.schema["conv"].dataType.simpleString()
    letters = turns.select("conv", "place", "letter").repartition("conv").sortWithinPartitions("conv", F.desc("place"))
    ensure_checkpoint_dir(turns.sparkSession)
    endings = letters.mapInArrow(_endings, f"conv {kind}, ending string").checkpoint()
    distinct = endings.select("ending").distinct().repartitionByRange("ending").sortWithinPartitions("ending")
    solved = distinct.mapInArrow(_audits, "ending string, cost long, audit string")
    return endings.join(solved, "ending").select("conv", "cost", "audit")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies each conversation's audit, which arrives as its place 0, to the turns after it."""
    edits, step, state, place, current = "", 0, START, 0, None
    columns = ["conv", "place", "role", "text", "edit"]
    kinds = [None, pa.int64(), pa.string(), pa.string(), pa.string()]

    def inserted(conv):
        nonlocal step, state, place
        while edits[step : step + 1] == "I":
            role = NEEDED[state]
            state, step, place = FOLLOWS[state][role], step + 1, place + 1
            yield conv, place, ROLES[role], "", "I"

    for batch in batches:
        kinds[0] = batch.schema.field("conv").type
        out = []
        for conv, at, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv", "at", "role", "text")], strict=True):
            if at == 0:
                edits, step, state, place, current = text, 0, START, 0, conv
            else:
                edit, step = edits[step], step + 1
                if edit != "D":
                    initial = role[:1] if edit == "K" else NEEDED[state]
                    state, place = FOLLOWS[state][initial], place + 1
                    out.append((conv, place, role if edit == "K" else ROLES[initial], text, edit))
            out += inserted(current)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*out, strict=True), kinds, strict=True)], columns)


def repair(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The repaired turns: conv, place, role, text and the edit that gave each, in order within each partition.

    ``turns`` comes from :func:`checked_turns` and ``found`` from :func:`audits`. Turns stream
    past their conversation's audit, so a very long conversation takes no more memory than a short one.
    """
    kind = turns.schema["conv"].dataType.simpleString()
    plans = found.select("conv", F.lit(0).alias("at"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    both = plans.unionByName(turns.select("conv", F.col("place").alias("at"), "role", "text"))
    return both.repartition("conv").sortWithinPartitions("conv", "at").mapInArrow(_repaired, f"conv {kind}, place long, role string, text string, edit string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each conversation's turns, which arrive in order."""
    current, running, kind = None, None, None
    row = lambda: pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([running.hexdigest()])], ["conv", "repaired_sha256"])
    for batch in batches:
        kind = batch.schema.field("conv").type
        for conv, place, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv", "place", "role", "text")], strict=True):
            if place == 1:
                if running:
                    yield row()
                current, running = conv, hashlib.sha256()
            else:
                running.update(b"\n")
            running.update(f"{role}:{text}".encode())
    if running:
        yield row()


def repair_report(conversations: DataFrame) -> DataFrame:
    """Per conversation its faults, the cost and edits of its cheapest repair, and a digest of the repaired turns.

    ``conversations`` has conv_id, turn, role and text; see :func:`checked_turns` for their order
    and for nulls. Rows without a conv_id form one conversation. gaps counts missing turn numbers.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    # Stored once, since faults, signatures and repaired turns all read them.
    turns = checked_turns(conversations).checkpoint()
    found = audits(turns).checkpoint()
    numbers = turns.groupBy("conv", "turn").agg(
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")], F.count_if("illegal").alias("illegal")
    )
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long")
    faults = numbers.groupBy("conv").agg(gaps.alias("gaps"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")])
    kind = turns.schema["conv"].dataType.simpleString()
    digests = repair(turns, found).mapInArrow(_digests, f"conv {kind}, repaired_sha256 string")
    # One row per conversation on each side; a null conv_id takes part as a value of its own.
    key = lambda df: df.withColumn("key", F.struct("conv"))
    joined = key(faults).join(key(found).drop("conv"), "key").join(key(digests).drop("conv"), "key", "left")
    return joined.select(
        F.col("conv").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
