"""Periodic runs of made-up texts against a comparison of every word with those after it."""

from __future__ import annotations

import random
import re

from blotter.llm.periodic_runs import collapse_runs, run_report

from .conftest import texts


def runs(words: list[str]) -> list[tuple[int, int, int]]:
    """For each period, the longest stretches that keep it; of one stretch's periods, the smallest."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(6, 4 * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looped_text(draw: random.Random) -> str:
    """A made-up text of few different words, often with a part that repeats."""
    words = [draw.choice("abcdefgh"[: draw.choice([1, 2, 3, 8])]) for _ in range(draw.choice([0, 5, 6, 12, 60]))]
    for _ in range(draw.randint(0, 2)):
        at = draw.randint(0, len(words))
        words[at:at] = (words[at : at + draw.randint(1, 5)] * 9)[: draw.randint(0, 30)]
    return draw.choice([" ", "\n", " \t"]).join(words)


def test_runs_and_collapsed_texts(spark, made):
    draw = random.Random(12)
    rows = spark.createDataFrame([(1000 + k, looped_text(draw)) for k in range(800)], "doc_id long, text string")
    docs = rows.unionByName(made.select("doc_id", "text")).distinct()
    text = dict(texts(docs))
    got = collapse_runs(docs).collect()
    assert len(got) == len(text)
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", text[row.doc_id])
        want = runs(words)
        assert [tuple(r) for r in row.runs] == want, text[row.doc_id]
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_long_and_odd_texts(spark, made):
    # Made-up texts: one word for three megabytes, a long loop behind other words, and no text.
    loop = " ".join(f"w{k}" for k in range(40_000))
    docs = spark.createDataFrame([(1, "same " * 600_000, "x"), (2, "start " + " ".join([loop] * 5), "x"), (3, None, "x"), (3, None, "x")], "doc_id long, text string, runs string")
    got = sorted((r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_report(docs).collect() if r.doc_id < 3)
    assert got == [(1, 1, 0, 600_000, 1, 600_000_000), (2, 1, 1, 200_000, 40_000, 5000)]
    none = run_report(docs.where("doc_id = 3")).collect()
    assert len(none) == 2 and none[0] == none[1] and none[0].n_runs == 0 and none[0].length is None
    assert run_report(docs.where("doc_id > 3")).count() == 0
