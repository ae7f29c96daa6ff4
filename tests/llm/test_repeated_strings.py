"""Removal of repeated strings in made-up texts against a count of every string of that length."""

from __future__ import annotations

import collections
import random

import numpy as np

from blotter.llm.repeated_strings import LENGTH, suffix_array, without_repeated_strings


def removed(texts: list[bytes]) -> list[tuple[int, int, bytes]]:
    """Removed bytes, removed stretches and the rest of each text."""
    strings = collections.Counter(t[k : k + LENGTH] for t in texts for k in range(len(t) - LENGTH + 1))
    found = []
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - LENGTH + 1):
            if strings[text[k : k + LENGTH]] > 1:
                gone[k : k + LENGTH] = True
        gone = gone[:-1]
        spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(text) else 0
        found.append((int(gone.sum()), spans, bytes(np.frombuffer(text, np.uint8)[~gone])))
    return found


def test_suffix_array_orders_all_suffixes():
    draw = random.Random(2)
    for _ in range(500):
        text = np.array([draw.randint(1, draw.choice([1, 2, 9, 3_000_000])) for _ in range(draw.randint(1, 30))], np.int64)
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda k: text[k:].tolist())


def made_up(draw: random.Random) -> list[str | None]:
    """Texts with shared passages around the limit, loops, characters of several bytes, copies and no text."""
    noise = lambda n: "".join(draw.choice("abcdefgh é你") for _ in range(n))
    passages = [noise(n) for n in (LENGTH - 60, LENGTH, LENGTH + 1, 3 * LENGTH)]
    texts = []
    for _ in range(60):
        part = draw.choice(passages)
        cut = draw.randint(0, len(part) // 3)
        texts.append(noise(draw.randint(0, 500)) + part[cut if draw.random() < 0.5 else 0 :] + noise(draw.choice([0, 3, 600])))
    loops = ["ab" * 199, "ab" * 200, "ab" * 201, "x" * 399, "x" * 401, noise(150) * 5, noise(390) * 3]
    return texts + loops + texts[:3] + [None, "", "one"]


def test_removal_equals_a_count_of_all_strings(spark):
    texts = made_up(random.Random(11))
    # Two rows share an id, and one row is there twice.
    data = [(k if k != 5 else 4, t, 0, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*data, data[7]], "doc_id long, text string, row int, place string").repartition(9)
    want = removed([(t or "").encode() for t in [*texts, texts[7]]])
    ids = [d[0] for d in [*data, data[7]]]
    got = sorted((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeated_strings(docs).collect())
    assert got == sorted((i, *w) for i, w in zip(ids, want))


def test_very_long_and_no_texts(spark):
    kind = "doc_id long, text string"
    assert without_repeated_strings(spark.createDataFrame([], kind)).count() == 0
    # Made-up texts: numbers for five megabytes, twice, and one that ends differently.
    text = " ".join(str(k * k) for k in range(450_000))
    rows = spark.createDataFrame([(1, text), (2, text[:-1]), (3, text[1_000:1_399] + "!")], kind)
    got = {r.doc_id: (r.n_bytes - r.n_removed, r.n_spans) for r in without_repeated_strings(rows).collect()}
    assert got == {1: (1, 1), 2: (0, 1), 3: (400, 0)}
