"""Invented documents with odd rows: nulls, blanks, repeats, clashing column names."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def made(spark):
    """Invented texts of random syllables: near copies, exact copies, repeated passages and odd rows."""
    draw = random.Random(1)
    word = lambda: draw.choice("abcdefghij") + draw.choice("klmno") + draw.choice("aeiou")
    passage, rows = [word() for _ in range(40)], []
    for _ in range(60):
        words = [word() for _ in range(draw.choice([3, 6, 9, 14, 30, 60, 150]))]
        for _ in range(draw.randint(1, 4)):
            copy = list(words)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = f"x{draw.randint(0, 99)}"
            rows.append(" ".join(copy + (passage if draw.random() < 0.2 else [])))
    rows += [None, "", " \n\t ", "one", "Ünï cödé 你好", "same " * 400, "same " * 400, "a\x0bb\x0cc d"]
    data = [(k, t, "n", k) for k, t in enumerate(rows)]
    return spark.createDataFrame([*data, data[0]], "doc_id long, text string, n_words string, kept long")


def texts(df) -> list[tuple]:
    return [(r.doc_id, r.text or "") for r in df.select("doc_id", "text").collect()]
