"""Language identification with Bloom filters whose slots hold one bit per language.

One lookup of a four-byte n-gram returns every language that contains it: the AND of the
slots its hashes point to. A text's hits per language, corrected for the share of false
positives of that language's filter, decide its language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.frames import documents, in_part
from blotter.llm.tokens import LOWER, chunks, text_bytes

GRAM = 4
SLOTS_LOG2 = 20
HASHES = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77))
#: Letters stay, other ASCII characters count as blanks, bytes of longer characters stay.
AS_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in LOWER], np.uint8)


def _grams(data: np.ndarray) -> np.ndarray:
    """Each place's four bytes as one number; the last three places of ``data`` have none."""
    b = AS_LETTERS[data].astype(np.uint32)
    return b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16) | b[3:] << np.uint32(24)


def _slots(grams: np.ndarray, hash_by: np.uint32) -> np.ndarray:
    return (grams ^ grams >> np.uint32(15)) * hash_by >> np.uint32(32 - SLOTS_LOG2)


@dataclass(frozen=True)
class LanguageFilters:
    """``masks``: one array of slots per 64 languages. ``wrong``: each language's false-positive share."""

    languages: list[str]
    masks: list[np.ndarray]
    wrong: np.ndarray
    most_common: int

    def hits(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row: its number of n-grams, and how many of them each language contains, corrected."""
        lengths = np.maximum(np.diff(bounds) - GRAM + 1, 0)
        found = np.zeros((len(lengths), len(self.languages)))
        if lengths.any():
            grams = _grams(data)
            start = np.minimum(bounds[:-1], len(grams))
            for k, slots in enumerate(self.masks):
                mask = slots[_slots(grams, HASHES[0])] & slots[_slots(grams, HASHES[1])]
                for bit in range(min(64, len(self.languages) - 64 * k)):
                    total = np.concatenate([[0], np.cumsum(mask >> mask.dtype.type(bit) & mask.dtype.type(1), dtype=np.int64)])
                    found[:, 64 * k + bit] = total[np.minimum(start + lengths, len(grams))] - total[start]
        return lengths, np.maximum((found - lengths[:, None] * self.wrong) / (1 - self.wrong), 0)


def _gram_counts(batches):
    for batch in chunks(batches):
        langs = batch.column("lang").to_pylist()
        data, bounds = text_bytes(batch.column("text"))
        for i, lang in enumerate(langs):
            part = data[bounds[i] : bounds[i + 1]]
            if len(part) >= GRAM:
                grams, n = np.unique(_grams(part), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), pa.array(grams.astype(np.int64)), pa.array(n.astype(np.int64))], ["lang", "gram", "n"])


def learn(labelled: DataFrame, per_language: int = 400, least_share: float = 2e-6, relative: float = 0.05) -> LanguageFilters:
    """Filters from rows of ``text`` and ``lang``; rows without a language are left out.

    The model is fitted on at most ``per_language`` documents of each language, chosen by
    a hash of their id, which bounds it at any corpus size. An n-gram enters a language's
    filter if it makes up ``least_share`` of the language's n-grams and at least
    ``relative`` of the share it has in the language where it is most usual.
    """
    known = labelled.where("lang is not null")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= per_language)
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    counts = sample.select("lang", "text").mapInArrow(_gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    counts["share"] = counts["n"] / counts.groupby("lang")["n"].transform("sum")
    usual = counts[(counts["share"] >= least_share) & (counts["share"] >= relative * counts.groupby("gram")["share"].transform("max"))]
    kinds = {8: np.uint8, 16: np.uint16, 32: np.uint32}
    masks, wrong = [], np.zeros(len(languages))
    for k in range(0, len(languages), 64):
        some = languages[k : k + 64]
        slots = np.zeros(1 << SLOTS_LOG2, next((t for n, t in kinds.items() if len(some) <= n), np.uint64))
        for bit, lang in enumerate(some):
            grams = usual.loc[usual["lang"] == lang, "gram"].to_numpy().astype(np.uint32)
            for h in HASHES:
                slots[_slots(grams, h)] |= slots.dtype.type(1 << bit)
            wrong[k + bit] = np.mean(slots >> slots.dtype.type(bit) & slots.dtype.type(1)) ** len(HASHES)
        masks.append(slots)
    rows = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(1).collect()
    return LanguageFilters(languages, masks, wrong, languages.index(rows[0]["lang"]) if rows and rows[0]["lang"] in languages else 0)


def predict(docs: DataFrame, filters: LanguageFilters, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns with ``lang_pred`` and ``score``, from nothing but ``text``.

    A text that is null or has no letter is ``und`` with score 0, as is every text when
    the filters know no language. A text in which no language has a hit, or that is
    shorter than an n-gram, gets the most common language with score 0. Otherwise the
    score is the language's share of all corrected hits; ties go to the first by name.
    """

    def decide(batches):
        for batch in chunks(batches):
            _, hits = filters.hits(*text_bytes(batch.column("text")))
            total = hits.sum(1)
            best = np.where(total > 0, hits.argmax(1), filters.most_common)
            score = np.where(total > 0, hits.max(1), 0) / np.maximum(total, 1e-9)
            names = pa.array(filters.languages).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([batch.column("kept"), names, pa.array(score)], ["kept", "lang_pred", "score"])

    rows = docs.select(F.struct(*carry).alias("kept"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    whole = rows.select(F.struct("kept", "has_letter").alias("kept"), "text")
    if not filters.languages:
        return rows.select("kept.*", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = whole.schema["kept"].dataType.simpleString()
    found = whole.mapInArrow(decide, f"kept {kind}, lang_pred string, score double")
    sure = F.col("kept.has_letter")
    return found.select("kept.kept.*", F.when(sure, F.col("lang_pred")).otherwise("und").alias("lang_pred"), F.when(sure, F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters that are not held out."""
    docs = documents(spark, tables_dir).withColumn("held_out", in_part(F.col("doc_id"), 4, 2))
    filters = learn(docs.where("not held_out").select("doc_id", "text", "lang"))
    return predict(docs, filters, carry=("doc_id", "held_out"))
