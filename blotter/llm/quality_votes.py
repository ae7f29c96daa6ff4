"""Document quality by a vote of the most similar labelled documents.

Labelled documents become latent-semantic vectors: weighted counts of features, reduced
by a singular value decomposition. They are sent to every task once; each document's exact
cosine similarities to all of them are computed in blocks, and its nearest neighbours vote
with their similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import documents, in_part
from blotter.llm.tokens import LOWER, chunks, row_of, text_bytes, word_hashes, word_spans

#: Byte classes for pairs of neighbouring characters: letters by case, digits, white space, common marks.
GROUPS = ["", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".", ",", "!?", "#", "*%&$", "|<>{}[]", "-_=/\\", "'\"`", ":;()"]
CLASS = np.full(256, 15, np.int64)
for _k, _chars in enumerate(GROUPS):
    CLASS[[ord(c) for c in _chars]] = _k
CLASS[:32][CLASS[:32] == 15] = 0
PAIRS, WORDS, REPEATS = 256, 512, 12
WIDTH = PAIRS + WORDS + REPEATS


def features(column: pa.Array) -> np.ndarray:
    """One row of counts per text: pairs of character classes, hashed words, and how often words recur."""
    data, bounds = text_bytes(column)
    n = len(bounds) - 1
    out = np.zeros((n, WIDTH), np.float32)
    if not len(data):
        return out
    kinds = CLASS[data]
    rows = np.repeat(np.arange(n), np.diff(bounds))
    pairs = rows[:-1] * PAIRS + kinds[:-1] * 16 + kinds[1:]
    out[:, :PAIRS] = np.bincount(pairs[rows[:-1] == rows[1:]], minlength=n * PAIRS).reshape(n, PAIRS)
    starts, ends, first = word_spans(data, bounds)
    if len(starts):
        hashes, doc = word_hashes(LOWER[data], starts, ends), row_of(first)
        out[:, PAIRS : PAIRS + WORDS] = np.bincount(doc * WORDS + (hashes >> np.uint64(55)).astype(np.int64), minlength=n * WORDS).reshape(n, WORDS)
        again = np.zeros(len(starts), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
        order = np.lexsort((hashes, doc))
        new = np.concatenate([[True], (hashes[order][1:] != hashes[order][:-1]) | (doc[order][1:] != doc[order][:-1])])
        words = np.maximum(np.diff(first), 1)
        share_again = np.bincount(doc[again], minlength=n) / words
        share_seen = 1 - np.bincount(doc[order][new], minlength=n) / words
        share_seen[np.diff(first) == 0] = 0
        for k, share in enumerate((share_again, share_seen)):
            step = np.minimum((share * 6).astype(int), 5)
            out[np.arange(n), PAIRS + WORDS + 6 * k + step] = words * (step > 0)
    return out


@dataclass(frozen=True)
class Voters:
    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    usual: float

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors in latent space; a text without features is the zero vector."""
        x = weighted(counts, self.weights) @ self.axes
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        near = self.place(counts) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, 1), 0) ** 4
        total = weight.sum(1)
        vote = (weight * self.labels[best]).sum(1) / np.maximum(total, 1e-9)
        return np.clip(np.where(total > 0, vote, self.usual), 0, 1)


def weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Square roots of each group's shares, times the features' weights, so that length does not matter."""
    out = np.empty_like(counts)
    for a, b in ((0, PAIRS), (PAIRS, PAIRS + WORDS), (PAIRS + WORDS, WIDTH)):
        part = counts[:, a:b]
        out[:, a:b] = np.sqrt(part / np.maximum(part.sum(1, keepdims=True), 1))
    return out * weights


def _count_features(batches):
    for batch in chunks(batches):
        rows = features(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(rows), pa.list_(pa.float32()))], ["label", "counts"])


def learn(labelled: DataFrame, most: int = 4000, dimensions: int = 48, neighbours: int = 15) -> Voters | None:
    """Voters from rows of ``doc_id``, ``text`` and ``label`` (0 or 1); None without any row.

    At most ``most`` labelled rows are used, chosen by a hash of their id. That bounds the
    vectors that every task receives, whatever the number of labels.
    """
    known = labelled.where("label is not null")
    chosen = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = known.join(F.broadcast(chosen), "doc_id", "left_semi").select(F.col("label").cast("double").alias("label"), "text")
    sample = rows.mapInArrow(_count_features, "label double, counts array<float>").toArrow()
    if not sample.num_rows:
        return None
    counts = np.stack(sample.column("counts").to_numpy(zero_copy_only=False)).astype(np.float32)
    labels = sample.column("label").to_numpy()
    order = np.lexsort(np.concatenate([counts[:, :40].T, labels[None]]))
    counts, labels = counts[order], labels[order]
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + np.float32(0.3)
    _, _, axes = np.linalg.svd(weighted(counts, weights), full_matrices=False)
    voters = Voters(weights, axes[:dimensions].T.astype(np.float32).copy(), np.zeros((0, 0)), labels, neighbours, float(labels.mean()))
    return Voters(voters.weights, voters.axes, voters.place(counts), labels, neighbours, voters.usual)


def vote(docs: DataFrame, voters: Voters | None, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns with ``score``: how much likelier label 1 is, from 0 to 1.

    Only ``text`` is read. A null or empty text is like no labelled one and scores the
    labels' mean; without labels every score is 0.5. Repeated rows are scored each.
    """

    def score(batches):
        for batch in chunks(batches):
            found = voters.score(features(batch.column("text"))) if voters else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("kept"), pa.array(found.astype(np.float64))], ["kept", "score"])

    rows = docs.select(F.struct(*carry).alias("kept"), "text")
    return rows.mapInArrow(score, f"kept {rows.schema['kept'].dataType.simpleString()}, score double").select("kept.*", "score")


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels of the four fifths that are not held out."""
    docs = documents(spark, tables_dir).withColumn("held_out", in_part(F.col("doc_id"), 5, 0))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label")).where("label is not null")
    voters = learn(docs.where("not held_out").select("doc_id", "text").join(labels, "doc_id"))
    return vote(docs, voters, carry=("doc_id", "held_out")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
