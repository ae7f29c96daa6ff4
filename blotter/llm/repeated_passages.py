"""Removal of passages that an earlier document already holds, by super-k-mers.

A window is ``WINDOW`` consecutive words. Its minimiser is the word pair in it with the
smallest hash. Consecutive windows with one minimiser travel as one packed string to that
minimiser's bucket, where sorting brings equal windows together, so every window is counted
exactly while each word is sent about three times rather than thirteen. What a task sends to
one group of buckets is compressed together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import documents
from blotter.llm.tokens import chunks, mixed, row_of, span_hashes, text_bytes, within, word_hashes, word_spans
from blotter.session import ensure_checkpoint_dir

WINDOW = 13
#: Word pairs in more than this share of the sampled documents are minimisers only of windows without any other.
COMMON_SHARE = 0.01
SAMPLED_DOCUMENTS = 3_000
#: Rare pairs hash below this and common ones above, so that a rare one is always smaller.
COMMON = np.uint64(1 << 63)
COMMON_SLOTS_LOG2 = 20
GROUP_BYTES = 4 << 20
#: Bits of the filter that keeps documents without a repeat out of the last shuffle. Its size is fixed.
FILTER_BITS_LOG2 = 24


def _pairs(hashes: np.ndarray) -> np.ndarray:
    return mixed(hashes[:-1] * np.uint64(0xD6E8FEB86659FD93) + hashes[1:]) >> np.uint64(1)


def _slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs & np.uint64((1 << COMMON_SLOTS_LOG2) - 1)).astype(np.int64)


def _least_pairs(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For each window, counted by its first word, the smallest hash of its twelve word pairs."""
    pair = _pairs(hashes)
    pair |= common[_slots(pair)]
    two = np.minimum(pair[:-1], pair[1:])
    four = np.minimum(two[:-2], two[2:])
    eight = np.minimum(four[:-4], four[4:])
    return np.minimum(eight[: len(hashes) - WINDOW + 1], four[8 : 8 + len(hashes) - WINDOW + 1])


def _windows(data: np.ndarray, bounds: np.ndarray, common: np.ndarray):
    """Words of all rows, and the first word, row and minimiser of every window."""
    starts, ends, first = word_spans(data, bounds)
    if len(starts) < WINDOW:
        return starts, ends, first, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes, row = word_hashes(data, starts, ends), row_of(first)
    whole = np.flatnonzero(row[: len(row) - WINDOW + 1] == row[WINDOW - 1 :])
    return starts, ends, first, whole, row[whole], _least_pairs(hashes, common)[whole], hashes


def _window_hashes(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    return span_hashes(hashes, at, at + WINDOW)


def _pairs_of_each(batches):
    for batch in chunks(batches):
        data, bounds = text_bytes(batch.column("text"))
        starts, ends, first = word_spans(data, bounds)
        if len(starts) > 1:
            pairs, row = _pairs(word_hashes(data, starts, ends)), row_of(first)[:-1]
            slots = np.unique(row << COMMON_SLOTS_LOG2 | _slots(pairs)) & (1 << COMMON_SLOTS_LOG2) - 1
            yield pa.RecordBatch.from_arrays([pa.array(slots)], ["slot"])


def common_pairs(docs: DataFrame) -> np.ndarray:
    """A table of fixed size that marks the word pairs which many documents share, from a bounded sample.

    It only decides how windows are spread over buckets, not which windows count as equal.
    """
    n = docs.count()
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(max(1, n // SAMPLED_DOCUMENTS))) == 0)
    usual = max(10, int(COMMON_SHARE * min(n, SAMPLED_DOCUMENTS)))
    rows = sample.select("text").mapInArrow(_pairs_of_each, "slot long").groupBy("slot").count().where(F.col("count") > usual).select("slot").toArrow()
    marks = np.zeros(1 << COMMON_SLOTS_LOG2, np.uint64)
    marks[rows.column("slot").to_numpy()] = COMMON
    return marks


FIELDS = ("doc", "place", "size", "words")


def _pack(common: np.ndarray, groups: int):
    """Cuts documents into super-k-mers and sends them to their groups of buckets.

    A window with only common pairs goes alone, to a bucket of its own content. Of equal ones
    in a chunk, only the earliest document's travels; the others are known to be repeats.
    """

    def run(batches):
        for batch in chunks(batches):
            data, bounds = text_bytes(batch.column("text"))
            doc, tag = batch.column("doc").to_numpy(), batch.column("tag").to_numpy()
            starts, ends, first, at, row, bucket, hashes = _windows(data, bounds, common)
            if not len(at):
                continue
            alone = bucket >= COMMON
            settled = np.zeros(len(at), bool)
            if alone.any():
                own = np.flatnonzero(alone)
                bucket[own] = _window_hashes(hashes, at[own])
                order = own[np.lexsort((at[own], doc[row[own]], bucket[own]))]
                same = np.concatenate([[False], bucket[order][1:] == bucket[order][:-1]])
                earliest = doc[row[order]][np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
                settled[order[earliest < doc[row[order]]]] = True
            begin = np.flatnonzero(np.concatenate([[True], (bucket[1:] != bucket[:-1]) | (row[1:] != row[:-1]) | alone[1:] | alone[:-1]]))
            n = np.diff(np.append(begin, len(at)))
            a, b = starts[at[begin]], ends[at[begin] + n + WINDOW - 2]
            size = np.where(settled[begin], 0, b - a)
            place = at[begin] - first[row[begin]] + tag[row[begin]]
            group = (mixed(bucket[begin]) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            edge = np.flatnonzero(np.concatenate([[True], np.diff(group[order]) > 0]))
            edge = np.append(edge, len(order))
            columns = [doc[row[begin]][order], place[order], size[order].astype(np.int32)]
            words, reach = data[within(a[order], size[order])], np.concatenate([[0], np.cumsum(size[order])])
            sent = {f: [] for f in FIELDS}
            for x, y in zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True):
                for f, column in zip(FIELDS, [*(c[x:y] for c in columns), words[reach[x] : reach[y]]], strict=True):
                    sent[f].append(zstandard.compress(column.tobytes(), 3))
            yield pa.RecordBatch.from_arrays([pa.array(group[order][edge[:-1]]), *(pa.array(v, pa.binary()) for v in sent.values())], ["group", *FIELDS])

    return run


def _repeats(batches):
    """Sorts a partition's windows and returns the spans of windows that a smaller document also holds."""
    hashes, docs, places = [], [], []
    for batch in batches:
        for row in range(batch.num_rows):
            raw = {f: zstandard.decompress(batch.column(f)[row].as_py()) for f in FIELDS}
            doc, place, size = np.frombuffer(raw["doc"], np.int64), np.frombuffer(raw["place"], np.int64), np.frombuffer(raw["size"], np.int32)
            known = size == 0
            if known.any():
                yield pa.RecordBatch.from_arrays([pa.array(doc[known]), pa.array(place[known]), pa.array(np.full(known.sum(), WINDOW, np.int64))], ["doc", "place", "n"])
            data = np.frombuffer(raw["words"], np.uint8)
            starts, ends, first = word_spans(data, np.concatenate([[0], np.cumsum(size, dtype=np.int64)]))
            of = row_of(first)
            at = np.flatnonzero(of[: max(0, len(of) - WINDOW + 1)] == of[WINDOW - 1 :])
            if len(at):
                hashes.append(_window_hashes(word_hashes(data, starts, ends), at))
                docs.append(doc[of[at]])
                places.append(place[of[at]] + at - first[of[at]])
    if not hashes:
        return
    h, doc, place = np.concatenate(hashes), np.concatenate(docs), np.concatenate(places)
    del hashes, docs, places
    order = np.argsort(h)
    new = np.concatenate([[True], h[order][1:] != h[order][:-1]])
    smallest = np.minimum.reduceat(doc[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    hit = order[smallest < doc[order]]
    doc, place = doc[hit], place[hit]
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    if len(doc):
        begin = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1)]))
        n = np.diff(np.append(begin, len(doc))) + WINDOW - 1
        yield pa.RecordBatch.from_arrays([pa.array(doc[begin]), pa.array(place[begin]), pa.array(n.astype(np.int64))], ["doc", "place", "n"])


def _keep(batches):
    """Drops the words inside the listed spans and joins the rest by blanks."""
    for batch in chunks(batches):
        data, bounds = text_bytes(batch.column("text"))
        starts, ends, first = word_spans(data, bounds)
        spans = batch.column("spans")
        edge = np.zeros(len(starts) + 1, np.int64)
        rows = np.repeat(np.arange(batch.num_rows), spans.value_lengths().fill_null(0).to_numpy())
        each = spans.flatten()
        place = (each.field("place").to_numpy() & PLACE) + first[rows] if len(rows) else np.zeros(0, np.int64)
        np.add.at(edge, place, 1)
        np.add.at(edge, place + (each.field("n").to_numpy() if len(rows) else 0), -1)
        gone = np.cumsum(edge)[:-1] > 0
        words, raw = first[1:] - first[:-1], data.tobytes()
        texts = []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            left = np.flatnonzero(~gone[a:b]) + a
            texts.append(b" ".join([raw[x:y] for x, y in zip(starts[left].tolist(), ends[left].tolist(), strict=True)]))
        removed = np.concatenate([[0], np.cumsum(gone)])[first]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(words.astype(np.int64)), pa.array(np.diff(removed).astype(np.int64)), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


#: A place is a word's number in its text, below a tag of the text that tells apart rows sharing an id.
PLACE = (1 << 40) - 1


def _tag(text: Column) -> Column:
    return F.shiftleft(F.xxhash64(text).bitwiseAND(F.lit((1 << 22) - 1)), 40)


def _slot(doc: str) -> Column:
    return F.pmod(F.xxhash64(doc), F.lit(1 << FILTER_BITS_LOG2))


def _possible(bits: np.ndarray, wanted: bool):
    def run(batches):
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            hit = (bits[slot >> 6] >> (slot & 63) & 1).astype(bool)
            yield batch.filter(pa.array(hit == wanted))

    return run


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every document.

    A word goes if it lies in a window of 13 words that also starts in a document with a
    smaller ``doc_id``. Windows are judged on the input, so removals do not depend on each
    other. Repeats within one document stay, and so do rows that share an id. A null or empty
    text has no words; a null id counts as the largest. Words are compared by 64-bit hashes
    of their windows, and kept words are joined by one blank.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit((1 << 63) - 1)).cast("long").alias("doc"), _tag(F.coalesce("text", F.lit(""))).alias("tag"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()["bytes"]
    groups = size // GROUP_BYTES + 1
    columns = "group long, doc binary, place binary, size binary, words binary"
    packed = rows.select("doc", "tag", "text").mapInArrow(_pack(common_pairs(docs), groups), columns)
    found = packed.repartition(groups, "group").mapInArrow(_repeats, "doc long, place long, n long").checkpoint()

    bits = np.zeros((1 << FILTER_BITS_LOG2) // 64, np.int64)
    marks = found.select(_slot("doc").alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    bits[marks.column("at").to_numpy()] = marks.column("bits").to_numpy()

    slotted = rows.withColumn("slot", _slot("doc"))
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in slotted.schema)
    spans = "array<struct<place:bigint,n:bigint>>"
    clean = slotted.mapInArrow(_possible(bits, False), kind).select("doc_id", "text", F.lit(None).cast(spans).alias("spans"))
    per_text = found.groupBy("doc", F.expr(f"place - (place & {PLACE})").alias("tag")).agg(F.collect_list(F.struct("place", "n")).alias("spans"))
    touched = slotted.mapInArrow(_possible(bits, True), kind).join(per_text, ["doc", "tag"], "left").select("doc_id", "text", "spans")
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    return clean.unionByName(touched).mapInArrow(_keep, f"doc_id {id_kind}, n_words long, n_removed long, kept_text string")


def document_repeats(spark, tables_dir: str) -> DataFrame:
    """Every document's number of removed words and a digest of what is left."""
    return without_repeats(documents(spark, tables_dir)).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
