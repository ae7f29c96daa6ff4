"""Removal of long strings that occur more than once in a corpus, by a distributed suffix array.

Suffixes are dealt to tasks by their anchor, the short string with the smallest hash among those in
their first ``LENGTH`` bytes. Equal prefixes have equal anchors, so they meet in one task; the
neighbouring suffixes of one anchor travel together as one piece of text. Each task sorts its
suffixes with the difference-cover algorithm: it sorts the triples at two of three places, goes on
with their names where some are equal, and merges the suffixes of the third place. Neighbours that
share ``LENGTH`` bytes are repeats. Equal pieces are repeats as a whole, so of those only one is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import documents, split_by
from blotter.llm.tokens import BYTE_VALUES, chunks, gathered, gram_hashes, mixed, span_hashes, text_bytes, within
from blotter.session import ensure_checkpoint_dir

LENGTH, ANCHOR = 400, 32
ANCHORS = LENGTH - ANCHOR + 1
#: Anchors in more than this share of the sampled documents serve only suffixes that have no other.
COMMON_SHARE, SAMPLED_DOCUMENTS, SLOTS_LOG2 = 0.002, 5_000, 23
#: Longer pieces are cut; only text that repeats itself gives any.
LONGEST = 1 << 16
PIECES_AT_ONCE = 512
#: Two texts that share ``LENGTH`` bytes around an anchor share at least this many before or after it.
BESIDE = (LENGTH - ANCHOR) // 2
#: Anchors are nearly always among the smallest hashes, so only those are counted as common.
COUNTED_BELOW = np.uint64((1 << 63) // 20)
GROUP_BYTES, SORTED_BYTES = 4 << 20, 1 << 19
#: Texts are cut into pieces this many bytes at a time.
CUT_BYTES = 1 << 20
#: What a piece travels with: where it starts, how many suffixes it has, where in it its anchor is, whether that comes twice,
#: whether an equal piece was seen, and whether this one stands for all of them and so brings its text.
KINDS = {"row": np.int64, "place": np.int64, "windows": np.int32, "anchor": np.uint64, "inside": np.int32, "looped": bool, "known": bool, "sent": bool}


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The suffixes of an array of positive numbers in order, by a difference cover of every three places."""
    n, most = len(text), int(text.max()) + 1
    if n < 3:
        return np.array(sorted(range(n), key=lambda k: text[k:].tolist()), np.int64)
    padded = np.concatenate([text, np.zeros(3, np.int64)])
    # With a place past the end where needed, so that the two samples never run into each other.
    cover = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    pairs = padded[cover] * most + padded[cover + 1]
    if most**3 >= 1 << 63:
        pairs = np.unique(pairs, return_inverse=True)[1]
    names, name = np.unique(pairs * most + padded[cover + 2], return_inverse=True)
    order = np.argsort(name) if len(names) == len(cover) else suffix_array(name + 1)
    rank = np.zeros(n + 3, np.int64)
    rank[cover[order]] = np.arange(1, len(cover) + 1)
    sampled = cover[order]
    sampled = sampled[sampled < n]

    wide = len(cover) + 2
    first = lambda at: padded[at] * wide + rank[at + 1]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(first(rest))]
    # A suffix of the third place compares with either sample after as many places as lead to a rank for both.
    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    before = np.searchsorted(first(ones), first(rest))
    heads = padded[: n + 1] * most + padded[1 : n + 2]
    if most * most * wide >= 1 << 63:
        heads = np.unique(heads, return_inverse=True)[1]
    second = lambda at: heads[at] * wide + rank[at + 2]
    before += np.searchsorted(second(twos), second(rest))
    merged = np.full(n, -1, np.int64)
    merged[before + np.arange(len(rest))] = rest
    merged[merged < 0] = sampled
    return merged


def _least(anchors: np.ndarray) -> np.ndarray:
    """The smallest of every ``ANCHORS`` consecutive values."""
    width = 1
    while width * 2 <= ANCHORS:
        anchors, width = np.minimum(anchors[:-width], anchors[width:]), width * 2
    return np.minimum(anchors[: len(anchors) - (ANCHORS - width)], anchors[ANCHORS - width :])


def _anchors(data: np.ndarray) -> np.ndarray:
    return gram_hashes(BYTE_VALUES[data], ANCHOR) >> np.uint64(1)


def _slots(anchors: np.ndarray) -> np.ndarray:
    return (anchors & np.uint64((1 << SLOTS_LOG2) - 1)).astype(np.int64)


def _slots_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        data, bounds = text_bytes(batch.column("text"))
        anchors = _anchors(data)
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            own = anchors[low : max(low, high - ANCHOR + 1)]
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(_slots(own[own < COUNTED_BELOW])))], ["slot"])


def common_anchors(docs: DataFrame) -> np.ndarray:
    """A table of fixed size that marks the anchors which many documents share, from a bounded sample.

    It only decides how suffixes are dealt to tasks, not which of them count as equal.
    """
    n = docs.count()
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(max(1, n // SAMPLED_DOCUMENTS))) == 0)
    usual = max(10, int(COMMON_SHARE * min(n, SAMPLED_DOCUMENTS)))
    found = sample.select("text").mapInArrow(_slots_of_each, "slot long").groupBy("slot").count().where(F.col("count") > usual)
    marks = np.zeros(1 << SLOTS_LOG2, bool)
    marks[found.select("slot").toArrow().column("slot").to_numpy()] = True
    return marks


def _places(anchors: np.ndarray, start: np.ndarray, windows: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each piece's anchor first comes in it, and whether it comes again."""
    size = windows + ANCHORS - 1
    reach = np.concatenate([[0], np.cumsum(size)])
    inside, looped = np.zeros(len(start), np.int64), np.zeros(len(start), bool)
    for low in range(0, len(start), PIECES_AT_ONCE):
        part = slice(low, low + PIECES_AT_ONCE)
        equal = np.flatnonzero(anchors[within(start[part], size[part])] == np.repeat(anchor[part], size[part]))
        edges = reach[part.start : part.stop + 1] - reach[low]
        first = np.searchsorted(equal, edges[: len(size[part])])
        inside[part] = equal[first] - edges[: len(first)]
        looped[part] = np.diff(np.append(first, len(equal))) > 1
    return inside, looped


def _deal(common: np.ndarray, groups: int):
    """Cuts texts into pieces of suffixes with one anchor and sends each to its anchor's group."""

    def run(batches):
        for batch in chunks(batches, limit=CUT_BYTES):
            data, bounds = text_bytes(batch.column("text"))
            size = np.maximum(np.diff(bounds) - LENGTH + 1, 0)
            at = within(bounds[:-1], size)
            if not len(at):
                continue
            anchors = _anchors(data)
            anchors |= common[_slots(anchors)].astype(np.uint64) << np.uint64(63)
            anchor = _least(anchors)[at]
            begin = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(at) != 1) | (at[1:] % LONGEST == 0)]))
            windows = np.diff(np.append(begin, len(at)))
            start, anchor = at[begin], anchor[begin]
            inside, looped = _places(anchors, start, windows, anchor)
            # Equal pieces of a chunk are repeats, and one of them stands for all.
            hashes = span_hashes(BYTE_VALUES[data], start, start + windows + LENGTH - 1)
            _, one, which, copies = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            known, sent = copies[which] > 1, np.zeros(len(start), bool)
            sent[one] = True
            row = np.searchsorted(bounds, start, "right") - 1
            group = np.where(sent, mixed(anchor), mixed(start.astype(np.uint64) + hashes)) % np.uint64(groups)
            length = np.where(sent, windows + LENGTH - 1, 0)
            columns = {"row": batch.column("row").to_numpy()[row], "place": start - bounds[row], "windows": windows, "anchor": anchor, "inside": inside, "looped": looped, "known": known, "sent": sent}
            order = np.argsort(group, kind="stable")
            text, reach = gathered(data, start[order], length[order]), np.concatenate([[0], np.cumsum(length[order])])
            edges = np.append(np.flatnonzero(np.diff(group[order].astype(np.int64), prepend=-1)), len(order)).tolist()
            packed = {name: [] for name in [*KINDS, "text"]}
            for x, y in zip(edges[:-1], edges[1:], strict=True):
                for name, values in columns.items():
                    packed[name].append(zstandard.compress(values[order[x:y]].astype(KINDS[name]).tobytes(), 3))
                packed["text"].append(zstandard.compress(text[reach[x] : reach[y]].tobytes(), 3))
            yield pa.RecordBatch.from_arrays([pa.array(group[order[edges[:-1]]].astype(np.int64)), *[pa.array(v, pa.binary()) for v in packed.values()]], ["group", *packed])

    return run


def _spans(row: np.ndarray, place: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(row), pa.array(place), pa.array(windows.astype(np.int64) + LENGTH - 1)], ["row", "place", "n"])


def _compared(text: np.ndarray, start: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The suffixes at the first places of each piece whose first ``LENGTH`` bytes come more than once."""
    wanted = np.zeros(len(text), bool)
    wanted[within(start, windows)] = True
    order = suffix_array(text.astype(np.int64) + 1)
    order = order[wanted[order]]
    prefix = span_hashes(BYTE_VALUES[text], order, order + LENGTH)
    same = np.flatnonzero(prefix[1:] == prefix[:-1])
    return np.unique(np.concatenate([order[same], order[same + 1]]))


def _piece_hashes(text: np.ndarray, start: np.ndarray, size: np.ndarray, middle: np.ndarray) -> list[np.ndarray]:
    """A hash of each piece, and of what stands before and after its anchor, for pieces that lie end to end."""
    found = []
    for at in range(0, len(start), PIECES_AT_ONCE):
        part = slice(at, min(at + PIECES_AT_ONCE, len(start)))
        low, high = start[at], start[part.stop - 1] + size[part.stop - 1]
        begin, anchor = start[part] - low, middle[part] - low
        lows = [begin, np.maximum(anchor - BESIDE, 0), np.minimum(anchor + ANCHOR, high - low)]
        highs = [begin + size[part], anchor, np.minimum(anchor + ANCHOR + BESIDE, high - low)]
        found.append(span_hashes(BYTE_VALUES[text[low:high]], np.concatenate(lows), np.concatenate(highs)).reshape(3, -1))
    return list(np.concatenate(found, 1))


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finds the repeated suffixes of a partition's pieces and returns the bytes they cover."""
    pieces, texts = {name: [] for name in KINDS}, []
    for batch in batches:
        for k in range(batch.num_rows):
            part = {name: np.frombuffer(zstandard.decompress(batch.column(name)[k].as_py()), kind) for name, kind in KINDS.items()}
            if part["known"].any():
                yield _spans(*[part[name][part["known"]] for name in ("row", "place", "windows")])
            for name, values in part.items():
                pieces[name].append(values[part["sent"]])
            texts.append(np.frombuffer(zstandard.decompress(batch.column("text")[k].as_py()), np.uint8))
    if not texts:
        return
    row, place, windows, anchor, inside, looped, known, _ = (np.concatenate(v) for v in pieces.values())
    text = np.concatenate(texts)
    del pieces, texts
    size = windows.astype(np.int64) + LENGTH - 1
    start = np.cumsum(size) - size
    content, before, after = _piece_hashes(text, start, size, start + inside)
    order = np.lexsort((content, anchor))
    fresh = np.concatenate([[True], (content[order][1:] != content[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])])
    copies = np.diff(np.append(np.flatnonzero(fresh), len(order)))
    again = order[np.repeat(copies > 1, copies)]
    again = again[~known[again]]
    if len(again):
        yield _spans(row[again], place[again], windows[again])

    # One of each piece is sorted, if another one with its anchor also has the text before or after that.
    one = order[fresh]
    of = np.cumsum(np.concatenate([[True], anchor[one][1:] != anchor[one][:-1]])) - 1
    useful = np.bincount(of, looped[one])[of] > 0
    for beside, whole in ((before, inside >= BESIDE), (after, size - inside >= ANCHOR + BESIDE)):
        whole = np.flatnonzero(whole[one])
        _, which, met = np.unique(beside[one[whole]] ^ anchor[one[whole]], return_inverse=True, return_counts=True)
        useful[whole[met[which] > 1]] = True
    one, of = one[useful], of[useful]
    if not len(one):
        return
    ahead = np.cumsum(size[one]) - size[one]
    part = ahead[np.searchsorted(of, of)] // SORTED_BYTES
    for low, high in zip(*(lambda cut: (cut, np.append(cut[1:], len(one))))(np.flatnonzero(np.diff(part, prepend=-1))), strict=True):
        chosen = one[low:high]
        begin = np.cumsum(size[chosen]) - size[chosen]
        found = _compared(gathered(text, start[chosen], size[chosen]), begin, windows[chosen])
        if len(found):
            edge = np.flatnonzero(np.diff(found, prepend=-2) != 1)
            piece = chosen[np.searchsorted(begin, found[edge], "right") - 1]
            offset = found[edge] - begin[np.searchsorted(begin, found[edge], "right") - 1]
            yield _spans(row[piece], place[piece] + offset, np.diff(np.append(edge, len(found))))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes the listed spans out of each text."""
    for batch in chunks(batches):
        data, bounds = text_bytes(batch.column("text"))
        spans = batch.column("spans")
        listed = spans.value_lengths().fill_null(0).to_numpy()
        start = np.repeat(bounds[:-1], listed) + spans.flatten().field("place").to_numpy()
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, start, 1)
        np.add.at(edge, start + spans.flatten().field("n").to_numpy(), -1)
        gone = np.cumsum(edge)[:-1] > 0
        begins = gone & ~np.concatenate([[False], gone[:-1]])
        # A removed stretch at the start of a text is its own, even if the text before ends in one.
        firsts = bounds[:-1][np.diff(bounds) > 0]
        begins[firsts] = gone[firsts]
        total = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])
        kept = np.concatenate([[0], np.cumsum(~gone)])[bounds]
        left = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(total(gone)), pa.array(total(begins)), left.cast(pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every document.

    A byte goes if it lies in a string of ``LENGTH`` bytes that also starts anywhere else, in another
    document or in the same one. Strings are judged on the input and never cross documents. Every
    copy goes, the first one too. Rows that share an id are documents of their own, repeated rows
    too. A null text counts as empty. Strings are compared by 64-bit hashes in the end, and what is
    left may cut a character in two, so it is binary.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("row"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()["bytes"]
    groups = size // GROUP_BYTES + 1
    columns = "group long, " + ", ".join(f"{name} binary" for name in [*KINDS, "text"])
    dealt = rows.select("row", "text").mapInArrow(_deal(common_anchors(docs), groups), columns)
    found = dealt.repartition(groups, "group").mapInArrow(_repeats, "row long, place long, n long").checkpoint()
    per_text = found.groupBy("row").agg(F.collect_list(F.struct("place", "n")).alias("spans"))
    clean, touched = split_by(rows, found, "row")
    spans = "array<struct<place:bigint,n:bigint>>"
    listed = clean.select("doc_id", "text", F.lit(None).cast(spans).alias("spans")).unionByName(
        touched.join(per_text, "row", "left").select("doc_id", "text", "spans")
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return listed.mapInArrow(_cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_strings(spark, tables_dir: str) -> DataFrame:
    """Every document's removed bytes and a digest of what is left."""
    found = without_repeated_strings(documents(spark, tables_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
