"""Runs of words that repeat themselves over and over, found as maximal pairs of equal stretches.

If a run's smallest period is q, the stretch from its start equals the stretch q words later, and
neither end of the two can grow. So every run is a maximal pair, and a pair whose distance is short
enough against its length is a run, with nothing left to extend. The pairs come from the
LCP-interval tree of a suffix array, walked from its leaves: each interval joins its children's
positions, and a new neighbour with another word to its left makes a maximal pair.

Most text has no run. A quick exact test keeps only the regions of a text that can hold one.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tokens import chunks, joined, mixed, row_of, span_hashes, text_bytes, word_hashes, word_spans

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: The two equal stretches of any run share at least this many words.
SHARED = LEAST_WORDS - 1
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def regions(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of words that can hold a run, with a word around it where there is one.

    Inside a run of period q, every five words but the last come again within q words. So a run
    needs a stretch of such places, and in it a distance of at most a third of its length.
    """
    row = row_of(first)
    at = np.flatnonzero(row[: max(0, len(row) - SHARED + 1)] == row[SHARED - 1 :])
    if not len(at):
        return at, at
    key = span_hashes(words, at, at + SHARED) ^ mixed(row[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    same = np.flatnonzero(key[order][1:] == key[order][:-1])
    gap = np.zeros(len(words) + 1, np.int64)
    gap[at[order[same]]] = at[order[same + 1]] - at[order[same]]
    again = gap > 0
    edges = np.flatnonzero(np.diff(again.astype(np.int8), prepend=0))
    begin, end = edges[::2], edges[1::2]
    if not len(begin):
        return begin, end
    # A stretch never crosses rows, since the last places of a row have no five words.
    reach = (end - begin + SHARED - 1) // (LEAST_PERIODS - 1)
    close = np.minimum.reduceat(np.where(again, gap, len(words)), np.stack([begin, end], 1).ravel())[::2]
    begin, end, reach = begin[close <= reach], end[close <= reach], reach[close <= reach]
    low = np.maximum(begin - 1, first[row[begin]])
    high = np.minimum(end + SHARED + reach, first[row[begin] + 1])
    if not len(low):
        return low, high
    furthest = np.maximum.accumulate(high)
    fresh = np.concatenate([[True], low[1:] >= furthest[:-1]])
    return low[fresh], furthest[np.append(np.flatnonzero(fresh)[1:] - 1, len(low) - 1)]


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and the words that each shares with the one before it. The last word must be unique."""
    n, step = len(words), 1
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    while True:
        later = np.zeros(n, np.int64)
        later[: max(0, n - step)] = rank[step:] + 1
        key = rank * (n + 1) + later
        order = np.argsort(key)
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank[order] = new
        if new[-1] == n - 1:
            break
        step *= 2
    shared, a, b = np.zeros(n, np.int64), order[:-1], order[1:]
    while step:
        x, y = a + shared[1:], b + shared[1:]
        fits = np.flatnonzero(np.maximum(x, y) + step <= n)
        equal = span_hashes(words, x[fits], x[fits] + step) == span_hashes(words, y[fits], y[fits] + step)
        shared[1:][fits[equal]] += step
        step //= 2
    return order, shared


def maximal_pairs(order: list[int], shared: list[int], left: list[int]) -> dict[tuple[int, int], int]:
    """Start and length of every run, with its smallest period.

    An open interval keeps its positions sorted. When two of them join, the shorter list looks up
    its neighbours in the longer one: a run's two stretches are always neighbours there. A pair
    counts if different words stand to its left and it is long enough for its distance.
    """
    found: dict[tuple[int, int], int] = {}
    open_intervals: list[tuple[int, list[int]]] = []
    current = [order[0]]
    for k in range(1, len(order) + 1):
        depth = shared[k] if k < len(order) else 0
        while open_intervals and open_intervals[-1][0] >= depth:
            height, many = open_intervals.pop()
            few = current
            if len(few) > len(many):
                few, many = many, few
            places = [bisect(many, p) for p in few]
            furthest = height // (LEAST_PERIODS - 1)
            for p, at in zip(few, places, strict=True):
                for other in many[max(0, at - 1) : at + 1]:
                    period = abs(other - p)
                    if period <= furthest and height + period >= LEAST_WORDS and left[p] != left[other]:
                        run = min(p, other), height + period
                        found[run] = min(period, found.get(run, period))
            if places[0] == len(many):
                many += few
            elif len(few) < len(many) >> 4:
                for p, at in zip(reversed(few), reversed(places), strict=True):
                    many.insert(at, p)
            else:
                many = sorted(many + few)
            current = many
        if depth >= SHARED:
            open_intervals.append((depth, current))
        else:
            open_intervals = []
        current = order[k : k + 1]
    return found


def runs_of(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows of (start, length, period) of all runs, by start, then by period. Starts count over all texts."""
    low, high = regions(words, first)
    if not len(low):
        return np.zeros((0, 3), np.int64)
    size = high - low + 1
    offset = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(low - offset[:-1], size) + np.arange(offset[-1])
    # A word of its own closes each region.
    text = np.unique(words[np.minimum(at, len(words) - 1)], return_inverse=True)[1].astype(np.uint64)
    text[offset[1:] - 1] = np.arange(len(low), dtype=np.uint64) + text.max() + np.uint64(1)
    order, shared = suffix_array(text)
    left = np.concatenate([text[-1:], text[:-1]])
    found = maximal_pairs(order.tolist(), shared.tolist(), left.tolist())
    runs = np.array([(start, length, period) for (start, length), period in found.items()], np.int64).reshape(-1, 3)
    runs[:, 0] = at[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        data, bounds = text_bytes(batch.column("text"))
        starts, ends, first = word_spans(data, bounds)
        runs = runs_of(word_hashes(data, starts, ends), first)
        start, length, period = runs.T
        gone = np.zeros(len(starts) + 1, np.int64)
        np.add.at(gone, start + period, 1)
        np.add.at(gone, start + length, -1)
        left = np.flatnonzero(np.cumsum(gone)[:-1] == 0)
        text = joined(data, starts[left], ends[left], np.searchsorted(left, first))
        row = np.searchsorted(first, start, "right") - 1
        values = pa.StructArray.from_arrays([pa.array(v) for v in (start - first[row], length, period)], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)), values)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, text.cast(pa.string())], ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` text of every document.

    A run is a stretch of words with smallest period q that has at least six words and four
    periods, and that no neighbouring word extends. Its start is a word's number in the text, from
    0. The collapsed text keeps each run's first period, and all other words, joined by one blank. A
    null, empty or blank text has no words and no runs; equal rows give equal results.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_found, f"doc_id {kind}, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, its longest run (ties: the first, then the shortest period), and digests."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("best", best)
    length, period = F.col("best.length"), -F.col("best.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
