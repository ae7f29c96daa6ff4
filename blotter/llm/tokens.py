"""Words of whole texts as flat numpy arrays, for functions that run on Arrow batches.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return. None of those bytes occurs inside a multi-byte UTF-8 character, so byte
positions cut texts at character borders.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

IS_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: An odd multiplier, its inverse modulo 2^64, and one random value per byte, for hashes of spans.
STEP = np.uint64(0x9E3779B97F4A7C15)
STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
CHUNK_BYTES = 2 << 20


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold at most ``limit`` bytes of text, or one longer row.

    Work arrays take some ten bytes for each byte of text, so this bounds a task's memory
    by the longest single text.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds = text_bytes(batch.column(text))[1]
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
    free_memory()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows end to end, and where each row starts, with the end as last entry. A null is empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the number of its first word, with the total as last entry."""
    inside = ~IS_BLANK[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    before[edges], after[edges - 1] = False, False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads each hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``STEP`` and of its inverse, kept by each task for its later chunks."""
    if len(_POWERS.get("steps", ())) < n:
        for name, base in (("steps", STEP), ("back", STEP_BACK)):
            powers = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            powers[0] = 1
            _POWERS[name] = np.cumprod(powers)
    return _POWERS["steps"][:n], _POWERS["back"][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each span, from one running sum for all of them."""
    steps, back = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * steps[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


#: From this length on, texts can be built whose running sums agree, so longer words get a digest.
LONG_WORD = 256


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = span_hashes(BYTE_VALUES[data], starts, ends)
    for k in np.flatnonzero(ends - starts >= LONG_WORD).tolist():
        hashes[k] = int.from_bytes(hashlib.blake2b(data[starts[k] : ends[k]].tobytes(), digest_size=8).digest())
    return hashes


def free_memory() -> None:
    """Returns memory that a task no longer uses to the system, since its worker process is kept for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def row_of(first: np.ndarray) -> np.ndarray:
    """The row of each word, from the numbers of the rows' first words."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def within(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the given spans, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def gathered(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, at_once: int = 1 << 10) -> np.ndarray:
    """The values of the given spans, one span after the other, a few spans at a time to save memory."""
    reach = np.concatenate([[0], np.cumsum(lengths)])
    out = np.empty(int(reach[-1]), data.dtype)
    for at in range(0, len(starts), at_once):
        part = slice(at, min(at + at_once, len(starts)))
        out[reach[at] : reach[part.stop]] = data[within(starts[part], lengths[part])]
    return out


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> pa.Array:
    """The given words of each row, joined by one blank; ``first`` has each row's first word and the total."""
    sizes = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    out, padded = np.empty(int(sizes[-1]), np.uint8), np.append(data, np.uint8(32))
    for at in range(0, len(starts), CHUNK_BYTES):
        part = slice(at, min(at + CHUNK_BYTES, len(starts)))
        out[sizes[at] : sizes[part.stop]] = padded[within(starts[part], ends[part] - starts[part] + 1)]
    out[sizes[1:] - 1] = 32
    # The blank after a row's last word goes.
    filled = first[1:] > first[:-1]
    keep = np.ones(len(out), bool)
    keep[sizes[first[1:][filled]] - 1] = False
    bounds = sizes[first] - np.concatenate([[0], np.cumsum(filled)])
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out[keep]))


def gram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive values, as :func:`span_hashes` gives it."""
    steps, back = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * steps[:-1], out=sums[1:])
    n = max(0, len(values) - size + 1)
    return mixed((sums[size:] - sums[:n]) * back[:n] + np.uint64(size)) if n else np.zeros(0, np.uint64)
