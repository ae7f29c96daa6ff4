"""Byte-pair encoding and decoding with a SentencePiece vocabulary, on flat numpy arrays.

A chunk's distinct words are encoded together. Each round finds, for every word at once,
the pair of neighbouring symbols that ranks first, merges it from the left, and closes the
gaps; words without a pair left drop out. The result equals merging one pair at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import documents
from blotter.llm.tokens import chunks, free_memory, text_bytes, within, word_hashes

SPACE = "▁"
NONE = np.int32((1 << 31) - 1)
PAIR_SLOTS_LOG2 = 20
#: Texts are encoded this many bytes at a time.
ENCODED_BYTES = 1 << 20


class KnownWords:
    """Words that a task has encoded, by hash. It starts afresh beyond ``most`` words, which bounds its memory."""

    def __init__(self, most: int = 1_500_000) -> None:
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.hashes, self.first, self.counts, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where each word is kept, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def add(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        first = np.cumsum(counts) - counts + len(self.ids)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.first, self.counts = np.insert(self.hashes, at, hashes), np.insert(self.first, at, first), np.insert(self.counts, at, counts)
        self.ids = np.concatenate([self.ids, ids])


@dataclass(frozen=True)
class Subwords:
    """A vocabulary: symbols of single characters, merges of symbol pairs, and each id's bytes."""

    size: int
    symbol_chars: np.ndarray
    symbol_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ids: np.ndarray
    ranks: np.ndarray
    byte_ids: np.ndarray
    alone: np.ndarray
    piece_bytes: np.ndarray
    piece_ends: np.ndarray

    @classmethod
    def load(cls, path: str) -> Subwords:
        """Reads a model file of type BPE with byte fallback, a leading blank and no other normalisation."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(n)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(n)]
        normal = {p: i for i, p in enumerate(pieces) if not special[i]}
        scores = np.array([model.get_score(i) for i in range(n)])
        ranks = np.empty(n, np.int32)
        ranks[np.argsort(-scores, kind="stable")] = np.arange(n, dtype=np.int32)
        single = sorted((ord(p), i) for p, i in normal.items() if len(p) == 1)
        pairs = {normal[p[:k]] * n + normal[p[k:]]: i for p, i in normal.items() for k in range(1, len(p)) if p[:k] in normal and p[k:] in normal}
        keys, ids = np.full(1 << PAIR_SLOTS_LOG2, -1, np.int64), np.zeros(1 << PAIR_SLOTS_LOG2, np.int32)
        for key, i in pairs.items():
            slot = int(_pair_slot(np.array([key]))[0])
            while keys[slot] >= 0:
                slot = (slot + 1) % len(keys)
            keys[slot], ids[slot] = key, i
        used = set("".join(normal))
        data = [b"" if model.is_control(i) else b" \xe2\x81\x87 " if model.is_unknown(i) else bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        return cls(
            n, np.array([c for c, _ in single], np.int64), np.array([i for _, i in single], np.int32), keys, ids, ranks,
            np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32),
            np.array([b < 128 and chr(b) not in used and b != 32 for b in range(256)]),
            np.frombuffer(b"".join(data), np.uint8), np.cumsum([len(d) for d in data]),
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges into, or -1. Symbols from ``size`` on are characters without an id."""
        known = np.flatnonzero((left < self.size) & (right < self.size))
        out = np.full(len(left), -1, np.int32)
        key = left[known].astype(np.int64) * self.size + right[known]
        slot = _pair_slot(key)
        while len(known):
            held = self.pair_keys[slot]
            hit = held == key
            out[known[hit]] = self.pair_ids[slot[hit]]
            more = ~hit & (held >= 0)
            known, key, slot = known[more], key[more], (slot[more] + 1) % len(self.pair_keys)
        return out

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ids = self.merged(left, right)
        return np.where(ids >= 0, self.ranks[ids], NONE)

    def encode_words(self, chars: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all words end to end, and their number for each word. No word may be empty."""
        at = np.minimum(np.searchsorted(self.symbol_chars, chars), len(self.symbol_chars) - 1)
        symbols = np.where(self.symbol_chars[at] == chars, self.symbol_ids[at], chars + self.size).astype(np.int32)
        word = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        done_symbols, done_words = [], []
        ids = np.full(len(symbols), -1, np.int32)
        ids[:-1] = self.merged(symbols[:-1], symbols[1:])
        ids[:-1][word[:-1] != word[1:]] = -1
        while len(symbols):
            ranks = np.where(ids >= 0, self.ranks[ids], NONE)
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(ranks, starts)
            open_words = best < NONE
            if not open_words.all():
                still = np.repeat(open_words, sizes)
                done_symbols.append(symbols[~still])
                done_words.append(word[~still])
                symbols, word, ids, ranks = symbols[still], word[still], ids[still], ranks[still]
                sizes, best = sizes[open_words], best[open_words]
                if not len(symbols):
                    break
            chosen = self._leftmost(symbols, word, ids, np.flatnonzero(ranks == np.repeat(best, sizes)))
            symbols[chosen] = ids[chosen]
            keep = np.ones(len(symbols), bool)
            keep[chosen + 1] = False
            place = np.cumsum(keep) - 1
            symbols, word, ids = symbols[keep], word[keep], ids[keep]
            at = place[chosen]
            touched = np.zeros(len(symbols) + 1, bool)
            touched[at] = touched[at - 1] = True
            renew = np.flatnonzero(touched[:-1])
            last = renew == len(symbols) - 1
            ids[renew[last]] = -1
            renew = renew[~last]
            ids[renew] = np.where(word[renew] == word[renew + 1], self.merged(symbols[renew], symbols[renew + 1]), -1)
        if not done_words:
            return np.zeros(0, np.int64), np.zeros(len(lengths), np.int64)
        word = np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return np.concatenate(done_symbols)[order], np.bincount(word, minlength=len(lengths))

    def _leftmost(self, symbols: np.ndarray, word: np.ndarray, ids: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Of the places of each word's best pair, those that merge in this round, from the left.

        A place that overlaps the one before it is left out. Where a merge would create a pair
        that ranks before the current one, the word merges only its first place.
        """
        run = np.concatenate([[True], (found[1:] != found[:-1] + 1) | (word[found[1:]] != word[found[:-1]])])
        run_start = found[np.maximum.accumulate(np.where(run, np.arange(len(found)), 0))]
        found = found[(found - run_start) % 2 == 0]
        owner = word[found]
        first = np.concatenate([[True], owner[1:] != owner[:-1]])
        if first.all():
            return found
        new = ids[found]
        rank = self.ranks[new]
        after = np.minimum(found + 2, len(symbols) - 1)
        right = np.where((found + 2 < len(symbols)) & (word[after] == owner), self.rank(new, symbols[after]), NONE)
        touching = np.concatenate([[False], (found[1:] == found[:-1] + 2) & ~first[1:]])
        before = np.maximum(found - 1, 0)
        left_symbol = np.where(touching, new, symbols[before])
        left = np.where((found > 0) & (word[before] == owner), self.rank(left_symbol, new), NONE)
        unsafe = np.unique(owner[(right < rank) | (left < rank)])
        return found[first | ~np.isin(owner, unsafe)]

    def encode(self, column: pa.Array, known: KnownWords | None = None) -> pa.Array:
        """The ids of every text; none for a null or empty one. ``known`` carries words over to later calls."""
        column = column.fill_null("").cast(pa.large_string())
        nothing, blank = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        column = pc.if_else(pc.equal(pc.binary_length(column), 0), nothing, pc.binary_join_element_wise(blank, column, nothing))
        data, bounds = text_bytes(pc.replace_substring(column, SPACE, " "))
        rows = len(bounds) - 1
        if not len(data):
            return pa.array([[]] * rows, pa.list_(pa.int32()))
        blank, alone = data == 32, self.alone[data]
        begins = np.ones(len(data), bool)
        begins[1:] = blank[1:] & ~blank[:-1] | alone[1:] | alone[:-1]
        begins[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        hashes, where, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        known = known or KnownWords()
        place = known.places(hashes)
        new = np.flatnonzero(place < 0)
        if len(new):
            known.add(hashes[new], *self._encode_spans(data, starts[where[new]], ends[where[new]]))
            place = known.places(hashes)
        place = place[which]
        counts = known.counts[place]
        flat = known.ids[within(known.first[place], counts)]
        first_word = np.searchsorted(starts, bounds)
        offsets = np.concatenate([[0], np.cumsum(counts)])[first_word]
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(flat))

    def _encode_spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = data[within(starts, ends - starts)]
        lead = (own & 0xC0) != 0x80
        edge = np.concatenate([[0], np.cumsum(ends - starts)])
        lengths = np.diff(np.concatenate([[0], np.cumsum(lead)])[edge])
        chars = np.frombuffer(own.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        chars[chars == 32] = ord(SPACE)
        symbols, counts = self.encode_words(chars, lengths)
        unknown = np.flatnonzero(symbols >= self.size)
        if not len(unknown):
            return symbols.astype(np.int32), counts
        # Characters without an id become one id for each of their bytes.
        raw = [chr(c).encode() for c in (symbols[unknown] - self.size).tolist()]
        width = np.ones(len(symbols), np.int64)
        width[unknown] = [len(b) for b in raw]
        out = np.repeat(symbols, width)
        out[np.repeat(symbols >= self.size, width)] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        edge = np.concatenate([[0], np.cumsum(width)])[np.concatenate([[0], np.cumsum(counts)])]
        return out.astype(np.int32), np.diff(edge)

    def decode(self, column: pa.ListArray) -> pa.Array:
        """The text of every list of ids. The blank that encoding puts first is taken off; bytes that form no character become U+FFFD."""
        column = column.fill_null([]) if column.null_count else column
        bounds = column.offsets.to_numpy().astype(np.int64)
        ids = column.values.to_numpy(zero_copy_only=False)[bounds[0] : bounds[-1]]
        width = np.diff(np.concatenate([[0], self.piece_ends]))
        lengths = width[ids]
        data = self.piece_bytes[within(self.piece_ends[ids] - lengths, lengths)]
        edges = np.concatenate([[0], np.cumsum(lengths)])[bounds - bounds[0]]
        starts = edges[:-1].copy()
        filled = np.flatnonzero(edges[1:] > starts)
        starts[filled] += data[starts[filled]] == 32
        raw = data.tobytes()
        texts = [raw[a:b] for a, b in zip(starts.tolist(), edges[1:].tolist(), strict=True)]
        try:
            raw.decode()
            return pa.array(texts, pa.binary()).cast(pa.string())
        except UnicodeDecodeError:
            lone = dict.fromkeys(range(0xDC80, 0xDD00), "�")
            return pa.array([t.decode(errors="surrogateescape").translate(lone) for t in texts], pa.string())


def _pair_slot(key: np.ndarray) -> np.ndarray:
    return (key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PAIR_SLOTS_LOG2)).astype(np.int64)


def encode(docs: DataFrame, vocabulary: Subwords, into: str = "ids") -> DataFrame:
    """``docs`` with the ids of ``text`` in a new column ``into``; an existing column of that name is replaced.

    A null or empty text has no ids.
    """
    model = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        known = KnownWords()
        for batch in chunks(batches, limit=ENCODED_BYTES):
            if len(known.hashes) > known.most:
                known.clear()
            yield pa.RecordBatch.from_arrays([batch.column("kept"), model.value.encode(batch.column("text"), known)], ["kept", "ids"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != into.lower()]).alias("kept"), "text")
    return rows.mapInArrow(run, f"kept {rows.schema['kept'].dataType.simpleString()}, ids array<int>").select("kept.*", F.col("ids").alias(into))


def decode(encoded: DataFrame, vocabulary: Subwords, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids in a new column ``into``. Null ids give an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([part.column("kept"), model.value.decode(part.column("kept").field(ids))], ["kept", "text"])
        free_memory()

    rows = encoded.select(F.struct(*[F.col(f"`{c}`") for c in encoded.columns if c.lower() != into.lower()]).alias("kept"))
    return rows.mapInArrow(run, f"kept {rows.schema['kept'].dataType.simpleString()}, text string").select("kept.*", F.col("text").alias(into))


def document_subwords(spark, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's number of ids, and digests of the ids and of the text they decode to.

    ``model_file`` defaults to the 32,000-piece model in the folder that ``TOKENIZER_DIR`` names.
    """
    import os

    vocabulary = Subwords.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    done = decode(encode(documents(spark, tables_dir).select("doc_id", "text"), vocabulary).drop("text"), vocabulary)
    return done.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
