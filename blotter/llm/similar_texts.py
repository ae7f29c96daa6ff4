"""Groups of texts that share at least four fifths of their five-word shingles.

A text's shingles are dealt by hash into pieces, and each piece is the XOR of its shingles'
hashes: a parity sketch. One differing shingle changes one piece, so the number of differing
pieces is never above the size of the symmetric difference. Similar texts therefore agree in
most pieces, and must share one of the few that come first in a common order. Texts that
share such a piece are candidates, and every link is verified on the shingles themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import documents, free_name
from blotter.llm.tokens import LOWER, chunks, free_memory, mixed, row_of, span_hashes, text_bytes, word_hashes, word_spans
from blotter.session import ensure_checkpoint_dir, run_folder

SHINGLE = 5
#: Texts with fewer shingles than this can differ by one at most and are matched by leaving each one out.
SMALL = 8
SAMPLED_DOCUMENTS = 20_000
#: A piece in more than this share of the sampled documents comes last in the common order.
COMMON_SHARE = 0.001
FILTER_BITS_LOG2 = 24
#: Bits of the sketch that each text keeps, in numbers of 64 bits.
SKETCH = 16
#: Texts of a crowded bucket that the others are compared with in the first turn, on average; each turn takes this many times more.
LEADERS = 8
#: A bucket is crowded if it has more pairs of texts still apart than this for each text.
CROWDED = 8
#: Links that one task joins into groups, on average.
JOINED_AT_ONCE = 1_000_000


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all rows, by row, and where each row's begin.

    Letters A to Z count as lower case. A text with one to four words has one shingle, all of it.
    """
    data, bounds = text_bytes(column)
    data = LOWER[data]
    starts, ends, first = word_spans(data, bounds)
    row, n = row_of(first), np.diff(first)
    if not len(row):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    whole = np.flatnonzero(row[: max(0, len(row) - SHINGLE + 1)] == row[SHINGLE - 1 :])
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    at, to = np.concatenate([whole, first[short]]), np.concatenate([whole + SHINGLE, first[short + 1]])
    hashes, row = span_hashes(word_hashes(data, starts, ends), at, to), row[at]
    order = np.argsort(hashes)
    order = order[np.argsort(row[order], kind="stable")]
    hashes, row = hashes[order], row[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])])
    return hashes[new], np.searchsorted(row[new], np.arange(len(bounds)))


def most_different(n: np.ndarray) -> np.ndarray:
    """How many shingles may differ, at most, between a text with ``n`` and any similar one."""
    return (n + 5 * n // 4) // 9


def band(n: np.ndarray) -> np.ndarray:
    """The smallest size in each size's band: 8, 32, 128 and so on."""
    return SMALL * 4 ** np.floor(np.log2(np.maximum(n, SMALL) / SMALL) / 2 + 1e-9).astype(np.int64)


def pieces(hashes: np.ndarray, first: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and keys under which similar texts meet. No two similar texts are without a common key.

    Texts meet in the band of the larger one, so a text close below a band joins it as well.
    Of its pieces a text needs one more than can differ; full and rare pieces go first.
    """
    sizes = np.diff(first)
    rows, keys = [], []
    low = np.flatnonzero((sizes > 0) & (sizes < SMALL))
    if len(low):
        from_row = np.repeat(low, sizes[low])
        own = hashes[np.isin(np.repeat(np.arange(len(sizes)), sizes), low)]
        total = np.zeros(len(sizes), np.uint64)
        np.add.at(total, from_row, own)
        rows += [low, from_row]
        keys += [mixed(total[low] + np.uint64(1)), mixed(total[from_row] - own + np.uint64(1))]
    bands = band(sizes)
    for raised in (False, True):
        larger = band(5 * sizes // 4)
        use = np.flatnonzero((larger > bands) | ((sizes < SMALL) & (5 * sizes // 4 >= SMALL))) if raised else np.flatnonzero(sizes >= SMALL)
        if not len(use):
            continue
        lead = (larger if raised else bands)[use]
        n = sizes[use]
        place = np.repeat(first[use] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        own, owner = hashes[place], np.repeat(np.arange(len(use)), n)
        of = np.repeat(lead + 2, n).astype(np.uint64)
        piece = (mixed(own + np.uint64(7)) >> np.uint64(20)) % of
        order = np.argsort(np.repeat(np.cumsum(lead + 2) - lead - 2, n) + piece.astype(np.int64))
        own, owner, piece = own[order], owner[order], piece[order]
        begin = np.flatnonzero(np.concatenate([[True], (piece[1:] != piece[:-1]) | (owner[1:] != owner[:-1])]))
        parity = np.bitwise_xor.reduceat(own, begin)
        held = np.diff(np.append(begin, len(own)))
        owner, piece = owner[begin], piece[begin]
        # Empty pieces can be needed where a text's shingles lie in very few; they are added for those texts alone.
        need = most_different(n) + 1
        short = np.flatnonzero(np.bincount(owner, minlength=len(use)) < need)
        for k in short.tolist():
            free = np.setdiff1d(np.arange(lead[k] + 2), piece[owner == k].astype(np.int64))
            owner, piece = np.append(owner, np.full(len(free), k)), np.append(piece, free.astype(np.uint64))
            parity, held = np.append(parity, np.zeros(len(free), np.uint64)), np.append(held, np.zeros(len(free), np.int64))
        key = mixed(parity + piece * np.uint64(0x9E3779B97F4A7C15) + lead[owner].astype(np.uint64))
        late = np.isin(key, common) if len(common) else np.zeros(len(key), bool)
        # One number sorts by rarity, then fullness, then the key itself.
        rank = (late.astype(np.uint64) << np.uint64(63)) | (np.uint64(127) - np.minimum(held, 127).astype(np.uint64) << np.uint64(56)) | key >> np.uint64(8)
        order = np.argsort(rank)
        order = order[np.argsort(owner[order], kind="stable")]
        owner = owner[order]
        at = np.arange(len(owner)) - np.searchsorted(owner, np.arange(len(use)))[owner]
        taken = at < need[owner]
        rows.append(use[owner[taken]])
        keys.append(key[order][taken])
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(rows), np.concatenate(keys)


def _emit(common: np.ndarray):
    def run(batches):
        for batch in chunks(batches):
            rows, keys = pieces(*shingles(batch.column("text")), common)
            columns = [keys.view(np.int64), batch.column("doc_id").to_numpy()[rows], np.isin(keys, common)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "doc", "usual"])

    return run


def _sets(batches):
    """Each text's number of shingles, a hash of the whole set, and the parity of the shingles that fall on each bit."""
    for batch in chunks(batches):
        hashes, first = shingles(batch.column("text"))
        n, rows = np.diff(first), batch.num_rows
        own = np.repeat(np.arange(rows), n)
        bit = (mixed(hashes + np.uint64(11)) >> np.uint64(54)).astype(np.int64) % (64 * SKETCH)
        parity = np.bincount(own * 64 * SKETCH + bit, minlength=rows * 64 * SKETCH).astype(np.uint8) & 1
        sketch = np.packbits(parity.reshape(rows, -1), axis=1).view(np.int64)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + np.uint64(5)))])[first]
        columns = [n.astype(np.int64), np.diff(total).view(np.int64), *(np.ascontiguousarray(sketch[:, k]) for k in range(SKETCH))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n", "content", *(f"s{k}" for k in range(SKETCH))])


def may_link(a: str, b: str) -> F.Column:
    """False where sizes or the sketches' Hamming distance already show that two texts are not similar."""
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    distance = sum((F.bit_count(F.col(f"{a}.s{k}").bitwiseXOR(F.col(f"{b}.s{k}"))) for k in range(1, SKETCH)), F.bit_count(F.col(f"{a}.s0").bitwiseXOR(F.col(f"{b}.s0"))))
    return (5 * small >= 4 * large) & (9 * distance <= small + large)


def _groups(batches):
    """The texts under each key that has several; texts that share many keys are listed once."""
    keys, docs = [], []
    for batch in batches:
        keys.append(batch.column("key").to_numpy())
        docs.append(batch.column("doc").to_numpy())
    if not keys:
        return
    key, doc = np.concatenate(keys), np.concatenate(docs)
    del keys, docs
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])])
    key, doc = key[new], doc[new]
    begin = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    n = np.diff(np.append(begin, len(key)))
    several = n > 1
    if not several.any():
        return
    member = np.repeat(several, n)
    doc, n = doc[member], n[several]
    begin = np.cumsum(n) - n
    members = np.add.reduceat(mixed(doc.astype(np.uint64) + np.uint64(3)), begin)
    _, once = np.unique(members, return_index=True)
    place = np.repeat(begin[once] - (np.cumsum(n[once]) - n[once]), n[once]) + np.arange(n[once].sum())
    for at in range(0, len(place), 200_000):
        part = place[at : at + 200_000]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(members[once], n[once])[at : at + 200_000].view(np.int64)), pa.array(doc[part])], ["bucket", "doc"])


def _linked(batches):
    """Keeps the pairs whose texts share four fifths of all their shingles."""
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            (a, first_a), (b, first_b) = shingles(part.column("text_a")), shingles(part.column("text_b"))
            good = np.zeros(part.num_rows, bool)
            for k in range(part.num_rows):
                x, y = a[first_a[k] : first_a[k + 1]], b[first_b[k] : first_b[k + 1]]
                if len(x) and 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y)):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    good[k] = 100 * both >= 80 * (len(x) + len(y) - both)
            yield part.select(["a", "b"]).filter(pa.array(good))
    free_memory()


def _common_pieces(docs: DataFrame) -> np.ndarray:
    """Keys that many documents share, from a bounded sample.

    They decide the order of pieces and how texts are gathered under a key; the result is the same for any choice.
    """
    n = docs.count()
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, n // SAMPLED_DOCUMENTS))) == 0)
    usual = max(20, int(COMMON_SHARE * min(n, SAMPLED_DOCUMENTS)))
    rows = sample.mapInArrow(_emit(np.zeros(0, np.uint64)), "key long, doc long, usual boolean").groupBy("key").count().where(F.col("count") > usual).select("key").toArrow()
    return rows.column("key").to_numpy().view(np.uint64)


def _members(keys: DataFrame) -> DataFrame:
    """``bucket`` and ``doc`` for all texts that share a key; keys with the same texts are one bucket.

    The texts under a usual key may be a large part of all, so they are never gathered: an
    aggregation names the key's bucket, and the few names are sent to the rows.
    """
    usual = keys.where("usual")
    names = usual.groupBy("key").agg(F.bit_xor(F.xxhash64("doc")).alias("bucket"), F.min("doc").alias("low"), F.max("doc").alias("high")).where("low != high")
    spread = usual.join(F.broadcast(names.select("key", F.xxhash64("bucket", "low", "high").alias("bucket"))), "key").select("bucket", "doc")
    return spread.union(keys.where("not usual").select("key", "doc").repartition("key").mapInArrow(_groups, "bucket long, doc long")).distinct()


def _slot(doc: str) -> F.Column:
    return F.pmod(F.xxhash64(doc), F.lit(1 << FILTER_BITS_LOG2))


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with the given ids. A filter of fixed size keeps most others out of the joins."""
    bits = np.zeros((1 << FILTER_BITS_LOG2) // 64, np.int64)
    marks = ids.select(_slot("doc").alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    bits[marks.column("at").to_numpy()] = marks.column("bits").to_numpy()

    def possible(batches):
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            yield batch.filter(pa.array((bits[slot >> 6] >> (slot & 63) & 1).astype(bool))).select(["doc_id", "text"])

    return docs.withColumn("slot", _slot("doc_id")).mapInArrow(possible, "doc_id long, text string")


def verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs of ids (``a``, ``b``) whose texts are similar."""
    texts = _texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc")))
    both = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_linked, "a long, b long").distinct().checkpoint()


def _stars(batches):
    """A task's links as stars: each id with the smallest one that it reaches over them."""
    links = [np.stack([batch.column(c).to_numpy() for c in ("a", "b")]) for batch in batches]
    if not links:
        return
    ids, ends = np.unique(np.concatenate(links, axis=1), return_inverse=True)
    ends = ends.reshape(2, -1)
    label = np.arange(len(ids))
    while (label[ends[0]] != label[ends[1]]).any():
        a, b = label[ends]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
    leaves = np.flatnonzero(label != np.arange(len(ids)))
    yield pa.RecordBatch.from_arrays([pa.array(ids[label[leaves]]), pa.array(ids[leaves])], ["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """``doc`` and ``label``, the smallest id reachable over the edges, for every id with an edge.

    Each task first replaces its own edges by stars, a bounded number at a time. Stars of several
    tasks are joined by passing labels on until none changes; those of a single task are whole.
    """
    edges = edges.select("a", "b")
    tasks = edges.count() // JOINED_AT_ONCE + 1
    stars = edges.coalesce(tasks).mapInArrow(_stars, "a long, b long").checkpoint()
    if tasks == 1:
        return stars.select(F.col("b").alias("doc"), F.col("a").alias("label")).union(stars.select("a", "a").distinct())
    both = stars.union(stars.select("b", "a")).distinct().toDF("doc", "other").checkpoint()
    labels = both.groupBy("doc").agg(F.least(F.col("doc"), F.min("other")).alias("label")).checkpoint()
    while True:
        near = both.join(labels.toDF("other", "label"), "other").groupBy("doc").agg(F.min("label").alias("near"))
        step = labels.join(near, "doc").select("doc", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.toDF("label", "further")
        new = step.join(jump, "label", "left").select("doc", "old", F.least("label", "further").alias("label")).checkpoint()
        labels = new.select("doc", "label")
        if new.where("label != old").isEmpty():
            return labels


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """The rows as a table of this run. Unlike a checkpoint, it keeps nothing of the plan that made them."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _apart(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of buckets with several components, with their ``label``, the bucket's ``size`` and whether it is ``crowded``."""
    placed = members.join(labels, "doc", "left").select("bucket", "doc", F.coalesce("label", "doc").alias("label"))
    parts = placed.groupBy("bucket", "label").agg(F.count("*").cast("double").alias("part"))
    sizes = parts.groupBy("bucket").agg(F.sum("part").alias("size"), F.sum(F.col("part") * F.col("part")).alias("together"), F.count("*").alias("parts"))
    crowded = (F.col("size") * F.col("size") - F.col("together")) / 2 > CROWDED * F.col("size")
    return placed.join(sizes.where("parts > 1").select("bucket", "size", crowded.alias("crowded")), "bucket")


def _with_leaders(rows: DataFrame, leaders: int) -> DataFrame:
    """Pairs (``a``, ``b``) of each text with those leaders of its bucket that are in other components.

    A bucket has about as many leaders as given. They come first in one order of all texts, so
    buckets with much the same texts share them.
    """
    place = F.pmod(F.xxhash64("doc", F.lit(leaders)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    other = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.label") != F.col("y.label"))
    pairs = rows.alias("y").join(rows.where(place * F.col("size") < leaders).alias("x"), other & may_link("x", "y"))
    return pairs.select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct()


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest id reachable over links, the document itself included.
    Texts without a word link with nothing, and neither do rows without an id; rows that share
    an id count as one document. Texts with the same shingles are one class, of which only the
    smallest id is compared. Within a bucket, classes are first compared with its smallest id.
    Where that leaves many pairs apart, as when the smallest id is unlike a group of near copies,
    they are compared with a few others in turns. Only those still in different components are
    then compared with each other, so a large group costs a few comparisons for each class, and
    no link between components is missed.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kinds = ", ".join(f"s{k} long" for k in range(SKETCH))
    sets = docs.mapInArrow(_sets, f"doc_id long, n long, content long, {kinds}").checkpoint()
    linkable = sets.where("doc_id is not null and n > 0")
    classes = linkable.groupBy("content", "n").agg(F.min("doc_id").alias("first"))
    same = linkable.join(classes, ["content", "n"]).select(F.col("first").alias("a"), F.col("doc_id").alias("b")).where("a != b").distinct().checkpoint()

    docs = docs.where("doc_id is not null")
    members = _members(docs.mapInArrow(_emit(_common_pieces(docs)), "key long, doc long, usual boolean").checkpoint())
    one = F.when(F.col("a").isNull(), F.col("doc")).otherwise(F.col("a"))
    members = members.join(same.withColumnRenamed("b", "doc"), "doc", "left").select("bucket", one.alias("doc")).distinct().checkpoint()
    sketched = members.join(linkable.drop("content").withColumnRenamed("doc_id", "doc"), "doc")

    leaders = sketched.join(members.groupBy("bucket").agg(F.min("doc").alias("doc")), ["bucket", "doc"])
    pairs = sketched.alias("y").join(leaders.alias("x"), (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.doc") < F.col("y.doc")) & may_link("x", "y"))
    stars = pairs.select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).distinct().checkpoint()
    links, asked = same.union(verified(docs, stars)), stars
    sketches = linkable.drop("content").withColumnRenamed("doc_id", "doc")
    folder, leaders = run_folder(docs.sparkSession, "similar-texts"), 1
    while True:
        labels = _stored(components(links), f"{folder}/labels-{leaders}")
        left = _stored(_apart(members, labels).join(sketches, "doc"), f"{folder}/apart-{leaders}")
        # A text that linked with none of the leaders is similar to few in its bucket; in small ones all pairs are few, too.
        crowded = left.where(F.col("crowded") & (F.col("size") > 2 * CROWDED * leaders))
        if crowded.isEmpty():
            break
        leaders *= LEADERS
        pairs = _with_leaders(crowded, leaders).join(asked, ["a", "b"], "left_anti").checkpoint()
        new = verified(docs, pairs)
        if new.isEmpty():
            break
        links, asked = links.union(new), asked.union(pairs)

    different = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.doc") < F.col("y.doc")) & (F.col("x.label") != F.col("y.label"))
    rest = left.alias("x").join(left.alias("y"), different & may_link("x", "y")).select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b"))
    more = verified(docs, rest.distinct().join(asked, ["a", "b"], "left_anti").checkpoint())
    if not more.isEmpty():
        labels = components(links.union(more))
    found = sets.select("doc_id", F.col("n").alias("n_shingles")).join(labels.toDF("doc_id", "label"), "doc_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of similar texts, with all columns: that with the smallest id.

    Rows are told apart by id and text, so an id may stand for several texts; of rows with the
    same id and text one stays. Rows without an id are kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    with_id = keyed.where(F.col(key).isNotNull())
    ids = with_id.groupBy(key).agg(F.min("doc_id").alias("id"), F.count("*").alias("times")).checkpoint()
    groups = similar_groups(with_id.select(F.col(key).alias("doc_id"), "text")).distinct().withColumnRenamed("doc_id", key)
    first = groups.join(ids, key).groupBy("component_id").agg(F.min(F.struct("id", key)).alias("first")).select(F.col(f"first.{key}").alias(key))
    left = keyed.join(ids.select(key).join(first, key, "left_anti").checkpoint(), key, "left_anti")
    repeated = ids.where("times > 1").select(key)
    if not repeated.isEmpty():
        left = left.join(repeated, key, "left_anti").unionByName(left.join(repeated, key, "left_semi").dropDuplicates([key]))
    return left.select(*docs.columns)


def document_groups(spark, tables_dir: str) -> DataFrame:
    """Every document's number of shingles and the smallest id of its group."""
    return similar_groups(documents(spark, tables_dir))
