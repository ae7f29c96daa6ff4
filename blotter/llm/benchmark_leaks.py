"""Benchmark passages in documents, found by their templates.

Numbers, units and names become typed placeholders, so that a question with other values
still has the same template. Windows of template words are joined by hash; the values in the
placeholders are then compared, and a match counts only where each value of the benchmark
text stands for one value throughout the document's copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.frames import documents, free_name, once, words_of
from blotter.session import ensure_checkpoint_dir

WINDOW = 8
#: A window with fewer ordinary words is mostly placeholders and says little, unless its values are the same.
LEAST_WORDS = 5
#: Benchmark windows up to this number (some 60 MB in memory) are sent to every task; more are joined by a shuffle.
MOST_SENT = 1_000_000
UNITS = "mm cm m km in ft mi mg g kg lb oz ml l s sec min h hr hrs hours minutes seconds days weeks months years usd eur dollars cents euros percent miles metres meters litres liters"
#: Each placeholder's mark, put before the value that it stands for.
NUMBER, UNIT, NAME = "\u0001", "\u0002", "\u0003"


def marked(text: Column) -> Column:
    """The text in lower case without punctuation, its numbers, units and names marked.

    Every capitalised word counts as a name, since one that starts a sentence may be one.
    """
    body = F.regexp_replace(text, r"(?=\p{Lu}\p{Ll})(?<![\p{L}\p{M}\p{N}])", NAME)
    units = "|".join(UNITS.split())
    numbers = F.regexp_replace(F.regexp_replace(body, rf"(?<=[0-9%]) ?(?=(?i:{units})\b)", f" {UNIT}"), r"[0-9]++(?:[.,:/][0-9]++)*+", f" {NUMBER}$0 ")
    body = F.when(body.rlike("[0-9]"), numbers).otherwise(body)
    return F.lower(F.regexp_replace(body, "[^a-zA-Z0-9 \\p{L}\\p{M}\\p{N}\\s\u0001-\u0003]++", ""))


def windows(texts: DataFrame, key: str, with_slots: bool = True) -> DataFrame:
    """``key``, and for each window of eight template words its ``hash``, ``slots`` and place ``at``.

    ``slots`` (left out unless ``with_slots``) holds the window's values, one place for each word; null where none is marked.
    """
    is_slot = lambda w: w < F.lit("\u0004")
    code = lambda w: F.when(is_slot(w), F.ascii(w).cast("long")).otherwise(F.xxhash64(w))
    four = lambda h, i: F.xxhash64(h, *[F.get("codes", i + k) for k in (1, 2, 3)])
    split = texts.select(F.col(key), once(words_of(marked(F.coalesce("text", F.lit(""))))).alias("words"))
    marks = F.when(F.exists("words", is_slot), F.transform("words", lambda w: F.when(is_slot(w), w).otherwise("")))
    if not with_slots:
        marks = F.lit(None).cast("array<string>")
    coded = split.where(F.size("words") >= WINDOW).select(key, marks.alias("marks"), once(F.transform("words", code)).alias("codes"))
    # A window's hash comes from those of its first and last four words.
    fours = coded.select(key, "marks", once(F.transform("codes", four)).alias("fours"))
    whole = F.slice("fours", F.lit(1), F.size("fours") - WINDOW + 1)
    hashed = lambda h, i: F.xxhash64(h, F.get("fours", i + 4))
    if not with_slots:
        return fours.select(key, F.explode(F.transform(whole, hashed)).alias("hash"))
    slots = lambda i: F.when(F.col("marks").isNotNull(), F.nullif(F.array_join(F.slice("marks", i + 1, WINDOW), "|"), F.lit("|" * (WINDOW - 1))))
    return fours.select(key, F.inline(F.transform(whole, lambda h, i: F.struct(hashed(h, i).alias("hash"), slots(i).alias("slots"), i.alias("at")))))


def leaks(docs: DataFrame, benchmark: DataFrame, least_windows: int = 2) -> DataFrame:
    """Pairs of document and benchmark item that share a passage, with its number of ``windows``.

    A pair counts with ``least_windows`` different windows in common, and if every value of the
    item (a number, unit or name) stands for a single value in one of the document's copies.
    Windows with the item's own values count whatever other copies the document holds. ``same_values`` tells a
    verbatim copy from a question with new values. Items with fewer than nine words
    have no two windows and must match in their only one. Texts that are null, empty or
    shorter than a window match nothing; repeated rows count once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ordinary = F.size(F.filter(F.split("slots", r"\|"), lambda v: v == ""))
    items = windows(benchmark.select("item_id", "text"), "item_id").withColumn("telling", F.col("slots").isNull() | (ordinary >= LEAST_WORDS))
    items = items.distinct().withColumnsRenamed({"slots": "item_slots", "at": "item_at"})
    total = items.groupBy("item_id").agg(F.count_distinct("hash").alias("item_windows"), F.count_distinct(F.when(F.col("telling"), F.col("hash"))).alias("item_telling"))
    items = items.join(total, "item_id")
    hashes = items.select("hash").distinct()
    if items.count() <= MOST_SENT:
        items, hashes = F.broadcast(items), F.broadcast(hashes)
    # Values are only read in the few documents that share a template window with an item.
    met = windows(docs.select("doc_id", "text"), "doc_id", with_slots=False).join(hashes, "hash", "left_semi").select("doc_id").distinct().checkpoint()
    if met.count() <= MOST_SENT:
        met = F.broadcast(met)
    found = windows(docs.select("doc_id", "text").join(met, "doc_id", "left_semi"), "doc_id").withColumnRenamed("hash", "doc_hash")
    found = found.join(items, (F.col("doc_hash") == F.col("hash")) & (F.col("telling") | F.col("slots").eqNullSafe(F.col("item_slots"))))
    # A copy's windows lie as far apart as the item's, or at least in the item's order.
    in_order = Window.partitionBy("doc_id", "item_id").orderBy("at", "item_at")
    found = found.withColumn("back", F.when(F.col("item_at") <= F.lag("item_at").over(in_order), 1).otherwise(0))
    found = found.withColumn("run", F.sum("back").over(in_order))
    copies = F.array(*[F.struct(F.lit(kind).alias("kind"), number.cast("long").alias("number")) for kind, number in (("all", F.lit(0)), ("start", F.col("at") - F.col("item_at")), ("run", F.col("run")))])
    found = found.withColumn("copy", F.explode(copies))
    # One row for each window of an item, so that the lists below are no longer than the item.
    found = found.groupBy("doc_id", "item_id", "copy", "hash", "item_at", "telling", "item_windows", "item_telling", "item_slots").agg(F.min("slots").alias("least"), F.max("slots").alias("most"), F.bool_or(F.col("slots").eqNullSafe(F.col("item_slots"))).alias("same"))
    values = F.filter(F.arrays_zip(F.split("item_slots", r"\|").alias("item"), F.split("least", r"\|").alias("doc")), lambda v: v["item"] != "")
    found = found.groupBy("doc_id", "item_id", "copy", "item_windows", "item_telling").agg(
        F.size(F.collect_set("hash")).alias("windows"),
        F.size(F.collect_set(F.when(F.col("telling"), F.col("hash")))).alias("telling"),
        F.size(F.collect_set(F.when(F.col("same"), F.col("hash")))).alias("same"),
        F.bool_and(F.col("least").eqNullSafe(F.col("most"))).alias("single"),
        F.array_distinct(F.flatten(F.collect_list(values))).alias("values"),
    )
    single = F.col("single") & (F.size("values") == F.size(F.array_distinct(F.transform("values", lambda v: v["item"]))))
    needed = lambda of: F.least(F.lit(least_windows), of)
    good = (F.col("same") >= needed("item_windows")) | (single & (F.col("telling") > 0) & (F.col("telling") >= needed("item_telling")))
    pairs = found.groupBy("doc_id", "item_id").agg(F.max("windows").cast("long").alias("windows"), F.max("same").alias("same"), F.bool_or(good).alias("good"))
    return pairs.where("good").select("doc_id", "item_id", "windows", (F.col("same") == F.col("windows")).alias("same_values"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, with all their columns.

    Each row is judged by its own text, also where rows share an id or have none.
    """
    row = free_name(docs, "row_key")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    found = leaks(rows.select(F.col(row).alias("doc_id"), "text"), benchmark)
    return rows.join(found.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(*docs.columns)


def document_leaks(spark, tables_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item whose passage it holds."""
    return leaks(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
