"""Quality rules over a ledger: each rule is evaluated once, policies only read its bits.

``ledger`` measures every document and stores one failure bit per rule. A policy is a
named set of rules; applying one, or asking what each of its rules costs, is bit
arithmetic on the stored ledger and never touches a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import documents, free_name, once, words_of

#: Each rule's bit in the ledger and the measurement that fails it. Bits are never reused.
RULES = {
    "too_few_words": (0, "n_words < 50"),
    "repeated_windows": (1, "100 * n_repeat_words > 50 * n_words"),
    "many_symbols": (2, "5 * n_symbols > n_words"),
    "repeated_lines": (3, "2 * n_dup_lines > n_lines"),
    "capital_letters": (4, "2 * n_capitals > word_chars"),
    "long_words": (5, "word_chars > 20 * n_words"),
}


@dataclass(frozen=True)
class Policy:
    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << RULES[r][0] for r in self.rules)


BASE = Policy("base-1", ("too_few_words", "repeated_windows"))
WEB_TEXT = Policy("web-text-1", tuple(RULES))


def _removed_by(text: Column, pattern: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def ledger(docs: DataFrame, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns of each document with its measurements and ``fail_bits``.

    Measurements: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_capitals`` (A to Z), ``n_lines`` (lines with a word),
    ``n_dup_lines`` (such lines equal to an earlier one) and ``n_repeat_words`` (words that
    lie in a three-word window found twice or more in the text). A null or blank text
    measures 0 throughout and fails ``too_few_words``. Repeated rows are measured each. Windows
    are compared by 64-bit hashes.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike("[^\x20\x09-\x0d]"))
    # A list of one, so that both counts share one list of lines.
    counted = F.get(F.transform(F.array(lines), lambda x: F.named_struct(F.lit("n"), F.size(x), F.lit("distinct"), F.size(F.array_distinct(x)))), F.lit(0))
    # Only counts go on from here, so that no copy of the text travels with the words.
    split = docs.select(
        F.struct(*carry).alias("kept"), _removed_by(body, "[#*$%&|<>]").alias("n_symbols"), _removed_by(body, "[A-Z]").alias("n_capitals"),
        counted.alias("lines"), once(words_of(body)).alias("words"),
    )

    three = lambda w, i: F.when(i < F.size("words") - 2, F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    windows = F.transform("words", lambda w, i: F.struct(three(w, i).alias("window"), i.alias("at")))
    measured = split.select(
        "kept", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols", "n_capitals", "lines", once(F.sort_array(windows)).alias("windows"),
    )
    # Equal windows are neighbours once sorted; the last two places have no full window and are null.
    same = lambda x, k: x["window"] == F.get("windows", k)["window"]
    repeated = F.filter("windows", lambda x, k: F.coalesce(same(x, k - 1), F.lit(False)) | F.coalesce(same(x, k + 1), F.lit(False)))
    start = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(-3).alias("last"))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["at"])),
        start,
        lambda s, at: F.struct((s["covered"] + F.least(F.lit(3), at - s["last"])).alias("covered"), at.alias("last")),
        lambda s: s["covered"],
    )
    known = measured.select(
        "kept", "n_words", "word_chars", "n_symbols", "n_capitals",
        F.col("lines.n").cast("long").alias("n_lines"), (F.col("lines.n") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
        once(covered).alias("n_repeat_words"),
    )
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, fails in RULES.values()]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    return known.withColumn("fail_bits", total).select("kept.*", *[c for c in known.columns if c != "kept"], "fail_bits")


def passes(policy: Policy, bits: str = "fail_bits") -> Column:
    """True where a document fails no rule of the policy."""
    return F.col(bits).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(measured: DataFrame, policies: list[Policy]) -> DataFrame:
    """What each rule of each policy costs, from one aggregation over the ledger.

    Columns: ``policy``, ``rule``, ``n_failed`` (documents that fail the rule) and
    ``n_only`` (documents that would be kept if the policy dropped just this rule).
    """
    counts = [
        F.struct(
            F.lit(p.version).alias("policy"),
            F.lit(r).alias("rule"),
            F.count_if(F.col("fail_bits").bitwiseAND(F.lit(1 << RULES[r][0])) != 0).alias("n_failed"),
            F.count_if(F.col("fail_bits").bitwiseAND(F.lit(p.mask)) == (1 << RULES[r][0])).alias("n_only"),
        )
        for p in policies
        for r in p.rules
    ]
    return measured.agg(F.array(*counts).alias("rows")).select(F.inline("rows"))


def keep_good(docs: DataFrame, policy: Policy = WEB_TEXT) -> DataFrame:
    """The documents that pass the policy, with all their own columns."""
    whole = free_name(docs, "whole_row")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(whole), F.col("text").alias("text"))
    return ledger(rows, carry=(whole,)).where(passes(policy)).select(f"{whole}.*")


def document_ledger(spark, tables_dir: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under the web-text policy."""
    rows = ledger(documents(spark, tables_dir))
    return rows.select("*", (~passes(BASE)).alias("base_failed"), (passes(BASE) & passes(WEB_TEXT)).alias("kept"))
