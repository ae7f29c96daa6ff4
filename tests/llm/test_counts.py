"""Exact results against plain Python over the same texts."""

from __future__ import annotations

import math
import re
from collections import Counter

from blotter.llm import quality_rules, repeated_passages, similar_texts

from .conftest import texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_ledger_measures_texts(made):
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality_rules.ledger(made).collect())
    want = Counter()
    for i, t in texts(made):
        words, lines = WORD.findall(t), [x for x in t.split("\n") if WORD.search(x)]
        times = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if times[tuple(words[k : k + 3])] > 1 for j in range(3)}
        want[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered)] += 1
    assert found == want


def test_policies_and_ablation_read_the_bits(made):
    rows = quality_rules.ledger(made)
    bits = [r.fail_bits for r in rows.collect()]
    kept = quality_rules.keep_good(made)
    assert kept.columns == made.columns and kept.count() == sum(b & quality_rules.WEB_TEXT.mask == 0 for b in bits)
    for r in quality_rules.ablation(rows, [quality_rules.BASE]).collect():
        bit = 1 << quality_rules.RULES[r.rule][0]
        assert (r.n_failed, r.n_only) == (sum(b & bit > 0 for b in bits), sum(b & quality_rules.BASE.mask == bit for b in bits))


def test_repeated_passages_go(made):
    docs = [(i, t.encode().split()) for i, t in texts(made)]
    first = {}
    for i, w in docs:
        for k in range(len(w) - 12):
            first[tuple(w[k : k + 13])] = min(i, first.get(tuple(w[k : k + 13]), i))
    want = Counter()
    for i, w in docs:
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        want[i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()] += 1
    assert Counter(map(tuple, repeated_passages.without_repeats(made).collect())) == want
    assert any(removed for _, _, removed, _ in want)


def test_similar_texts_group_as_all_pairs_do(made):
    sets = {}
    for i, t in texts(made):
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t).encode().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in range(10):
        for a, x in sets.items():
            for b, y in sets.items():
                if a < b and 100 * len(x & y) >= 80 * len(x | y) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_groups(made).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    assert similar_texts.one_of_each(made).select("doc_id").distinct().count() == len(set(group.values()))


def test_one_row_of_each_group_stays(spark):
    # Made-up texts: a row loaded twice, and an id with two texts of which one is a later copy.
    one, other = (" ".join(f"{w}{k}" for k in range(20)) for w in "ab")
    docs = spark.createDataFrame([(1, one), (1, one), (2, one), (2, other), (None, one)], "doc_id long, text string")
    found = similar_texts.one_of_each(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, one), (1, one), (2, other)]


def test_many_near_copies_are_one_group(spark):
    # Made-up texts: sixty copies that each change another word, and as many texts of their own.
    words = [f"w{k}" for k in range(120)]
    copies = [(k, " ".join([*words[:k], "changed", *words[k + 1 :]])) for k in range(60)]
    others = [(100 + k, " ".join(f"v{k}x{j}" for j in range(40))) for k in range(60)]
    docs = spark.createDataFrame(copies + others, "doc_id long, text string")
    assert len(similar_texts._common_pieces(docs)) > 0
    found = {r.doc_id: r.component_id for r in similar_texts.similar_groups(docs).collect()}
    assert found == {k: 0 for k, _ in copies} | {k: k for k, _ in others}


def test_near_copies_behind_an_unlike_text_take_few_comparisons(spark, monkeypatch):
    # Made-up texts in one bucket: near copies, and before them a text that links with none.
    words = [f"w{k}" for k in range(134)]
    copies = [(k + 1, " ".join([*words[:k], "changed", *words[k + 1 :]])) for k in range(134)]
    docs = spark.createDataFrame([(0, " ".join(f"v{k}" for k in range(134))), *copies], "doc_id long, text string")
    compared, verified = [], similar_texts.verified
    monkeypatch.setattr(similar_texts, "_members", lambda keys: keys.selectExpr("1L as bucket", "doc").distinct())
    monkeypatch.setattr(similar_texts, "verified", lambda docs, pairs: compared.append(pairs.count()) or verified(docs, pairs))
    found = {r.doc_id: r.component_id for r in similar_texts.similar_groups(docs).collect()}
    assert found == {0: 0} | {k: 1 for k, _ in copies}
    assert sum(compared) < 20 * len(copies)  # All pairs are 66 for each copy.


def test_a_long_chain_of_links_takes_few_jobs(spark, monkeypatch):
    similar_texts.ensure_checkpoint_dir(spark)
    chain = spark.range(300).where("id % 100 != 0").selectExpr("id - 1 as a", "id as b").repartition(7)
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "chain")
    found = similar_texts.components(chain)
    context.setLocalProperty("spark.jobGroup.id", None)
    want = {k: k // 100 * 100 for k in range(300)}
    assert {r.doc: r.label for r in found.collect()} == want
    assert len(context.statusTracker().getJobIdsForGroup("chain")) <= 5
    # The same with links that are joined in several tasks.
    monkeypatch.setattr(similar_texts, "JOINED_AT_ONCE", 50)
    assert {r.doc: r.label for r in similar_texts.components(chain).collect()} == want


def test_empty_tables(made):
    none = made.limit(0)
    assert repeated_passages.without_repeats(none).count() == 0
    assert similar_texts.similar_groups(none).count() == 0
    assert quality_rules.ledger(none).count() == 0
