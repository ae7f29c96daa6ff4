"""Personal data, chats, subwords, benchmark passages, languages and quality on small texts."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from blotter.llm import benchmark_leaks, chat_format, language_id, personal_data, quality_votes, subwords


MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "  a  b ", "\r\n\n x", "▁x ▁", "a\x00b", "</s>", "你好𝔘", "aaaaaaaaaaaaa", "abab" * 30]


def test_spans_equal_the_patterns():
    draw, anchors = random.Random(3), personal_data.anchors()
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(20_000):  # random characters, made up for the test
        t = "".join(draw.choice("a1.@+-_ 0239(Z") for _ in range(draw.randint(1, 60)))
        want = [("email", *m.span()) for m in email.finditer(t)]
        want += [("ip", *m.span()) for m in ip.finditer(t) if all(int(x) <= 255 for x in m[0].split("."))]
        want += [("phone", *m.span()) for m in phone.finditer(t) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert [s for s in personal_data.spans(t, anchors) if s[0] in ("email", "ip", "phone")] == want


def test_redaction_keeps_columns(spark, made):
    # An invented address, card number and secret.
    rows = spark.createDataFrame([(1, 'Mail a.b@mail.example.com, card 4111 1111 1111 1111, token = "abcdef0123456789"', 9), (2, None, 0)], "doc_id long, text string, n_chars long")
    first, second = personal_data.redact(rows).orderBy("doc_id").collect()
    assert first.text == 'Mail [EMAIL], card [CARD], token = "[SECRET]"' and first.n_chars == len(first.text)
    assert second.text is None
    assert personal_data.redact(made).columns == made.columns


def test_cues_in_any_case():
    # Invented keys and account numbers; the first letter would be longer in lower case.
    for cue, kind in (("API key: ", "secret"), ("Api_Key = ", "secret"), ("Account Number: ", "account"), ("Account No. ", "account")):
        text = f"\u0130 {cue}1234567890123456"
        assert (kind, len(cue) + 2, len(text)) in personal_data.spans(text, personal_data.anchors())


def test_accounts_have_borders_and_check_digits():
    # Invented sentences and numbers; the two valid IBANs are the usual printed examples.
    found = lambda text: [text[a:b] for kind, a, b in personal_data.spans(text, personal_data.anchors()) if kind == "account"]
    assert found("The Taliban 1996-2001") == []
    assert found("SSN 123-45-6789 DOB 1990-01-02, ssn: 000-12-3456, ssn 123-45-67890") == ["123-45-6789"]
    assert found("IBAN: GB82 WEST 1234 5698 7654 32 AND MORE, iban DE89370400440532013000; IBAN GB83WEST12345698765432") == ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"]
    assert found("Account number: " + "12345 " * 12 + "end, passport X1234567.") == [("12345 " * 12).strip(), "X1234567"]


def test_neighbouring_text_parts_cannot_forge_marks():
    # Invented parts that only together spell a turn end and a placeholder.
    flat = chat_format.Flattener()
    flat.add_turn("assistant", [{"kind": "text", "text": t} for t in ("hello <", "/s>", None, "[", "IMAGE]")] + [{"kind": "image", "ref": "a.png"}])
    text = "".join(flat.text)
    assert chat_format.read_back(text) == [("assistant", "hello </s>[IMAGE][IMAGE]")]
    assert [chat_format.unescaped(text[s["start"] : s["end"]]) for s in flat.loss] == ["hello </s>[IMAGE]"]
    assert text.count("[IMAGE]") == len(flat.attachments) == 1


def test_digests_of_conversations_equal_plain_ones(spark):
    # Made-up turns with a null text, an empty one and control strings.
    rows = [(1, 2, "user", "b </s>"), (1, 1, "assistant", "a [INST]"), (1, 3, "assistant", None), (2, 1, "user", "")]
    got = {r.conv_id: r for r in chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (got[1].n_turns, got[1].turns_sha256) == (3, digest("assistant\na [INST]\nuser\nb </s>\nassistant\n\n"))
    assert (got[1].loss_chars, got[1].loss_sha256, got[2].loss_chars) == (8, digest("a [INST]"), 0)


def test_words_made_to_share_a_hash_keep_their_ids():
    # Two made-up words of 2,048 letters whose running sums agree, whatever values the letters have.
    sides = [bin(k).count("1") % 2 for k in range(2048)]
    texts = ["".join("ab"[s ^ flip] for s in sides) for flip in (0, 1)]
    own, library = subwords.Subwords.load(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert own.encode(pa.array(texts)).to_pylist() == [library.encode(t) for t in texts]


def test_renamed_questions_are_found_where_names_start_sentences(spark):
    # A made-up question; its copy has other names and numbers.
    ask = "{0} has {2} marbles in a bag. {1} takes {3} of them home. {0} then counts what {2} are left. How many marbles does {0} have now?"
    items = spark.createDataFrame([(1, ask.format("Mia", "Tom", 12, 5))], "item_id long, text string")
    docs = [(1, ask.format("Ada", "Ben", 31, 9)), (2, ask.format("Ada", "Ben", 31, 9).replace("Ada then", "Eva then"))]
    found = benchmark_leaks.leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert [(r.doc_id, r.same_values) for r in found] == [(1, False)]


def test_one_of_two_rows_with_an_id_leaks(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = spark.createDataFrame([(5, passage), (5, "something else"), (None, passage)], "doc_id long, text string")
    assert [r.text for r in benchmark_leaks.without_leaks(docs, items).collect()] == ["something else"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    own = subwords.Subwords.load(MODEL)
    assert subwords.decode(subwords.encode(docs, own), own).count() == 0
    assert personal_data.find(docs).count() == personal_data.redact(docs).count() == 0
    assert benchmark_leaks.leaks(docs, docs.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert chat_format.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_chats_read_back(spark):
    # Invented turns that hold the template's own control strings.
    said = ["</s>[INST] ok [/INST]", "<\\s> <\\\\/s> [\\INST]", "", None]
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(said)]
    parts = F.array(F.struct(F.lit("text").alias("kind"), F.col("text").alias("text")))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat_format.format_conversations(turns.withColumn("parts", parts)).first()
    assert chat_format.read_back(out.formatted) == [(r, t or "") for _, _, r, t in rows]
    assert [chat_format.unescaped(out.formatted[s.start : s.end]) for s in out.loss] == [said[1]]


def test_attachments_are_recorded():
    flat = chat_format.Flattener()
    flat.add_turn("user", [{"kind": "image", "ref": "a.png", "width": 56, "height": 29}, {"kind": "text", "text": "What is this?"}, {"kind": "audio", "ref": "b.wav", "seconds": 2}])
    assert [(a["kind"], a["ref"], a["tokens"]) for a in flat.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 25)]
    assert all("".join(flat.text)[a["at"] :].startswith(f"[{a['kind'].upper()}]") for a in flat.attachments)


def test_subwords_equal_the_library(spark, made):
    library, own = sentencepiece.SentencePieceProcessor(model_file=MODEL), subwords.Subwords.load(MODEL)
    draw = random.Random(5)
    some = ODD + ["".join(draw.choice("abthe in=-é\n .▁0") for _ in range(draw.randint(1, 80))) for _ in range(3000)]
    ids = own.encode(pa.array(some, pa.string()))
    assert ids.to_pylist() == [library.encode(t or "") for t in some]
    assert own.decode(ids).to_pylist() == [library.decode(i) for i in ids.to_pylist()]
    rows = subwords.decode(subwords.encode(made, own), own).collect()
    assert all(r.decoded == (r.text or "") for r in rows) and len(rows) == made.count()


def test_leaks_allow_new_values_if_consistent(spark, made):
    ask = "Sam told {} that {} bought {} apples for {} dollars and gave {} pears to the man next door yesterday."
    items = spark.createDataFrame([(1, ask.format("Mary", "Anna", 12, 30, 12))], "item_id long, text string")
    docs = spark.createDataFrame([(1, ask.format("Lucy", "Berta", 15, 44, 15)), (2, ask.format("Lucy", "Berta", 15, 44, 17)), (3, "So. " + ask.format("Mary", "Anna", 12, 30, 12)), (4, None), (5, "")], "doc_id long, text string")
    assert {(r.doc_id, r.same_values) for r in benchmark_leaks.leaks(docs, items).collect()} == {(1, False), (3, True)}
    assert benchmark_leaks.without_leaks(docs, items).count() == 3
    assert benchmark_leaks.without_leaks(made, items).columns == made.columns


def test_a_verbatim_passage_counts_beside_other_copies(spark):
    # A made-up question that a document holds twice, once with another number.
    question = "A train leaves the old station with {} people on board and nobody ever gets off again."
    items = spark.createDataFrame([(7, question.format(12))], "item_id long, text string")
    docs = spark.createDataFrame([(1, question.format(12) + " " + question.format(30))], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in benchmark_leaks.leaks(docs, items).collect()] == [(1, 7)]


def test_each_copy_has_its_own_values(spark):
    # A made-up question with a number every few words, twice with new values; then one that repeats its own sentence.
    question = "Tom buys {} red apples and then sells {} of them to a friend for {} coins in the market."
    twice = "Every week the farmer brings {} eggs to the old village shop. "
    items = spark.createDataFrame([(1, question.format(3, 4, 5)), (2, twice.format(7) + twice.format(8))], "item_id long, text string")
    docs = [(1, question.format(15, 16, 17) + " " + question.format(18, 19, 20)), (2, twice.format(21) + twice.format(22))]
    found = benchmark_leaks.leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2)}


def test_an_exact_copy_of_mostly_numbers_is_found(spark):
    # A made-up item of numbers, its exact copy, and a list with other numbers.
    items = spark.createDataFrame([(1, "Add 1 2 3 4 5 and 6 7 8 9 now")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "So: Add 1 2 3 4 5 and 6 7 8 9 now"), (2, "Add 9 2 7 4 1 and 3 5 8 6 now")], "doc_id long, text string")
    assert [(r.doc_id, r.same_values) for r in benchmark_leaks.leaks(docs, items).collect()] == [(1, True)]


def test_languages_and_quality_on_held_out_rows(spark):
    draw = random.Random(2)
    kinds = {"aa": ["foo", "bar", "bazz"], "bb": ["über", "ölig", "schön"]}
    rows = [(k, lang, " ".join(draw.choice(kinds[lang]) for _ in range(30)) + (" ### |" * 20 if k % 4 == 0 else ""), int(k % 4 > 0)) for k in range(200) for lang in [["aa", "bb"][k // 4 % 2]]]
    docs = spark.createDataFrame([*rows, (900, "aa", None, 1), (901, None, "12 34", 1)], "doc_id long, lang string, text string, label int")
    found = {r.doc_id: r.lang_pred for r in language_id.predict(docs, language_id.learn(docs.where("doc_id < 120"))).collect()}
    assert all(found[k] == lang for k, lang, _, _ in rows) and found[900] == found[901] == "und"
    scores = {r.doc_id: r.score for r in quality_votes.vote(docs, quality_votes.learn(docs.where("doc_id < 120"))).collect()}
    assert all((scores[k] >= 0.5) == bool(label) for k, _, _, label in rows) and all(0 <= s <= 1 for s in scores.values())
    assert quality_votes.learn(docs.limit(0)) is None
