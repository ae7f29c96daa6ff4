"""Personal data found by expanding anchors.

One Aho-Corasick pass finds anchors: at-signs, URL schemes and words that introduce an
identifier. A small parser for each kind expands from the anchor to the value's borders and
validates it. Numbers (addresses, cards, phones) carry no word; their digits are the anchor.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import documents, free_name
from blotter.llm.tokens import chunks

#: Kinds in output order. The first four are exact patterns; the rest are found by their anchors alone.
KINDS = ("email", "ip", "card", "phone", "login_url", "account", "secret")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
#: A number run cannot match from its middle when it failed from its start, so matches start at run starts.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
LONG_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9]){12}")
LOGIN = re.compile(r"[^\s/?#@]+@[^\s/?#]+")
#: Words that introduce an account number or a secret, in any mix of upper and lower case.
ACCOUNT_CUES = ("iban", "account number", "account no", "passport", "ssn")
SECRET_CUES = ("token", "api_key", "api key", "password", "secret")
#: The shape of the value after each account cue, up to a border. A value may have blanks or hyphens between its groups.
_ACCOUNT = {
    "iban": r"[A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9])+",
    "ssn": r"[0-9]{3}(?P<gap>[ -]?)[0-9]{2}(?P=gap)[0-9]{4}",
    "passport": r"[A-Z]{0,2}[0-9]{6,9}",
    "account": r"[0-9](?:[ -]?[0-9]){5,}",
}
IBAN_LENGTHS = (15, 34)
ACCOUNT_VALUE = {cue: re.compile(rf"[\s:=#.]{{1,4}}(?P<value>{shape})(?![A-Za-z0-9])") for cue, shape in _ACCOUNT.items()}
SECRET_VALUE = re.compile(r"\s{0,2}[:=]\s{0,2}[\"']?([A-Za-z0-9_+/.-]{12,}=*)")


def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", ("email", "@"))
    found.add_word("://", ("login_url", "://"))
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            found.add_word(cue, (kind, cue))
    found.make_automaton()
    return found


def is_card(digits: str) -> bool:
    """13 to 19 digits whose Luhn sum ends in 0."""
    if not 13 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def is_iban(value: str) -> bool:
    """Letters and digits of a possible number whose check digits are right."""
    plain = value.replace(" ", "").replace("-", "")
    return IBAN_LENGTHS[0] <= len(plain) <= IBAN_LENGTHS[1] and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def account_at(text: str, cue: str, after: int) -> tuple[int, int] | None:
    """The account number that follows a cue, if the cue is a word of its own and the number is a possible one."""
    before = after - len(cue) - 1
    if before >= 0 and text[before].isalnum():
        return None
    cue = cue.split()[0]
    found = ACCOUNT_VALUE[cue].match(text, after)
    if not found:
        return None
    start, end = found.span("value")
    if cue == "ssn" and (text[start : start + 3] in ("000", "666") or text[start] == "9"):
        return None
    if cue == "iban":
        # Words in capitals may follow the number, so its end is the last border where the check digits are right.
        ends = [end] + [k for k in range(end - 1, start, -1) if text[k] in " -" and k - start <= 2 * IBAN_LENGTHS[1]]
        end = next((k for k in ends if is_iban(text[start:k])), None)
    return (start, end) if end else None


def email_at(text: str, at: int, free_from: int) -> tuple[int, int] | None:
    """The address around the at-sign at ``at`` that starts at ``free_from`` or later."""
    start = at
    while start > free_from and text[start - 1] in LOCAL:
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end()) if domain else None


def spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """All spans as kind, start and end in characters, by kind and start. Spans of one kind do not overlap."""
    found = {k: [] for k in KINDS}
    end_of = dict.fromkeys(KINDS, 0)

    def add(kind: str, start: int, end: int) -> None:
        found[kind].append((kind, start, end))
        end_of[kind] = end

    # Bytes lower A to Z alone, so every character keeps its place.
    for last, (kind, cue) in automaton.iter(text.encode().lower().decode()):
        after = last + 1
        if kind == "email":
            if last >= end_of[kind] and (span := email_at(text, last, end_of[kind])):
                add(kind, *span)
            continue
        if kind == "account":
            if (span := account_at(text, cue, after)) and span[0] >= end_of[kind]:
                add(kind, *span)
            continue
        value = {"login_url": LOGIN, "secret": SECRET_VALUE}[kind].match(text, after)
        if value:
            start, end = value.span(value.re.groups)
            if start >= end_of[kind]:
                add(kind, start, end)
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                add("ip", *m.span())
        if LONG_NUMBER.search(text):
            for m in CARD.finditer(text):
                if is_card(m[0].replace(" ", "").replace("-", "")):
                    add("card", *m.span())
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                add("phone", *m.span())
    return [s for k in KINDS for s in found[k]]


def redacted(text: str, found: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind in brackets. Of overlapping spans the first stands for all."""
    out, at = [], 0
    for kind, start, end in sorted(found, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str], list[list]]]:
    automaton = anchors()
    for batch in chunks(batches):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        yield batch, texts, [spans(t, automaton) for t in texts]


def find(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns with ``spans``: an array of kind, start and end (in characters, end exclusive).

    A null or empty text has no spans. Repeated rows are searched each.
    """

    def search(batches):
        for batch, _, found in _found(batches):
            rows = [[{"kind": k, "start": a, "end": b} for k, a, b in one] for one in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("kept"), pa.array(rows, kind)], ["kept", "spans"])

    rows = docs.select(F.struct(*carry).alias("kept"), "text")
    kept = rows.schema["kept"].dataType.simpleString()
    return rows.mapInArrow(search, f"kept {kept}, spans array<struct<kind:string,start:bigint,end:bigint>>").select("kept.*", "spans")


def redact(docs: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` replaced by its kind, such as ``[EMAIL]``.

    All other columns stay, except that ``n_chars``, where there is one, counts the new text.
    A null text stays null.
    """
    whole = free_name(docs, "whole_row")

    def replace(batches):
        for batch, texts, found in _found(batches):
            new = [None if old is None else redacted(t, s) for old, t, s in zip(batch.column("text"), texts, found, strict=True)]
            new = [None if n is None or not v.is_valid else n for n, v in zip(new, batch.column("text"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("kept"), pa.array(new, pa.string())], ["kept", "text"])

    others = [c for c in docs.columns if c.lower() != "text"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("kept"), "text")
    clean = rows.mapInArrow(replace, f"kept {rows.schema['kept'].dataType.simpleString()}, text string")
    clean = clean.withColumnRenamed("kept", whole)
    size = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    pick = {c: F.col(f"{whole}.`{c}`") for c in others} | {"text": F.col("text")} | ({"n_chars": size} if size is not None else {})
    return clean.select(*[pick[c].alias(c) for c in docs.columns])


def joined(found: F.Column) -> F.Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark, tables_dir: str) -> DataFrame:
    """Counts of each exact kind per document, a digest of their spans, and all spans as text."""
    rows = find(documents(spark, tables_dir))
    base = KINDS[:4]
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in base]
    return rows.select("doc_id", *counts, F.sha2(joined(of(*base)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
