"""Chat conversations as training text, from typed content parts.

A visitor turns each part of a turn into text: text parts are escaped, attachments become a
placeholder and are recorded with their reference and the number of tokens that they will
take. The template's control strings are escaped inside texts and can be read back exactly.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings with a meaning to the model: turn marks, instruction marks and attachment placeholders.
CONTROL = ("<s>", "</s>", "[ROLE]", "[/ROLE]", "[INST]", "[/INST]", "[IMAGE]", "[AUDIO]", "[DOCUMENT]")
_INNER = "|".join(re.escape(c[1:]) for c in CONTROL)
#: A control string with any number of backslashes after its bracket; escaping adds one, reading back takes one.
ESCAPE = re.compile(rf"([<\[])(\\*)(?={_INNER})")
UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_INNER})")
TURN = re.compile(r"<s>\[ROLE\](.*?)\[/ROLE\](.*?)</s>", re.DOTALL)

ATTACHMENT = "struct<kind:string,ref:string,turn:int,at:int,tokens:int>"
PATCH, TOKENS_A_SECOND, TOKENS_A_PAGE = 28, 12.5, 700


def escaped(text: str) -> str:
    return ESCAPE.sub(r"\1\\\2", text)


def unescaped(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


class Flattener:
    """Visits the parts of a conversation in order and builds its text, loss mask and attachments."""

    def __init__(self) -> None:
        self.text, self.length, self.loss, self.attachments, self.turn = [], 0, [], [], 0

    def write(self, text: str) -> None:
        self.text.append(text)
        self.length += len(text)

    def visit(self, part: dict, learned: bool) -> None:
        getattr(self, f"visit_{part['kind']}")(part, learned)

    def visit_text(self, part: dict, learned: bool) -> None:
        start = self.length
        self.write(escaped(part["text"] or ""))
        if learned and self.length > start:
            self.loss.append({"start": start, "end": self.length})

    def visit_image(self, part: dict, learned: bool) -> None:
        self.attach(part, -(-(part.get("width") or PATCH) // PATCH) * -(-(part.get("height") or PATCH) // PATCH))

    def visit_audio(self, part: dict, learned: bool) -> None:
        self.attach(part, round((part.get("seconds") or 0) * TOKENS_A_SECOND))

    def visit_document(self, part: dict, learned: bool) -> None:
        self.attach(part, (part.get("pages") or 1) * TOKENS_A_PAGE)

    def attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "ref": part.get("ref"), "turn": self.turn, "at": self.length, "tokens": int(tokens)})
        self.write(f"[{part['kind'].upper()}]")

    def add_turn(self, role: str, parts: list[dict]) -> None:
        self.write(f"<s>[ROLE]{escaped(role)}[/ROLE]")
        # Neighbouring text parts are escaped as one, since a control string could lie across them.
        for is_text, group in itertools.groupby(parts, lambda part: part["kind"] == "text"):
            group = [{"kind": "text", "text": "".join(part["text"] or "" for part in group)}] if is_text else group
            for part in group:
                self.visit(part, role == "assistant")
        self.write("</s>")
        self.turn += 1


def read_back(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    return [(unescaped(role), unescaped(body)) for role, body in TURN.findall(text)]


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"loss": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))}
    kinds["attachments"] = pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("turn", pa.int32()), ("at", pa.int32()), ("tokens", pa.int32())]))
    for batch in batches:
        out = {"formatted": [], "loss": [], "attachments": []}
        for turns in batch.column("turns").to_pylist():
            flat = Flattener()
            for turn in turns:
                flat.add_turn(turn["role"] or "", turn["parts"] or [])
            out["formatted"].append("".join(flat.text))
            out["loss"].append(flat.loss)
            out["attachments"].append(flat.attachments)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *[pa.array(v, kinds.get(k, pa.string())) for k, v in out.items()]], ["conv_id", *out])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text, ``loss`` spans of it, and ``attachments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of structs with ``kind`` and the fields its visit method reads). Turns
    go by number; equal numbers by role, then by content, and repeated rows stay repeated. A
    null role or text counts as empty, and rows without ``conv_id`` form one conversation.
    Only text of the role ``assistant`` lies under the loss mask.
    """
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(_formatted, f"conv_id {kind}, formatted string, loss array<struct<start:bigint,end:bigint>>, attachments array<{ATTACHMENT}>")


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns, loss, n, chars = [], [], [], []
        for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist(), strict=True):
            found = read_back(text)
            n.append(len(found))
            turns.append("".join(f"{role}\n{body}\n" for role, body in found))
            loss.append("".join(unescaped(text[s["start"] : s["end"]]) for s in spans))
            chars.append(len(text))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(n, pa.int64()), pa.array(turns, pa.string()), pa.array(loss, pa.string()), pa.array(chars, pa.int64())], ["conv_id", "n_turns", "turns", "loss", "formatted_chars"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats text-only turns (``conv_id, turn, role, text``) and returns digests of what reads back."""
    parts = F.array(F.struct(F.lit("text").alias("kind"), F.coalesce("text", F.lit("")).alias("text")))
    done = format_conversations(turns.select("conv_id", "turn", "role", parts.alias("parts")))
    kind = turns.schema["conv_id"].dataType.simpleString()
    read = done.select("conv_id", "formatted", "loss").mapInArrow(_digested, f"conv_id {kind}, n_turns long, turns string, loss string, formatted_chars long")
    return read.select("conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
