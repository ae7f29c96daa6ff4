"""Read JSON record text on the JVM: is it an object, and what are its top-level text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_object(record: Column, value: str = "string") -> Column:
    """Map of top-level key to value when the text is exactly one JSON object, else null.

    The text is read as the first item of a list that a second item closes. Anything
    besides one object breaks that list or changes its length.
    """
    text = F.concat(F.lit("["), record, F.lit(',{"":null}]'))
    items = F.from_json(text, f"array<map<string,{value}>>", {"allowSingleQuotes": "false"})
    # A list of one list: the condition and the result share a single parse.
    return F.get(F.get(F.filter(F.array(items), lambda x: F.size(x) == 2), F.lit(0)), F.lit(0))


def is_json_object(record: Column) -> Column:
    """True when the text is one well-formed JSON object."""
    return one_object(record).isNotNull()


def key_values(record: Column) -> Column:
    """Map of top-level key to value text; nested values as their JSON text."""
    return one_object(record)
