"""Convert declared-type text to typed values, and find the values that do not convert.

Accepted text, by declared type (empty text is null for every type):

* DATETIME: ``YYYY-MM-DD`` optionally followed by ``T`` or a space and
  ``HH:MM:SS[.f]``; it must be a real calendar date and time with no zone.
* INTEGER: ``[-]digits`` that fit in 64 bits.
* FLOAT: a decimal number, ``[-]digits[.digits]``.
* TIME: ``HH:MM:SS[.f]`` (two digits each) with the hour below 24; kept as text.
* STRING: anything, unchanged.

A cast alone is too lenient (a bare year or a zone offset casts to a
timestamp), so each value is checked for its shape first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.contract import Contract

DATETIME_SHAPE = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?)?\z"
INTEGER_SHAPE = r"^-?\d+\z"
FLOAT_SHAPE = r"^-?\d+(\.\d+)?\z"
TIME_SHAPE = r"^([01]\d|2[0-3]):\d{2}:\d{2}(\.\d+)?\z"


def blank_to_null(text: Column) -> Column:
    return F.when(text != F.lit(""), text)


def typed_value(text: Column, declared: str) -> Column:
    """Typed value of a text column; null when the text is null, empty or bad."""
    t = blank_to_null(text)
    if declared == "DATETIME":
        return F.when(t.rlike(DATETIME_SHAPE), F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))
    if declared == "INTEGER":
        return F.when(t.rlike(INTEGER_SHAPE), t.try_cast("bigint"))
    if declared == "FLOAT":
        return F.when(t.rlike(FLOAT_SHAPE), t.try_cast("double"))
    if declared == "TIME":
        return F.when(t.rlike(TIME_SHAPE), t)
    if declared == "STRING":
        return t
    raise ValueError(f"unknown declared type {declared}")


def is_bad(text: Column, declared: str) -> Column:
    """True when non-empty text does not convert to its declared type."""
    if declared == "STRING":
        return F.lit(False)
    return F.coalesce((text != F.lit("")) & typed_value(text, declared).isNull(), F.lit(False))


def typed_or_fail(name: str, declared: str) -> Column:
    """Typed value of the text column ``name``; computing it raises an error on text that does not convert."""
    text = F.col(name)
    problem = F.raise_error(F.concat(F.lit(f"not a {declared} value in column {name}: "), text))
    return F.when(is_bad(text, declared), problem).otherwise(typed_value(text, declared)).alias(name)


def typed_columns(contract: Contract, prefix: str = "") -> list[Column]:
    """One typed column per declared name, read from text columns ``prefix + name``."""
    return [typed_value(F.col(prefix + n), t).alias(n) for n, t in contract.fields]


def first_bad_column(contract: Contract, prefix: str = "") -> Column:
    """Declared name of the first column, in position order, whose text is bad; else null."""
    expr = F.lit(None).cast("string")
    for name, declared in reversed(contract.fields):
        if declared == "STRING":
            continue
        expr = F.when(is_bad(F.col(prefix + name), declared), F.lit(name)).otherwise(expr)
    return expr


def bad_columns(contract: Contract, prefix: str = "") -> Column:
    """Array of (column_name, declared_type, raw_value) structs for every bad value."""
    items = [
        F.when(
            is_bad(F.col(prefix + n), t),
            F.struct(F.lit(n).alias("column_name"), F.lit(t).alias("declared_type"), F.col(prefix + n).alias("raw_value")),
        )
        for n, t in contract.fields
        if t != "STRING"
    ]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


# The same typing rules as DuckDB SQL, used to state expected results of the
# loading and validation jobs. ``{v}`` is the text expression.
DUCKDB_TYPED = {
    "DATETIME": r"CASE WHEN regexp_full_match({v}, '\d{{4}}-\d{{2}}-\d{{2}}([T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?)?') THEN try_cast(replace({v}, 'T', ' ') AS TIMESTAMP) END",
    "INTEGER": r"CASE WHEN regexp_full_match({v}, '-?\d+') THEN try_cast({v} AS BIGINT) END",
    "FLOAT": r"CASE WHEN regexp_full_match({v}, '-?\d+(\.\d+)?') THEN try_cast({v} AS DOUBLE) END",
    "TIME": r"CASE WHEN regexp_full_match({v}, '([01]\d|2[0-3]):\d{{2}}:\d{{2}}(\.\d+)?') THEN {v} END",
    "STRING": "{v}",
}


def duckdb_typed(text: str, declared: str) -> str:
    """DuckDB expression typing ``text`` (empty text is null)."""
    return DUCKDB_TYPED[declared].format(v=f"nullif({text}, '')")


def duckdb_is_bad(text: str, declared: str) -> str:
    """DuckDB condition: non-empty text that does not type."""
    if declared == "STRING":
        return "false"
    return f"(coalesce({text}, '') <> '' AND ({duckdb_typed(text, declared)}) IS NULL)"
