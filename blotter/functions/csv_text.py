"""Split one CSV line held in a string column into its fields, on the JVM.

Fields are comma-separated; a field starting with a quote runs to its closing
quote and may hold commas, and doubled quotes inside it stand for one quote.
An empty field (quoted or not) is null. The split is a single regular
expression over the line, so it runs per row inside generated code and scales
with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match: a leading comma, then a quoted field or plain text up to
# the next comma. The line is prefixed with a comma so that every field,
# including an empty first one, starts with a comma. Possessive quantifiers keep
# long quoted fields from deep regex backtracking.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def raw_fields(line: Column) -> Column:
    """Array of raw field texts, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != F.lit(""), value)


def csv_fields(line: Column) -> Column:
    """Array of field values: unquoted, doubled quotes undone, empty as null."""
    return F.transform(raw_fields(line), unquote)


def header_names(line: Column) -> Column:
    """Header fields split at commas, unquoted but with empty names kept as ''."""
    return F.transform(raw_fields(line), lambda f: F.coalesce(unquote(f), F.lit("")))


def duckdb_csv_fields(line: str) -> str:
    """The same split as DuckDB SQL: a list of field values, empty as null."""
    raw = f"""regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1)"""
    return (
        f"list_transform({raw}, lambda f: nullif(CASE WHEN len(f) >= 2 AND f[1] = '\"' AND f[-1] = '\"' "
        f"THEN replace(f[2:-2], '\"\"', '\"') ELSE f END, ''))"
    )
