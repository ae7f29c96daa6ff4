"""Raw CSV files landed in the lake, held as one row per text line.

Line 0 of each file is its header and names the columns; every other line is
one row. Nothing is typed or trimmed: the landed table keeps each value as
text exactly as it arrived, and an empty field is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.csv_text import csv_fields, header_names

# The header is read to name the columns; more distinct headers than this
# means the files are not one dataset.
MAX_HEADERS = 16


def landing_header(lines: DataFrame, file_column: str = "file_name") -> list[str]:
    """Column names from the files' header lines, which must all agree."""
    heads = (
        lines.where(F.col("line_no") == 0)
        .select(header_names(F.col("line")).alias("names"))
        .distinct()
        .limit(MAX_HEADERS + 1)
        .collect()
    )
    if not heads:
        raise ValueError("no header line found")
    if len(heads) > 1:
        raise ValueError(f"landed files disagree on their header: {[h.names for h in heads]}")
    names = list(heads[0].names)
    if len(set(names)) != len(names) or any(n == "" for n in names):
        raise ValueError(f"header names must be distinct and non-empty: {names}")
    return names


def land_rows(lines: DataFrame, names: list[str], file_column: str = "file_name") -> DataFrame:
    """Data lines as rows of text columns named by the header, plus source_file.

    A line with fewer fields is null in the missing trailing columns. A line with
    more fields than the header stops the job, naming its file and line.
    """
    data = lines.where(F.col("line_no") > 0).select(F.col(file_column).alias("source_file"), "line_no", csv_fields(F.col("line")).alias("_f"))
    where = F.format_string("%s, line %s: more fields than the header names", F.col("source_file"), F.col("line_no"))
    checked = F.when(F.size("_f") > len(names), F.raise_error(where).cast("string")).otherwise(F.col("source_file"))
    return data.select(
        *[F.try_element_at(F.col("_f"), F.lit(i + 1)).alias(n) for i, n in enumerate(names)], checked.alias("source_file")
    )


def landing_file_profile(lines: DataFrame) -> DataFrame:
    """Per landed file: header width, data lines, short, long and repeated lines, distinct first fields."""
    fields = F.size(csv_fields(F.col("line")))
    heads = lines.where(F.col("line_no") == 0).select("file_name", fields.cast("int").alias("header_fields"))
    per_text = lines.groupBy("file_name", "line").agg(
        F.min("line_no").alias("first_no"),
        F.count(F.when(F.col("line_no") > 0, 1)).alias("data_copies"),
    )
    repeated = per_text.groupBy("file_name").agg(
        F.sum(
            F.when(F.col("first_no") == 0, F.col("data_copies")).otherwise(F.greatest(F.col("data_copies") - 1, F.lit(0)))
        ).alias("repeated_lines")
    )
    data = lines.where(F.col("line_no") > 0).select(
        "file_name", fields.alias("n"), F.element_at(csv_fields(F.col("line")), 1).alias("ref")
    )
    per_file = data.join(heads, "file_name", "left").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("n") < F.col("header_fields"), 1)).alias("short_lines"),
        F.count(F.when(F.col("n") > F.col("header_fields"), 1)).alias("long_lines"),
        F.count_distinct("ref").alias("distinct_refs"),
    )
    files = lines.select("file_name").distinct()
    out = files.join(heads, "file_name", "left").join(per_file, "file_name", "left").join(repeated, "file_name", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "file_name",
        "header_fields",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in ("data_lines", "short_lines", "long_lines", "repeated_lines", "distinct_refs")],
    )


LANDING_FILE_PROFILE_SQL = """
WITH l AS (SELECT *, len(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)) AS n,
                  nullif(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)[1], '') AS ref0
           FROM landing_lines),
h AS (SELECT file_name, n::INT AS header_fields FROM l WHERE line_no = 0),
t AS (SELECT file_name, line, min(line_no) AS first_no, count(*) FILTER (WHERE line_no > 0) AS c FROM landing_lines GROUP BY ALL),
r AS (SELECT file_name, sum(CASE WHEN first_no = 0 THEN c ELSE greatest(c - 1, 0) END)::BIGINT AS repeated_lines FROM t GROUP BY ALL),
d AS (SELECT l.file_name, count(*) AS data_lines, count(*) FILTER (WHERE l.n < h.header_fields) AS short_lines,
             count(*) FILTER (WHERE l.n > h.header_fields) AS long_lines,
             count(DISTINCT CASE WHEN ref0 LIKE '"%"' THEN nullif(replace(ref0[2:-2], '""', '"'), '') ELSE ref0 END) AS distinct_refs
      FROM l LEFT JOIN h USING (file_name) WHERE l.line_no > 0 GROUP BY ALL)
SELECT f.file_name, h.header_fields, coalesce(d.data_lines, 0) AS data_lines, coalesce(d.short_lines, 0) AS short_lines,
       coalesce(d.long_lines, 0) AS long_lines, coalesce(r.repeated_lines, 0) AS repeated_lines,
       coalesce(d.distinct_refs, 0) AS distinct_refs
FROM (SELECT DISTINCT file_name FROM landing_lines) f LEFT JOIN h USING (file_name) LEFT JOIN d USING (file_name)
LEFT JOIN r USING (file_name)
"""
