"""Staged quarterly CSV, held as one row per text line of each staged chunk file.

A staged file is (batch_name, chunk_no, staged_at); line 0 is its header and
the other lines are records of the 21 declared columns, bound by position.
A chunk staged again later replaces the earlier staging. Lines parse with a
JVM regular expression (see :mod:`blotter.functions.csv_text`), so parsing
is per line and fully parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.contract import DEFAULT_CONTRACT, Contract
from blotter.functions import quarters as Q
from blotter.functions.csv_text import csv_fields
from blotter.functions.typed_values import first_bad_column, typed_value

FILE_KEYS = ("batch_name", "chunk_no", "staged_at")
BATCH_PATTERN = r"^(.*)/(\d{4})\|([0-3])\.csv$"


def current_versions(lines: DataFrame) -> DataFrame:
    """Lines of the latest staging of each (batch_name, chunk_no)."""
    latest = lines.groupBy("batch_name", "chunk_no").agg(F.max("staged_at").alias("staged_at"))
    return lines.join(latest, list(FILE_KEYS), "left_semi")


def batch_quarter(df: DataFrame) -> DataFrame:
    """Add report_year and report_quarter parsed from the batch name; null if it is not a batch name."""
    y = F.regexp_extract("batch_name", BATCH_PATTERN, 2)
    q = F.regexp_extract("batch_name", BATCH_PATTERN, 3)
    return df.withColumn("report_year", F.when(y != "", y.cast("int"))).withColumn(
        "report_quarter", F.when(q != "", q.cast("int"))
    )


def split_data_lines(lines: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Data lines (line_no > 0) with their fields split: adds ``field_count`` and text columns ``_t_<name>``."""
    data = lines.where(F.col("line_no") > 0).withColumn("_fields", csv_fields(F.col("line")))
    return data.select(
        "*",
        F.size("_fields").alias("field_count"),
        *[F.try_element_at(F.col("_fields"), F.lit(i + 1)).alias(f"_t_{n}") for i, n in enumerate(contract.names)],
    ).drop("_fields")


def classify_lines(lines: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Data lines with ``reason`` ('field_count', 'bad_value' or null), ``bad_column`` and typed columns."""
    n = len(contract.names)
    split = split_data_lines(lines, contract)
    ragged = F.col("field_count") != n
    bad = first_bad_column(contract, prefix="_t_")
    keep = [c for c in lines.columns]
    out = split.select(
        *keep,
        F.when(ragged, F.lit("field_count")).when(bad.isNotNull(), F.lit("bad_value")).alias("reason"),
        F.when(~ragged, bad).alias("bad_column"),
        *[typed_value(F.col(f"_t_{name}"), t).alias(name) for name, t in contract.fields],
    )
    return out


def typed_rows_or_fail(lines: DataFrame, contract: Contract = DEFAULT_CONTRACT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of data lines; computing them raises on a ragged line or bad value."""
    c = classify_lines(lines, contract)
    problem = F.concat_ws(
        " ", F.lit("staged line rejected:"), F.col("batch_name"), F.col("chunk_no").cast("string"),
        F.col("line_no").cast("string"), F.col("reason"), F.coalesce(F.col("bad_column"), F.lit(""))
    )
    guard = F.when(F.col("reason").isNotNull(), F.raise_error(problem))
    schema = contract.schema()
    return c.select(
        *keep,
        *[F.coalesce(guard.cast(schema[n].dataType), F.col(n)).alias(n) for n in contract.names],
    )


def header_mismatch_report(lines: DataFrame, field_contract_names: list[str]) -> DataFrame:
    """Chunks whose header differs from the declared names, with the differing positions."""
    names = F.array(*[F.lit(n) for n in field_contract_names])
    heads = lines.where(F.col("line_no") == 0).select(*FILE_KEYS, F.col("line").alias("header"))
    fields = F.split(F.col("header"), ",", -1)
    width = F.greatest(F.size(fields), F.lit(len(field_contract_names)))
    diff = F.filter(
        F.sequence(F.lit(1), width),
        lambda i: ~F.try_element_at(fields, i).eqNullSafe(F.try_element_at(names, i)),
    )
    out = heads.select(*FILE_KEYS, "header", F.size(fields).cast("int").alias("field_count"), diff.alias("differing_positions"))
    return out.where(F.size("differing_positions") > 0)


def latest_staged_chunks(lines: DataFrame) -> DataFrame:
    """Per (batch, chunk): versions staged, the current one, and its data lines."""
    per_file = lines.groupBy(*FILE_KEYS).agg(F.count(F.when(F.col("line_no") > 0, 1)).alias("n"))
    g = per_file.groupBy("batch_name", "chunk_no").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("staged_at").alias("current_staged_at"),
        F.max_by("n", "staged_at").alias("data_lines"),
    )
    return g.withColumn("header_only", F.col("data_lines") == 0)


LATEST_STAGED_CHUNKS_SQL = """
WITH f AS (
  SELECT batch_name, chunk_no, staged_at, count(*) FILTER (WHERE line_no > 0) AS n
  FROM staged_csv_lines GROUP BY ALL
)
SELECT batch_name, chunk_no, count(*) AS versions, max(staged_at) AS current_staged_at,
       arg_max(n, staged_at) AS data_lines, arg_max(n, staged_at) = 0 AS header_only
FROM f GROUP BY ALL
"""


def in_batch_range(df: DataFrame, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """Rows whose batch quarter (from the batch name) lies in [first, last]."""
    idx = F.col("report_year") * 4 + F.col("report_quarter")
    return batch_quarter(df).where(idx.between(first[0] * 4 + first[1], last[0] * 4 + last[1]))


def batch_name_of(year: int, quarter: int, prefix: str = Q.BATCH_PREFIX) -> str:
    return f"{prefix}/{year}|{quarter}.csv"


HEADER_MISMATCH_REPORT_SQL = """
WITH h AS (SELECT batch_name, chunk_no, staged_at, line AS header, string_split(line, ',') AS f FROM staged_csv_lines WHERE line_no = 0),
c AS (SELECT list(column_name ORDER BY position) AS names FROM field_contract),
d AS (
  SELECT h.*, list_filter(range(1, greatest(len(f), len(names)) + 1), lambda i: f[i] IS DISTINCT FROM names[i]) AS pos FROM h, c
)
SELECT batch_name, chunk_no, staged_at, header, len(f)::INT AS field_count, pos::INT[] AS differing_positions
FROM d WHERE len(pos) > 0
"""
