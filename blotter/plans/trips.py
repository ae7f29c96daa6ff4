"""Typed loading of monthly trip files from a folder, with a reject table for lines that do not fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.csv_text import csv_fields, duckdb_csv_fields
from blotter.functions.typed_values import duckdb_is_bad, duckdb_typed, is_bad, typed_value
from blotter.session import run_folder, spread_rows
from blotter.sinks.files import replace_partitions, sink_table_overwrite

# The ten columns of a trip file with their declared types, in file order.
TRIP_FIELDS = (
    ("trip_ref", "STRING"),
    ("pickup_at", "DATETIME"),
    ("dropoff_at", "DATETIME"),
    ("riders", "INTEGER"),
    ("distance_km", "FLOAT"),
    ("fare", "FLOAT"),
    ("payment", "STRING"),
    ("zone_from", "STRING"),
    ("zone_to", "STRING"),
    ("note", "STRING"),
)
SPARK_NAMES = {"STRING": "string", "DATETIME": "timestamp_ntz", "INTEGER": "bigint", "FLOAT": "double"}
# Trip times are always whole: a date, a blank and a time in seconds.
TRIP_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the files under ``folder``: source_file (the path inside it), line, and where it was read.

    ``at`` orders the lines of one block of a file, so large files are read in pieces.
    """
    root = folder.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    read = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    return read.select(
        F.substring(path, F.locate(root, path) + len(root), F.length(path)).alias("source_file"), F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"),
    )


def _checked(lines: DataFrame) -> DataFrame:
    """Lines with their typed fields, and a reason where they do not fit."""
    # One generated row per line keeps later filters from repeating the split.
    split = lines.select("*", F.explode(F.array(csv_fields(F.col("line")))).alias("f"))
    text = split.select("*", *[F.try_element_at("f", F.lit(k + 1)).alias(f"_t_{n}") for k, (n, _) in enumerate(TRIP_FIELDS)])
    bad = F.lit(None).cast("string")
    for name, declared in reversed(TRIP_FIELDS):
        value = F.col(f"_t_{name}")
        wrong = is_bad(value, declared)
        if declared == "DATETIME":
            wrong = wrong | F.coalesce(~value.rlike(TRIP_TIME), F.lit(False))
        bad = F.when(wrong, F.lit(name)).otherwise(bad)
    reason = F.when(F.size("f") > len(TRIP_FIELDS), F.lit("field_count")).when(bad.isNotNull(), F.lit("bad_value"))
    return text.select(*lines.columns, reason.alias("reason"), bad.alias("bad_column"), *[typed_value(F.col(f"_t_{n}"), t).alias(n) for n, t in TRIP_FIELDS])


def load_trip_files(spark: SparkSession, folder: str, trips: str, rejects: str) -> DataFrame:
    """Load every trip file under ``folder`` into the table ``trips``; returns that table.

    The first line of a file is its header. A line with fewer than ten fields is null in the
    missing ones. A line with more fields, or with a value that does not convert, goes to the table
    ``rejects`` with its file and reason. Both tables are split by source_file: loading a file again
    replaces its earlier trips and rejects, and other files keep theirs.
    """
    checked = _checked(spread_rows(file_lines(spark, folder)))
    stored = run_folder(spark, "checked-trips")
    sink_table_overwrite(checked, stored)
    checked = spark.read.schema(checked.schema).parquet(stored)

    heads = checked.where("block = 0").groupBy("source_file").agg(F.min("at").alias("at"))
    lines = checked.join(heads, ["source_file", "at"], "left_anti")
    good, bad = lines.where("reason IS NULL"), lines.where("reason IS NOT NULL")
    files = {r.source_file for r in heads.select("source_file").collect()}
    for rows, columns, table in ((good, [n for n, _ in TRIP_FIELDS], trips), (bad, ["line", "reason", "bad_column"], rejects)):
        held = {r.source_file for r in rows.select("source_file").distinct().collect()}
        replace_partitions(rows.select(*columns, "source_file"), table, ("source_file",), [(f,) for f in sorted(files - held)])
    kinds = ", ".join(f"{n} {SPARK_NAMES[t]}" for n, t in TRIP_FIELDS)
    return spark.read.schema(f"{kinds}, source_file string").parquet(trips)


def _load_trips_sql() -> str:
    fields = ", ".join(f"f[{k + 1}] AS {n}" for k, (n, _) in enumerate(TRIP_FIELDS))
    typed = ", ".join(f"{duckdb_typed(n, t)} AS {n}" for n, t in TRIP_FIELDS)
    bad = " OR ".join(duckdb_is_bad(n, t) for n, t in TRIP_FIELDS)
    times = " AND ".join(f"({n} IS NULL OR regexp_full_match({n}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}'))" for n, t in TRIP_FIELDS if t == "DATETIME")
    return f"""
SELECT {typed}, file_name AS source_file FROM (
  SELECT file_name, {fields} FROM (SELECT file_name, {duckdb_csv_fields('line')} AS f FROM landing_lines WHERE line_no > 0) WHERE len(f) <= {len(TRIP_FIELDS)}
) WHERE NOT ({bad}) AND {times}
"""


LOAD_TRIP_FILES_SQL = _load_trips_sql()
