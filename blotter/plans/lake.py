"""Lake staging: the fact table as quarterly header CSV, and raw CSV files landed as a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.contract import DEFAULT_CONTRACT, Contract
from blotter.functions.csv_text import duckdb_csv_fields
from blotter.plans.loads import fact_columns, with_report_quarter
from blotter.sinks.files import replace_partitions, sink_csv_quarterly
from blotter.sources.csv_typed import CSV_READ_OPTIONS, source_csv_typed
from blotter.sources.landing import land_rows, landing_header


def stage_quarter_csv(spark: SparkSession, fact: DataFrame, lake: str, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Write fact rows as header CSV, one folder per report quarter; returns the staged rows read back.

    Rewriting with rows of some quarters replaces only those quarters' folders.
    """
    sink_csv_quarterly(with_report_quarter(fact_columns(fact, contract)), lake)
    back = source_csv_typed(spark, lake, contract, with_partitions=True)
    return back.select(*contract.names, "report_year", "report_quarter")


def _without_data(lines: DataFrame, file_column: str, is_data: Column) -> list[tuple[str]]:
    """The files that hold no data line."""
    return [(r[0],) for r in lines.groupBy(file_column).agg(F.count_if(is_data).alias("n")).where("n = 0").select(file_column).collect()]


def land_raw_csv(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Land raw CSV lines as an untyped Parquet table named by the header.

    The table is partitioned by source file, so landing a file again replaces
    that file's rows and leaves other landed files as they are. A file that
    holds only its header now loses its earlier rows.
    """
    names = landing_header(lines)
    replace_partitions(land_rows(lines, names), target, ("source_file",), replaced=_without_data(lines, "file_name", F.col("line_no") > 0))
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names] + [T.StructField("source_file", T.StringType())])
    return spark.read.schema(schema).parquet(target)


def land_csv_files(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Land raw header CSV files, given by path, as an untyped Parquet table with the file's name as source_file.

    Values stay text. A line with more or fewer fields than the header stops the job.
    """
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k != "enforceSchema"}
    rows = spark.read.options(**options).csv(path).select("*", F.col("_metadata.file_name").alias("source_file"))
    held = rows.select("source_file").distinct()
    files = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_name").alias("source_file"))
    emptied = [tuple(r) for r in files.join(held, "source_file", "left_anti").collect()]
    replace_partitions(rows, target, ("source_file",), replaced=emptied)
    return spark.read.schema(rows.schema).parquet(target)


STAGE_QUARTER_CSV_SQL = "SELECT " + ", ".join(
    f"nullif({n}, '') AS {n}" if t in ("STRING", "TIME") else n for n, t in DEFAULT_CONTRACT.fields
) + ", year(rpt_dt)::INT AS report_year, (quarter(rpt_dt) - 1)::INT AS report_quarter FROM complaint_history"

LANDING_COLUMNS = ("trip_ref", "pickup_at", "dropoff_at", "riders", "distance_km", "fare", "payment", "zone_from", "zone_to", "note")

LAND_RAW_CSV_SQL = (
    "SELECT "
    + ", ".join(f"f[{i + 1}] AS {n}" for i, n in enumerate(LANDING_COLUMNS))
    + f", file_name AS source_file FROM (SELECT file_name, {duckdb_csv_fields('line')} AS f FROM landing_lines WHERE line_no > 0)"
)
