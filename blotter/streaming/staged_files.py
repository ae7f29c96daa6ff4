"""Incremental load of staged CSV files as they land in the lake.

Each staged file is read whole as one text value (staged chunks are bounded
in size), split into numbered lines so that line 0, the header, is skipped
whatever its names, and typed with the same rules as every other load.
Spark's file-stream log in the checkpoint records which files were loaded,
so a restart loads only files it has not seen and loses none. Accepted rows
and rejected lines are written per micro-batch into folders named by the
batch id, replaced as a whole, so a replayed batch does not add copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.contract import DEFAULT_CONTRACT, Contract
from blotter.functions import quarters as Q
from blotter.sources.staged_lines import classify_lines
from blotter.streaming.feed_streams import run_until_caught_up

# A staged quarter folder as the lake writes it: .../report_year=2015/report_quarter=0/part-....csv
_QUARTER_PATH = r"report_year=(\d{4})/report_quarter=([0-3])/"


def staged_file_lines(spark: SparkSession, lake: str, max_files: int | None = None) -> DataFrame:
    """A stream of staged lines: one row per line of each newly landed CSV file.

    Columns follow the staged-lines layout: batch_name (from the quarter
    folder), chunk_no (0), staged_at (the file's modification time),
    line_no and line, plus file_path.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    reader = reader.option("pathGlobFilter", "*.csv")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(lake).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("staged_at"),
        "value",
    )
    lines = files.select(
        "file_path",
        "staged_at",
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")).alias("line_no", "line"),
    )
    year = F.regexp_extract("file_path", _QUARTER_PATH, 1)
    quarter = F.regexp_extract("file_path", _QUARTER_PATH, 2)
    return lines.select(
        F.when(year != "", Q.batch_name(year, quarter)).alias("batch_name"),
        F.lit(0).alias("chunk_no"),
        "staged_at",
        F.col("line_no").cast("int").alias("line_no"),
        "line",
        "file_path",
    )


def incremental_ingest_files(
    spark: SparkSession, lake: str, fact: str, rejects: str, checkpoint: str, contract: Contract = DEFAULT_CONTRACT
) -> None:
    """Load only staged files not loaded before; accepted rows to ``fact``, rejected lines to ``rejects``."""

    def load(batch: DataFrame, batch_id: int) -> None:
        c = classify_lines(batch, contract)
        c.where(F.col("reason").isNull()).select(*contract.names, "batch_name", "staged_at").write.mode(
            "overwrite"
        ).parquet(f"{fact}/batch_id={batch_id}")
        c.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason", "bad_column").write.mode(
            "overwrite"
        ).parquet(f"{rejects}/batch_id={batch_id}")

    run_until_caught_up(
        staged_file_lines(spark, lake).writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    )
