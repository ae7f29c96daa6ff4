"""Paged records with a stored index of where each page starts.

Records are stored in the order of their requests, and an index beside them names each page's
request, offset, size, report dates, file and first byte, or first row of packed records. A reader plans its pages from the index
alone: it opens a page at its start, side by side with others, and never reads the pages before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import quarters as Q
from blotter.session import ensure_checkpoint_dir
from blotter.sources.paged_api import DEFAULT_PAGE_SIZE, INDEX, PAGES

REQUEST = ["where_from", "where_to"]
#: Size of a group of packed records before compression.
GROUP_BYTES = 4 << 20


def by_quarter(rpt_dt: Column) -> list[Column]:
    """One request per calendar quarter, from its first to its last day at midnight.

    A report later on the last day lies in no request, so it gets nulls.
    """
    first, last = Q.quarter_start(rpt_dt), Q.quarter_end(rpt_dt)
    asked = rpt_dt <= last.cast("timestamp_ntz")
    return [F.when(asked, first.cast("string")).alias("where_from"), F.when(asked, last.cast("string")).alias("where_to")]


def by_day(rpt_dt: Column) -> list[Column]:
    """One request per report day, whatever the time of day."""
    day = rpt_dt.cast("date").cast("string")
    return [day.alias("where_from"), day.alias("where_to")]


def store_pages(records: DataFrame, folder: str, page_size: int = DEFAULT_PAGE_SIZE, add: bool = False, packed: bool = False) -> None:
    """Store records in request order under ``folder``, with the index of their pages beside them.

    ``records`` has where_from, where_to (the request that asks for it, or null), rpt_dt and
    record (its text). A request's records go by report date, then by text. They are numbered
    from the rows that each sorted partition holds, so a day with very many reports is spread
    over tasks. Each partition becomes one file; a page is one or more stretches of such files.
    With ``add``, the pages stored before stay and are not written again. ``records`` then has the
    records of new requests only; a request that is stored already is refused. Records are lines of
    text, or with ``packed`` compressed in small groups of rows, of which a page opens its own only.
    """
    spark = records.sparkSession
    ensure_checkpoint_dir(spark)
    order = [*REQUEST, "rpt_dt", "record"]
    asked = records.where("where_from IS NOT NULL").select(*order)
    stored_parts = 0
    if add:
        index = spark.read.parquet(f"{folder}/{INDEX}")
        stored_parts = index.agg(F.coalesce(F.max("part") + 1, F.lit(0))).first()[0]
    placed = (
        asked.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumns({"part": F.spark_partition_id() + stored_parts, "at": F.monotonically_increasing_id(), "size": F.lit(1) if packed else F.octet_length("record") + 1})
        .checkpoint()
    )
    if add:
        again = placed.select(*REQUEST).distinct().join(index.select(*REQUEST).distinct(), REQUEST, "left_semi").first()
        if again:
            raise ValueError(f"the records from {again.where_from} to {again.where_to} are stored already")
    mode = "append" if add else "overwrite"
    stored = placed.sortWithinPartitions("part", *order).select("part", "record")
    pages = stored.write.mode(mode).option("maxRecordsPerFile", "0").partitionBy("part")
    if packed:
        pages.options(**{"compression": "zstd", "parquet.block.size": GROUP_BYTES}).parquet(f"{folder}/{PAGES}")
    else:
        pages.option("lineSep", "\n").text(f"{folder}/{PAGES}")

    runs = placed.groupBy(*REQUEST, "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy(*REQUEST).orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = runs.select(*REQUEST, "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    number = F.col("at") + F.col("shift")
    pieces = (
        placed.drop("record").join(shifts, [*REQUEST, "part"])
        .groupBy(*REQUEST, (number - number % page_size).alias("page_offset"), "part")
        .agg(
            F.count(F.lit(1)).alias("records"), F.min("rpt_dt").alias("first_rpt_dt"), F.max("rpt_dt").alias("last_rpt_dt"),
            F.sum("size").alias("bytes"),
        )
    )
    earlier = F.sum("bytes").over(Window.partitionBy("part").orderBy(*REQUEST, "page_offset").rowsBetween(Window.unboundedPreceding, -1))
    pieces.withColumn("start", F.coalesce(earlier, F.lit(0))).write.mode(mode).parquet(f"{folder}/{INDEX}")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page: its request, offset, number of records, and first and last report date."""
    return spark.read.parquet(f"{folder}/{INDEX}").groupBy(*REQUEST, "page_offset").agg(
        F.sum("records").alias("records"), F.min("first_rpt_dt").alias("first_rpt_dt"), F.max("last_rpt_dt").alias("last_rpt_dt")
    )


INDEX_PAGED_SOURCE_SQL = f"""
WITH r AS (
  SELECT rpt_dt, date_trunc('quarter', rpt_dt)::DATE AS lo, (date_trunc('quarter', rpt_dt) + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE AS hi FROM complaint_history
),
n AS (SELECT *, row_number() OVER (PARTITION BY lo ORDER BY rpt_dt) - 1 AS k FROM r WHERE rpt_dt <= hi)
SELECT lo::VARCHAR AS where_from, hi::VARCHAR AS where_to, (k // {DEFAULT_PAGE_SIZE}) * {DEFAULT_PAGE_SIZE} AS page_offset, count(*) AS records,
       min(rpt_dt) AS first_rpt_dt, max(rpt_dt) AS last_rpt_dt
FROM n GROUP BY ALL
"""
