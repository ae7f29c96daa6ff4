"""Reproducible stratified sample of the fact table, by report quarter.

Every quarter gives its share of rows, those whose content hashes lowest for the
seed. The same seed gives the same rows however the table is split into files or
tasks. A histogram of the hashes finds, for each quarter, the bin in which its share
is reached: rows in lower bins are taken as they are, and only that bin is ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.contract import DEFAULT_CONTRACT, Contract
from blotter.functions import quarters as Q

# Bins of the histogram, as a power of two.
BIN_BITS = 16


def stratified_quarter_sample(
    fact: DataFrame, fraction: float = 0.01, seed: int = 42, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """``fraction`` of the rows of every report quarter, rounded, and at least one of each.

    Rows without a report date are a quarter of their own. Repeated rows are counted
    before they are ordered, so a row that fills a large part of a quarter costs one row.
    """
    r = F.col("rpt_dt")
    quarter = ["report_year", "report_quarter"]
    keyed = fact.select(
        *contract.names, Q.report_year(r).alias("report_year"), Q.report_quarter(r).alias("report_quarter"),
        F.xxhash64(F.lit(seed), *contract.names).alias("_hash"),
    ).withColumn("_bin", F.shiftright("_hash", 64 - BIN_BITS))
    bins = keyed.groupBy(*quarter, "_bin").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(*quarter).orderBy("_bin")
    share = F.greatest(F.round(F.sum("n").over(Window.partitionBy(*quarter)) * fraction).cast("bigint"), F.lit(1))
    reached = bins.select(*quarter, "_bin", "n", F.sum("n").over(order).alias("upto"), share.alias("share"))
    last = reached.where((F.col("upto") >= F.col("share")) & (F.col("upto") - F.col("n") < F.col("share"))).select(
        F.col("report_year").alias("_y"), F.col("report_quarter").alias("_q"), F.col("_bin").alias("_last"),
        (F.col("share") - F.col("upto") + F.col("n")).alias("_open"),
    )
    # One row per quarter: sent to the rows, so that the table itself is not shuffled.
    rows = keyed.join(F.broadcast(last), F.col("report_year").eqNullSafe(F.col("_y")) & F.col("report_quarter").eqNullSafe(F.col("_q")))
    whole = rows.where("_bin < _last").select(*contract.names, *quarter)
    texts = rows.where("_bin = _last").groupBy(*contract.names, *quarter, "_hash", "_open").agg(F.count(F.lit(1)).alias("copies"))
    before = F.sum("copies").over(Window.partitionBy(*quarter).orderBy("_hash", *contract.names).rowsBetween(Window.unboundedPreceding, 0)) - F.col("copies")
    part = texts.withColumn("_taken", F.least(F.col("copies"), F.col("_open") - before)).where("_taken > 0")
    return whole.unionByName(part.select(*contract.names, *quarter, F.explode(F.sequence(F.lit(1), F.col("_taken")))).drop("col"))
