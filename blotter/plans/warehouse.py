"""The whole flow from fetched records to published tables, by name.

Every fetched quarter is checked, staged in the lake and loaded from there into a fact table;
the daily summary is counted from that table. Fact table, summary and the list of refused
records are named tables of one namespace, so that other tools find them in the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.contract import DEFAULT_CONTRACT, PARTITION_COLUMNS, Contract
from blotter.functions import quarters as Q
from blotter.operators.summaries import daily_precinct_summary
from blotter.plans.loads import LoadError, typed_deliveries, with_report_quarter
from blotter.sinks.single_files import publish_quarter_files
from blotter.sources.csv_typed import source_csv_typed
from blotter.sources.feed import duckdb_any_bad, duckdb_parsed, duckdb_typed_columns, latest_quarter_requests

FACT, SUMMARY, REFUSED = "complaints", "complaint_summary", "refused_records"


def rebuild_warehouse_from_feed(
    spark: SparkSession, feed: DataFrame, lake: str, namespace: str, location: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Stage every fetched quarter, load the staged files, publish the summary; returns the summary table.

    A record that is not a JSON object or holds a bad value refuses its whole quarter; the other
    quarters load. The tables ``complaints``, ``complaint_summary`` and ``refused_records`` of
    ``namespace`` (kept under ``location`` when it is new) are replaced as a whole, so a second
    run gives the same tables. If no quarter has rows to load, the job fails and changes nothing.
    """
    fetched = [(r.report_year, r.report_quarter) for r in latest_quarter_requests(feed).collect()]
    if not fetched:
        raise LoadError("no request asked for a whole quarter")
    typed = typed_deliveries(feed, sorted(fetched), contract)
    reason = F.when(~F.col("parse_ok"), F.lit("not_object")).when(F.col("bad_column").isNotNull(), F.lit("bad_value"))
    refused = typed.select(*PARTITION_COLUMNS, "request_id", "fetch_id", reason.alias("reason"), "bad_column", "record").where("reason IS NOT NULL")
    out = {tuple(r) for r in refused.select(*PARTITION_COLUMNS).distinct().collect()}

    own = (Q.report_year(F.col("rpt_dt")) == F.col("report_year")) & (Q.report_quarter(F.col("rpt_dt")) == F.col("report_quarter"))
    key = F.col("report_year") * 4 + F.col("report_quarter")
    rows = typed.where(own & ~key.isin([y * 4 + q for y, q in out]))
    names = publish_quarter_files(rows, lake, None, contract)
    if not names:
        raise LoadError(f"no rows to load; refused quarters: {sorted(out)}")

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    loaded = with_report_quarter(source_csv_typed(spark, [f"{lake}/{n}" for n in names], contract))
    table = lambda name: f"`{namespace}`.`{name}`"
    loaded.hint("rebalance", *PARTITION_COLUMNS).write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).saveAsTable(table(FACT))
    refused.write.mode("overwrite").saveAsTable(table(REFUSED))
    daily_precinct_summary(spark.table(table(FACT))).write.mode("overwrite").saveAsTable(table(SUMMARY))
    return spark.table(table(SUMMARY))


REBUILD_WAREHOUSE_FROM_FEED_SQL = f"""
WITH r AS (
  SELECT request_id, where_from::DATE AS lo, max(fetched_at) AS last_fetch FROM complaint_feed
  WHERE where_from::DATE = date_trunc('quarter', where_from::DATE)
    AND where_to::DATE = date_trunc('quarter', where_from::DATE) + INTERVAL 3 MONTH - INTERVAL 1 DAY
  GROUP BY ALL
),
s AS (SELECT lo, arg_max(request_id, (last_fetch, request_id)) AS request_id FROM r GROUP BY lo),
d AS (SELECT DISTINCT lo, record FROM complaint_feed JOIN s USING (request_id)),
p AS ({duckdb_parsed(source="d", keep="lo")}),
t AS (SELECT lo, parse_ok, {duckdb_any_bad()} AS bad, {duckdb_typed_columns()} FROM p)
SELECT cmplnt_fr_dt AS crime_date, addr_pct_cd AS precinct, ofns_desc AS category, count(*) AS crime_count FROM t
WHERE lo NOT IN (SELECT lo FROM t WHERE NOT parse_ok OR bad) AND rpt_dt >= lo AND rpt_dt < lo + INTERVAL 3 MONTH
GROUP BY ALL
"""
