"""Physical plans: the summary scans three columns and shuffles once, quarter reads prune
partitions, and text parsing and reports stay in JVM expressions."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from blotter import jobs
from blotter.operators.near_repeats import near_repeat_pairs
from blotter.operators.sampling import stratified_quarter_sample
from blotter.operators.summaries import daily_precinct_summary
from blotter.plans import loads
from blotter.sources.feed import parse_feed_records, with_typed
from blotter.sources.staged_lines import classify_lines, current_versions

from .conftest import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_summary_reads_three_columns_and_shuffles_once(spark):
    fact = spark.read.parquet(f"{tables('sf0.01')}/complaint_history.parquet")
    plan = plan_of(daily_precinct_summary(fact))
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<ofns_desc:string,addr_pct_cd:string,cmplnt_fr_dt:timestamp_ntz>" in plan
    assert "partial_count" in plan


def test_quarter_read_prunes_partitions(spark, tmp_path):
    fact = spark.read.parquet(f"{tables('sf0.001')}/complaint_history.parquet")
    loads.write_fact_table(fact, str(tmp_path / "fact"))
    q = loads.read_fact_table(spark, str(tmp_path / "fact")).where("report_year = 2016 AND report_quarter = 1")
    plan = plan_of(q.select("cmplnt_num"))
    assert "PartitionFilters: [isnotnull(report_year" in plan and "(report_year#" in plan


def test_parsing_and_reports_stay_on_the_jvm(spark):
    d = tables("sf0.001")
    feed = spark.read.parquet(f"{d}/complaint_feed.parquet")
    lines = spark.read.parquet(f"{d}/staged_csv_lines.parquet")
    frames = [
        with_typed(parse_feed_records(feed)),
        classify_lines(current_versions(lines)),
        jobs.conflicting_complaint_numbers(spark, d),
        jobs.complaint_revision_diff(spark, d),
        jobs.report_lag_distribution(spark, d),
        jobs.text_variant_groups(spark, d),
        jobs.land_raw_csv(spark, d),
    ]
    for df in frames:
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan[:500]


def test_batch_filter_reaches_the_scan(spark):
    lines = spark.read.parquet(f"{tables('sf0.001')}/staged_csv_lines.parquet")
    names = ["crime_data/2017|0.csv", "crime_data/2017|1.csv"]
    plan = plan_of(current_versions(lines.where(F.col("batch_name").isin(names))))
    assert "PushedFilters: [In(batch_name," in plan or "PushedFilters: [IsNotNull(batch_name), In(batch_name," in plan


def test_incidents_are_never_sent_whole_to_every_task(spark):
    fact = spark.read.parquet(f"{tables('sf0.001')}/complaint_history.parquet")
    plan = plan_of(near_repeat_pairs(fact))
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan


def test_sample_shuffles_no_rows_below_the_last_bin(spark):
    fact = spark.read.parquet(f"{tables('sf0.001')}/complaint_history.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # any table counts as large
    try:
        plan = plan_of(stratified_quarter_sample(fact))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
