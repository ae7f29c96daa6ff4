"""Load-run bookkeeping: which quarter batch each run loads, and how each run date ended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import quarters as Q


def plan_run_batches(runs: DataFrame) -> DataFrame:
    """Per run: the report quarter its run date falls in, the quarter's first and last day, its batch."""
    d = F.col("run_date")
    return runs.select(
        "run_id",
        "run_date",
        Q.report_year(d).alias("report_year"),
        Q.report_quarter(d).alias("report_quarter"),
        Q.quarter_start(d).alias("quarter_start"),
        Q.quarter_end(d).alias("quarter_end"),
        Q.batch_name(Q.report_year(d), Q.report_quarter(d)).alias("batch_name"),
    )


PLAN_RUN_BATCHES_SQL = """
SELECT run_id, run_date, year(run_date)::INT AS report_year, ((month(run_date) - 1) // 3)::INT AS report_quarter,
       date_trunc('quarter', run_date)::DATE AS quarter_start,
       last_day(date_trunc('quarter', run_date) + INTERVAL 2 MONTH) AS quarter_end,
       'crime_data/' || year(run_date) || '|' || ((month(run_date) - 1) // 3) || '.csv' AS batch_name
FROM ingest_runs
"""


def run_history_status(runs: DataFrame) -> DataFrame:
    """Per run date: attempts, the final attempt's state and mode, success, time spent, batch."""
    order = F.struct("attempt", "run_id")
    secs = F.when(
        F.col("ended_at").isNotNull(), F.unix_timestamp("ended_at") - F.unix_timestamp("started_at")
    )
    g = runs.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("state", order).alias("final_state"),
        F.max_by("write_mode", order).alias("final_write_mode"),
        F.max(F.col("state") == "success").alias("succeeded"),
        F.coalesce(F.sum(secs), F.lit(0)).cast("bigint").alias("total_seconds"),
    )
    d = F.col("run_date")
    return g.withColumn("batch_name", Q.batch_name(Q.report_year(d), Q.report_quarter(d)))


RUN_HISTORY_STATUS_SQL = """
SELECT run_date, count(*) AS attempts, arg_max(state, (attempt, run_id)) AS final_state,
       arg_max(write_mode, (attempt, run_id)) AS final_write_mode, bool_or(state = 'success') AS succeeded,
       coalesce(sum(epoch(ended_at)::BIGINT - epoch(started_at)::BIGINT) FILTER (WHERE ended_at IS NOT NULL), 0)::BIGINT AS total_seconds,
       'crime_data/' || year(run_date) || '|' || ((month(run_date) - 1) // 3) || '.csv' AS batch_name
FROM ingest_runs GROUP BY run_date
"""
