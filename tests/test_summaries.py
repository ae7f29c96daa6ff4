"""Counts over the fact table against their DuckDB statements."""

from __future__ import annotations

import pytest

from blotter import jobs
from blotter.operators import summaries as S

from .conftest import tables
from .oracle import assert_same

CASES = [
    (jobs.monthly_offence_trend, S.MONTHLY_OFFENCE_TREND_SQL),
    (jobs.borough_category_rollup, S.BOROUGH_CATEGORY_ROLLUP_SQL),
    (jobs.hour_weekday_heatmap, S.HOUR_WEEKDAY_HEATMAP_SQL),
    (jobs.attempted_share_by_offence, S.ATTEMPTED_SHARE_BY_OFFENCE_SQL),
    (jobs.premises_mix_by_borough, S.PREMISES_MIX_BY_BOROUGH_SQL),
    (jobs.grid_cell_counts, S.GRID_CELL_COUNTS_SQL),
    (jobs.precinct_share_of_borough, S.PRECINCT_SHARE_OF_BOROUGH_SQL),
    (jobs.top_offences_per_borough, S.TOP_OFFENCES_PER_BOROUGH_SQL),
    (jobs.report_occurrence_quarter_matrix, S.REPORT_OCCURRENCE_QUARTER_MATRIX_SQL),
    (jobs.year_over_year_offence_change, S.YEAR_OVER_YEAR_OFFENCE_CHANGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_summary_matches_sql(spark, scale):
    d = tables(scale)
    assert_same(jobs.daily_precinct_summary(spark, d), d, S.DAILY_PRECINCT_SUMMARY_SQL)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, sql, scale):
    d = tables(scale)
    assert_same(job(spark, d), d, sql)


def test_summary_counts_sum_to_rows(spark):
    d = tables("sf0.01")
    fact = spark.read.parquet(f"{d}/complaint_history.parquet")
    s = S.daily_precinct_summary(fact)
    total = s.agg({"crime_count": "sum"}).first()[0]
    assert total == fact.count()
    assert s.where("crime_count < 1").count() == 0
