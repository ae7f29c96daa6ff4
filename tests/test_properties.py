"""Properties: CSV lines split back into the fields they were written from; counts sum to rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions.csv_text import csv_fields
from blotter.operators.summaries import daily_precinct_summary

from .rows import GOLDEN, csv_line, fact_rows

# Made-up field texts: commas, quotes, outer spaces, non-ASCII, but no line ends.
FIELD = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"é\'x1')), max_size=12))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=20))
def test_csv_lines_round_trip(spark, rows):
    lines = [csv_line(r) for r in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = [r.f for r in df.select("i", csv_fields(F.col("line")).alias("f")).orderBy("i").collect()]
    want = [[None if v in (None, "") else v for v in r] for r in rows]
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=len(GOLDEN) - 1), min_size=1, max_size=30))
def test_summary_counts_sum_to_rows(spark, picks):
    fact = fact_rows(spark, [GOLDEN[i] for i in picks])
    s = daily_precinct_summary(fact)
    assert s.agg(F.sum("crime_count")).first()[0] == len(picks)
    assert s.where("crime_count < 1").count() == 0
