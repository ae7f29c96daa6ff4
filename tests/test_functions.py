"""Quarter expressions, typing rules, CSV splitting and JSON parsing on small invented inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.functions import quarters as Q
from blotter.functions.csv_text import csv_fields
from blotter.functions.text import normal_form, normal_precinct
from blotter.functions.typed_values import is_bad, typed_value
from blotter.operators import relational as R
from blotter.sources.feed import parse_feed_records

from .rows import GOLDEN, fact_rows, feed_frame


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


@pytest.mark.parametrize(
    "day,year,quarter,start,end,batch",
    [
        ("2015-01-01", 2015, 0, "2015-01-01", "2015-03-31", "crime_data/2015|0.csv"),
        ("2015-03-31", 2015, 0, "2015-01-01", "2015-03-31", "crime_data/2015|0.csv"),
        ("2015-04-01", 2015, 1, "2015-04-01", "2015-06-30", "crime_data/2015|1.csv"),
        ("2016-02-29", 2016, 0, "2016-01-01", "2016-03-31", "crime_data/2016|0.csv"),
        ("2019-12-31", 2019, 3, "2019-10-01", "2019-12-31", "crime_data/2019|3.csv"),
        ("2020-09-30", 2020, 2, "2020-07-01", "2020-09-30", "crime_data/2020|2.csv"),
    ],
)
def test_quarter_expressions(spark, day, year, quarter, start, end, batch):
    df = one_column(spark, [day]).select(F.col("v").cast("timestamp_ntz").alias("d"))
    r = df.select(
        Q.report_year(F.col("d")),
        Q.report_quarter(F.col("d")),
        Q.quarter_start(F.col("d")),
        Q.quarter_end(F.col("d")),
        Q.batch_name(Q.report_year(F.col("d")), Q.report_quarter(F.col("d"))),
    ).first()
    assert tuple(r) == (year, quarter, dt.date.fromisoformat(start), dt.date.fromisoformat(end), batch)
    assert Q.quarter_of(dt.date.fromisoformat(day)) == (year, quarter)


def test_null_date_gives_null_batch(spark):
    df = one_column(spark, [None], "timestamp_ntz")
    assert df.select(Q.batch_name(Q.report_year(F.col("v")), Q.report_quarter(F.col("v")))).first()[0] is None


def test_backfill_range_has_21_quarters():
    qs = Q.quarters_between(dt.date(2015, 1, 1), dt.date(2020, 2, 1))
    assert len(qs) == 21 and qs[0] == (2015, 0) and qs[-1] == (2020, 0)


@pytest.mark.parametrize(
    "declared,text,bad",
    [
        ("DATETIME", "2015-01-01", False),
        ("DATETIME", "2015-01-01T10:00:00.000", False),
        ("DATETIME", "2015-01-01 10:00:00", False),
        ("DATETIME", "2016-02-29T00:00:00", False),
        ("DATETIME", "2015-02-30", True),
        ("DATETIME", "2015", True),
        ("DATETIME", "2015-01-01T10:00:00+01:00", True),
        ("DATETIME", "2015-01-01T25:00:00", True),
        ("INTEGER", "-12", False),
        ("INTEGER", "abc", True),
        ("INTEGER", "12.0", True),
        ("INTEGER", "99999999999999999999", True),
        ("FLOAT", "-73.95", False),
        ("FLOAT", "40", False),
        ("FLOAT", "abc", True),
        ("TIME", "23:59:59", False),
        ("TIME", "09:30:00.5", False),
        ("TIME", "25:00:00", True),
        ("TIME", "9:30", True),
        ("STRING", "anything at all", False),
        ("INTEGER", "", False),
    ],
)
def test_typing_rules(spark, declared, text, bad):
    df = one_column(spark, [text])
    assert df.select(is_bad(F.col("v"), declared)).first()[0] is bad


def test_empty_text_is_null(spark):
    df = one_column(spark, ["", None])
    for declared in ("DATETIME", "INTEGER", "FLOAT", "TIME", "STRING"):
        assert [r[0] for r in df.select(typed_value(F.col("v"), declared)).collect()] == [None, None]


def test_datetime_keeps_wall_clock(spark):
    df = one_column(spark, ["2015-03-08T02:30:00"])
    got = df.select(typed_value(F.col("v"), "DATETIME")).first()[0]
    assert got == dt.datetime(2015, 3, 8, 2, 30)


def test_csv_fields(spark):
    # Made-up lines for the test: quotes, commas, empty and outer-space fields.
    lines = ['a,b', ',', '', '"x,y",z', 'a,"b ""q"", c",,', ' a , b ', '"",x']
    got = [r[0] for r in one_column(spark, lines).select(csv_fields(F.col("v"))).collect()]
    assert got == [
        ["a", "b"],
        [None, None],
        [None],
        ["x,y", "z"],
        ["a", 'b "q", c', None, None],
        [" a ", " b "],
        [None, "x"],
    ]


def test_long_quoted_field(spark):
    value = "word, " * 5000
    got = one_column(spark, [f'"{value}",tail']).select(csv_fields(F.col("v"))).first()[0]
    assert got == [value, "tail"]


def test_parse_feed_records(spark):
    # Made-up records: escaped and plain non-ASCII, nested undeclared key, truncated text.
    feed = feed_frame(
        spark,
        [
            {"record": '{"cmplnt_num": "1", "boro_nm": "caf\\u00e9", "extra": {"a": "b"}}'},
            {"record": '{"cmplnt_num": "2", "boro_nm": "café", "ofns_desc": ""}'},
            {"record": '{"cmplnt_num": "3", '},
            {"record": '[1, 2]'},
            {"record": '{"CMPLNT_NUM": "4"}'},
        ],
    )
    rows = parse_feed_records(feed).orderBy("fetch_id").collect()
    assert [r.parse_ok for r in rows] == [True, True, False, False, True]
    assert rows[0].boro_nm == rows[1].boro_nm == "café"
    assert rows[1].ofns_desc == ""
    assert rows[2].cmplnt_num is None and rows[4].cmplnt_num is None


def test_normal_forms(spark):
    df = one_column(spark, ["  theft   of\tservices ", "043", "000", "  ", None])
    got = df.select(normal_form(F.col("v")), normal_precinct(F.col("v"))).collect()
    assert got[0][0] == "THEFT OF SERVICES"
    assert got[1][1] == "43" and got[2][1] == "0"
    assert got[3] == (None, None) and got[4] == (None, None)


def test_filter_report_range_golden(spark):
    fact = fact_rows(spark, GOLDEN)
    kept = R.filter_report_range(fact, "2015-01-01", "2015-03-31")
    assert sorted(r.cmplnt_num for r in kept.collect()) == ["1", "1", "2"]


def test_project_contract_missing_column(spark):
    df = fact_rows(spark, GOLDEN).drop("boro_nm")
    with pytest.raises(ValueError, match="boro_nm"):
        R.project_contract(df)


def test_cast_contract_fails_on_bad_value(spark):
    from pyspark.errors import PySparkException

    df = fact_rows(spark, GOLDEN[:1]).select(*[F.col(c).cast("string").alias(c) for c in fact_rows(spark, GOLDEN[:1]).columns])
    bad = df.withColumn("x_coord_cd", F.lit("12.0"))
    with pytest.raises((PySparkException, Exception), match="x_coord_cd"):
        R.cast_contract(bad).collect()


def test_union_pages_fills_missing(spark):
    a = spark.createDataFrame([("1", "B")], "cmplnt_num string, boro_nm string")
    b = spark.createDataFrame([("2", "T")], "cmplnt_num string, ofns_desc string")
    rows = sorted(R.union_pages([a, b]).collect())
    assert rows[0].ofns_desc is None and rows[1].boro_nm is None


def test_classifier_held_out_accuracy(spark):
    from blotter.operators.learning import law_category_classifier

    from .conftest import tables

    fact = spark.read.parquet(f"{tables('odd')}/complaint_history.parquet")
    out = law_category_classifier(fact)
    test_rows = fact.where("law_cat_cd IS NOT NULL AND cmplnt_num RLIKE '[01]$'").count()
    rows = out.collect()
    assert len(rows) == test_rows
    assert sum(r.law_cat_cd == r.predicted for r in rows) >= 0.95 * len(rows)


def test_sample_bounds_and_repeatability(spark):
    import math

    from blotter.operators.sampling import stratified_quarter_sample

    from .conftest import tables

    fact = spark.read.parquet(f"{tables('sf0.01')}/complaint_history.parquet")
    a = stratified_quarter_sample(fact, 0.01, seed=5)
    b = stratified_quarter_sample(fact, 0.01, seed=5)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    n = {(r[0], r[1]): r[2] for r in fact.groupBy(F.year("rpt_dt"), F.quarter("rpt_dt") - 1).count().collect()}
    k = {(r[0], r[1]): r[2] for r in a.groupBy("report_year", "report_quarter").count().collect()}
    assert set(k) == set(n)
    for q, rows in n.items():
        assert abs(k[q] - 0.01 * rows) <= 3 * math.sqrt(0.01 * rows) + 1


def test_approx_distinct_within_bound(spark):
    from blotter.operators.approx import approx_distinct_complaints

    from .conftest import tables

    fact = spark.read.parquet(f"{tables('sf0.01')}/complaint_history.parquet")
    got = approx_distinct_complaints(fact)
    exact = (
        fact.where("cmplnt_num IS NOT NULL")
        .groupBy("addr_pct_cd", F.trunc(F.col("rpt_dt").cast("date"), "month").alias("month"))
        .agg(F.count_distinct("cmplnt_num").alias("exact"))
    )
    j = got.join(exact, [got.addr_pct_cd.eqNullSafe(exact.addr_pct_cd), got.month == exact.month])
    for r in j.select("approx_complaints", "exact").collect():
        assert abs(r.approx_complaints - r.exact) <= max(2, 0.05 * r.exact)


def test_lag_quantiles_within_rank_bound(spark):
    import math

    from blotter.operators.approx import approx_report_lag_quantiles

    from .conftest import tables

    fact = spark.read.parquet(f"{tables('odd')}/complaint_history.parquet")
    lag = F.datediff(F.col("rpt_dt").cast("date"), F.col("cmplnt_fr_dt").cast("date"))
    groups = {}
    for r in fact.where("cmplnt_fr_dt IS NOT NULL AND addr_pct_cd IS NOT NULL").select("addr_pct_cd", lag.alias("l")).collect():
        groups.setdefault(r.addr_pct_cd, []).append(r.l)
    for r in approx_report_lag_quantiles(fact).collect():
        vals = sorted(groups[r.addr_pct_cd])
        slack = math.ceil(0.01 * len(vals))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vals))
            lo, hi = max(1, target - slack), min(len(vals), target + slack)
            assert v in vals[lo - 1 : hi]


def test_hot_cells_match_brute_force(spark):
    from blotter.operators.spatial import hot_cell_components

    from .conftest import tables

    fact = spark.read.parquet(f"{tables('odd')}/complaint_history.parquet")
    got = {(r.cell_x, r.cell_y): r.component_id for r in hot_cell_components(fact, threshold=3).collect()}
    counts = {}
    for r in fact.where("x_coord_cd IS NOT NULL AND y_coord_cd IS NOT NULL").select("x_coord_cd", "y_coord_cd").collect():
        c = (r.x_coord_cd // 1000, r.y_coord_cd // 1000)
        counts[c] = counts.get(c, 0) + 1
    hot = {c for c, n in counts.items() if n >= 3}
    assert set(got) == hot
    seen, expected = set(), {}
    for c in sorted(hot):
        if c in seen:
            continue
        comp, todo = set(), [c]
        while todo:
            x, y = todo.pop()
            if (x, y) in comp:
                continue
            comp.add((x, y))
            todo += [(x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (x + dx, y + dy) in hot]
        cid = min(x * 1000000 + y for x, y in comp)
        for m in comp:
            expected[m] = cid
        seen |= comp
    assert got == expected
