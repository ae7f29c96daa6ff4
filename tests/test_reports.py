"""Every job with a DuckDB statement of its result returns exactly those rows on the odd-row tables."""

from __future__ import annotations

import importlib

import pytest

from blotter import jobs

from .conftest import tables
from .oracle import assert_same

MODULES = [
    "blotter.operators.summaries",
    "blotter.operators.timeseries",
    "blotter.operators.quality",
    "blotter.operators.relational",
    "blotter.operators.runs",
    "blotter.operators.approx",
    "blotter.operators.feed_reports",
    "blotter.sources.feed",
    "blotter.sources.staged_lines",
    "blotter.sources.landing",
    "blotter.operators.near_repeats",
    "blotter.plans.loads",
    "blotter.plans.lake",
    "blotter.plans.restatements",
    "blotter.plans.warehouse",
    "blotter.sinks.single_files",
    "blotter.streaming.feed_streams",
    "blotter.jobs",
]


def statements() -> dict[str, str]:
    out = {}
    for name in MODULES:
        for key, value in vars(importlib.import_module(name)).items():
            job = key[: -len("_SQL")].lower()
            if key.endswith("_SQL") and isinstance(value, str) and hasattr(jobs, job):
                out.setdefault(job, value)
    return out


STATEMENTS = statements()


def test_most_jobs_have_statements():
    assert len(STATEMENTS) >= 60


@pytest.mark.parametrize("job", sorted(STATEMENTS))
def test_job_matches_statement(spark, job):
    d = tables("odd")
    assert_same(getattr(jobs, job)(spark, d), d, STATEMENTS[job])


def test_version_history_matches_brute_force(spark):
    import json

    fields = ("ofns_desc", "ky_cd", "law_cat_cd", "pd_desc", "pd_cd")
    d = tables("odd")

    def blank(v):
        return None if v in (None, "") else v

    base = {}
    for r in spark.read.parquet(f"{d}/complaint_history.parquet").collect():
        if r.cmplnt_num is None:
            continue
        content = tuple(blank(getattr(r, f)) for f in fields)
        order = tuple((x is not None, x or "") for x in content)
        if r.cmplnt_num not in base or order < base[r.cmplnt_num][0]:
            base[r.cmplnt_num] = (order, content)
    deliveries = {}
    for r in spark.read.parquet(f"{d}/complaint_feed.parquet").collect():
        try:
            obj = json.loads(r.record)
        except ValueError:
            continue
        if isinstance(obj, dict) and obj.get("cmplnt_num") is not None:
            deliveries.setdefault(obj["cmplnt_num"], []).append(
                (r.fetched_at, r.fetch_id, tuple(blank(obj.get(f)) for f in fields))
            )
    expected = []
    for num, recs in deliveries.items():
        if num not in base:
            continue
        versions = [(None, base[num][1])]
        for fetched, _, content in sorted(recs):
            if content != versions[-1][1]:
                versions.append((fetched, content))
        for i, (start, content) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            expected.append((num, i + 1, *content, start, end, i + 1 == len(versions)))
    got = [tuple(r) for r in jobs.complaint_version_history(spark, d).collect()]

    def key(t):
        return tuple(str(x) for x in t)

    assert sorted(got, key=key) == sorted(expected, key=key)


def test_forecast_matches_least_squares(spark):
    d = tables("odd")
    fact = spark.read.parquet(f"{d}/complaint_history.parquet")
    counts = {}
    last = 0
    for r in fact.select("addr_pct_cd", "law_cat_cd", "rpt_dt").collect():
        qi = r.rpt_dt.year * 4 + (r.rpt_dt.month - 1) // 3
        last = max(last, qi)
        counts[(r.addr_pct_cd, r.law_cat_cd, qi)] = counts.get((r.addr_pct_cd, r.law_cat_cd, qi), 0) + 1
    first = min(qi for _, _, qi in counts)
    n = last - first + 1
    series = {(p, lvl) for p, lvl, _ in counts}
    got = {(r.addr_pct_cd, r.law_cat_cd): r for r in jobs.complaint_count_forecast(spark, d).collect()}
    assert set(got) == series
    for key in series:
        ys = [counts.get((*key, first + x), 0) for x in range(n)]
        mx, my = (n - 1) / 2, sum(ys) / n
        slope = sum((x - mx) * (y - my) for x, y in enumerate(ys)) / sum((x - mx) ** 2 for x in range(n))
        want = max(0.0, my + slope * (n - mx))
        r = got[key]
        assert abs(r.forecast - want) < 1e-9 and r.last_count == ys[-1]
        assert (r.forecast_year, r.forecast_quarter) == divmod(last + 1, 4)


def test_hotspots_assign_nearest_centre(spark):
    d = tables("odd")
    rows = jobs.spatial_cluster_hotspots(spark, d).collect()
    located = spark.read.parquet(f"{d}/complaint_history.parquet").where("x_coord_cd IS NOT NULL AND y_coord_cd IS NOT NULL")
    assert len(rows) == located.count()
    centres = {}
    for r in rows:
        centres[r.hotspot] = (r.centre_x, r.centre_y)
    for r in rows:
        dist = {k: (r.x_coord_cd - cx) ** 2 + (r.y_coord_cd - cy) ** 2 for k, (cx, cy) in centres.items()}
        assert dist[r.hotspot] <= min(dist.values()) + 1e-6


def test_version_history_buckets_do_not_change_versions(spark):
    from blotter.operators.feed_reports import complaint_version_history

    d = tables("odd")
    feed = spark.read.parquet(f"{d}/complaint_feed.parquet")
    fact = spark.read.parquet(f"{d}/complaint_history.parquet")

    def rows(df):
        return sorted(tuple(str(x) for x in r) for r in df.collect())

    assert rows(complaint_version_history(feed, fact, bucket_seconds=1)) == rows(
        complaint_version_history(feed, fact, bucket_seconds=10**9)
    )
