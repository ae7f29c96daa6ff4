"""Reports over fetched feed pages: completeness, overlaps, schema drift, reconciliation, revisions.

Requests and pages are reduced first (one row per page, per request), so the
per-request flags are computed from small tables. Comparisons with the fact
table join on complaint number after both sides are reduced to one row per
number (or per number and quarter); Spark's size statistics and adaptive
execution decide per join whether the smaller side is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.contract import DEFAULT_CONTRACT, Contract
from blotter.functions import quarters as Q
from blotter.functions.json_text import is_json_object, one_object
from blotter.sources.feed import (
    DUCKDB_IS_OBJECT,
    duckdb_any_bad,
    duckdb_parsed,
    duckdb_typed_columns,
    latest_quarter_requests,
    latest_version_per_complaint,
    parse_feed_records,
    with_typed,
)


def page_completeness_check(feed: DataFrame) -> DataFrame:
    """Per paged request: pages and records received, whether it reached its end, short pages inside."""
    req = feed.groupBy("request_id").agg(
        F.mode("dataset", True).alias("dataset"),
        F.mode("where_from", True).alias("where_from"),
        F.mode("where_to", True).alias("where_to"),
        F.mode("page_limit", True).alias("page_limit"),
        F.count(F.lit(1)).alias("records"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    pages = feed.groupBy("request_id", "page_offset").agg(F.count(F.lit(1)).alias("n"))
    per_req = pages.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.max("page_offset").alias("last_offset"),
        F.max_by("n", "page_offset").alias("last_n"),
    )
    inner = (
        pages.join(per_req.select("request_id", "last_offset"), "request_id")
        .join(req.select("request_id", "page_limit"), "request_id")
        .where((F.col("page_offset") != F.col("last_offset")) & (F.col("n") < F.col("page_limit")))
        .select("request_id")
        .distinct()
        .withColumn("short_page_inside", F.lit(True))
    )
    j = req.join(per_req, "request_id").join(inner, "request_id", "left")
    later = F.max("first_fetched_at").over(Window.partitionBy("dataset", "where_from", "where_to"))
    return j.select(
        "request_id",
        "dataset",
        "where_from",
        "where_to",
        "page_limit",
        "pages",
        "records",
        "last_offset",
        (F.col("last_n") < F.col("page_limit")).alias("complete"),
        F.coalesce(F.col("short_page_inside"), F.lit(False)).alias("short_page_inside"),
        "first_fetched_at",
        "last_fetched_at",
        (later > F.col("first_fetched_at")).alias("superseded"),
    )


def page_overlap_records(feed: DataFrame) -> DataFrame:
    """Records a request received more than once, with the pages and fetch ids holding them."""
    g = feed.groupBy("request_id", "record").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_set("page_offset")).alias("page_offsets"),
        F.sort_array(F.collect_list("fetch_id")).alias("fetch_ids"),
    )
    return g.where(F.col("copies") > 1)


PAGE_OVERLAP_RECORDS_SQL = """
SELECT request_id, record, count(*) AS copies,
       list_sort(list_distinct(list(page_offset))) AS page_offsets, list_sort(list(fetch_id)) AS fetch_ids
FROM complaint_feed GROUP BY request_id, record HAVING count(*) > 1
"""


def schema_drift_report(feed: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Top-level keys of fetched objects that the declared schema lacks, per dataset.

    A value counts as nested when it is an object or an array, not text that looks like one.
    """
    declared = F.array(*[F.lit(n) for n in contract.names])
    # Each record is parsed once; the generator keeps later filters from copying the parse.
    parsed = feed.select("dataset", "fetched_at", one_object(F.col("record"), "variant").alias("_kv"))
    objs = (
        parsed.select("dataset", "fetched_at", F.inline(F.array(F.struct(F.col("_kv").alias("kv")))))
        .where(F.col("kv").isNotNull())
        .select("dataset", "fetched_at", F.array_distinct(F.map_keys("kv")).alias("keys"), "kv")
    )
    keys = objs.select(
        "dataset", "fetched_at", "kv", F.explode(F.array_except("keys", declared)).alias("key_name")
    )
    nested = F.schema_of_variant(F.element_at(F.col("kv"), F.col("key_name"))).rlike("^(OBJECT|ARRAY)<")
    return keys.groupBy("dataset", "key_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(nested, 1)).alias("nested_records"),
        F.min("fetched_at").alias("first_fetched_at"),
    )


def feed_fact_reconciliation(feed: DataFrame, fact: DataFrame) -> DataFrame:
    """Per fetched quarter, complaint numbers only in the feed, only in the fact table, or in both."""
    chosen = latest_quarter_requests(feed)
    nums = F.json_tuple(F.col("record"), "cmplnt_num").alias("cmplnt_num")
    feed_side = (
        feed.join(chosen, "request_id")
        .where(is_json_object(F.col("record")))
        .select("report_year", "report_quarter", nums)
        .where(F.col("cmplnt_num").isNotNull() & (F.col("cmplnt_num") != ""))
        .distinct()
        .withColumn("in_feed", F.lit(True))
    )
    r = F.col("rpt_dt")
    fact_side = (
        fact.where(F.col("cmplnt_num").isNotNull())
        .select(Q.report_year(r).alias("report_year"), Q.report_quarter(r).alias("report_quarter"), "cmplnt_num")
        .join(chosen.select("report_year", "report_quarter"), ["report_year", "report_quarter"], "left_semi")
        .distinct()
        .withColumn("in_fact", F.lit(True))
    )
    both = feed_side.join(fact_side, ["report_year", "report_quarter", "cmplnt_num"], "full")
    f, t = F.coalesce(F.col("in_feed"), F.lit(False)), F.coalesce(F.col("in_fact"), F.lit(False))
    counts = both.groupBy("report_year", "report_quarter").agg(
        F.count(F.when(f, 1)).alias("feed_numbers"),
        F.count(F.when(t, 1)).alias("fact_numbers"),
        F.count(F.when(f & ~t, 1)).alias("only_feed"),
        F.count(F.when(t & ~f, 1)).alias("only_fact"),
        F.count(F.when(f & t, 1)).alias("both"),
    )
    zero = F.lit(0).cast("bigint")
    out = chosen.select("report_year", "report_quarter").join(counts, ["report_year", "report_quarter"], "left")
    return out.select(
        "report_year",
        "report_quarter",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("feed_numbers", "fact_numbers", "only_feed", "only_fact", "both")],
    )


def _as_text(c, declared: str):
    if declared == "DATETIME":
        return F.substring(c.cast("string"), 1, 19)
    return c.cast("string")


def latest_feed_versions(feed: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """The newest clean feed version of each complaint number, typed."""
    typed = with_typed(parse_feed_records(feed, contract), contract)
    good = typed.where(F.col("parse_ok") & F.col("bad_column").isNull()).drop("parse_ok", "bad_column")
    return latest_version_per_complaint(good, contract)


def complaint_revision_diff(feed: DataFrame, fact: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Per re-delivered complaint, the declared fields whose typed value changed against the fact rows."""
    latest = latest_feed_versions(feed, contract)
    others = [n for n in contract.names if n != "cmplnt_num"]
    # Only fact rows of re-delivered numbers are reduced to distinct rows.
    hist = (
        fact.where(F.col("cmplnt_num").isNotNull())
        .join(latest.select("cmplnt_num"), "cmplnt_num", "left_semi")
        .select("cmplnt_num", *others)
        .distinct()
    )
    new = latest.select("cmplnt_num", *[F.col(n).alias(f"new_{n}") for n in others])
    j = hist.join(new, "cmplnt_num")
    pairs = F.array(
        *[
            F.struct(
                F.lit(n).alias("column_name"),
                (~F.col(n).eqNullSafe(F.col(f"new_{n}"))).alias("changed"),
                _as_text(F.col(n), t).alias("old_value"),
                _as_text(F.col(f"new_{n}"), t).alias("new_value"),
            )
            for n, t in contract.fields
            if n != "cmplnt_num"
        ]
    )
    changes = j.select("cmplnt_num", F.inline(pairs)).where("changed")
    return changes.groupBy("cmplnt_num", "column_name").agg(
        F.min("old_value").alias("old_value"), F.first("new_value").alias("new_value")
    )


VERSION_FIELDS = ("ofns_desc", "ky_cd", "law_cat_cd", "pd_desc", "pd_cd")


def complaint_version_history(
    feed: DataFrame, fact: DataFrame, fields: tuple[str, ...] = VERSION_FIELDS, bucket_seconds: int = 3600
) -> DataFrame:
    """Versions of each complaint's classification: the fact content, then each changed delivery.

    Only complaints both in the fact table and in the feed are kept. A
    complaint's deliveries are ordered within buckets of ``bucket_seconds`` of
    arrival, and the buckets are linked through one summary row each, so a
    complaint delivered very many times is split over many tasks instead of
    being sorted in one.
    """
    def blank_null(c):
        return F.when(c != F.lit(""), c)

    recs = feed.where(is_json_object(F.col("record"))).select(
        "fetch_id", "fetched_at", F.json_tuple(F.col("record"), "cmplnt_num", *fields).alias("cmplnt_num", *fields)
    ).where(F.col("cmplnt_num").isNotNull())
    recs = recs.select("cmplnt_num", "fetch_id", "fetched_at", *[blank_null(F.col(f)).alias(f) for f in fields])
    base = (
        fact.where(F.col("cmplnt_num").isNotNull())
        .join(recs.select("cmplnt_num").distinct(), "cmplnt_num", "left_semi")
        .groupBy("cmplnt_num")
        .agg(F.min(F.struct(*[blank_null(F.col(f)).alias(f) for f in fields])).alias("c"))
    )
    first = base.select(
        "cmplnt_num",
        F.lit(None).cast("bigint").alias("fetch_id"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        *[F.col(f"c.{f}").alias(f) for f in fields],
    )
    later = recs.join(base.select("cmplnt_num"), "cmplnt_num", "left_semi")
    bucket = F.floor(F.unix_micros(F.col("fetched_at")) / (bucket_seconds * 1_000_000)).cast("bigint")
    seq = first.withColumn("bucket", F.lit(-1).cast("bigint")).unionByName(later.withColumn("bucket", bucket))
    content = F.struct(*fields)
    order = F.struct(F.col("fetched_at"), F.col("fetch_id"))
    keys = ["cmplnt_num", "bucket"]
    in_bucket = Window.partitionBy(*keys).orderBy(F.col("fetched_at").asc_nulls_first(), F.col("fetch_id").asc_nulls_first())
    rows = seq.withColumn("_prev", F.lag(content).over(in_bucket)).withColumn("_rn", F.row_number().over(in_bucket))
    # One summary row per (complaint, bucket) links each bucket to the one before it.
    buckets = seq.groupBy(*keys).agg(
        F.min_by(content, order).alias("_first"), F.max_by(content, order).alias("_last")
    )
    by_bucket = Window.partitionBy("cmplnt_num").orderBy("bucket")
    buckets = buckets.withColumn("_before", F.lag("_last").over(by_bucket)).select(
        *keys, (F.col("_before").isNull() | ~F.col("_first").eqNullSafe(F.col("_before"))).alias("_opens")
    )
    flagged = rows.join(buckets, keys).withColumn(
        "_new", F.when(F.col("_rn") == 1, F.col("_opens")).otherwise(~content.eqNullSafe(F.col("_prev")))
    )
    starts = flagged.where("_new").select("cmplnt_num", "bucket", "fetch_id", "fetched_at", *fields)
    # Version numbers and end times: within a bucket by window, across buckets from per-bucket summaries.
    per_bucket = starts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min_by("fetched_at", F.struct(F.col("fetched_at"), F.col("fetch_id"))).alias("_open_at")
    )
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        *keys,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.lead("_open_at").over(by_bucket).alias("_next_open"),
        F.lead("_n").over(by_bucket).isNull().alias("_last_bucket"),
    )
    within = Window.partitionBy(*keys).orderBy(F.col("fetched_at").asc_nulls_first(), F.col("fetch_id").asc_nulls_first())
    numbered = starts.join(per_bucket, keys).select(
        "cmplnt_num",
        (F.col("_offset") + F.row_number().over(within)).cast("int").alias("version_no"),
        *fields,
        F.col("fetched_at").alias("valid_from"),
        F.coalesce(F.lead("fetched_at").over(within), F.col("_next_open")).alias("valid_to"),
        (F.lead(F.lit(1)).over(within).isNull() & F.col("_last_bucket")).alias("is_current"),
    )
    return numbered


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL.


def _mode_of(col: str) -> str:
    return (
        f"(SELECT request_id, arg_min({col}, (-n, {col})) AS {col} FROM "
        f"(SELECT request_id, {col}, count(*) AS n FROM complaint_feed GROUP BY ALL) GROUP BY request_id)"
    )


PAGE_COMPLETENESS_CHECK_SQL = f"""
WITH ds AS {_mode_of('dataset')}, wf AS {_mode_of('where_from')}, wt AS {_mode_of('where_to')}, pl AS {_mode_of('page_limit')},
r AS (SELECT request_id, count(*) AS records, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
      FROM complaint_feed GROUP BY request_id),
p AS (SELECT request_id, page_offset, count(*) AS n FROM complaint_feed GROUP BY ALL),
pr AS (SELECT request_id, count(*) AS pages, max(page_offset) AS last_offset, arg_max(n, page_offset) AS last_n FROM p GROUP BY request_id),
j AS (
  SELECT r.request_id, ds.dataset, wf.where_from, wt.where_to, pl.page_limit, pr.pages, r.records, pr.last_offset,
         pr.last_n < pl.page_limit AS complete,
         EXISTS (SELECT 1 FROM p WHERE p.request_id = r.request_id AND p.page_offset <> pr.last_offset AND p.n < pl.page_limit) AS short_page_inside,
         r.first_fetched_at, r.last_fetched_at
  FROM r JOIN ds USING (request_id) JOIN wf USING (request_id) JOIN wt USING (request_id) JOIN pl USING (request_id) JOIN pr USING (request_id)
)
SELECT *, EXISTS (SELECT 1 FROM j k WHERE k.dataset = j.dataset AND k.where_from = j.where_from AND k.where_to = j.where_to
                  AND k.first_fetched_at > j.first_fetched_at) AS superseded
FROM j
"""

_CHOSEN_QUARTERS = """
chosen AS (
  SELECT year(where_from::DATE)::INT AS report_year, (quarter(where_from::DATE) - 1)::INT AS report_quarter,
         arg_max(request_id, (last_fetch, request_id)) AS request_id
  FROM (SELECT request_id, where_from, where_to, max(fetched_at) AS last_fetch FROM complaint_feed GROUP BY ALL)
  WHERE where_from::DATE = date_trunc('quarter', where_from::DATE)
    AND where_to::DATE = last_day(date_trunc('quarter', where_from::DATE) + INTERVAL 2 MONTH)
  GROUP BY 1, 2
)"""

FEED_FACT_RECONCILIATION_SQL = f"""
WITH {_CHOSEN_QUARTERS},
f AS (
  SELECT DISTINCT c.report_year, c.report_quarter, n AS num FROM (
    SELECT request_id, CASE WHEN {DUCKDB_IS_OBJECT} THEN json_extract_string(record, '$.cmplnt_num') END AS n FROM complaint_feed
  ) x JOIN chosen c USING (request_id) WHERE n IS NOT NULL AND n <> ''
),
h AS (
  SELECT DISTINCT year(rpt_dt)::INT AS report_year, (quarter(rpt_dt) - 1)::INT AS report_quarter, cmplnt_num AS num
  FROM complaint_history WHERE cmplnt_num IS NOT NULL
),
b AS (
  SELECT coalesce(f.report_year, h.report_year) AS report_year, coalesce(f.report_quarter, h.report_quarter) AS report_quarter,
         f.num IS NOT NULL AS in_feed, h.num IS NOT NULL AS in_fact
  FROM f FULL JOIN h ON f.report_year = h.report_year AND f.report_quarter = h.report_quarter AND f.num = h.num
)
SELECT c.report_year, c.report_quarter,
       count(*) FILTER (WHERE in_feed) AS feed_numbers, count(*) FILTER (WHERE in_fact) AS fact_numbers,
       count(*) FILTER (WHERE in_feed AND NOT in_fact) AS only_feed, count(*) FILTER (WHERE in_fact AND NOT in_feed) AS only_fact,
       count(*) FILTER (WHERE in_feed AND in_fact) AS both
FROM chosen c LEFT JOIN b USING (report_year, report_quarter) GROUP BY 1, 2
"""


def _schema_drift_sql() -> str:
    declared = ", ".join(f"'{n}'" for n in DEFAULT_CONTRACT.names)
    return f"""
WITH o AS (SELECT dataset, fetched_at, record FROM complaint_feed WHERE {DUCKDB_IS_OBJECT}),
k AS (SELECT dataset, fetched_at, record, unnest(list_distinct(json_keys(record))) AS key_name FROM o)
SELECT dataset, key_name, count(*) AS records,
       count(*) FILTER (WHERE json_type(json_extract(record, '$."' || key_name || '"')) IN ('OBJECT', 'ARRAY')) AS nested_records,
       min(fetched_at) AS first_fetched_at
FROM k WHERE key_name NOT IN ({declared}) GROUP BY ALL
"""


SCHEMA_DRIFT_REPORT_SQL = _schema_drift_sql()


def _revision_diff_sql() -> str:
    names = ", ".join(DEFAULT_CONTRACT.names)

    def as_text(n, t):
        return f"strftime({n}, '%Y-%m-%d %H:%M:%S')" if t == "DATETIME" else f"{n}::VARCHAR"

    typed = (
        f"SELECT fetch_id, fetched_at, {duckdb_typed_columns()} FROM ({duckdb_parsed(keep='fetch_id, fetched_at')}) "
        f"WHERE parse_ok AND NOT {duckdb_any_bad()}"
    )
    unions = " UNION ALL ".join(
        f"SELECT h.cmplnt_num, '{n}' AS column_name, {as_text('h.' + n, t)} AS old_value, {as_text('w.' + n, t)} AS new_value "
        f"FROM h JOIN w USING (cmplnt_num) WHERE h.{n} IS DISTINCT FROM w.{n}"
        for n, t in DEFAULT_CONTRACT.fields
        if n != "cmplnt_num"
    )
    return f"""
WITH t AS ({typed}),
w AS (SELECT v.* FROM (SELECT arg_max(struct_pack({names}), (fetched_at, fetch_id)) AS v FROM t WHERE cmplnt_num IS NOT NULL GROUP BY cmplnt_num)),
h AS (SELECT DISTINCT {names} FROM complaint_history WHERE cmplnt_num IS NOT NULL),
d AS ({unions})
SELECT cmplnt_num, column_name, min(old_value) AS old_value, any_value(new_value) AS new_value FROM d GROUP BY 1, 2
"""


COMPLAINT_REVISION_DIFF_SQL = _revision_diff_sql()
