"""Data-quality reports on the fact table: repeats, conflicts, gaps, bad dates and places, text variants.

Row identity is all 21 declared columns, null equal to null, which is exactly
how a hash aggregation groups. Reports that need per-key detail (differing
columns, borough lists) first reduce to distinct values per key, then build
the small per-key lists, so no key's raw rows are gathered in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.contract import DEFAULT_CONTRACT, Contract
from blotter.functions import quarters as Q
from blotter.functions.text import is_blank, normal_form


def dedupe_history_rows(fact: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """One row per distinct fact row, with ``copies`` = how often it occurs."""
    return fact.groupBy(*contract.names).agg(F.count(F.lit(1)).alias("copies"))


DEDUPE_HISTORY_ROWS_SQL = """
SELECT *, count(*) AS copies FROM complaint_history GROUP BY ALL
"""


def duplicate_load_report(fact: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Per report quarter: rows, distinct rows, extra copies and their share."""
    distinct = dedupe_history_rows(fact, contract)
    r = F.col("rpt_dt")
    g = distinct.groupBy(
        Q.report_year(r).alias("report_year"), Q.report_quarter(r).alias("report_quarter")
    ).agg(F.sum("copies").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
    extra = F.col("row_count") - F.col("distinct_rows")
    return g.withColumn("extra_copies", extra).withColumn("repeated_share", extra / F.col("row_count"))


DUPLICATE_LOAD_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM complaint_history GROUP BY ALL)
SELECT year(rpt_dt)::INT AS report_year, (quarter(rpt_dt) - 1)::INT AS report_quarter,
       sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
       (sum(copies) - count(*))::BIGINT AS extra_copies, (sum(copies) - count(*)) / sum(copies) AS repeated_share
FROM d GROUP BY ALL
"""


def conflicting_complaint_numbers(fact: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Complaint numbers carried by fact rows that differ in content.

    Numbers on a single row are set aside first by a one-column count. A
    column differs when its distinct rows hold two non-null values or a null
    and a value; this is found from min, max and null counts, which aggregate
    partially, so a number reused by very many rows stays cheap.
    """
    keyed = fact.where(F.col("cmplnt_num").isNotNull())
    # Only numbers carried by two or more rows can conflict; finding them needs one column.
    reused = keyed.groupBy("cmplnt_num").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("cmplnt_num")
    distinct = dedupe_history_rows(keyed.join(reused, "cmplnt_num", "left_semi"), contract)
    aggs = [
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").cast("bigint").alias("rows"),
        F.min("rpt_dt").alias("first_rpt_dt"),
        F.max("rpt_dt").alias("last_rpt_dt"),
    ]
    others = [n for n in contract.names if n != "cmplnt_num"]
    for n in others:
        c = F.col(n)
        aggs += [
            F.min(c).alias(f"_min_{n}"),
            F.max(c).alias(f"_max_{n}"),
            F.count(c).alias(f"_nn_{n}"),
        ]
    g = distinct.groupBy("cmplnt_num").agg(*aggs).where(F.col("versions") > 1)
    flags = []
    for n in sorted(others):
        nn = F.col(f"_nn_{n}")
        differs = (F.col(f"_min_{n}") != F.col(f"_max_{n}")) | ((nn > 0) & (nn < F.col("versions")))
        flags.append(F.when(differs, F.lit(n)))
    differing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return g.select(
        "cmplnt_num", "rows", "versions", "first_rpt_dt", "last_rpt_dt", differing.alias("differing_columns")
    )


def null_profile(fact: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Per report year and declared column: nulls, blank texts and the null share.

    One aggregation computes every column's counts per year; the small result
    is then unpivoted to one row per column.
    """
    text = set(contract.text_columns())
    year = Q.report_year(F.col("rpt_dt")).alias("report_year")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for n in contract.names:
        aggs.append(F.count(F.when(F.col(n).isNull(), 1)).alias(f"nulls_{n}"))
        if n in text:
            aggs.append(F.count(F.when(is_blank(F.col(n)), 1)).alias(f"blanks_{n}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"blanks_{n}"))
    wide = fact.groupBy(year).agg(*aggs)
    items = F.array(
        *[
            F.struct(
                F.lit(n).alias("column_name"),
                F.col(f"nulls_{n}").cast("bigint").alias("nulls"),
                F.col(f"blanks_{n}").cast("bigint").alias("blanks"),
            )
            for n in contract.names
        ]
    )
    long = wide.select("report_year", "rows", F.inline(items))
    return long.select(
        "report_year", "column_name", "rows", "nulls", "blanks", (F.col("nulls") / F.col("rows")).alias("null_share")
    )


def coordinate_outliers(
    fact: DataFrame,
    lat_range: tuple[float, float] = (40.40, 41.00),
    lon_range: tuple[float, float] = (-74.35, -73.60),
    x_range: tuple[int, int] = (900000, 1075000),
    y_range: tuple[int, int] = (110000, 280000),
    tolerance: float = 0.01,
) -> DataFrame:
    """Fact rows whose location is missing, out of the service area, or inconsistent.

    The grid-to-degree check uses a linear approximation of the state-plane
    grid: latitude 40.49 at y 120000 rising 1 degree per 364000 feet, and
    longitude -74.26 at x 910000 rising 1 degree per 275000 feet.
    """
    lat, lon, x, y = (F.col(c) for c in ("latitude", "longitude", "x_coord_cd", "y_coord_cd"))
    present = lat.isNotNull() & lon.isNotNull() & x.isNotNull() & y.isNotNull()
    missing = ~present
    lat_lon_out = ~lat.between(*lat_range) | ~lon.between(*lon_range)
    grid_out = ~x.between(*x_range) | ~y.between(*y_range)
    lat_est = F.lit(40.49) + (y - 120000) / 364000.0
    lon_est = F.lit(-74.26) + (x - 910000) / 275000.0
    mismatch = present & ((F.abs(lat - lat_est) > tolerance) | (F.abs(lon - lon_est) > tolerance))
    problems = F.filter(
        F.array(
            F.when(grid_out, F.lit("grid_out")),
            F.when(lat_lon_out, F.lit("lat_lon_out")),
            F.when(mismatch, F.lit("mismatch")),
            F.when(missing, F.lit("missing")),
        ),
        lambda p: p.isNotNull(),
    )
    out = fact.select(
        "cmplnt_num", "rpt_dt", "addr_pct_cd", "latitude", "longitude", "x_coord_cd", "y_coord_cd",
        problems.alias("problems"),
    )
    return out.where(F.size("problems") > 0)


COORDINATE_OUTLIERS_SQL = """
SELECT cmplnt_num, rpt_dt, addr_pct_cd, latitude, longitude, x_coord_cd, y_coord_cd, problems FROM (
  SELECT *, list_filter([
      CASE WHEN coalesce(NOT (x_coord_cd BETWEEN 900000 AND 1075000) OR NOT (y_coord_cd BETWEEN 110000 AND 280000), false) THEN 'grid_out' END,
      CASE WHEN coalesce(NOT (latitude BETWEEN 40.40 AND 41.00) OR NOT (longitude BETWEEN -74.35 AND -73.60), false) THEN 'lat_lon_out' END,
      CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND x_coord_cd IS NOT NULL AND y_coord_cd IS NOT NULL
            AND (abs(latitude - (40.49 + (y_coord_cd - 120000) / 364000)) > 0.01
                 OR abs(longitude - (-74.26 + (x_coord_cd - 910000) / 275000)) > 0.01) THEN 'mismatch' END,
      CASE WHEN latitude IS NULL OR longitude IS NULL OR x_coord_cd IS NULL OR y_coord_cd IS NULL THEN 'missing' END
  ], lambda p: p IS NOT NULL) AS problems
  FROM complaint_history
) WHERE len(problems) > 0
"""


def date_sanity_report(fact: DataFrame, very_old: str = "1950-01-01", late_days: int = 365) -> DataFrame:
    """Per report year, rows with implausible dates; a comparison with a null is not counted."""
    fr, to, rpt = F.col("cmplnt_fr_dt"), F.col("cmplnt_to_dt"), F.col("rpt_dt")

    def n(cond):
        return F.count(F.when(cond, 1))

    return fact.groupBy(Q.report_year(rpt).alias("report_year")).agg(
        F.count(F.lit(1)).alias("rows"),
        n(fr.isNull()).alias("missing_start"),
        n(fr > rpt).alias("start_after_report"),
        n(to < fr).alias("end_before_start"),
        n(fr < Q.ntz(very_old)).alias("very_old_start"),
        n(fr < rpt - F.make_dt_interval(F.lit(late_days))).alias("late_over_year"),
        n(rpt != rpt.cast("date").cast("timestamp_ntz")).alias("report_not_midnight"),
    )


DATE_SANITY_REPORT_SQL = """
SELECT year(rpt_dt)::INT AS report_year, count(*) AS rows,
       count(*) FILTER (WHERE cmplnt_fr_dt IS NULL) AS missing_start,
       count(*) FILTER (WHERE cmplnt_fr_dt > rpt_dt) AS start_after_report,
       count(*) FILTER (WHERE cmplnt_to_dt < cmplnt_fr_dt) AS end_before_start,
       count(*) FILTER (WHERE cmplnt_fr_dt < TIMESTAMP '1950-01-01') AS very_old_start,
       count(*) FILTER (WHERE cmplnt_fr_dt < rpt_dt - INTERVAL 365 DAY) AS late_over_year,
       count(*) FILTER (WHERE rpt_dt <> rpt_dt::DATE::TIMESTAMP) AS report_not_midnight
FROM complaint_history GROUP BY ALL
"""

VARIANT_COLUMNS = ("ofns_desc", "prem_typ_desc", "boro_nm", "pd_desc")


def text_variant_groups(fact: DataFrame, columns: tuple[str, ...] = VARIANT_COLUMNS) -> DataFrame:
    """Values of key text columns that differ only by case or white space.

    The table is scanned once: each row contributes one (column, value) pair
    per column, counted with a partial aggregation.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    values = (
        fact.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    g = values.groupBy("column_name", normal_form(F.col("value"), blank_as_null=False).alias("normal_form")).agg(
        F.sort_array(F.collect_list("value")).alias("variants"), F.sum("n").cast("bigint").alias("rows")
    )
    return g.where(F.size("variants") > 1)


def offence_code_consistency(fact: DataFrame) -> DataFrame:
    """Per offence code, its descriptions and levels, and whether each is unique."""
    pairs = (
        fact.where(F.col("ky_cd").isNotNull())
        .groupBy("ky_cd", "ofns_desc", "law_cat_cd")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    g = pairs.groupBy("ky_cd").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sort_array(F.collect_set("ofns_desc")).alias("descriptions"),
        F.sort_array(F.collect_set("law_cat_cd")).alias("levels"),
    )
    return g.withColumn("consistent", (F.size("descriptions") <= 1) & (F.size("levels") <= 1))


def precinct_borough_conflicts(fact: DataFrame) -> DataFrame:
    """Precinct codes filed under two or more boroughs, with the main borough and its share."""
    pairs = (
        fact.where(F.col("addr_pct_cd").isNotNull() & F.col("boro_nm").isNotNull())
        .groupBy("addr_pct_cd", "boro_nm")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    g = pairs.groupBy("addr_pct_cd").agg(
        F.sort_array(F.collect_list("boro_nm")).alias("boroughs"),
        F.sum("n").cast("bigint").alias("rows"),
        F.min_by("boro_nm", F.struct(-F.col("n"), F.col("boro_nm"))).alias("main_borough"),
        F.max("n").alias("main_rows"),
    )
    return g.where(F.size("boroughs") >= 2).select(
        "addr_pct_cd", "boroughs", "rows", "main_borough", (F.col("main_rows") / F.col("rows")).alias("main_share")
    )


def quarter_row_counts(fact: DataFrame) -> DataFrame:
    """Rows and distinct complaint numbers per report quarter, with its lake batch."""
    r = F.col("rpt_dt")
    g = fact.groupBy(Q.report_year(r).alias("report_year"), Q.report_quarter(r).alias("report_quarter")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("cmplnt_num").alias("distinct_complaints")
    )
    return g.select(
        "report_year",
        "report_quarter",
        Q.batch_name(F.col("report_year"), F.col("report_quarter")).alias("batch_name"),
        "row_count",
        "distinct_complaints",
    )


QUARTER_ROW_COUNTS_SQL = """
SELECT year(rpt_dt)::INT AS report_year, (quarter(rpt_dt) - 1)::INT AS report_quarter,
       'crime_data/' || year(rpt_dt) || '|' || (quarter(rpt_dt) - 1) || '.csv' AS batch_name,
       count(*) AS row_count, count(DISTINCT cmplnt_num) AS distinct_complaints
FROM complaint_history GROUP BY ALL
"""


def missing_quarter_check(
    spark: SparkSession, fact: DataFrame, first: dt.date | str = "2015-01-01", last: dt.date | str = "2020-02-01"
) -> DataFrame:
    """Every quarter of a range with its fact row count, empty quarters included."""
    lo = Q.quarter_of(Q.as_date(first))
    hi = Q.quarter_of(Q.as_date(last))
    idx = spark.range(lo[0] * 4 + lo[1], hi[0] * 4 + hi[1] + 1).select(
        (F.col("id") / 4).cast("int").alias("report_year"), (F.col("id") % 4).cast("int").alias("report_quarter")
    )
    r = F.col("rpt_dt")
    counts = (
        fact.where(Q.in_quarter_range(r, lo, hi))
        .groupBy(Q.report_year(r).alias("report_year"), Q.report_quarter(r).alias("report_quarter"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    j = idx.join(counts, ["report_year", "report_quarter"], "left")
    n = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    return j.select(
        "report_year",
        "report_quarter",
        Q.batch_name(F.col("report_year"), F.col("report_quarter")).alias("batch_name"),
        n.alias("row_count"),
        (n == 0).alias("empty"),
    )


MISSING_QUARTER_CHECK_SQL = """
WITH q AS (
  SELECT (i // 4)::INT AS report_year, (i % 4)::INT AS report_quarter
  FROM range(2015 * 4 + 0, 2020 * 4 + 0 + 1) t(i)
), c AS (
  SELECT year(rpt_dt)::INT AS report_year, (quarter(rpt_dt) - 1)::INT AS report_quarter, count(*) AS n
  FROM complaint_history WHERE rpt_dt >= TIMESTAMP '2015-01-01' AND rpt_dt < TIMESTAMP '2020-04-01' GROUP BY ALL
)
SELECT q.report_year, q.report_quarter,
       'crime_data/' || q.report_year || '|' || q.report_quarter || '.csv' AS batch_name,
       coalesce(c.n, 0)::BIGINT AS row_count, coalesce(c.n, 0) = 0 AS empty
FROM q LEFT JOIN c USING (report_year, report_quarter)
"""


def _null_profile_sql() -> str:
    parts = []
    for n, t in DEFAULT_CONTRACT.fields:
        blank = f"count(*) FILTER (WHERE regexp_full_match({n}, '\\s*'))" if t in ("STRING", "TIME") else "0"
        parts.append(
            f"SELECT year(rpt_dt)::INT AS report_year, '{n}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {n} IS NULL) AS nulls, ({blank})::BIGINT AS blanks, "
            f"count(*) FILTER (WHERE {n} IS NULL) / count(*) AS null_share FROM complaint_history GROUP BY 1"
        )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()


def _conflicting_sql() -> str:
    others = sorted(n for n in DEFAULT_CONTRACT.names if n != "cmplnt_num")
    flags = ", ".join(
        f"CASE WHEN count(DISTINCT {n}) + (CASE WHEN count({n}) < count(*) THEN 1 ELSE 0 END) > 1 THEN '{n}' END"
        for n in others
    )
    return f"""
WITH d AS (SELECT *, count(*) AS c FROM complaint_history WHERE cmplnt_num IS NOT NULL GROUP BY ALL)
SELECT cmplnt_num, sum(c)::BIGINT AS rows, count(*) AS versions, min(rpt_dt) AS first_rpt_dt, max(rpt_dt) AS last_rpt_dt,
       list_filter([{flags}], lambda x: x IS NOT NULL) AS differing_columns
FROM d GROUP BY cmplnt_num HAVING count(*) > 1
"""


CONFLICTING_COMPLAINT_NUMBERS_SQL = _conflicting_sql()

TEXT_VARIANT_GROUPS_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM complaint_history WHERE {c} IS NOT NULL" for c in VARIANT_COLUMNS
) + """)
SELECT column_name, upper(trim(regexp_replace(value, '\\s+', ' ', 'g'))) AS normal_form,
       list_sort(list_distinct(list(value))) AS variants, count(*) AS rows
FROM v GROUP BY 1, 2 HAVING count(DISTINCT value) > 1
"""

OFFENCE_CODE_CONSISTENCY_SQL = """
SELECT ky_cd, count(*) AS rows,
       coalesce(list_sort(list_distinct(list(ofns_desc))), []) AS descriptions,
       coalesce(list_sort(list_distinct(list(law_cat_cd))), []) AS levels,
       count(DISTINCT ofns_desc) <= 1 AND count(DISTINCT law_cat_cd) <= 1 AS consistent
FROM complaint_history WHERE ky_cd IS NOT NULL GROUP BY ky_cd
"""

PRECINCT_BOROUGH_CONFLICTS_SQL = """
WITH p AS (
  SELECT addr_pct_cd, boro_nm, count(*) AS n FROM complaint_history
  WHERE addr_pct_cd IS NOT NULL AND boro_nm IS NOT NULL GROUP BY ALL
)
SELECT addr_pct_cd, list_sort(list(boro_nm)) AS boroughs, sum(n)::BIGINT AS rows,
       arg_min(boro_nm, (-n, boro_nm)) AS main_borough, max(n) / sum(n) AS main_share
FROM p GROUP BY addr_pct_cd HAVING count(*) >= 2
"""
