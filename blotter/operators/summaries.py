"""Count reports over the fact table: the daily summary and the dashboard breakdowns.

Every report here is one or two hash aggregations. Counting is partial on the
map side, so a heavily loaded key (one precinct holds a tenth of all rows)
costs one partial row per task, not a hot reducer. Where a report needs a
total over a group (shares, ranks), the window runs over the already
aggregated counts, which are small. Nulls are key values of their own and
keys compare exactly.

Each ``*_SQL`` constant states the same result as DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import quarters as Q

SUMMARY_KEYS = {"cmplnt_fr_dt": "crime_date", "addr_pct_cd": "precinct", "ofns_desc": "category"}


def daily_precinct_summary(fact: DataFrame) -> DataFrame:
    """Rows per (occurrence start, precinct, offence), over the whole fact table."""
    counts = fact.groupBy(*SUMMARY_KEYS).agg(F.count(F.lit(1)).alias("crime_count"))
    return counts.select(*[F.col(k).alias(v) for k, v in SUMMARY_KEYS.items()], "crime_count")


DAILY_PRECINCT_SUMMARY_SQL = """
SELECT cmplnt_fr_dt AS crime_date, addr_pct_cd AS precinct, ofns_desc AS category,
       count(*) AS crime_count
FROM complaint_history GROUP BY ALL
"""


def monthly_offence_trend(fact: DataFrame) -> DataFrame:
    """Rows per (occurrence month, borough, level of offence)."""
    month = F.trunc(F.col("cmplnt_fr_dt").cast("date"), "month").alias("month")
    return fact.groupBy(month, "boro_nm", "law_cat_cd").agg(F.count(F.lit(1)).alias("crime_count"))


MONTHLY_OFFENCE_TREND_SQL = """
SELECT date_trunc('month', cmplnt_fr_dt)::DATE AS month, boro_nm, law_cat_cd, count(*) AS crime_count
FROM complaint_history GROUP BY ALL
"""


def borough_category_rollup(fact: DataFrame) -> DataFrame:
    """Counts by (borough, level), borough subtotals (level 1) and the grand total (level 2).

    The rollup runs over the pre-aggregated (borough, level) counts, so the
    fact rows are shuffled once and not expanded threefold.
    """
    base = fact.groupBy("boro_nm", "law_cat_cd").agg(F.count(F.lit(1)).alias("n"))
    rolled = base.rollup("boro_nm", "law_cat_cd").agg(
        F.sum("n").alias("crime_count"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "boro_nm", "law_cat_cd", F.col("crime_count").cast("bigint"))


BOROUGH_CATEGORY_ROLLUP_SQL = """
SELECT (CASE GROUPING(boro_nm, law_cat_cd) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END)::INT AS level,
       boro_nm, law_cat_cd, count(*) AS crime_count
FROM complaint_history GROUP BY ROLLUP (boro_nm, law_cat_cd)
"""

HOUR_SHAPE = r"^([01]\d|2[0-3]):\d{2}:\d{2}\z"


def hour_weekday_heatmap(fact: DataFrame) -> DataFrame:
    """Rows per (ISO weekday of occurrence start, hour of its start time)."""
    ok = fact.where(F.col("cmplnt_fr_dt").isNotNull() & F.col("cmplnt_fr_tm").rlike(HOUR_SHAPE))
    weekday = (F.weekday(F.col("cmplnt_fr_dt").cast("date")) + 1).cast("int").alias("weekday")
    hour = F.substring("cmplnt_fr_tm", 1, 2).cast("int").alias("hour")
    return ok.groupBy(weekday, hour).agg(F.count(F.lit(1)).alias("crime_count"))


HOUR_WEEKDAY_HEATMAP_SQL = r"""
SELECT isodow(cmplnt_fr_dt)::INT AS weekday, substr(cmplnt_fr_tm, 1, 2)::INT AS hour,
       count(*) AS crime_count
FROM complaint_history
WHERE cmplnt_fr_dt IS NOT NULL AND regexp_full_match(cmplnt_fr_tm, '([01]\d|2[0-3]):\d{2}:\d{2}')
GROUP BY ALL
"""


def attempted_share_by_offence(fact: DataFrame) -> DataFrame:
    """Attempted, completed and other rows per offence, and the attempted share."""
    a = F.sum(F.when(F.col("crm_atpt_cptd_cd") == "ATTEMPTED", 1).otherwise(0)).alias("attempted")
    c = F.sum(F.when(F.col("crm_atpt_cptd_cd") == "COMPLETED", 1).otherwise(0)).alias("completed")
    g = fact.groupBy("ofns_desc").agg(a, c, F.count(F.lit(1)).alias("n"))
    done = F.col("attempted") + F.col("completed")
    return g.select(
        "ofns_desc",
        F.col("attempted").cast("bigint"),
        F.col("completed").cast("bigint"),
        (F.col("n") - done).cast("bigint").alias("other"),
        F.when(done > 0, F.col("attempted") / done).alias("attempted_share"),
    )


ATTEMPTED_SHARE_BY_OFFENCE_SQL = """
SELECT ofns_desc,
       count(*) FILTER (WHERE crm_atpt_cptd_cd = 'ATTEMPTED') AS attempted,
       count(*) FILTER (WHERE crm_atpt_cptd_cd = 'COMPLETED') AS completed,
       count(*) - attempted - completed AS other,
       CASE WHEN attempted + completed > 0 THEN attempted / (attempted + completed) END AS attempted_share
FROM complaint_history GROUP BY ofns_desc
"""


def premises_mix_by_borough(fact: DataFrame) -> DataFrame:
    """Share of each premises type among a borough's rows."""
    g = fact.groupBy("boro_nm", "prem_typ_desc").agg(F.count(F.lit(1)).alias("crime_count"))
    w = Window.partitionBy("boro_nm")
    return g.withColumn("borough_rows", F.sum("crime_count").over(w).cast("bigint")).withColumn(
        "share", F.col("crime_count") / F.col("borough_rows")
    )


PREMISES_MIX_BY_BOROUGH_SQL = """
SELECT boro_nm, prem_typ_desc, count(*) AS crime_count,
       sum(count(*)) OVER (PARTITION BY boro_nm)::BIGINT AS borough_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY boro_nm) AS share
FROM complaint_history GROUP BY boro_nm, prem_typ_desc
"""


def grid_cell_counts(fact: DataFrame, cell_feet: int = 1000) -> DataFrame:
    """Rows and felonies per (report year, grid cell)."""
    located = fact.where(F.col("x_coord_cd").isNotNull() & F.col("y_coord_cd").isNotNull())
    return located.groupBy(
        Q.report_year(F.col("rpt_dt")).alias("year"),
        F.floor(F.col("x_coord_cd") / cell_feet).cast("bigint").alias("cell_x"),
        F.floor(F.col("y_coord_cd") / cell_feet).cast("bigint").alias("cell_y"),
    ).agg(
        F.count(F.lit(1)).alias("crime_count"),
        F.sum(F.when(F.col("law_cat_cd") == "FELONY", 1).otherwise(0)).cast("bigint").alias("felonies"),
    )


GRID_CELL_COUNTS_SQL = """
SELECT year(rpt_dt)::INT AS year, floor(x_coord_cd / 1000)::BIGINT AS cell_x,
       floor(y_coord_cd / 1000)::BIGINT AS cell_y, count(*) AS crime_count,
       count(*) FILTER (WHERE law_cat_cd = 'FELONY') AS felonies
FROM complaint_history WHERE x_coord_cd IS NOT NULL AND y_coord_cd IS NOT NULL GROUP BY ALL
"""


def precinct_share_of_borough(fact: DataFrame) -> DataFrame:
    """Each precinct's rows as a share of its borough's, per report year."""
    g = fact.groupBy(Q.report_year(F.col("rpt_dt")).alias("year"), "boro_nm", "addr_pct_cd").agg(
        F.count(F.lit(1)).alias("crime_count")
    )
    w = Window.partitionBy("year", "boro_nm")
    return g.withColumn("borough_count", F.sum("crime_count").over(w).cast("bigint")).withColumn(
        "share", F.col("crime_count") / F.col("borough_count")
    )


PRECINCT_SHARE_OF_BOROUGH_SQL = """
SELECT year(rpt_dt)::INT AS year, boro_nm, addr_pct_cd, count(*) AS crime_count,
       sum(count(*)) OVER (PARTITION BY year(rpt_dt), boro_nm)::BIGINT AS borough_count,
       count(*) / sum(count(*)) OVER (PARTITION BY year(rpt_dt), boro_nm) AS share
FROM complaint_history GROUP BY year(rpt_dt), boro_nm, addr_pct_cd
"""


def top_offences_per_borough(fact: DataFrame, top: int = 3) -> DataFrame:
    """The most frequent offences of each borough, ties broken by offence text."""
    g = (
        fact.where(F.col("boro_nm").isNotNull() & F.col("ofns_desc").isNotNull())
        .groupBy("boro_nm", "ofns_desc")
        .agg(F.count(F.lit(1)).alias("crime_count"))
    )
    w = Window.partitionBy("boro_nm").orderBy(F.col("crime_count").desc(), F.col("ofns_desc").asc())
    return (
        g.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("boro_nm", "rank", "ofns_desc", "crime_count")
    )


TOP_OFFENCES_PER_BOROUGH_SQL = """
SELECT boro_nm, rank, ofns_desc, crime_count FROM (
  SELECT boro_nm, ofns_desc, count(*) AS crime_count,
         row_number() OVER (PARTITION BY boro_nm ORDER BY count(*) DESC, ofns_desc COLLATE "C")::INT AS rank
  FROM complaint_history WHERE boro_nm IS NOT NULL AND ofns_desc IS NOT NULL GROUP BY boro_nm, ofns_desc
) WHERE rank <= 3
"""


def report_occurrence_quarter_matrix(fact: DataFrame) -> DataFrame:
    """Rows by report quarter against occurrence quarter, and how many quarters late."""
    r, o = F.col("rpt_dt"), F.col("cmplnt_fr_dt")
    g = fact.groupBy(
        Q.report_year(r).alias("report_year"),
        Q.report_quarter(r).alias("report_quarter"),
        Q.report_year(o).alias("occ_year"),
        Q.report_quarter(o).alias("occ_quarter"),
    ).agg(F.count(F.lit(1)).alias("crime_count"))
    late = (F.col("report_year") * 4 + F.col("report_quarter")) - (F.col("occ_year") * 4 + F.col("occ_quarter"))
    return g.select(
        "report_year", "report_quarter", "occ_year", "occ_quarter", late.cast("int").alias("quarters_late"), "crime_count"
    )


REPORT_OCCURRENCE_QUARTER_MATRIX_SQL = """
SELECT year(rpt_dt)::INT AS report_year, (quarter(rpt_dt) - 1)::INT AS report_quarter,
       year(cmplnt_fr_dt)::INT AS occ_year, (quarter(cmplnt_fr_dt) - 1)::INT AS occ_quarter,
       ((year(rpt_dt) * 4 + quarter(rpt_dt)) - (year(cmplnt_fr_dt) * 4 + quarter(cmplnt_fr_dt)))::INT AS quarters_late,
       count(*) AS crime_count
FROM complaint_history GROUP BY ALL
"""


def year_over_year_offence_change(fact: DataFrame) -> DataFrame:
    """Rows per (occurrence year, offence) against the same offence a year earlier."""
    cur = (
        fact.where(F.col("cmplnt_fr_dt").isNotNull() & F.col("ofns_desc").isNotNull())
        .groupBy(Q.report_year(F.col("cmplnt_fr_dt")).alias("year"), "ofns_desc")
        .agg(F.count(F.lit(1)).alias("crime_count"))
    )
    prior = cur.select((F.col("year") + 1).alias("year"), "ofns_desc", F.col("crime_count").alias("prior_count"))
    j = cur.join(prior, ["year", "ofns_desc"], "left").fillna(0, subset=["prior_count"])
    change = F.col("crime_count") - F.col("prior_count")
    return j.select(
        "year",
        "ofns_desc",
        "crime_count",
        F.col("prior_count").cast("bigint"),
        change.cast("bigint").alias("change"),
        F.when(F.col("prior_count") != 0, change / F.col("prior_count")).alias("pct_change"),
    )


YEAR_OVER_YEAR_OFFENCE_CHANGE_SQL = """
WITH c AS (
  SELECT year(cmplnt_fr_dt)::INT AS year, ofns_desc, count(*) AS crime_count
  FROM complaint_history WHERE cmplnt_fr_dt IS NOT NULL AND ofns_desc IS NOT NULL GROUP BY ALL
)
SELECT c.year, c.ofns_desc, c.crime_count, coalesce(p.crime_count, 0) AS prior_count,
       c.crime_count - coalesce(p.crime_count, 0) AS change,
       CASE WHEN coalesce(p.crime_count, 0) <> 0 THEN (c.crime_count - p.crime_count) / p.crime_count END AS pct_change
FROM c LEFT JOIN c p ON p.year = c.year - 1 AND p.ofns_desc = c.ofns_desc
"""


def normalized_daily_summary(fact: DataFrame) -> DataFrame:
    """Rows per (occurrence day, cleaned precinct, cleaned offence).

    Precinct codes lose outer spaces and leading zeros; offence text is
    trimmed, inner white space made single and upper-cased; blanks are null.
    """
    from blotter.functions.text import normal_form, normal_precinct

    return fact.groupBy(
        F.col("cmplnt_fr_dt").cast("date").alias("crime_day"),
        normal_precinct(F.col("addr_pct_cd")).alias("precinct"),
        normal_form(F.col("ofns_desc")).alias("category"),
    ).agg(F.count(F.lit(1)).alias("crime_count"))


NORMALIZED_DAILY_SUMMARY_SQL = r"""
SELECT cmplnt_fr_dt::DATE AS crime_day,
       CASE WHEN trim(addr_pct_cd) = '' THEN NULL
            WHEN ltrim(trim(addr_pct_cd), '0') = '' THEN '0'
            ELSE ltrim(trim(addr_pct_cd), '0') END AS precinct,
       nullif(upper(trim(regexp_replace(ofns_desc, '\s+', ' ', 'g'))), '') AS category,
       count(*) AS crime_count
FROM complaint_history GROUP BY ALL
"""
