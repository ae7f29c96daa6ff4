"""Day, month and quarter series over the fact table: rolling totals, anomalies, ranks, lags.

Every series is first reduced to one row per (key, day) or (key, lag) with a
partial aggregation; windows then run over those small series, never over
raw fact rows. A precinct that holds a tenth of all rows therefore costs a
few thousand series rows, not a tenth of the table in one task. Exact
percentiles come from a histogram of integer lag days plus a running sum,
which needs no global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import quarters as Q


def _lag_days() -> F.Column:
    return F.datediff(F.col("rpt_dt").cast("date"), F.col("cmplnt_fr_dt").cast("date"))


def rolling_28day_precinct_counts(fact: DataFrame, days: int = 28) -> DataFrame:
    """Rows per (precinct, occurrence day) and the total of the trailing calendar window."""
    daily = (
        fact.where(F.col("cmplnt_fr_dt").isNotNull() & F.col("addr_pct_cd").isNotNull())
        .groupBy("addr_pct_cd", F.col("cmplnt_fr_dt").cast("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("day_count"))
    )
    w = (
        Window.partitionBy("addr_pct_cd")
        .orderBy(F.unix_date(F.col("day")))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.withColumn("rolling_28", F.sum("day_count").over(w).cast("bigint"))


ROLLING_28DAY_PRECINCT_COUNTS_SQL = """
WITH d AS (
  SELECT addr_pct_cd, cmplnt_fr_dt::DATE AS day, count(*) AS day_count
  FROM complaint_history WHERE cmplnt_fr_dt IS NOT NULL AND addr_pct_cd IS NOT NULL GROUP BY ALL
)
SELECT addr_pct_cd, day, day_count,
       sum(day_count) OVER (PARTITION BY addr_pct_cd ORDER BY day
                            RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)::BIGINT AS rolling_28
FROM d
"""


def daily_count_anomalies(fact: DataFrame, days: int = 28, z_limit: float = 3.0) -> DataFrame:
    """Days on which a precinct's reports exceed its previous ``days`` by more than ``z_limit`` sd.

    The calendar of each precinct is filled with zero days between its first
    and last report date; mean and population deviation come from integer
    window sums, so equal days give a deviation of exactly zero.
    """
    daily = (
        fact.where(F.col("addr_pct_cd").isNotNull())
        .groupBy("addr_pct_cd", F.col("rpt_dt").cast("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spans = daily.groupBy("addr_pct_cd").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select(
        "addr_pct_cd", F.explode(F.sequence(F.col("first"), F.col("last"))).alias("day"), "first"
    )
    filled = calendar.join(daily, ["addr_pct_cd", "day"], "left").select(
        "addr_pct_cd", "day", "first", F.coalesce(F.col("n"), F.lit(0)).alias("day_count")
    )
    w = Window.partitionBy("addr_pct_cd").orderBy(F.unix_date(F.col("day"))).rangeBetween(-days, -1)
    s = F.sum("day_count").over(w)
    s2 = F.sum(F.col("day_count") * F.col("day_count")).over(w)
    stats = filled.withColumn("s", s).withColumn("s2", s2)
    spread = F.col("s2") * days - F.col("s") * F.col("s")
    mean = F.col("s") / days
    sd = F.sqrt(spread.cast("double")) / days
    out = (
        stats.where(F.col("day") >= F.date_add(F.col("first"), days))
        .where(spread > 0)
        .select(
            "addr_pct_cd",
            "day",
            F.col("day_count").cast("bigint"),
            mean.alias("baseline_mean"),
            sd.alias("baseline_sd"),
            ((F.col("day_count") - mean) / sd).alias("z"),
        )
    )
    return out.where(F.col("z") > z_limit)


DAILY_COUNT_ANOMALIES_SQL = """
WITH d AS (
  SELECT addr_pct_cd, rpt_dt::DATE AS day, count(*) AS n
  FROM complaint_history WHERE addr_pct_cd IS NOT NULL GROUP BY ALL
), s AS (
  SELECT addr_pct_cd, min(day) AS first, max(day) AS last FROM d GROUP BY ALL
), cal AS (
  SELECT s.addr_pct_cd, g.day::DATE AS day, s.first
  FROM s, LATERAL generate_series(s.first, s.last, INTERVAL 1 DAY) AS g(day)
), f AS (
  SELECT cal.addr_pct_cd, cal.day, cal.first, coalesce(d.n, 0) AS day_count
  FROM cal LEFT JOIN d ON d.addr_pct_cd = cal.addr_pct_cd AND d.day = cal.day
), w AS (
  SELECT *, sum(day_count) OVER win AS s1, sum(day_count * day_count) OVER win AS s2
  FROM f WINDOW win AS (PARTITION BY addr_pct_cd ORDER BY day
                        RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT addr_pct_cd, day, day_count::BIGINT AS day_count, s1 / 28 AS baseline_mean,
       sqrt((s2 * 28 - s1 * s1)::DOUBLE) / 28 AS baseline_sd,
       (day_count - s1 / 28) / (sqrt((s2 * 28 - s1 * s1)::DOUBLE) / 28) AS z
FROM w
WHERE day >= first + 28 AND s2 * 28 - s1 * s1 > 0
  AND (day_count - s1 / 28) / (sqrt((s2 * 28 - s1 * s1)::DOUBLE) / 28) > 3
"""


def precinct_monthly_rank(fact: DataFrame) -> DataFrame:
    """Precincts ranked within their borough by rows reported each month; ties share a rank."""
    g = (
        fact.where(F.col("addr_pct_cd").isNotNull())
        .groupBy(F.trunc(F.col("rpt_dt").cast("date"), "month").alias("month"), "boro_nm", "addr_pct_cd")
        .agg(F.count(F.lit(1)).alias("crime_count"))
    )
    part = Window.partitionBy("month", "boro_nm")
    return g.withColumn(
        "rank_in_borough", F.rank().over(part.orderBy(F.col("crime_count").desc())).cast("int")
    ).withColumn("precincts_in_borough", F.count(F.lit(1)).over(part).cast("int"))


PRECINCT_MONTHLY_RANK_SQL = """
SELECT date_trunc('month', rpt_dt)::DATE AS month, boro_nm, addr_pct_cd, count(*) AS crime_count,
       rank() OVER (PARTITION BY date_trunc('month', rpt_dt), boro_nm ORDER BY count(*) DESC)::INT AS rank_in_borough,
       count(*) OVER (PARTITION BY date_trunc('month', rpt_dt), boro_nm)::INT AS precincts_in_borough
FROM complaint_history WHERE addr_pct_cd IS NOT NULL
GROUP BY date_trunc('month', rpt_dt), boro_nm, addr_pct_cd
"""


def late_report_share(fact: DataFrame) -> DataFrame:
    """Per report quarter, rows reported more than 30 and more than 365 days after the start."""
    lag = _lag_days()
    g = fact.groupBy(
        Q.report_year(F.col("rpt_dt")).alias("report_year"), Q.report_quarter(F.col("rpt_dt")).alias("report_quarter")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("cmplnt_fr_dt").alias("known"),
        F.count(F.when(lag > 30, 1)).alias("over_30"),
        F.count(F.when(lag > 365, 1)).alias("over_365"),
    )
    known = F.col("known")
    return g.withColumn("share_30", F.when(known > 0, F.col("over_30") / known)).withColumn(
        "share_365", F.when(known > 0, F.col("over_365") / known)
    )


LATE_REPORT_SHARE_SQL = """
SELECT year(rpt_dt)::INT AS report_year, (quarter(rpt_dt) - 1)::INT AS report_quarter,
       count(*) AS rows, count(cmplnt_fr_dt) AS known,
       count(*) FILTER (WHERE rpt_dt::DATE - cmplnt_fr_dt::DATE > 30) AS over_30,
       count(*) FILTER (WHERE rpt_dt::DATE - cmplnt_fr_dt::DATE > 365) AS over_365,
       CASE WHEN count(cmplnt_fr_dt) > 0 THEN over_30 / count(cmplnt_fr_dt) END AS share_30,
       CASE WHEN count(cmplnt_fr_dt) > 0 THEN over_365 / count(cmplnt_fr_dt) END AS share_365
FROM complaint_history GROUP BY ALL
"""


def report_lag_distribution(fact: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Exact lag statistics per level of offence, from a histogram of lag days.

    ``p`` is the smallest lag whose share of rows at or below it is at least
    ``q``; it is found with a running sum over the per-level histogram.
    """
    known = fact.where(F.col("cmplnt_fr_dt").isNotNull()).select("law_cat_cd", _lag_days().alias("lag"))
    hist = known.groupBy("law_cat_cd", "lag").agg(F.count(F.lit(1)).alias("n"))
    level = Window.partitionBy("law_cat_cd")
    run = level.orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("cum", F.sum("n").over(run)).withColumn("rows", F.sum("n").over(level))
    aggs = [
        F.first("rows").alias("rows"),
        F.min("lag").cast("int").alias("min_lag"),
    ]
    names = []
    for q in quantiles:
        name = f"p{round(q * 100)}"
        names.append(name)
        # cum / rows >= q, in integers: cum * 10000 >= rows * q * 10000
        reached = F.col("cum") * 10000 >= F.col("rows") * round(q * 10000)
        aggs.append(F.min(F.when(reached, F.col("lag"))).cast("int").alias(name))
    aggs += [
        F.max("lag").cast("int").alias("max_lag"),
        (F.sum(F.col("lag") * F.col("n")) / F.sum("n")).alias("mean_lag"),
    ]
    out = cum.groupBy("law_cat_cd").agg(*aggs)
    return out.select("law_cat_cd", F.col("rows").cast("bigint"), "min_lag", *names, "max_lag", "mean_lag")


REPORT_LAG_DISTRIBUTION_SQL = """
WITH l AS (
  SELECT law_cat_cd, (rpt_dt::DATE - cmplnt_fr_dt::DATE) AS lag
  FROM complaint_history WHERE cmplnt_fr_dt IS NOT NULL
), h AS (
  SELECT law_cat_cd, lag, count(*) AS n FROM l GROUP BY ALL
), c AS (
  SELECT *, sum(n) OVER (PARTITION BY law_cat_cd ORDER BY lag ROWS UNBOUNDED PRECEDING) AS cum,
         sum(n) OVER (PARTITION BY law_cat_cd) AS total
  FROM h
)
SELECT law_cat_cd, max(total)::BIGINT AS rows, min(lag)::INT AS min_lag,
       min(lag) FILTER (WHERE cum >= 0.5 * total)::INT AS p50,
       min(lag) FILTER (WHERE cum >= 0.9 * total)::INT AS p90,
       min(lag) FILTER (WHERE cum >= 0.99 * total)::INT AS p99,
       max(lag)::INT AS max_lag, sum(lag * n) / sum(n) AS mean_lag
FROM c GROUP BY law_cat_cd
"""


def summary_days_touched_by_quarter(fact: DataFrame) -> DataFrame:
    """Per report quarter, the occurrence days it touches and how many lie before the quarter."""
    r = F.col("rpt_dt")
    per_day = fact.groupBy(
        Q.report_year(r).alias("report_year"),
        Q.report_quarter(r).alias("report_quarter"),
        Q.quarter_start(r).alias("quarter_start"),
        F.col("cmplnt_fr_dt").cast("date").alias("day"),
    ).agg(F.count(F.lit(1)).alias("n"))
    earlier = F.col("day") < F.col("quarter_start")
    return per_day.groupBy("report_year", "report_quarter").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("day").alias("days_touched"),
        F.count(F.when(earlier, 1)).alias("earlier_days"),
        F.coalesce(F.sum(F.when(earlier, F.col("n"))), F.lit(0)).cast("bigint").alias("earlier_rows"),
        F.min("day").alias("oldest_day"),
    )


SUMMARY_DAYS_TOUCHED_BY_QUARTER_SQL = """
SELECT year(rpt_dt)::INT AS report_year, (quarter(rpt_dt) - 1)::INT AS report_quarter,
       count(*) AS rows, count(DISTINCT cmplnt_fr_dt::DATE) AS days_touched,
       count(DISTINCT cmplnt_fr_dt::DATE) FILTER (WHERE cmplnt_fr_dt::DATE < date_trunc('quarter', rpt_dt)::DATE) AS earlier_days,
       count(*) FILTER (WHERE cmplnt_fr_dt::DATE < date_trunc('quarter', rpt_dt)::DATE) AS earlier_rows,
       min(cmplnt_fr_dt::DATE) AS oldest_day
FROM complaint_history GROUP BY ALL
"""


def late_report_nowcast(fact: DataFrame) -> DataFrame:
    """Expected final counts per level and occurrence quarter, from the reporting delays seen so far.

    A triangle of counts by occurrence quarter and delay gives, for each delay, the growth by one
    more quarter of waiting; a quarter's reported count is multiplied by all growth that it has not
    seen yet. Rows without a start, that start after their report, or before the first report
    quarter are left out. Everything after the first count has one row per level and pair of quarters.
    """
    quarter = lambda c: F.year(c) * 4 + F.quarter(c) - 1
    first, last = fact.agg(F.min(quarter("rpt_dt")), F.max(quarter("rpt_dt"))).first()
    counts = (
        fact.select("law_cat_cd", quarter("cmplnt_fr_dt").alias("o"), (quarter("rpt_dt") - quarter("cmplnt_fr_dt")).alias("delay"))
        .where((F.col("o") >= F.lit(first)) & (F.col("delay") >= 0))
        .groupBy("law_cat_cd", "o", "delay").agg(F.count(F.lit(1)).alias("n"))
    )
    # At delay d, base holds the quarters observed for d + 1 quarters or longer, with their reports up to d.
    waits = F.explode(F.when(F.col("o") + F.col("delay") < F.lit(last), F.sequence("delay", F.lit(last) - F.col("o") - 1)))
    base = counts.select("law_cat_cd", "n", waits.alias("d"), F.lit(0).alias("more"))
    more = counts.where("delay > 0").select("law_cat_cd", F.lit(0).alias("n"), (F.col("delay") - 1).alias("d"), F.col("n").alias("more"))
    growth = base.unionByName(more).groupBy("law_cat_cd", "d").agg(F.sum("n").alias("base"), F.sum("more").alias("more"))
    growth = growth.select("law_cat_cd", "d", F.when(F.col("base") > 0, 1 + F.col("more") / F.col("base")).otherwise(F.lit(1.0)).alias("g"))
    by_level = growth.groupBy("law_cat_cd").agg(F.sort_array(F.collect_list(F.struct("d", "g"))).alias("steps"))

    reported = counts.groupBy("law_cat_cd", "o").agg(F.sum("n").alias("reported"))
    same = reported["law_cat_cd"].eqNullSafe(by_level["law_cat_cd"])
    unseen = F.filter("steps", lambda s: s["d"] >= F.lit(last) - F.col("o"))
    factor = F.coalesce(F.aggregate(unseen, F.lit(1.0), lambda total, s: total * s["g"]), F.lit(1.0))
    return reported.join(by_level, same, "left").select(
        reported["law_cat_cd"], F.floor(F.col("o") / 4).cast("int").alias("occ_year"), (F.col("o") % 4).cast("int").alias("occ_quarter"),
        "reported", (F.col("reported") * factor).alias("estimated"),
    )


LATE_REPORT_NOWCAST_SQL = """
WITH q AS (SELECT law_cat_cd, (year(cmplnt_fr_dt) * 4 + quarter(cmplnt_fr_dt) - 1)::INT AS o, (year(rpt_dt) * 4 + quarter(rpt_dt) - 1)::INT AS r FROM complaint_history),
b AS (SELECT min(r) AS lo, max(r) AS hi FROM q),
k AS (SELECT q.* FROM q, b WHERE o >= lo AND r >= o),
w AS (SELECT DISTINCT k.law_cat_cd, d.d FROM k, b, range(0, hi - lo) d(d)),
g AS (
  SELECT w.law_cat_cd, w.d, count(*) FILTER (WHERE k.r - k.o <= w.d + 1) AS upper, count(*) FILTER (WHERE k.r - k.o <= w.d) AS lower
  FROM w JOIN k ON k.law_cat_cd IS NOT DISTINCT FROM w.law_cat_cd, b WHERE k.o <= hi - w.d - 1 GROUP BY ALL
),
c AS (SELECT law_cat_cd, o, count(*) AS reported FROM k GROUP BY ALL)
SELECT c.law_cat_cd, (o // 4)::INT AS occ_year, (o % 4)::INT AS occ_quarter, reported,
       reported * coalesce((SELECT product(CASE WHEN lower = 0 THEN 1 ELSE upper / lower END) FROM g, b
                            WHERE g.law_cat_cd IS NOT DISTINCT FROM c.law_cat_cd AND g.d >= hi - o), 1) AS estimated
FROM c
"""
