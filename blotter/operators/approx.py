"""Cheap estimates at scale: distinct counts, lag quantiles, and heavily recurring locations.

Distinct counts use HyperLogLog++ sketches and quantiles use mergeable
quantile summaries; both aggregate partially on the map side, so their cost
grows with the number of groups, not with rows per group. Heavy locations
keep only points above a support threshold of the row count, from a partial
count per point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (1%: errors past 5% are rare).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error is at most rows / ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct_complaints(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct complaint numbers and exact rows per (precinct, report month)."""
    keyed = fact.where(F.col("cmplnt_num").isNotNull())
    return keyed.groupBy("addr_pct_cd", F.trunc(F.col("rpt_dt").cast("date"), "month").alias("month")).agg(
        F.approx_count_distinct("cmplnt_num", rsd).alias("approx_complaints"), F.count(F.lit(1)).alias("rows")
    )


def approx_report_lag_quantiles(
    fact: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of reporting delay in days per precinct."""
    lag = F.datediff(F.col("rpt_dt").cast("date"), F.col("cmplnt_fr_dt").cast("date"))
    known = fact.where(F.col("cmplnt_fr_dt").isNotNull() & F.col("addr_pct_cd").isNotNull())
    g = known.groupBy("addr_pct_cd").agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx(lag, list(quantiles), accuracy).alias("q")
    )
    names = [f"p{round(q * 100)}" for q in quantiles]
    return g.select("addr_pct_cd", "rows", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def approx_heavy_locations(fact: DataFrame, support: float = 0.001) -> DataFrame:
    """Grid points whose row count is at least ``support`` of located rows.

    Counts per point are partial aggregates, so a point holding a large share
    of all rows is one partial row per task. The reported count is exact,
    which is within any approximation bound.
    """
    located = fact.where(F.col("x_coord_cd").isNotNull() & F.col("y_coord_cd").isNotNull())
    points = located.groupBy("x_coord_cd", "y_coord_cd").agg(F.count(F.lit(1)).alias("approx_count"))
    total = located.select(F.count(F.lit(1))).scalar()
    return points.where(F.col("approx_count") >= total * support)


APPROX_HEAVY_LOCATIONS_SQL = """
SELECT x_coord_cd, y_coord_cd, count(*) AS approx_count
FROM complaint_history WHERE x_coord_cd IS NOT NULL AND y_coord_cd IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 0.001 * (SELECT count(*) FROM complaint_history WHERE x_coord_cd IS NOT NULL AND y_coord_cd IS NOT NULL)
"""
