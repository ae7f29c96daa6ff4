"""Near-repeat pairs: how far and how long the risk of one more incident stays raised after an incident.

Incidents meet in cells of ground and time twice as wide as the largest distance and longest
time, so each one is compared with its neighbourhood only. Incidents of one offence, place and
day travel as one row with their number, and pairs are products of those numbers: a busy point
costs one row a day, however many incidents it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import ensure_checkpoint_dir

FEET = 1000
NEAR_FEET = 500
DAYS = 27


def incidents(fact: DataFrame) -> DataFrame:
    """Distinct (cmplnt_num, ky_cd, day, x, y) without a null among them; ``day`` counts days."""
    rows = fact.select(
        "cmplnt_num", "ky_cd", F.unix_date(F.col("cmplnt_fr_dt").cast("date")).alias("day"),
        F.col("x_coord_cd").alias("x"), F.col("y_coord_cd").alias("y"),
    )
    return rows.dropna().distinct()


def _pairs(counted: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs per (ky_cd, distance_band, week) among incidents that agree in ``keys``.

    ``counted`` has one row per keys, x, y and day with ``n`` incidents.
    """
    side, span = 2 * FEET, 2 * (DAYS + 1)
    later_ones = counted.withColumns({"cx": F.floor(F.col("x") / side), "cy": F.floor(F.col("y") / side), "block": F.floor(F.col("day") / span)})
    # The earlier incident looks for later ones in every cell that its reach touches.
    earlier = counted.select(*keys, F.col("x").alias("x0"), F.col("y").alias("y0"), F.col("day").alias("day0"), F.col("n").alias("n0"))
    for cell, place in (("cx", "x0"), ("cy", "y0")):
        at = F.col(place) / side
        earlier = earlier.withColumn(cell, F.explode(F.sequence(F.floor(at - FEET / side), F.floor(at + FEET / side))))
    earlier = earlier.withColumn("block", F.explode(F.sequence(F.floor(F.col("day0") / span), F.floor((F.col("day0") + DAYS) / span))))
    dx, dy, apart = F.col("x") - F.col("x0"), F.col("y") - F.col("y0"), F.col("day") - F.col("day0")
    square = dx * dx + dy * dy
    # Of two places on one day, the one with the larger (x, y) counts as later.
    later = (apart > 0) | ((apart == 0) & ((dx > 0) | ((dx == 0) & (dy > 0))))
    # Both sides grow with the table, though its compressed files may look small enough to send to every task.
    met = earlier.hint("merge").join(later_ones, [*keys, "cx", "cy", "block"]).where(later & (apart <= DAYS) & (square <= FEET * FEET))
    across = met.select("ky_cd", _band(square).alias("distance_band"), F.floor(apart / 7).cast("int").alias("week"), (F.col("n0") * F.col("n")).alias("pairs"))
    n = F.col("n")
    same = counted.where(n > 1).select("ky_cd", F.lit(0).alias("distance_band"), F.lit(0).alias("week"), F.expr("n * (n - 1) div 2").alias("pairs"))
    return across.unionByName(same).groupBy("ky_cd", "distance_band", "week").agg(F.sum("pairs").alias("pairs"))


def _band(square: Column) -> Column:
    return F.when(square == 0, 0).when(square <= NEAR_FEET * NEAR_FEET, 1).otherwise(2)


def near_repeat_pairs(fact: DataFrame) -> DataFrame:
    """Pairs of incidents with one offence code and different numbers, per ky_cd, distance_band and week.

    Pairs lie at most ``FEET`` and ``DAYS`` apart. distance_band is 0 at the same point, 1 up to
    ``NEAR_FEET`` and 2 beyond; week is the number of whole weeks between them. All pairs are
    counted first, then those within one complaint number are taken away again.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    found = incidents(fact)
    every = _pairs(found.groupBy("ky_cd", "x", "y", "day").agg(F.count(F.lit(1)).alias("n")).checkpoint(), ["ky_cd"])
    several = found.groupBy("ky_cd", "cmplnt_num").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = found.join(several.hint("merge"), ["ky_cd", "cmplnt_num"], "left_semi")
    own = _pairs(repeated.withColumn("n", F.lit(1).cast("bigint")).checkpoint(), ["ky_cd", "cmplnt_num"])
    signed = every.unionByName(own.withColumn("pairs", -F.col("pairs")))
    return signed.groupBy("ky_cd", "distance_band", "week").agg(F.sum("pairs").alias("pairs")).where("pairs > 0")


NEAR_REPEAT_PAIRS_SQL = """
WITH i AS (
  SELECT DISTINCT cmplnt_num, ky_cd, cmplnt_fr_dt::DATE AS day, x_coord_cd AS x, y_coord_cd AS y FROM complaint_history
  WHERE cmplnt_num IS NOT NULL AND ky_cd IS NOT NULL AND cmplnt_fr_dt IS NOT NULL AND x_coord_cd IS NOT NULL AND y_coord_cd IS NOT NULL
),
p AS (
  SELECT a.ky_cd, (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS square, abs(a.day - b.day) AS apart
  FROM i a JOIN i b ON a.ky_cd = b.ky_cd AND a.cmplnt_num < b.cmplnt_num
)
SELECT ky_cd, (CASE WHEN square = 0 THEN 0 WHEN square <= 250000 THEN 1 ELSE 2 END)::INT AS distance_band,
       (apart // 7)::INT AS week, count(*) AS pairs
FROM p WHERE square <= 1000000 AND apart <= 27 GROUP BY ALL
"""
