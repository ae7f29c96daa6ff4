"""Learned reports: predict the level of offence from classification text and codes, and
forecast next quarter's complaint counts.

The classifier is a Spark ML pipeline (hashed categories, multinomial naive
Bayes), trained and applied on executors. The
forecast fits a least-squares trend per (precinct, level) series from five
partial sums over its recent quarters, so each series costs a handful of
aggregate rows, not a model object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import quarters as Q

FEATURES = ("ofns_desc", "ky_cd", "pd_desc", "pd_cd", "prem_typ_desc", "crm_atpt_cptd_cd", "juris_desc")
#: Slots that the categories of all features are hashed into.
HASHED_FEATURES = 1 << 16


def held_out(fact: DataFrame) -> F.Column:
    """Test rows: complaint number present and ending in 0 or 1."""
    return F.col("cmplnt_num").isNotNull() & F.col("cmplnt_num").rlike(r"[01]\z")


def law_category_classifier(fact: DataFrame, features: tuple[str, ...] = FEATURES, smoothing: float = 1.0) -> DataFrame:
    """Train on rows with a known level, outside the held-out rows; label every held-out row.

    The model is multinomial naive Bayes over hashed category features, so its
    size is fixed and no list of values is gathered: training is one aggregation pass over the training rows, and labelling is
    a per-row projection, so both scale with the rows.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer

    known = fact.where(F.col("law_cat_cd").isNotNull()).select("cmplnt_num", "law_cat_cd", *features)
    # Missing text is a category like any other.
    filled = known.fillna("", subset=list(features))
    test = filled.where(held_out(filled))
    train = filled.where(~held_out(filled))
    label = StringIndexer(inputCol="law_cat_cd", outputCol="label")
    hashed = FeatureHasher(inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES)
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    model = Pipeline(stages=[label, hashed, nb]).fit(train)
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=model.stages[0].labels)
    # The true label of a held-out row may be one that training never saw, so only the model's later stages run.
    return back.transform(model.stages[2].transform(model.stages[1].transform(test))).select("cmplnt_num", "law_cat_cd", "predicted")


def complaint_count_forecast(fact: DataFrame) -> DataFrame:
    """Next quarter's count per (precinct, level) from a linear trend over all quarters.

    Quarters are report quarters of rpt_dt; quarters without rows count as
    zero, so the sums over the window's quarter positions are constants and
    only the quarters present contribute to the count sums. Null precincts
    or levels are series of their own. The forecast is the trend line at the
    next quarter, not below zero.
    """
    r = F.col("rpt_dt")
    idx = (Q.report_year(r) * 4 + Q.report_quarter(r)).alias("qi")
    counts = fact.groupBy("addr_pct_cd", "law_cat_cd", idx).agg(F.count(F.lit(1)).alias("n"))
    last = counts.select(F.max("qi")).scalar()
    first = counts.select(F.min("qi")).scalar()
    x = (F.col("qi") - first).cast("double")
    y = F.col("n").cast("double")
    s = counts.groupBy("addr_pct_cd", "law_cat_cd").agg(
        F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"),
        F.coalesce(F.sum(F.when(F.col("qi") == last, F.col("n"))), F.lit(0)).alias("last_count"),
    )
    k = (last - first + 1).cast("double")
    sx = k * (k - 1) / 2
    sxx = (k - 1) * k * (2 * k - 1) / 6
    denom = k * sxx - sx * sx
    slope = F.when(denom > 0, (k * F.col("sxy") - sx * F.col("sy")) / F.nullif(denom, F.lit(0.0))).otherwise(0.0)
    intercept = (F.col("sy") - slope * sx) / k
    nxt = last + 1
    return s.select(
        "addr_pct_cd",
        "law_cat_cd",
        F.floor(nxt / 4).cast("int").alias("forecast_year"),
        (nxt % 4).cast("int").alias("forecast_quarter"),
        F.col("last_count").cast("bigint").alias("last_count"),
        (F.col("sy") / k).alias("recent_mean"),
        slope.alias("trend_per_quarter"),
        F.greatest(intercept + slope * k, F.lit(0.0)).alias("forecast"),
    )
