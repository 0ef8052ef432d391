"""Churn model: features cut off before the label months, logistic regression.

Features are per-customer aggregates computed in one pass over the fact
(restricted to months at or before m3 of the anchor), joined to numeric
demographics.  MLlib fits the model on executors; scoring is a
DataFrame transform, so every customer is scored in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetry.config import ANCHOR_MONTH, DEFAULT_SEED, GENRE_GROUPS
from cinemetry.functions.columns import actual_price, keyed_uniform, month_number, month_offset

NUMERIC_ATTRIBUTES = (
    "age", "commute_distance", "credit_balance", "household_size", "income",
    "insuff_funds_incidents", "late_mort_rent_pmts", "mortgage_amt",
    "num_cars", "num_mortgages", "work_experience", "yrs_current_employer",
    "yrs_residence",
)


# Times the squared ratio of features to training rows: small sets overfit soonest.
REGULARISATION = 15.0


def model_features(sales: DataFrame, extension: DataFrame,
                   anchor: dt.date = ANCHOR_MONTH, first_month: int = 3,
                   history: int = 12) -> DataFrame:
    """Per-customer features from months m{first_month} and older only."""
    cut = month_number(anchor) - first_month + 2  # first month excluded
    cutoff = dt.date(cut // 12, cut % 12 + 1, 1)
    off = month_offset("day_id", anchor)
    early = sales.where(F.col("day_id") < F.lit(cutoff).cast("timestamp_ntz"))
    paid = actual_price() > 0
    disc = F.col("discount_percent") > 0
    aggs = [F.count(F.lit(1)).alias("f_views"),
            F.count_if(paid).alias("f_paid"),
            F.count_if(disc).alias("f_disc")]
    aggs += [F.count_if(off == k).alias(f"f_views_m{k}")
             for k in range(first_month, first_month + history)]
    aggs += [F.count_if(F.col("genre_id").isin(*ids)).alias(f"f_{name}")
             for name, ids in GENRE_GROUPS.items()]
    per_cust = early.groupBy("cust_id").agg(*aggs)
    customers = sales.select("cust_id").distinct()
    feats = customers.join(per_cust, "cust_id", "left")
    feats = feats.join(extension.select("cust_id", *NUMERIC_ATTRIBUTES), "cust_id", "left")
    recent = [F.col(f"f_views_m{k}") for k in range(first_month, first_month + 6)]
    active = sum((F.when(c > 0, 1).otherwise(0) for c in recent[1:]),
                 F.when(recent[0] > 0, 1).otherwise(0))
    feats = feats.withColumn("f_active_months", active)
    feats = feats.withColumn("f_paid_share", F.when(F.col("f_views") > 0, F.col("f_paid") / F.col("f_views")))
    feats = feats.withColumn("f_disc_share", F.when(F.col("f_views") > 0, F.col("f_disc") / F.col("f_views")))
    return feats


def feature_columns(feats: DataFrame) -> list[str]:
    return [c for c in feats.columns if c != "cust_id"]


def _prepared(feats: DataFrame) -> DataFrame:
    """Features as doubles: a missing attribute takes its mean, a missing count is 0."""
    means = feats.agg(*[F.avg(c).alias(c) for c in NUMERIC_ATTRIBUTES]).first().asDict()
    return feats.select("cust_id", *[F.coalesce(F.col(c).cast("double"), F.lit(means.get(c) or 0.0)).alias(c)
                                     for c in feature_columns(feats)])


def fit_churn_model(train: DataFrame, feature_cols: list[str]) -> PipelineModel:
    """Fit scaling and logistic regression on (features..., label)."""
    strength = REGULARISATION * (len(feature_cols) / max(1, train.count())) ** 2
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label",
                            maxIter=100, regParam=strength, elasticNetParam=0.0)
    return Pipeline(stages=[assembler, scaler, lr]).fit(train)


def churn_scores(labels: DataFrame, feats: DataFrame, seed: int = DEFAULT_SEED,
                 holdout: float = 0.2, model_path: str | None = None):
    """Fit on labelled customers outside a keyed hold-out and score everyone.

    Returns (scores, metrics): scores is cust_id, will_churn, prob_churn;
    metrics is a one-row DataFrame with hold-out and base-rate log loss.
    """
    from cinemetry.session import materialize
    # Features are used for fitting, scoring and evaluation: store them once.
    prepared = materialize(_prepared(feats))
    cols = feature_columns(prepared)
    labelled = prepared.join(labels.select("cust_id", F.col("is_churner").cast("double").alias("label")),
                             "cust_id")
    held = keyed_uniform(seed, "holdout", "cust_id") < holdout
    train = labelled.where(~held)
    test = labelled.where(held)
    model = fit_churn_model(train, cols)
    if model_path:
        model.write().overwrite().save(model_path)
    p1 = vector_to_array(F.col("probability"))[1]
    scored = model.transform(prepared).select(
        "cust_id", p1.alias("prob_churn"))
    scores = scored.select(
        "cust_id", F.when(F.col("prob_churn") >= 0.5, 1).otherwise(0).cast("int").alias("will_churn"),
        "prob_churn")
    base = train.agg(F.avg("label").alias("base")).first().base or 0.0
    eps = 1e-15
    tp = model.transform(test).select("label", p1.alias("p"))
    clip = lambda c: F.least(F.greatest(c, F.lit(eps)), F.lit(1 - eps))
    metrics = tp.agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg(-(F.col("label") * F.log(clip(F.col("p"))) + (1 - F.col("label")) * F.log(1 - clip(F.col("p"))))).alias("holdout_log_loss"),
        F.avg(-(F.col("label") * F.log(clip(F.lit(base))) + (1 - F.col("label")) * F.log(1 - clip(F.lit(base))))).alias("base_rate_log_loss"),
    )
    return scores, metrics
