"""Churn preparation jobs: cohorts, fact rewrites, training sets and the model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.config import ANCHOR_MONTH, DEFAULT_SEED
from cinemetry.operators import activity, churn, marts, model, movies
from cinemetry.operators.relational import keyed_sample, not_in
from cinemetry.session import fresh_path, materialize, table_path
from cinemetry.sources import month_store
from cinemetry.sources.files import content_stamp
from cinemetry.sources.sinks import replace_table, select_months, write_month_partitioned
from cinemetry.sources.tables import Tables, table_file

SEED = DEFAULT_SEED


def _cohorts(t: Tables, path: str | None = None) -> DataFrame:
    """The churner cohorts, stored once so later steps read a small table
    instead of re-aggregating the fact.  Steps that only use the cohort
    store it at a fresh location of their own."""
    cohort = churn.churn_cohorts(t.custsales, t.customer_extension, seed=SEED)
    return replace_table(cohort, path or fresh_path(t.spark, "all_churners"))


def churn_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """November and December churner cohorts, written as the cohort table."""
    return _cohorts(Tables(spark, data_dir), table_path(spark, "all_churners"))


def _months(first: dt.date, last: dt.date) -> list[dt.date]:
    out, m = [], first
    while m <= last:
        out.append(m)
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return out


def _stored_sales(t: Tables) -> str:
    """Folder of the month store that holds the raw sales as table ``sales``.

    They are stored once; a replaced raw file gets a store of its own.
    """
    root = table_path(t.spark, f"sales_by_month-{content_stamp(t.spark, table_file(t.data_dir, 'custsales'))}")
    if not month_store.has_table(t.spark, root, "sales"):
        month_store.store_table(t.custsales, root, "sales")
    return root


def shift_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort sales of November and December 2020 moved back 3-11 months.

    Only the months that rows can leave or reach (December 2019 to December
    2020) are rewritten; the result shares all others with the stored sales.
    """
    t = Tables(spark, data_dir)
    cohort, root, schema = _cohorts(t), _stored_sales(t), t.custsales.schema
    month_store.rewrite_months(spark, root, "sales", _months(dt.date(2019, 12, 1), dt.date(2020, 12, 1)),
                               lambda rows: churn.shift_activity(rows, cohort, seed=SEED), schema, into="sales_shifted")
    return month_store.read_table(spark, root, "sales_shifted", schema).select(*churn.SALES_COLUMNS)


def remove_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return churn.remove_discounts(t.custsales, _cohorts(t), seed=SEED)


def reassign_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return churn.reassign_genres(t.custsales, _cohorts(t), movies.shred(t.movie_docs), seed=SEED)


def _rewritten_sales(t: Tables, cohort: DataFrame) -> DataFrame:
    shifted = churn.shift_activity(t.custsales, cohort, seed=SEED)
    return churn.remove_discounts(shifted, cohort, seed=SEED)


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled sample over customer totals of the rewritten fact, written."""
    t = Tables(spark, data_dir)
    cohort = _cohorts(t)
    rewritten = _rewritten_sales(t, cohort)
    sample = churn.training_sample(rewritten, cohort, seed=SEED).select(
        "cust_id", "is_churner", "views", "paid_views", "discounted_views")
    return replace_table(sample, table_path(spark, "training_sample"))


def churn_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole preparation: cohorts, rewrites, recomputed features, labelled table."""
    t = Tables(spark, data_dir)
    cohort = _cohorts(t)
    rewritten = write_month_partitioned(_rewritten_sales(t, cohort),
                                        fresh_path(spark, "custsales_rewritten")).drop("month_start")
    feats = marts.churn_features(rewritten, t.customer_contact, t.customer_extension,
                                 t.customer_segment, t.genre)
    labelled = churn.training_sample(rewritten, cohort, seed=SEED, features=feats)
    return replace_table(labelled, table_path(spark, "churn_training_set"))


def downsample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = activity.inactivity_label(Tables(spark, data_dir).custsales)
    return churn.downsample_negatives(labels, seed=SEED)


def _scores(spark: SparkSession, t: Tables, anchor: dt.date, name: str):
    labels = churn.downsample_negatives(activity.inactivity_label(t.custsales, anchor), seed=SEED)
    feats = model.model_features(t.custsales, t.customer_extension, anchor)
    return model.churn_scores(labels, feats, seed=SEED,
                              model_path=table_path(spark, f"{name}_model"))


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted churn model scores for every customer; model and scores stored."""
    scores, _ = _scores(spark, Tables(spark, data_dir), ANCHOR_MONTH, "churn")
    return replace_table(scores, table_path(spark, "potential_churners"))


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """November-anchored predictions against December's actual churners."""
    t = Tables(spark, data_dir)
    scores, _ = _scores(spark, t, dt.date(2020, 11, 1), "churn_november")
    actual = activity.inactivity_label(t.custsales, ANCHOR_MONTH)
    return churn.backtest(scores, actual)


def non_churner_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of customers not in the inactivity churner set (NOT IN meaning)."""
    sales = Tables(spark, data_dir).custsales
    churners = activity.inactivity_label(sales).where(F.col("is_churner") == 1)
    return not_in(sales, churners, "cust_id").select(*churn.SALES_COLUMNS)


def sample_customers(spark: SparkSession, data_dir: str, percent: float = 0.2) -> DataFrame:
    """A keyed percent sample of contact rows (0.2 means 0.2 %)."""
    return keyed_sample(Tables(spark, data_dir).customer_contact, percent, SEED, "sample_customers")


def move_sales_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """December 2020 sales of profile customers moved back one month.

    Only November and December 2020 are read and rewritten; the result shares
    all other months with the stored sales.
    """
    t = Tables(spark, data_dir)
    root, schema = _stored_sales(t), t.custsales.schema
    profile = materialize(marts.at_risk_profile(t.custsales, t.customer_extension).select("cust_id"))
    december = [dt.date(2020, 12, 1)]
    month_store.rewrite_months(spark, root, "sales", [dt.date(2020, 11, 1), *december],
                               lambda rows: churn.shift_months_for(rows, profile, december, -1), schema, into="sales_moved")
    return month_store.read_table(spark, root, "sales_moved", schema).select(*churn.SALES_COLUMNS, "month_start")


def slow_down_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales in which at-risk customers fade out towards the end of 2020."""
    t = Tables(spark, data_dir)
    profile = marts.at_risk_profile(t.custsales, t.customer_extension)
    return churn.slow_down(t.custsales, profile, seed=SEED)


def sales_in_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of November and December 2020, from the stored sales of these months alone."""
    t = Tables(spark, data_dir)
    stored = month_store.read_table(spark, _stored_sales(t), "sales", t.custsales.schema)
    return select_months(stored, [dt.date(2020, 11, 1), dt.date(2020, 12, 1)]).select(*churn.SALES_COLUMNS)
