"""Customer activity, feature and mart jobs over the sales fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cinemetry.operators import activity, marts, profiles, stats
from cinemetry.operators.movies import shred
from cinemetry.session import table_path
from cinemetry.sources.sinks import replace_table
from cinemetry.sources.tables import Tables

SUMMARY_COLUMNS = ("age", "income", "credit_balance", "commute_distance")


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, paid views and discounted views per customer."""
    return activity.customer_totals(Tables(spark, data_dir).custsales)


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled counts for the 14 months up to December 2020."""
    return activity.monthly_activity(Tables(spark, data_dir).custsales)


def genre_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-genre view counts, one wide row per customer."""
    return activity.genre_pivot(Tables(spark, data_dir).custsales)


def genre_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """View counts in the four genre groups."""
    return activity.genre_groups(Tables(spark, data_dir).custsales)


def sparse_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent monthly counts with NULL for no activity."""
    return activity.sparse_activity(Tables(spark, data_dir).custsales)


def monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average monthly views before 2021 over 24 months."""
    return activity.monthly_average(Tables(spark, data_dir).custsales)


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_grid(Tables(spark, data_dir).custsales)


def prior_month_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.prior_month_ratio(_grid(spark, data_dir))


def rolling_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.rolling_sums(_grid(spark, data_dir))


def rolling_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.rolling_share(_grid(spark, data_dir))


def trend_vs_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.trend_vs_prior(_grid(spark, data_dir))


def trend_vs_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.trend_vs_lifetime(Tables(spark, data_dir).custsales)


def trend_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.trend_delta(Tables(spark, data_dir).custsales)


def inactivity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.inactivity_label(Tables(spark, data_dir).custsales)


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.period_comparison(Tables(spark, data_dir).custsales)


def declining_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.declining_views(Tables(spark, data_dir).custsales)


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.age_bands(Tables(spark, data_dir).customer_extension)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.summary_stats(Tables(spark, data_dir).customer_extension, SUMMARY_COLUMNS)


def at_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return marts.at_risk_profile(t.custsales, t.customer_extension)


def build_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 37-column customer table, written and read back."""
    t = Tables(spark, data_dir)
    return replace_table(marts.build_customer(t.customer_contact, t.customer_extension),
                         table_path(spark, "customer"))


def sales_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The denormalised sales dashboard, written and read back."""
    t = Tables(spark, data_dir)
    df = marts.sales_dashboard(t.custsales, t.customer_contact, t.customer_extension,
                               t.customer_segment, t.genre, shred(t.movie_docs))
    return replace_table(df, table_path(spark, "sales_dashboard"))


def churn_features(spark: SparkSession, data_dir: str, anchor: dt.date | None = None) -> DataFrame:
    """The 69-column churn feature table."""
    t = Tables(spark, data_dir)
    kwargs = {"anchor": anchor} if anchor else {}
    return marts.churn_features(t.custsales, t.customer_contact, t.customer_extension,
                                t.customer_segment, t.genre, **kwargs)


def churn_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute combinations that go with churn."""
    t = Tables(spark, data_dir)
    return profiles.churn_profiles(activity.inactivity_label(t.custsales), t.customer_extension)


def discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-price sales that follow sales of each discount type."""
    return activity.discount_effect(Tables(spark, data_dir).custsales)


def churn_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled churn model table, written and read back."""
    t = Tables(spark, data_dir)
    return replace_table(marts.churn_model_table(t.custsales, t.customer_contact, t.customer_extension),
                         table_path(spark, "churn_model_table"))


def sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly views and sales of 2020 against 2019 by customer segment and genre."""
    t = Tables(spark, data_dir)
    return marts.sales_growth(t.custsales, t.customer_extension, t.customer_segment, t.genre)


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension over the days of the sales history, written."""
    days = marts.sales_calendar_days(Tables(spark, data_dir).custsales)
    return replace_table(marts.calendar_dimension(days), table_path(spark, "time"))
