"""Cloud-usage and capacity jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.operators import capacity, usage
from cinemetry.operators.quality import invalid_json_rows
from cinemetry.session import fresh_path, table_path
from cinemetry.sources import usage_store
from cinemetry.sources.sinks import replace_table
from cinemetry.sources.tables import Tables

REFRESH_END_DATE = dt.date(2022, 9, 1)
REPORT_MONTH = dt.date(2022, 10, 1)
REPORT_FILTER = """{"operator": "AND", "filters": [
    {"operator": "OR", "dimensions": [{"key": "region", "value": "eu-central-1x"}, {"key": "region", "value": "us-east-1x"}]},
    {"operator": "NOT", "dimensions": [{"key": "skuName", "value": "SUPPORT_PLAN"}],
     "tags": [{"namespace": "ops", "key": "costcenter", "value": "cc3"}]}]}"""
FILTER_DIMENSIONS = {"region": "eu-central-1x"}
FILTER_TAGS = (("ops", "costcenter", "cc3"),)


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).usage_snapshots


def normalize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.normalize_units(_snapshots(spark, data_dir))


def monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.monthly_usage(_snapshots(spark, data_dir))


def latest_usage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.latest_usage_load(_snapshots(spark, data_dir))


def strip_usage_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.strip_usage_nulls(_snapshots(spark, data_dir))


def project_usage_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.project_usage_items(_snapshots(spark, data_dir))


def refresh_month_to_date(spark: SparkSession, data_dir: str,
                          end_date: dt.date = REFRESH_END_DATE) -> DataFrame:
    """Month-to-date refresh for one end date, written as the snapshot table."""
    df = usage.refresh_month_to_date(_snapshots(spark, data_dir), end_date)
    return replace_table(df, table_path(spark, "usage_snapshots_refreshed"))


def summarize_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.summarize_usage(_snapshots(spark, data_dir))


def filter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.filter_usage(_snapshots(spark, data_dir), FILTER_DIMENSIONS, FILTER_TAGS)


def cross_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return usage.cross_charge(t.usage_snapshots, t.rate_card)


def billing_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections owed for months that were restated after billing."""
    t = Tables(spark, data_dir)
    return usage.billing_adjustments(t.usage_snapshots, t.rate_card)


def daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage a day from month-to-date snapshots."""
    return usage.daily_usage(_snapshots(spark, data_dir))


def clean_usage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot table without payloads that are no usage reports, written; what each was grouped by."""
    kept = replace_table(usage.usage_reports(_snapshots(spark, data_dir)), table_path(spark, "usage_snapshots_cleaned"))
    return usage.grouped_by(kept)


def check_usage_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots whose payload is present but not valid JSON."""
    return invalid_json_rows(_snapshots(spark, data_dir), "usage_payload").select(
        "acct_name", "month_end_date", "loaded_at")


def customer_usage_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity report of October 2022, written and read back."""
    df = usage.customer_usage_extract(Tables(spark, data_dir).database_metrics, REPORT_MONTH)
    return replace_table(df, table_path(spark, "customer_usage_report"))


def database_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which each database kept its setting."""
    return capacity.database_history(Tables(spark, data_dir).database_metrics)


def incremental_usage(spark: SparkSession, data_dir: str, today: dt.date = dt.date(2022, 12, 20),
                      last_run: dt.date = dt.date(2022, 9, 30)) -> DataFrame:
    """Usage that a load up to yesterday takes into a table last loaded on ``last_run``.

    Payloads hold totals since the start of a month, so months that newer ones
    report are replaced as a whole, also those restated late.  Accounts new to
    the table load their last 365 days.
    """
    snaps, path = _snapshots(spark, data_dir), fresh_path(spark, "usage_store")
    usage_store.load_usage(snaps, path, last_run, first_days=365)
    usage_store.load_usage(snaps, path, today - dt.timedelta(days=1), first_days=365)
    latest = usage_store.read_log(spark, path).where(F.col("run_date") > F.lit(last_run)).select(
        "acct_name", F.col("usage_month").alias("reported_month"))
    return usage_store.read_usage(spark, path).join(latest, ["acct_name", "reported_month"], "left_semi")


def usage_load_runs(spark: SparkSession, data_dir: str, catch_up: tuple[dt.date | None, ...] = (dt.date(2022, 7, 1), None)) -> DataFrame:
    """What each day's usage load replaced, from an empty table on.

    The load is started at each date of ``catch_up`` and makes up the days since the one before.
    """
    snaps, path = _snapshots(spark, data_dir), fresh_path(spark, "usage_store")
    for until in catch_up:
        usage_store.load_usage(snaps, path, until)
    return usage_store.read_log(spark, path).drop("loaded_at")


def usage_report(spark: SparkSession, data_dir: str, request: str = REPORT_FILTER) -> DataFrame:
    """Usage by month, tenant, compartment, region and SKU, of the items that a nested filter lets through."""
    return usage.usage_report(_snapshots(spark, data_dir), request)
