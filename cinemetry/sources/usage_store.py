"""A stored usage table that loads keep up to date, month by month.

Payloads report a month up to their end date, so a newer one replaces what is
stored for its account and month; nothing is ever added to a month.  A store is
a folder:

- ``items``: usage items, partitioned by the month they are reported for;
- ``log``: one row for each month of an account that a run replaced.

Items are written first and the log last.  Readers take only items that the log
names, and a load that was cut off is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetry.operators.usage import monthly_usage, payload_items
from cinemetry.session import stored
from cinemetry.sources.files import path_exists

LOG = ("run_date date, acct_name string, usage_month date, month_end_date date, loaded_at timestamp_ntz, "
       "items_removed long, items_added long")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """What each run replaced; empty before the first load."""
    if not path_exists(spark, f"{path}/log"):
        return spark.createDataFrame([], LOG)
    return spark.read.schema(LOG).parquet(f"{path}/log")


def _held(log: DataFrame) -> DataFrame:
    """The snapshot that the store holds for each account and month."""
    newest = F.max(F.struct("month_end_date", "loaded_at", "items_added")).alias("held")
    return log.groupBy("acct_name", "usage_month").agg(newest)


def read_usage(spark: SparkSession, path: str) -> DataFrame:
    """Stored items as ``monthly_usage`` gives them, with the first day of the month they were reported for and their load time."""
    items = spark.read.parquet(f"{path}/items")
    held = _held(read_log(spark, path)).select(
        "acct_name", F.col("usage_month").alias("reported_month"), "held.month_end_date", "held.loaded_at")
    return items.join(held, ["acct_name", "reported_month", "month_end_date", "loaded_at"], "left_semi")


def _changes(snapshots: DataFrame, log: DataFrame, until: dt.date | None, first_days: int | None) -> DataFrame:
    """Snapshots that replace what is stored, one for each day, account and month."""
    day = F.to_date("loaded_at")
    landed = snapshots.select(
        day.alias("run_date"), "acct_name", F.trunc(F.date_sub("month_end_date", 1), "month").alias("usage_month"),
        "month_end_date", "loaded_at", "usage_payload", F.size(payload_items(F.col("usage_payload"))).cast("long").alias("items_added"))
    if until is not None:
        landed = landed.where(F.col("run_date") <= F.lit(until))
    last = log.groupBy("acct_name").agg(F.max("run_date").alias("last_run"))
    fresh = F.col("run_date") >= F.col("last_run")
    first = F.lit(True) if first_days is None else F.col("month_end_date") > F.date_sub(F.lit(until), first_days)
    landed = landed.join(last, "acct_name", "left").where(
        F.when(F.col("last_run").isNull(), first).otherwise(fresh) & (F.col("items_added") >= 0))
    best = landed.groupBy("run_date", "acct_name", "usage_month").agg(
        F.max(F.struct("month_end_date", "loaded_at", "usage_payload", "items_added")).alias("s"))
    order = Window.partitionBy("acct_name", "usage_month").orderBy("run_date")
    version = F.struct(F.col("s.month_end_date"), F.col("s.loaded_at"))
    held = F.when(F.col("held").isNotNull(), F.struct(F.col("held.month_end_date"), F.col("held.loaded_at")))
    before = F.greatest(held, F.max(version).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    return (best.join(_held(log), ["acct_name", "usage_month"], "left").withColumn("before", before)
            .where(F.col("before").isNull() | (version > F.col("before")))
            .withColumn("items_removed", F.coalesce(F.lag("s.items_added").over(order), "held.items_added", F.lit(0)))
            .select("run_date", "acct_name", "usage_month", "s.*", "items_removed"))


def load_usage(snapshots: DataFrame, path: str, until: dt.date | None = None, first_days: int | None = None) -> None:
    """Load what landed since each account's last load, up to and with the day ``until``.

    Each day on which payloads landed is one run, and missed days are made up
    in one pass.  Of an account's good payloads for a month the one with the
    latest end date counts, then the latest loaded, then the greatest text.
    An account without a stored load takes only months that end in the last
    ``first_days`` days, if given.  Repeating a load changes nothing.
    """
    spark = snapshots.sparkSession
    if first_days is not None and until is None:
        raise ValueError("first_days counts back from until")
    changes = stored(_changes(snapshots, read_log(spark, path), until, first_days), "usage_changes")
    months = [r.usage_month for r in changes.select("usage_month").distinct().collect()]
    if not months:
        return
    newest = Window.partitionBy("acct_name", "usage_month").orderBy(F.desc("run_date"))
    final = changes.withColumn("_r", F.row_number().over(newest)).where("_r = 1")
    version = final.select("acct_name", "month_end_date", F.col("usage_month").alias("reported_month"), "loaded_at")
    items = monthly_usage(final).join(version, ["acct_name", "month_end_date"])
    if path_exists(spark, f"{path}/items"):
        others = spark.read.parquet(f"{path}/items").where(F.col("reported_month").isin(months))
        items = items.unionByName(others.join(version, ["acct_name", "reported_month"], "left_anti"))
    # Stored first, as the overwrite replaces files that are read for it.
    (stored(items, "usage_months").hint("rebalance", "reported_month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("reported_month").parquet(f"{path}/items"))
    changes.select(*(c.split()[0] for c in LOG.split(", "))).write.mode("append").parquet(f"{path}/log")
