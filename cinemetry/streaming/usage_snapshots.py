"""Continuous month-to-date snapshot replacement as usage payloads land.

Rows are applied in (loaded_at, acct_name, month_end_date) order.  A good
payload ending E removes the account's stored snapshots dated E and those
dated in the month of E minus one day other than its 1st, then is stored
with null item members removed.  The result of applying a set of rows in
order has a closed form: a row survives unless a later good row of the same
account has the same end date or covers its month (mid-month rows only).
A snapshot replaces only rows of the month it covers, that of its end date
minus one day.  The stored table is partitioned by that month; a micro-batch
applies the rule to the months it carries and rewrites only those (dynamic
partition overwrite), so its cost does not grow with the history.
Applying the rule is idempotent, so a batch replayed after a partial write
leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.functions.json import strip_item_nulls
from cinemetry.operators.usage import SNAPSHOT_COLUMNS, payload_items
from cinemetry.session import fresh_path
from cinemetry.sources.tables import SCHEMAS, table_file
from cinemetry.session import materialize
from cinemetry.sources.files import path_exists
from cinemetry.streaming.versioned import single_file_glob

STATE_SCHEMA = ("acct_name string, month_end_date date, loaded_at timestamp_ntz, "
                "usage_payload string")


def apply_snapshots(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored snapshots after applying ``batch`` to ``state``, in order."""
    good = batch.where(payload_items(F.col("usage_payload")).isNotNull()).select(*SNAPSHOT_COLUMNS)
    rows = state.select(*SNAPSHOT_COLUMNS).unionByName(good)
    # Same account and end date: only the last one stays.
    rows = rows.groupBy("acct_name", "month_end_date").agg(F.max(F.struct("loaded_at", "usage_payload")).alias("last")).select(
        "acct_name", "month_end_date", "last.*")
    # A mid-month row is removed by any later row covering its month.  End dates
    # are unique within an account now, so the order needs no payloads.
    order = F.struct("loaded_at", "month_end_date")
    covers = rows.groupBy(F.col("acct_name").alias("_acct"),
                          F.trunc(F.date_sub("month_end_date", 1), "month").alias("_m")) \
        .agg(F.max(order).alias("_last_cover"))
    joined = rows.join(covers, (F.col("acct_name") == F.col("_acct"))
                       & (F.trunc(F.col("month_end_date"), "month") == F.col("_m")), "left")
    removed = (F.dayofmonth("month_end_date") != 1) & F.coalesce(F.col("_last_cover") > order, F.lit(False))
    return joined.where(~removed).select(
        "acct_name", "month_end_date", "loaded_at",
        strip_item_nulls(F.col("usage_payload")).alias("usage_payload"))


def usage_month() -> F.Column:
    """First day of the month that a snapshot covers."""
    return F.trunc(F.date_sub("month_end_date", 1), "month")


def read_snapshot_table(spark: SparkSession, target: str) -> DataFrame:
    """The stored snapshot table (empty before the first batch)."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA + ", usage_month date").parquet(target).drop("usage_month")


def apply_batch(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Fold one batch into the stored table, rewriting only the months it carries."""
    rows = batch.select(*SNAPSHOT_COLUMNS)
    touched = [r.usage_month for r in rows.select(usage_month().alias("usage_month")).distinct().collect()]
    if not touched:
        return
    if path_exists(spark, target):
        state = (spark.read.schema(STATE_SCHEMA + ", usage_month date").parquet(target)
                 .where(F.col("usage_month").isin(touched)).drop("usage_month"))
    else:
        state = spark.createDataFrame([], STATE_SCHEMA)
    new = apply_snapshots(state, rows).withColumn("usage_month", usage_month())
    # The new rows are stored in the checkpoint folder first: the overwrite
    # below replaces files that the computation reads.
    new = materialize(new)
    (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("usage_month").parquet(target))


def start_snapshot_stream(spark: SparkSession, source_dir: str, pattern: str,
                          target: str, checkpoint: str, available_now: bool = True):
    """Start the stream over landing files matching ``pattern`` in ``source_dir``."""
    stream = (spark.readStream.schema(SCHEMAS["usage_snapshots"])
              .parquet(f"{source_dir.rstrip('/')}/{pattern}"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, target)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_usage_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the snapshot stream over the landed usage table, starting empty."""
    target = fresh_path(spark, "usage_snapshot_table")
    checkpoint = fresh_path(spark, "usage_snapshot_checkpoint")
    name = single_file_glob(table_file("", "usage_snapshots").lstrip("/"))
    q = start_snapshot_stream(spark, data_dir, name, target, checkpoint)
    q.awaitTermination()
    return read_snapshot_table(spark, target)
