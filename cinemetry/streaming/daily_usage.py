"""Daily capacity totals per tenant and region from streaming metrics.

Exact replays are dropped by Spark's streaming deduplication, whose state is
bounded by the event-time watermark (lateness bound 130 days).  Each
micro-batch writes only its own per-database daily partials (sum and count
of CPU, peak utilisation) under its batch id, so a batch costs its own size
and a replayed batch rewrites the same folder.  The daily totals are an
aggregate over all committed partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.session import fresh_path
from cinemetry.sources.tables import SCHEMAS, table_file
from cinemetry.streaming import versioned
from cinemetry.streaming.versioned import single_file_glob

STATE_SCHEMA = ("tenant_id string, fk_region_key string, day date, pdb_name string, "
                "cpu_sum double, cpu_n long, max_util double")
LATENESS = "130 days"
KEYS = ("tenant_id", "fk_region_key", "day", "pdb_name")


def _partials(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(
        F.sum("pdb_current_db_cpu").alias("cpu_sum"),
        F.count("pdb_current_db_cpu").alias("cpu_n"),
        F.max("pdb_current_db_cpu_utilization").alias("max_util"))


def merge_partials(state: DataFrame, batch_partials: DataFrame) -> DataFrame:
    both = state.unionByName(batch_partials)
    return both.groupBy(*KEYS).agg(
        F.sum("cpu_sum").alias("cpu_sum"), F.sum("cpu_n").cast("long").alias("cpu_n"),
        F.max("max_util").alias("max_util"))


def daily_totals(state: DataFrame) -> DataFrame:
    """Databases, CPU used and peak utilisation per tenant, region and day."""
    return state.groupBy("tenant_id", "fk_region_key", "day").agg(
        F.count(F.lit(1)).alias("databases"),
        F.when(F.sum("cpu_n") > 0, F.sum("cpu_sum")).alias("cpu_used"),
        F.max("max_util").alias("max_cpu_percent"))


def start_daily_stream(spark: SparkSession, source_dir: str, pattern: str, target: str,
                       checkpoint: str, available_now: bool = True):
    columns = [f.strip().split(" ")[0] for f in SCHEMAS["database_metrics"].split(",")]
    stream = (spark.readStream.schema(SCHEMAS["database_metrics"])
              .parquet(f"{source_dir.rstrip('/')}/{pattern}"))
    deduped = (stream.withColumn("event_ts", F.col("collection_ts").cast("timestamp"))
               .withWatermark("event_ts", LATENESS)
               .dropDuplicates([*columns, "event_ts"])
               .withColumn("day", F.to_date("collection_ts")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        versioned.write_version(_partials(batch), target, batch_id)

    writer = deduped.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily-usage stream over the landed metrics table, starting empty."""
    target = fresh_path(spark, "daily_usage_state")
    checkpoint = fresh_path(spark, "daily_usage_checkpoint")
    name = single_file_glob(table_file("", "database_metrics").lstrip("/"))
    q = start_daily_stream(spark, data_dir, name, target, checkpoint)
    q.awaitTermination()
    return daily_totals(merge_partials(
        spark.createDataFrame([], STATE_SCHEMA), versioned.read_all(spark, target, STATE_SCHEMA)))
