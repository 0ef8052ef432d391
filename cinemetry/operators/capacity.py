"""What databases were set up as, over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def database_history(metrics: DataFrame) -> DataFrame:
    """One row for each period in which a database kept its state, service, CPU count and storage.

    Of several readings of a database at the same time the one with the greatest
    setting counts (NULL is lowest), so replayed readings change nothing.
    Days without a reading end no period.
    """
    database = ["tenant_id", "pdb_name"]
    setting = F.struct(
        F.upper("lifecycle_state").alias("lifecycle_state"), F.upper("pdb_service_type").alias("service"),
        F.col("pdb_rsrc_cpu_count").alias("base_cpu_count"), F.col("base_storage_tb").alias("storage_allocated_terabytes"))
    readings = metrics.groupBy(*database, "collection_ts").agg(F.max(setting).alias("setting"))
    in_time = Window.partitionBy(*database).orderBy("collection_ts")
    begins = F.coalesce(F.lag("setting").over(in_time) != F.col("setting"), F.lit(True))
    periods = (readings.withColumn("begins", begins.cast("int")).withColumn("period", F.sum("begins").over(in_time))
               .groupBy(*database, "period").agg(F.min("collection_ts").alias("valid_from"), F.first("setting").alias("setting"),
                                                 F.count(F.lit(1)).alias("readings")))
    until = F.lead("valid_from").over(Window.partitionBy(*database).orderBy("valid_from"))
    return periods.select(*database, "valid_from", until.alias("valid_to"), "setting.*", "readings")
