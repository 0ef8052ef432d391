"""Column summaries: counts, truncated mean, extremes and an exact median.

The median needs no task that holds all values: equal values are counted
first, the counts are dealt into ranges, and only the range in which the
middle lies is looked at value by value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetry.session import materialize


def exact_medians(values: DataFrame, times: Column | str | None = None) -> DataFrame:
    """Median of the non-NULL ``value`` of every ``column_name``; the mean of the middle two if even.

    Each row counts ``times`` (a whole number) times, or once.
    """
    n = F.count(F.lit(1)) if times is None else F.sum(times)
    counts = (values.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(n.alias("n"))
              .where("n > 0"))
    ranges = materialize(counts.repartitionByRange("column_name", "value").withColumn("part", F.spark_partition_id()))
    column = Window.partitionBy("column_name")
    parts = ranges.groupBy("column_name", "part").agg(F.sum("n").alias("part_n"))
    parts = parts.select("column_name", "part", "part_n",
                         (F.sum("part_n").over(column.orderBy("part")) - F.col("part_n")).alias("before"),
                         F.sum("part_n").over(column).alias("total"))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = parts.where((F.col("before") < high) & (F.col("before") + F.col("part_n") >= low))
    up_to = F.col("before") + F.sum("n").over(Window.partitionBy("column_name", "part").orderBy("value"))
    ranked = ranges.join(middle, ["column_name", "part"]).withColumn("up_to", up_to)
    return (ranked.where((F.col("up_to") >= low) & (F.col("up_to") - F.col("n") < high))
            .groupBy("column_name").agg(((F.min("value") + F.max("value")) / 2).alias("median")))


def summary_stats(df: DataFrame, columns) -> DataFrame:
    """Rows, non-NULL count, truncated mean, min, max and exact median per column.

    With no values every statistic but the row count is NULL.
    """
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])).alias("v")).select("v.*")
    found = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("non_null"), F.avg("value").cast("long").alias("mean_trunc"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    return (names.join(found, "column_name", "left").join(exact_medians(values), "column_name", "left")
            .select("column_name", F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.when(F.col("non_null") > 0, F.col("non_null")).alias("non_null"),
                    "mean_trunc", "min", "max", "median"))
