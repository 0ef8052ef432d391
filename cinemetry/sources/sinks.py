"""Writers: replace a table, month-partitioned facts, appends, quarantines.

Writes go to Parquet locations; a job returns the written table read back,
so downstream steps start from the stored data instead of re-running the
lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.config import OLD_HISTORY_MONTH, PARTITION_FLOOR


def replace_table(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Write ``df`` to ``path``, replacing what is there, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, path: str, columns) -> None:
    """Append rows aligned to a target's columns; omitted columns are NULL."""
    present = set(df.columns)
    aligned = df.select(*[F.col(c) if c in present else F.lit(None).alias(c) for c in columns])
    aligned.write.mode("append").parquet(path)


def month_start(ts: str = "day_id", floor: dt.date = PARTITION_FLOOR,
                old_month: dt.date = OLD_HISTORY_MONTH) -> F.Column:
    """First day of the month of ``ts``; rows before ``floor`` share ``old_month``."""
    c = F.col(ts)
    return F.when(c < F.lit(floor).cast("timestamp_ntz"), F.lit(old_month)) \
        .otherwise(F.trunc(F.to_date(c), "month"))


def write_months(df: DataFrame, path: str, ts: str = "day_id") -> None:
    """Write a fact partitioned by ``month_start``.

    Rows are clustered by month before writing so each task writes few
    partition files.  The ``rebalance`` hint lets adaptive execution split a
    large month over several tasks (and merge small ones), so no single
    task writes a whole month of a large fact.
    """
    (df.withColumn("month_start", month_start(ts)).hint("rebalance", "month_start")
     .write.mode("overwrite").partitionBy("month_start").parquet(path))


def write_month_partitioned(df: DataFrame, path: str, ts: str = "day_id") -> DataFrame:
    """Write a fact partitioned by ``month_start`` and read it back."""
    write_months(df, path, ts)
    return read_month_partitioned(df.sparkSession, path, df.columns)


def read_month_partitioned(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read a month-partitioned fact with its data columns first."""
    df = spark.read.parquet(path)
    return df.select(*columns, "month_start")


def months_filter(ts: str, months) -> F.Column:
    """Rows in any of the given months, as ranges on the column and on
    ``month_start`` so that Parquet filters and partition pruning apply."""
    cond = None
    for m in months:
        nxt = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
        one = (F.col(ts) >= F.lit(m).cast("timestamp_ntz")) & (F.col(ts) < F.lit(nxt).cast("timestamp_ntz"))
        cond = one if cond is None else cond | one
    return cond


def select_months(fact: DataFrame, months, ts: str = "day_id") -> DataFrame:
    """Rows of the given calendar months from a month-partitioned fact.

    The month_start predicate prunes partitions; the day range keeps the
    meaning exact for rows of old history sharing one partition.
    """
    starts = [F.lit(m) for m in months]
    return fact.where(F.col("month_start").isin(*starts) & months_filter(ts, months))
