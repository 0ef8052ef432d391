"""Session-level helpers: the shared working folder and checkpointing.

Written tables and lineage cuts go under the folder the cluster names in
``spark.checkpoint.dir``; a local session without one gets a fresh folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="cinemetry-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder for tables written by jobs of this application.

    ``spark.cinemetry.output.dir`` wins; otherwise a folder beside the
    checkpoints of this Spark application.
    """
    explicit = spark.conf.get("spark.cinemetry.output.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return f"{checkpoint_root(spark).rstrip('/')}/tables-{spark.sparkContext.applicationId}"


def table_path(spark: SparkSession, name: str) -> str:
    """Stable location of a named output table; a rerun replaces it."""
    return f"{output_root(spark)}/{name}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, never used location (for runs that must start empty)."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write to a new table in the shared folder and read it back.

    Unlike a checkpoint, a written table has its true size, which loops need:
    estimates that are carried from round to round grow beyond all bounds.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
