"""File-system checks through the session's Hadoop configuration."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside a folder, in order."""
    fs, p, _ = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def content_stamp(spark: SparkSession, path: str) -> str:
    """A short text that changes when a file, or a file in a flat folder, is replaced."""
    fs, p, _ = _fs(spark, path)
    files = sorted((s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p))
    return hashlib.sha256(repr(files).encode()).hexdigest()[:12]
