"""Facts stored by month, where a table is a list of month folders.

Folders are written once and never changed.  A rewrite stores the months it
touches in new folders and then writes a new list, so readers see a table either
before or after it, months left without rows are simply not listed, and a changed
copy of a table shares all other months with it.  A store is a folder:

- ``data/load=<id>/month_start=<date>``: rows of one month from one write;
- ``lists/<table>/v=<number>``: folders of a table; the newest complete list counts.

Each table may have one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from cinemetry.sources.files import child_folders
from cinemetry.sources.sinks import write_months
from cinemetry.streaming.versioned import committed_versions, version_path, write_version


def has_table(spark: SparkSession, root: str, table: str) -> bool:
    return bool(committed_versions(spark, f"{root}/lists/{table}"))


def store_table(df: DataFrame, root: str, table: str, ts: str = "day_id") -> None:
    """Store all rows of ``df`` as a table of their own, in place of an earlier one of that name."""
    _set_folders(df.sparkSession, root, table, _write(df, root, ts))


def read_table(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """The columns of ``schema`` and ``month_start``, by which folders are skipped."""
    return _read(spark, root, _folders(spark, root, table), schema)


def rewrite_months(spark: SparkSession, root: str, table: str, months: Iterable, change: Callable[[DataFrame], DataFrame],
                   schema: StructType, into: str | None = None, ts: str = "day_id") -> None:
    """Replace the rows of the given months by what ``change`` makes of them.

    Only these months are read and written; changed rows must stay within them.
    With ``into`` the result becomes the table of that name and ``table`` stays as it is.
    """
    names = {f"month_start={m.isoformat()}" for m in months}
    folders = _folders(spark, root, table)
    touched = [f for f in folders if _month(f) in names]
    new = _write(change(_read(spark, root, touched, schema).drop("month_start")), root, ts)
    outside = sorted({_month(f) for f in new} - names)
    if outside:
        raise ValueError(f"changed rows left the rewritten months: {outside}")
    _set_folders(spark, root, into or table, [f for f in folders if _month(f) not in names] + new)


def _month(folder: str) -> str:
    return folder.rsplit("/", 1)[1]


def _write(df: DataFrame, root: str, ts: str) -> list[str]:
    load = f"load=w{uuid.uuid4().hex[:12]}"
    write_months(df, f"{root}/data/{load}", ts)
    return [f"{load}/{name}" for name in child_folders(df.sparkSession, f"{root}/data/{load}") if name.startswith("month_start=")]


def _read(spark: SparkSession, root: str, folders: list[str], schema: StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], StructType([*schema.fields]).add("month_start", DateType()))
    rows = spark.read.schema(schema).option("basePath", f"{root}/data").parquet(*(f"{root}/data/{f}" for f in folders))
    return rows.select(*schema.names, rows["month_start"].cast("date"))


def _folders(spark: SparkSession, root: str, table: str) -> list[str]:
    versions = committed_versions(spark, f"{root}/lists/{table}")
    if not versions:
        raise LookupError(f"no table {table} in {root}")
    rows = spark.read.schema("folder string").parquet(version_path(f"{root}/lists/{table}", versions[-1]))
    return sorted(r.folder for r in rows.collect())


def _set_folders(spark: SparkSession, root: str, table: str, folders: list[str]) -> None:
    path = f"{root}/lists/{table}"
    rows = spark.createDataFrame([(f,) for f in folders], "folder string").coalesce(1)
    write_version(rows, path, max(committed_versions(spark, path), default=-1) + 1)
