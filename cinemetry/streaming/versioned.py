"""Per-batch output folders for ``foreachBatch`` sinks and small file-system checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetry.sources.files import _fs


def committed_versions(spark: SparkSession, target: str) -> list[int]:
    """Batch ids of fully written versions under ``target``."""
    fs, root, jvm = _fs(spark, target)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def version_path(target: str, batch_id: int) -> str:
    return f"{target.rstrip('/')}/v={batch_id:010d}"


def read_all(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Union of every committed version (for append-only batch outputs)."""
    versions = committed_versions(spark, target)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[version_path(target, v) for v in versions])


def write_version(df: DataFrame, target: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(version_path(target, batch_id))


def single_file_glob(name: str) -> str:
    """A glob matching exactly one file name (a file source needs a pattern)."""
    return f"{name[:-1]}[{name[-1]}]"

