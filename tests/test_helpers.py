"""Small building blocks: readers, writers, joins and text columns (made-up rows)."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from cinemetry.functions.columns import concat_text, count_pattern, load_stamp, month_from_key, month_key
from cinemetry.operators.relational import semi_join_any, semi_join_where, top_rows
from cinemetry.operators.search import query_frame
from cinemetry.sources.sinks import append_rows
from cinemetry.sources.tables import register_external_table, scan_parquet


def test_text_and_month_columns(spark):
    df = spark.createDataFrame([("a", None, "2020-11-30"), (None, None, None)], "x string, y string, d string")
    rows = df.select(concat_text("x", "y").alias("c"), count_pattern("x", "a").alias("n"),
                     month_key(F.to_date("d")).alias("k"), month_from_key(F.lit("2020-11")).alias("m"),
                     load_stamp(dt.datetime(2022, 1, 1)).alias("t")).collect()
    assert [(r.c, r.n, r.k) for r in rows] == [("a", 1, "2020-11"), (None, 0, None)]
    assert rows[0].m == dt.date(2020, 11, 1) and rows[0].t == dt.datetime(2022, 1, 1)


def test_semi_joins_and_top_rows(spark):
    df = spark.createDataFrame([(1, 5), (2, 6), (3, 7), (3, 7)], "k long, v long")
    a = spark.createDataFrame([(1,), (1,)], "k long")
    b = spark.createDataFrame([(3,), (None,)], "k long")
    assert sorted(r.k for r in semi_join_any(df, [a, b], "k").collect()) == [1, 3, 3]
    lim = spark.createDataFrame([(2, 6), (3, 0)], "k long, lim long")
    assert [r.k for r in semi_join_where(df, lim, ["k"], df["v"] <= lim["lim"]).collect()] == [2]
    assert [r.k for r in top_rows(df, [F.col("v").desc()], 2, [F.col("k")]).collect()] == [3, 3]


def test_parquet_scan_external_table_and_append(spark):
    folder = tempfile.mkdtemp(prefix="tbl-")
    spark.createDataFrame([(1, "a")], "k long, v string").write.parquet(f"{folder}/t/part=1")
    spark.createDataFrame([(2, "b", 0.5)], "k long, v string, w double").write.parquet(f"{folder}/t/part=2")
    assert "w" in scan_parquet(spark, f"{folder}/t", "all").columns
    assert "w" not in scan_parquet(spark, f"{folder}/t", "first").columns
    assert scan_parquet(spark, f"{folder}/t", schema="k long").count() == 2
    append_rows(spark.createDataFrame([(3,)], "k long"), f"{folder}/u", ["k", "v"])
    t = register_external_table(spark, "helper_test_table", f"{folder}/u")
    assert [tuple(r) for r in t.collect()] == [(3, None)]


def test_query_frame_tokenises_phrases(spark):
    q = query_frame(spark, [(1, "title", "The River!", 1.0, "g")])
    assert q.first().ptoks == ["the", "river"]
