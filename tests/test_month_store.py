"""Tables that are lists of month folders: rewrites, shared months, readers at work and empty tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinemetry.operators.churn import shift_months_for
from cinemetry.plans import churn as churn_jobs
from cinemetry.sources import month_store
from cinemetry.sources.sinks import write_months
from tests.test_cases import SALES

NOVEMBER, DECEMBER = dt.date(2020, 11, 1), dt.date(2020, 12, 1)


@pytest.fixture
def sales(spark):
    rows = [(1, "2020-12-31"), (1, "2020-12-05"), (2, "2020-11-02"), (2, "2020-10-02"), (2, "2020-10-02"), (3, None)]
    return spark.createDataFrame([(d and dt.datetime.fromisoformat(d), 1, 1, c, "a", "d", "o", "p", 1.0, "x", 0.0) for c, d in rows], SALES)


def days(df):
    return sorted((r.cust_id, str(r.day_id.date()) if r.day_id else "", str(r.month_start or "")) for r in df.collect())


def test_rewrite_leaves_no_stale_rows_and_shares_other_months(spark, sales, tmp_path):
    root = str(tmp_path)
    month_store.store_table(sales, root, "sales")
    before = month_store.read_table(spark, root, "sales", sales.schema)
    moved = spark.createDataFrame([(1,)], "cust_id long")
    month_store.rewrite_months(spark, root, "sales", [NOVEMBER, DECEMBER],
                               lambda r: shift_months_for(r, moved, [DECEMBER], -1), sales.schema, into="moved")
    after = month_store.read_table(spark, root, "moved", sales.schema)
    same = [(2, "2020-10-02", "2020-10-01")] * 2 + [(2, "2020-11-02", "2020-11-01"), (3, "", "")]
    assert days(after) == sorted([(1, "2020-11-05", "2020-11-01"), (1, "2020-11-30", "2020-11-01"), *same])
    assert days(before) == days(month_store.read_table(spark, root, "sales", sales.schema)) == sorted(
        [(1, "2020-12-05", "2020-12-01"), (1, "2020-12-31", "2020-12-01"), *same])
    october = [f for f in after.inputFiles() if "2020-10-01" in f]
    assert october and set(october) <= set(before.inputFiles())


def test_readers_keep_the_table_they_opened(spark, sales, tmp_path):
    root = str(tmp_path)
    month_store.store_table(sales, root, "sales")
    opened = month_store.read_table(spark, root, "sales", sales.schema)
    month_store.rewrite_months(spark, root, "sales", [DECEMBER], lambda r: r.where("false"), sales.schema)
    assert opened.count() == 6
    assert month_store.read_table(spark, root, "sales", sales.schema).count() == 4


def test_failed_rewrites_change_nothing(spark, sales, tmp_path):
    root = str(tmp_path)
    month_store.store_table(sales, root, "sales")
    with pytest.raises(ValueError, match="2020-11-01"):
        month_store.rewrite_months(spark, root, "sales", [DECEMBER],
                                   lambda r: r.withColumn("day_id", F.add_months("day_id", -1).cast("timestamp_ntz")), sales.schema)
    assert month_store.read_table(spark, root, "sales", sales.schema).count() == 6


def test_empty_and_unknown_tables(spark, sales, tmp_path):
    root = str(tmp_path)
    month_store.store_table(sales.limit(0), root, "sales")
    empty = month_store.read_table(spark, root, "sales", sales.schema)
    assert empty.columns == [*sales.columns, "month_start"] and empty.count() == 0
    with pytest.raises(LookupError):
        month_store.read_table(spark, root, "other", sales.schema)


def test_jobs_store_the_sales_once(spark, odd, monkeypatch):
    churn_jobs.sales_in_months(spark, odd).count()

    def only_changed_months(df, path, ts="day_id"):
        assert df.agg(F.min(ts)).first()[0] >= dt.datetime(2020, 11, 1)
        write_months(df, path, ts)

    monkeypatch.setattr(month_store, "write_months", only_changed_months)
    assert churn_jobs.sales_in_months(spark, odd).count() > 0
    assert churn_jobs.move_sales_months(spark, odd).count() > 0
