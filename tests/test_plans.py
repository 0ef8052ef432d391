"""Physical plans: pruning, single scans, no nested loops or Python evaluation."""

import re

from cinemetry.operators import activity, marts
from cinemetry.operators.movies import shred
from cinemetry.plans import churn as churn_jobs
from cinemetry.sources.tables import Tables


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str, table: str) -> list[int]:
    """Column counts of each scan of ``table`` in a plan."""
    out = []
    for cols, path in re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\].*?Location: [^\[]*\[([^\]]*)\]", plan):
        if path.rstrip("/").endswith(f"/{table}.parquet"):
            out.append(len(cols.split(",")))
    return out


def no_slow_operators(plan: str):
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_churn_features_scans_fact_once_with_few_columns(spark, sf001):
    t = Tables(spark, sf001)
    plan = executed(marts.churn_features(t.custsales, t.customer_contact, t.customer_extension,
                                         t.customer_segment, t.genre))
    assert len(scans(plan, "custsales")) == 1 and scans(plan, "custsales")[0] <= 5
    no_slow_operators(plan)


def test_dashboard_plan(spark, sf001):
    t = Tables(spark, sf001)
    plan = executed(marts.sales_dashboard(t.custsales, t.customer_contact, t.customer_extension,
                                          t.customer_segment, t.genre, shred(t.movie_docs)))
    assert len(scans(plan, "custsales")) == 1
    no_slow_operators(plan)


def test_month_windows_add_no_second_shuffle(spark, sf001):
    grid = activity.monthly_grid(Tables(spark, sf001).custsales)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = executed(activity.rolling_share(grid))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1


def test_sales_in_months_prunes_partitions(spark, sf001):
    df = churn_jobs.sales_in_months(spark, sf001)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert re.search(r"PartitionFilters: \[.*month_start.* IN \(", plan)
