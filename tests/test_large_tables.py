"""Jobs whose shuffles and memory must stay small on large tables (made-up rows)."""

import datetime as dt
from contextlib import contextmanager

from pyspark.sql import functions as F

from cinemetry.operators import activity, audience, churn
from cinemetry.operators.relational import not_in
from cinemetry.streaming.usage_snapshots import apply_snapshots


@contextmanager
def static_plans(spark):
    """Plans as they are for tables too large for Spark to broadcast by itself."""
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sales(spark, rows):
    """Sales of (customer, movie, day, discount percent)."""
    df = spark.createDataFrame([(c, m, dt.datetime.fromisoformat(d), p) for c, m, d, p in rows],
                               "cust_id long, movie_id long, day_id timestamp_ntz, discount_percent double")
    texts = [F.lit("x").alias(c) for c in ("app", "device", "os", "payment_method", "discount_type")]
    return df.select("*", F.lit(1).cast("long").alias("genre_id"), F.lit(2.0).alias("list_price"), *texts)


VIEWS = [(1, 5, "2019-01-03", 0.0), (1, 5, "2019-01-04", 1.0), (1, 6, "2019-02-01", 0.5), (1, 6, "2019-04-01", 0.0)]


def test_recommendations_shuffle_sales_once(spark, monkeypatch):
    monkeypatch.setattr(audience, "PART_ROWS", 1)
    rows = [(1, 1, "2020-01-01", 0.0), (1, 2, "2020-01-01", 0.0), (2, 3, "2020-01-01", 0.0)]
    related = spark.createDataFrame([(1, 1, 2), (1, 2, 3), (1, 3, 4), (2, 1, 4), (2, 2, 3)], "seed_id long, rank int, movie_id long")
    with static_plans(spark):
        df = audience.recommend_movies(sales(spark, rows), related)
        assert plan_of(df).count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in df.orderBy("rank").collect()] == [(1, 1, 3, 18, 1), (1, 2, 4, 18, 2)]


def test_account_with_whole_catalogue_gives_no_pairs(spark):
    # One account has seen 30,000 movies, which would be 450 million pairs.
    wide = spark.range(30_000).select(F.lit(0).cast("long").alias("cust_id"), F.col("id").alias("movie_id"))
    few = spark.createDataFrame([(c, m) for c in range(1, 12) for m in (7, 20 + c)], "cust_id long, movie_id long")
    df = audience.also_watched(wide.unionByName(few), spark.range(30_000).select(F.col("id").alias("movie_id")))
    got = {(r.seed_id, r["rank"]): (r.movie_id, r.both, round(r.similarity, 4)) for r in df.where("seed_id IN (7, 21, 29999)").collect()}
    assert len(got) == 30
    assert got[7, 1] == (21, 2, round(2 / 12, 4)) and got[7, 10] == (30, 2, round(2 / 12, 4))
    assert got[21, 1] == (0, 1, 0.5) and got[29999, 10] == (10, 1, 1.0)


def test_not_in_leaves_large_table_in_place(spark):
    with static_plans(spark):
        df = not_in(spark.range(10).toDF("cust_id"), spark.range(8).toDF("cust_id"), "cust_id")
        assert "Exchange hashpartitioning" not in plan_of(df)
    assert sorted(r.cust_id for r in df.collect()) == [8, 9]


def counts_gathered_sales(df) -> bool:
    """Whether sales are brought together by customer before any wide row of counts is held."""
    plan = plan_of(df)
    return -1 < plan.rfind("HashAggregate") < plan.find("REPARTITION_BY_COL")


def test_prior_month_ratio_sorts_no_months(spark):
    df = activity.prior_month_ratio(activity.monthly_grid(sales(spark, VIEWS)))
    assert "Window" not in plan_of(df)
    got = {str(r.month): (r.views, r.ratio and float(r.ratio)) for r in df.collect()}
    assert len(got) == 23 and got["2019-02-01"] == (1, 0.5) and got["2019-04-01"] == (1, None)


def test_trend_vs_prior_sorts_no_months(spark):
    df = activity.trend_vs_prior(activity.monthly_grid(sales(spark, VIEWS)))
    assert "Window" not in plan_of(df)
    assert [r.trend for r in df.orderBy("month").limit(4).collect()] == ["up", "flat", "down", "down"]


def test_rolling_sums_sort_no_months(spark):
    df = activity.rolling_sums(activity.monthly_grid(sales(spark, VIEWS)))
    assert "Window" not in plan_of(df)
    assert [tuple(r)[2:] for r in df.orderBy("month").limit(5).collect()] == [(2, 1, 1), (3, 2, 2), (3, 2, 2), (2, 2, 1), (1, 1, 0)]


def test_rolling_share_sorts_no_months(spark):
    df = activity.rolling_share(activity.monthly_grid(sales(spark, VIEWS)))
    assert "Window" not in plan_of(df)
    got = [tuple(None if x is None else float(x) for x in tuple(r)[2:]) for r in df.orderBy("month").limit(4).collect()]
    assert got == [(0.5, 0.5, 0.5), (1.0, 0.67, 0.67), (None, 0.67, 0.67), (1.0, 1.0, 0.75)]


def test_trend_vs_prior_counts_gathered_sales(spark):
    assert counts_gathered_sales(activity.trend_vs_prior(activity.monthly_grid(sales(spark, VIEWS))))


def test_rolling_sums_count_gathered_sales(spark):
    assert counts_gathered_sales(activity.rolling_sums(activity.monthly_grid(sales(spark, VIEWS))))


def test_rolling_share_counts_gathered_sales(spark):
    assert counts_gathered_sales(activity.rolling_share(activity.monthly_grid(sales(spark, VIEWS))))


def test_slow_down_leaves_sales_in_place(spark):
    rows = [(1, 1, "2020-12-31", 0.0), (2, 1, "2020-12-31", 0.0)]
    with static_plans(spark):
        df = churn.slow_down(sales(spark, rows), spark.createDataFrame([(1,)], "cust_id long"))
        assert "Exchange hashpartitioning" not in plan_of(df)
    assert {r.cust_id: str(r.day_id)[:10] for r in df.collect()} == {1: "2020-11-01", 2: "2020-12-31"}


def test_snapshot_payloads_stay_out_of_windows(spark):
    # Made-up payloads; the first account's mid-month snapshot is replaced by a later one.
    batch = spark.createDataFrame([("a", dt.date(2021, 5, 10), dt.datetime(2021, 5, 10), '{"items": []}'),
                                   ("a", dt.date(2021, 5, 20), dt.datetime(2021, 5, 20), '{"items": []}'),
                                   ("a", dt.date(2021, 5, 20), dt.datetime(2021, 5, 20), '{"items": []}'),
                                   ("b", dt.date(2021, 5, 10), dt.datetime(2021, 5, 10), '{"items": []}')],
                                  "acct_name string, month_end_date date, loaded_at timestamp_ntz, usage_payload string")
    df = apply_snapshots(batch.limit(0), batch)
    assert "Window" not in plan_of(df)
    assert sorted((r.acct_name, r.month_end_date.day) for r in df.collect()) == [("a", 20), ("b", 10)]
