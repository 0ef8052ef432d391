"""Churn preparation: keyed draws, cohorts, rewrites and the model."""

import math

from pyspark.sql import functions as F

from cinemetry.operators import activity, churn, model
from cinemetry.operators.relational import keyed_sample, not_in
from cinemetry.sources.tables import read_table


def within(n, pool, rate):
    sd = math.sqrt(pool * rate * (1 - rate))
    return abs(n - pool * rate) <= 4 * sd + 1


def test_cohorts_disjoint_sized_and_layout_free(spark, sf001):
    sales = read_table(spark, sf001, "custsales")
    ext = read_table(spark, sf001, "customer_extension")
    a = churn.churn_cohorts(sales, ext, seed=7)
    b = churn.churn_cohorts(sales.repartition(13), ext.repartition(5), seed=7)
    rows = a.collect()
    assert sorted(rows) == sorted(b.collect())
    ids = [r.cust_id for r in rows]
    assert len(ids) == len(set(ids))
    pool = sales.select("cust_id").distinct().count()
    nov_bg = sum(1 for r in rows if r.month == 11 and r.is_profile is None)
    assert within(nov_bg, pool, 0.003) or nov_bg <= 4


def test_shift_keeps_rows_and_moves_only_cohort_late_sales(spark, sf001):
    sales = read_table(spark, sf001, "custsales")
    ext = read_table(spark, sf001, "customer_extension")
    cohort = churn.churn_cohorts(sales, ext, seed=7)
    shifted = churn.shift_activity(sales, cohort, seed=7)
    assert shifted.count() == sales.count()
    ids = {r.cust_id for r in cohort.collect()}
    late = F.col("day_id") >= F.lit("2020-11-01").cast("timestamp_ntz")
    moved_left = shifted.where(late & F.col("cust_id").isin(list(ids) or [-1])).count()
    assert moved_left == 0
    others_before = sales.where(~F.col("cust_id").isin(list(ids) or [-1])).exceptAll(
        shifted.where(~F.col("cust_id").isin(list(ids) or [-1])))
    assert others_before.count() == 0


def test_month_end_stays_month_end(spark):
    from cinemetry.functions.columns import shift_months
    df = spark.createDataFrame([("2020-11-30 10:15:00",), ("2020-12-31 00:00:00",), ("2020-12-15 08:00:00",)],
                               "t string").select(F.to_timestamp_ntz("t").alias("t"))
    got = [str(r.s) for r in df.select(shift_months("t", -1).alias("s")).orderBy("s").collect()]
    assert got == ["2020-10-31 10:15:00", "2020-11-15 08:00:00", "2020-11-30 00:00:00"]


def test_remove_discounts_after_strictly_after_august(spark):
    # Made-up sales at midnight on 1 and 2 August for one customer picked by the draw.
    rows = [("2020-08-01 00:00:00", 1, 1, 5, None, None, None, None, 1.99, "x", 0.2),
            ("2020-08-02 00:00:00", 1, 1, 5, None, None, None, None, 1.99, "x", 0.2)]
    df = spark.createDataFrame(rows, "t string, genre_id long, movie_id long, cust_id long, app string, "
                               "device string, os string, payment_method string, list_price double, "
                               "discount_type string, discount_percent double") \
        .withColumn("day_id", F.to_timestamp_ntz("t")).drop("t")
    cohort = spark.createDataFrame([(5,)], "cust_id long")
    out = churn.remove_discounts(df, cohort, seed=1, churner_rate=1.0).orderBy("day_id").collect()
    assert [r.discount_percent for r in out] == [0.2, 0.0]
    assert out[1].discount_type == "none"


def test_keyed_sample_size_and_keys(spark, sf001):
    contact = read_table(spark, sf001, "customer_contact")
    s = keyed_sample(contact, 20.0, 3, "t")
    n = s.count()
    assert within(n, contact.count(), 0.2)
    kept = {r.cust_id for r in s.collect()}
    # All rows of a drawn customer come along.
    assert n == sum(r.cust_id in kept for r in contact.collect())


def test_not_in_with_null_is_empty(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "cust_id long")
    other = spark.createDataFrame([(1,), (None,)], "cust_id long")
    assert not_in(df, other, "cust_id").count() == 0
    other2 = spark.createDataFrame([(1,)], "cust_id long")
    assert [r.cust_id for r in not_in(df, other2, "cust_id").collect()] == [2]


def test_model_beats_base_rate_on_holdout(spark, sf001):
    sales = read_table(spark, sf001, "custsales")
    ext = read_table(spark, sf001, "customer_extension")
    labels = activity.inactivity_label(sales)
    feats = model.model_features(sales, ext)
    scores, metrics = model.churn_scores(labels, feats, seed=11)
    m = metrics.first()
    assert m.holdout_log_loss < m.base_rate_log_loss
    s = scores.collect()
    assert len(s) == sales.select("cust_id").distinct().count()
    assert all(0 <= r.prob_churn <= 1 and r.will_churn == int(r.prob_churn >= 0.5) for r in s)


def test_calendar_attributes_of_new_years_eve(spark):
    from cinemetry.operators.marts import calendar_dimension
    days = spark.createDataFrame([("2019-12-31",)], "d string").select(F.to_date("d").alias("day_id"))
    r = calendar_dimension(days).first()
    assert (r.day_name, r.week_of_year, r.week_of_month, r.quarter_name) == ("TUESDAY", 53, 5, "Q4-2019")
    assert r.day_of_week == 3 and r.month_short_name == "DEC"


def test_update_and_delete_keep_sql_meaning(spark):
    from cinemetry.operators.relational import delete_where, update_where
    df = spark.createDataFrame([(1, 10, 0.2), (2, None, 0.3)], "id long, a long, d double")
    upd = update_where(df, F.col("a") > 5, {"a": F.col("a") + 1, "d": F.col("a") * 0.0})
    assert sorted(tuple(r) for r in upd.collect()) == [(1, 11, 0.0), (2, None, 0.3)]
    assert sorted(r.id for r in delete_where(df, F.col("a") > 5).collect()) == [2]


def test_churn_features_agree_with_totals(spark, sf001):
    from cinemetry.operators import marts
    from cinemetry.config import GENRES
    sales = read_table(spark, sf001, "custsales")
    feats = marts.churn_features(sales, read_table(spark, sf001, "customer_contact"),
                                 read_table(spark, sf001, "customer_extension"),
                                 read_table(spark, sf001, "customer_segment"), read_table(spark, sf001, "genre"))
    assert len(feats.columns) == 69
    rows = {r.cust_id: r for r in feats.collect()}
    assert len(rows) == feats.count()
    in_genres = sales.where(F.col("genre_id").between(1, 24))
    totals = {r.cust_id: r for r in activity.customer_totals(in_genres).collect()}
    for cid, r in rows.items():
        t = totals[cid]
        assert (r.views_total, r.paid_total, r.discount_total) == (t.views, t.paid_views, t.discounted_views)
        assert sum(r[g] for g in GENRES) == r.views_total
        assert r.views_m3 + r.views_m4 + r.views_m5 + r.views_m6 <= r.views_total


def test_partition_rewrite_equals_direct_shift(spark, odd):
    from cinemetry.plans import churn as churn_jobs
    sales = read_table(spark, odd, "custsales")
    ext = read_table(spark, odd, "customer_extension")
    via_table = churn_jobs.shift_activity(spark, odd)
    direct = churn.shift_activity(sales, churn.churn_cohorts(sales, ext, seed=churn_jobs.SEED),
                                  seed=churn_jobs.SEED)
    assert via_table.columns == direct.columns
    assert via_table.exceptAll(direct).count() == 0 and direct.exceptAll(via_table).count() == 0
