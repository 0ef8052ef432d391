"""Hand-built edge cases for the operators (all rows are made up for the tests)."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cinemetry.operators import activity, usage
from cinemetry.functions.columns import age_band
from cinemetry.sources.delimited import read_delimited

SALES = ("day_id timestamp_ntz, genre_id long, movie_id long, cust_id long, app string, device string, "
         "os string, payment_method string, list_price double, discount_type string, discount_percent double")


def sales(spark, rows):
    """rows: (cust_id, 'yyyy-mm-dd', genre_id, list_price, discount_percent)."""
    full = [(dt.datetime.fromisoformat(d), g, 1, c, "a", "d", "o", "p", lp, "x", dp) for c, d, g, lp, dp in rows]
    return spark.createDataFrame(full, SALES)


def test_age_band_bounds(spark):
    ages = [8, 9, 24, 25, 40, 41, 56, 57, 75, 76, None]
    df = spark.createDataFrame([(a,) for a in ages], "age long")
    got = [r.b for r in df.select(age_band("age").alias("b")).collect()]
    assert got == [None, "Gen Z", "Gen Z", "Millenials", "Millenials", "Gen X", "Gen X",
                   "Boomer", "Boomer", "Silent Generation", None]


def test_zero_and_null_months(spark):
    df = sales(spark, [(1, "2020-10-05", 1, 1.0, 0.0)])
    grid = {r.month_offset: r.views for r in activity.monthly_activity(df).collect()}
    assert grid[1] == 0 and grid[3] == 1 and len(grid) == 14
    sparse = activity.sparse_activity(df).first()
    assert sparse.views_m1 is None and sparse.views_m3 == 1 and sparse.recent_views == 1


def test_genre_six_counts_in_two_groups(spark):
    r = activity.genre_groups(sales(spark, [(1, "2020-01-01", 6, 1.0, 0.0)])).first()
    assert (r.action_adventure, r.docu_crime, r.family_friendly, r.drama_romance) == (1, 1, 0, 0)


def test_prior_month_ratio_rounds_half_away(spark):
    rows = [(1, "2020-01-10", 1, 1.0, 0.0)] * 200 + [(1, "2020-02-10", 1, 1.0, 0.0)] * 57 \
        + [(1, "2020-04-10", 1, 1.0, 0.0)] * 5
    grid = activity.monthly_grid(sales(spark, rows))
    r = {str(x.month): x.ratio for x in activity.prior_month_ratio(grid).collect()}
    assert float(r["2020-02-01"]) == 0.29
    assert r["2020-04-01"] is None


def test_trend_without_recent_views_is_flat(spark):
    df = sales(spark, [(1, "2019-03-01", 1, 1.0, 0.5)])
    assert activity.trend_vs_lifetime(df).first().trend == "flat"
    assert activity.trend_delta(df).first().paid_ratio_trend is None


def test_inactivity_label_gap(spark):
    months = ["2020-05-03", "2020-06-03", "2020-07-03", "2020-08-03", "2020-09-03", "2020-10-03", "2020-11-03"]
    active = [(1, d, 1, 1.0, 0.0) for d in months]
    gap = [(2, d, 1, 1.0, 0.0) for d in months if not d.startswith("2020-08")]
    got = {r.cust_id: r.is_churner for r in activity.inactivity_label(sales(spark, active + gap)).collect()}
    assert got == {1: 1, 2: 0}


def test_units_normalised(spark):
    payload = ('{"items":[{"unit":"ocpu hours","computedQuantity":2.5},'
               '{"unit":"Gigabyte Per Month","computedQuantity":1234},{"unit":"Requests","computedQuantity":7}]}')
    df = spark.createDataFrame([("a", dt.date(2022, 9, 1), dt.datetime(2022, 9, 1), payload)],
                               "acct_name string, month_end_date date, loaded_at timestamp_ntz, usage_payload string")
    rows = usage.normalize_units(df).orderBy("unit").collect()
    assert [(r.unit, r.ocpu_hours, None if r.tb is None else float(r.tb)) for r in rows] == [
        ("Gigabyte Per Month", None, 1.23), ("ocpu hours", 3, None)]


def test_delimited_cleaning(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "contacts.csv"), "w") as f:
        f.write("cust_id,last_name,postal_code,loc_lat\n")
        f.write('1,"Smith, Jr.",  12345  ,41.5\n')
        f.write("\n")
        f.write("2,Short\n")
        f.write('3,"Longname",123456789012345,x\n')
    df = read_delimited(spark, f"{folder}/*.csv",
                        "cust_id bigint, last_name string, postal_code string, loc_lat double",
                        {"last_name": 200, "postal_code": 10})
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(1, "Smith, Jr.", "12345", 41.5), (2, "Short", None, None), (3, "Longname", "1234567890", None)]


def test_rounded_ratio_matches_exact_fractions(spark):
    import random
    from decimal import Decimal
    from fractions import Fraction
    from cinemetry.functions.columns import count_ratio, rounded_ratio

    rng = random.Random(7)
    pairs = [(rng.randint(-10**9, 10**9), rng.choice([0, rng.randint(1, 10**6)])) for _ in range(2000)]
    pairs += [(57, 200), (-57, 200), (1, 8), (5, 24), (0, 3)]

    def half_away(n, d):
        if d == 0:
            return None
        q = Fraction(abs(n) * 100, d)
        whole = int(q + Fraction(1, 2))
        return Decimal(whole * (1 if n >= 0 else -1)) / 100

    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.r for r in df.select(rounded_ratio(F.col("n"), F.col("d")).alias("r")).collect()]
    assert got == [half_away(n, d) for n, d in pairs]
    counts = df.where("n >= 0")
    assert [r.r for r in counts.select(count_ratio(F.col("n"), F.col("d")).alias("r")).collect()] == [half_away(n, d) for n, d in pairs if n >= 0]
