"""Daily usage, billing corrections and exact costs on small rows made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from cinemetry.functions.columns import exact_product
from cinemetry.operators import audience, usage

SNAPSHOTS = "acct_name string, month_end_date date, loaded_at timestamp_ntz, usage_payload string"
RATES = "resource_name string, cross_charge_price decimal(18,6)"


def payload(**quantities):
    return json.dumps({"items": [{"skuName": sku, "unit": "TB", "computedQuantity": q, "compartmentPath": "a/b/c/d/e"}
                                 for sku, q in quantities.items()]})


def snapshot(end, loaded, text):
    return ("acct", dt.date.fromisoformat(end), dt.datetime.fromisoformat(loaded), text)


def test_products_keep_every_decimal(spark):
    q, p = Decimal("-123456789012345678.0123456789"), Decimal("1.234567")
    small = Decimal("0.0000000001"), Decimal("0.000001")
    rows = spark.createDataFrame([(q, p), small, (None, p)], "q decimal(28,10), p decimal(18,6)")
    got = [r.v for r in rows.select(exact_product(F.col("q"), F.col("p")).alias("v")).collect()]
    assert got == [Decimal("-152415677640604566.6666675677625363"), Decimal("0.0000000000000001"), None]


def test_month_to_date_totals_spread_over_their_days(spark):
    rows = [snapshot("2022-03-03", "2022-03-03", payload(x=4)), snapshot("2022-03-06", "2022-03-06", payload(x=1, y=6)),
            snapshot("2022-03-06", "2022-03-05", payload(x=900)), snapshot("2022-03-09", "2022-03-09", '{"items": [')]
    got = {(r.sku, r.day.day): r.quantity for r in usage.daily_usage(spark.createDataFrame(rows, SNAPSHOTS)).collect()}
    assert got == {**{("x", d): 2.0 for d in (1, 2)}, **{("x", d): -1.0 for d in (3, 4, 5)},
                   **{("y", d): 0.0 for d in (1, 2)}, **{("y", d): 2.0 for d in (3, 4, 5)}}


def test_only_changed_closed_months_are_corrected(spark):
    rows = [snapshot("2022-04-01", "2022-04-01", payload(x=1.5, y=2)), snapshot("2022-04-01", "2022-05-20", payload(x=4, y=2, z=1)),
            snapshot("2022-05-01", "2022-05-01", payload(x=1)), snapshot("2022-05-01", "2022-05-02", payload(x=1)),
            snapshot("2022-05-15", "2022-05-15", payload(x=1)), snapshot("2022-05-15", "2022-05-16", payload(x=9))]
    rates = spark.createDataFrame([(" X", Decimal("9")), ("x", Decimal("0.1"))], RATES)
    got = usage.billing_adjustments(spark.createDataFrame(rows, SNAPSHOTS), rates).orderBy("sku").collect()
    assert [(r.usage_month, r.sku, r.billed_quantity, r.restated_quantity, r.adjustment) for r in got] == [
        (dt.date(2022, 3, 1), "x", Decimal("1.5"), Decimal(4), Decimal("0.25")),
        (dt.date(2022, 3, 1), "z", Decimal(0), Decimal(1), None)]


def test_audiences_count_each_customer_once(spark):
    views = [(1, 10), (1, 10), (1, 11), (2, 10), (2, 11), (2, 12), (3, 12), (3, 99)]
    sales = spark.createDataFrame(views, "cust_id long, movie_id long")
    movies = spark.createDataFrame([(10,), (11,), (11,), (12,)], "movie_id long")
    got = {(r.seed_id, r["rank"]): (r.movie_id, r.both, round(r.similarity, 4)) for r in audience.also_watched(sales, movies).collect()}
    assert got == {(10, 1): (11, 2, 1.0), (10, 2): (12, 1, 0.3333), (11, 1): (10, 2, 1.0), (11, 2): (12, 1, 0.3333),
                   (12, 1): (10, 1, 0.3333), (12, 2): (11, 1, 0.3333)}
