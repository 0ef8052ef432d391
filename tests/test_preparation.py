"""Training sets, genre changes, usage increments and neighbour counts on small or drawn rows.

Hand-written rows are made up for the tests.
"""

import json

from pyspark.sql import functions as F

from cinemetry.config import GENRE_GROUPS
from cinemetry.operators import churn, movies, search
from cinemetry.plans import movies as movie_jobs
from cinemetry.plans import usage
from cinemetry.sources.tables import read_table


def test_reassigned_sales_take_catalogue_movies_of_the_target_genres(spark, sf001):
    sales = read_table(spark, sf001, "custsales").select(*churn.SALES_COLUMNS)
    catalogue = movies.shred(read_table(spark, sf001, "movie_docs")).where("movie_id % 2 = 0")
    cohort = sales.where("cust_id % 10 = 3").select("cust_id").distinct()
    out = churn.reassign_genres(sales, cohort, catalogue, seed=3, percent=100.0)
    inside = F.col("cust_id") % 10 == 3
    other = ~F.col("genre_id").isin(*GENRE_GROUPS["action_adventure"])
    assert out.count() == sales.count()
    assert out.where(~inside).exceptAll(sales.where(~inside)).count() == 0
    assert sales.where(inside & other).count() > 0 and out.where(inside & other).count() == 0
    changed = out.where(inside).exceptAll(sales.where(inside))
    assert changed.where("movie_id % 2 = 1").count() == 0


def test_training_sample_labels_the_cohort(spark):
    totals = spark.createDataFrame([(i,) for i in range(1000)], "cust_id long")
    cohort = spark.createDataFrame([(i,) for i in range(100)], "cust_id long")
    both = churn.training_sample(None, cohort, features=totals, churner_pct=100.0, other_pct=4.0).collect()
    assert sorted(r.cust_id for r in both if r.is_churner == 1) == list(range(100))
    assert 10 <= sum(r.is_churner == 0 for r in both) <= 65


def test_every_positive_stays_when_negatives_are_thinned(spark):
    labels = spark.createDataFrame([(i, int(i < 50)) for i in range(5000)], "cust_id long, is_churner int")
    kept = churn.downsample_negatives(labels, percent=2.0).collect()
    assert sum(r.is_churner for r in kept) == 50
    assert 60 <= len(kept) - 50 <= 140


def test_backtest_counts(spark):
    said = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 0), (5, 0), (6, 1)], "cust_id long, will_churn int")
    was = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, 0), (5, 0), (7, 1)], "cust_id long, is_churner int")
    assert tuple(churn.backtest(said, was).first()) == (1, 1, 1, 2, 0.6)


def test_similar_movies_as_json_keep_their_order(spark):
    ranked = spark.createDataFrame([(2, 7, "B", 1.5), (1, 9, "A", 2.0)], "rank int, movie_id long, title string, score double")
    assert [m["movie_id"] for m in json.loads(search.similar_movies_json(ranked).first().similar)] == [9, 7]


def test_slowed_customers_fade_out(spark):
    days = ["2020-12-31 10:00:00", "2020-12-01 00:00:00", "2020-11-30 23:59:59", "2020-10-31 00:00:00"]
    rows = [(d, c) for c in range(400) for d in days]
    sales = spark.createDataFrame(rows, "t string, cust_id long").select(
        F.to_timestamp_ntz("t").alias("day_id"), "cust_id",
        *[F.lit(None).cast("string").alias(c) for c in churn.SALES_COLUMNS if c not in ("day_id", "cust_id")])
    out = churn.slow_down(sales, spark.range(200).select(F.col("id").alias("cust_id")), seed=5)
    found = {}
    for r in out.collect():
        found.setdefault(r.cust_id, []).append(str(r.day_id))
    moved = ["2020-11-01 10:00:00", "2020-10-02 00:00:00"]
    slowed = sum(sorted(found[c]) == sorted([*moved, "2020-10-01 23:59:59", days[3]]) for c in range(200))
    steady = sum(sorted(found[c]) == sorted([*moved, *days[2:]]) for c in range(200))
    assert slowed + steady == 200 and 70 <= slowed <= 130
    assert all(sorted(found[c]) == sorted(days) for c in range(200, 400))


def test_similar_movies_by_title_equal_those_by_id(spark, sf001):
    corpus = movies.corpus(read_table(spark, sf001, "movie_docs"))
    titles = [(r.title, r.movie_id) for r in corpus.collect() if r.title is not None]
    names = [t for t, _ in titles]
    title = min(set(names), key=lambda t: (-names.count(t), t))
    by_id = movie_jobs.similar_movies(spark, sf001, movie_id=min(i for t, i in titles if t == title))
    want = sorted(tuple(r) for r in by_id.collect())
    assert sorted(tuple(r) for r in movie_jobs.similar_movies_title(spark, sf001).collect()) == want
    assert sorted(tuple(r) for r in movie_jobs.similar_movies(spark, sf001, title=title).collect()) == want
    assert movie_jobs.similar_movies_title(spark, sf001, title="no such film").count() == 0
