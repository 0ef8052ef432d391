"""Churn preparation: cohorts, fact rewrites, training sets, model and backtest.

Every random choice is a keyed hash draw (see ``keyed_uniform``): the same
seed gives the same cohorts and rewrites under any partitioning, retries of
lost tasks redraw the same values, and each draw has its own step name so
draws are independent.  Cohort membership is attached to the fact with a
join on ``cust_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetry.config import DEFAULT_SEED, GENRE_GROUPS
from cinemetry.functions.columns import (keyed_int, keyed_uniform,
                                         month_number, shift_months)
from cinemetry.operators.activity import customer_totals
from cinemetry.operators.relational import few
from cinemetry.sources.sinks import months_filter
from cinemetry.session import materialize

SALES_COLUMNS = ("day_id", "genre_id", "movie_id", "cust_id", "app", "device",
                 "os", "payment_method", "list_price", "discount_type",
                 "discount_percent")


def _ts(d: dt.date) -> F.Column:
    return F.lit(d).cast("timestamp_ntz")


def churn_cohorts(sales: DataFrame, extension: DataFrame, seed: int = DEFAULT_SEED,
                  nov_profile: float = 0.31, nov_background: float = 0.003,
                  dec_profile: float = 0.70, dec_background: float = 0.003,
                  min_age: int = 25, max_age: int = 40) -> DataFrame:
    """November and December churner cohorts, each draw excluding earlier picks.

    Returns cust_id, month (11 or 12) and is_profile (1 for profile draws,
    else NULL).  One aggregate over the fact gives the candidates and their
    action-adventure counts; the four draws are one ``when`` chain.
    """
    aa = F.col("genre_id").isin(*GENRE_GROUPS["action_adventure"])
    cand = sales.groupBy("cust_id").agg(F.count_if(aa).alias("aa_views"))
    ext = extension.select("cust_id", "age", "yrs_current_employer", "work_experience",
                           "yrs_residence", "insuff_funds_incidents")
    c = cand.join(ext, "cust_id", "left")
    profile = (F.col("age").between(min_age, max_age)
               & (F.col("yrs_current_employer") < 4) & (F.col("work_experience") > 5)
               & (F.col("yrs_residence") < 6) & (F.col("insuff_funds_incidents") > 0)
               & (F.col("aa_views") > 25))
    profile = F.coalesce(profile, F.lit(False))
    u = [keyed_uniform(seed, step, "cust_id") for step in
         ("cohort_nov_profile", "cohort_nov_background", "cohort_dec_profile",
          "cohort_dec_background")]
    pick = (F.when(profile & (u[0] < nov_profile), F.struct(F.lit(11).alias("m"), F.lit(1).alias("p")))
            .when(u[1] < nov_background, F.struct(F.lit(11).alias("m"), F.lit(None).cast("int").alias("p")))
            .when(profile & (u[2] < dec_profile), F.struct(F.lit(12).alias("m"), F.lit(1).alias("p")))
            .when(u[3] < dec_background, F.struct(F.lit(12).alias("m"), F.lit(None).cast("int").alias("p"))))
    return (c.select("cust_id", pick.alias("pick")).where(F.col("pick").isNotNull())
            .select("cust_id", F.col("pick.m").cast("int").alias("month"),
                    F.col("pick.p").cast("int").alias("is_profile")))


def _with_cohort_flag(sales: DataFrame, cohort: DataFrame, name: str = "_in_cohort") -> DataFrame:
    ids = few(materialize(cohort.select("cust_id").distinct())).withColumn(name, F.lit(True))
    return (sales.join(ids, "cust_id", "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(False))))


def shift_activity(sales: DataFrame, cohort: DataFrame, seed: int = DEFAULT_SEED,
                   first: dt.date = dt.date(2020, 11, 1), last: dt.date = dt.date(2020, 12, 1),
                   min_months: int = 3, max_months: int = 11) -> DataFrame:
    """Move cohort sales of the months first..last back 3 to 11 months.

    The number of months is drawn per row from a hash of the row's values,
    so exact repeats move alike and the result is the same on any layout.
    """
    end_month = month_number(last) + 1
    end = dt.date(end_month // 12, end_month % 12 + 1, 1)
    flagged = _with_cohort_flag(sales.select(*SALES_COLUMNS), cohort)
    in_window = (F.col("day_id") >= _ts(first)) & (F.col("day_id") < _ts(end))
    k = keyed_int(seed, "shift_months", min_months, max_months, *SALES_COLUMNS)
    moved = shift_months("day_id", -k)
    return flagged.withColumn(
        "day_id", F.when(F.col("_in_cohort") & in_window, moved).otherwise(F.col("day_id"))
    ).select(*SALES_COLUMNS)


def remove_discounts(sales: DataFrame, cohort: DataFrame, seed: int = DEFAULT_SEED,
                     after: dt.datetime = dt.datetime(2020, 8, 1),
                     churner_rate: float = 0.70, everyone_rate: float = 0.10) -> DataFrame:
    """Zero the discount after a moment for sampled churners and customers."""
    flagged = _with_cohort_flag(sales.select(*SALES_COLUMNS), cohort)
    picked = ((F.col("_in_cohort") & (keyed_uniform(seed, "discount_churners", "cust_id") < churner_rate))
              | (keyed_uniform(seed, "discount_everyone", "cust_id") < everyone_rate))
    hit = picked & (F.col("day_id") > F.lit(after).cast("timestamp_ntz"))
    return flagged.select(
        *[F.when(hit, F.lit(0.0)).otherwise(F.col(c)).alias(c) if c == "discount_percent"
          else F.when(hit, F.lit("none")).otherwise(F.col(c)).alias(c) if c == "discount_type"
          else F.col(c) for c in SALES_COLUMNS])


def reassign_genres(sales: DataFrame, cohort: DataFrame, movies: DataFrame, seed: int = DEFAULT_SEED,
                    genres=GENRE_GROUPS["action_adventure"], percent: float = 15.0) -> DataFrame:
    """Give a sample of cohort customers' other sales a random target-genre movie.

    Donors are the distinct (genre, movie, price) combinations of the target
    genres whose movie is in the catalogue ``movies``.  Each sampled sale draws
    a donor from a hash of its values and takes that donor's genre, movie and
    list price; all donors are equally likely.
    """
    target = F.col("genre_id").isin(*genres)
    donors = (sales.where(target).select("genre_id", "movie_id", "list_price").distinct()
              .join(movies.select("movie_id").distinct(), "movie_id", "left_semi"))
    # Donors are numbered within their genre; a drawn number falls to one genre's stretch.
    numbered = materialize(donors.select(
        F.col("genre_id").alias("_g"), F.col("movie_id").alias("_m"), F.col("list_price").alias("_p"),
        F.row_number().over(Window.partitionBy("genre_id").orderBy("movie_id", "list_price")).alias("_donor")))
    sizes = [(r["_g"], r["count"]) for r in numbered.groupBy("_g").count().orderBy("_g").collect()]
    flagged = _with_cohort_flag(sales.select(*SALES_COLUMNS), cohort)
    n = sum(size for _, size in sizes)
    if n == 0:
        return flagged.select(*SALES_COLUMNS)
    pick = (F.col("_in_cohort") & ~target
            & (keyed_uniform(seed, "reassign_sample", *SALES_COLUMNS) < percent / 100.0))
    drawn = F.floor(keyed_uniform(seed, "reassign_donor", *SALES_COLUMNS) * n).cast("long")
    genre, number, before = F.lit(None).cast("long"), F.lit(None).cast("long"), n
    for g, size in reversed(sizes):
        before -= size
        here = F.col("_drawn") < before + size
        genre, number = F.when(here, F.lit(g)).otherwise(genre), F.when(here, F.col("_drawn") - before + 1).otherwise(number)
    # Sales that keep their movie join nothing, under many keys so that no task gets them all.
    other = -F.pmod(F.xxhash64(*SALES_COLUMNS), F.lit(10_000)) - 1
    with_idx = flagged.withColumn("_pick", pick).withColumn("_drawn", drawn).select(
        "*", F.when(F.col("_pick"), genre).otherwise(F.lit(0)).alias("_g0"),
        F.when(F.col("_pick"), number).otherwise(other).alias("_want"))
    joined = with_idx.join(numbered, (F.col("_g0") == F.col("_g")) & (F.col("_want") == F.col("_donor")), "left")
    return joined.select(
        F.col("day_id"),
        F.when(F.col("_pick"), F.col("_g")).otherwise(F.col("genre_id")).alias("genre_id"),
        F.when(F.col("_pick"), F.col("_m")).otherwise(F.col("movie_id")).alias("movie_id"),
        *[F.col(c) for c in ("cust_id", "app", "device", "os", "payment_method")],
        F.when(F.col("_pick"), F.col("_p")).otherwise(F.col("list_price")).alias("list_price"),
        F.col("discount_type"), F.col("discount_percent"))


def training_sample(sales: DataFrame, cohort: DataFrame, seed: int = DEFAULT_SEED,
                    churner_pct: float = 12.0, other_pct: float = 4.0,
                    features: DataFrame | None = None) -> DataFrame:
    """Labelled sample: churner_pct % of the cohort and other_pct % of the rest.

    ``features`` defaults to the customer totals of ``sales``.
    """
    feats = features if features is not None else customer_totals(sales)
    ids = cohort.select("cust_id").distinct().withColumn("_churner", F.lit(1))
    labelled = feats.join(ids, "cust_id", "left").withColumn(
        "is_churner", F.coalesce(F.col("_churner"), F.lit(0)).cast("int")).drop("_churner")
    keep = F.when(F.col("is_churner") == 1,
                  keyed_uniform(seed, "train_churners", "cust_id") < churner_pct / 100.0) \
        .otherwise(keyed_uniform(seed, "train_others", "cust_id") < other_pct / 100.0)
    return labelled.where(keep)


def downsample_negatives(labels: DataFrame, seed: int = DEFAULT_SEED,
                         percent: float = 1.0) -> DataFrame:
    """All positive labels and a keyed percent sample of the negatives."""
    keep = (F.col("is_churner") == 1) | (
        keyed_uniform(seed, "negatives", "cust_id") < percent / 100.0)
    return labels.where(keep).select("cust_id", "is_churner")


def backtest(predictions: DataFrame, actual: DataFrame) -> DataFrame:
    """Confusion counts and accuracy of predictions against later labels."""
    j = predictions.select("cust_id", "will_churn").join(
        actual.select("cust_id", "is_churner"), "cust_id")
    p, a = F.col("will_churn"), F.col("is_churner")
    agg = j.agg(F.count_if((p == 1) & (a == 1)).alias("tp"),
                F.count_if((p == 1) & (a == 0)).alias("fp"),
                F.count_if((p == 0) & (a == 1)).alias("fn"),
                F.count_if((p == 0) & (a == 0)).alias("tn"))
    total = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return agg.select("tp", "fp", "fn", "tn",
                      F.when(total > 0, (F.col("tp") + F.col("tn")) / total).alias("accuracy"))


def shift_months_for(sales: DataFrame, customers: DataFrame, months, by: int) -> DataFrame:
    """Move the given customers' sales in the given months by ``by`` months."""
    flagged = _with_cohort_flag(sales.select(*SALES_COLUMNS), customers)
    hit = F.col("_in_cohort") & months_filter("day_id", months)
    return flagged.withColumn(
        "day_id", F.when(hit, shift_months("day_id", by)).otherwise(F.col("day_id"))
    ).select(*SALES_COLUMNS)


def slow_down(sales: DataFrame, customers: DataFrame, seed: int = DEFAULT_SEED, days: int = 60,
              last: dt.date = dt.date(2020, 12, 1), before: dt.date = dt.date(2020, 11, 1)) -> DataFrame:
    """Move the given customers' sales of month ``last`` back by some days.

    Half of the customers, drawn by their id, also have their sales of month
    ``before`` moved.  The original date decides, so no sale moves twice.
    """
    slowed = keyed_uniform(seed, "slow_down", "cust_id") < 0.5
    hit = F.col("_in_cohort") & (months_filter("day_id", [last]) | (slowed & months_filter("day_id", [before])))
    earlier = F.col("day_id") - F.make_dt_interval(F.lit(days))
    return _with_cohort_flag(sales.select(*SALES_COLUMNS), customers).withColumn(
        "day_id", F.when(hit, earlier).otherwise(F.col("day_id"))).select(*SALES_COLUMNS)
