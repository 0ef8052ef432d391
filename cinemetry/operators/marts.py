"""Customer table, sales dashboard, churn feature table and the at-risk profile.

Aggregation happens before any join with customer attributes: the sales fact
is grouped by ``cust_id`` first (one shuffle of partial aggregates), and the
wide customer attributes are joined to one row per customer afterwards.
Small fixed dimensions (genres, segments) are broadcast; they have a known
bounded size (24 and 10 rows in the model).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetry.config import ANCHOR_MONTH, GENRE_GROUPS, GENRES, HISTORY_START
from cinemetry.functions.columns import (actual_price, age_band, count_text,
                                         list_text, month_offset, rounded_ratio,
                                         rounded_ratio_difference)
from cinemetry.operators.activity import (churner_flag, genre_group_counts,
                                          period_changes, period_totals)

CONTACT_COLUMNS = (
    "cust_id", "last_name", "first_name", "email", "street_address",
    "postal_code", "city", "state_province", "country", "country_code",
    "continent", "yrs_customer", "promotion_response", "loc_lat", "loc_long",
)

EXTENSION_ONLY_COLUMNS = (
    "age", "commute_distance", "credit_balance", "education", "full_time",
    "gender", "household_size", "income", "income_level",
    "insuff_funds_incidents", "job_type", "late_mort_rent_pmts",
    "marital_status", "mortgage_amt", "num_cars", "num_mortgages", "pet",
    "rent_own", "segment_id", "work_experience", "yrs_current_employer",
    "yrs_residence",
)


def build_customer(contact: DataFrame, extension: DataFrame) -> DataFrame:
    """37-column customer table: contact columns plus the extension's others."""
    ext = extension.select("cust_id", *EXTENSION_ONLY_COLUMNS)
    return contact.select(*CONTACT_COLUMNS).join(ext, "cust_id", "inner")


def age_bands(extension: DataFrame) -> DataFrame:
    """Generation band per customer."""
    return extension.select("cust_id", "age", age_band("age").alias("age_range"))


def sales_dashboard(sales: DataFrame, contact: DataFrame, extension: DataFrame,
                    segment: DataFrame, genre: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per sale with customer demographics, genre and movie facts.

    Movie columns (title, cast text, award counts) are derived on the small
    movie table before the join, never per sale.
    """
    movie_cols = movies.select(
        "movie_id", "title", "year",
        list_text("cast", lead="", trail="").alias("cast"),
        (count_text("awards", "Academy Award")).alias("academy_awards"),
        (count_text("nominations", "Academy Award")).alias("academy_nominations"))
    ext = extension.select("cust_id", "education", "gender", "household_size",
                           "job_type", "income_level", "segment_id",
                           age_band("age").alias("age_range"))
    cont = contact.select("cust_id", "last_name", "first_name", "country", "city")
    seg = segment.select("segment_id", F.col("short_name").alias("customer_segment"))
    gen = genre.select("genre_id", F.col("name").alias("genre"))
    # Customer attributes are joined to each other first (both sides keyed by
    # cust_id), so the fact is shuffled once, on cust_id; Spark broadcasts genres
    # and movies while they are small in bytes.
    cust = ext.join(cont, "cust_id").join(seg, "segment_id")
    joined = (sales.select("cust_id", "genre_id", "movie_id", "day_id",
                           actual_price().alias("sales"))
              .join(gen, "genre_id")
              .join(movie_cols, "movie_id")
              .join(cust, "cust_id"))
    return joined.select(
        "last_name", "first_name", "customer_segment", "education", "gender",
        "household_size", "job_type", "income_level", "age_range", "country",
        "city", "day_id", "genre", "title", "year", "cast", "academy_awards",
        "academy_nominations", F.lit(1).cast("int").alias("views"), "sales")


def action_adventure_views(sales: DataFrame) -> DataFrame:
    ids = GENRE_GROUPS["action_adventure"]
    return sales.groupBy("cust_id").agg(
        F.count_if(F.col("genre_id").isin(*ids)).alias("action_adventure_views"))


def at_risk_profile(sales: DataFrame, extension: DataFrame, min_age: int = 28,
                    max_age: int = 40, max_employer_years: int = 4,
                    min_experience: int = 5, max_residence_years: int = 6,
                    min_aa_views: int = 25) -> DataFrame:
    """Customers matching the at-risk churn profile; NULL attributes fail."""
    counts = action_adventure_views(sales)
    ext = extension.where(
        F.col("age").between(min_age, max_age)
        & (F.col("yrs_current_employer") < max_employer_years)
        & (F.col("work_experience") > min_experience)
        & (F.col("yrs_residence") < max_residence_years)
        & (F.col("insuff_funds_incidents") > 0))
    return (ext.select("cust_id", "age")
            .join(counts, "cust_id", "left")
            .withColumn("action_adventure_views",
                        F.coalesce("action_adventure_views", F.lit(0)).cast("long"))
            .where(F.col("action_adventure_views") > min_aa_views))


def _customer_attributes(contact: DataFrame, extension: DataFrame,
                         segment: DataFrame) -> DataFrame:
    """One attribute row per customer (deterministic pick among re-sends)."""
    cont = contact.groupBy("cust_id").agg(F.max(F.struct(
        "last_name", "first_name", "city", "state_province", "country",
        "loc_lat", "loc_long")).alias("c")).select("cust_id", "c.*")
    seg = segment.select("segment_id", F.col("short_name").alias("customer_segment"))
    ext = extension.select(
        "cust_id", age_band("age").alias("age_range"), "education", "full_time",
        "gender", "household_size", "income", "insuff_funds_incidents",
        "job_type", "rent_own", "pet", "work_experience",
        "yrs_current_employer", "yrs_residence", "segment_id").join(seg, "segment_id").drop("segment_id")
    return cont.join(ext, "cust_id")


def churn_features(sales: DataFrame, contact: DataFrame, extension: DataFrame,
                   segment: DataFrame, genre: DataFrame,
                   anchor: dt.date = ANCHOR_MONTH) -> DataFrame:
    """The 69-column churn feature table, one row per customer with sales.

    One aggregate over the fact gives totals, per-month counts m1..m6, genre
    group and per-genre counts; ratios and trend deltas are column arithmetic
    on that row.  Sales whose genre is not in the genre table do not count.
    """
    off = month_offset("day_id", anchor)
    paid = actual_price() > 0
    disc = F.col("discount_percent") > 0
    months = range(1, 7)
    aggs = [F.count(F.lit(1)).alias("views_total"),
            F.count_if(paid).alias("paid_total"),
            F.count_if(disc).alias("discount_total")]
    for k in months:
        aggs += [F.count_if(off == k).alias(f"views_m{k}"),
                 F.count_if((off == k) & paid).alias(f"paid_m{k}"),
                 F.count_if((off == k) & disc).alias(f"discount_m{k}")]
    aggs += genre_group_counts()
    aggs += [F.count_if(F.col("genre_id") == i).alias(name)
             for i, name in enumerate(GENRES, start=1)]
    gen = genre.select("genre_id")
    agg = sales.join(gen, "genre_id", "left_semi").groupBy("cust_id").agg(*aggs)

    def recent(prefix: str) -> F.Column:
        return sum((F.col(f"{prefix}_m{k}") for k in range(2, 5)), F.col(f"{prefix}_m1"))

    views4 = recent("views")
    calcs = agg.select(
        "*",
        rounded_ratio(F.col("views_total"), F.lit(24)).alias("views_monthly_avg"),
        rounded_ratio(F.col("views_m3"), F.col("views_m4")).alias("views_m3_pr_month_ratio"),
        rounded_ratio_difference(recent("paid"), views4, F.col("paid_total"), F.col("views_total")).alias("paid_ratio_trend"),
        rounded_ratio_difference(recent("discount"), views4, F.col("discount_total"), F.col("views_total")).alias("discount_ratio_trend"),
    )
    attrs = _customer_attributes(contact, extension, segment)
    out = attrs.join(calcs, "cust_id")
    return out.select(
        "cust_id", "last_name", "first_name", "city", "state_province", "country",
        "loc_lat", "loc_long", "age_range", "education", "full_time", "gender",
        "household_size", "income", "insuff_funds_incidents", "job_type",
        "rent_own", "pet", "work_experience", "yrs_current_employer",
        "yrs_residence", "customer_segment", "views_total",
        *[f"views_m{k}" for k in range(3, 7)], "views_monthly_avg",
        "views_m3_pr_month_ratio", "paid_total", "paid_ratio_trend",
        *[f"paid_m{k}" for k in range(3, 7)], "discount_total",
        "discount_ratio_trend", *[f"discount_m{k}" for k in range(3, 7)],
        *GENRE_GROUPS.keys(), *GENRES)


def churn_model_table(sales: DataFrame, contact: DataFrame, extension: DataFrame,
                      anchor: dt.date = ANCHOR_MONTH) -> DataFrame:
    """Labelled model table: attributes, genre counts, recent spending and discounts.

    One aggregate over the fact gives the label and all features.  The anchor
    month and the one before it decide the label only, so no feature reads them.
    """
    off = month_offset("day_id", anchor)
    genres = {f"genre_{name}": i for i, name in enumerate(GENRES, start=1) if name != "lifestyle"}

    def discount(first: int, last: int) -> F.Column:
        return F.avg(F.when(off.between(first, last), F.col("discount_percent"))).alias(f"avg_disc_m{first}_{last}")

    def change(before: str) -> F.Column:
        recent, earlier = F.col("avg_disc_m3_5"), F.col(f"avg_disc_{before}")
        return F.when(earlier != 0, 100.0 * (recent - earlier) / earlier).alias(f"disc_pct_dif_m3_5_{before}")

    facts = sales.groupBy("cust_id").agg(
        churner_flag(anchor), *[F.count_if((off >= 3) & (F.col("genre_id") == i)).alias(g) for g, i in genres.items()],
        *period_totals(anchor), discount(3, 11), discount(3, 5), discount(6, 8), discount(6, 11))
    features = facts.select("cust_id", "is_churner", *genres, *period_changes(), "avg_disc_m3_11", "avg_disc_m3_5",
                            change("m6_11"), change("m6_8"))
    own = ("last_name", "first_name", "city", "email", "loc_lat", "loc_long", "yrs_customer")
    person = contact.groupBy("cust_id").agg(F.max(F.struct(*own)).alias("c")).select("cust_id", "c.*")
    attributes = extension.select("cust_id", "age", "credit_balance", "education", "gender", "household_size",
                                  "income_level", "job_type", "marital_status", "yrs_residence")
    return features.join(person, "cust_id").join(attributes, "cust_id").select(
        "cust_id", "is_churner", "age", "city", "credit_balance", "education", "email", "first_name", "gender",
        "household_size", "income_level", "job_type", "last_name", "loc_lat", "loc_long", "marital_status",
        "yrs_customer", "yrs_residence", *genres, *[f"agg_ntrans_m{k}" for k in range(3, 7)],
        *[f"agg_sales_m{k}" for k in range(3, 7)], "avg_disc_m3", "avg_disc_m3_11", "avg_disc_m3_5",
        "avg_ntrans_m3_5", "avg_sales_m3_5", "disc_pct_dif_m3_5_m6_11", "disc_pct_dif_m3_5_m6_8",
        "sales_pct_dif_m3_5_m6_8", "trans_pct_dif_m3_5_m6_8")


def sales_growth(sales: DataFrame, extension: DataFrame, segment: DataFrame, genre: DataFrame,
                 year: int = HISTORY_START.year + 1, everything: str = "All") -> DataFrame:
    """Views and sales of each month of ``year`` against the year before, with subtotals.

    Sales are counted per customer, genre and month before any join, so a very
    active customer is one row per month there.  Sales without a segment or
    genre are a group of their own (NULL); subtotals say ``everything``.
    """
    now = F.year("day_id") == year
    price = actual_price()
    counts = sales.where(F.year("day_id").isin(year, year - 1)).groupBy(
        "cust_id", "genre_id", F.make_date(F.lit(year), F.month("day_id"), F.lit(1)).alias("month")).agg(
        F.count_if(now).alias("views"), F.count_if(~now).alias("views_prior_year"),
        F.sum(F.when(now, price)).alias("sales"), F.sum(F.when(~now, price)).alias("sales_prior_year"))
    figures = ("views", "views_prior_year", "sales", "sales_prior_year")
    segments = extension.select("cust_id", "segment_id").join(segment, "segment_id").select(
        "cust_id", F.col("short_name").alias("customer_segment"))
    named = counts.join(segments, "cust_id", "left").join(
        genre.select("genre_id", F.col("name").alias("genre")), "genre_id", "left")
    cells = named.groupBy("month", "customer_segment", "genre").agg(*[F.sum(c).alias(c) for c in figures])
    m, s, g = (F.col(c) for c in ("month", "customer_segment", "genre"))
    rolled = cells.groupingSets([[m, s, g], [m, s], [m, g], [m]], m, s, g).agg(
        F.grouping("customer_segment").alias("all_segments"), F.grouping("genre").alias("all_genres"),
        *[F.sum(c).alias(c) for c in figures])
    views, before = F.col("views"), F.col("views_prior_year")
    return rolled.select(
        "month", F.when(F.col("all_segments") == 1, everything).otherwise(s).alias("customer_segment"),
        F.when(F.col("all_genres") == 1, everything).otherwise(g).alias("genre"), "views", "views_prior_year",
        rounded_ratio((views - before) * 100, before, 1).alias("views_change_pct"),
        F.coalesce("sales", F.lit(0.0)).alias("sales"), F.coalesce("sales_prior_year", F.lit(0.0)).alias("sales_prior_year"))


def calendar_dimension(days: DataFrame) -> DataFrame:
    """Calendar attributes of each date in ``days`` (column ``day_id``).

    Weeks count from the first day of the month or year (days 1-7 are week
    1), not ISO weeks; day_of_week takes Sunday as 1.
    """
    d = F.col("day_id")
    return days.select(
        d.alias("day_id"),
        F.upper(F.date_format(d, "EEEE")).alias("day_name"),
        F.dayofweek(d).alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("int").alias("week_of_month"),
        (F.floor((F.dayofyear(d) - 1) / 7) + 1).cast("int").alias("week_of_year"),
        F.upper(F.date_format(d, "MMMM")).alias("month_name"),
        F.upper(F.date_format(d, "MMM")).alias("month_short_name"),
        F.month(d).alias("month_of_year"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit("-"), F.year(d).cast("string")).alias("quarter_name"),
        F.quarter(d).alias("quarter_of_year"),
        F.year(d).alias("year_name"),
    )


def sales_calendar_days(sales: DataFrame, floor=None) -> DataFrame:
    """Every date from the first to the last sale day on or after ``floor``.

    The span comes from one global aggregate; the dates are generated from
    it, so the result grows with the history's length, not its rows.
    """
    from cinemetry.config import PARTITION_FLOOR
    floor = floor or PARTITION_FLOOR
    day = F.to_date("day_id")
    span = sales.where(F.col("day_id") >= F.lit(floor).cast("timestamp_ntz")).agg(
        F.min(day).alias("first"), F.max(day).alias("last"))
    return span.select(F.explode(F.sequence("first", "last")).alias("day_id"))
