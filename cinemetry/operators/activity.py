"""Per-customer viewing activity: totals, monthly counts, genre counts, trends.

Every aggregate here is one pass over the sales fact grouped by ``cust_id``:
Spark computes partial aggregates map-side, shuffles one small row per
customer and partition, and finishes the aggregate.  Conditional counts
(``count_if``) replace repeated scans or joins per month or genre, so a
shared account holding many rows costs nothing special.  Month-by-month
series (the 24-month grid) are computed within the one row that this aggregate
gives for a customer and exploded last, so they add neither a sort nor a
second shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetry.config import (ANCHOR_MONTH, GENRE_GROUPS, GENRES,
                              HISTORY_MONTHS, HISTORY_START)
from cinemetry.functions.columns import (actual_price, count_ratio, month_index,
                                         month_number, month_offset,
                                         rounded_ratio, rounded_ratio_difference)


def _paid() -> Column:
    return actual_price() > 0


def _discounted() -> Column:
    return F.col("discount_percent") > 0


def customer_totals(sales: DataFrame) -> DataFrame:
    """Views, paid views and discounted views per customer, repeats included."""
    return sales.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(_paid()).alias("paid_views"),
        F.count_if(_discounted()).alias("discounted_views"),
    )


def monthly_activity(sales: DataFrame, anchor: dt.date = ANCHOR_MONTH,
                     months: int = 14) -> DataFrame:
    """Zero-filled views, paid and discounted views per customer and month.

    ``month_offset`` 1 is the anchor month.  One aggregate computes all the
    monthly counts as columns; ``inline`` turns them into rows, which gives
    the zero-filled grid without joining customers to a month table.
    """
    off = month_offset("day_id", anchor)
    aggs = []
    for k in range(1, months + 1):
        hit = off == k
        aggs += [F.count_if(hit).alias(f"v{k}"),
                 F.count_if(hit & _paid()).alias(f"p{k}"),
                 F.count_if(hit & _discounted()).alias(f"d{k}")]
    wide = sales.select("cust_id", "day_id", "list_price", "discount_percent") \
        .groupBy("cust_id").agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(k).alias("month_offset"), F.col(f"v{k}").alias("views"),
                 F.col(f"p{k}").alias("paid_views"),
                 F.col(f"d{k}").alias("discounted_views"))
        for k in range(1, months + 1)])
    return wide.select("cust_id", F.inline(rows))


def genre_pivot(sales: DataFrame, prefix: str = "genre_") -> DataFrame:
    """View counts of each of the 24 genres as one wide row per customer."""
    return sales.groupBy("cust_id").agg(*[
        F.count_if(F.col("genre_id") == i).alias(f"{prefix}{name}")
        for i, name in enumerate(GENRES, start=1)])


def genre_group_counts() -> list[Column]:
    return [F.count_if(F.col("genre_id").isin(*ids)).alias(name)
            for name, ids in GENRE_GROUPS.items()]


def genre_groups(sales: DataFrame) -> DataFrame:
    """View counts in the four overlapping genre groups per customer."""
    return sales.groupBy("cust_id").agg(*genre_group_counts())


def sparse_activity(sales: DataFrame, anchor: dt.date = ANCHOR_MONTH) -> DataFrame:
    """Recent monthly view counts that are NULL, not 0, when nothing matches."""
    off = month_offset("day_id", anchor)
    aa = F.col("genre_id").isin(*GENRE_GROUPS["action_adventure"])
    recent = off.between(1, 3)
    return sales.groupBy("cust_id").agg(
        *[F.sum(F.when(off == k, 1)).cast("long").alias(f"views_m{k}") for k in range(1, 7)],
        F.sum(F.when(recent, 1)).cast("long").alias("recent_views"),
        F.sum(F.when(recent & aa, 1)).cast("long").alias("recent_action_adventure"),
    )


def monthly_average(sales: DataFrame, cutoff: dt.date = dt.date(2021, 1, 1),
                    months: int = 24, scale: int = 2) -> DataFrame:
    """Views before a cutoff divided by a fixed number of months, rounded."""
    before = F.count_if(F.col("day_id") < F.lit(cutoff).cast("timestamp_ntz"))
    return sales.groupBy("cust_id").agg(before.alias("n")).select(
        "cust_id",
        rounded_ratio(F.col("n"), F.lit(months), scale)
        .cast(f"decimal(18,{scale})").alias("avg_views"))


def monthly_grid(sales: DataFrame, start: dt.date = HISTORY_START,
                 months: int = HISTORY_MONTHS) -> DataFrame:
    """Each customer's counts over a fixed calendar as one wide row, zero-filled.

    Columns: cust_id, start, then v0, p0, d0, v1, ... for the views, paid views
    and discounted views of each month from ``start``.  Rows outside the
    calendar are ignored.  :func:`_by_month` turns the months into rows.

    A customer's sales are brought together before they are counted.  Otherwise
    each task would hold a wide row for nearly every customer there is.
    """
    sold = sales.select("cust_id", (month_index("day_id") - month_number(start)).alias("month"),
                        _paid().alias("paid"), _discounted().alias("discounted"))
    aggs = []
    for k in range(months):
        hit = F.col("month") == k
        aggs += [F.count_if(hit).alias(f"v{k}"),
                 F.count_if(hit & F.col("paid")).alias(f"p{k}"),
                 F.count_if(hit & F.col("discounted")).alias(f"d{k}")]
    return sold.repartition("cust_id").groupBy("cust_id").agg(F.lit(start).alias("start"), *aggs)


def _window_sum(kind: str, k: int, n: int | None = None) -> Column:
    """A customer's count over month ``k`` and the n-1 months before it, or all before it."""
    first = 0 if n is None else max(0, k - n + 1)
    return reduce(Column.__add__, [F.col(f"{kind}{i}") for i in range(first, k + 1)])


def _by_month(grid: DataFrame, figures: Callable[[int], dict[str, Column]], first: int = 0) -> DataFrame:
    """One row per customer and month from month ``first``, with the figures of that month.

    All months of a customer are in one row, so figures that compare months
    need neither a sort nor rows that wait in memory for their neighbours.
    """
    rows = [F.struct(F.add_months("start", k).alias("month"), *[c.alias(name) for name, c in figures(k).items()])
            for k in range(first, (len(grid.columns) - 2) // 3)]
    return grid.select("cust_id", F.inline(F.array(*rows)))


def prior_month_ratio(grid: DataFrame) -> DataFrame:
    """Views over the previous month's views, exact 2-decimal rounding."""
    rows = _by_month(grid, lambda k: {"views": F.col(f"v{k}"), "previous": F.col(f"v{k - 1}")}, first=1)
    return rows.select("cust_id", "month", "views", count_ratio(F.col("views"), F.col("previous")).alias("ratio"))


def rolling_sums(grid: DataFrame, n: int = 3) -> DataFrame:
    """Sums over the month and the n-1 months before it."""
    return _by_month(grid, lambda k: {f"views_{n}m": _window_sum("v", k, n), f"paid_{n}m": _window_sum("p", k, n),
                                      f"discounted_{n}m": _window_sum("d", k, n)})


def rolling_share(grid: DataFrame) -> DataFrame:
    """Paid share of views over 1 month, 3 months and the lifetime to date."""
    spans = {"1m": 1, "3m": 3, "life": None}
    rows = _by_month(grid, lambda k: {f"{kind}_{name}": _window_sum(kind, k, n) for name, n in spans.items() for kind in "pv"})
    return rows.select("cust_id", "month", *[
        count_ratio(F.col(f"p_{name}"), F.col(f"v_{name}")).alias(f"paid_ratio_{name}") for name in spans])


def _compare_shares(n1: Column, d1: Column, n2: Column, d2: Column) -> Column:
    """'up'/'down'/'flat' for n1/d1 against n2/d2, by cross-multiplying."""
    valid = (d1 > 0) & (d2 > 0)
    left = n1.cast("decimal(19,0)") * d2.cast("decimal(19,0)")
    right = n2.cast("decimal(19,0)") * d1.cast("decimal(19,0)")
    return (F.when(valid & (left > right), "up")
            .when(valid & (left < right), "down")
            .otherwise("flat"))


def trend_vs_prior(grid: DataFrame) -> DataFrame:
    """Three-month discounted share against the same window a month earlier."""
    rows = _by_month(grid, lambda k: {"d": _window_sum("d", k, 3), "v": _window_sum("v", k, 3),
                                      "d_before": _window_sum("d", k - 1, 3), "v_before": _window_sum("v", k - 1, 3)}, first=1)
    return rows.select("cust_id", "month", _compare_shares(
        F.col("d"), F.col("v"), F.col("d_before"), F.col("v_before")).alias("trend"))


def _between_months(first: dt.date, last: dt.date) -> Column:
    """day_id within the calendar months first..last, as a half-open range."""
    end_month = month_number(last) + 1
    end = dt.date(end_month // 12, end_month % 12 + 1, 1)
    return (F.col("day_id") >= F.lit(first).cast("timestamp_ntz")) & \
        (F.col("day_id") < F.lit(end).cast("timestamp_ntz"))


def _history_end(start: dt.date, months: int) -> dt.date:
    last = month_number(start) + months - 1
    return dt.date(last // 12, last % 12 + 1, 1)


def trend_vs_lifetime(sales: DataFrame, anchor: dt.date = ANCHOR_MONTH,
                      recent_months: int = 3, start: dt.date = HISTORY_START,
                      months: int = HISTORY_MONTHS) -> DataFrame:
    """Latest-window discounted share against the lifetime share."""
    first_recent = month_number(anchor) - recent_months + 1
    recent_from = dt.date(first_recent // 12, first_recent % 12 + 1, 1)
    recent = _between_months(recent_from, anchor)
    life = _between_months(start, _history_end(start, months))
    agg = sales.groupBy("cust_id").agg(
        F.count_if(recent & _discounted()).alias("dr"), F.count_if(recent).alias("vr"),
        F.count_if(life & _discounted()).alias("dl"), F.count_if(life).alias("vl"))
    return agg.select("cust_id", _compare_shares(
        F.col("dr"), F.col("vr"), F.col("dl"), F.col("vl")).alias("trend"))


def trend_delta(sales: DataFrame, anchor: dt.date = ANCHOR_MONTH,
                recent_months: int = 4, start: dt.date = HISTORY_START,
                months: int = HISTORY_MONTHS) -> DataFrame:
    """Latest four-month paid and discounted shares minus lifetime shares."""
    first_recent = month_number(anchor) - recent_months + 1
    recent = _between_months(dt.date(first_recent // 12, first_recent % 12 + 1, 1), anchor)
    life = _between_months(start, _history_end(start, months))
    agg = sales.groupBy("cust_id").agg(
        F.count_if(recent).alias("vr"), F.count_if(recent & _paid()).alias("pr"),
        F.count_if(recent & _discounted()).alias("dr"),
        F.count_if(life).alias("vl"), F.count_if(life & _paid()).alias("pl"),
        F.count_if(life & _discounted()).alias("dl"))
    return agg.select(
        "cust_id",
        rounded_ratio_difference(F.col("pr"), F.col("vr"), F.col("pl"), F.col("vl")).alias("paid_ratio_trend"),
        rounded_ratio_difference(F.col("dr"), F.col("vr"), F.col("dl"), F.col("vl")).alias("discount_ratio_trend"),
    )


def inactivity_label(sales: DataFrame, anchor: dt.date = ANCHOR_MONTH,
                     active_from: int = 3, active_to: int = 8) -> DataFrame:
    """1 when active in each month m3..m8 and silent in the anchor month m1."""
    return sales.groupBy("cust_id").agg(churner_flag(anchor, active_from, active_to))


def churner_flag(anchor: dt.date = ANCHOR_MONTH, active_from: int = 3, active_to: int = 8) -> Column:
    """Aggregate ``is_churner`` of a customer's sales."""
    off = month_offset("day_id", anchor)
    churned = F.count_if(off == 1) == 0
    for k in range(active_from, active_to + 1):
        churned = churned & (F.count_if(off == k) > 0)
    return F.when(churned, 1).otherwise(0).cast("int").alias("is_churner")


def period_comparison(sales: DataFrame, anchor: dt.date = ANCHOR_MONTH) -> DataFrame:
    """Recent transactions and sales against the months before them."""
    return sales.groupBy("cust_id").agg(*period_totals(anchor)).select("cust_id", *period_changes())


def period_totals(anchor: dt.date = ANCHOR_MONTH) -> list[Column]:
    """Aggregates of a customer's sales that :func:`period_changes` compares."""
    off = month_offset("day_id", anchor)
    price = actual_price()
    aggs = []
    for k in range(3, 9):
        aggs += [F.count_if(off == k).alias(f"agg_ntrans_m{k}"),
                 F.coalesce(F.sum(F.when(off == k, price)), F.lit(0.0)).alias(f"agg_sales_m{k}")]
    aggs.append(F.avg(F.when(off == 3, F.col("discount_percent"))).alias("avg_disc_m3"))
    return aggs


def period_changes() -> list[Column]:
    """Monthly figures, recent averages and changes in percent, from :func:`period_totals`."""
    def total(prefix: str, ks) -> Column:
        out = None
        for k in ks:
            out = F.col(f"{prefix}{k}") if out is None else out + F.col(f"{prefix}{k}")
        return out

    t35, t68 = total("agg_ntrans_m", (3, 4, 5)), total("agg_ntrans_m", (6, 7, 8))
    s35, s68 = total("agg_sales_m", (3, 4, 5)), total("agg_sales_m", (6, 7, 8))
    return [
        *[F.col(f"agg_ntrans_m{k}") for k in range(3, 7)],
        *[F.col(f"agg_sales_m{k}") for k in range(3, 7)],
        (t35 / 3.0).alias("avg_ntrans_m3_5"),
        (s35 / 3.0).alias("avg_sales_m3_5"),
        F.col("avg_disc_m3"),
        F.when(t68 != 0, 100.0 * (t35 - t68) / t68).alias("trans_pct_dif_m3_5_m6_8"),
        F.when(s68 != 0, 100.0 * (s35 - s68) / s68).alias("sales_pct_dif_m3_5_m6_8"),
    ]


def declining_views(sales: DataFrame, month: dt.date = ANCHOR_MONTH,
                    start: dt.date = HISTORY_START,
                    months: int = HISTORY_MONTHS) -> DataFrame:
    """Flags customers whose views in ``month`` fall below their other months' mean."""
    target = _between_months(month, month)
    life = _between_months(start, _history_end(start, months))
    agg = sales.groupBy("cust_id").agg(
        F.count_if(target).alias("month_views"), F.count_if(life).alias("total"))
    others = F.col("total") - F.col("month_views")
    return agg.select(
        "cust_id", "month_views",
        (others / float(months - 1)).alias("other_avg"),
        (F.col("month_views") * (months - 1) < others).alias("declining"),
    )


def discount_effect(sales: DataFrame, days: int = 30) -> DataFrame:
    """How often a sale of each discount type leads to a full-price sale within ``days`` days.

    Judged are sales whose following ``days`` days lie within the history.  Sales
    are counted by customer, day and type first, so the window that looks ahead
    holds a customer's days and not its rows.
    """
    full_price = (F.col("list_price") > 0) & (F.col("discount_percent") == 0)
    daily = sales.groupBy("cust_id", F.unix_date(F.to_date("day_id")).alias("day"), "discount_type").agg(
        F.count(F.lit(1)).alias("sales"), F.count_if(full_price).alias("full_price"))
    ahead = Window.partitionBy("cust_id").orderBy("day").rangeBetween(1, days)
    wait = F.min(F.when(F.col("full_price") > 0, F.col("day"))).over(ahead) - F.col("day")
    by_day = daily.withColumn("wait", wait).groupBy("discount_type", "day").agg(
        F.sum("sales").alias("sales"), F.sum(F.when(F.col("wait").isNotNull(), F.col("sales")).otherwise(0)).alias("followed"),
        F.sum(F.col("wait") * F.col("sales")).alias("waited"))
    judged = by_day.withColumn("last", F.max("day").over(Window.partitionBy(F.lit(1)))).where(F.col("day") <= F.col("last") - days)
    return judged.groupBy("discount_type").agg(F.sum("sales").alias("sales"), F.sum("followed").alias("followed"), F.sum("waited").alias("waited")).select(
        "discount_type", "sales", "followed", (F.col("followed") / F.col("sales")).alias("follow_rate"),
        F.when(F.col("followed") > 0, F.col("waited") / F.col("followed")).alias("avg_days"))
