"""Cloud-usage metering: month-to-date JSON snapshots to priced usage rows.

Each payload is parsed once into VARIANT; its ``items`` array is read as an
array of variants and each member is extracted with a typed, failure-safe
``try_variant_get``, so one odd item never fails or nulls a whole payload.
Snapshot selection (latest per account and month, month-to-date refresh)
is expressed with window functions partitioned by account, which Spark
runs after one shuffle on ``acct_name``.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetry.functions.columns import exact_product
from cinemetry.functions.json import looks_like_object, member_kind, strip_item_nulls
from cinemetry.operators.relational import latest_load

SNAPSHOT_COLUMNS = ("acct_name", "month_end_date", "loaded_at", "usage_payload")


def payload_items(payload: Column) -> Column:
    """The ``items`` array of a JSON-object payload as variants, else NULL."""
    v = F.when(looks_like_object(payload), F.try_parse_json(payload))
    return F.try_variant_get(v, "$.items", "array<variant>")


def iso_utc(text: Column) -> Column:
    """ISO-8601 text to a zone-less timestamp of the UTC wall clock; UTC where it names no zone."""
    zoned = text.rlike(r"[T ].*(?:[A-Za-z]|[+-]\d{2}(?::?\d{2})?)$")
    ts = F.try_to_timestamp(F.when(zoned, text).when(text.rlike("[T ]"), F.concat(text, F.lit("Z")))
                            .otherwise(F.concat(text, F.lit("T00:00:00Z"))))
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


ITEM_MEMBERS = ("tenantName", "compartmentName", "compartmentPath", "region", "service",
                "resourceId", "skuName", "unit", "timeUsageStarted", "timeUsageEnded",
                "computedQuantity", "tags")


def _item_struct(e: Column) -> Column:
    def s(name):
        return F.try_variant_get(e, f"$.{name}", "string")
    return F.struct(
        s("tenantName").alias("tenantName"),
        s("compartmentName").alias("compartmentName"),
        s("compartmentPath").alias("compartmentPath"),
        s("region").alias("region"),
        s("service").alias("service"),
        s("resourceId").alias("resourceId"),
        s("skuName").alias("skuName"),
        s("unit").alias("unit"),
        iso_utc(s("timeUsageStarted")).alias("timeUsageStarted"),
        iso_utc(s("timeUsageEnded")).alias("timeUsageEnded"),
        F.try_variant_get(e, "$.computedQuantity", "decimal(28,10)").alias("computedQuantity"),
        F.try_variant_get(e, "$.tags", "array<struct<namespace:string,key:string,value:string>>").alias("tags"),
    )


def good_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose payload is a JSON object with an ``items`` array.

    Adds ``items``: the typed items, in order.
    """
    items = payload_items(F.col("usage_payload"))
    return (snapshots.withColumn("_iv", items).where(F.col("_iv").isNotNull())
            .withColumn("items", F.transform("_iv", _item_struct)).drop("_iv"))


def usage_items(snapshots: DataFrame, keep=("acct_name", "month_end_date", "loaded_at")) -> DataFrame:
    """One row per item of every good payload, beside the snapshot columns ``keep``.

    Items are exploded as variants and each member is a separate column, so
    a job that selects a few members extracts only those.
    """
    items = payload_items(F.col("usage_payload"))
    exploded = (snapshots.withColumn("_items", items).where(F.col("_items").isNotNull())
                .select(*keep, F.explode("_items").alias("_e")))
    members = _item_struct(F.col("_e"))
    return exploded.select(*keep, *[members[n].alias(n) for n in ITEM_MEMBERS])


def _normalised(items: DataFrame) -> DataFrame:
    unit = F.upper(F.col("unit"))
    q = F.col("computedQuantity")
    ocpu = F.when(unit == "OCPU HOURS", F.round(q, 0).cast("long"))
    tb = (F.when(unit == "GIGABYTE PER MONTH", F.round(q / F.lit(1000), 2))
          .when(unit == "TB", F.round(q, 2)).cast("decimal(28,2)"))
    return items.withColumn("ocpu_hours", ocpu).withColumn("tb", tb).withColumn(
        "_unit_ok", unit.isin("OCPU HOURS", "GIGABYTE PER MONTH", "TB"))


def normalize_units(snapshots: DataFrame) -> DataFrame:
    """Items in OCPU hours or terabytes, converted; other units dropped."""
    n = _normalised(usage_items(snapshots)).where(F.col("_unit_ok"))
    return n.select("acct_name", "month_end_date", F.col("resourceId").alias("resource_id"),
                    "unit", F.col("computedQuantity").alias("quantity"), "ocpu_hours", "tb")


def monthly_usage(snapshots: DataFrame) -> DataFrame:
    """Flattened usage rows with usage month and normalised quantities."""
    n = _normalised(usage_items(snapshots)).where(
        F.col("ocpu_hours").isNotNull() | F.col("tb").isNotNull())
    return n.select(
        "acct_name", "month_end_date",
        F.date_sub(F.to_date("timeUsageEnded"), 1).alias("usage_month"),
        F.col("compartmentName").alias("compartment"), "region",
        F.col("skuName").alias("sku"), F.col("resourceId").alias("resource_id"), "unit",
        F.col("timeUsageEnded").alias("time_usage_ended"), "ocpu_hours", "tb")


def latest_usage_load(snapshots: DataFrame) -> DataFrame:
    """Usage rows of the snapshots loaded on the latest load date."""
    return monthly_usage(latest_load(snapshots, "loaded_at"))


def strip_usage_nulls(snapshots: DataFrame) -> DataFrame:
    """Good snapshots with null members removed from each usage item."""
    good = snapshots.where(payload_items(F.col("usage_payload")).isNotNull())
    return good.select("acct_name", "month_end_date", "loaded_at",
                       strip_item_nulls(F.col("usage_payload")).alias("usage_payload"))


def project_usage_items(snapshots: DataFrame) -> DataFrame:
    """Nine named fields of every item, items kept as an array."""
    good = good_snapshots(snapshots)
    keep = ("tenantName", "compartmentName", "region", "service", "skuName", "unit",
            "timeUsageStarted", "timeUsageEnded", "computedQuantity")
    return good.select("acct_name", "month_end_date", "loaded_at",
                       F.transform("items", lambda e: F.struct(*[e[k].alias(k) for k in keep]))
                       .alias("items"))


def superseded_by(stored_date: Column, end_date: Column) -> Column:
    """Whether a snapshot dated ``stored_date`` is replaced by one ending ``end_date``.

    Replaced: the same end date, or a mid-month date (not the 1st) in the
    month of end_date minus one day.  A snapshot dated the 1st closes the
    previous month and stays.
    """
    period = F.trunc(F.date_sub(end_date, 1), "month")
    return (stored_date == end_date) | (
        (F.trunc(stored_date, "month") == period) & (F.dayofmonth(stored_date) != 1))


def refresh_month_to_date(snapshots: DataFrame, end_date: dt.date) -> DataFrame:
    """Replace superseded snapshots with the newest good payload per account."""
    e = F.lit(end_date)
    snaps = snapshots.select(*SNAPSHOT_COLUMNS)
    good_at_e = snaps.where((F.col("month_end_date") == e)
                            & payload_items(F.col("usage_payload")).isNotNull())
    w = Window.partitionBy("acct_name").orderBy(F.col("loaded_at").desc(),
                                                F.col("usage_payload").desc())
    incoming = (good_at_e.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
                .drop("_r"))
    accounts = incoming.select("acct_name").withColumn("_refresh", F.lit(True))
    kept = (snaps.join(accounts, "acct_name", "left")
            .where(~(F.coalesce(F.col("_refresh"), F.lit(False))
                     & superseded_by(F.col("month_end_date"), e)))
            .drop("_refresh"))
    fresh = incoming.withColumn("usage_payload", strip_item_nulls(F.col("usage_payload")))
    return kept.unionByName(fresh.select(*SNAPSHOT_COLUMNS))


def latest_per_month(snapshots: DataFrame) -> DataFrame:
    """Per account and usage month, the good snapshot that counts.

    The usage month of a snapshot is the month of its end date minus one day;
    the latest end date wins, then the latest load.  The choice is made on
    snapshot rows before any item is extracted.
    """
    good = (snapshots.where(payload_items(F.col("usage_payload")).isNotNull())
            .withColumn("_period", F.trunc(F.date_sub("month_end_date", 1), "month")))
    w = Window.partitionBy("acct_name", "_period").orderBy(
        F.col("month_end_date").desc(), F.col("loaded_at").desc(), F.col("usage_payload").desc())
    return good.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "_period")


def summarize_usage(snapshots: DataFrame, start: dt.date = dt.date(2022, 1, 1),
                    end: dt.date = dt.date(2023, 1, 1), depth: int = 2) -> DataFrame:
    """Quantity per account, month, compartment prefix, SKU and unit in a range."""
    items = usage_items(latest_per_month(snapshots))
    started = F.col("timeUsageStarted")
    in_range = (started >= F.lit(start).cast("timestamp_ntz")) & (started < F.lit(end).cast("timestamp_ntz"))
    return (items.where(in_range)
            .groupBy("acct_name",
                     F.trunc(F.to_date(started), "month").alias("usage_month"),
                     F.substring_index("compartmentPath", "/", depth).alias("compartment"),
                     F.col("skuName").alias("sku"), "unit")
            .agg(F.sum("computedQuantity").cast("decimal(38,10)").alias("quantity")))


def filter_usage(snapshots: DataFrame, dimensions: dict | None = None, tags=()) -> DataFrame:
    """Items matching all dimension values and holding every given tag."""
    dimensions = dimensions if dimensions is not None else {"region": "eu-central-1x"}
    items = usage_items(snapshots)
    cond = F.lit(True)
    for key, value in dimensions.items():
        cond = cond & (F.col(key) == value)
    for tag in tags:
        cond = cond & _tagged(*tag)
    return items.where(cond).select(
        "acct_name", "month_end_date", F.col("resourceId").alias("resource_id"), "region",
        F.col("skuName").alias("sku"), "unit", F.col("computedQuantity").alias("quantity"))


def cross_charge(snapshots: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Usage of the counted snapshots priced at cross-charge and list rates."""
    items = usage_items(latest_per_month(snapshots))
    rates = rate_card.select(
        F.upper(F.trim("resource_name")).alias("_key"), "cross_charge_price", "list_price")
    priced = items.withColumn("_key", F.upper(F.trim("skuName"))).join(rates, "_key", "left")
    q = F.col("computedQuantity")
    return priced.select(
        "acct_name", F.trunc(F.to_date("timeUsageStarted"), "month").alias("usage_month"),
        F.col("resourceId").alias("resource_id"), F.col("skuName").alias("sku"), "unit",
        q.alias("quantity"), "cross_charge_price", "list_price",
        exact_product(q, F.col("cross_charge_price")).alias("cross_charge_cost"),
        exact_product(q, F.col("list_price")).alias("list_cost"))


def billing_adjustments(snapshots: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Closed months that were restated after billing: both quantities and the priced difference.

    A closing snapshot ends on the 1st.  The first one loaded was billed, the
    last one restates it; months whose payload did not change are dropped
    before any item is read.  Usage without a rate stays, unpriced.
    """
    loaded = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    closing = snapshots.where((F.dayofmonth("month_end_date") == 1) & payload_items(F.col("usage_payload")).isNotNull())
    both = closing.groupBy("acct_name", "month_end_date").agg(
        F.max_by("usage_payload", F.struct(-loaded, "usage_payload")).alias("billed"),
        F.max_by("usage_payload", F.struct(loaded, "usage_payload")).alias("restated")).where("billed != restated")
    sides = both.select("acct_name", F.add_months("month_end_date", -1).alias("usage_month"), F.inline(F.array(
        F.struct(F.lit(False).alias("late"), F.col("billed").alias("usage_payload")),
        F.struct(F.lit(True).alias("late"), F.col("restated").alias("usage_payload")))))
    items = usage_items(sides, keep=("acct_name", "usage_month", "late"))

    def total(side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col("computedQuantity"))), F.lit(0)).cast("decimal(38,10)")

    changed = items.groupBy("acct_name", "usage_month", F.col("skuName").alias("sku"), "unit").agg(
        total(~F.col("late")).alias("billed_quantity"), total(F.col("late")).alias("restated_quantity")
    ).where("billed_quantity != restated_quantity")
    rates = rate_card.select(F.upper(F.trim("resource_name")).alias("_key"), "resource_name", "cross_charge_price")
    best = F.min(F.struct(F.col("resource_name") != F.col("sku"), "resource_name", "cross_charge_price"))
    priced = (changed.join(rates, F.upper(F.trim("sku")) == F.col("_key"), "left")
              .groupBy(*changed.columns).agg(best["cross_charge_price"].alias("cross_charge_price")))
    difference = F.col("restated_quantity") - F.col("billed_quantity")
    return priced.withColumn("adjustment", exact_product(difference, F.col("cross_charge_price")))


def daily_usage(snapshots: DataFrame, depth: int = 4) -> DataFrame:
    """Month-to-date totals turned into usage a day, per account and group.

    A group is a compartment prefix, region, SKU and unit.  The change of its
    total since the account's previous snapshot of the month is spread evenly
    over the days between, so a month's days add up to its last snapshot and
    corrections can be negative.  Lists hold at most a month's days.
    """
    month = Window.partitionBy("acct_name", "month")
    last = Window.partitionBy("acct_name", "month", "month_end_date").orderBy(
        F.col("loaded_at").desc(), F.col("usage_payload").desc())
    counted = (snapshots.where(payload_items(F.col("usage_payload")).isNotNull())
               .withColumn("month", F.trunc(F.date_sub("month_end_date", 1), "month"))
               .withColumn("ends", F.sort_array(F.collect_set("month_end_date").over(month)))
               .withColumn("_r", F.row_number().over(last)).where("_r = 1"))
    group = ("compartment", "region", "sku", "unit")
    totals = (usage_items(counted, keep=("acct_name", "month", "ends", "month_end_date"))
              .groupBy("acct_name", "month", "ends", "month_end_date",
                       F.substring_index("compartmentPath", "/", depth).alias("compartment"), "region",
                       F.col("skuName").alias("sku"), F.upper("unit").alias("unit"))
              .agg(F.coalesce(F.sum("computedQuantity"), F.lit(0)).cast("decimal(38,10)").alias("total")))
    series = totals.groupBy("acct_name", "month", "ends", *group).agg(
        F.map_from_entries(F.collect_list(F.struct("month_end_date", "total"))).alias("totals"))

    def at(end: Column) -> Column:
        return F.coalesce(F.try_element_at("totals", end), F.lit(0).cast("decimal(38,10)"))

    starts = F.concat(F.array("month"), F.slice("ends", F.lit(1), F.size("ends") - 1))
    spans = F.transform(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end")), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        (at(s["end"]) - at(s["start"])).cast("double").alias("change")))
    return (series.select("acct_name", *group, F.inline(spans))
            .select("acct_name", F.explode(F.sequence("start", F.date_sub("end", 1))).alias("day"), *group,
                    (F.col("change") / F.datediff("end", "start")).alias("quantity")))


def usage_reports(snapshots: DataFrame, needle: str = "group") -> DataFrame:
    """Snapshots without the payloads that are no usage reports: those that never say ``needle``."""
    return snapshots.where(F.col("usage_payload").isNull() | F.col("usage_payload").contains(needle))


def grouped_by(snapshots: DataFrame) -> DataFrame:
    """What each payload was grouped by: its ``groupBy`` array or object as JSON text."""
    v = F.when(looks_like_object(F.col("usage_payload")), F.try_parse_json("usage_payload"))
    nested = member_kind(v, "$.groupBy").rlike("^(ARRAY|OBJECT)")
    return snapshots.select("acct_name", "month_end_date", "loaded_at", F.when(
        nested, F.to_json(F.try_variant_get(v, "$.groupBy", "variant"))).alias("group_by"))


def _tagged(namespace: str, key: str, value: str) -> Column:
    """Whether an item holds this tag; false where its tags are null."""
    same = lambda t: F.coalesce((t["namespace"] == namespace) & (t["key"] == key) & (t["value"] == value), F.lit(False))
    return F.coalesce(F.exists("tags", same), F.lit(False))


def matches(request: dict) -> Column:
    """A nested filter over usage items as one condition, never null.

    A filter has an ``operator`` (AND, OR, NOT), ``dimensions`` (key, value),
    ``tags`` (namespace, key, value) and nested ``filters``.  AND asks for all
    of its parts, OR for at least one, NOT for none.  A missing or null member
    equals nothing.
    """
    parts = [F.coalesce(F.col(d["key"]) == d["value"], F.lit(False)) if d["key"] in ITEM_MEMBERS else F.lit(False)
             for d in request.get("dimensions") or ()]
    parts += [_tagged(t["namespace"], t["key"], t["value"]) for t in request.get("tags") or ()]
    parts += [matches(f) for f in request.get("filters") or ()]
    match request["operator"]:
        case "AND":
            return reduce(and_, parts, F.lit(True))
        case "OR":
            return reduce(or_, parts, F.lit(False))
        case "NOT":
            return ~reduce(or_, parts, F.lit(False))
        case other:
            raise ValueError(f"unknown filter operator: {other}")


def usage_report(snapshots: DataFrame, request: str, depth: int = 4) -> DataFrame:
    """Quantity of the items that a filter, given as JSON text, lets through.

    Grouped by month, tenant, compartment (the first ``depth`` parts of its path), region, SKU and unit.
    """
    return (usage_items(latest_per_month(snapshots)).where(matches(json.loads(request)))
            .groupBy(F.trunc(F.to_date("timeUsageStarted"), "month").alias("usage_month"), F.col("tenantName").alias("tenant"),
                     F.substring_index("compartmentPath", "/", depth).alias("compartment"), "region", F.col("skuName").alias("sku"), "unit")
            .agg(F.sum("computedQuantity").cast("decimal(38,10)").alias("quantity")))


def customer_usage_extract(metrics: DataFrame, month: dt.date = dt.date(2022, 10, 1)) -> DataFrame:
    """The 25-column capacity report for external databases in one month."""
    nxt = dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)
    ts = F.col("collection_ts")
    rows = metrics.where((F.col("internal") == "F")
                         & (ts >= F.lit(month).cast("timestamp_ntz"))
                         & (ts < F.lit(nxt).cast("timestamp_ntz")))
    return rows.select(
        ts.alias("collection_time"), F.col("fk_region_key").alias("region"), "tenant_id",
        "tenant_uid", "pdb_name", F.col("pdb_service_type").alias("service"), "lifecycle_state",
        F.col("pdb_cpu_count_used").alias("max_available_cpu_count"),
        F.col("pdb_current_db_cpu").alias("used_cpu_count"),
        F.col("pdb_rsrc_cpu_count").alias("base_cpu_count"),
        F.col("pdb_current_db_cpu_utilization").alias("cpu_used_percent"),
        F.col("pdb_max_size_bytes").alias("max_size_bytes"),
        F.col("base_storage_tb").alias("storage_allocated_terabytes"),
        F.col("pdb_current_db_storage_utilization").alias("storage_used_percentage"),
        (F.col("pdb_current_size_bytes") / 1e9).alias("storage_used_gigabytes"),
        F.col("autoscalable").alias("is_autoscalable"), "autoscalable_storage",
        "autoscaled_cpu_count", "autoscaled_cpu_updated", F.col("free_tier").alias("is_free_tier"),
        F.col("disabled").alias("is_database_disabled"), F.col("pdb_last_activity").alias("last_activity"),
        F.col("created").alias("date_created"), F.col("deleted").alias("date_deleted"),
        F.col("closed").alias("date_closed"))
