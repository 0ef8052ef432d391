"""A usage table kept up to date by loads, and nested usage filters.

All accounts, payloads and tags here are made up for the tests.
"""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from cinemetry.operators import usage
from cinemetry.sources import usage_store

SCHEMA = "acct_name string, usage_payload string, month_end_date date, loaded_at timestamp_ntz"


def snapshot(acct, end, loaded, *hours):
    items = [{"resourceId": f"r{i}", "skuName": "s", "unit": "OCPU Hours", "computedQuantity": h,
              "timeUsageStarted": "2022-05-01T00:00:00Z", "timeUsageEnded": f"{end}T00:00:00Z"} for i, h in enumerate(hours)]
    return acct, json.dumps({"items": items}), dt.date.fromisoformat(end), dt.datetime.fromisoformat(loaded)


def held(spark, path):
    rows = usage_store.read_usage(spark, path).select("acct_name", "month_end_date", "resource_id", "ocpu_hours").collect()
    return sorted(tuple(r) for r in rows)


def test_loads_in_steps_equal_one_load_and_repeats_change_nothing(spark, tmp_path):
    rows = [snapshot("a", "2022-05-10", "2022-05-10T06:00", 10, 5), snapshot("a", "2022-05-20", "2022-05-20T06:00", 20, 9),
            snapshot("a", "2022-06-01", "2022-06-01T06:00", 30, 12), snapshot("a", "2022-06-09", "2022-06-09T06:00", 1),
            snapshot("a", "2022-06-01", "2022-07-15T06:00", 33), snapshot("b", "2022-05-20", "2022-05-21T06:00", 7),
            snapshot("b", "2022-06-01", "2022-06-02T06:00"), snapshot("b", "2022-05-11", "2022-06-03T06:00", 99),
            ("a", "{broken", dt.date(2022, 7, 1), dt.datetime(2022, 7, 1)), ("c", None, dt.date(2022, 7, 1), dt.datetime(2022, 7, 1))]
    table = spark.createDataFrame(rows, SCHEMA)
    steps, once = str(tmp_path / "steps"), str(tmp_path / "once")
    usage_store.load_usage(table, once)
    for day in ("2022-05-21", "2022-06-05", "2022-06-05", "2022-08-01", "2022-08-01"):
        usage_store.load_usage(table, steps, dt.date.fromisoformat(day))
        if day == "2022-05-21":
            assert [r[3] for r in held(spark, steps)] == [20, 9, 7]
    restated = [("a", dt.date(2022, 6, 1), "r0", 33), ("a", dt.date(2022, 6, 9), "r0", 1)]
    assert held(spark, steps) == held(spark, once) == restated
    logs = [sorted(tuple(r) for r in usage_store.read_log(spark, p).collect()) for p in (steps, once)]
    assert logs[0] == logs[1] and len(logs[0]) == 7
    assert [(r[5], r[6]) for r in logs[0] if r[1] == "a"] == [(0, 2), (2, 2), (2, 2), (0, 1), (2, 1)]


def test_first_load_looks_back_a_bounded_time(spark, tmp_path):
    rows = [snapshot("a", "2021-02-01", "2021-02-01T06:00", 1), snapshot("a", "2022-05-20", "2022-05-20T06:00", 2)]
    usage_store.load_usage(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "s"), dt.date(2022, 6, 1), first_days=365)
    assert [r[3] for r in held(spark, str(tmp_path / "s"))] == [2]


def plain(request, item):
    parts = [item[d["key"]] is not None and item[d["key"]] == d["value"] for d in request.get("dimensions") or ()]
    parts += [t in (item["tags"] or []) for t in request.get("tags") or ()]
    parts += [plain(f, item) for f in request.get("filters") or ()]
    return {"AND": all(parts), "OR": any(parts), "NOT": not any(parts)}[request["operator"]]


def test_nested_filters_match_a_plain_evaluation(spark):
    r = random.Random(7)
    tag = lambda: {"namespace": "ops", "key": r.choice("xy"), "value": r.choice("12")}
    items = [{"id": i, "region": r.choice(["e", "w", None]), "skuName": r.choice(["s", "t", None]),
              "tags": r.choice([None, [], [tag()], [tag(), tag()]])} for i in range(60)]

    def request(depth):
        return {"operator": r.choice(["AND", "OR", "NOT"]),
                "dimensions": r.choice([None, [], [{"key": r.choice(["region", "skuName"]), "value": r.choice("ewst")}]]),
                "tags": r.choice([None, [tag()]]), "filters": [request(depth - 1) for _ in range(r.randrange(3))] if depth else None}

    table = spark.createDataFrame(items, "id int, region string, skuName string, tags array<struct<namespace:string,key:string,value:string>>")
    requests = [request(3) for _ in range(25)]
    found = table.select("id", *(usage.matches(q).alias(f"q{i}") for i, q in enumerate(requests))).orderBy(F.col("id")).collect()
    assert [list(row)[1:] for row in found] == [[plain(q, item) for q in requests] for item in items]
