"""Usage payload rewrites compared as JSON values with a direct implementation."""

import datetime as dt
import json

from cinemetry.operators import usage
from cinemetry.sources.tables import read_table


def good(payload):
    if payload is None or not payload.lstrip().startswith("{"):
        return None
    try:
        doc = json.loads(payload)
    except ValueError:
        return None
    return doc if isinstance(doc.get("items"), list) else None


def stripped(doc):
    out = dict(doc)
    out["items"] = [{k: v for k, v in it.items() if v is not None} if isinstance(it, dict) else it
                    for it in doc["items"]]
    return out


def test_strip_usage_nulls_matches_definition(spark, odd):
    snaps = read_table(spark, odd, "usage_snapshots")
    want = sorted(json.dumps(stripped(d), sort_keys=True)
                  for d in (good(r.usage_payload) for r in snaps.collect()) if d is not None)
    got = sorted(json.dumps(json.loads(r.usage_payload), sort_keys=True)
                 for r in usage.strip_usage_nulls(snaps).collect())
    assert got == want


def test_strip_example(spark):
    # A made-up payload with one item.
    df = spark.createDataFrame([("a", dt.date(2022, 9, 1), dt.datetime(2022, 9, 1),
                                 '{"items":[{"a":1,"b":null,"c":{"d":null}}],"x":null}')],
                               "acct_name string, month_end_date date, loaded_at timestamp_ntz, usage_payload string")
    out = json.loads(usage.strip_usage_nulls(df).first().usage_payload)
    assert out == {"items": [{"a": 1, "c": {"d": None}}], "x": None}


def test_refresh_month_to_date_matches_definition(spark, odd):
    snaps = read_table(spark, odd, "usage_snapshots")
    rows = snaps.collect()
    e = dt.date(2022, 9, 1)
    period = (e - dt.timedelta(days=1)).replace(day=1)
    incoming = {}
    for r in rows:
        if r.month_end_date == e and good(r.usage_payload) is not None:
            best = incoming.get(r.acct_name)
            if best is None or (r.loaded_at, r.usage_payload) > (best.loaded_at, best.usage_payload):
                incoming[r.acct_name] = r
    want = []
    for r in rows:
        if r.acct_name in incoming:
            d = r.month_end_date
            if d == e or (d.replace(day=1) == period and d.day != 1):
                continue
        want.append((r.acct_name, r.month_end_date, r.loaded_at,
                     None if r.usage_payload is None else r.usage_payload))
    for r in incoming.values():
        want.append((r.acct_name, r.month_end_date, r.loaded_at,
                     json.dumps(stripped(good(r.usage_payload)), sort_keys=True)))

    def norm(t):
        payload = t[3]
        if payload is not None and t[1] == e and t[0] in incoming:
            payload = json.dumps(json.loads(payload), sort_keys=True)
        return (t[0], t[1], t[2], payload or "")
    got = [tuple(r) for r in usage.refresh_month_to_date(snaps, e).select(
        "acct_name", "month_end_date", "loaded_at", "usage_payload").collect()]
    assert sorted(map(norm, got)) == sorted(map(norm, want))
