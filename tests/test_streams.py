"""Streaming jobs: equal to a sequential replay, and restart-safe."""

import json
import tempfile

from pyspark.sql import functions as F

from cinemetry.operators.usage import superseded_by
from cinemetry.sources.tables import read_table
from cinemetry.streaming import daily_usage, usage_snapshots, versioned


def good(payload):
    if payload is None or not payload.lstrip().startswith("{"):
        return False
    try:
        return isinstance(json.loads(payload).get("items"), list)
    except ValueError:
        return False


def replay(rows):
    """Apply snapshot rows one by one in load order (the definition)."""
    import datetime as dt
    stored = []
    for r in sorted(rows, key=lambda r: (r.loaded_at, r.acct_name, r.month_end_date)):
        if not good(r.usage_payload):
            continue
        e = r.month_end_date
        period = (e - dt.timedelta(days=1)).replace(day=1)
        stored = [s for s in stored if not (s[0] == r.acct_name and (
            s[1] == e or (s[1].replace(day=1) == period and s[1].day != 1)))]
        stored.append((r.acct_name, r.month_end_date, r.loaded_at))
    return sorted(stored)


def test_snapshot_stream_equals_sequential_replay(spark, sf001):
    got = usage_snapshots.stream_usage_snapshots(spark, sf001)
    want = replay(read_table(spark, sf001, "usage_snapshots").collect())
    assert sorted((r.acct_name, r.month_end_date, r.loaded_at) for r in got.collect()) == want


def test_snapshot_stream_restart_gives_the_same_table(spark, sf001):
    snaps = read_table(spark, sf001, "usage_snapshots")
    landing = tempfile.mkdtemp(prefix="landing-")
    target = tempfile.mkdtemp(prefix="state-") + "/t"
    ckpt = tempfile.mkdtemp(prefix="ckpt-") + "/c"
    cut = F.lit("2022-07-01").cast("timestamp_ntz")
    snaps.where(F.col("loaded_at") < cut).coalesce(1).write.parquet(f"{landing}/part1")
    q = usage_snapshots.start_snapshot_stream(spark, landing, "part*/*.parquet", target, ckpt)
    q.awaitTermination()
    snaps.where(F.col("loaded_at") >= cut).coalesce(1).write.parquet(f"{landing}/part2")
    q = usage_snapshots.start_snapshot_stream(spark, landing, "part*/*.parquet", target, ckpt)
    q.awaitTermination()
    got = usage_snapshots.read_snapshot_table(spark, target)
    assert sorted((r.acct_name, r.month_end_date, r.loaded_at) for r in got.collect()) == replay(snaps.collect())


def test_snapshot_batch_replay_changes_nothing(spark, sf001):
    snaps = read_table(spark, sf001, "usage_snapshots")
    target = tempfile.mkdtemp(prefix="state-") + "/t"
    first = snaps.where(F.col("loaded_at") < F.lit("2022-06-01").cast("timestamp_ntz"))
    usage_snapshots.apply_batch(spark, first, target)
    before = sorted(tuple(r) for r in usage_snapshots.read_snapshot_table(spark, target).collect())
    usage_snapshots.apply_batch(spark, first, target)
    after = sorted(tuple(r) for r in usage_snapshots.read_snapshot_table(spark, target).collect())
    assert before == after


def test_daily_usage_stream_counts_replays_once(spark, sf001):
    metrics = read_table(spark, sf001, "database_metrics")
    got = daily_usage.stream_daily_usage(spark, sf001)
    want = (metrics.distinct().groupBy("tenant_id", "fk_region_key", F.to_date("collection_ts").alias("day"))
            .agg(F.countDistinct("pdb_name").alias("databases"),
                 F.sum("pdb_current_db_cpu").alias("cpu_used"),
                 F.max("pdb_current_db_cpu_utilization").alias("max_cpu_percent")))
    key = lambda r: (r.tenant_id, r.fk_region_key or "", r.day)
    a, b = sorted(got.collect(), key=key), sorted(want.collect(), key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert key(x) == key(y) and x.databases == y.databases
        assert (x.cpu_used is None) == (y.cpu_used is None)
        if x.cpu_used is not None:
            assert abs(x.cpu_used - y.cpu_used) < 1e-6


def test_superseded_rule_keeps_closing_snapshot(spark):
    # 1 and 20 August against end date 1 September: 1 August stays.
    df = spark.createDataFrame([("2022-08-01",), ("2022-08-20",), ("2022-09-01",)], "d string")
    rows = df.select(F.to_date("d").alias("d")).select(
        "d", superseded_by(F.col("d"), F.lit("2022-09-01").cast("date")).alias("gone")).collect()
    assert {str(r.d): r.gone for r in rows} == {"2022-08-01": False, "2022-08-20": True, "2022-09-01": True}


def test_daily_usage_restart_counts_once(spark, sf001):
    metrics = read_table(spark, sf001, "database_metrics")
    landing = tempfile.mkdtemp(prefix="landing-")
    target = tempfile.mkdtemp(prefix="state-") + "/t"
    ckpt = tempfile.mkdtemp(prefix="ckpt-") + "/c"
    cut = F.lit("2022-10-01").cast("timestamp_ntz")
    metrics.where(F.col("collection_ts") < cut).coalesce(1).write.parquet(f"{landing}/part1")
    daily_usage.start_daily_stream(spark, landing, "part*/*.parquet", target, ckpt).awaitTermination()
    # The second file replays every row of the first one as well.
    metrics.coalesce(1).write.parquet(f"{landing}/part2")
    daily_usage.start_daily_stream(spark, landing, "part*/*.parquet", target, ckpt).awaitTermination()
    partials = versioned.read_all(spark, target, daily_usage.STATE_SCHEMA)
    got = daily_usage.daily_totals(daily_usage.merge_partials(
        spark.createDataFrame([], daily_usage.STATE_SCHEMA), partials))
    once = daily_usage.stream_daily_usage(spark, sf001)
    key = lambda r: (r.tenant_id, r.fk_region_key or "", r.day)
    a, b = sorted(got.collect(), key=key), sorted(once.collect(), key=key)
    assert [(key(x), x.databases) for x in a] == [(key(y), y.databases) for y in b]
    assert all(abs((x.cpu_used or 0) - (y.cpu_used or 0)) < 1e-6 for x, y in zip(a, b))
