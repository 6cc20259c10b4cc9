"""The live freshness sensor and drafted contracts, on rows made up for the tests."""

import datetime as dt
import random

import pytest

from oracle import assert_same
from vigil.operators.contract import suggest_contract
from vigil.streaming.feeds import read_sink
from vigil.streaming.sensor import SENSOR_ALERTS, SENSOR_ALERTS_SQL, known_updates, monitor, sensor_alerts

START = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
FEED = "asset_key string, status string, updated_at timestamp, received_at timestamp"


def minutes(n):
    return START + dt.timedelta(minutes=n)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_alerts_match_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    feed, registry = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("materializations", "asset_registry"))
    alerts = sensor_alerts(known_updates(feed), registry, "2026-11-02 00:00:00", "2026-12-02 00:00:00")
    assert_same(alerts, root, SENSOR_ALERTS_SQL)


def test_alerts_match_a_judgement_at_every_step(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(60):
        at = rng.randrange(-100, 1500)
        rows.append((rng.choice("ab"), rng.choice(["SUCCESS", "SUCCESS", "FAILURE"]), minutes(at),
                     minutes(at + rng.choice([0, 1, 15, 300, -20]))))
    limits = {"a": 45, "b": 0, "never": 100, "unjudged": None}
    got = sensor_alerts(known_updates(spark.createDataFrame(rows, FEED)),
                        spark.createDataFrame(list(limits.items()), "asset_key string, max_age_minutes int"), START, minutes(1440))
    want = set()
    for asset, limit in limits.items():
        was = False
        for step in range(15, 1441, 15) if limit is not None else ():
            known = [u for a, s, u, r in rows if a == asset and s == "SUCCESS" and max(u, r) <= minutes(step)]
            stale = max([*known, START]) < minutes(step - limit)
            if stale != was:
                want.add((asset, minutes(step), "stale" if stale else "recovered", max(known, default=None)))
            was = stale
    found = got.selectExpr("asset_key", "unix_micros(evaluated_at)", "status", "unix_micros(last_update)").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(
        str((a, int(e.timestamp()) * 10**6, s, u and int(u.timestamp()) * 10**6)) for a, e, s, u in want)


def follow(spark, base, registry, feed=(), beat=None):
    """Land some updates and the time, and let the sensor take them in; returns all alerts so far."""
    spark.createDataFrame(list(feed), FEED).coalesce(1).write.mode("append").parquet(f"{base}/feed")
    spark.createDataFrame([(beat,)], "at timestamp").write.mode("append").parquet(f"{base}/beats")
    beats = spark.readStream.schema("at timestamp").parquet(f"{base}/beats")
    monitor(spark, f"{base}/feed", spark.read.parquet(f"{base}/feed").schema, registry, f"{base}/alerts", f"{base}/checkpoint", START, beats)
    found = read_sink(spark, f"{base}/alerts", SENSOR_ALERTS)
    return sorted(tuple(r) for r in found.selectExpr("asset_key", "unix_micros(evaluated_at) div 60000000", "status").collect())


def test_a_silent_asset_raises_one_alert_by_its_timer(spark, scratch_dir):
    registry = spark.createDataFrame([("a", 60), ("never", 100), ("unjudged", None)], "asset_key string, max_age_minutes int")
    first = int(START.timestamp()) // 60
    assert follow(spark, scratch_dir, registry, [("a", "SUCCESS", minutes(5), minutes(6))], minutes(60)) == []
    stale = ("a", first + 75, "stale")
    assert follow(spark, scratch_dir, registry, beat=minutes(80)) == [stale]  # nothing arrived
    both = [stale, ("never", first + 105, "stale")]
    assert follow(spark, scratch_dir, registry, beat=minutes(600)) == both
    again = follow(spark, scratch_dir, registry, [("a", "FAILURE", minutes(700), minutes(700)), ("a", "SUCCESS", minutes(701), minutes(702)),
                                                  ("unjudged", "SUCCESS", minutes(701), minutes(702))], minutes(705))
    assert again == both  # the step is not over yet
    assert follow(spark, scratch_dir, registry, beat=minutes(730)) == sorted([*both, ("a", first + 705, "recovered")])


def test_timers_agree_with_judging_the_stored_feed(spark, scratch_dir):
    rng = random.Random(4)
    rows = sorted(((rng.choice("abc"), rng.choice(["SUCCESS", "SUCCESS", "FAILURE"]), minutes(at), minutes(at + rng.choice([0, 1, 300, -20])))
                   for at in (rng.randrange(1500) for _ in range(90))), key=lambda r: r[3])
    registry = spark.createDataFrame([("a", 45), ("b", 0), ("c", 200), ("d", 100)], "asset_key string, max_age_minutes int")
    for k in range(0, 90, 30):
        follow(spark, scratch_dir, registry, rows[k:k + 30], rows[k][3])
    follow(spark, scratch_dir, registry, beat=minutes(3000))
    want = sensor_alerts(known_updates(spark.createDataFrame(rows, FEED)), registry, START, minutes(2999))
    got = read_sink(spark, f"{scratch_dir}/alerts", SENSOR_ALERTS)
    assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))


def test_drafted_contract(spark):
    table = spark.createDataFrame(
        [(1, "x", 1.0, None), (2, "", float("nan"), None), (3, "X", 2.0, None)], "id long, kind string, size double, gone string")
    got = {tuple(r[:3]): r["accepted"] for r in suggest_contract(spark, {"t": table, "none": table.limit(0)}).collect()}
    assert got == {("t", "id", "not_null"): None, ("t", "id", "unique"): None, ("t", "kind", "not_null"): None,
                   ("t", "kind", "unique"): None, ("t", "kind", "accepted_values"): ["", "X", "x"], ("t", "size", "unique"): None}
    repeated = suggest_contract(spark, {"t": table.union(table)})
    assert repeated.where("test = 'unique'").isEmpty()
