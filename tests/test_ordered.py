"""Bucketed order-dependent operators equal plain per-key windows, even with one hot key."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vigil.operators.ordered import (
    block_bucket,
    sequence_gaps,
    with_adaptive_bucket,
    with_previous,
    with_running_index,
    with_running_max,
    with_trailing,
)


def day_bucket(ts):
    return F.floor(F.unix_micros(ts) / F.lit(24 * 3_600_000_000))


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(7)
    start = dt.datetime(2026, 11, 1)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.6 else f"k{rng.randrange(20)}"
        ts = start + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 20))
        rows.append((i, key, ts, float(rng.randrange(1000)), rng.random() < 0.3))
    # Made-up rows: a NULL key and a tie in time for the hot key.
    rows.append((5000, None, start, 1.0, False))
    rows.append((5001, "hot", rows[0][2], 2.0, True))
    return spark.createDataFrame(rows, "id long, k string, ts timestamp, v double, flag boolean")


def test_previous_matches_lag(events):
    got = with_previous(events, ["k"], ["ts", "id"], ["v", "id"], day_bucket("ts"), prefix="p_")
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = events.select("id", F.lag("v").over(w).alias("p_v"), F.lag("id").over(w).alias("p_id"))
    assert sorted(got.select("id", "p_v", "p_id").collect()) == sorted(want.collect())


def test_running_index_matches_row_number(events):
    got = with_running_index(events, ["k"], ["ts", "id"], day_bucket("ts"), name="idx")
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = events.select("id", F.row_number().over(w).cast("long").alias("idx"))
    assert sorted(got.select("id", "idx").collect()) == sorted(want.collect())


def test_running_max_matches_window_max(events):
    got = with_running_max(events, ["k"], ["ts", "id"], "v", day_bucket("ts"), name="m")
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = events.select("id", F.max("v").over(w).alias("m"))
    assert sorted(got.select("id", "m").collect()) == sorted(want.collect())


@pytest.mark.parametrize("k", [1, 5, 20])
def test_trailing_matches_window_list(events, k):
    got = with_trailing(events, ["k"], ["ts", "id"], "v", k, day_bucket("ts"), name="h")
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(-k, -1)
    want = events.select("id", F.collect_list("v").over(w).alias("h"))
    assert sorted(got.select("id", "h").collect()) == sorted(want.collect())


def test_sequence_gaps_are_interior_and_ignore_repeats(spark):
    rows = [("a", "b", s) for s in (1, 2, 2, 5)] + [("b", "a", s) for s in (3, 9)] + [("a", "b", None)]
    # A sequence spanning several blocks, with a hole across a block border.
    rows += [("x", "y", s) for s in list(range(1, 4094)) + list(range(4100, 9000))]
    df = spark.createDataFrame(rows, "sender string, receiver string, seq long")
    got = sorted(tuple(r) for r in sequence_gaps(df, ["sender", "receiver"], "seq", block=4096).collect())
    assert got == [("a", "b", 3, 4), ("b", "a", 4, 8), ("x", "y", 4094, 4099)]


def test_block_bucket_is_floor(spark):
    df = spark.createDataFrame([(0,), (4095,), (4096,), (-1,)], "n long")
    assert [r[0] for r in df.select(block_bucket("n")).collect()] == [0, 0, 1, -1]


@pytest.mark.parametrize("target", [25, 1_000_000])
def test_adaptive_buckets_match_plain_windows(events, target):
    from vigil.operators.ordered import with_adaptive_bucket

    b = with_adaptive_bucket(events, ["k"], "ts", name="tb", target_rows=target)
    if target == 25:
        per_key = {r["k"]: r["n"] for r in b.groupBy("k").agg(F.count_distinct("tb").alias("n")).collect()}
        assert per_key["hot"] > 20
    got = with_trailing(b, ["k"], ["ts", "id"], "v", 5, F.col("tb"), name="h").drop("tb")
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = events.select("id", F.collect_list("v").over(w.rowsBetween(-5, -1)).alias("h"))
    assert sorted(got.select("id", "h").collect()) == sorted(want.collect())
    prev = with_previous(events, ["k"], ["ts", "id"], ["id"], prefix="p_")
    want_prev = events.select("id", F.lag("id").over(w).alias("p_id"))
    assert sorted(prev.select("id", "p_id").collect()) == sorted(want_prev.collect())


def test_a_burst_is_cut_into_many_buckets(spark):
    # Made-up arrivals: one row, and 9,999 more within 10 milliseconds a month later.
    rows = spark.range(10_000).selectExpr(
        "'hot' AS k", "id", "timestamp_micros(if(id = 0, 0, 2592000000000 + id)) AS ts")
    quiet = [("quiet", 1, None), ("quiet", 2, dt.datetime(2026, 1, 1))]
    rows = rows.unionByName(spark.createDataFrame(quiet, "k string, id long, ts timestamp"))
    bucketed = with_adaptive_bucket(rows, ["k"], "ts", target_rows=100)
    assert bucketed.count() == 10_002
    sizes = bucketed.where("k = 'hot'").groupBy("_tbucket").agg(
        F.count("*").alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi")).orderBy("_tbucket").collect()
    assert max(r["n"] for r in sizes) <= 400 and len(sizes) <= 400
    assert all(a["hi"] < b["lo"] for a, b in zip(sizes, sizes[1:], strict=False))
    got = with_previous(bucketed, ["k"], ["ts"], ["id"], F.col("_tbucket")).where("k = 'hot' AND id > 0")
    assert got.where("prev_id = id - 1").count() == 9_999


@pytest.mark.parametrize("target", [1, 40, 700])
def test_buckets_follow_the_order(events, target):
    sizes = with_adaptive_bucket(events, ["k"], "ts", target_rows=target).groupBy("k", "_tbucket").agg(
        F.min("ts").alias("lo"), F.max("ts").alias("hi")).orderBy("k", "_tbucket").collect()
    assert all(a["hi"] < b["lo"] for a, b in zip(sizes, sizes[1:], strict=False) if a["k"] == b["k"])
