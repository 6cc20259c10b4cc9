"""Writers and streams on rows built here, in a fresh scratch folder per test."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from vigil.operators import checks as C
from vigil.plans.publish import gated_write
from vigil.sources.csv import scan_csv
from vigil.sources.writers import (
    append_new,
    materialize,
    merge_newest,
    path_exists,
    publish,
    publish_checked,
    published,
    read_published,
    refresh_partitions,
)
from vigil.streaming import feeds

UTC = dt.timezone.utc


def files_with_times(path):
    return {p: os.path.getmtime(p) for p in glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True)}


def test_gated_write_blocks_and_publishes(spark, scratch_dir):
    target = os.path.join(scratch_dir, "target")
    good = spark.createDataFrame([(1, "F"), (2, "O")], "id long, status string")
    bad = spark.createDataFrame([(1, "F"), (1, "X")], "id long, status string")
    checks = [C.unique("id"), C.accepted_values("status", ["F", "O"], severity=C.WARN)]

    blocked = gated_write(bad, checks, target, "demo")
    assert not published(spark, target) and not files_with_times(target)  # nothing to read, nothing left
    assert {r["published"] for r in blocked.collect()} == {False}

    done = gated_write(good, checks, target, "demo")
    assert {r["published"] for r in done.collect()} == {True}
    assert sorted(read_published(spark, target).collect()) == sorted(good.collect())

    before = files_with_times(target)
    gated_write(bad, checks, target, "demo")
    assert files_with_times(target) == before

    warn_only = spark.createDataFrame([(5, "X")], "id long, status string")
    res = gated_write(warn_only, checks, target, "demo")
    assert {r["published"] for r in res.collect()} == {True}
    assert sorted(read_published(spark, target).collect()) == sorted(warn_only.collect())


def test_unstable_input_is_published_as_checked(spark, scratch_dir):
    """Each computation of the input gives other rows, so only the written ones can be those that were checked."""
    seen = []

    def accept(written):
        seen.append(sorted(r[0] for r in written.collect()))
        return len(seen) < 3

    rows = spark.range(50).select(F.expr("reflect('java.util.UUID', 'randomUUID')").alias("id"))
    assert publish_checked(rows, f"{scratch_dir}/t", accept) and publish_checked(rows, f"{scratch_dir}/t", accept)
    assert not publish_checked(rows, f"{scratch_dir}/t", accept)
    assert seen[0] != seen[1] == sorted(r[0] for r in read_published(spark, f"{scratch_dir}/t").collect())
    assert len(glob.glob(f"{scratch_dir}/t/version-*")) == 2  # the refused one is gone


def test_materialize_replaces_and_logs(spark, scratch_dir):
    path, log = os.path.join(scratch_dir, "asset"), os.path.join(scratch_dir, "log")
    df = spark.createDataFrame([(1, "a"), (1, "a")], "id long, v string")
    materialize(df, path, "demo.asset", log)
    out = materialize(df, path, "demo.asset", log)
    assert sorted(out.collect()) == sorted(df.collect())
    assert [r["asset"] for r in spark.read.parquet(log).collect()] == ["demo.asset", "demo.asset"]


def test_failed_write_keeps_the_last_version(spark, scratch_dir):
    path, log = os.path.join(scratch_dir, "asset"), os.path.join(scratch_dir, "log")
    good = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    materialize(good, path, "demo.asset", log)
    with pytest.raises(Exception, match="broken"):
        materialize(good.withColumn("v", F.raise_error(F.lit("broken"))), path, "demo.asset", log)
    assert sorted(read_published(spark, path).collect()) == sorted(good.collect())
    assert spark.read.parquet(log).count() == 1
    doubled = publish(read_published(spark, path).selectExpr("id * 2 AS id", "v"), path)
    assert sorted(r["id"] for r in doubled.collect()) == [2, 4]


def test_unreadable_tables_are_not_taken_for_absent(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archive")
    assert not path_exists(spark, path)
    os.makedirs(path)
    with open(os.path.join(path, "part-0.parquet"), "w") as out:
        out.write("damaged on purpose for the test")
    batch = spark.createDataFrame([(1, "a")], "id long, v string")
    with pytest.raises(Exception):
        append_new(batch, path, "id")
    assert os.listdir(path) == ["part-0.parquet"]


def test_append_new_is_idempotent_and_keeps_old_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archive")
    day1 = spark.createDataFrame([(1, dt.date(2026, 11, 1)), (2, dt.date(2026, 11, 1))], "id long, d date")
    append_new(day1, path, "id", partition_by="d")
    before = files_with_times(path)
    day2 = spark.createDataFrame([(3, dt.date(2026, 11, 2)), (2, dt.date(2026, 11, 1))], "id long, d date")
    append_new(day2, path, "id", partition_by="d")
    append_new(day2, path, "id", partition_by="d")
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == [1, 2, 3]
    for p, t in before.items():
        assert os.path.getmtime(p) == t


def test_refresh_partitions_rewrites_only_chosen_days(spark, scratch_dir):
    path = os.path.join(scratch_dir, "volumes")
    full = spark.createDataFrame([(dt.date(2026, 11, d), 1) for d in (1, 2, 3)], "day date, n long")
    full.write.partitionBy("day").parquet(path)
    untouched = {p: t for p, t in files_with_times(path).items() if "day=2026-11-03" not in p}
    new = spark.createDataFrame([(dt.date(2026, 11, 3), 7)], "day date, n long")
    refresh_partitions(new, path, "day", [dt.date(2026, 11, 3)])
    got = sorted((r["day"].day, r["n"]) for r in spark.read.parquet(path).collect())
    assert got == [(1, 1), (2, 1), (3, 7)]
    assert {p: os.path.getmtime(p) for p in untouched} == untouched
    refresh_partitions(new.where("false"), path, "day", [dt.date(2026, 11, 3), dt.date(2026, 11, 4)])
    assert sorted((r["day"].day, r["n"]) for r in spark.read.parquet(path).collect()) == [(1, 1), (2, 1)]


def test_merge_newest_rules_and_rerun(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=UTC)
    src = spark.createDataFrame(
        [(1, "s1", t0), (2, "s2", t0), (3, "s3", t0)], "id long, v string, updated_at timestamp")
    tgt = spark.createDataFrame(
        [(2, "t2-old", t0 - dt.timedelta(days=1), t0), (3, "t3-new", t0 + dt.timedelta(days=1), t0),
         (3, "t3-newer-sync", t0 + dt.timedelta(days=1), t0 + dt.timedelta(hours=1)),
         (4, "t4", t0, t0), (1, "t1-tie", t0, t0)],
        "id long, v string, updated_at timestamp, synced_at timestamp")
    cols = ["id", "v", "updated_at"]
    out = {r["id"]: (r["v"], r["from_source"]) for r in merge_newest(src, tgt, "id", cols).collect()}
    assert out == {1: ("s1", True), 2: ("s2", True), 3: ("t3-newer-sync", False), 4: ("t4", False)}
    once = merge_newest(src, tgt, "id", cols)
    twice = merge_newest(src, once, "id", cols)
    assert sorted(once.select(*cols, "from_source").collect()) == sorted(twice.select(*cols, "from_source").collect())


def test_scan_csv_tokens_quotes_and_bad_fields(spark, scratch_dir):
    path = os.path.join(scratch_dir, "in.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up delivery: tokens for NULL, a quoted empty string, a quoted line break, a bad number.
        fh.write('id,name,amount,at\n1,"",1.50,2026-01-01T00:00:00.000001Z\n2,NA,N/A,null\n'
                 '3,,x1,2026-01-01T00:00:00Z\n4,"a, ""b""\nc",2,\n')
    schema = "id long, name string, amount decimal(18,2), at timestamp"
    from pyspark.sql.types import _parse_datatype_string
    rows = {r["id"]: r for r in scan_csv(spark, path, _parse_datatype_string(schema)).collect()}
    assert rows[1]["name"] == "" and str(rows[1]["amount"]) == "1.50"
    assert rows[1]["at"] == dt.datetime(2026, 1, 1, 0, 0, 0, 1)
    assert rows[2]["name"] is None and rows[2]["amount"] is None and rows[2]["at"] is None
    assert rows[3]["name"] is None and rows[3]["amount"] is None and rows[3]["_parse_errors"] == 1
    assert rows[4]["name"] == 'a, "b"\nc'


def test_ingest_stream_drops_late_copies_across_restart(spark, scratch_dir):
    src, target, ck = (os.path.join(scratch_dir, x) for x in ("landing", "updates", "ck"))
    schema = "event_id long, asset_key string, received_at timestamp"
    t = dt.datetime(2026, 11, 2, tzinfo=UTC)
    first = spark.createDataFrame([(1, "a", t), (2, "a", t), (2, "a", t)], schema)
    second = spark.createDataFrame([(2, "a", t), (3, "b", t + dt.timedelta(days=3))], schema)
    first.write.mode("append").parquet(src)
    feeds.ingest_updates(spark, src, first.schema, target, ck)
    second.write.mode("append").parquet(src)
    feeds.ingest_updates(spark, src, first.schema, target, ck)
    feeds.ingest_updates(spark, src, first.schema, target, ck)
    got = sorted(r["event_id"] for r in spark.read.parquet(target).collect())
    assert got == [1, 2, 3]


def test_alert_stream_carries_state_between_batches(spark, scratch_dir):
    src, alerts, ck = (os.path.join(scratch_dir, x) for x in ("landing", "alerts", "ck"))
    schema = "evaluation_id long, asset_key string, check_name string, passed boolean, " \
             "evaluated_at timestamp, severity string"
    t = dt.datetime(2026, 11, 2, tzinfo=UTC)
    rows = [(i, "a", "c", p, t + dt.timedelta(hours=i), "ERROR")
            for i, p in enumerate([True, False, False, True, False])]
    for part in (rows[:2], rows[2:4], rows[4:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(src)
        feeds.check_alerts_stream(spark, src, spark.createDataFrame([], schema).schema, alerts, ck)
    got = sorted((r["evaluation_id"], r["alert"]) for r in spark.read.parquet(alerts).collect())
    assert got == [(1, "failing"), (3, "recovered"), (4, "failing")]
