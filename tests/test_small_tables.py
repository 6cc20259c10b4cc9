"""Jobs whose findings are rare in ordinary tables, on tables made up here that hold some."""

import datetime as dt
import os

from oracle import assert_same
from vigil.plans import accounts, platform, shared, slides
from vigil.streaming import feeds, freshness

START = dt.datetime(2026, 11, 3, tzinfo=dt.timezone.utc)


def hour(n: int) -> dt.datetime:
    return START + dt.timedelta(hours=n)


def save(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, "spark", f"{name}.parquet"))
    part, = (f for f in os.listdir(os.path.join(root, "spark", f"{name}.parquet")) if f.endswith(".parquet"))
    os.link(os.path.join(root, "spark", f"{name}.parquet", part), os.path.join(root, f"{name}.parquet"))


def test_streaks_of_failed_runs(spark, scratch_dir):
    runs = {"broken": "SFFFS", "still_down": "FFF", "short": "FFSFF", "twice": "FFFSFFFFS", "odd": "FCFS"}
    names = {"S": "SUCCESS", "F": "FAILURE", "C": "CANCELED"}
    rows = [(asset, "materialization", names[s], hour(k)) for asset, states in runs.items() for k, s in enumerate(states)]
    rows = [(k, *row) for k, row in enumerate(rows)]
    rows += rows[1:3] + [(900, "broken", "observation", "SUCCESS", hour(2)), (901, "broken", "materialization", "SUCCESS", None)]
    save(spark, scratch_dir, "materializations", rows,
         "event_id long, asset_key string, event_kind string, status string, updated_at timestamp")
    got = platform.failed_run_streaks(spark, scratch_dir)
    assert sorted((r["asset_key"], r["n_runs"], r["recovered_at"] is None) for r in got.collect()) == [
        ("broken", 3, False), ("odd", 3, False), ("still_down", 3, True), ("twice", 3, False), ("twice", 4, False)]
    assert_same(got, scratch_dir, platform.FAILED_RUN_STREAKS_SQL)


def test_emails_of_several_accounts(spark, scratch_dir):
    """Made-up addresses."""
    rows = [(1, "A@x.example"), (2, " a@X.example\n"), (3, "b@x.example"), (3, "b@x.example"), (4, None), (5, None), (6, ""), (7, "")]
    save(spark, scratch_dir, "account_records", rows, "account_id long, email string")
    got = accounts.duplicate_emails(spark, scratch_dir)
    assert [tuple(r) for r in got.collect()] == [("a@x.example", 2, [1, 2])]


def test_thumbnails_without_pdf(spark, scratch_dir):
    paths = ["slides/a.pdf", "slides/a.jpg", "slides/b.PDF", "slides/b.jpg", "slides/c.jpg", "slides/d/e.jpg", "slides/c.pdf.bak"]
    save(spark, scratch_dir, "slide_files", [(p, 1, START) for p in paths], "path string, size_bytes long, modified_at timestamp")
    got = slides.orphan_thumbnails(spark, scratch_dir)
    assert sorted(r["path"] for r in got.collect()) == ["slides/b.jpg", "slides/c.jpg"]
    assert_same(got, scratch_dir, slides.ORPHAN_THUMBNAILS_SQL)


def test_orders_without_customer(spark, scratch_dir):
    save(spark, scratch_dir, "orders", [(1, 10), (2, 11), (3, None), (4, 12), (5, 12)], "o_orderkey long, o_custkey long")
    save(spark, scratch_dir, "customer", [(10,), (10,), (None,)], "c_custkey long")
    got = shared.orders_customer_relationships(spark, scratch_dir)
    assert sorted(tuple(r) for r in got.collect()) == [(2, 11), (4, 12), (5, 12)]
    assert_same(got, scratch_dir, shared.ORDERS_WITHOUT_CUSTOMER_SQL)


def test_stream_that_flags_nothing_reads_as_empty(spark, scratch_dir):
    pings, flagged, checkpoint = (os.path.join(scratch_dir, x) for x in ("pings", "flagged", "checkpoint"))
    ping = spark.createDataFrame([(1, 7, START, 10.0, 20.0)], "ping_id long, driver_id long, reported_at timestamp, lat double, lon double")
    ping.write.parquet(pings)
    truth = ping.withColumnRenamed("reported_at", "observed_at")
    feeds.ping_accuracy_stream(spark, pings, ping.schema, truth, flagged, checkpoint)
    got = feeds.read_sink(spark, flagged, feeds.VIOLATIONS)
    assert got.columns == ["ping_id", "driver_id", "reported_at", "distance_m"] and got.collect() == []


def test_late_updates_split_episodes(spark, scratch_dir):
    source, times, checkpoint = (os.path.join(scratch_dir, x) for x in ("feed", "times", "checkpoint"))
    registry = spark.createDataFrame([("a", 120), ("silent", 60), ("free", None)], "asset_key string, max_age_minutes int")
    end = "2026-11-03 12:00:00"

    def episodes():
        return sorted((r["asset_key"], *(t and t.hour for t in (r["stale_at"], r["recovered_at"])))
                      for r in freshness.current_episodes(spark, times, registry, end).collect())

    assert episodes() == [("a", None, None), ("silent", None, None)]
    for hours, want in (((0, 10, 11), [("a", 2, 10)]), ((5, 11), [("a", 2, 5), ("a", 7, 10)])):
        feed = spark.createDataFrame([("a", "SUCCESS", hour(h)) for h in hours] + [("a", "FAILURE", hour(7)), ("free", "SUCCESS", hour(1))],
                                     "asset_key string, status string, updated_at timestamp")
        feed.write.mode("append").parquet(source)
        freshness.follow_update_times(spark, source, feed.schema, registry, times, checkpoint)
        assert episodes() == [*want, ("silent", None, None)]
