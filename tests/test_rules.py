"""The library's rules on small rows built here: missing values, formats, time limits, distances."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigil.functions.geo import haversine_m
from vigil.functions.values import EMAIL_PATTERN, matches_whole
from vigil.operators import checks as C
from vigil.operators.suite import run_suite
from vigil.operators.timeliness import deadline_freshness, freshness


def verdicts(df):
    return {r["check_name"]: (r["n_rows"], r["n_failed"], r["passed"]) for r in df.collect()}


def test_suite_counts_orders_example(spark):
    df = spark.createDataFrame([(1, 432), (2, 878), (None, 5)], "order_id long, item_id long")
    got = verdicts(run_suite(df, [C.not_null("order_id")]))
    assert got == {"order_id_not_null": (3, 1, False)}


def test_suite_on_empty_table_passes(spark):
    df = spark.createDataFrame([], "order_id long, status string")
    got = verdicts(run_suite(df, [C.not_null("order_id"), C.accepted_values("status", ["F"]),
                                  C.unique("order_id")]))
    assert all(v == (0, 0, True) for v in got.values())


def test_nan_is_missing_and_null_is_left_to_not_null(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (None,)], "survived int")
    got = verdicts(run_suite(df, [C.not_null("survived"), C.accepted_values("survived", [0, 1])]))
    assert got == {"survived_not_null": (4, 1, False), "survived_in_set": (4, 1, False)}
    floats = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert verdicts(run_suite(floats, [C.not_null("x")]))["x_not_null"] == (3, 2, False)


def test_allowed_set_rejects_null():
    with pytest.raises(ValueError):
        C.accepted_values("x", ["a", None])


def test_contract_example_counts(spark):
    reviews = spark.createDataFrame([(1, 10, 100), (1, 11, 100), (None, 10, 101), (2, None, 100)],
                                    "course_review_id long, course_id long, user_id long")
    courses = spark.createDataFrame([(10,)], "course_id long")
    users = spark.createDataFrame([(100,)], "user_id long")
    got = verdicts(run_suite(reviews, [
        C.unique("course_review_id"), C.not_null("course_review_id"),
        C.relationships("course_id", courses, "course_id"),
        C.relationships("user_id", users, "user_id"),
    ]))
    assert got["course_review_id_unique"][1] == 2
    assert got["course_review_id_not_null"][1] == 1
    assert got["course_id_relationships"][1] == 1
    assert got["user_id_relationships"][1] == 1


def test_suite_equals_checks_run_alone(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (3, None)], "id long, s string")
    checks = [C.not_null("id"), C.unique("id"), C.accepted_values("s", ["a", "b"])]
    together = verdicts(run_suite(df, checks))
    alone = {}
    for c in checks:
        alone.update(verdicts(run_suite(df, [c])))
    assert together == alone
    assert verdicts(run_suite(df.repartition(7), checks)) == together


def test_email_format_is_whole_string(spark):
    # Made-up addresses.
    rows = [("a.b@x.example",), ("A@B.CO",), ("a@b.com\n",), (" a@b.com",), ("ab.com",), ("a@b",), ("",)]
    df = spark.createDataFrame(rows, "email string")
    got = [r[0] for r in df.select(matches_whole(F.col("email"), EMAIL_PATTERN)).collect()]
    assert got == [True, True, False, False, False, False, False]


def test_freshness_boundaries(spark):
    as_of = "2026-12-02 00:00:00"
    at_limit = dt.datetime(2026, 12, 1, 23, 45, tzinfo=dt.timezone.utc)
    updates = spark.createDataFrame(
        [("exact", at_limit), ("older", at_limit - dt.timedelta(microseconds=1)),
         ("future", dt.datetime(2026, 12, 3, tzinfo=dt.timezone.utc))],
        "asset string, t timestamp")
    assets = spark.createDataFrame([("exact", 15), ("older", 15), ("never", 15), ("future", 15)],
                                   "asset string, m int")
    got = {r["asset"]: r["passed"] for r in
           freshness(assets, updates, "asset", "t", F.col("m"), as_of).collect()}
    assert got == {"exact": True, "older": False, "never": False, "future": False}


def test_deadline_cases(spark):
    day = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    updates = spark.createDataFrame(
        [("early", day.replace(hour=5, minute=59)), ("edge", day.replace(hour=6)),
         ("late", day.replace(hour=9, minute=30))],
        "asset string, t timestamp")
    assets = spark.createDataFrame(
        [(a, "0 9 * * *", 180) for a in ("early", "edge", "late", "never")],
        "asset string, cron string, w int")
    got = {r["asset"]: (r["passed"], r["on_time"], r["deadline"]) for r in deadline_freshness(
        assets, updates, "asset", "t", "cron", "w", "2026-12-01 10:00:00").collect()}
    deadline = dt.datetime(2026, 12, 1, 9, 0)
    assert got["early"] == (False, False, deadline)
    assert got["edge"] == (True, True, deadline)
    assert got["late"] == (True, False, deadline)
    assert got["never"] == (False, False, deadline)


def test_weekly_deadline_is_latest_monday(spark):
    assets = spark.createDataFrame([("w", "0 8 * * 1", 60)], "asset string, cron string, w int")
    updates = spark.createDataFrame([], "asset string, t timestamp")
    row = deadline_freshness(assets, updates, "asset", "t", "cron", "w", "2026-12-02 00:00:00").first()
    assert row["deadline"] == dt.datetime(2026, 11, 30, 8, 0)


def test_haversine_across_the_antimeridian(spark):
    df = spark.createDataFrame([(0.0, -179.999, 0.0, 179.999), (10.0, 20.0, 10.0, 20.0)],
                               "a double, b double, c double, d double")
    d = [r[0] for r in df.select(haversine_m("a", "b", "c", "d")).collect()]
    assert abs(d[0] - 222.39) < 0.5
    assert d[1] == 0.0


def test_custom_checks_as_row_predicate_and_as_violations(spark):
    df = spark.createDataFrame([(1, 5), (2, -1), (3, -7)], "id long, qty long")
    as_column = C.custom_check("qty_positive", lambda d: F.col("qty") <= 0)
    as_frame = C.custom_check("qty_not_tiny", lambda d: d.where(F.col("qty") < -5), severity=C.WARN)
    got = verdicts(run_suite(df, [as_column, as_frame]))
    assert got == {"qty_positive": (3, 2, False), "qty_not_tiny": (3, 1, False)}
    assert sorted(r["id"] for r in as_frame.violations(df).collect()) == [3]
