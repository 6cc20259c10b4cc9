"""Comparison operators on small rows built here (the deck's accuracy and consistency examples)."""

import decimal

from vigil.operators.compare import (
    categorical_accuracy,
    missing_records,
    numeric_accuracy,
    reconcile_totals,
    replica_diff,
    verify_load,
)


def test_categorical_accuracy_nulls_and_wrong_values(spark):
    # Made-up patient records against a source of truth.
    df = spark.createDataFrame([(1, "A+", None), (2, "B-", "nuts"), (3, None, None), (4, "O", "x")],
                               "patient_id long, blood_type string, allergies string")
    truth = spark.createDataFrame([(1, "A+", "pollen"), (2, "B+", "nuts"), (3, None, None)],
                                  "patient_id long, blood_type string, allergies string")
    got = sorted(tuple(r) for r in categorical_accuracy(df, truth, ["patient_id"],
                                                        ["blood_type", "allergies"]).collect())
    assert got == [(1, "allergies", None, "pollen"), (2, "blood_type", "B-", "B+")]


def test_numeric_accuracy_tolerance_is_inclusive(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 12.5), (3, 12.6), (4, None)], "id long, price double")
    truth = spark.createDataFrame([(1, 10.0), (2, 10.0), (3, 10.0), (4, 1.0)], "id long, price double")
    got = sorted(r["id"] for r in numeric_accuracy(df, truth, ["id"], "price", 2.5).collect())
    assert got == [3]


def test_missing_records_ignores_null_and_repeats(spark):
    arrived = spark.createDataFrame([(1,), (1,), (None,)], "k long")
    expected = spark.createDataFrame([(1,), (2,)], "k long")
    assert [r["k"] for r in missing_records(arrived, expected, ["k"]).collect()] == [2]


def test_replica_diff_kinds_and_self_diff(spark):
    src = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None)], "id long, v string")
    rep = spark.createDataFrame([(2, "B"), (3, "c"), (3, "c"), (4, None), (5, "e")], "id long, v string")
    got = sorted(tuple(r) for r in replica_diff(src, rep, "id", ["v"]).collect())
    assert got == [(1, "missing", [], 0), (2, "changed", ["v"], 1), (3, "duplicate", [], 2),
                   (5, "extra", [], 1)]
    assert replica_diff(src, src, "id", ["v"]).count() == 0


def test_verify_load_multisets(spark):
    src = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "x long, g string")
    dst = spark.createDataFrame([(1, "a"), (2, None), (3, "z")], "x long, g string")
    got = {r["g"]: tuple(r)[1:] for r in verify_load(src, dst, "g", ["x", "g"]).collect()}
    assert got == {"a": (2, 1, False, False), None: (1, 1, True, True), "z": (0, 1, False, False)}


def test_reconcile_totals_with_one_sided_keys(spark):
    d = decimal.Decimal
    left = spark.createDataFrame([("a", d("1.10")), ("a", d("2.00")), ("b", d("5.00"))],
                                 "account string, amount decimal(18,2)")
    right = spark.createDataFrame([("a", d("3.10")), ("c", d("1.00"))], "account string, amount decimal(18,2)")
    got = {r[0]: (r[1], r[2]) for r in reconcile_totals(left, right, ["account"], "l", "r").collect()}
    assert got == {"a": (d("3.10"), d("3.10")), "b": (d("5.00"), 0), "c": (0, d("1.00"))}


def test_verify_load_tells_missing_values_and_repeats_apart(spark):
    schema = "g string, x string, y string"
    a = spark.createDataFrame([("p", "1", None), ("q", "1", "2"), ("q", "1", "2"), ("r", "", None)], schema)
    b = spark.createDataFrame([("p", None, "1"), ("q", "1", "2"), ("q", "2", "1"), ("r", "", None)], schema)
    got = {r["g"]: (r["counts_match"], r["content_match"]) for r in verify_load(a, b, "g", ["g", "x", "y"]).collect()}
    assert got == {"p": (True, False), "q": (True, False), "r": (True, True)}
