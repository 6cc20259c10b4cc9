"""A table updated in place, on rows made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from vigil.sources.keyed import KeyedTable

SCHEMA = "name string, kind int, n long"


def bucket_folders(path):
    return [os.path.join(top, d) for top, dirs, _ in os.walk(path) for d in dirs if d.startswith("_bucket=")]


def table(spark, path, buckets=4):
    return KeyedTable(spark, path, SCHEMA, ["name", "kind"], buckets)


def test_updates_replace_rows_and_rewrite_only_their_buckets(spark, scratch_dir):
    path, keyed, want = f"{scratch_dir}/table", table(spark, f"{scratch_dir}/table"), {}
    assert keyed.read().collect() == []
    keyed.update(spark.createDataFrame([], SCHEMA))
    assert keyed.read().collect() == []
    for k in range(5):
        rows = [(f"w{i}" if i else None, i % 2 or None, k) for i in range(k, 40, k + 1)]
        keyed.update(spark.createDataFrame(rows, SCHEMA))
        want |= {(name, kind): n for name, kind, n in rows}
        assert {(r["name"], r["kind"]): r["n"] for r in keyed.read().collect()} == want
        assert keyed.read().count() == len(want)
    before = keyed._folders()
    keyed.update(spark.createDataFrame([("w1", 1, 99)], SCHEMA))
    after = keyed._folders()
    assert sum(before[b] != after[b] for b in before) == 1
    keyed.update(spark.createDataFrame([("w1", 1, 100)], SCHEMA))
    assert len(bucket_folders(path)) == len(after) + 1  # the content in use, and what the last update replaced


def test_a_failed_update_changes_nothing(spark, scratch_dir):
    keyed = table(spark, f"{scratch_dir}/table")
    keyed.update(spark.createDataFrame([("a", 1, 1), ("b", 1, 1)], SCHEMA))
    broken = spark.createDataFrame([("a", 1, 5)], SCHEMA).withColumn("n", F.raise_error(F.lit("made up")).cast("long"))
    with pytest.raises(Exception, match="made up"):
        keyed.update(broken)
    # A new writer goes on from what is there, and leaves alone what it has not made.
    again = table(spark, f"{scratch_dir}/table")
    again.update(spark.createDataFrame([("b", 1, 2)], SCHEMA))
    again.update(spark.createDataFrame([("b", 1, 3)], SCHEMA))
    assert sorted(map(tuple, again.read().collect())) == [("a", 1, 1), ("b", 1, 3)]
    with pytest.raises(ValueError, match="4 buckets"):
        table(spark, f"{scratch_dir}/table", 8).update(spark.createDataFrame([("a", 1, 1)], SCHEMA))
