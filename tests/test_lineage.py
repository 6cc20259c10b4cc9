"""Lineage walks on a small made-up graph."""

import random

import pytest
from pyspark.sql import functions as F

from vigil.operators.lineage import ancestry, reachable, stale_parents


def edges_df(spark):
    rows = [("a", "b"), ("b", "c"), ("c", "d"), ("a", "d"), ("x", "c"), ("a", "b")]
    return spark.createDataFrame(rows, "parent string, child string")


def test_reachable_has_shortest_hops(spark):
    got = {(r["source"], r["target"]): r["hops"] for r in reachable(edges_df(spark)).collect()}
    assert got == {("a", "b"): 1, ("b", "c"): 1, ("c", "d"): 1, ("a", "d"): 1, ("x", "c"): 1,
                   ("a", "c"): 2, ("b", "d"): 2, ("x", "d"): 2}


def test_depth_and_number_of_ancestors(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdxyy"], "node string")
    got = {r["node"]: (r["depth"], r["n_ancestors"]) for r in ancestry(nodes, edges_df(spark)).collect()}
    assert got == {"a": (0, 0), "x": (0, 0), "y": (0, 0), "b": (1, 1), "c": (2, 3), "d": (3, 4)}
    assert ancestry(nodes.where("false"), edges_df(spark).where("false")).collect() == []


def test_ancestors_of_random_graphs(spark):
    """More nodes than one row of bits holds, numbered by several tasks."""
    rng = random.Random(1)
    pairs = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(90)}
    above = {n: set() for n in range(60)}
    depth = dict.fromkeys(above, 0)
    for parent, child in sorted(pairs, key=lambda p: p[1]):
        above[child] |= above[parent] | {parent}
        depth[child] = max(depth[child], depth[parent] + 1)
    nodes = spark.range(40_000, numPartitions=3).select(F.col("id").alias("node"))
    edges = spark.createDataFrame(list(pairs), "parent long, child long")
    got = ancestry(nodes, edges).where("node < 60 OR n_ancestors > 0").collect()
    assert {r["node"]: (r["depth"], r["n_ancestors"]) for r in got} == {n: (depth[n], len(above[n])) for n in above}


def test_stale_parents_counts_missing_verdicts_as_stale(spark):
    fresh = spark.createDataFrame([("a",)], "node string")
    got = {r["child"]: (r["n_parents"], r["n_stale"], r["stale_parents"], r["all_fresh"])
           for r in stale_parents(edges_df(spark), fresh).collect()}
    assert got["b"] == (1, 0, [], True)
    assert got["c"] == (2, 2, ["b", "x"], False)
    assert got["d"] == (2, 1, ["c"], False)


def test_long_chains_are_followed_to_the_end_and_cycles_refused(spark):
    chain = [(f"n{k:02d}", f"n{k + 1:02d}") for k in range(12)]
    edges = spark.createDataFrame(chain, "parent string, child string")
    nodes = spark.createDataFrame([(f"n{k:02d}",) for k in range(13)], "node string")
    assert {r["node"]: (r["depth"], r["n_ancestors"]) for r in ancestry(nodes, edges).collect()} == {f"n{k:02d}": (k, k) for k in range(13)}
    assert reachable(edges).count() == 13 * 12 // 2
    loop = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a")], "parent string, child string")
    with pytest.raises(ValueError, match="cycle"):
        reachable(loop)
    with pytest.raises(ValueError, match="cycle"):
        ancestry(loop.selectExpr("parent AS node"), loop)
