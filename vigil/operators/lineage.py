"""Walking the lineage graph (parent -> child edges, no cycles) with joins.

Reachability is computed level by level (semi-naive evaluation): round ``k``
joins only the pairs first found in round ``k - 1`` with the edge list, and
keeps the pairs not seen before, so each pair is found once, at its shortest
distance. Each round's new pairs are checkpointed to the shared checkpoint
folder, which keeps plans short and lets a lost executor recompute one round
instead of all of them. The loops end when a round finds nothing new; a cycle is an error,
as it makes an asset its own source.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.session import checkpoint_root, stored


def distinct_edges(lineage: DataFrame, parent: str = "parent_key", child: str = "child_key") -> DataFrame:
    return (
        lineage.select(F.col(parent).alias("parent"), F.col(child).alias("child"))
        .where(F.col("parent").isNotNull() & F.col("child").isNotNull())
        .distinct()
    )


def reachable(edges: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """All (source, target, hops) with target reachable from source by >= 1 edge.

    ``edges`` has ``parent`` and ``child``; ``sources`` optionally limits the
    start nodes (a one-column frame named ``source``). ``hops`` is the length
    of the shortest path.
    """
    e = stored(edges.select("parent", "child").distinct())
    start = e
    if sources is not None:
        start = e.join(sources.select(F.col("source").alias("parent")).distinct(), "parent", "left_semi")
    frontier = stored(
        start.select(F.col("parent").alias("source"), F.col("child").alias("target"),
                     F.lit(1).alias("hops"))
    )
    levels = [frontier]
    hops = 1
    while True:
        hops += 1
        found = _union_all(levels)
        step = (
            frontier.join(e, frontier["target"] == e["parent"])
            .select(frontier["source"], e["child"].alias("target"))
            .distinct()
        )
        new = step.join(found.select("source", "target"), ["source", "target"], "left_anti")
        new = stored(new.withColumn("hops", F.lit(hops)))
        if new.isEmpty():
            return _union_all(levels)
        _refuse_cycle(new.where(F.col("source") == F.col("target")))
        levels.append(new)
        frontier = new


def _refuse_cycle(closed: DataFrame) -> None:
    found = closed.select("target").first()
    if found:
        raise ValueError(f"the lineage has a cycle through {found['target']}")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    """Union of checkpointed levels; each level is stored once and never rewritten."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def ancestry(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per node, ``depth`` (edges on the longest path from a node without parents) and ``n_ancestors``.

    One walk from the top: a node's turn comes when all its parents are done, and
    it unites their sets of ancestors, so no pair of nodes is ever stored. A set
    is a row of bits for each 32,768 nodes that has any of them. Every level is
    written to the shared checkpoint folder. ``nodes`` has ``node``, all ends of
    ``edges`` included; a cycle is an error.
    """
    spark = nodes.sparkSession
    root = posixpath.join(checkpoint_root(spark), "stages", f"ancestry-{uuid.uuid4().hex}")
    numbered = stored(nodes.select("node").distinct().withColumn("_id", F.monotonically_increasing_id()), "nodes")
    # Every node is in its own set, which spares a special case for parents.
    own = numbered.groupBy("node", F.bitmap_bucket_number("_id").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_id")).alias("bits"))
    e = stored(edges.select("parent", "child").distinct(), "edges")
    schema = T.StructType([*own.schema, T.StructField("depth", T.IntegerType())])
    level = own.join(e.select(F.col("child").alias("node")), "node", "left_anti")
    done, depth = 0, 0
    while True:
        level.write.parquet(posixpath.join(root, f"depth={depth}"))
        known = spark.read.schema(schema).parquet(root)
        new = known.where(F.col("depth") == depth).select("node").distinct().count()
        done, depth = done + new, depth + 1
        if not new:
            break
        reached = known.select("node").distinct()
        ready = e.join(reached, F.col("child") == F.col("node"), "left_anti").join(
            reached, F.col("parent") == F.col("node"), "left").groupBy("child").agg(
            F.bool_and(F.col("node").isNotNull()).alias("_ready")).where("_ready").select("child")
        inherited = e.join(ready, "child").join(known, F.col("parent") == F.col("node")).select(F.col("child").alias("node"), "part", "bits")
        itself = own.join(ready, F.col("node") == F.col("child"), "left_semi")
        level = inherited.unionByName(itself).groupBy("node", "part").agg(F.bitmap_or_agg("bits").alias("bits"))
    if done < numbered.count():
        raise ValueError("the lineage has a cycle")
    return known.groupBy("node").agg(F.max("depth").alias("depth"), (F.sum(F.bitmap_count("bits")) - 1).alias("n_ancestors"))


def stale_parents(edges: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per child: its distinct parents, how many are stale, and which (sorted).

    ``fresh`` lists the nodes (column ``node``) whose freshness verdict passed;
    every other parent, including one without a verdict, is stale.
    """
    f = fresh.select(F.col("node").alias("parent")).distinct().withColumn("_fresh", F.lit(True))
    e = edges.select("parent", "child").distinct().join(f, "parent", "left")
    stale = F.col("_fresh").isNull()
    out = e.groupBy("child").agg(
        F.count(F.lit(1)).alias("n_parents"),
        F.count_if(stale).alias("n_stale"),
        F.array_sort(F.collect_list(F.when(stale, F.col("parent")))).alias("stale_parents"),
    )
    return out.withColumn("all_fresh", F.col("n_stale") == 0)

