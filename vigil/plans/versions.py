"""Versions of assets: which copy to serve, which partitions to rebuild, and how table schemas changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.lineage import distinct_edges
from vigil.operators.ordered import with_previous, with_running_max
from vigil.plans.common import open_tables
from vigil.plans.platform import distinct_events
from vigil.session import stored


def last_good_versions(spark: SparkSession, root: str) -> DataFrame:
    """For each version of an asset that failed a blocking check, the last good version before it.

    A check result judges the latest version of its asset at that time. Both
    steps carry a running maximum along the asset's history, so no join compares
    every check with every version.
    """
    t = open_tables(spark, root)
    versions = distinct_events(
        t["materializations"].select("event_id", "asset_key", "event_kind", "status", "updated_at"),
        (F.col("event_kind") == "materialization") & (F.col("status") == "SUCCESS") & F.col("updated_at").isNotNull(),
    ).select("asset_key", "event_id", "updated_at")
    failures = t["check_history"].where((F.col("severity") == "ERROR") & ~F.col("passed")).select(
        "asset_key", F.col("evaluated_at").alias("at"), F.lit(1).alias("kind"), "check_name")
    version = F.struct("updated_at", "event_id")
    history = versions.select(
        "asset_key", F.col("updated_at").alias("at"), F.lit(0).alias("kind"), version.alias("version"),
    ).unionByName(failures, allowMissingColumns=True)
    judged = with_running_max(history, ["asset_key"], ["at", "kind"], "version", name="judged")
    bad = judged.where((F.col("kind") == 1) & F.col("judged").isNotNull()).groupBy(
        F.col("judged.event_id").alias("event_id")
    ).agg(F.array_sort(F.collect_set("check_name")).alias("failed_checks"))
    marked = versions.join(bad, "event_id", "left").withColumn("good", F.when(F.col("failed_checks").isNull(), version))
    served = with_running_max(marked, ["asset_key"], ["updated_at", "event_id"], "good", name="last_good")
    return served.where(F.col("failed_checks").isNotNull()).select(
        "asset_key", "event_id", "updated_at", "failed_checks",
        F.col("last_good.event_id").alias("good_event_id"), F.col("last_good.updated_at").alias("good_updated_at"))


def partition_refresh_plan(spark: SparkSession, root: str) -> DataFrame:
    """Partitions to rebuild because a parent rebuilt the same one later, in waves that touch each once.

    The first wave's candidates are partitions older than a parent's; from there
    each round steps to the children that hold the same partition. The round that
    reaches a partition last gives its wave.
    """
    t = open_tables(spark, root)
    built = stored(
        t["materializations"]
        .where((F.col("status") == "SUCCESS") & F.col("updated_at").isNotNull() & F.col("partition_key").isNotNull())
        .groupBy("asset_key", "partition_key").agg(F.max("updated_at").alias("built_at")), "built")
    edges = distinct_edges(t["asset_lineage"])
    parents = built.select(F.col("asset_key").alias("parent"), "partition_key", F.col("built_at").alias("parent_built_at"))
    links = stored(
        edges.join(built.withColumnRenamed("asset_key", "child"), "child").join(parents, ["parent", "partition_key"])
        .select("parent", "child", "partition_key", (F.col("parent_built_at") > F.col("built_at")).alias("older")), "links")
    found = stored(links.where("older").select(F.col("child").alias("asset_key"), "partition_key").distinct(), "wave")
    waves, longest = found.withColumn("wave", F.lit(1)), edges.count() + 1
    wave = 1
    while not found.isEmpty():
        wave += 1
        if wave > longest + 1:
            raise ValueError("the lineage has a cycle")
        found = stored(
            links.join(found.withColumnRenamed("asset_key", "parent"), ["parent", "partition_key"])
            .select(F.col("child").alias("asset_key"), "partition_key").distinct(), "wave")
        waves = waves.unionByName(found.withColumn("wave", F.lit(wave)))
    last = waves.groupBy("asset_key", "partition_key").agg(F.max("wave").alias("wave"))
    return built.join(last, ["asset_key", "partition_key"]).select("asset_key", "partition_key", "built_at", "wave")


def schema_changes(snapshots: DataFrame) -> DataFrame:
    """Columns that differ between successive snapshots of an asset's schema.

    ``snapshots`` has a row per (``asset_key``, ``captured_at``, ``column_name``)
    with ``data_type`` and ``nullable``. Each row takes part twice, in its own
    snapshot and as the past of the next one, and meets its counterpart in one
    aggregate.
    """
    times = snapshots.select("asset_key", "captured_at").distinct()
    steps = with_previous(times, ["asset_key"], ["captured_at"], ["captured_at"]).where(
        F.col("prev_captured_at").isNotNull())
    column = F.struct("data_type", "nullable").alias("column")
    after = snapshots.join(steps, ["asset_key", "captured_at"]).select(
        "asset_key", "captured_at", "column_name", F.lit(True).alias("later"), column)
    before = snapshots.join(
        steps.select("asset_key", F.col("captured_at").alias("next"), F.col("prev_captured_at").alias("captured_at")),
        ["asset_key", "captured_at"],
    ).select("asset_key", F.col("next").alias("captured_at"), "column_name", F.lit(False).alias("later"), column)
    both = after.unionByName(before).groupBy("asset_key", "captured_at", "column_name").agg(
        F.max(F.when(~F.col("later"), F.col("column"))).alias("old"), F.max(F.when(F.col("later"), F.col("column"))).alias("new"))
    old, new = F.col("old"), F.col("new")

    def change(when, name: str, before, after):
        return F.when(when, F.struct(F.lit(name).alias("change"), before.cast("string").alias("before"),
                                     after.cast("string").alias("after")))

    kept = old.isNotNull() & new.isNotNull()
    changes = F.array(
        change(old.isNull(), "added", F.lit(None), new["data_type"]),
        change(new.isNull(), "removed", old["data_type"], F.lit(None)),
        change(kept & ~old["data_type"].eqNullSafe(new["data_type"]), "type", old["data_type"], new["data_type"]),
        change(kept & ~old["nullable"].eqNullSafe(new["nullable"]), "nullability", old["nullable"], new["nullable"]),
    )
    return both.select("asset_key", "captured_at", "column_name", F.explode(F.array_compact(changes)).alias("_c")).select(
        "asset_key", "captured_at", "column_name", "_c.*")


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Columns added, removed or changed between successive schema snapshots of each asset."""
    return schema_changes(open_tables(spark, root)["asset_schema_snapshots"])


# --- reference SQL (DuckDB) ------------------------------------------------------------------

LAST_GOOD_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT asset_key, event_id, updated_at FROM materializations
           WHERE event_kind = 'materialization' AND status = 'SUCCESS' AND updated_at IS NOT NULL),
f AS (SELECT c.check_name, (SELECT max(struct_pack(u := v.updated_at, e := v.event_id)) FROM v
                            WHERE v.asset_key = c.asset_key AND v.updated_at <= c.evaluated_at).e AS event_id
      FROM check_history c WHERE severity = 'ERROR' AND NOT passed),
b AS (SELECT event_id, list_sort(list(DISTINCT check_name)) AS failed FROM f WHERE event_id IS NOT NULL GROUP BY event_id),
m AS (SELECT v.*, b.failed FROM v LEFT JOIN b USING (event_id))
SELECT asset_key, event_id, updated_at, failed, good.e, good.u
FROM (SELECT *, max(CASE WHEN failed IS NULL THEN struct_pack(u := updated_at, e := event_id) END) OVER (
                 PARTITION BY asset_key ORDER BY updated_at, event_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS good FROM m)
WHERE failed IS NOT NULL
"""

PARTITION_WAVES_SQL = """
WITH RECURSIVE b AS (SELECT asset_key, partition_key, max(updated_at) AS built_at FROM materializations
                     WHERE status = 'SUCCESS' AND updated_at IS NOT NULL AND partition_key IS NOT NULL GROUP BY ALL),
l AS (SELECT DISTINCT e.parent_key, e.child_key, c.partition_key, p.built_at > c.built_at AS older
      FROM asset_lineage e JOIN b c ON c.asset_key = e.child_key
      JOIN b p ON p.asset_key = e.parent_key AND p.partition_key = c.partition_key),
w AS (SELECT DISTINCT child_key AS asset_key, partition_key, 1 AS wave FROM l WHERE older
      UNION
      SELECT l.child_key, l.partition_key, w.wave + 1 FROM w
      JOIN l ON l.parent_key = w.asset_key AND l.partition_key = w.partition_key)
SELECT asset_key, partition_key, any_value(built_at), max(wave) FROM w JOIN b USING (asset_key, partition_key) GROUP BY ALL
"""

SCHEMA_DRIFT_SQL = """
WITH s AS (SELECT DISTINCT * FROM asset_schema_snapshots),
t AS (SELECT asset_key, captured_at, lag(captured_at) OVER (PARTITION BY asset_key ORDER BY captured_at) AS past
      FROM (SELECT DISTINCT asset_key, captured_at FROM s)),
n AS (SELECT s.*, t.past FROM s JOIN t USING (asset_key, captured_at) WHERE past IS NOT NULL),
o AS (SELECT s.* REPLACE (t.captured_at AS captured_at) FROM s JOIN t ON s.asset_key = t.asset_key AND s.captured_at = t.past)
SELECT asset_key, captured_at, column_name, 'added', NULL, data_type FROM n ANTI JOIN o USING (asset_key, captured_at, column_name)
UNION ALL
SELECT asset_key, captured_at, column_name, 'removed', data_type, NULL FROM o ANTI JOIN n USING (asset_key, captured_at, column_name)
UNION ALL
SELECT asset_key, captured_at, column_name, 'type', o.data_type, n.data_type
FROM n JOIN o USING (asset_key, captured_at, column_name) WHERE n.data_type <> o.data_type
UNION ALL
SELECT asset_key, captured_at, column_name, 'nullability', o.nullable::VARCHAR, n.nullable::VARCHAR
FROM n JOIN o USING (asset_key, captured_at, column_name) WHERE n.nullable IS DISTINCT FROM o.nullable
"""
