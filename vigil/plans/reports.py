"""Governance reports over the check result history (``check_history``) and the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.times import micros, utc_date, utc_literal
from vigil.operators.ordered import with_previous
from vigil.operators.reports import (
    alert_transitions,
    asset_health,
    daily_trend,
    flakiness,
    scorecard,
)
from vigil.plans.common import MONTH_END, open_tables
from vigil.plans.platform import (
    DEADLINE_VERDICTS_SQL,
    FRESHNESS_VERDICTS_SQL,
    REACHABILITY_CTE_SQL,
    deadline_verdicts,
    freshness_verdicts,
    successful_updates,
)


def asset_health_board(spark: SparkSession, root: str) -> DataFrame:
    """Current status of every asset: failing, warning, healthy or unchecked."""
    t = open_tables(spark, root)
    return asset_health(t["check_history"], t["asset_registry"])


def quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Pass rates per asset and dimension with per-asset subtotals and a grand total."""
    return scorecard(open_tables(spark, root)["check_history"])


def check_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts when a check starts failing and when it recovers."""
    return alert_transitions(open_tables(spark, root)["check_history"])


def dimension_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily pass rate of results per quality dimension."""
    return daily_trend(open_tables(spark, root)["check_history"])


def check_flakiness(spark: SparkSession, root: str) -> DataFrame:
    """How often each check flips between passing and failing."""
    return flakiness(open_tables(spark, root)["check_history"])


def _owners(registry: DataFrame) -> DataFrame:
    return registry.select("asset_key", F.coalesce(F.col("owner"), F.lit("unowned")).alias("owner"))


def _with_owner(df: DataFrame, registry: DataFrame) -> DataFrame:
    out = df.join(_owners(registry), "asset_key", "left")
    return out.withColumn("owner", F.coalesce(F.col("owner"), F.lit("unregistered")))


def owner_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Pass rates and failing assets per owning team."""
    t = open_tables(spark, root)
    history = t["check_history"].select("asset_key", "passed")
    per_asset = history.groupBy("asset_key").agg(
        F.count(F.lit(1)).alias("n_results"), F.count_if(F.col("passed")).alias("n_passed")
    )
    health = asset_health(t["check_history"], t["asset_registry"]).select("asset_key", "status")
    per_asset = _with_owner(per_asset.join(health, "asset_key", "left"), t["asset_registry"])
    out = per_asset.groupBy("owner").agg(
        F.count(F.lit(1)).alias("n_assets"),
        F.sum("n_results").alias("n_results"),
        F.sum("n_passed").alias("_n_passed"),
        F.count_if(F.col("status") == "failing").alias("n_failing_assets"),
    )
    return out.select(
        "owner", "n_assets", F.col("n_results").cast("long").alias("n_results"),
        (F.col("_n_passed") / F.col("n_results")).alias("pass_rate"), "n_failing_assets",
    )


def owner_alert_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per owning team and day: alerts raised and recovered, and the assets that started failing."""
    t = open_tables(spark, root)
    alerts = _with_owner(alert_transitions(t["check_history"]), t["asset_registry"])
    alerts = alerts.withColumn("day", utc_date(F.col("evaluated_at")))
    failing = F.col("alert") == "failing"
    return alerts.groupBy("owner", "day").agg(
        F.count_if(failing).alias("n_failing"),
        F.count_if(F.col("alert") == "recovered").alias("n_recovered"),
        F.array_sort(F.collect_set(F.when(failing, F.col("asset_key")))).alias("assets"),
    )


def asset_sla_report(spark: SparkSession, root: str) -> DataFrame:
    """One status line per registered asset: freshness, deadline, check health and owner."""
    t = open_tables(spark, root)
    registry = t["asset_registry"].select("asset_key", "owner")
    fresh = freshness_verdicts(t).select("asset_key", F.col("passed").alias("fresh"))
    deadline = deadline_verdicts(t).select("asset_key", F.col("passed").alias("deadline_met"))
    health = asset_health(t["check_history"], t["asset_registry"]).select(
        "asset_key", F.col("status").alias("health")
    )
    last = successful_updates(t["materializations"]).where(
        F.col("updated_at") <= utc_literal(MONTH_END)
    ).groupBy("asset_key").agg(F.max("updated_at").alias("last_update"))
    out = (
        registry.join(fresh, "asset_key", "left")
        .join(deadline, "asset_key", "left")
        .join(health, "asset_key", "left")
        .join(last, "asset_key", "left")
    )
    ok = (
        F.coalesce(F.col("fresh"), F.lit(True))
        & F.coalesce(F.col("deadline_met"), F.lit(True))
        & (F.col("health") != "failing")
    )
    return out.select("asset_key", "owner", "fresh", "deadline_met", "health", "last_update",
                      ok.alias("ok"))


# --- reference SQL (DuckDB) ------------------------------------------------------------------

_LATEST_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY asset_key, check_name
                                            ORDER BY evaluated_at DESC, evaluation_id DESC) AS rn
               FROM check_history) WHERE rn = 1
"""

ASSET_HEALTH_SQL = f"""
WITH l AS ({_LATEST_SQL}),
a AS (SELECT asset_key, count(*) AS n_checks, count(*) FILTER (WHERE NOT passed) AS n_failing,
             bool_or(NOT passed AND severity = 'ERROR') AS err, bool_or(NOT passed AND severity = 'WARN') AS warn,
             max(evaluated_at) AS last_evaluated_at FROM l GROUP BY asset_key),
keys AS (SELECT asset_key, true AS registered FROM asset_registry
         UNION ALL SELECT asset_key, false FROM a WHERE asset_key NOT IN (SELECT asset_key FROM asset_registry))
SELECT keys.asset_key,
       CASE WHEN a.err THEN 'failing' WHEN a.warn THEN 'warning' WHEN a.n_checks IS NOT NULL THEN 'healthy'
            ELSE 'unchecked' END AS status,
       coalesce(a.n_checks, 0)::BIGINT AS n_checks, coalesce(a.n_failing, 0)::BIGINT AS n_failing,
       a.last_evaluated_at, keys.registered
FROM keys LEFT JOIN a USING (asset_key)
"""

QUALITY_SCORECARD_SQL = """
SELECT asset_key, dimension, count(*)::BIGINT AS n_results, (count(*) FILTER (WHERE passed))::BIGINT AS n_passed,
       (count(*) FILTER (WHERE passed)) / count(*) AS pass_rate
FROM (SELECT asset_key, coalesce(dimension, 'untagged') AS dimension, passed FROM check_history)
GROUP BY ROLLUP (asset_key, dimension)
"""

CHECK_ALERTS_SQL = """
WITH o AS (SELECT *, lag(passed) OVER (PARTITION BY asset_key, check_name ORDER BY evaluated_at, evaluation_id)
                     AS prev FROM check_history)
SELECT evaluation_id, asset_key, check_name,
       CASE WHEN NOT passed THEN 'failing' ELSE 'recovered' END AS alert, evaluated_at, severity
FROM o WHERE (NOT passed AND coalesce(prev, true)) OR (passed AND prev = false)
"""

DIMENSION_DAILY_TREND_SQL = """
SELECT CAST(evaluated_at AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(dimension, 'untagged') AS dimension,
       count(*)::BIGINT AS n_results, (count(*) FILTER (WHERE NOT passed))::BIGINT AS n_failed_results,
       (count(*) FILTER (WHERE passed)) / count(*) AS pass_rate
FROM check_history GROUP BY ALL
"""

CHECK_FLAKINESS_SQL = """
WITH o AS (SELECT *, lag(passed) OVER (PARTITION BY asset_key, check_name ORDER BY evaluated_at, evaluation_id)
                     AS prev FROM check_history)
SELECT asset_key, check_name, count(*)::BIGINT AS n_results,
       (count(*) FILTER (WHERE prev IS NOT NULL AND prev <> passed))::BIGINT AS n_flips,
       CASE WHEN count(*) = 1 THEN NULL
            ELSE (count(*) FILTER (WHERE prev IS NOT NULL AND prev <> passed)) / (count(*) - 1) END AS flip_rate,
       (count(*) FILTER (WHERE NOT passed)) / count(*) AS fail_share
FROM o GROUP BY asset_key, check_name
"""

_OWNER_SQL = """
SELECT h.*, CASE WHEN r.asset_key IS NULL THEN 'unregistered' ELSE coalesce(r.owner, 'unowned') END AS owner
FROM check_history h LEFT JOIN asset_registry r USING (asset_key)
"""

OWNER_SCORECARD_SQL = f"""
WITH hb AS ({ASSET_HEALTH_SQL}),
o AS ({_OWNER_SQL})
SELECT owner, count(DISTINCT asset_key)::BIGINT AS n_assets, count(*)::BIGINT AS n_results,
       (count(*) FILTER (WHERE passed)) / count(*) AS pass_rate,
       (count(DISTINCT asset_key) FILTER (WHERE asset_key IN (SELECT asset_key FROM hb WHERE status = 'failing')))::BIGINT
         AS n_failing_assets
FROM o GROUP BY owner
"""

OWNER_ALERT_DIGEST_SQL = f"""
WITH a AS ({CHECK_ALERTS_SQL}),
o AS (SELECT a.*, CASE WHEN r.asset_key IS NULL THEN 'unregistered' ELSE coalesce(r.owner, 'unowned') END AS owner
      FROM a LEFT JOIN asset_registry r USING (asset_key))
SELECT owner, CAST(evaluated_at AT TIME ZONE 'UTC' AS DATE) AS day,
       (count(*) FILTER (WHERE alert = 'failing'))::BIGINT AS n_failing,
       (count(*) FILTER (WHERE alert = 'recovered'))::BIGINT AS n_recovered,
       coalesce(list_sort(list(DISTINCT asset_key) FILTER (WHERE alert = 'failing')), []::VARCHAR[]) AS assets
FROM o GROUP BY ALL
"""

ASSET_SLA_REPORT_SQL = f"""
WITH fv AS ({FRESHNESS_VERDICTS_SQL}),
dv AS ({DEADLINE_VERDICTS_SQL}),
hb AS ({ASSET_HEALTH_SQL}),
lu AS (SELECT asset_key, max(updated_at) AS last_update FROM materializations
       WHERE status = 'SUCCESS' AND updated_at IS NOT NULL AND updated_at <= TIMESTAMPTZ '2026-12-02 00:00:00+00'
       GROUP BY asset_key)
SELECT r.asset_key, r.owner, fv.passed AS fresh, dv.passed AS deadline_met, hb.status AS health, lu.last_update,
       coalesce(fv.passed, true) AND coalesce(dv.passed, true) AND hb.status <> 'failing' AS ok
FROM asset_registry r LEFT JOIN fv USING (asset_key) LEFT JOIN dv USING (asset_key)
LEFT JOIN hb USING (asset_key) LEFT JOIN lu USING (asset_key)
"""

DOWNSTREAM_IMPACT_SQL = f"""
WITH RECURSIVE {REACHABILITY_CTE_SQL},
hb AS ({ASSET_HEALTH_SQL})
SELECT src AS failing_asset, dst AS affected_asset, hops::INT AS hops FROM reach
WHERE src IN (SELECT asset_key FROM hb WHERE status = 'failing')
"""


# --- further governance reports --------------------------------------------------------------

DIMENSIONS = ["timeliness", "completeness", "accuracy", "validity", "consistency", "uniqueness"]


def check_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Failure episodes of every check: when it started failing, when it recovered, and how long it took.

    An episode opens at a ``failing`` alert and closes at the check's next
    ``recovered`` alert; one still open has NULL ``recovered_at`` and
    ``minutes_to_recover``. Pairing uses the previous alert of each check, found
    day by day, so a noisy check does not become one task.
    """
    alerts = alert_transitions(open_tables(spark, root)["check_history"])
    paired = with_previous(alerts, ["asset_key", "check_name"], ["evaluated_at", "evaluation_id"],
                           ["alert", "evaluated_at", "evaluation_id", "severity"],
                           prefix="open_")
    closed = paired.where((F.col("alert") == "recovered") & (F.col("open_alert") == "failing")).select(
        "asset_key", "check_name", F.col("open_evaluation_id").alias("evaluation_id"),
        F.col("open_severity").alias("severity"), F.col("open_evaluated_at").alias("failing_since"),
        F.col("evaluated_at").alias("recovered_at"),
    )
    opened = alerts.where(F.col("alert") == "failing").select(
        "asset_key", "check_name", "evaluation_id", "severity",
        F.col("evaluated_at").alias("failing_since"),
    )
    out = opened.join(closed.select("evaluation_id", "recovered_at"), "evaluation_id", "left")
    return out.select(
        "asset_key", "check_name", "evaluation_id", "severity", "failing_since", "recovered_at",
        ((micros(F.col("recovered_at")) - micros(F.col("failing_since"))) / 6e7).alias("minutes_to_recover"),
    )


def dimension_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For every registered asset, which of the six quality dimensions its checks cover.

    One row per (asset, dimension) with ``n_checks`` (distinct check names
    tagged with that dimension) and ``covered``; the grid is the registry times
    the six dimensions, so gaps in coverage show up as rows with 0 checks.
    """
    t = open_tables(spark, root)
    grid = t["asset_registry"].select("asset_key").distinct().withColumn(
        "dimension", F.explode(F.array(*[F.lit(d) for d in DIMENSIONS]))
    )
    used = t["check_history"].where(F.col("dimension").isNotNull()).groupBy("asset_key", "dimension").agg(
        F.count_distinct("check_name").alias("n_checks")
    )
    out = grid.join(used, ["asset_key", "dimension"], "left")
    return out.select(
        "asset_key", "dimension", F.coalesce(F.col("n_checks"), F.lit(0)).cast("long").alias("n_checks"),
        (F.coalesce(F.col("n_checks"), F.lit(0)) > 0).alias("covered"),
    )


CHECK_INCIDENTS_SQL = f"""
WITH a AS ({CHECK_ALERTS_SQL}),
p AS (SELECT *, lead(alert) OVER w AS next_alert, lead(evaluated_at) OVER w AS next_at
      FROM a WINDOW w AS (PARTITION BY asset_key, check_name ORDER BY evaluated_at, evaluation_id))
SELECT asset_key, check_name, evaluation_id, severity, evaluated_at AS failing_since,
       CASE WHEN next_alert = 'recovered' THEN next_at END AS recovered_at,
       CASE WHEN next_alert = 'recovered' THEN (epoch_us(next_at) - epoch_us(evaluated_at)) / 6e7 END
         AS minutes_to_recover
FROM p WHERE alert = 'failing'
"""

DIMENSION_COVERAGE_SQL = """
WITH d AS (SELECT unnest(['timeliness', 'completeness', 'accuracy', 'validity', 'consistency',
                          'uniqueness']) AS dimension),
g AS (SELECT DISTINCT r.asset_key, d.dimension FROM asset_registry r CROSS JOIN d),
u AS (SELECT asset_key, dimension, count(DISTINCT check_name) AS n FROM check_history
      WHERE dimension IS NOT NULL GROUP BY ALL)
SELECT g.asset_key, g.dimension, coalesce(u.n, 0)::BIGINT AS n_checks, coalesce(u.n, 0) > 0 AS covered
FROM g LEFT JOIN u USING (asset_key, dimension)
"""
