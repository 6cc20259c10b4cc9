"""Jobs of the data platform: freshness, deadlines, deliveries, anomalies and lineage.

Inputs are the update feed (``materializations``), the asset registry
(``asset_registry``) and the declared lineage (``asset_lineage``). The
evaluation time of the month's reports is fixed (``MONTH_END``) so reruns
agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.robust import MAD_SCALE, median_and_mad
from vigil.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    micros,
    to_micros,
    utc_date,
    utc_literal,
)
from vigil.operators.lineage import ancestry, distinct_edges, reachable, stale_parents
from vigil.operators.ordered import (
    with_adaptive_bucket,
    with_previous,
    with_running_index,
    with_running_max,
    with_trailing,
)
from vigil.operators.reports import asset_health
from vigil.operators.timeliness import deadline_freshness, freshness, late_gaps, missed_periods
from vigil.plans.common import MONTH_END, MONTH_START, history_path, open_tables
from vigil.session import cut_lineage
from vigil.sources.results import HISTORY_COLUMNS, now_utc, record_results

CADENCE_HOURS = {"hourly": 1, "6hourly": 6, "daily": 24, "weekly": 168}


def successful_updates(materializations: DataFrame) -> DataFrame:
    """Updates that count for freshness: status SUCCESS with a known event time."""
    return materializations.where(
        (F.col("status") == "SUCCESS") & F.col("updated_at").isNotNull()
    ).select("asset_key", "updated_at")


def distinct_events(materializations: DataFrame, condition=None) -> DataFrame:
    """One row per event id; redelivered copies are identical rows.

    ``condition`` is applied before de-duplication: copies are identical, so
    filtering first gives the same rows and lets the filter reach the scan.
    """
    m = materializations if condition is None else materializations.where(condition)
    return m.dropDuplicates(["event_id"])


# --- freshness and deadlines -------------------------------------------------------------

def freshness_verdicts(t, as_of: str = MONTH_END) -> DataFrame:
    registry = t["asset_registry"].where(F.col("max_age_minutes").isNotNull()).select(
        "asset_key", "max_age_minutes"
    )
    out = freshness(registry, successful_updates(t["materializations"]), "asset_key", "updated_at",
                    F.col("max_age_minutes"), as_of)
    return out.select("asset_key", "max_age_minutes", "last_update", "age_minutes", "passed")


def freshness_check_run(spark: SparkSession, root: str) -> DataFrame:
    """Every asset with a freshness limit, judged at the end of the month; verdicts are recorded."""
    t = open_tables(spark, root)
    results = cut_lineage(freshness_verdicts(t))
    hist = results.select(
        "asset_key", "passed",
        F.lit("freshness").alias("check_name"), F.lit("timeliness").alias("dimension"),
        F.lit("ERROR").alias("severity"), F.lit(1).cast("long").alias("n_rows"),
        F.when(F.col("passed"), 0).otherwise(1).cast("long").alias("n_failed"),
        "last_update", "age_minutes",
    )
    _record_per_asset(hist)
    return results


def _record_per_asset(hist: DataFrame) -> None:
    """Append one history row per asset (asset taken from the ``asset_key`` column)."""
    rows = hist.select(
        F.col("asset_key").alias("asset"), "check_name", "dimension", "severity", "passed",
        "n_rows", "n_failed",
        F.create_map(*[x for c in hist.columns if c not in (
            "asset_key", "check_name", "dimension", "severity", "passed", "n_rows", "n_failed")
            for x in (F.lit(c), F.col(c).cast("string"))]).alias("metadata"),
        F.lit(now_utc()).cast("timestamp").alias("evaluated_at"),
    ).select(*HISTORY_COLUMNS)
    record_results(rows, history_path(hist.sparkSession))


def deadline_verdicts(t, as_of: str = MONTH_END) -> DataFrame:
    registry = t["asset_registry"].where(F.col("deadline_cron").isNotNull()).select(
        "asset_key", "deadline_cron", "deadline_window_minutes"
    )
    out = deadline_freshness(registry, successful_updates(t["materializations"]), "asset_key",
                             "updated_at", "deadline_cron", "deadline_window_minutes", as_of)
    return out.select("asset_key", "deadline", "last_update", "passed", "on_time")


def deadline_check_run(spark: SparkSession, root: str) -> DataFrame:
    """Assets with a daily or weekly deadline, judged against their latest deadline."""
    t = open_tables(spark, root)
    results = cut_lineage(deadline_verdicts(t))
    hist = results.select(
        "asset_key", "passed",
        F.lit("deadline").alias("check_name"), F.lit("timeliness").alias("dimension"),
        F.lit("ERROR").alias("severity"), F.lit(1).cast("long").alias("n_rows"),
        F.when(F.col("passed"), 0).otherwise(1).cast("long").alias("n_failed"),
        "deadline", "on_time",
    )
    _record_per_asset(hist)
    return results


# --- deliveries and gaps --------------------------------------------------------------

def missed_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """(asset, period) pairs of the month in which a regularly delivered asset got no update."""
    t = open_tables(spark, root)
    cad = F.create_map(*[x for k, v in CADENCE_HOURS.items() for x in (F.lit(k), F.lit(v))])
    registry = t["asset_registry"].where(F.col("cadence").isin(*CADENCE_HOURS)).select(
        "asset_key", cad[F.col("cadence")].alias("hours")
    )
    return missed_periods(successful_updates(t["materializations"]), registry, "asset_key", "updated_at",
                          "hours", MONTH_START, MONTH_END)


def arrival_anomalies(spark: SparkSession, root: str, as_of: str = MONTH_END,
                      lookback: int = 20, min_history: int = 5, k: float = 3.0) -> DataFrame:
    """Gaps between updates, including the open one, that are long for the asset's own cadence."""
    t = open_tables(spark, root)
    return late_gaps(successful_updates(t["materializations"]), "asset_key", "updated_at", as_of,
                     lookback, min_history, k)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and day, update events that reached the platform more than an hour late."""
    t = open_tables(spark, root)
    ev = distinct_events(t["materializations"].select("event_id", "asset_key", "updated_at", "received_at"),
                         F.col("updated_at").isNotNull())
    delay = (micros(F.col("received_at")) - micros(F.col("updated_at"))) / 1e6
    d = ev.select("asset_key", utc_date(F.col("updated_at")).alias("day"), delay.alias("delay"))
    out = d.groupBy("asset_key", "day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("delay") > 3600).alias("n_late"),
        F.max(F.when(F.col("delay") > 3600, F.col("delay"))).alias("max_delay_seconds"),
    )
    return out.where(F.col("n_late") > 0)


def _month_times(t) -> DataFrame:
    start_us, end_us = to_micros(MONTH_START), to_micros(MONTH_END)
    u = successful_updates(t["materializations"])
    us = micros(F.col("updated_at"))
    return u.where((us >= start_us) & (us < end_us)).select(
        "asset_key", F.col("updated_at").alias("t")
    ).distinct()


def sla_breach_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes each asset spent past its freshness limit during the month, and in how many episodes."""
    t = open_tables(spark, root)
    month_minutes = (to_micros(MONTH_END) - to_micros(MONTH_START)) / MICROS_PER_MINUTE
    registry = t["asset_registry"].where(F.col("max_age_minutes").isNotNull()).select(
        "asset_key", "max_age_minutes"
    )
    times = _month_times(t).join(registry.select("asset_key"), "asset_key", "left_semi")
    ends = times.select("asset_key").distinct().select("asset_key", utc_literal(MONTH_END).alias("t"))
    points = times.unionByName(ends)
    with_prev = with_previous(points, ["asset_key"], ["t"], ["t"], prefix="prev_")
    gaps = with_prev.where(F.col("prev_t").isNotNull()).select(
        "asset_key", ((micros(F.col("t")) - micros(F.col("prev_t"))) / float(MICROS_PER_MINUTE)).alias("gap")
    )
    over = gaps.join(registry, "asset_key").select(
        "asset_key", F.greatest(F.col("gap") - F.col("max_age_minutes"), F.lit(0.0)).alias("over")
    )
    per = over.groupBy("asset_key").agg(
        F.sum("over").alias("stale_minutes"), F.count_if(F.col("over") > 0).alias("n_episodes")
    )
    out = registry.join(per, "asset_key", "left")
    return out.select(
        "asset_key",
        F.coalesce(F.col("stale_minutes"), F.lit(float(month_minutes))).alias("stale_minutes"),
        F.coalesce(F.col("n_episodes"), F.lit(1)).cast("long").alias("n_episodes"),
    )


def failed_run_streaks(spark: SparkSession, root: str, min_runs: int = 3) -> DataFrame:
    """Runs of ``min_runs`` or more consecutive unsuccessful materializations, and the recovery.

    Each event gets its position within the asset; a failure belongs to the
    streak that follows the latest earlier success, found as a running maximum.
    Both steps work day by day, so one busy asset is spread over many tasks.
    """
    t = open_tables(spark, root)
    ev = distinct_events(
        t["materializations"].select("event_id", "asset_key", "event_kind", "status", "updated_at"),
        (F.col("event_kind") == "materialization") & F.col("updated_at").isNotNull(),
    )
    order = ["updated_at", "event_id"]
    ev = with_adaptive_bucket(ev, ["asset_key"], "updated_at", name="_tb")
    ev = with_running_index(ev, ["asset_key"], order, F.col("_tb"), name="idx")
    ev = ev.withColumn("_ok", F.col("status") == "SUCCESS").withColumn(
        "_ok_idx", F.when(F.col("_ok"), F.col("idx"))
    )
    ev = with_running_max(ev, ["asset_key"], order, "_ok_idx", F.col("_tb"), name="last_ok_idx")
    fails = ev.where(~F.col("_ok")).withColumn("streak", F.coalesce(F.col("last_ok_idx"), F.lit(0)))
    streaks = fails.groupBy("asset_key", "streak").agg(
        F.min(F.struct("updated_at", "event_id")).alias("_first"),
        F.max(F.struct("updated_at", "event_id")).alias("_last"),
        F.count(F.lit(1)).alias("n_runs"),
        F.max("idx").alias("_last_idx"),
    ).where(F.col("n_runs") >= min_runs)
    oks = ev.where(F.col("_ok")).select(
        "asset_key", F.col("idx").alias("_next_idx"), F.col("updated_at").alias("recovered_at")
    )
    out = streaks.withColumn("_next_idx", F.col("_last_idx") + 1).join(
        oks, ["asset_key", "_next_idx"], "left"
    )
    return out.select(
        "asset_key",
        F.col("_first.updated_at").alias("first_failed_at"),
        F.col("_last.updated_at").alias("last_failed_at"),
        F.col("n_runs").cast("long").alias("n_runs"),
        "recovered_at",
    )


def partition_backfills(spark: SparkSession, root: str) -> DataFrame:
    """Successful runs of daily assets that rewrote a partition more than two days old."""
    t = open_tables(spark, root)
    daily = t["asset_registry"].where(F.col("cadence") == "daily").select("asset_key")
    ev = distinct_events(
        t["materializations"].select("event_id", "asset_key", "status", "updated_at", "partition_key"),
        (F.col("status") == "SUCCESS") & F.col("updated_at").isNotNull()
        & F.col("partition_key").rlike(r"\A\d{4}-\d{2}-\d{2}\z"),
    )
    ev = ev.withColumn("_pdate", F.try_to_date(F.col("partition_key"), "yyyy-MM-dd"))
    ev = ev.where(F.col("_pdate").isNotNull()).join(daily, "asset_key", "left_semi")
    back = ev.where(F.datediff(utc_date(F.col("updated_at")), F.col("_pdate")) > 2)
    return back.groupBy("asset_key", "partition_key").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.min("updated_at").alias("first_at"),
        F.max("updated_at").alias("last_at"),
    )


def hourly_freshness_compliance(spark: SparkSession, root: str) -> DataFrame:
    """At each hour of the month, the share of assets with a freshness limit that were within it.

    Updates are reduced to the latest one per asset and checkpoint hour; a
    running maximum over each asset's 720 hours then gives the latest update at
    or before every checkpoint.
    """
    t = open_tables(spark, root)
    start_us = to_micros(MONTH_START)
    n_hours = (to_micros(MONTH_END) - start_us) // MICROS_PER_HOUR
    registry = t["asset_registry"].where(F.col("max_age_minutes").isNotNull()).select(
        "asset_key", "max_age_minutes"
    )
    u = successful_updates(t["materializations"])
    us = micros(F.col("updated_at"))
    idx = F.greatest(F.lit(1), F.ceil((us - F.lit(start_us)) / F.lit(MICROS_PER_HOUR)))
    per_hour = u.select("asset_key", idx.alias("h"), us.alias("us")).where(
        F.col("h") <= n_hours
    ).groupBy("asset_key", "h").agg(F.max("us").alias("us"))
    per_hour = per_hour.join(registry.select("asset_key"), "asset_key", "left_semi")
    calendar = registry.select(
        "asset_key", "max_age_minutes",
        F.explode(F.sequence(F.lit(1).cast("long"), F.lit(n_hours).cast("long"))).alias("h"),
    )
    grid = calendar.join(per_hour, ["asset_key", "h"], "left")
    w = Window.partitionBy("asset_key").orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    grid = grid.withColumn("latest", F.max("us").over(w))
    h_us = F.lit(start_us) + F.col("h") * F.lit(MICROS_PER_HOUR)
    fresh = F.col("latest") >= h_us - F.col("max_age_minutes").cast("long") * F.lit(MICROS_PER_MINUTE)
    out = grid.groupBy("h").agg(
        F.count(F.lit(1)).alias("n_assets"), F.count_if(F.coalesce(fresh, F.lit(False))).alias("n_fresh")
    )
    return out.select(
        F.timestamp_micros(F.lit(start_us) + F.col("h") * F.lit(MICROS_PER_HOUR)).alias("checkpoint"),
        "n_assets", "n_fresh", (F.col("n_fresh") / F.col("n_assets")).alias("share_fresh"),
    )


def row_count_anomalies(spark: SparkSession, root: str, lookback: int = 20,
                        min_history: int = 5, k: float = 3.0) -> DataFrame:
    """Runs whose output volume is far from the asset's recent runs (robust z-score on log rows)."""
    t = open_tables(spark, root)
    ev = distinct_events(
        t["materializations"].select("event_id", "asset_key", "status", "updated_at", "row_count"),
        (F.col("status") == "SUCCESS") & F.col("updated_at").isNotNull() & F.col("row_count").isNotNull(),
    ).withColumn("x", F.log(F.col("row_count").cast("double") + 1.0))
    hist = with_trailing(ev, ["asset_key"], ["updated_at", "event_id"], "x", lookback,
                         name="history")
    scored = hist.where(F.size("history") >= min_history)
    scored = scored.withColumn("_st", median_and_mad(F.col("history")))
    scored = scored.withColumn("_m", F.col("_st.m")).withColumn("_mad", F.col("_st.mad"))
    scored = scored.withColumn(
        "score", (F.col("x") - F.col("_m")) / F.greatest(F.lit(MAD_SCALE) * F.col("_mad"), F.lit(0.1))
    )
    return scored.where(F.abs(F.col("score")) > k).select(
        "asset_key", "event_id", "updated_at", "row_count",
        (F.exp(F.col("_m")) - 1.0).alias("expected_row_count"), "score",
    )


def update_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median and tail delays between an update happening and reaching the platform, per asset.

    ``percentile_approx`` keeps a bounded sketch per asset and task; with
    ``accuracy`` 10,000 its rank error is at most n / 10,000, and it is exact
    for small groups.
    """
    t = open_tables(spark, root)
    ev = distinct_events(t["materializations"].select("event_id", "asset_key", "updated_at", "received_at"),
                         F.col("updated_at").isNotNull())
    ev = ev.select(
        "asset_key", ((micros(F.col("received_at")) - micros(F.col("updated_at"))) / 1e6).alias("delay")
    )
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    out = ev.groupBy("asset_key").agg(F.count(F.lit(1)).alias("n_events"), q.alias("_q"))
    return out.select(
        "asset_key", "n_events",
        F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"), F.col("_q")[2].alias("p99_s"),
    )


# --- registry and lineage -------------------------------------------------------------------

def registry_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Keys used but never registered, and registered assets never updated."""
    t = open_tables(spark, root)
    registry = t["asset_registry"].select("asset_key")
    refs = (
        t["materializations"].select(F.col("asset_key").alias("k"))
        .unionAll(t["check_history"].select(F.col("asset_key").alias("k")))
        .unionAll(t["asset_lineage"].select(F.col("parent_key").alias("k")))
        .unionAll(t["asset_lineage"].select(F.col("child_key").alias("k")))
    ).where(F.col("k").isNotNull())
    counts = refs.groupBy("k").agg(F.count(F.lit(1)).alias("n_references"))
    unregistered = counts.join(registry.withColumnRenamed("asset_key", "k"), "k", "left_anti").select(
        F.col("k").alias("asset_key"), F.lit("unregistered").alias("kind"), "n_references"
    )
    updated = successful_updates(t["materializations"]).select("asset_key").distinct()
    never = registry.join(updated, "asset_key", "left_anti").select(
        "asset_key", F.lit("never_updated").alias("kind"), F.lit(0).cast("long").alias("n_references")
    )
    return unregistered.unionByName(never)


def fresh_assets(t) -> DataFrame:
    """Asset keys whose freshness verdict passed; every other key counts as stale."""
    return freshness_verdicts(t).where(F.col("passed")).select(F.col("asset_key").alias("node"))


def upstream_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Each child's direct parents that are stale (failed or no freshness verdict)."""
    t = open_tables(spark, root)
    out = stale_parents(distinct_edges(t["asset_lineage"]), fresh_assets(t))
    return out.withColumnRenamed("child", "child_key")


def lineage_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth from the sources (longest path) and number of transitive ancestors of every node."""
    t = open_tables(spark, root)
    edges = distinct_edges(t["asset_lineage"])
    nodes = (
        t["asset_registry"].select(F.col("asset_key").alias("node"))
        .unionAll(edges.select(F.col("parent").alias("node")))
        .unionAll(edges.select(F.col("child").alias("node")))
    ).where(F.col("node").isNotNull())
    return ancestry(nodes, edges).select(F.col("node").alias("asset_key"), "depth", "n_ancestors")


def stale_ancestors(spark: SparkSession, root: str) -> DataFrame:
    """For every child in the lineage, all stale assets upstream of it at any depth.

    Only stale assets are followed downstream, so the pairs stored on the way are those of the result.
    """
    t = open_tables(spark, root)
    edges = distinct_edges(t["asset_lineage"])
    stale = edges.select(F.col("parent").alias("source")).distinct().join(
        fresh_assets(t).withColumnRenamed("node", "source"), "source", "left_anti")
    return reachable(edges, sources=stale).groupBy(F.col("target").alias("asset_key")).agg(
        F.count("source").alias("n_stale_ancestors"), F.array_sort(F.collect_list("source")).alias("stale_ancestors"))


def health_board(t) -> DataFrame:
    return asset_health(t["check_history"], t["asset_registry"])


def downstream_impact(spark: SparkSession, root: str) -> DataFrame:
    """For each failing asset, every asset downstream of it and its shortest distance."""
    t = open_tables(spark, root)
    failing = health_board(t).where(F.col("status") == "failing").select(
        F.col("asset_key").alias("source")
    )
    edges = distinct_edges(t["asset_lineage"])
    pairs = reachable(edges, sources=failing)
    return pairs.select(
        F.col("source").alias("failing_asset"), F.col("target").alias("affected_asset"),
        F.col("hops").cast("int").alias("hops"),
    )


# --- reference SQL (DuckDB) ------------------------------------------------------------------
# Timestamps are compared as microseconds since the epoch, so the SQL does not
# depend on the session time zone.

_AS_OF_US = "epoch_us(TIMESTAMPTZ '2026-12-02 00:00:00+00')"
_START_US = "epoch_us(TIMESTAMPTZ '2026-11-02 00:00:00+00')"


def _ts_sql(us: str) -> str:
    return f"(make_timestamp(CAST({us} AS BIGINT)) AT TIME ZONE 'UTC')"


_UPDATES_SQL = ("SELECT DISTINCT asset_key, epoch_us(updated_at) AS us FROM materializations "
                "WHERE status = 'SUCCESS' AND updated_at IS NOT NULL")

FRESHNESS_VERDICTS_SQL = f"""
WITH u AS (SELECT asset_key, max(us) AS last_us FROM ({_UPDATES_SQL}) WHERE us <= {_AS_OF_US} GROUP BY asset_key)
SELECT r.asset_key, r.max_age_minutes, {_ts_sql('u.last_us')} AS last_update,
       ({_AS_OF_US} - u.last_us) / 60000000.0 AS age_minutes,
       coalesce(u.last_us >= {_AS_OF_US} - r.max_age_minutes * CAST(60000000 AS BIGINT), false) AS passed
FROM asset_registry r LEFT JOIN u USING (asset_key) WHERE r.max_age_minutes IS NOT NULL
"""

_CRON = r"'^\s*(\d{1,2})\s+(\d{1,2})\s+\*\s+\*\s+(\*|\d)\s*$'"

DEADLINE_VERDICTS_SQL = f"""
WITH r AS (
  SELECT asset_key, deadline_window_minutes AS w,
         CAST(regexp_extract(deadline_cron, {_CRON}, 1) AS BIGINT) AS mi,
         CAST(regexp_extract(deadline_cron, {_CRON}, 2) AS BIGINT) AS hr,
         regexp_extract(deadline_cron, {_CRON}, 3) AS dw
  FROM asset_registry WHERE deadline_cron IS NOT NULL),
c AS (SELECT r.*, epoch_us(TIMESTAMP '2026-11-24 00:00:00') + i * 86400000000 + hr * 3600000000
                  + mi * CAST(60000000 AS BIGINT) AS dl_us
      FROM r, range(0, 9) t(i)),
d AS (SELECT asset_key, w, max(dl_us) AS dl_us FROM c
      WHERE dl_us <= {_AS_OF_US} AND (dw = '*' OR dayofweek(make_timestamp(dl_us)) = CAST(dw AS INT) % 7)
      GROUP BY asset_key, w),
u AS (SELECT * FROM ({_UPDATES_SQL}) WHERE us <= {_AS_OF_US})
SELECT d.asset_key, {_ts_sql('d.dl_us')} AS deadline, {_ts_sql('max(u.us)')} AS last_update,
       coalesce(max(u.us) >= d.dl_us - d.w * CAST(60000000 AS BIGINT), false) AS passed,
       coalesce(bool_or(u.us BETWEEN d.dl_us - d.w * CAST(60000000 AS BIGINT) AND d.dl_us), false) AS on_time
FROM d LEFT JOIN u USING (asset_key) GROUP BY d.asset_key, d.dl_us, d.w
"""

MISSED_DELIVERIES_SQL = f"""
WITH r AS (SELECT asset_key, CASE cadence WHEN 'hourly' THEN 1 WHEN '6hourly' THEN 6 WHEN 'daily' THEN 24
                             WHEN 'weekly' THEN 168 END AS h
           FROM asset_registry WHERE cadence IN ('hourly', '6hourly', 'daily', 'weekly')),
p AS (SELECT asset_key, h, {_START_US} + i * h * 3600000000 AS s_us,
             {_START_US} + (i + 1) * h * 3600000000 AS e_us
      FROM r, range(0, CAST(720 // h AS BIGINT)) t(i)),
u AS ({_UPDATES_SQL})
SELECT asset_key, {_ts_sql('s_us')} AS period_start, {_ts_sql('e_us')} AS period_end FROM p
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.asset_key = p.asset_key AND u.us >= p.s_us AND u.us < p.e_us)
"""

_EVENTS_SQL = "SELECT DISTINCT ON (event_id) * FROM materializations"

LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT asset_key, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day,
                  (epoch_us(received_at) - epoch_us(updated_at)) / 1e6 AS delay
           FROM ({_EVENTS_SQL}) WHERE updated_at IS NOT NULL)
SELECT asset_key, day, count(*)::BIGINT AS n_events, (count(*) FILTER (WHERE delay > 3600))::BIGINT AS n_late,
       max(delay) FILTER (WHERE delay > 3600) AS max_delay_seconds
FROM d GROUP BY ALL HAVING count(*) FILTER (WHERE delay > 3600) > 0
"""

SLA_BREACH_SQL = f"""
WITH r AS (SELECT asset_key, max_age_minutes AS m FROM asset_registry WHERE max_age_minutes IS NOT NULL),
u AS (SELECT * FROM ({_UPDATES_SQL}) WHERE us >= {_START_US} AND us < {_AS_OF_US}),
g AS (SELECT asset_key, (coalesce(lead(us) OVER (PARTITION BY asset_key ORDER BY us), {_AS_OF_US}) - us)
                         / 60000000.0 AS gap FROM u),
t AS (SELECT g.asset_key, sum(greatest(gap - m, 0)) AS stale, count(*) FILTER (WHERE gap - m > 0) AS ep
      FROM g JOIN r USING (asset_key) GROUP BY g.asset_key)
SELECT r.asset_key, coalesce(t.stale, 43200.0) AS stale_minutes, coalesce(t.ep, 1)::BIGINT AS n_episodes
FROM r LEFT JOIN t USING (asset_key)
"""

FAILED_RUN_STREAKS_SQL = f"""
WITH e AS (SELECT event_id, asset_key, status, updated_at FROM ({_EVENTS_SQL})
           WHERE event_kind = 'materialization' AND updated_at IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY asset_key ORDER BY updated_at, event_id) AS rn,
             status = 'SUCCESS' AS ok FROM e),
g AS (SELECT *, rn - row_number() OVER (PARTITION BY asset_key, ok ORDER BY updated_at, event_id) AS grp FROM o),
s AS (SELECT asset_key, grp, min(updated_at) AS first_failed_at, max(updated_at) AS last_failed_at,
             count(*) AS n, max(rn) AS last_rn
      FROM g WHERE NOT ok GROUP BY asset_key, grp HAVING count(*) >= 3)
SELECT s.asset_key, s.first_failed_at, s.last_failed_at, s.n::BIGINT AS n_runs, o.updated_at AS recovered_at
FROM s LEFT JOIN o ON o.asset_key = s.asset_key AND o.rn = s.last_rn + 1 AND o.ok
"""

PARTITION_BACKFILLS_SQL = rf"""
WITH e AS (SELECT * FROM ({_EVENTS_SQL}) WHERE status = 'SUCCESS' AND updated_at IS NOT NULL
           AND regexp_full_match(partition_key, '\d{{4}}-\d{{2}}-\d{{2}}')),
d AS (SELECT e.*, try_cast(partition_key AS DATE) AS pd FROM e JOIN asset_registry r USING (asset_key)
      WHERE r.cadence = 'daily')
SELECT asset_key, partition_key, count(*)::BIGINT AS n_runs, min(updated_at) AS first_at, max(updated_at) AS last_at
FROM d WHERE pd IS NOT NULL AND CAST(updated_at AT TIME ZONE 'UTC' AS DATE) - pd > 2 GROUP BY ALL
"""

HOURLY_FRESHNESS_SQL = f"""
WITH r AS (SELECT asset_key, max_age_minutes AS m FROM asset_registry WHERE max_age_minutes IS NOT NULL),
h AS (SELECT {_START_US} + i * 3600000000 AS hus FROM range(1, 721) t(i)),
u AS ({_UPDATES_SQL}),
f AS (SELECT h.hus, r.asset_key, bool_or(u.us IS NOT NULL) AS fresh
      FROM h CROSS JOIN r LEFT JOIN u ON u.asset_key = r.asset_key AND u.us <= h.hus
                                     AND u.us >= h.hus - r.m * CAST(60000000 AS BIGINT)
      GROUP BY h.hus, r.asset_key)
SELECT {_ts_sql('hus')} AS checkpoint, count(*)::BIGINT AS n_assets,
       (count(*) FILTER (WHERE fresh))::BIGINT AS n_fresh,
       (count(*) FILTER (WHERE fresh)) / count(*) AS share_fresh
FROM f GROUP BY hus
"""

REGISTRY_ORPHANS_SQL = f"""
WITH refs AS (SELECT asset_key AS k FROM materializations UNION ALL SELECT asset_key FROM check_history
              UNION ALL SELECT parent_key FROM asset_lineage UNION ALL SELECT child_key FROM asset_lineage)
SELECT k AS asset_key, 'unregistered' AS kind, count(*)::BIGINT AS n_references FROM refs
WHERE k IS NOT NULL AND k NOT IN (SELECT asset_key FROM asset_registry WHERE asset_key IS NOT NULL)
GROUP BY k
UNION ALL
SELECT asset_key, 'never_updated', 0::BIGINT FROM asset_registry
WHERE asset_key NOT IN (SELECT asset_key FROM ({_UPDATES_SQL}))
"""

UPSTREAM_STALENESS_SQL = f"""
WITH fv AS ({FRESHNESS_VERDICTS_SQL}),
e AS (SELECT DISTINCT parent_key, child_key FROM asset_lineage WHERE parent_key IS NOT NULL AND child_key IS NOT NULL),
s AS (SELECT e.*, coalesce(fv.passed, false) = false AS stale FROM e LEFT JOIN fv ON fv.asset_key = e.parent_key)
SELECT child_key, count(*)::BIGINT AS n_parents, (count(*) FILTER (WHERE stale))::BIGINT AS n_stale,
       coalesce(list_sort(list(parent_key) FILTER (WHERE stale)), []::VARCHAR[]) AS stale_parents,
       count(*) FILTER (WHERE stale) = 0 AS all_fresh
FROM s GROUP BY child_key
"""

_GAP_HISTORY_SQL = f"""
WITH t AS (SELECT * FROM ({_UPDATES_SQL}) WHERE us <= {_AS_OF_US}),
g AS (SELECT asset_key, us AS end_us, (us - lag(us) OVER (PARTITION BY asset_key ORDER BY us)) / 1e6 AS gap,
             false AS is_open FROM t),
gaps AS (SELECT * FROM g WHERE gap IS NOT NULL
         UNION ALL SELECT asset_key, {_AS_OF_US}, ({_AS_OF_US} - max(us)) / 1e6, true FROM t GROUP BY asset_key),
h AS (SELECT *, list(gap) OVER (PARTITION BY asset_key ORDER BY end_us, is_open
                                ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS hist FROM gaps),
m AS (SELECT *, list_aggregate(hist, 'median') AS med FROM h WHERE len(hist) >= 5),
s AS (SELECT *, med + 3 * greatest(1.4826 * list_aggregate(list_transform(hist, lambda x: abs(x - med)), 'median'), 1)
              AS thr FROM m)
"""

ARRIVAL_ANOMALIES_SQL = _GAP_HISTORY_SQL + f"""
SELECT asset_key, {_ts_sql('end_us')} AS gap_end, gap AS gap_seconds, thr AS threshold_seconds, is_open
FROM s WHERE gap > thr
"""

ROW_COUNT_ANOMALIES_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM materializations
           WHERE status = 'SUCCESS' AND updated_at IS NOT NULL AND row_count IS NOT NULL),
x AS (SELECT asset_key, event_id, updated_at, row_count, ln(row_count + 1.0) AS x,
             list(ln(row_count + 1.0)) OVER (PARTITION BY asset_key ORDER BY updated_at, event_id
                                             ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS hist FROM e),
m AS (SELECT *, list_aggregate(hist, 'median') AS med FROM x WHERE len(hist) >= 5),
s AS (SELECT *, (x - med) / greatest(1.4826 * list_aggregate(list_transform(hist, lambda v: abs(v - med)),
                                                             'median'), 0.1) AS score FROM m)
SELECT asset_key, event_id, updated_at, row_count, exp(med) - 1 AS expected_row_count, score
FROM s WHERE abs(score) > 3
"""

_EDGES_SQL = ("SELECT DISTINCT parent_key AS p, child_key AS c FROM asset_lineage "
              "WHERE parent_key IS NOT NULL AND child_key IS NOT NULL")

REACHABILITY_CTE_SQL = f"""
r(src, dst, hops) AS (
  SELECT p, c, 1 FROM ({_EDGES_SQL})
  UNION
  SELECT r.src, e.c, r.hops + 1 FROM r JOIN ({_EDGES_SQL}) e ON e.p = r.dst),
reach AS (SELECT src, dst, min(hops) AS hops FROM r GROUP BY src, dst)
"""

LINEAGE_DEPTH_SQL = f"""
WITH RECURSIVE {REACHABILITY_CTE_SQL},
nodes AS (SELECT asset_key AS n FROM asset_registry WHERE asset_key IS NOT NULL
          UNION SELECT p FROM ({_EDGES_SQL}) UNION SELECT c FROM ({_EDGES_SQL})),
longest(n, d) AS (
  SELECT n, 0 FROM nodes
  UNION
  SELECT e.c, l.d + 1 FROM longest l JOIN ({_EDGES_SQL}) e ON e.p = l.n)
SELECT nodes.n AS asset_key, (SELECT max(d) FROM longest WHERE longest.n = nodes.n)::INT AS depth,
       (SELECT count(*) FROM reach WHERE reach.dst = nodes.n)::BIGINT AS n_ancestors
FROM nodes
"""

STALE_ANCESTORS_SQL = f"""
WITH RECURSIVE {REACHABILITY_CTE_SQL},
fv AS ({FRESHNESS_VERDICTS_SQL}),
st AS (SELECT reach.src, reach.dst FROM reach LEFT JOIN fv ON fv.asset_key = reach.src
       WHERE coalesce(fv.passed, false) = false)
SELECT dst AS asset_key, count(DISTINCT src)::BIGINT AS n_stale_ancestors, list_sort(list(DISTINCT src)) AS stale_ancestors
FROM st GROUP BY dst
"""



# --- cadence drift -----------------------------------------------------------------------------

CADENCE_MINUTES = {"15min": 15, "hourly": 60, "6hourly": 360, "daily": 1440, "weekly": 10080}


def cadence_drift(spark: SparkSession, root: str, factor: float = 2.0,
                  accuracy: int = 10_000) -> DataFrame:
    """Assets whose observed update cadence during the month differs from the declared one.

    The observed cadence is the median gap, in minutes, between consecutive
    distinct successful update times inside the month (``percentile_approx``,
    exact for small groups, bounded memory for large ones). ``drifting`` is true
    when it is more than ``factor`` times the declared period or less than its
    ``1 / factor``; NULL with fewer than two updates.
    """
    t = open_tables(spark, root)
    declared = F.create_map(*[x for k, v in CADENCE_MINUTES.items() for x in (F.lit(k), F.lit(v))])
    registry = t["asset_registry"].where(F.col("cadence").isin(*CADENCE_MINUTES)).select(
        "asset_key", "cadence", declared[F.col("cadence")].alias("declared_minutes")
    )
    times = _month_times(t).join(registry.select("asset_key"), "asset_key", "left_semi")
    p = with_previous(times, ["asset_key"], ["t"], ["t"], prefix="prev_")
    gaps = p.where(F.col("prev_t").isNotNull()).select(
        "asset_key", ((micros(F.col("t")) - micros(F.col("prev_t"))) / float(MICROS_PER_MINUTE)).alias("gap")
    )
    observed = gaps.groupBy("asset_key").agg(
        (F.count(F.lit(1)) + 1).alias("n_updates"),
        F.percentile_approx("gap", 0.5, accuracy).alias("observed_minutes"),
    )
    out = registry.join(observed, "asset_key", "left")
    ratio = F.col("observed_minutes") / F.col("declared_minutes")
    return out.select(
        "asset_key", "cadence", "declared_minutes",
        F.coalesce(F.col("n_updates"), F.lit(0)).cast("long").alias("n_updates"),
        "observed_minutes",
        ((ratio > factor) | (ratio < 1.0 / factor)).alias("drifting"),
    )


CADENCE_DRIFT_SQL = f"""
WITH r AS (SELECT asset_key, cadence, CASE cadence WHEN '15min' THEN 15 WHEN 'hourly' THEN 60
                  WHEN '6hourly' THEN 360 WHEN 'daily' THEN 1440 WHEN 'weekly' THEN 10080 END AS declared_minutes
           FROM asset_registry WHERE cadence IN ('15min', 'hourly', '6hourly', 'daily', 'weekly')),
u AS (SELECT * FROM ({_UPDATES_SQL}) WHERE us >= {_START_US} AND us < {_AS_OF_US}),
g AS (SELECT asset_key, (us - lag(us) OVER (PARTITION BY asset_key ORDER BY us)) / 60000000.0 AS gap FROM u),
o AS (SELECT asset_key, count(*) + 1 AS n_updates, quantile_disc(gap, 0.5) AS observed_minutes
      FROM g WHERE gap IS NOT NULL GROUP BY asset_key)
SELECT r.asset_key, r.cadence, r.declared_minutes, coalesce(o.n_updates, 0)::BIGINT AS n_updates,
       o.observed_minutes,
       o.observed_minutes / r.declared_minutes > 2.0 OR o.observed_minutes / r.declared_minutes < 0.5 AS drifting
FROM r LEFT JOIN o USING (asset_key)
"""
