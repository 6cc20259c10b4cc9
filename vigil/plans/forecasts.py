"""What to expect of assets: when the next update is due, and runs that have become slower."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions import json as J
from vigil.functions.robust import let
from vigil.functions.times import MICROS_PER_MINUTE, MICROS_PER_SECOND, micros, to_micros, utc_literal
from vigil.operators.ordered import with_running_index
from vigil.plans.common import MONTH_END, MONTH_START, open_tables
from vigil.plans.platform import distinct_events, successful_updates
from vigil.session import stored

CADENCE_SECONDS = {"15min": 900, "hourly": 3600, "6hourly": 21_600, "daily": 86_400, "weekly": 604_800}

RECENT_START = "2026-11-25 00:00:00"


def freshness_forecast(spark: SparkSession, root: str, as_of: str = MONTH_END, lookback: int = 20,
                       min_gaps: int = 5) -> DataFrame:
    """When each asset's next update is due by its own cadence, and whether that is too late.

    Only the latest ``lookback + 1`` updates of an asset matter. Each task keeps
    that many before the shuffle, so a busy asset costs no more than a quiet one.
    """
    t = open_tables(spark, root)
    updates = successful_updates(t["materializations"]).where(F.col("updated_at") <= utc_literal(as_of)).distinct()
    newest = Window.partitionBy("asset_key").orderBy(F.col("updated_at").desc())
    latest = updates.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= lookback + 1)
    times = latest.groupBy("asset_key").agg(F.array_sort(F.collect_list(micros("updated_at"))).alias("_t"))
    gaps = F.zip_with(F.slice("_t", 2, lookback), F.slice("_t", 1, F.size("_t") - 1), lambda b, a: b - a)
    middle = let(F.array_sort(gaps), lambda g: F.try_element_at(g, F.greatest(F.ceil(F.size(g) / 2), F.lit(1)).cast("int")))
    own = times.select("asset_key", F.array_max("_t").alias("_last"), (F.size("_t") > min_gaps).alias("_learned"),
                       middle.alias("_gap"))
    declared = F.create_map(*[F.lit(x) for k, v in CADENCE_SECONDS.items() for x in (k, v * MICROS_PER_SECOND)])
    learned = F.coalesce("_learned", F.lit(False))
    assets = t["asset_registry"].join(own, "asset_key", "left").withColumn(
        "_cadence", F.when(learned, F.col("_gap")).otherwise(declared[F.col("cadence")]))
    expected = F.col("_last") + F.col("_cadence")
    return assets.select(
        "asset_key", F.timestamp_micros("_last").alias("last_update"), learned.alias("learned"),
        (F.col("_cadence") / MICROS_PER_SECOND).alias("cadence_seconds"), F.timestamp_micros(expected).alias("expected_at"),
        (expected < to_micros(as_of)).alias("overdue"),
        (expected > F.col("_last") + F.col("max_age_minutes").cast("long") * MICROS_PER_MINUTE).alias("will_breach"))


def runtime_regressions(spark: SparkSession, root: str, min_runs: int = 5, factor: float = 1.5) -> DataFrame:
    """Assets whose median run time in the last week is over ``factor`` times the earlier one.

    Medians are exact: runs are numbered in order of their duration, bucket by
    bucket, and the middle ones are picked, so no task holds all runs of an asset.
    """
    t = open_tables(spark, root)
    first, after = (F.lit(_dt.datetime.fromisoformat(x).replace(tzinfo=_dt.timezone.utc)) for x in (MONTH_START, MONTH_END))
    runs = distinct_events(
        t["materializations"].select("event_id", "asset_key", "event_kind", "status", "updated_at", "metadata"),
        (F.col("event_kind") == "materialization") & (F.col("status") == "SUCCESS")
        & (F.col("updated_at") >= first) & (F.col("updated_at") < after),
    ).select("event_id", "asset_key", (F.col("updated_at") >= utc_literal(RECENT_START)).alias("recent"),
             let(J.parse("metadata"), lambda m: F.when(J.is_object(m), let(
                 J.field(m, "duration_s"), lambda d: F.when(J.is_number(d), J.as_double(d))))).alias("seconds"))
    runs = stored(runs.where(F.col("seconds").isNotNull()), "runs")
    periods = ["asset_key", "recent"]
    sizes = runs.groupBy(*periods).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_runs)
    placed = with_running_index(runs, periods, ["seconds", "event_id"], name="place").join(sizes, periods)
    middle = placed.where(F.col("place").between(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1))
    medians = middle.groupBy(*periods).agg(F.max("n").alias("n"), F.avg("seconds").alias("median"))
    recent = medians.where("recent").select("asset_key", F.col("n").alias("n_recent"), F.col("median").alias("recent_median_s"))
    earlier = medians.where("NOT recent").select(
        "asset_key", F.col("n").alias("n_earlier"), F.col("median").alias("earlier_median_s"))
    return recent.join(earlier, "asset_key").where(F.col("recent_median_s") > factor * F.col("earlier_median_s")).select(
        "asset_key", "n_recent", "n_earlier", "recent_median_s", "earlier_median_s")


# --- reference SQL (DuckDB) ------------------------------------------------------------------

FRESHNESS_FORECAST_SQL = """
WITH u AS (SELECT DISTINCT asset_key, epoch_us(updated_at) AS t FROM materializations
           WHERE status = 'SUCCESS' AND updated_at <= TIMESTAMPTZ '2026-12-02 00:00:00+00'),
g AS (SELECT asset_key, t, t - lag(t) OVER w AS gap, row_number() OVER (PARTITION BY asset_key ORDER BY t DESC) AS r
      FROM u WINDOW w AS (PARTITION BY asset_key ORDER BY t)),
a AS (SELECT asset_key, max(t) AS last, count(gap) >= 5 AS learned,
             quantile_disc(gap, 0.5) FILTER (WHERE r <= 20) AS gap FROM g GROUP BY asset_key),
c AS (SELECT r.asset_key, a.last, coalesce(a.learned, false) AS learned, r.max_age_minutes::BIGINT * 60000000 AS age,
             CASE WHEN a.learned THEN a.gap
                  ELSE CASE r.cadence WHEN '15min' THEN 900 WHEN 'hourly' THEN 3600 WHEN '6hourly' THEN 21600
                                      WHEN 'daily' THEN 86400 WHEN 'weekly' THEN 604800 END * 1000000::BIGINT END AS cadence
      FROM asset_registry r LEFT JOIN a USING (asset_key))
SELECT asset_key, make_timestamp(last) AT TIME ZONE 'UTC', learned, cadence / 1e6,
       make_timestamp(last + cadence) AT TIME ZONE 'UTC',
       last + cadence < epoch_us(TIMESTAMPTZ '2026-12-02 00:00:00+00'), last + cadence > last + age
FROM c
"""

RUNTIME_REGRESSIONS_SQL = """
WITH e AS (SELECT DISTINCT event_id, asset_key, updated_at >= TIMESTAMPTZ '2026-11-25 00:00:00+00' AS recent,
                  CASE WHEN json_valid(metadata) THEN metadata END AS m
           FROM materializations WHERE event_kind = 'materialization' AND status = 'SUCCESS'
             AND updated_at >= TIMESTAMPTZ '2026-11-02 00:00:00+00' AND updated_at < TIMESTAMPTZ '2026-12-02 00:00:00+00'),
d AS (SELECT asset_key, recent, CAST(m ->> '$.duration_s' AS DOUBLE) AS s FROM e
      WHERE json_type(m, '$.duration_s') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')),
p AS (SELECT asset_key, count(*) FILTER (WHERE recent) AS n_recent, count(*) FILTER (WHERE NOT recent) AS n_earlier,
             median(s) FILTER (WHERE recent) AS now_s, median(s) FILTER (WHERE NOT recent) AS past_s FROM d GROUP BY asset_key)
SELECT * FROM p WHERE n_recent >= 5 AND n_earlier >= 5 AND now_s > 1.5 * past_s
"""
