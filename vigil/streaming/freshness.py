"""Freshness monitoring of an update feed as a stream: stale episodes per asset.

Late updates, by hours or days, can split or close an episode that seemed
settled. So the stream keeps what episodes follow from, the distinct update
times of registered assets, and a micro-batch only adds its own: its cost never
grows with the history. Episodes are derived from all times when they are asked
for, which makes them independent of arrival order, batches and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.times import MICROS_PER_MINUTE, micros, to_micros, utc_literal
from vigil.operators.ordered import with_previous
from vigil.session import stored
from vigil.sources.writers import path_exists
from vigil.streaming.feeds import read_feed, read_sink, run_stream, write_batch

UPDATE_TIMES = "asset_key string, t timestamp"


def stale_episodes(times: DataFrame, registry: DataFrame, end: str) -> DataFrame:
    """Episodes in which an asset exceeded its freshness limit, up to ``end``.

    ``times`` has distinct (asset_key, t); ``registry`` has (asset_key,
    max_age_minutes). A gap longer than the limit gives an episode from
    ``previous + limit`` to the next update; a last update older than the limit
    at ``end`` gives an open episode; an asset never updated gives one row of
    NULLs. Time before the first update is not judged.
    """
    end_us = to_micros(end)
    upto = times.where(F.col("t") <= utc_literal(end))
    t = upto.join(registry, "asset_key")
    p = with_previous(t, ["asset_key"], ["t"], ["t"], prefix="prev_")
    lim = F.col("max_age_minutes").cast("long") * F.lit(MICROS_PER_MINUTE)
    closed = p.where(
        F.col("prev_t").isNotNull() & (micros(F.col("t")) - micros(F.col("prev_t")) > lim)
    ).select("asset_key", F.timestamp_micros(micros(F.col("prev_t")) + lim).alias("stale_at"),
             F.col("t").alias("recovered_at"))
    last = t.groupBy("asset_key", "max_age_minutes").agg(F.max("t").alias("last_t"))
    lim2 = F.col("max_age_minutes").cast("long") * F.lit(MICROS_PER_MINUTE)
    open_ = last.where(F.lit(end_us) - micros(F.col("last_t")) > lim2).select(
        "asset_key", F.timestamp_micros(micros(F.col("last_t")) + lim2).alias("stale_at"),
        F.lit(None).cast("timestamp").alias("recovered_at"),
    )
    never = registry.join(upto.select("asset_key").distinct(), "asset_key", "left_anti").select(
        "asset_key", F.lit(None).cast("timestamp").alias("stale_at"),
        F.lit(None).cast("timestamp").alias("recovered_at"),
    )
    return closed.unionByName(open_).unionByName(never)


def _judged(registry: DataFrame) -> DataFrame:
    return registry.where(F.col("max_age_minutes").isNotNull()).select("asset_key", "max_age_minutes")


def follow_update_times(spark: SparkSession, source: str, schema: T.StructType, registry: DataFrame, times_table: str,
                        checkpoint: str, files_per_batch: int | None = 1, processing_time: str | None = None) -> None:
    """Add the successful update times that the feed at ``source`` brings to ``times_table``."""
    judged = _judged(registry).select("asset_key")

    def write(batch: DataFrame, batch_id: int) -> None:
        done = batch.where((F.col("status") == "SUCCESS") & F.col("updated_at").isNotNull())
        times = done.select("asset_key", F.col("updated_at").alias("t")).distinct()
        write_batch(times.join(judged, "asset_key", "left_semi"), times_table, batch_id)

    feed = read_feed(spark, source, schema, files_per_batch)
    run_stream(feed.writeStream.foreachBatch(write), checkpoint, processing_time)


def current_episodes(spark: SparkSession, times_table: str, registry: DataFrame, end: str) -> DataFrame:
    """The stale episodes up to ``end`` by all that ``follow_update_times`` has stored so far.

    Assets that the feed never named are judged too, also before its first batch.
    """
    times = (read_sink(spark, times_table, UPDATE_TIMES) if path_exists(spark, times_table)
             else spark.createDataFrame([], UPDATE_TIMES))
    return stale_episodes(stored(times.distinct(), "times"), _judged(registry), end)


# Reference SQL (DuckDB) for the episodes over a whole feed, as of 2026-12-02 00:00 UTC.
STALE_EPISODES_SQL = """
WITH r AS (SELECT asset_key, max_age_minutes::BIGINT * 60000000 AS lim FROM asset_registry
           WHERE max_age_minutes IS NOT NULL),
u AS (SELECT DISTINCT asset_key, epoch_us(updated_at) AS us FROM materializations
      WHERE status = 'SUCCESS' AND updated_at IS NOT NULL
        AND updated_at <= TIMESTAMPTZ '2026-12-02 00:00:00+00'),
g AS (SELECT u.asset_key, u.us, r.lim, lead(u.us) OVER (PARTITION BY u.asset_key ORDER BY u.us) AS nxt
      FROM u JOIN r USING (asset_key))
SELECT asset_key, make_timestamp(us + lim) AT TIME ZONE 'UTC' AS stale_at,
       make_timestamp(nxt) AT TIME ZONE 'UTC' AS recovered_at
FROM g WHERE nxt IS NOT NULL AND nxt - us > lim
UNION ALL
SELECT asset_key, make_timestamp(us + lim) AT TIME ZONE 'UTC', NULL
FROM g WHERE nxt IS NULL AND epoch_us(TIMESTAMPTZ '2026-12-02 00:00:00+00') - us > lim
UNION ALL
SELECT asset_key, NULL, NULL FROM r WHERE asset_key NOT IN (SELECT asset_key FROM u)
"""
