"""A live freshness sensor: judges every asset at fixed steps, also while its feed is silent.

``monitor`` keeps a little state for each asset: its last update, whether it is
stale, and what becomes known later. A timer of the asset's own is set to the
step at which its verdict can change next, so a silent asset raises its alert
when its time has come, once, and a heartbeat costs work only for the assets
whose timers end or that were updated. Time is that of the feed and of a
heartbeat beside it, never that of the machine that computes.

An alert depends only on what had been received by its time, not on how the feed
was cut into batches, and state and timers come back from the checkpoint after a
stop. ``sensor_alerts`` judges a stored feed in one go, by the same rules.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from vigil.functions.times import MICROS_PER_MINUTE, micros, to_micros
from vigil.streaming.feeds import read_feed, run_stream, use_rocksdb_state, write_batch

STEP_MINUTES = 15


def _step_of(known: Column, step: int) -> Column:
    """The first step at or after ``known``, in microseconds."""
    return known + F.pmod(-known, F.lit(step))


def known_updates(feed: DataFrame, step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Per asset and step, the latest successful update that the sensor knows from then on (both in microseconds)."""
    step = step_minutes * MICROS_PER_MINUTE
    known = F.greatest(micros("received_at"), micros("updated_at"))
    done = feed.where((F.col("status") == "SUCCESS") & F.col("updated_at").isNotNull())
    return done.groupBy("asset_key", _step_of(known, step).alias("at")).agg(F.max(micros("updated_at")).alias("latest"))


def sensor_alerts(known: DataFrame, registry: DataFrame, start: str | _dt.datetime, until: str | _dt.datetime,
                  step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Alerts of all judgements after ``start`` up to ``until``: when an asset turns stale or recovers.

    ``known`` comes from ``known_updates``; ``registry`` has ``asset_key`` and
    ``max_age_minutes`` (NULL: not judged). Assets start fresh. What is known
    changes only at the rows of ``known``, so the steps between them are
    calculated, not listed.
    """
    step, first = step_minutes * MICROS_PER_MINUTE, to_micros(start)
    last = to_micros(until) // step * step
    assets = registry.where(F.col("max_age_minutes").isNotNull()).select(
        "asset_key", (F.col("max_age_minutes").cast("long") * MICROS_PER_MINUTE).alias("age"))
    ends = assets.select("asset_key", F.explode(F.array(F.lit(first), F.lit(last + step))).alias("at"))
    points = known.where(F.col("at") <= last).select(
        "asset_key", F.greatest("at", F.lit(first + step)).alias("at"), "latest",
    ).unionByName(ends, allowMissingColumns=True).groupBy("asset_key", "at").agg(F.max("latest").alias("latest"))
    # An asset has at most one point per step, so its history fits a task.
    along = Window.partitionBy("asset_key").orderBy("at")
    changes = points.join(assets, "asset_key").withColumn("latest", F.max("latest").over(along)).select(
        "*", F.lag("at").over(along).alias("past_at"), F.lag("latest").over(along).alias("past")).where("past_at IS NOT NULL")
    limit, past_limit = (F.greatest(c, F.lit(first)) + F.col("age") for c in ("latest", "past"))
    turns = past_limit - F.pmod(past_limit, F.lit(step)) + step
    was, now = F.col("at") - step > past_limit, F.col("at") > limit

    def alert(when, at, status, latest: str):
        return F.when(when, F.struct(F.timestamp_micros(at).alias("evaluated_at"), status.alias("status"),
                                     F.timestamp_micros(latest).alias("last_update")))

    alerts = F.array(
        alert((turns > F.col("past_at")) & (turns < F.col("at")), turns, F.lit("stale"), "past"),
        alert((F.col("at") <= last) & (was != now), F.col("at"), F.when(now, "stale").otherwise("recovered"), "latest"))
    return changes.select("asset_key", F.explode(F.array_compact(alerts)).alias("_a")).select("asset_key", "_a.*")


class FreshnessTimers(StatefulProcessor):
    """Judges one asset: times are microseconds, timers milliseconds."""

    STATE = "age long, latest long, stale boolean, timer long, at array<long>, then array<long>"
    ALERTS = "asset_key string, evaluated_at long, status string, last_update long"

    def __init__(self, start: int, step: int):
        self.start, self.step = start, step

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.timers, self.state = handle, handle.getValueState("asset", self.STATE)

    def _turn(self, age: int, latest: int | None) -> int:
        """The first step at which an asset last updated at ``latest`` is stale."""
        limit = max(latest or self.start, self.start) + age
        return limit - limit % self.step + self.step

    def _keep(self, age: int, latest: int | None, stale: bool, timer: int | None, known: dict[int, int]) -> None:
        """Store the state and set the timer to the next step that can change the verdict."""
        changes = list(known) if stale else [*known, self._turn(age, latest)]
        after = min(changes) // 1000 if changes else None
        if timer != after:
            if timer is not None:
                self.timers.deleteTimer(timer)
            if after is not None:
                self.timers.registerTimer(after)
        at = sorted(known)
        self.state.update((age, latest, stale, after, at, [known[t] for t in at]))

    def handleInitialState(self, key: tuple, initialState: pd.DataFrame, timerValues: TimerValues) -> None:
        self._keep(int(initialState["age"].iloc[0]), None, False, None, {})

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        if key[0] is not None:  # else the heartbeat, which only moves time on
            _, latest, stale, timer, at, then = self.state.get() if self.state.exists() else (0, None, False, None, [], [])
            known = dict(zip(at, then, strict=True))
            for part in rows:
                age = int(part["age"].iloc[-1])
                for step, update in part.groupby("at")["latest"].max().items():
                    step = max(int(step), self.start + self.step)
                    known[step] = max(int(update), known.get(step, int(update)))
            self._keep(age, latest, stale, timer, known)
        yield from ()

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        age, latest, stale, timer, at, then = self.state.get()
        now, known, alerts = timerValues.getCurrentWatermarkInMs() * 1000, dict(zip(at, then, strict=True)), []
        while True:
            step = min([*known, *([] if stale else [self._turn(age, latest)])], default=now + 1)
            if step > now:
                break
            if step in known:
                latest = max(known.pop(step), latest or 0)
            was, stale = stale, step >= self._turn(age, latest)
            if stale != was:
                alerts.append((key[0], step, "stale" if stale else "recovered", latest))
        # The timer that ended is gone already.
        self._keep(age, latest, stale, None if timer == expiredTimerInfo.getExpiryTimeInMs() else timer, known)
        if alerts:
            table = pd.DataFrame(alerts, columns=["asset_key", "evaluated_at", "status", "last_update"])
            yield table.astype({"last_update": "Int64"})


def heartbeat(spark: SparkSession) -> DataFrame:
    """A stream that tells the time (``at``) once a second."""
    return spark.readStream.format("rate").load().select(F.col("timestamp").alias("at"))


def monitor(spark: SparkSession, source: str, schema: T.StructType, registry: DataFrame, alerts: str, checkpoint: str,
            start: str | _dt.datetime, beats: DataFrame | None = None, delay: str = "1 minute",
            step_minutes: int = STEP_MINUTES, files_per_batch: int | None = None, processing_time: str | None = None) -> None:
    """Write to ``alerts`` when an asset turns stale or recovers, by the feed of updates at ``source``.

    ``registry`` has ``asset_key`` and ``max_age_minutes`` (NULL: not judged).
    All its assets are judged from ``start`` on, whether or not they are ever
    updated; an asset added later is judged from its first update on. ``beats``
    (column ``at``) moves time on while nothing arrives, by default with the
    clock. A step is judged ``delay`` after its time; updates that arrive more
    than that behind others are lost to the sensor.
    """
    use_rocksdb_state(spark)
    step = step_minutes * MICROS_PER_MINUTE
    judged = registry.where(F.col("max_age_minutes").isNotNull()).select(
        "asset_key", (F.col("max_age_minutes").cast("long") * MICROS_PER_MINUTE).alias("age"))
    known = F.greatest(micros("received_at"), micros("updated_at"))
    updates = read_feed(spark, source, schema, files_per_batch).where(
        (F.col("status") == "SUCCESS") & F.col("updated_at").isNotNull()).join(judged, "asset_key").select(
        "asset_key", F.col("received_at").alias("time"), _step_of(known, step).alias("at"), micros("updated_at").alias("latest"), "age")
    none = F.lit(None).cast("long")
    beats = (heartbeat(spark) if beats is None else beats).select(
        F.lit(None).cast("string").alias("asset_key"), F.col("at").alias("time"), none.alias("at"), none.alias("latest"), none.alias("age"))
    found = updates.unionByName(beats).withWatermark("time", delay).groupBy("asset_key").transformWithStateInPandas(
        FreshnessTimers(to_micros(start), step), FreshnessTimers.ALERTS, "Update", "EventTime", initialState=judged.groupBy("asset_key"))
    rows = found.select("asset_key", F.timestamp_micros("evaluated_at").alias("evaluated_at"), "status",
                        F.timestamp_micros("last_update").alias("last_update"))
    writer = rows.writeStream.outputMode("update").foreachBatch(lambda batch, number: write_batch(batch, alerts, number))
    run_stream(writer, checkpoint, processing_time)


SENSOR_ALERTS = "asset_key string, evaluated_at timestamp, status string, last_update timestamp"

# Reference SQL (DuckDB): every asset at every step of the month, judged one by one.
SENSOR_ALERTS_SQL = """
WITH e AS (SELECT asset_key, max_age_minutes AS m, unnest(generate_series(
               TIMESTAMPTZ '2026-11-02 00:15:00+00', TIMESTAMPTZ '2026-12-02 00:00:00+00', INTERVAL 15 MINUTE)) AS t
           FROM asset_registry WHERE max_age_minutes IS NOT NULL),
k AS (SELECT asset_key, greatest(received_at, updated_at) AS known, max(updated_at) AS u FROM materializations
      WHERE status = 'SUCCESS' AND updated_at IS NOT NULL GROUP BY ALL),
l AS (SELECT e.asset_key, e.t, e.m, max(k.u) AS u FROM e LEFT JOIN k ON k.asset_key = e.asset_key AND k.known <= e.t GROUP BY ALL),
v AS (SELECT *, greatest(coalesce(u, TIMESTAMPTZ '2026-11-02 00:00:00+00'), TIMESTAMPTZ '2026-11-02 00:00:00+00')
                < t - m * INTERVAL 1 MINUTE AS stale FROM l),
c AS (SELECT *, lag(stale, 1, false) OVER (PARTITION BY asset_key ORDER BY t) AS was FROM v)
SELECT asset_key, t, CASE WHEN stale THEN 'stale' ELSE 'recovered' END, u FROM c WHERE stale <> was
"""
