"""Timeliness checks: freshness limits, recurring deadlines and delivery periods.

Every check takes an explicit ``as_of`` instant and ignores later updates, so
a rerun gives the same verdicts. Updates are first reduced to one row per
asset (or asset and period) with map-side partial aggregation, so a busy
asset costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.robust import MAD_SCALE, median_and_mad
from vigil.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    latest_deadline,
    micros,
    parse_deadline_cron,
    to_micros,
    utc_literal,
)
from vigil.operators.ordered import with_trailing


def latest_update(updates: DataFrame, key: str, ts: str, as_of: str | None = None,
                  name: str = "last_update") -> DataFrame:
    """One row per key with its latest update time at or before ``as_of``."""
    u = updates.where(F.col(ts).isNotNull())
    if as_of is not None:
        u = u.where(F.col(ts) <= utc_literal(as_of))
    return u.groupBy(key).agg(F.max(ts).alias(name))


def freshness(assets: DataFrame, updates: DataFrame, key: str, ts: str, max_age_minutes: Column,
              as_of: str) -> DataFrame:
    """Freshness verdict per asset of ``assets``.

    Passes when the latest update at or before ``as_of`` is no older than
    ``max_age_minutes`` (exactly at the limit passes). An asset never updated
    fails, with NULL ``last_update`` and ``age_minutes``.
    """
    last = latest_update(updates, key, ts, as_of)
    as_of_us = to_micros(as_of)
    out = assets.join(last, key, "left")
    age = (F.lit(as_of_us) - micros(F.col("last_update"))) / F.lit(float(MICROS_PER_MINUTE))
    limit_us = F.lit(as_of_us) - max_age_minutes.cast("long") * F.lit(MICROS_PER_MINUTE)
    passed = F.coalesce(micros(F.col("last_update")) >= limit_us, F.lit(False))
    return out.withColumn("age_minutes", age).withColumn("passed", passed)


def deadline_freshness(assets: DataFrame, updates: DataFrame, key: str, ts: str, cron: str,
                       window_minutes: str, as_of: str) -> DataFrame:
    """Deadline verdict per asset whose ``cron`` is a daily or weekly fixed time (UTC).

    ``deadline`` is the latest such instant at or before ``as_of``. ``passed``
    holds when the latest update is at or after ``deadline - window``, so a late
    delivery clears the failure; ``on_time`` holds when an update lies in
    ``[deadline - window, deadline]``. Assets never updated get both false.
    """
    as_of_us = to_micros(as_of)
    minute, hour, weekday = parse_deadline_cron(F.col(cron))
    dl = assets.withColumn("_deadline_us", latest_deadline(as_of_us, minute, hour, weekday))
    dl = dl.withColumn(
        "_open_us", F.col("_deadline_us") - F.col(window_minutes).cast("long") * MICROS_PER_MINUTE
    )
    # Updates are first reduced to one row per (asset, minute) with the minute's
    # earliest and latest update: deadlines and windows fall on whole minutes,
    # so this loses nothing, and a busy asset reaches the join as at most one
    # row per minute instead of all its rows.
    t_us = micros(F.col(ts))
    minute = F.floor(t_us / F.lit(MICROS_PER_MINUTE)) * F.lit(MICROS_PER_MINUTE)
    per_minute = updates.where(F.col(ts).isNotNull() & (F.col(ts) <= utc_literal(as_of))).groupBy(
        key, minute.alias("_m")
    ).agg(F.min(t_us).alias("_lo"), F.max(t_us).alias("_hi"))
    windows = dl.select(key, "_deadline_us", "_open_us")
    joined = per_minute.join(windows, key, "inner")
    inside = ((F.col("_m") >= F.col("_open_us")) & (F.col("_m") < F.col("_deadline_us"))) | (
        (F.col("_m") == F.col("_deadline_us")) & (F.col("_lo") == F.col("_deadline_us"))
    )
    per_asset = joined.groupBy(key).agg(
        F.timestamp_micros(F.max("_hi")).alias("last_update"),
        F.max(inside).alias("_on_time"),
    )
    out = dl.join(per_asset, key, "left")
    return (
        out.withColumn("deadline", F.timestamp_micros(F.col("_deadline_us")))
        .withColumn("passed", F.coalesce(micros(F.col("last_update")) >= F.col("_open_us"), F.lit(False)))
        .withColumn("on_time", F.coalesce(F.col("_on_time"), F.lit(False)))
        .drop("_deadline_us", "_open_us", "_on_time")
    )


def missed_periods(updates: DataFrame, assets: DataFrame, key: str, ts: str, hours: str,
                   start: str, end: str) -> DataFrame:
    """Periods without an update, per asset with a regular delivery period of ``hours``.

    Periods are half-open, anchored at ``start``; only whole periods ending by
    ``end`` count. Updates are first reduced to the distinct hours in which an
    asset was updated (bounded by the window's hours per asset), so the join
    with ``assets`` and the anti join with the calendar stay small. An asset
    with no update misses every period.
    """
    start_us, end_us = to_micros(start), to_micros(end)
    window_hours = (end_us - start_us) // MICROS_PER_HOUR
    reg = assets.select(key, F.col(hours).cast("long").alias("_h")).withColumn(
        "_n", F.floor(F.lit(window_hours) / F.col("_h"))
    )
    hour_idx = updates.where((F.col(ts) >= utc_literal(start)) & (F.col(ts) < utc_literal(end))).select(
        key, F.floor((micros(F.col(ts)) - F.lit(start_us)) / F.lit(MICROS_PER_HOUR)).alias("_hour")
    ).distinct()
    delivered = hour_idx.join(reg, key).select(key, F.floor(F.col("_hour") / F.col("_h")).alias("_p")).distinct()
    calendar = reg.where(F.col("_n") > 0).select(
        key, "_h", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)).alias("_p")
    )
    missed = calendar.join(delivered, [key, "_p"], "left_anti")
    p_start = F.lit(start_us) + F.col("_p") * F.col("_h") * F.lit(MICROS_PER_HOUR)
    return missed.select(
        key,
        F.timestamp_micros(p_start).alias("period_start"),
        F.timestamp_micros(p_start + F.col("_h") * F.lit(MICROS_PER_HOUR)).alias("period_end"),
    )


def late_gaps(updates: DataFrame, key: str, ts: str, as_of: str, lookback: int = 20,
              min_history: int = 5, k: float = 3.0) -> DataFrame:
    """Gaps between updates that are long for the key's own recent cadence.

    A gap is late above ``median + k * max(1.4826 * MAD, 1 s)`` of the key's
    previous ``lookback`` gaps (at least ``min_history``; Leys et al. 2013). The
    open gap, from the last update to ``as_of``, is scored against the last
    ``lookback`` gaps. One pass gives every update time its previous
    ``lookback + 1`` update times (bucketed by day, see ``ordered``); the gap and
    its history are differences of that short array.
    """
    as_of_us = to_micros(as_of)
    u = updates.where(F.col(ts).isNotNull() & (F.col(ts) <= utc_literal(as_of)))
    times = u.select(key, micros(F.col(ts)).alias("_us")).distinct().withColumn("is_open", F.lit(False))
    open_points = times.select(key).distinct().select(
        key, F.lit(as_of_us).alias("_us"), F.lit(True).alias("is_open")
    )
    hist = with_trailing(times.unionByName(open_points), [key], ["_us", "is_open"], "_us", lookback + 1,
                         name="_before")
    n = F.size("_before")
    diffs = F.zip_with(F.slice("_before", F.lit(2), n - 1), F.slice("_before", F.lit(1), n - 1),
                       lambda a, b: (a - b) / 1e6)
    scored = hist.where(n >= 1).select(
        key, "_us", "is_open",
        ((F.col("_us") - F.element_at("_before", -1)) / 1e6).alias("gap_seconds"),
        F.when(n >= 2, diffs).otherwise(F.array().cast("array<double>")).alias("_history"),
    ).where(F.size("_history") >= min_history)
    scored = scored.withColumn("_st", median_and_mad(F.col("_history")))
    scored = scored.withColumn(
        "threshold_seconds",
        F.col("_st.m") + F.lit(k) * F.greatest(F.lit(MAD_SCALE) * F.col("_st.mad"), F.lit(1.0)),
    )
    return scored.where(F.col("gap_seconds") > F.col("threshold_seconds")).select(
        key, F.timestamp_micros(F.col("_us")).alias("gap_end"), "gap_seconds", "threshold_seconds", "is_open",
    )
