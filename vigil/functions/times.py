"""Time arithmetic on absolute instants, independent of the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a TIMESTAMP (an instant)."""
    return F.unix_micros(_col(ts))


def ntz_as_utc(ts: Column | str) -> Column:
    """Read a TIMESTAMP_NTZ as a UTC wall-clock time and return the instant."""
    return F.to_utc_timestamp(_col(ts).cast("string"), "UTC")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_literal(value: str | _dt.datetime) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock time like ``'2026-12-02 00:00:00'``."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def to_micros(value: str | _dt.datetime) -> int:
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def parse_deadline_cron(cron: Column | str) -> tuple[Column, Column, Column]:
    """Split a five-field cron with fixed minute and hour into (minute, hour, weekday).

    ``weekday`` is NULL for every day, else 0 = Sunday .. 6 = Saturday as in cron.
    Only ``M H * * *`` and ``M H * * D`` are deadlines; anything else yields NULLs.
    """
    c = _col(cron)
    pattern = r"^\s*(\d{1,2})\s+(\d{1,2})\s+\*\s+\*\s+(\*|\d)\s*$"
    ok = c.rlike(pattern)
    minute = F.when(ok, F.regexp_extract(c, pattern, 1).cast("int"))
    hour = F.when(ok, F.regexp_extract(c, pattern, 2).cast("int"))
    dow_text = F.regexp_extract(c, pattern, 3)
    weekday = F.when(ok & (dow_text != "*"), (dow_text.cast("int") % 7))
    return minute, hour, weekday


def latest_deadline(as_of_us: int, minute: Column, hour: Column, weekday: Column) -> Column:
    """The latest instant at or before ``as_of`` matching a daily or weekly deadline, in micros.

    Day numbers count from 1970-01-01, a Thursday, so ``(day + 4) % 7`` is the cron
    weekday (0 = Sunday).
    """
    as_of_day = as_of_us // MICROS_PER_DAY
    as_of_cron_dow = (as_of_day + 4) % 7
    offset = hour.cast("long") * MICROS_PER_HOUR + minute.cast("long") * MICROS_PER_MINUTE
    today = F.lit(as_of_day * MICROS_PER_DAY) + offset
    daily = F.when(today <= F.lit(as_of_us), today).otherwise(today - F.lit(MICROS_PER_DAY))
    back_days = F.pmod(F.lit(as_of_cron_dow) - weekday, F.lit(7))
    this_week = F.lit(as_of_day * MICROS_PER_DAY) - back_days.cast("long") * MICROS_PER_DAY + offset
    weekly = F.when(this_week <= F.lit(as_of_us), this_week).otherwise(
        this_week - F.lit(7 * MICROS_PER_DAY)
    )
    return F.when(weekday.isNull(), daily).otherwise(weekly)
