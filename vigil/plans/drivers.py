"""Accuracy of driver positions (``driver_pings``) against verified ones (``driver_truth``).

Pings join the truth on (driver_id, time), a composite key, so a driver who
sends most pings is still spread over many join partitions. The truth side is
first reduced to one row per key (its repeated rows are identical copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.geo import haversine_m, valid_position
from vigil.functions.times import micros
from vigil.operators import checks as C
from vigil.operators.compare import categorical_accuracy
from vigil.operators.ordered import with_previous
from vigil.operators.suite import run_suite
from vigil.plans.common import open_tables

MAX_DISTANCE_M = 100.0
# 300 km/h in metres per second.
MAX_SPEED_MPS = 83.333333


def truth_by_instant(truth: DataFrame) -> DataFrame:
    return truth.dropDuplicates(["driver_id", "observed_at"]).select(
        "driver_id", F.col("observed_at").alias("reported_at"),
        F.col("lat").alias("true_lat"), F.col("lon").alias("true_lon"),
        F.col("vehicle_type").alias("true_vehicle_type"),
    )


def matched_pings(pings: DataFrame, truth: DataFrame, how: str = "inner") -> DataFrame:
    """Pings with the verified position of the same driver at the same instant."""
    return pings.join(truth_by_instant(truth), ["driver_id", "reported_at"], how)


def flag_far_or_invalid(matched: DataFrame, max_m: float = MAX_DISTANCE_M) -> DataFrame:
    """Matched pings that are unusable or further than ``max_m`` from the truth."""
    valid = valid_position("lat", "lon")
    dist = haversine_m("lat", "lon", "true_lat", "true_lon")
    d = matched.withColumn("_valid", valid).withColumn(
        "distance_m", F.when(F.col("_valid"), dist)
    )
    return d.where(~F.col("_valid") | (F.col("distance_m") > max_m)).select(
        "ping_id", "driver_id", "reported_at", "distance_m"
    )


def driver_location_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Pings more than 100 m from the verified position at the same instant, or unusable."""
    t = open_tables(spark, root)
    pings = t["driver_pings"].select("ping_id", "driver_id", "reported_at", "lat", "lon")
    return flag_far_or_invalid(matched_pings(pings, t["driver_truth"]))


def vehicle_type_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Pings whose reported vehicle type differs from the verified one (exact text)."""
    t = open_tables(spark, root)
    pings = t["driver_pings"].select("ping_id", "driver_id", "reported_at", "vehicle_type")
    truth = t["driver_truth"].select("driver_id", F.col("observed_at").alias("reported_at"), "vehicle_type")
    diffs = categorical_accuracy(pings, truth, ["driver_id", "reported_at"], ["vehicle_type"],
                                 carry=["ping_id"])
    return diffs.select("ping_id", "driver_id", "actual", "expected")


def ping_position_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Every ping carries a latitude and a longitude (NaN counts as missing)."""
    pings = open_tables(spark, root)["driver_pings"]
    res = run_suite(pings, [C.not_null("lat", "lat"), C.not_null("lon", "lon")])
    return res.select(F.col("check_name").alias("column_name"), "n_rows", "n_failed", "passed")


def implausible_jumps(pings: DataFrame, max_speed_mps: float = MAX_SPEED_MPS) -> DataFrame:
    """User-defined check: valid pings implying a speed above ``max_speed_mps`` since the previous one.

    The previous valid ping of the driver is found day by day (see
    ``vigil.operators.ordered``), so a driver with most pings is not one task.
    """
    valid = pings.where(valid_position("lat", "lon")).select(
        "ping_id", "driver_id", "reported_at", "lat", "lon"
    )
    d = with_previous(valid, ["driver_id"], ["reported_at", "ping_id"],
                      ["ping_id", "reported_at", "lat", "lon"], prefix="prev_")
    d = d.where(F.col("prev_ping_id").isNotNull())
    dist = haversine_m("prev_lat", "prev_lon", "lat", "lon")
    secs = (micros(F.col("reported_at")) - micros(F.col("prev_reported_at"))) / 1e6
    d = d.withColumn("distance_m", dist).withColumn("seconds", secs)
    flagged = ((F.col("seconds") > 0) & (F.col("distance_m") / F.col("seconds") > max_speed_mps)) | (
        (F.col("seconds") == 0) & (F.col("distance_m") > 0)
    )
    return d.where(flagged).select(
        "ping_id", "driver_id", "prev_ping_id", "distance_m", "seconds",
        F.when(F.col("seconds") > 0, F.col("distance_m") / F.col("seconds")).alias("speed_mps"),
    )


def implausible_ping_jumps(spark: SparkSession, root: str) -> DataFrame:
    """Pings implying a driver moved faster than 300 km/h since the previous valid ping."""
    pings = open_tables(spark, root)["driver_pings"]
    check = C.custom_check("implausible_ping_jumps", implausible_jumps, dimension="accuracy")
    return check.violations(pings)


def driver_ping_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per driver: pings, unusable pings, verified pings, far-off pings and the share far off."""
    t = open_tables(spark, root)
    pings = t["driver_pings"].select("ping_id", "driver_id", "reported_at", "lat", "lon")
    m = matched_pings(pings, t["driver_truth"], how="left")
    valid = valid_position("lat", "lon")
    matched = F.col("true_lat").isNotNull() | F.col("true_lon").isNotNull()
    far = matched & valid & (haversine_m("lat", "lon", "true_lat", "true_lon") > MAX_DISTANCE_M)
    out = m.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.count_if(~valid).alias("n_invalid"),
        F.count_if(matched).alias("n_matched"),
        F.count_if(far).alias("n_far"),
    )
    return out.withColumn(
        "share_far", F.try_divide(F.col("n_far").cast("double"), F.col("n_matched").cast("double"))
    )


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"
    )


def _nan_sql(x: str) -> str:
    """NaN test that also catches NaNs with the sign bit set, which DuckDB's isnan misses."""
    return f"lower(CAST({x} AS VARCHAR)) IN ('nan', '-nan')"


_VALID_SQL = (f"(p.lat IS NOT NULL AND p.lon IS NOT NULL AND NOT {_nan_sql('p.lat')} "
              f"AND NOT {_nan_sql('p.lon')} AND p.lat BETWEEN -90 AND 90)")

DRIVER_FAR_PINGS_SQL = f"""
WITH t AS (SELECT DISTINCT driver_id, observed_at, lat, lon FROM driver_truth)
SELECT p.ping_id, p.driver_id, p.reported_at,
       CASE WHEN {_VALID_SQL} THEN {_haversine_sql('p.lat', 'p.lon', 't.lat', 't.lon')} END AS distance_m
FROM driver_pings p JOIN t ON p.driver_id = t.driver_id AND p.reported_at = t.observed_at
WHERE NOT {_VALID_SQL} OR {_haversine_sql('p.lat', 'p.lon', 't.lat', 't.lon')} > 100
"""

VEHICLE_TYPE_MISMATCH_SQL = """
WITH t AS (SELECT DISTINCT driver_id, observed_at, vehicle_type FROM driver_truth)
SELECT p.ping_id, p.driver_id, p.vehicle_type AS actual, t.vehicle_type AS expected
FROM driver_pings p JOIN t ON p.driver_id = t.driver_id AND p.reported_at = t.observed_at
WHERE p.vehicle_type IS DISTINCT FROM t.vehicle_type
"""

PING_POSITION_NOT_NULL_SQL = f"""
SELECT 'lat' AS column_name, count(*)::BIGINT AS n_rows,
       (count(*) FILTER (WHERE lat IS NULL OR {_nan_sql('lat')}))::BIGINT AS n_failed,
       count(*) FILTER (WHERE lat IS NULL OR {_nan_sql('lat')}) = 0 AS passed FROM driver_pings
UNION ALL
SELECT 'lon', count(*)::BIGINT, (count(*) FILTER (WHERE lon IS NULL OR {_nan_sql('lon')}))::BIGINT,
       count(*) FILTER (WHERE lon IS NULL OR {_nan_sql('lon')}) = 0 FROM driver_pings
"""

IMPLAUSIBLE_JUMPS_SQL = f"""
WITH v AS (SELECT * FROM driver_pings p WHERE {_VALID_SQL}),
o AS (SELECT ping_id, driver_id, reported_at, lat, lon,
             lag(ping_id) OVER w AS prev_ping_id, lag(reported_at) OVER w AS prev_at,
             lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
      FROM v WINDOW w AS (PARTITION BY driver_id ORDER BY reported_at, ping_id)),
d AS (SELECT ping_id, driver_id, prev_ping_id, {_haversine_sql('plat', 'plon', 'lat', 'lon')} AS distance_m,
             (epoch_us(reported_at) - epoch_us(prev_at)) / 1e6 AS seconds
      FROM o WHERE prev_ping_id IS NOT NULL)
SELECT ping_id, driver_id, prev_ping_id, distance_m, seconds,
       CASE WHEN seconds > 0 THEN distance_m / seconds END AS speed_mps
FROM d WHERE (seconds > 0 AND distance_m / seconds > 300000.0 / 3600.0) OR (seconds = 0 AND distance_m > 0)
"""

DRIVER_PING_QUALITY_SQL = f"""
WITH t AS (SELECT DISTINCT driver_id, observed_at, lat, lon FROM driver_truth),
j AS (SELECT p.driver_id, {_VALID_SQL} AS valid, t.driver_id IS NOT NULL AS matched,
             {_haversine_sql('p.lat', 'p.lon', 't.lat', 't.lon')} AS dist
      FROM driver_pings p LEFT JOIN t ON p.driver_id = t.driver_id AND p.reported_at = t.observed_at)
SELECT driver_id, count(*)::BIGINT AS n_pings, (count(*) FILTER (WHERE NOT valid))::BIGINT AS n_invalid,
       (count(*) FILTER (WHERE matched))::BIGINT AS n_matched,
       (count(*) FILTER (WHERE matched AND valid AND dist > 100))::BIGINT AS n_far,
       CASE WHEN count(*) FILTER (WHERE matched) = 0 THEN NULL ELSE
         (count(*) FILTER (WHERE matched AND valid AND dist > 100)) / (count(*) FILTER (WHERE matched)) END
         AS share_far
FROM j GROUP BY driver_id
"""
