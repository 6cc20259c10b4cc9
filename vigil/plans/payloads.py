"""Validation of the orders API responses (``api_payloads``)."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.times import utc_date
from vigil.operators.payloads import CLASSES, OK, ORDER_FIELDS, classify_orders
from vigil.plans.common import open_tables
from vigil.session import input_tag, workspace

RESULT_COLUMNS = ["response_id", "class", *ORDER_FIELDS]


def land_payloads(classified: DataFrame, orders_path: str, quarantine_path: str,
                  mode: str = "overwrite") -> None:
    """Write ok responses as parsed orders and every other response, with class and body, to quarantine.

    The classified frame is persisted for the two writes, so each response is
    parsed once.
    """
    classified = classified.persist()
    try:
        classified.where(F.col("class") == OK).select(
            "response_id", *ORDER_FIELDS, "endpoint", "requested_at"
        ).write.mode(mode).parquet(orders_path)
        classified.where(F.col("class") != OK).select(
            "response_id", "class", "status_code", "endpoint", "requested_at", "body"
        ).write.mode(mode).parquet(quarantine_path)
    finally:
        classified.unpersist()


def read_landed(spark: SparkSession, orders_path: str, quarantine_path: str) -> DataFrame:
    """One row per response from the landed tables: parsed fields for ok rows, NULL otherwise."""
    orders = spark.read.parquet(orders_path).select(
        "response_id", F.lit(OK).alias("class"), *ORDER_FIELDS
    )
    q = spark.read.parquet(quarantine_path).select(
        "response_id", "class",
        *[F.lit(None).cast(orders.schema[c].dataType).alias(c) for c in ORDER_FIELDS],
    )
    return orders.unionByName(q)


def payload_validation(spark: SparkSession, root: str) -> DataFrame:
    """Class every response; land ok orders and quarantine the rest; return what was landed."""
    t = open_tables(spark, root)
    base = workspace(spark, "payloads", input_tag(t.path("api_payloads")))
    orders_path = posixpath.join(base, "orders")
    quarantine_path = posixpath.join(base, "quarantine")
    land_payloads(classify_orders(t["api_payloads"]), orders_path, quarantine_path)
    return read_landed(spark, orders_path, quarantine_path)


def payload_quality_by_endpoint(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint and day: responses by class and the share that were ok."""
    t = open_tables(spark, root)
    c = classify_orders(t["api_payloads"].select("response_id", "endpoint", "requested_at",
                                                  "status_code", "body"))
    counts = [F.count_if(F.col("class") == k).alias(f"n_{k}") for k in CLASSES]
    out = c.groupBy("endpoint", utc_date(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_responses"), *counts
    )
    return out.select(
        "endpoint", "day", "n_responses", "n_ok", "n_malformed", "n_missing_field", "n_wrong_type",
        "n_http_error", (F.col("n_ok") / F.col("n_responses")).alias("ok_share"),
    )


PAYLOAD_CLASSES_SQL = r"""
WITH p AS (SELECT *, CASE WHEN body IS NOT NULL AND coalesce(json_valid(body), false) THEN body END AS j
           FROM api_payloads),
c AS (
  SELECT *,
    CASE WHEN status_code <> 200 THEN 'http_error'
         WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
         WHEN """ + " OR ".join(
    f"json_type(j, '$.{f}') IS NULL OR json_type(j, '$.{f}') = 'NULL'" for f in ORDER_FIELDS) + r""" THEN 'missing_field'
         WHEN json_type(j, '$.order_id') NOT IN ('BIGINT', 'UBIGINT')
           OR json_type(j, '$.item_id') NOT IN ('BIGINT', 'UBIGINT')
           OR json_type(j, '$.quantity') NOT IN ('BIGINT', 'UBIGINT')
           OR json_type(j, '$.unit_price') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           OR json_type(j, '$.currency') <> 'VARCHAR'
           OR json_type(j, '$.placed_at') <> 'VARCHAR'
           OR NOT regexp_full_match(json_extract_string(j, '$.placed_at'),
                  '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]00:?00)')
           OR try_cast(json_extract_string(j, '$.placed_at') AS TIMESTAMPTZ) IS NULL THEN 'wrong_type'
         ELSE 'ok' END AS class
  FROM p)
SELECT response_id, class,
  CASE WHEN class = 'ok' THEN CAST(json_extract(j, '$.order_id') AS BIGINT) END AS order_id,
  CASE WHEN class = 'ok' THEN CAST(json_extract(j, '$.item_id') AS BIGINT) END AS item_id,
  CASE WHEN class = 'ok' THEN CAST(json_extract(j, '$.quantity') AS BIGINT) END AS quantity,
  CASE WHEN class = 'ok' THEN CAST(json_extract(j, '$.unit_price') AS DOUBLE) END AS unit_price,
  CASE WHEN class = 'ok' THEN json_extract_string(j, '$.currency') END AS currency,
  CASE WHEN class = 'ok' THEN CAST(json_extract_string(j, '$.placed_at') AS TIMESTAMPTZ) END AS placed_at
FROM c
"""

PAYLOAD_QUALITY_BY_ENDPOINT_SQL = """
WITH c AS (""" + PAYLOAD_CLASSES_SQL.replace("SELECT response_id, class,", "SELECT response_id, endpoint, requested_at, class,") + """)
SELECT endpoint, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS n_responses,
""" + ",\n".join(f"       (count(*) FILTER (WHERE class = '{k}'))::BIGINT AS n_{k}" for k in CLASSES) + """,
       (count(*) FILTER (WHERE class = 'ok')) / count(*) AS ok_share
FROM c GROUP BY ALL
"""
