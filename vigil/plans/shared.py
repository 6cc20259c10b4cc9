"""Jobs over the shared order, line item, event and document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.times import MICROS_PER_HOUR, micros, ntz_as_utc, to_micros, utc_literal
from vigil.operators import checks as C
from vigil.operators.compare import missing_records
from vigil.operators.enrich import backlog_counts, pending_inputs, text_excerpt
from vigil.operators.ordered import sequence_gaps
from vigil.operators.payloads import INTEGER, classify_json
from vigil.operators.suite import run_suite
from vigil.operators.timeliness import freshness
from vigil.plans.common import append_history, open_tables, settle


def orders_check_suite(spark: SparkSession, root: str) -> DataFrame:
    """Order key present and order status in {F, O}: one scan, two verdicts."""
    orders = open_tables(spark, root)["orders"]
    suite = [
        C.not_null("o_orderkey", "o_orderkey_not_null"),
        C.accepted_values("o_orderstatus", ["F", "O"], "o_orderstatus_in_set"),
    ]
    return run_suite(orders, suite).select("check_name", "severity", "n_rows", "n_failed", "passed")


def lineitem_key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (order, line number) keys and their row counts."""
    lineitem = open_tables(spark, root)["lineitem"]
    return C.unique(["l_orderkey", "l_linenumber"]).violations(lineitem)


def lineitem_number_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes in the line numbering of each order."""
    lineitem = open_tables(spark, root)["lineitem"].select("l_orderkey", "l_linenumber")
    return sequence_gaps(lineitem, ["l_orderkey"], "l_linenumber")


def orders_customer_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose non-NULL customer key has no customer row."""
    t = open_tables(spark, root)
    check = C.relationships("o_custkey", t["customer"], "c_custkey")
    return check.violations(t["orders"].select("o_orderkey", "o_custkey")).select(
        "o_orderkey", "o_custkey"
    )


def orders_missing_lineitems(spark: SparkSession, root: str) -> DataFrame:
    """Expected records that never arrived: orders without any line item."""
    t = open_tables(spark, root)
    arrived = t["lineitem"].select(F.col("l_orderkey").alias("o_orderkey"))
    return missing_records(arrived, t["orders"], ["o_orderkey"])


def shipped_before_ordered(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Cross-table rule as a user-defined check: line items shipped before their order."""
    joined = lineitem.join(orders, lineitem["l_orderkey"] == orders["o_orderkey"], "inner")
    return joined.where(F.col("l_shipdate") < F.col("o_orderdate")).select(
        "l_orderkey", "l_linenumber", "l_shipdate", "o_orderdate"
    )


def shipdate_before_orderdate(spark: SparkSession, root: str) -> DataFrame:
    """Line items shipped before their order was placed (user-defined cross-table check)."""
    t = open_tables(spark, root)
    orders = t["orders"].select("o_orderkey", "o_orderdate")
    check = C.custom_check(
        "shipdate_before_orderdate",
        lambda li: shipped_before_ordered(li, orders),
        dimension="consistency",
    )
    lineitem = t["lineitem"].select("l_orderkey", "l_linenumber", "l_shipdate")
    return check.violations(lineitem)


def event_type_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Each event type as an asset, fresh when updated within 15 minutes of 2024-01-30 23:45."""
    events = open_tables(spark, root)["events"]
    ev = events.select("event_type", ntz_as_utc(F.col("ts")).alias("ts")).where(
        F.col("event_type").isNotNull()
    )
    assets = ev.select("event_type").distinct().withColumn("max_age_minutes", F.lit(15))
    out = freshness(assets, ev, "event_type", "ts", F.col("max_age_minutes"), "2024-01-30 23:45:00")
    return out.select("event_type", "last_update", "passed")


def user_deadline_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Each user as an asset due daily by 09:00 UTC with a three-hour window, as of 10:00."""
    events = open_tables(spark, root)["events"]
    as_of = "2024-01-30 10:00:00"
    deadline_us = to_micros("2024-01-30 09:00:00")
    open_us = deadline_us - 3 * MICROS_PER_HOUR
    ev = events.select("user_id", ntz_as_utc(F.col("ts")).alias("ts")).where(
        F.col("user_id").isNotNull()
    )
    users = ev.select("user_id").distinct()
    t = micros(F.col("ts"))
    per_user = ev.where(F.col("ts").isNotNull() & (F.col("ts") <= utc_literal(as_of))).groupBy(
        "user_id"
    ).agg(
        F.max("ts").alias("last_update"),
        F.max((t >= F.lit(open_us)) & (t <= F.lit(deadline_us))).alias("on_time"),
    )
    out = users.join(per_user, "user_id", "left")
    return out.select(
        "user_id",
        "last_update",
        F.coalesce(micros(F.col("last_update")) >= F.lit(open_us), F.lit(False)).alias("passed"),
        F.coalesce(F.col("on_time"), F.lit(False)).alias("on_time"),
    )


def documents_pending_labels(spark: SparkSession, root: str) -> DataFrame:
    """Documents without a label row; label rows of unknown documents are ignored.

    The numbers of pending and skipped (already labelled) documents are
    recorded in the results history.
    """
    t = open_tables(spark, root)
    docs = t["documents"].select("doc_id", "n_chars")
    pending = pending_inputs(docs, t["labels"].select("doc_id"), "doc_id")
    counts = settle(backlog_counts(docs, pending).select(
        F.lit("labelling_backlog").alias("check_name"), F.lit("completeness").alias("dimension"),
        F.lit("WARN").alias("severity"), (F.col("n_pending") + F.col("n_skipped")).alias("n_rows"),
        F.col("n_pending").alias("n_failed"), (F.col("n_pending") == 0).alias("passed"),
        "n_pending", "n_skipped",
    ))
    append_history(counts, "documents", metadata_cols=["n_pending", "n_skipped"])
    return pending


def document_excerpts(spark: SparkSession, root: str) -> DataFrame:
    """The excerpt a summariser receives: drop 14 lines, cap at 10,000 UTF-8 bytes."""
    docs = open_tables(spark, root)["documents"].select("doc_id", "text")
    return text_excerpt(docs, "text", skip_lines=14, max_bytes=10_000).select(
        "doc_id", "excerpt", "excerpt_bytes", "truncated", "empty"
    )


def event_props_validation(spark: SparkSession, root: str) -> DataFrame:
    """Class of each event's JSON properties; ``k`` must be a JSON integer."""
    events = open_tables(spark, root)["events"].select("event_id", "props")
    out = classify_json(events, "props", {"k": INTEGER})
    return out.select("event_id", "class", "k")


ORDERS_SUITE_VERDICTS_SQL = """
SELECT 'o_orderkey_not_null' AS check_name, 'ERROR' AS severity, count(*)::BIGINT AS n_rows,
       (count(*) FILTER (WHERE o_orderkey IS NULL))::BIGINT AS n_failed,
       count(*) FILTER (WHERE o_orderkey IS NULL) = 0 AS passed
FROM orders
UNION ALL
SELECT 'o_orderstatus_in_set', 'ERROR', count(*)::BIGINT,
       (count(*) FILTER (WHERE o_orderstatus IS NOT NULL AND o_orderstatus NOT IN ('F', 'O')))::BIGINT,
       count(*) FILTER (WHERE o_orderstatus IS NOT NULL AND o_orderstatus NOT IN ('F', 'O')) = 0
FROM orders
"""

LINEITEM_REPEATED_KEYS_SQL = """
SELECT l_orderkey, l_linenumber, count(*)::BIGINT AS n_rows FROM lineitem
WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1
"""

LINEITEM_NUMBER_GAPS_SQL = """
WITH d AS (SELECT DISTINCT l_orderkey, l_linenumber FROM lineitem
           WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL),
p AS (SELECT l_orderkey, l_linenumber,
             lag(l_linenumber) OVER (PARTITION BY l_orderkey ORDER BY l_linenumber) AS prev FROM d)
SELECT l_orderkey, (prev + 1)::BIGINT AS gap_start, (l_linenumber - 1)::BIGINT AS gap_end
FROM p WHERE prev IS NOT NULL AND l_linenumber > prev + 1
"""

ORDERS_WITHOUT_CUSTOMER_SQL = """
SELECT o_orderkey, o_custkey FROM orders
WHERE o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM customer WHERE c_custkey IS NOT NULL)
"""

ORDERS_WITHOUT_LINEITEMS_SQL = """
SELECT o_orderkey FROM orders
WHERE NOT EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey)
"""

SHIPPED_BEFORE_ORDERED_SQL = """
SELECT l_orderkey, l_linenumber, l_shipdate, o_orderdate
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE l_shipdate < o_orderdate
"""

EVENT_TYPE_FRESHNESS_SQL = """
WITH a AS (SELECT DISTINCT event_type FROM events WHERE event_type IS NOT NULL),
u AS (SELECT event_type, max(ts) AS last_update FROM events
      WHERE ts IS NOT NULL AND ts <= TIMESTAMP '2024-01-30 23:45:00' GROUP BY event_type)
SELECT a.event_type, u.last_update,
       coalesce(u.last_update >= TIMESTAMP '2024-01-30 23:30:00', false) AS passed
FROM a LEFT JOIN u USING (event_type)
"""

USER_DEADLINE_FRESHNESS_SQL = """
WITH a AS (SELECT DISTINCT user_id FROM events WHERE user_id IS NOT NULL),
u AS (SELECT user_id, max(ts) AS last_update,
             bool_or(ts BETWEEN TIMESTAMP '2024-01-30 06:00:00' AND TIMESTAMP '2024-01-30 09:00:00') AS on_time
      FROM events WHERE ts IS NOT NULL AND ts <= TIMESTAMP '2024-01-30 10:00:00' GROUP BY user_id)
SELECT a.user_id, u.last_update,
       coalesce(u.last_update >= TIMESTAMP '2024-01-30 06:00:00', false) AS passed,
       coalesce(u.on_time, false) AS on_time
FROM a LEFT JOIN u USING (user_id)
"""

DOCUMENTS_PENDING_LABELS_SQL = """
SELECT doc_id, n_chars FROM documents
WHERE doc_id NOT IN (SELECT doc_id FROM labels WHERE doc_id IS NOT NULL)
"""

EVENT_PROPS_CLASSES_SQL = """
WITH c AS (
  SELECT event_id, props,
    CASE WHEN props IS NULL OR NOT coalesce(json_valid(props), false) OR json_type(props) <> 'OBJECT'
              THEN 'malformed'
         WHEN json_type(props, '$.k') IS NULL OR json_type(props, '$.k') = 'NULL' THEN 'missing_field'
         WHEN json_type(props, '$.k') NOT IN ('BIGINT', 'UBIGINT') THEN 'wrong_type'
         ELSE 'ok' END AS class
  FROM events)
SELECT event_id, class,
       CASE WHEN class = 'ok' THEN CAST(json_extract(props, '$.k') AS BIGINT) END AS k
FROM c
"""
