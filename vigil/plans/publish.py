"""Jobs that write: materialise, gated publish, results archive, replica merge, partition refresh, CSV landing."""

from __future__ import annotations

import datetime as _dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.times import utc_date
from vigil.operators.suite import blocking_failures, run_suite
from vigil.plans.accounts import ACCOUNTS_ASSET, account_suite
from vigil.plans.common import append_history, open_tables, settle
from vigil.session import input_tag, workspace
from vigil.sources.csv import parse_error_counts, scan_csv
from vigil.sources.writers import (
    append_new,
    materialize,
    merge_newest,
    path_exists,
    publish,
    publish_checked,
    read_published,
    refresh_partitions,
)

ACCOUNT_COLUMNS = [
    "account_id", "first_name", "last_name", "email", "account_type", "branch_code",
    "balance", "opened_at", "updated_at",
]

ACCOUNT_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("branch_code", T.StringType()),
    T.StructField("balance", T.DecimalType(18, 2)),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])


def updates_log_path(spark: SparkSession) -> str:
    return workspace(spark, "updates_log")


def account_materialize(spark: SparkSession, root: str) -> DataFrame:
    """Persist the account table as the asset ``warehouse.crm.accounts`` and log the update."""
    t = open_tables(spark, root)
    target = workspace(spark, "assets", ACCOUNTS_ASSET, input_tag(t.path("account_records")))
    return materialize(t["account_records"], target, ACCOUNTS_ASSET, updates_log_path(spark))


def gated_write(df: DataFrame, checks: list, path: str, asset: str) -> DataFrame:
    """Publish ``df`` to ``path`` only when no ERROR check fails; return every verdict and ``published``.

    The checks read the written rows, and those are published or removed, so
    readers (``read_published``) never see rows that were not checked.
    """
    verdicts: list[DataFrame] = []

    def accept(written: DataFrame) -> bool:
        verdicts.append(settle(run_suite(written, checks)))
        return blocking_failures(verdicts[0]).isEmpty()

    published = publish_checked(df, path, accept)
    append_history(verdicts[0], asset)
    return verdicts[0].withColumn("published", F.lit(published))


def account_gated_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the account table only when its ERROR checks pass; report verdicts and the decision."""
    t = open_tables(spark, root)
    target = workspace(spark, "published", ACCOUNTS_ASSET, input_tag(t.path("account_records")))
    return gated_write(t["account_records"], account_suite(), target, ACCOUNTS_ASSET)


def check_results_archive(spark: SparkSession, root: str) -> DataFrame:
    """Append the check history to an archive partitioned by evaluation date; reruns add nothing."""
    t = open_tables(spark, root)
    archive = workspace(spark, "archive", "check_results", input_tag(t.path("check_history")))
    batch = t["check_history"].withColumn("eval_date", utc_date(F.col("evaluated_at")))
    append_new(batch, archive, "evaluation_id", partition_by="eval_date")
    cols = [*t["check_history"].columns, "eval_date"]
    return spark.read.parquet(archive).select(*cols)


def replica_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the system of record into the replica in place: newest ``updated_at`` wins per account."""
    t = open_tables(spark, root)
    target = workspace(spark, "replica", "accounts", input_tag(t.path("account_replica")))
    if not path_exists(spark, posixpath.join(target, "published")):
        publish(t["account_replica"].withColumn("from_source", F.lit(False)), target)
    current = read_published(spark, target)
    merged = merge_newest(t["account_records"], current, "account_id", ACCOUNT_COLUMNS)
    newest = publish(merged.select(*ACCOUNT_COLUMNS, "synced_at", "from_source"), target)
    return newest.select(*ACCOUNT_COLUMNS, "from_source")


REFRESH_DAYS = [_dt.date(2026, 11, 25) + _dt.timedelta(days=i) for i in range(7)]


def update_volumes(materializations: DataFrame) -> DataFrame:
    """Per (day, asset): successful and failed events and rows written, each event id once."""
    ev = materializations.where(F.col("updated_at").isNotNull()).dropDuplicates(["event_id"])
    ok = F.col("status") == "SUCCESS"
    return ev.groupBy(utc_date(F.col("updated_at")).alias("day"), "asset_key").agg(
        F.count_if(ok).alias("n_success"),
        F.count_if(F.col("status") == "FAILURE").alias("n_failure"),
        F.sum(F.when(ok, F.col("row_count"))).alias("total_rows"),
    )


def update_volume_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Maintain a day-partitioned table of update counts, replacing only the last week's partitions."""
    t = open_tables(spark, root)
    target = workspace(spark, "update_volumes", input_tag(t.path("materializations")))
    volumes = update_volumes(t["materializations"])
    if not path_exists(spark, target):
        volumes.write.mode("overwrite").partitionBy("day").parquet(target)
    days = REFRESH_DAYS
    first, after = (_dt.datetime.combine(d, _dt.time(), _dt.timezone.utc) for d in (days[0], days[-1] + _dt.timedelta(days=1)))
    # Compared as it is stored, the time also filters the files' row groups.
    week = t["materializations"].where((F.col("updated_at") >= F.lit(first)) & (F.col("updated_at") < F.lit(after)))
    recent = update_volumes(week)
    refresh_partitions(recent, target, "day", days)
    return spark.read.parquet(target).select("day", "asset_key", "n_success", "n_failure", "total_rows")


def land_accounts_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read a delivered account CSV with the declared schema; fields that fail to parse are counted."""
    landed = scan_csv(spark, csv_path, ACCOUNT_SCHEMA)
    errors = settle(parse_error_counts(landed).select(
        F.lit("csv_fields_parse").alias("check_name"), F.lit("validity").alias("dimension"),
        F.lit("WARN").alias("severity"), "n_rows", "n_failed", (F.col("n_failed") == 0).alias("passed"),
    ))
    append_history(errors, "landing.crm.accounts_csv")
    return landed.drop("_parse_errors")


# --- reference SQL (DuckDB) ------------------------------------------------------------------

ACCOUNTS_AS_WRITTEN_SQL = "SELECT * FROM account_records"

ARCHIVED_RESULTS_SQL = """
SELECT *, CAST(evaluated_at AT TIME ZONE 'UTC' AS DATE) AS eval_date FROM check_history
"""

UPDATE_VOLUMES_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM materializations WHERE updated_at IS NOT NULL)
SELECT CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day, asset_key,
       (count(*) FILTER (WHERE status = 'SUCCESS'))::BIGINT AS n_success,
       (count(*) FILTER (WHERE status = 'FAILURE'))::BIGINT AS n_failure,
       (sum(row_count) FILTER (WHERE status = 'SUCCESS'))::BIGINT AS total_rows
FROM e GROUP BY ALL
"""

REPLICA_AFTER_MERGE_SQL = """
WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id
                                                       ORDER BY updated_at DESC, synced_at DESC) AS rn
                          FROM account_replica) WHERE rn = 1),
j AS (SELECT s.account_id AS s_id, t.account_id AS t_id, s.updated_at AS s_up, t.updated_at AS t_up,
             s.first_name AS s_first_name, t.first_name AS t_first_name, s.last_name AS s_last_name,
             t.last_name AS t_last_name, s.email AS s_email, t.email AS t_email,
             s.account_type AS s_account_type, t.account_type AS t_account_type,
             s.branch_code AS s_branch_code, t.branch_code AS t_branch_code, s.balance AS s_balance,
             t.balance AS t_balance, s.opened_at AS s_opened_at, t.opened_at AS t_opened_at
      FROM account_records s FULL OUTER JOIN t ON s.account_id = t.account_id),
k AS (SELECT *, s_id IS NULL OR (t_id IS NOT NULL AND t_up > s_up) AS take_t FROM j)
SELECT coalesce(s_id, t_id) AS account_id,
       CASE WHEN take_t THEN t_first_name ELSE s_first_name END AS first_name,
       CASE WHEN take_t THEN t_last_name ELSE s_last_name END AS last_name,
       CASE WHEN take_t THEN t_email ELSE s_email END AS email,
       CASE WHEN take_t THEN t_account_type ELSE s_account_type END AS account_type,
       CASE WHEN take_t THEN t_branch_code ELSE s_branch_code END AS branch_code,
       CASE WHEN take_t THEN t_balance ELSE s_balance END AS balance,
       CASE WHEN take_t THEN t_opened_at ELSE s_opened_at END AS opened_at,
       CASE WHEN take_t THEN t_up ELSE s_up END AS updated_at,
       NOT take_t AS from_source
FROM k
"""


def _gated_publish_sql() -> str:
    from vigil.plans.accounts import ACCOUNT_SUITE_VERDICTS_SQL

    return f"""
WITH v AS ({ACCOUNT_SUITE_VERDICTS_SQL})
SELECT *, NOT bool_or(severity = 'ERROR' AND NOT passed) OVER () AS published FROM v
"""


GATED_PUBLISH_VERDICTS_SQL = _gated_publish_sql()
