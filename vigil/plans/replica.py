"""Comparing the bank's system of record (``account_records``) with its replica (``account_replica``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.compare import replica_diff as diff_tables
from vigil.operators.compare import verify_load
from vigil.plans.common import open_tables

ACCOUNT_COLUMNS = [
    "account_id", "first_name", "last_name", "email", "account_type", "branch_code",
    "balance", "opened_at", "updated_at",
]
COMPARED_COLUMNS = ACCOUNT_COLUMNS[1:]


def replica_diff(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that differ between the table and its replica: missing, extra, changed or duplicate."""
    t = open_tables(spark, root)
    return diff_tables(t["account_records"], t["account_replica"], "account_id", COMPARED_COLUMNS)


def load_verification(spark: SparkSession, root: str) -> DataFrame:
    """Per account type: row counts on both sides and whether the full rows match as multisets."""
    t = open_tables(spark, root)
    return verify_load(t["account_records"].select(*ACCOUNT_COLUMNS),
                       t["account_replica"].select(*ACCOUNT_COLUMNS), "account_type", ACCOUNT_COLUMNS)


def branch_balance_accuracy(spark: SparkSession, root: str, percent: int = 1) -> DataFrame:
    """Branches whose total balance in the replica is off the true total by more than ``percent`` percent."""
    t = open_tables(spark, root)
    balances = t["account_records"].select("branch_code", F.col("balance").alias("true")).unionByName(
        t["account_replica"].select("branch_code", F.col("balance").alias("reported")), allowMissingColumns=True)
    none = F.lit(0).cast("decimal(28,2)")
    totals = balances.groupBy("branch_code").agg(
        F.coalesce(F.sum("true"), none).alias("true"), F.coalesce(F.sum("reported"), none).alias("reported"))
    difference = F.col("reported") - F.col("true")
    return totals.where(F.abs(difference) * 100 > F.abs("true") * percent).select(
        "branch_code", *[c.cast("decimal(38,2)").alias(name) for name, c in (
            ("true_total", F.col("true")), ("reported_total", F.col("reported")), ("difference", difference))])


BRANCH_BALANCES_SQL = """
WITH b AS (SELECT branch_code, balance AS t, 0 AS r FROM account_records
           UNION ALL SELECT branch_code, 0, balance FROM account_replica),
s AS (SELECT branch_code, coalesce(sum(t), 0)::DECIMAL(38,2) AS t, coalesce(sum(r), 0)::DECIMAL(38,2) AS r FROM b GROUP BY ALL)
SELECT branch_code, t, r, r - t FROM s WHERE abs(r - t) * 100 > abs(t)
"""


_CMP = ["first_name", "last_name", "email", "account_type", "branch_code", "balance", "opened_at", "updated_at"]

REPLICA_DIFF_SQL = """
WITH j AS (
  SELECT r.account_id, s.account_id IS NOT NULL AS in_src,
""" + ",\n".join(
    f"         s.account_id IS NOT NULL AND r.{c} IS DISTINCT FROM s.{c} AS d_{c}" for c in _CMP
) + """
  FROM account_replica r LEFT JOIN account_records s USING (account_id)),
rk AS (SELECT account_id, count(*) AS n, bool_or(in_src) AS in_src,
""" + ",\n".join(f"         bool_or(d_{c}) AS d_{c}" for c in _CMP) + """
  FROM j GROUP BY account_id),
u AS (
  SELECT coalesce(rk.account_id, s.account_id) AS account_id, coalesce(rk.n, 0) AS n,
         s.account_id IS NOT NULL AS has_src,
""" + ",\n".join(f"         coalesce(rk.d_{c}, false) AS d_{c}" for c in _CMP) + """
  FROM rk FULL OUTER JOIN account_records s ON rk.account_id = s.account_id),
k AS (
  SELECT *, CASE WHEN n = 0 THEN 'missing' WHEN NOT has_src THEN 'extra'
                 WHEN """ + " OR ".join(f"d_{c}" for c in _CMP) + """ THEN 'changed'
                 WHEN n > 1 THEN 'duplicate' END AS kind
  FROM u)
SELECT account_id, kind,
       CASE WHEN kind = 'changed' THEN list_filter([""" + ", ".join(
    f"CASE WHEN d_{c} THEN '{c}' END" for c in _CMP) + """], lambda x: x IS NOT NULL)
            ELSE []::VARCHAR[] END AS changed_columns,
       n::BIGINT AS n_replica_rows
FROM k WHERE kind IS NOT NULL
"""

_ALL = ", ".join(ACCOUNT_COLUMNS)

LOAD_VERIFICATION_SQL = f"""
WITH s AS (SELECT {_ALL}, count(*) AS n FROM account_records GROUP BY ALL),
d AS (SELECT {_ALL}, count(*) AS n FROM account_replica GROUP BY ALL),
j AS (SELECT coalesce(s.account_type, d.account_type) AS account_type, coalesce(s.n, 0) AS sn,
             coalesce(d.n, 0) AS dn
      FROM s FULL OUTER JOIN d ON """ + " AND ".join(
    f"s.{c} IS NOT DISTINCT FROM d.{c}" for c in ACCOUNT_COLUMNS) + """)
SELECT account_type, sum(sn)::BIGINT AS source_rows, sum(dn)::BIGINT AS dest_rows,
       sum(sn) = sum(dn) AS counts_match, NOT bool_or(sn <> dn) AS content_match
FROM j GROUP BY account_type
"""
