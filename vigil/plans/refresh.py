"""The bank's and the ledger's derived tables, rebuilt in lineage order behind their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.refresh import Asset, refresh
from vigil.plans.common import open_tables
from vigil.plans.ledger import DEC, chain_flows, compare_net_balances, ledger_flows
from vigil.session import input_tag, workspace


def _repeated(*keys: str):
    """A check for rows whose ``keys`` occur in more than one row."""

    def check(table: DataFrame) -> DataFrame:
        more = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        return more.select(F.explode(F.sequence(F.lit(1).cast("long"), "n")))

    return check


def _unexpected_types(accounts: DataFrame) -> DataFrame:
    return accounts.where("account_type IS NULL OR account_type NOT IN ('checking', 'savings')")


def lineage_gated_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild branch balances and ledger mismatches from their sources; what fails a check holds back what rests on it."""
    t = open_tables(spark, root)
    dec = F.sum("amount").cast(DEC)
    assets = [
        Asset("accounts", lambda: t["account_records"], check=_unexpected_types),
        Asset("branches", lambda a: a.groupBy("branch_code").agg(F.sum("balance").alias("balance")), ("accounts",)),
        Asset("overdrawn", lambda b: b.where("balance < 0"), ("branches",)),
        Asset("postings", lambda: t["ledger_entries"], check=_repeated("sender", "receiver", "seq")),
        Asset("transfers", lambda: t["chain_transfers"], check=_repeated("tx_hash", "log_index")),
        Asset("balances", lambda c: chain_flows(c).groupBy("wallet", "symbol").agg(dec.alias("chain_net")), ("transfers",)),
        Asset("mismatches", lambda p, b: compare_net_balances(ledger_flows(p), b.withColumnRenamed("chain_net", "amount")),
              ("postings", "balances")),
    ]
    return refresh(spark, assets, workspace(spark, "refreshed", input_tag(root)))


# Reference SQL (DuckDB): the checks' counts decide, parents first.
GATED_REFRESH_SQL = """
WITH n AS (SELECT
  (SELECT count(*) FROM account_records WHERE account_type IS NULL OR account_type NOT IN ('checking', 'savings')) AS a,
  (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM ledger_entries GROUP BY sender, receiver, seq) WHERE c > 1) AS p,
  (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM chain_transfers GROUP BY tx_hash, log_index) WHERE c > 1) AS t),
s(asset, n_failed, held_by) AS (
  SELECT 'accounts', a, [] FROM n
  UNION ALL SELECT 'postings', p, [] FROM n
  UNION ALL SELECT 'transfers', t, [] FROM n
  UNION ALL SELECT 'branches', 0, CASE WHEN a > 0 THEN ['accounts'] ELSE [] END FROM n
  UNION ALL SELECT 'overdrawn', 0, CASE WHEN a > 0 THEN ['branches'] ELSE [] END FROM n
  UNION ALL SELECT 'balances', 0, CASE WHEN t > 0 THEN ['transfers'] ELSE [] END FROM n
  UNION ALL SELECT 'mismatches', 0, list_concat(CASE WHEN t > 0 THEN ['balances'] ELSE [] END,
                                                CASE WHEN p > 0 THEN ['postings'] ELSE [] END) FROM n)
SELECT asset, CASE WHEN len(held_by) > 0 THEN 'held' WHEN n_failed > 0 THEN 'failed' ELSE 'published' END,
       CASE WHEN len(held_by) = 0 THEN n_failed::BIGINT END, held_by::VARCHAR[] FROM s
"""
