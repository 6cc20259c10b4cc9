"""Reconciling the internal ledger (``ledger_entries``) with the public chain (``chain_transfers``).

Amounts are DECIMAL(38,8) and are summed exactly. Four exchange wallets take
part in a large share of transfers; every per-wallet total is aggregated on
the map side first, so those wallets add partial sums, not rows, to shuffles.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.times import utc_date
from vigil.operators import checks as C
from vigil.operators.compare import net_flows, numeric_accuracy, reconcile_totals
from vigil.operators.ordered import sequence_gaps
from vigil.plans.common import append_history, open_tables, settle
from vigil.session import cut_lineage

DEC = "decimal(38,8)"


def zero() -> F.Column:
    return F.lit(0).cast(DEC)


def exact_minus(a: F.Column, b: F.Column) -> F.Column:
    """``a - b`` for DECIMAL(38,8) without losing the eighth decimal place.

    Subtracting two DECIMAL(38,8) values would need 39 digits, so Spark would
    drop a digit of scale; narrowing the operands to 37 digits keeps the scale.
    """
    return (a.cast("decimal(37,8)") - b.cast("decimal(37,8)")).cast(DEC)

DRIFT_LAST_DAY = _dt.date(2026, 12, 1)


def ledger_flows(ledger: DataFrame, *extra) -> DataFrame:
    return net_flows(ledger, "sender", "receiver", "symbol", "amount", extra)


def chain_flows(chain: DataFrame, *extra) -> DataFrame:
    return net_flows(chain, "from_address", "to_address", "symbol", "amount", extra)


def net_balance_mismatches(ledger: DataFrame, chain: DataFrame) -> DataFrame:
    """(wallet, symbol) whose ledger net balance differs from the chain's."""
    return compare_net_balances(ledger_flows(ledger), chain_flows(chain))


def compare_net_balances(ledger: DataFrame, chain: DataFrame) -> DataFrame:
    """(wallet, symbol) whose amounts in ``ledger`` and ``chain`` (signed flows, or totals of them) add up differently."""
    totals = reconcile_totals(ledger, chain, ["wallet", "symbol"],
                              "ledger_net", "chain_net", zero=zero())
    totals = totals.select(
        "wallet", "symbol", F.col("ledger_net").cast(DEC).alias("ledger_net"),
        F.col("chain_net").cast(DEC).alias("chain_net"),
    )
    return totals.where(F.col("ledger_net") != F.col("chain_net")).withColumn(
        "difference", exact_minus(F.col("ledger_net"), F.col("chain_net"))
    )


def ledger_chain_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every (wallet, token) whose ledger net balance differs from the chain; the count is recorded."""
    t = open_tables(spark, root)
    mismatches = cut_lineage(net_balance_mismatches(t["ledger_entries"], t["chain_transfers"]))
    summary = settle(mismatches.agg(F.count(F.lit(1)).cast("long").alias("n_failed")).select(
        F.lit("net_balance_matches_chain").alias("check_name"), F.lit("accuracy").alias("dimension"),
        F.lit("ERROR").alias("severity"), "n_failed", (F.col("n_failed") == 0).alias("passed"),
    ))
    append_history(summary, "ledger_entries")
    return mismatches


def transfer_sequence_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes in the numbered transfers between each ordered (sender, receiver) pair."""
    ledger = open_tables(spark, root)["ledger_entries"].select("sender", "receiver", "seq")
    return sequence_gaps(ledger, ["sender", "receiver"], "seq")


def _chain_transfer_totals(chain: DataFrame) -> DataFrame:
    return chain.groupBy("tx_hash", "from_address", "to_address", "symbol").agg(
        F.sum("amount").cast(DEC).alias("chain_amount"), F.min("block_time").alias("block_time")
    )


def ledger_missing_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Transfers on the chain that never arrived in the ledger."""
    t = open_tables(spark, root)
    expected = _chain_transfer_totals(t["chain_transfers"]).select(
        "tx_hash", F.col("from_address").alias("sender"), F.col("to_address").alias("receiver"),
        "symbol", "chain_amount", "block_time",
    )
    present = t["ledger_entries"].where(F.col("tx_hash").isNotNull()).select(
        "tx_hash", "sender", "receiver", "symbol"
    ).distinct()
    return expected.join(present, ["tx_hash", "sender", "receiver", "symbol"], "left_anti")


def ledger_amount_accuracy(spark: SparkSession, root: str, tolerance: str = "0.00000100") -> DataFrame:
    """Postings whose amount is further than ``tolerance`` from the chain amount of the same transfer."""
    t = open_tables(spark, root)
    truth = _chain_transfer_totals(t["chain_transfers"]).select(
        "tx_hash", F.col("from_address").alias("sender"), F.col("to_address").alias("receiver"),
        "symbol", "chain_amount",
    )
    ledger = t["ledger_entries"].where(F.col("tx_hash").isNotNull()).select(
        "entry_id", "tx_hash", "sender", "receiver", "symbol", "amount"
    )
    far = numeric_accuracy(ledger, truth.withColumnRenamed("chain_amount", "amount"),
                           ["tx_hash", "sender", "receiver", "symbol"], "amount", tolerance)
    return far.select("entry_id", "tx_hash", F.col("amount").cast(DEC).alias("ledger_amount"),
                      F.col("expected").alias("chain_amount"), F.col("abs_difference").cast(DEC).alias("abs_difference"))


def ledger_duplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    """Transfers posted more than once: repeated (sender, receiver, seq)."""
    ledger = open_tables(spark, root)["ledger_entries"]
    return ledger.groupBy("sender", "receiver", "seq").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_list("entry_id")).alias("entry_ids"),
        F.min("posted_at").alias("first_posted_at"),
        F.max("posted_at").alias("last_posted_at"),
    ).where(F.col("n_rows") > 1)


def ledger_orphan_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings without a transaction hash, or whose hash is not on the chain."""
    t = open_tables(spark, root)
    ledger = t["ledger_entries"].select("entry_id", "tx_hash")
    unlinked = ledger.where(F.col("tx_hash").isNull()).withColumn("reason", F.lit("unlinked"))
    known = t["chain_transfers"].select("tx_hash").distinct()
    check = C.relationships("tx_hash", known, "tx_hash")
    unknown = check.violations(ledger).select("entry_id", "tx_hash").withColumn(
        "reason", F.lit("unknown_tx")
    )
    return unlinked.unionByName(unknown)


def ledger_daily_totals_check(spark: SparkSession, root: str) -> DataFrame:
    """Per token and day, transfer counts and totals of the ledger against the chain."""
    t = open_tables(spark, root)
    led = t["ledger_entries"].groupBy(
        "symbol", utc_date(F.col("posted_at")).alias("day")
    ).agg(F.count(F.lit(1)).alias("ledger_count"), F.sum("amount").alias("ledger_amount"))
    ch = t["chain_transfers"].groupBy(
        "symbol", utc_date(F.col("block_time")).alias("day")
    ).agg(F.count(F.lit(1)).alias("chain_count"), F.sum("amount").alias("chain_amount"))
    j = led.join(ch, ["symbol", "day"], "full_outer")
    out = j.select(
        "symbol", "day",
        F.coalesce(F.col("ledger_count"), F.lit(0)).cast("long").alias("ledger_count"),
        F.coalesce(F.col("chain_count"), F.lit(0)).cast("long").alias("chain_count"),
        F.coalesce(F.col("ledger_amount"), zero()).cast(DEC).alias("ledger_amount"),
        F.coalesce(F.col("chain_amount"), zero()).cast(DEC).alias("chain_amount"),
    )
    return out.withColumn("counts_match", F.col("ledger_count") == F.col("chain_count")).withColumn(
        "amounts_match", F.col("ledger_amount") == F.col("chain_amount")
    )


def daily_balance_drift(spark: SparkSession, root: str, last_day: _dt.date = DRIFT_LAST_DAY) -> DataFrame:
    """Cumulative ledger-minus-chain net balance per wallet, token and day, where not zero.

    Daily net differences are computed per (wallet, token, day); a calendar
    from each pair's first active day to ``last_day`` fills quiet days, and a
    running sum over each pair's days gives the drift. The window holds one
    row per day of one pair, so its size is bounded by the calendar.
    """
    t = open_tables(spark, root)
    led = ledger_flows(t["ledger_entries"], utc_date(F.col("posted_at")).alias("day"))
    ch = chain_flows(t["chain_transfers"], utc_date(F.col("block_time")).alias("day"))
    ch = ch.withColumn("amount", -F.col("amount"))
    daily = led.unionAll(ch).groupBy("wallet", "symbol", "day").agg(F.sum("amount").alias("delta"))
    first = daily.groupBy("wallet", "symbol").agg(F.min("day").alias("first_day"))
    calendar = first.where(F.col("first_day") <= F.lit(last_day)).select(
        "wallet", "symbol",
        F.explode(F.sequence(F.col("first_day"), F.lit(last_day))).alias("day"),
    )
    grid = calendar.join(daily, ["wallet", "symbol", "day"], "left")
    w = Window.partitionBy("wallet", "symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    drift = grid.withColumn("drift", F.sum(F.coalesce(F.col("delta"), zero())).over(w).cast(DEC))
    return drift.where(F.col("drift") != 0).select("wallet", "symbol", "day", "drift")


NET_BALANCE_MISMATCHES_SQL = """
WITH f AS (
  SELECT receiver AS wallet, symbol, amount AS l, 0::DECIMAL(38,8) AS c FROM ledger_entries
  UNION ALL SELECT sender, symbol, -amount, 0 FROM ledger_entries
  UNION ALL SELECT to_address, symbol, 0, amount FROM chain_transfers
  UNION ALL SELECT from_address, symbol, 0, -amount FROM chain_transfers),
s AS (SELECT wallet, symbol, sum(l)::DECIMAL(38,8) AS ledger_net, sum(c)::DECIMAL(38,8) AS chain_net
      FROM f GROUP BY wallet, symbol)
SELECT wallet, symbol, ledger_net, chain_net, (ledger_net - chain_net)::DECIMAL(38,8) AS difference
FROM s WHERE ledger_net <> chain_net
"""

TRANSFER_SEQUENCE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT sender, receiver, seq FROM ledger_entries
           WHERE sender IS NOT NULL AND receiver IS NOT NULL AND seq IS NOT NULL),
p AS (SELECT *, lag(seq) OVER (PARTITION BY sender, receiver ORDER BY seq) AS prev FROM d)
SELECT sender, receiver, (prev + 1)::BIGINT AS gap_start, (seq - 1)::BIGINT AS gap_end
FROM p WHERE prev IS NOT NULL AND seq > prev + 1
"""

LEDGER_MISSING_TRANSFERS_SQL = """
WITH e AS (SELECT tx_hash, from_address AS sender, to_address AS receiver, symbol,
                  sum(amount)::DECIMAL(38,8) AS chain_amount, min(block_time) AS block_time
           FROM chain_transfers GROUP BY ALL)
SELECT * FROM e WHERE NOT EXISTS (
  SELECT 1 FROM ledger_entries l WHERE l.tx_hash = e.tx_hash AND l.sender = e.sender
    AND l.receiver = e.receiver AND l.symbol = e.symbol)
"""

LEDGER_AMOUNT_ACCURACY_SQL = """
WITH e AS (SELECT tx_hash, from_address AS sender, to_address AS receiver, symbol,
                  sum(amount)::DECIMAL(38,8) AS chain_amount FROM chain_transfers GROUP BY ALL)
SELECT l.entry_id, l.tx_hash, l.amount::DECIMAL(38,8) AS ledger_amount, e.chain_amount,
       abs(l.amount - e.chain_amount)::DECIMAL(38,8) AS abs_difference
FROM ledger_entries l JOIN e USING (tx_hash, sender, receiver, symbol)
WHERE abs(l.amount - e.chain_amount) > 0.00000100
"""

LEDGER_DUPLICATE_POSTINGS_SQL = """
SELECT sender, receiver, seq, count(*)::BIGINT AS n_rows, list_sort(list(entry_id)) AS entry_ids,
       min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at
FROM ledger_entries GROUP BY sender, receiver, seq HAVING count(*) > 1
"""

LEDGER_ORPHAN_POSTINGS_SQL = """
SELECT entry_id, tx_hash, CASE WHEN tx_hash IS NULL THEN 'unlinked' ELSE 'unknown_tx' END AS reason
FROM ledger_entries l
WHERE tx_hash IS NULL OR NOT EXISTS (SELECT 1 FROM chain_transfers c WHERE c.tx_hash = l.tx_hash)
"""

LEDGER_DAILY_TOTALS_SQL = """
WITH l AS (SELECT symbol, CAST(posted_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
                  sum(amount) AS a FROM ledger_entries GROUP BY ALL),
c AS (SELECT symbol, CAST(block_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
             sum(amount) AS a FROM chain_transfers GROUP BY ALL)
SELECT coalesce(l.symbol, c.symbol) AS symbol, coalesce(l.day, c.day) AS day,
       coalesce(l.n, 0)::BIGINT AS ledger_count, coalesce(c.n, 0)::BIGINT AS chain_count,
       coalesce(l.a, 0)::DECIMAL(38,8) AS ledger_amount, coalesce(c.a, 0)::DECIMAL(38,8) AS chain_amount,
       coalesce(l.n, 0) = coalesce(c.n, 0) AS counts_match,
       coalesce(l.a, 0) = coalesce(c.a, 0) AS amounts_match
FROM l FULL OUTER JOIN c ON l.symbol = c.symbol AND l.day = c.day
"""

DAILY_BALANCE_DRIFT_SQL = """
WITH f AS (
  SELECT receiver AS wallet, symbol, CAST(posted_at AT TIME ZONE 'UTC' AS DATE) AS day, amount AS d FROM ledger_entries
  UNION ALL SELECT sender, symbol, CAST(posted_at AT TIME ZONE 'UTC' AS DATE), -amount FROM ledger_entries
  UNION ALL SELECT to_address, symbol, CAST(block_time AT TIME ZONE 'UTC' AS DATE), -amount FROM chain_transfers
  UNION ALL SELECT from_address, symbol, CAST(block_time AT TIME ZONE 'UTC' AS DATE), amount FROM chain_transfers),
daily AS (SELECT wallet, symbol, day, sum(d) AS delta FROM f GROUP BY ALL),
firsts AS (SELECT wallet, symbol, min(day) AS first_day FROM daily GROUP BY ALL),
cal AS (SELECT wallet, symbol, CAST(g AS DATE) AS day FROM firsts,
        generate_series(CAST(first_day AS TIMESTAMP), TIMESTAMP '2026-12-01', INTERVAL 1 DAY) t(g)),
grid AS (SELECT cal.wallet, cal.symbol, cal.day, coalesce(daily.delta, 0) AS delta
         FROM cal LEFT JOIN daily USING (wallet, symbol, day)),
run AS (SELECT wallet, symbol, day,
               (sum(delta) OVER (PARTITION BY wallet, symbol ORDER BY day))::DECIMAL(38,8) AS drift FROM grid)
SELECT * FROM run WHERE drift <> 0
"""
