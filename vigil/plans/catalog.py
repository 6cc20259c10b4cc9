"""Catalog jobs: the platform's column contract, table profiles and bounded-memory estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.times import utc_date
from vigil.operators.contract import run_contract, suggest_contract
from vigil.operators.profile import profile_tables
from vigil.plans.common import append_history, open_tables, settle
from vigil.session import input_tag, workspace
from vigil.sources.writers import publish

REGISTRY_KEY = {"relationships": {"to": "asset_registry", "field": "asset_key"}}

# The platform's declared contract: table -> column -> tests.
PLATFORM_CONTRACT = {
    "asset_registry": {"asset_key": ["not_null", "unique"]},
    "asset_lineage": {"parent_key": [REGISTRY_KEY], "child_key": [REGISTRY_KEY]},
    "materializations": {"asset_key": ["not_null", REGISTRY_KEY]},
    "check_history": {"asset_key": [REGISTRY_KEY], "evaluation_id": ["not_null", "unique"]},
}

PROFILED_TABLES = ["account_records", "api_payloads", "driver_pings", "materializations"]


def catalog_contract(spark: SparkSession, root: str) -> DataFrame:
    """Run the platform contract; one verdict per (table, column, test), recorded in the history."""
    t = open_tables(spark, root)
    tables = {name: t[name] for name in PLATFORM_CONTRACT}
    results = settle(run_contract(tables, PLATFORM_CONTRACT))
    hist = results.select(
        F.concat_ws(".", "table_name", "column_name", "test").alias("check_name"),
        F.when(F.col("test") == "not_null", "completeness")
        .when(F.col("test") == "unique", "uniqueness").otherwise("consistency").alias("dimension"),
        F.lit("ERROR").alias("severity"), "n_rows", "n_failed", "passed",
    )
    append_history(hist, "platform_contract")
    return results


def table_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per column of four tables: type, rows, NULLs, NaNs, exact distinct values and range."""
    t = open_tables(spark, root)
    return profile_tables({n: t[n] for n in PROFILED_TABLES}, exact=True)


def approx_table_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The same profile with HLL sketch distinct estimates (about 0.8% relative standard error)."""
    t = open_tables(spark, root)
    return profile_tables({n: t[n] for n in PROFILED_TABLES}, exact=False)


def busiest_assets_approx(spark: SparkSession, root: str, top: int = 10, lg_k: int = 17) -> DataFrame:
    """The ``top`` assets with the most distinct update events.

    Each asset has one sketch of its event ids, which passes over events that were
    delivered twice and has 2^``lg_k`` bytes at most (a standard error of 0.3%);
    only sketches are shuffled. The top rows are kept with a bounded heap.
    """
    m = open_tables(spark, root)["materializations"].select("asset_key", "event_id")
    counts = m.groupBy("asset_key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("event_id", lg_k)).cast("double").alias("n_events_est"))
    return counts.orderBy(F.col("n_events_est").desc(), F.col("asset_key")).limit(top)


def daily_distinct_runs_approx(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Per day, an estimate of distinct run ids (a fixed-size HLL sketch) and the exact row count."""
    m = open_tables(spark, root)["materializations"]
    d = m.where(F.col("updated_at").isNotNull() & F.col("run_id").isNotNull())
    return d.groupBy(utc_date(F.col("updated_at")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("run_id", lg_k)).cast("double").alias("n_runs_est"),
        F.count(F.lit(1)).alias("n_rows"),
    )


DRAFTED_TABLES = ["account_records", "asset_registry", "check_history", "driver_pings", "materializations"]


def contract_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """A first column contract for five tables, drafted from the data: every test in it passes today."""
    t = open_tables(spark, root)
    return suggest_contract(spark, {name: t[name] for name in DRAFTED_TABLES})


def search_terms(text: str) -> Column:
    """The words of a text in lower case: runs of letters and decimal digits of any script."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def catalog_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Which assets mention a word in their key or description; replaces the published index when complete."""
    t = open_tables(spark, root)
    assets = t["asset_registry"].select("asset_key", "description")
    words = assets.select("asset_key", F.explode(search_terms("asset_key")).alias("term"), F.lit(1).alias("in_key")).unionByName(
        assets.select("asset_key", F.explode(search_terms("description")).alias("term"), F.lit(0).alias("in_key")))
    found = words.groupBy("term", "asset_key").agg(
        F.sum("in_key").alias("n_in_key"), F.sum(1 - F.col("in_key")).alias("n_in_description"))
    index = found.join(found.groupBy("term").agg(F.count(F.lit(1)).alias("n_assets")), "term")
    return publish(index, workspace(spark, "search_index", input_tag(t.path("asset_registry"))))


# --- reference SQL (DuckDB) ------------------------------------------------------------------

SEARCH_INDEX_SQL = r"""
WITH w AS (SELECT asset_key, unnest(regexp_extract_all(asset_key, '[\p{L}\p{Nd}]+')) AS term, 1 AS k FROM asset_registry
           UNION ALL
           SELECT asset_key, unnest(regexp_extract_all(description, '[\p{L}\p{Nd}]+')), 0 FROM asset_registry)
SELECT lower(term) AS term, asset_key, sum(k)::BIGINT, sum(1 - k)::BIGINT, count(*) OVER (PARTITION BY lower(term))
FROM w GROUP BY lower(term), asset_key
"""
