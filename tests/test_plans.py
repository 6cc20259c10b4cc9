"""Plan shapes: no job plans a cross product, a suite's row checks share one scan, scans prune columns."""

import inspect
import os

import pytest

from vigil.operators import checks as C
from vigil.operators.suite import run_suite
from vigil.plans import (
    accounts,
    catalog,
    drivers,
    embeddings,
    ledger,
    payloads,
    platform,
    replica,
    reports,
    shared,
    slides,
)

# Jobs that only read (writers and streams run actions while building their result).
READ_ONLY_MODULES = [accounts, catalog, drivers, embeddings, ledger, payloads, platform, replica, reports,
                     shared, slides]


def jobs():
    out = []
    for mod in READ_ONLY_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out.append((f"{mod.__name__.rsplit('.', 1)[1]}.{name}", fn))
    return out


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", jobs(), ids=[n for n, _ in jobs()])
def test_no_cross_products(spark, sf001, name, job):
    plan = physical_plan(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans a {bad}"


def test_row_checks_share_one_scan_and_prune_columns(spark, sf001):
    accounts_df = spark.read.parquet(os.path.join(sf001, "account_records.parquet"))
    suite = [C.not_null("account_id"), C.not_null("email"),
             C.accepted_values("account_type", ["checking", "savings"])]
    plan = physical_plan(run_suite(accounts_df, suite))
    assert plan.count("FileScan parquet") == 1
    assert "balance" not in plan and "opened_at" not in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = physical_plan(platform.late_arrivals(spark, sf001))
    assert "PushedFilters: [IsNotNull(updated_at)]" in plan
