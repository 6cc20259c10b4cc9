"""Running several checks over one table as a single job.

All row checks become ``count_if`` terms of **one** aggregate, so Catalyst plans
a single scan with a map-side partial aggregate; only one partial row per task
is shuffled. Key checks (uniqueness, relationships) each add their own
pre-aggregated shuffle. The result has one row per check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.checks import CustomCheck, KeyCheck, RowCheck

RESULT_COLUMNS = ["check_name", "dimension", "severity", "n_rows", "n_failed", "passed"]


def _resolve(df: DataFrame, checks: Sequence) -> list[RowCheck | KeyCheck]:
    out = []
    for c in checks:
        out.append(c.resolve(df) if isinstance(c, CustomCheck) else c)
    names = [c.name for c in out]
    if len(set(names)) != len(names):
        raise ValueError(f"check names must be unique: {names}")
    return out


def run_suite(df: DataFrame, checks: Sequence) -> DataFrame:
    """Evaluate ``checks`` on ``df``; one result row per check, in no particular order.

    ``passed`` is ``n_failed = 0`` and never NULL. An empty table passes every check.
    """
    resolved = _resolve(df, checks)
    row_checks = [c for c in resolved if isinstance(c, RowCheck)]
    key_checks = [c for c in resolved if isinstance(c, KeyCheck)]
    parts: list[DataFrame] = []

    if row_checks:
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for i, c in enumerate(row_checks):
            aggs.append(F.count_if(F.coalesce(c.failing(df), F.lit(False))).alias(f"f{i}"))
        counted = df.agg(*aggs)
        rows = F.array(*[
            F.struct(
                F.lit(c.name).alias("check_name"),
                F.lit(c.dimension).alias("dimension"),
                F.lit(c.severity).alias("severity"),
                F.col("n_rows").cast("long").alias("n_rows"),
                F.col(f"f{i}").cast("long").alias("n_failed"),
            )
            for i, c in enumerate(row_checks)
        ])
        parts.append(counted.select(F.inline(rows)))

    for c in key_checks:
        parts.append(
            c.counts(df).select(
                F.lit(c.name).alias("check_name"),
                F.lit(c.dimension).alias("dimension"),
                F.lit(c.severity).alias("severity"),
                F.col("n_rows").cast("long").alias("n_rows"),
                F.col("n_failed").cast("long").alias("n_failed"),
            )
        )

    if not parts:
        raise ValueError("a suite needs at least one check")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("n_failed") == 0)


def blocking_failures(results: DataFrame) -> DataFrame:
    """Result rows that block a publish: failed checks of severity ERROR."""
    return results.where((F.col("severity") == "ERROR") & ~F.col("passed"))
