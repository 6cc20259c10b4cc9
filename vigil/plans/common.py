"""Helpers shared by the ready-made jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from vigil.session import use_utc, workspace
from vigil.sources.results import as_history_rows, now_utc, record_results
from vigil.sources.tables import Tables

# Fixed evaluation time of the monthly reports: the end of the observed month.
MONTH_START = "2026-11-02 00:00:00"
MONTH_END = "2026-12-02 00:00:00"


def open_tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables(spark, root)


def settle(results: DataFrame) -> DataFrame:
    """Evaluate a small verdict table once and return it as an in-memory DataFrame.

    Verdict tables have one row per check or per asset-level test, so they are
    bounded by the number of checks, not by the data. Settling them lets the
    same verdicts drive a gate, a history append and the returned result
    without recomputing the checks.
    """
    rows = results.collect()
    return results.sparkSession.createDataFrame(rows, schema=results.schema)


def history_path(spark: SparkSession) -> str:
    return workspace(spark, "check_results")


def append_history(results: DataFrame, asset: str,
                   evaluated_at: _dt.datetime | None = None,
                   metadata_cols: list[str] | None = None) -> None:
    """Append verdict rows for ``asset`` to the workspace's results history."""
    spark = results.sparkSession
    record_results(
        as_history_rows(results, asset, evaluated_at or now_utc(), metadata_cols),
        history_path(spark),
    )
