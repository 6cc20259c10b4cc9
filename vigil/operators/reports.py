"""Reports over the history of check results: health, scorecards, alerts and flakiness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.times import utc_date
from vigil.operators.ordered import with_previous


def latest_results(history: DataFrame, keys: Sequence[str] = ("asset_key", "check_name"),
                   ts: str = "evaluated_at", tiebreak: str = "evaluation_id") -> DataFrame:
    """The latest result of each check: greatest ``ts``, ties broken by greatest ``tiebreak``.

    Uses ``max`` over a struct, a map-side-combinable aggregate, so no sort
    of a check's whole history is needed.
    """
    keys = list(keys)
    latest = history.groupBy(*keys).agg(
        F.max(F.struct(F.col(ts).alias("ts"), F.col(tiebreak).alias("tb"),
                       F.col("passed").alias("passed"), F.col("severity").alias("severity"))).alias("_l")
    )
    return latest.select(
        *keys,
        F.col("_l.ts").alias(ts),
        F.col("_l.tb").alias(tiebreak),
        F.col("_l.passed").alias("passed"),
        F.col("_l.severity").alias("severity"),
    )


def asset_health(history: DataFrame, registry: DataFrame, key: str = "asset_key") -> DataFrame:
    """Current status of every asset from the latest result of each of its checks.

    ``failing`` if a latest ERROR result failed, ``warning`` if a latest WARN
    result failed, ``healthy`` if it has results, ``unchecked`` otherwise. Assets
    of the registry come first (``registered`` true), plus assets only seen in
    the history (``registered`` false).
    """
    latest = latest_results(history, (key, "check_name"))
    failed = ~F.col("passed")
    per_asset = latest.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_checks"),
        F.count_if(failed).alias("n_failing"),
        F.max(failed & (F.col("severity") == "ERROR")).alias("_err"),
        F.max(failed & (F.col("severity") == "WARN")).alias("_warn"),
        F.max("evaluated_at").alias("last_evaluated_at"),
    )
    reg = registry.select(key).distinct().withColumn("registered", F.lit(True))
    out = reg.join(per_asset, key, "full_outer")
    status = (
        F.when(F.col("_err"), F.lit("failing"))
        .when(F.col("_warn"), F.lit("warning"))
        .when(F.col("n_checks").isNotNull(), F.lit("healthy"))
        .otherwise(F.lit("unchecked"))
    )
    return out.select(
        key,
        status.alias("status"),
        F.coalesce(F.col("n_checks"), F.lit(0)).cast("long").alias("n_checks"),
        F.coalesce(F.col("n_failing"), F.lit(0)).cast("long").alias("n_failing"),
        "last_evaluated_at",
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
    )


def with_previous_result(history: DataFrame, keys: Sequence[str] = ("asset_key", "check_name"),
                         ts: str = "evaluated_at", tiebreak: str = "evaluation_id") -> DataFrame:
    """Add ``prev_passed``: the verdict of the check's previous result (NULL for the first)."""
    return with_previous(history, list(keys), [ts, tiebreak], ["passed"])


def alert_transitions(history: DataFrame) -> DataFrame:
    """Alert rows: ``failing`` when a check starts failing, ``recovered`` when it passes again.

    A first result alerts only when it fails; repeated failures alert once.
    """
    d = with_previous_result(history)
    alert = (
        F.when(~F.col("passed") & F.coalesce(F.col("prev_passed"), F.lit(True)), F.lit("failing"))
        .when(F.col("passed") & (F.col("prev_passed") == F.lit(False)), F.lit("recovered"))
    )
    return d.withColumn("alert", alert).where(F.col("alert").isNotNull()).select(
        "evaluation_id", "asset_key", "check_name", "alert", "evaluated_at", "severity"
    )


def flakiness(history: DataFrame) -> DataFrame:
    """Per check: results, verdict flips between consecutive results, flip rate and fail share."""
    d = with_previous_result(history)
    flip = F.col("prev_passed").isNotNull() & (F.col("prev_passed") != F.col("passed"))
    per = d.groupBy("asset_key", "check_name").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.count_if(flip).alias("n_flips"),
        F.count_if(~F.col("passed")).alias("_n_failed"),
    )
    return per.select(
        "asset_key", "check_name", "n_results", "n_flips",
        F.try_divide(F.col("n_flips").cast("double"), (F.col("n_results") - 1).cast("double"))
        .alias("flip_rate"),
        (F.col("_n_failed") / F.col("n_results")).alias("fail_share"),
    )


def scorecard(history: DataFrame) -> DataFrame:
    """Pass rates per asset and dimension, with per-asset subtotals and a grand total.

    An untagged result is reported under the dimension ``untagged``, so a NULL
    dimension in the output always marks a subtotal.
    """
    d = history.withColumn("_dim", F.coalesce(F.col("dimension"), F.lit("untagged")))
    out = d.rollup("asset_key", "_dim").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.count_if(F.col("passed")).alias("n_passed"),
    )
    return out.select(
        "asset_key",
        F.col("_dim").alias("dimension"),
        "n_results",
        "n_passed",
        (F.col("n_passed") / F.col("n_results")).alias("pass_rate"),
    )


def daily_trend(history: DataFrame) -> DataFrame:
    """Daily pass rate of results per dimension."""
    d = history.select(
        utc_date(F.col("evaluated_at")).alias("day"),
        F.coalesce(F.col("dimension"), F.lit("untagged")).alias("dimension"),
        "passed",
    )
    out = d.groupBy("day", "dimension").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.count_if(~F.col("passed")).alias("n_failed_results"),
    )
    return out.withColumn(
        "pass_rate", (F.col("n_results") - F.col("n_failed_results")) / F.col("n_results")
    )
