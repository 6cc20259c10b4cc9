"""Checks: named assertions on one table.

A check has a name, a quality dimension and a severity (``ERROR`` blocks a
publish, ``WARN`` does not). Two kinds exist:

* a **row check** marks each failing row with a boolean expression; all row
  checks of a suite are evaluated together in one aggregate, so the table is
  scanned once for all of them;
* a **key check** needs a shuffle (repeated keys, missing parents). It is
  computed from keys pre-aggregated on the map side, so one hot key costs one
  partial count per partition, not one task holding all its rows.

Every check also exposes its violations: the offending rows, never collected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.values import is_missing, matches_whole

ERROR = "ERROR"
WARN = "WARN"


@dataclass(frozen=True)
class RowCheck:
    """A check whose failing rows are picked out by a boolean expression."""

    name: str
    dimension: str
    severity: str
    failing: Callable[[DataFrame], Column]
    detail: Callable[[DataFrame], Column] | None = None

    def violations(self, df: DataFrame) -> DataFrame:
        cond = F.coalesce(self.failing(df), F.lit(False))
        out = df.where(cond)
        if self.detail is not None:
            out = out.withColumn("detail", self.detail(df))
        return out


@dataclass(frozen=True)
class KeyCheck:
    """A check that needs a shuffle on keys.

    ``counts(df)`` returns one row with ``n_rows`` and ``n_failed``;
    ``offenders(df)`` returns the violating rows or keys.
    """

    name: str
    dimension: str
    severity: str
    counts: Callable[[DataFrame], DataFrame]
    offenders: Callable[[DataFrame], DataFrame]

    def violations(self, df: DataFrame) -> DataFrame:
        return self.offenders(df)




def _dtype(df: DataFrame, column: str):
    return df.schema[column].dataType


def not_null(column: str, name: str | None = None, dimension: str = "completeness",
             severity: str = ERROR) -> RowCheck:
    """Fails rows whose value is missing: NULL, or NaN in a float column."""
    return RowCheck(
        name or f"{column}_not_null",
        dimension,
        severity,
        lambda df: is_missing(F.col(column), _dtype(df, column)),
    )


def accepted_values(column: str, values: Sequence, name: str | None = None,
                    dimension: str = "validity", severity: str = ERROR) -> RowCheck:
    """Fails rows whose non-NULL value is outside ``values`` (exact comparison).

    NULL values pass here; a not-null check covers them.
    """
    allowed = list(values)
    if any(v is None for v in allowed):
        raise ValueError("an allowed set may not contain NULL: x NOT IN (a, NULL) is never true")
    return RowCheck(
        name or f"{column}_in_set",
        dimension,
        severity,
        lambda df: F.col(column).isNotNull() & ~F.col(column).isin(allowed),
    )


def matches_format(column: str, pattern: str, name: str | None = None,
                   dimension: str = "validity", severity: str = ERROR) -> RowCheck:
    """Fails rows whose non-NULL string does not match ``pattern`` as a whole."""
    return RowCheck(
        name or f"{column}_format",
        dimension,
        severity,
        lambda df: F.col(column).isNotNull() & ~matches_whole(F.col(column), pattern),
    )


def missing_fields(df: DataFrame, required: Sequence[str]) -> Column:
    """Array of the names of the required fields that are missing, in the given order."""
    flags = [F.when(is_missing(F.col(c), _dtype(df, c)), F.lit(c)) for c in required]
    return F.array_compact(F.array(*flags))


def complete_records(required: Sequence[str], name: str = "complete_record",
                     dimension: str = "completeness", severity: str = ERROR) -> RowCheck:
    """Fails rows lacking any required field; violations name the missing fields."""
    req = list(required)

    def failing(df: DataFrame) -> Column:
        out = F.lit(False)
        for c in req:
            out = out | is_missing(F.col(c), _dtype(df, c))
        return out

    return RowCheck(name, dimension, severity, failing,
                    detail=lambda df: missing_fields(df, req))


def unique(columns: Sequence[str] | str, name: str | None = None,
           dimension: str = "uniqueness", severity: str = ERROR) -> KeyCheck:
    """Fails rows whose non-NULL key occurs more than once.

    ``n_failed`` counts rows in repeated groups; rows with a NULL key part are
    skipped (left to a not-null check) but still count in ``n_rows``.
    """
    keys = [columns] if isinstance(columns, str) else list(columns)
    label = name or f"{'_'.join(keys)}_unique"

    def key_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    def counts(df: DataFrame) -> DataFrame:
        present = F.lit(True)
        for k in keys:
            present = present & F.col(k).isNotNull()
        return key_counts(df).agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce(F.sum(F.when(present & (F.col("n") > 1), F.col("n"))), F.lit(0))
            .cast("long").alias("n_failed"),
        )

    def offenders(df: DataFrame) -> DataFrame:
        present = F.lit(True)
        for k in keys:
            present = present & F.col(k).isNotNull()
        return key_counts(df.where(present)).where(F.col("n") > 1).withColumnRenamed("n", "n_rows")

    return KeyCheck(label, dimension, severity, counts, offenders)


def relationships(column: str, parent: DataFrame, parent_column: str, name: str | None = None,
                  dimension: str = "consistency", severity: str = ERROR) -> KeyCheck:
    """Fails rows whose non-NULL value has no equal key in ``parent``.

    The child side is first counted per key, so the join moves one row per
    distinct key; the parent side is reduced to its distinct keys.
    """
    label = name or f"{column}_relationships"
    parent_keys = (
        parent.select(F.col(parent_column).alias("_parent_key"))
        .where(F.col("_parent_key").isNotNull())
        .distinct()
        .withColumn("_has_parent", F.lit(True))
    )

    def counts(df: DataFrame) -> DataFrame:
        per_key = df.groupBy(F.col(column).alias("_child_key")).agg(F.count(F.lit(1)).alias("n"))
        joined = per_key.join(parent_keys, per_key["_child_key"] == parent_keys["_parent_key"], "left")
        orphan = F.col("_child_key").isNotNull() & F.col("_has_parent").isNull()
        return joined.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("n_failed"),
        )

    def offenders(df: DataFrame) -> DataFrame:
        child = df.where(F.col(column).isNotNull())
        return child.join(parent_keys, child[column] == parent_keys["_parent_key"], "left_anti")

    return KeyCheck(label, dimension, severity, counts, offenders)


def custom_check(name: str, fn: Callable[[DataFrame], Column | DataFrame],
                 dimension: str = "validity", severity: str = ERROR) -> "CustomCheck":
    """A user-written check.

    ``fn(df)`` returns either a boolean ``Column`` that is true on failing rows
    (a row check, evaluated in the suite's shared scan) or a DataFrame of
    violating rows (counted in its own plan).
    """
    return CustomCheck(name, dimension, severity, fn)


def pair_counts(n_rows: DataFrame, n_failed: DataFrame) -> DataFrame:
    """Put two single-row counts side by side with an equi-join on a constant key."""
    left = n_rows.withColumn("_k", F.lit(0))
    right = n_failed.withColumn("_k", F.lit(0))
    return left.join(right, "_k").drop("_k")


@dataclass(frozen=True)
class CustomCheck:
    name: str
    dimension: str
    severity: str
    fn: Callable[[DataFrame], Column | DataFrame] = field(repr=False)

    def resolve(self, df: DataFrame) -> RowCheck | KeyCheck:
        out = self.fn(df)
        if isinstance(out, Column):
            return RowCheck(self.name, self.dimension, self.severity, lambda _df, c=out: c)
        return KeyCheck(
            self.name,
            self.dimension,
            self.severity,
            lambda d, v=out: pair_counts(
                d.agg(F.count(F.lit(1)).alias("n_rows")),
                v.agg(F.count(F.lit(1)).alias("n_failed")),
            ),
            lambda _d, v=out: v,
        )

    def violations(self, df: DataFrame) -> DataFrame:
        return self.resolve(df).violations(df)
