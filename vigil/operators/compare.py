"""Comparing a table with a copy or a source of truth.

Comparisons are equi-joins on keys. Repeated identical rows are first counted
per distinct row, so a key with many identical copies moves as one row with a
count; NULLs compare equal to NULLs through null-safe equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_safe_join_cond(left: DataFrame, right: DataFrame, cols: Sequence[str],
                        right_prefix: str = "") -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[right_prefix + c])
    return cond


def replica_diff(source: DataFrame, replica: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Classify every key whose rows differ between ``source`` (unique keys) and ``replica``.

    ``missing``: only in the source; ``extra``: only in the replica;
    ``changed``: some replica row differs from the source row; ``duplicate``:
    all replica rows equal the source row but there are several.
    ``changed_columns`` lists the differing columns in the order given.

    Replica rows are first collapsed to (row, copies); they then look up their
    source row with a left join (a key with many replica rows is split by
    adaptive skew handling) and are folded per key with a partial aggregate.
    Missing keys come from an anti join of source keys with replica keys.
    """
    cols = list(columns)
    rep = replica.groupBy(key, *cols).agg(F.count(F.lit(1)).alias("_copies"))
    src = source.select(key, *[F.col(c).alias(f"_s_{c}") for c in cols]).withColumn("_in_src", F.lit(True))
    joined = rep.join(src, key, "left")
    diff_flags = [
        F.max(F.coalesce(F.col("_in_src") & ~F.col(c).eqNullSafe(F.col(f"_s_{c}")), F.lit(False)))
        .alias(f"_d_{c}")
        for c in cols
    ]
    per_key = joined.groupBy(key).agg(
        F.sum("_copies").cast("long").alias("n_replica_rows"),
        F.max(F.coalesce(F.col("_in_src"), F.lit(False))).alias("_has_src"),
        *diff_flags,
    )
    any_diff = F.lit(False)
    for c in cols:
        any_diff = any_diff | F.col(f"_d_{c}")
    kind = (
        F.when(~F.col("_has_src"), F.lit("extra"))
        .when(any_diff, F.lit("changed"))
        .when(F.col("n_replica_rows") > 1, F.lit("duplicate"))
    )
    changed = F.array_compact(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in cols]))
    present = per_key.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        key, "kind",
        F.when(F.col("kind") == "changed", changed).otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"),
        "n_replica_rows",
    )
    missing = source.select(key).join(replica.select(key).distinct(), key, "left_anti").select(
        key, F.lit("missing").alias("kind"), F.array().cast("array<string>").alias("changed_columns"),
        F.lit(0).cast("long").alias("n_replica_rows"),
    )
    return present.unionByName(missing)


def multiset_checksum(columns: Sequence[str]) -> list[Column]:
    """Aggregates that tell apart groups whose rows differ, in any order: two sums of 64-bit hashes.

    Sums count repeated rows, and the hashes cover which values are missing.
    """
    missing = [F.col(c).isNull() for c in columns]
    return [F.sum(F.xxhash64(F.lit(seed), *missing, *columns).cast("decimal(28,0)")).alias(f"_sum_{seed}") for seed in (1, 2)]


def verify_load(source: DataFrame, destination: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Per group of ``by``: row counts on each side and whether the multisets of rows are equal.

    Each task sends one row per group, its count and a 128-bit checksum of the
    rows, so no row of either table is shuffled.
    """
    sides = []
    for name, table in (("source", source), ("dest", destination)):
        totals = table.groupBy(by).agg(F.count(F.lit(1)).alias("n"), *multiset_checksum(columns))
        sides.append(totals.select(by, F.lit(name).alias("_side"), F.struct("n", "_sum_1", "_sum_2").alias("_total")))
    both = sides[0].unionByName(sides[1]).groupBy(by).agg(*[
        F.max(F.when(F.col("_side") == name, F.col("_total"))).alias(f"_{name}") for name in ("source", "dest")])
    source_rows, dest_rows = (F.coalesce(F.col(f"_{name}.n"), F.lit(0)) for name in ("source", "dest"))
    return both.select(by, source_rows.alias("source_rows"), dest_rows.alias("dest_rows"), (source_rows == dest_rows).alias("counts_match"),
                       F.col("_source").eqNullSafe(F.col("_dest")).alias("content_match"))


def net_flows(df: DataFrame, sender: str, receiver: str, symbol: str, amount: str,
              extra: Sequence[Column] = ()) -> DataFrame:
    """Signed flows per wallet: the receiver gains ``amount``, the sender loses it.

    Returns (wallet, symbol, *extra, amount) with one row per side of each transfer.
    """
    extra = list(extra)
    gain = df.select(F.col(receiver).alias("wallet"), F.col(symbol).alias("symbol"), *extra,
                     F.col(amount).alias("amount"))
    loss = df.select(F.col(sender).alias("wallet"), F.col(symbol).alias("symbol"), *extra,
                     (-F.col(amount)).alias("amount"))
    return gain.unionAll(loss)


def reconcile_totals(left: DataFrame, right: DataFrame, keys: Sequence[str], left_name: str,
                     right_name: str, value: str = "amount", zero: Column | None = None) -> DataFrame:
    """Sum ``value`` per key on each side and put the totals side by side (a missing side is 0).

    Each side is aggregated before the join (map-side combine), so a busy key
    adds one partial sum per task, not its rows, to the shuffle.
    """
    keys = list(keys)
    z = zero if zero is not None else F.lit(0)
    lt = left.groupBy(*keys).agg(F.sum(value).alias(left_name))
    rt = right.groupBy(*keys).agg(F.sum(value).alias(right_name))
    out = lt.join(rt, keys, "full_outer")
    return out.select(*keys, F.coalesce(F.col(left_name), z).alias(left_name),
                      F.coalesce(F.col(right_name), z).alias(right_name))


def missing_records(df: DataFrame, expected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expected keys that never arrived in ``df`` (NULL keys in ``df`` match nothing).

    ``df`` is reduced to its distinct keys before the anti join, so a key that
    arrived many times costs one row.
    """
    keys = list(keys)
    present = df.select(*keys)
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return expected.select(*keys).join(present.distinct(), keys, "left_anti")


def _truth_side(truth: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    return truth.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in columns]).dropDuplicates(list(keys))


def categorical_accuracy(df: DataFrame, truth: DataFrame, keys: Sequence[str],
                         columns: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Values that disagree with the source of truth: one row per (key, column).

    Rows join the truth on ``keys`` (truth keys are unique; rows without truth
    are skipped). Values compare exactly; NULL on one side only differs, NULL
    on both sides agrees. Emits the keys, the ``carry`` columns of ``df``,
    ``column``, ``actual`` and ``expected`` (as text).
    """
    keys, cols, extra = list(keys), list(columns), list(carry)
    j = df.select(*keys, *extra, *cols).join(_truth_side(truth, keys, cols), keys, "inner")
    diffs = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_t_{c}")),
               F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("actual"),
                        F.col(f"_t_{c}").cast("string").alias("expected")))
        for c in cols
    ])
    return j.select(*keys, *extra, F.explode(F.array_compact(diffs)).alias("_d")).select(
        *keys, *extra, "_d.column", "_d.actual", "_d.expected"
    )


def numeric_accuracy(df: DataFrame, truth: DataFrame, keys: Sequence[str], column: str,
                     tolerance) -> DataFrame:
    """Rows whose ``column`` is further than ``tolerance`` from the truth (equal to it passes).

    Adds ``expected`` and ``abs_difference``; rows without truth, or with a
    NULL on either side, are skipped (completeness checks cover them).
    """
    keys = list(keys)
    j = df.join(_truth_side(truth, keys, [column]), keys, "inner")
    kind = df.schema[column].dataType
    if isinstance(kind, T.DecimalType) and kind.precision == 38:
        # The difference of two 38-digit numbers needs 39, for which a decimal place would go.
        kind = T.DecimalType(37, kind.scale)
    diff = F.abs(F.col(column).cast(kind) - F.col(f"_t_{column}").cast(kind))
    return j.withColumn("expected", F.col(f"_t_{column}")).withColumn("abs_difference", diff).where(
        F.col("abs_difference") > F.lit(tolerance).cast(kind)
    ).drop(f"_t_{column}")
