"""Order-dependent computations per key that stay balanced when one key is huge.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task, so a key holding a third of the data becomes a third of the job in one
task. Here each key is cut into *buckets* of its ordering value: by default
intervals that follow where the key's rows lie, so that each holds about a
million rows (a quiet key gets one bucket), or blocks of sequence numbers.
Windows run per ``(key, bucket)``, and what crosses a bucket border (the previous row, a row offset, the last
``k`` values) comes from a small per-bucket summary table that has one row
per ``(key, bucket)``. The results are exact; only the amount of work per
task is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.robust import let
from vigil.functions.times import micros

BUCKET = "_bucket"

# Rows a bucket should hold: enough to amortise the per-bucket summary, small
# enough for one task.
TARGET_BUCKET_ROWS = 1_000_000

# Values of a key that are sampled to find where its rows lie.
SAMPLED_VALUES = 256


def with_adaptive_bucket(df: DataFrame, keys: Sequence[str], ts: str, name: str = "_tbucket",
                         target_rows: int = TARGET_BUCKET_ROWS) -> DataFrame:
    """Add ``name``: a bucket of ``ts`` that holds about ``target_rows`` rows of its key.

    A small key is one bucket. A large one is cut at values sampled from it, so a
    burst gets as many buckets as its rows need, and evenly between them when it
    is larger still. The sample is chosen by a hash of the values: computing it
    again, as plans and retries do, gives the same buckets. Rows that share one
    value of ``ts`` stay together.
    """
    keys = list(keys)
    dtype = df.schema[ts].dataType
    us = micros(F.col(ts)) if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)) else F.col(ts).cast("long")
    hashed = F.xxhash64(us)
    parts = df.groupBy(*keys, F.pmod(hashed, F.lit(SAMPLED_VALUES)).alias("_part")).agg(
        F.count(us).alias("_n"), F.min(us).alias("_lo"), F.max(us).alias("_hi"), F.min_by(us, hashed).alias("_value"))
    stats = parts.groupBy(*keys).agg(
        F.sum("_n").alias("_n"), F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"),
        F.array_sort(F.collect_list("_value")).alias("_values"))
    # Every how many sampled values a cut is due, and into how many pieces what lies between is cut.
    every = F.greatest(F.lit(1), F.floor(F.lit(float(target_rows * SAMPLED_VALUES)) / F.col("_n"))).cast("int")
    pieces = F.ceil(F.col("_n") * every / float(target_rows * SAMPLED_VALUES))
    cuts = F.concat(F.array("_lo"), F.filter("_values", lambda _, i: i % every == every - 1), F.array(F.col("_hi") + 1))
    stats = stats.select(*[F.col(k).alias(f"_w_{k}") for k in keys],
                         F.when(F.col("_n") > target_rows, cuts).alias("_cuts"), pieces.alias("_pieces"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & df[k].eqNullSafe(stats[f"_w_{k}"])

    def lower_end(i: Column) -> Column:
        low, high = F.get("_cuts", i - 1), F.get("_cuts", i)
        width = F.greatest(F.lit(1), F.ceil((high - low) / F.col("_pieces")))
        return low + F.floor((us - low) / width) * width

    place = let(F.size(F.filter("_cuts", lambda cut: cut <= us)), lower_end)
    bucket = F.when(us.isNotNull(), F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(place)).cast("long")
    return df.join(stats, cond, "left").withColumn(name, bucket).drop("_cuts", "_pieces", *[f"_w_{k}" for k in keys])


def block_bucket(n: Column | str, width: int = 4096) -> Column:
    """Bucket an integer by blocks of ``width`` consecutive values."""
    c = F.col(n) if isinstance(n, str) else n
    return F.floor(c / F.lit(width))


def _bucketed(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              bucket: Column | None) -> DataFrame:
    """``df`` with the bucket column ``BUCKET``; adaptive on the first order column when none is given."""
    if bucket is None:
        return with_adaptive_bucket(df, keys, order[0], name=BUCKET)
    return df.withColumn(BUCKET, bucket)


def _attach(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a per-(key, bucket) summary back onto the rows."""
    right = summary.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col(BUCKET).alias("_r_b"),
                           *[c for c in summary.columns if c not in (*keys, BUCKET)])
    cond = df[BUCKET] == right["_r_b"]
    for k in keys:
        cond = cond & df[k].eqNullSafe(right[f"_r_{k}"])
    out = df.join(right, cond, "left")
    return out.drop("_r_b", *[f"_r_{k}" for k in keys])


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str], bucket: Column | None = None, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row of the key.

    Rows are ordered by ``order`` within ``keys``; the first row of a key gets NULL.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    d = _bucketed(df, keys, order, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    for c in carry:
        d = d.withColumn(prefix + c, F.lag(c).over(w))
    d = d.withColumn("_is_first", F.row_number().over(w) == 1)
    fields = list(dict.fromkeys([*order, *carry]))
    last = d.groupBy(*keys, BUCKET).agg(
        F.max(F.struct(*[F.col(c).alias(c) for c in fields])).alias("_last")
    )
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    last = last.select(*keys, BUCKET, F.lag("_last").over(wb).alias("_before"))
    d = _attach(d, last, keys)
    for c in carry:
        d = d.withColumn(
            prefix + c,
            F.when(F.col("_is_first"), F.col(f"_before.{c}")).otherwise(F.col(prefix + c)),
        )
    return d.drop("_is_first", "_before", BUCKET)


def with_running_index(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       bucket: Column | None = None, name: str = "idx") -> DataFrame:
    """Add a 1-based row number within ``keys`` in ``order``, computed bucket by bucket."""
    keys, order = list(keys), list(order)
    d = _bucketed(df, keys, order, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    d = d.withColumn("_local", F.row_number().over(w))
    sizes = d.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, BUCKET, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_offset"))
    d = _attach(d, offsets, keys)
    return d.withColumn(name, (F.col("_local") + F.col("_offset")).cast("long")).drop(
        "_local", "_offset", BUCKET
    )


def with_running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                     bucket: Column | None = None, name: str = "running_max",
                     inclusive: bool = False) -> DataFrame:
    """Add the maximum of ``value`` over the earlier rows of the key (or up to this row)."""
    keys, order = list(keys), list(order)
    d = _bucketed(df, keys, order, bucket)
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    d = d.withColumn("_local_max", F.max(value).over(w))
    maxes = d.groupBy(*keys, BUCKET).agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = maxes.select(*keys, BUCKET, F.max("_bmax").over(wb).alias("_carried"))
    d = _attach(d, carried, keys)
    return d.withColumn(name, F.greatest(F.col("_local_max"), F.col("_carried"))).drop(
        "_local_max", "_carried", BUCKET
    )


def with_trailing(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                  k: int, bucket: Column | None = None, name: str = "history") -> DataFrame:
    """Add an array of ``value`` on the up to ``k`` previous rows of the key, oldest first.

    Each bucket receives, as a *halo*, the last ``k`` rows before it, taken from
    the tails of the previous ``k`` non-empty buckets (each holds at least one
    row). The halo rows join the bucket's window and are then dropped.
    """
    keys, order = list(keys), list(order)
    d = _bucketed(df, keys, order, bucket)
    d = d.withColumn("_halo", F.lit(False))
    w_desc = Window.partitionBy(*keys, BUCKET).orderBy(*[F.col(c).desc() for c in order])
    ord_struct = F.struct(*[F.col(c).alias(c) for c in order], F.col(value).alias("_v"))
    tails = (
        d.withColumn("_rank_from_end", F.row_number().over(w_desc))
        .where(F.col("_rank_from_end") <= k)
        .groupBy(*keys, BUCKET)
        .agg(F.array_sort(F.collect_list(ord_struct)).alias("_tail"))
    )
    wb = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(-k, -1)
    halos = tails.select(
        *keys, BUCKET, F.flatten(F.collect_list("_tail").over(wb)).alias("_before")
    ).select(
        *keys, BUCKET,
        F.slice(F.col("_before"), F.greatest(F.size("_before") - (k - 1), F.lit(1)), k).alias("_before"),
    )
    halos = halos.where(F.size("_before") > 0)
    halo_cols = {c: F.col(f"_h.{c}").alias(c) for c in order}
    halo_cols.setdefault(value, F.col("_h._v").alias(value))
    halo_rows = halos.select(*keys, BUCKET, F.explode("_before").alias("_h")).select(
        *keys, BUCKET, *halo_cols.values(), F.lit(True).alias("_halo"),
    )
    base = d.select(*d.columns)
    merged = base.unionByName(halo_rows, allowMissingColumns=True)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(-k, -1)
    merged = merged.withColumn(name, F.collect_list(value).over(w))
    return merged.where(~F.col("_halo")).drop("_halo", BUCKET)


def sequence_gaps(df: DataFrame, keys: Sequence[str], seq: str,
                  start: str = "gap_start", end: str = "gap_end",
                  block: int = 4096) -> DataFrame:
    """Interior holes in a numbered sequence per key.

    Distinct present values are compared with the previous present value; a
    jump from ``p`` to ``v > p + 1`` is a hole ``[p + 1, v - 1]``. Repeated
    numbers are not holes, nor are numbers outside the present range.
    """
    keys = list(keys)
    present = df.select(*keys, seq).where(F.col(seq).isNotNull())
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    present = present.distinct()
    withprev = with_previous(present, keys, [seq], [seq], block_bucket(seq, block), prefix="_p_")
    prev = F.col(f"_p_{seq}")
    return withprev.where(prev.isNotNull() & (F.col(seq) > prev + 1)).select(
        *keys,
        (prev + 1).cast("long").alias(start),
        (F.col(seq) - 1).cast("long").alias(end),
    )
