"""Catalog profiles: per column its type, counts, distinct values and range.

* **statistics** — rows, NULLs, NaNs, minimum and maximum of every column come
  from a single global aggregate (one partial row per task);
* **estimated distinct values** are part of that same aggregate: DataSketches HLL
  sketches, one fixed-size, mergeable sketch per column and task, so a table is
  read once and nothing proportional to the distinct values is shuffled;
* **exact distinct values** take a second pass, which unpivots each row into
  ``(column, value)`` pairs and counts distinct pairs with a hash aggregate
  (partial aggregation removes repeats before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# log2 of the sketch size: 2^14 buckets give about 0.8% relative standard error.
HLL_LG_K = 14


def _as_text(c: Column, dtype: T.DataType) -> Column:
    """Render a min or max value as text: plain numbers, UTC timestamps with microseconds."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def _profilable(dtype: T.DataType) -> bool:
    return not isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.BinaryType, T.VariantType))


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def _distinct_key(c: Column, dtype: T.DataType) -> Column:
    """A text or integer form of a value that is equal exactly when the values are equal.

    Floating-point zero is normalised (``-0.0`` equals ``0.0``) and every NaN is one value.
    """
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.StringType)):
        return c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")) if isinstance(dtype, T.TimestampType) else c.cast("string")
    if _is_float(dtype):
        return F.when(c == 0, F.lit("0.0")).otherwise(c.cast("string"))
    return c.cast("string")


def _sketch_key(c: Column, dtype: T.DataType) -> Column:
    """The distinct key for sketches, which pass over empty strings."""
    key = _distinct_key(c, dtype)
    return F.concat(F.lit("="), key) if isinstance(dtype, T.StringType) else key


def _statistics(df: DataFrame, fields: list[T.StructField], lg_k: int | None) -> DataFrame:
    """Counts and ranges, and with ``lg_k`` also estimates of the distinct values."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        ranged = F.when(~F.isnan(c), c) if _is_float(f.dataType) else c
        aggs += [
            F.count_if(c.isNull()).alias(f"nulls_{i}"),
            (F.count_if(F.isnan(c)) if _is_float(f.dataType) else F.lit(0).cast("long")).alias(f"nan_{i}"),
            F.min(ranged).alias(f"min_{i}"),
            F.max(ranged).alias(f"max_{i}"),
        ]
        if lg_k is not None:
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_key(c, f.dataType), lg_k)).alias(f"distinct_{i}"))
    stats = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(i).alias("idx"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
            F.col("n_rows").cast("long").alias("n_rows"),
            F.col(f"nulls_{i}").cast("long").alias("n_nulls"),
            F.col(f"nan_{i}").cast("long").alias("n_nan"),
            _as_text(F.col(f"min_{i}"), f.dataType).alias("min_value"),
            _as_text(F.col(f"max_{i}"), f.dataType).alias("max_value"),
            *([] if lg_k is None else [F.col(f"distinct_{i}").cast("double").alias("n_distinct_est")]),
        )
        for i, f in enumerate(fields)
    ])
    return stats.select(F.inline(rows))


def _exact_distinct(df: DataFrame, fields: list[T.StructField]) -> DataFrame:
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("idx"), _distinct_key(F.col(f"`{f.name}`"), f.dataType).cast("string").alias("v"))
        for i, f in enumerate(fields)
    ])).alias("p")).select("p.idx", "p.v").where(F.col("v").isNotNull())
    return pairs.distinct().groupBy("idx").agg(F.count(F.lit(1)).alias("n_distinct"))


def profile_table(df: DataFrame, table_name: str, exact: bool = True, lg_k: int = HLL_LG_K) -> DataFrame:
    """One row per column: type, rows, NULLs, NaNs, distinct values (exact or estimated) and range."""
    fields = [f for f in df.schema.fields if _profilable(f.dataType)]
    out = _statistics(df, fields, None if exact else lg_k)
    name = "n_distinct" if exact else "n_distinct_est"
    if exact:
        out = out.join(_exact_distinct(df, fields), "idx", "left").withColumn(name, F.coalesce(name, F.lit(0).cast("long")))
    return out.select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type", "n_rows", "n_nulls", "n_nan",
        name, "min_value", "max_value",
    )


def profile_tables(tables: dict[str, DataFrame], exact: bool = True, lg_k: int = HLL_LG_K) -> DataFrame:
    out = None
    for name, df in tables.items():
        p = profile_table(df, name, exact, lg_k)
        out = p if out is None else out.unionByName(p)
    return out
