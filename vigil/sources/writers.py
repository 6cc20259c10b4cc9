"""Writing tables: materialise with an update log, gated publish, archives, partition refresh, merge.

Plain Parquet folders are the storage; each writer documents what it
guarantees about partial failure. A table that is replaced as a whole keeps its
versions side by side, and a small log names the one to read: a write that fails
leaves the last good version in place, and a job may read the table it replaces.
Old versions stay until they are removed by hand.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.session import stored


def path_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> bool:
    """Whether there is a Parquet table at ``path``; one that cannot be read is an error, not absent.

    With its ``schema``, a table to which no row was written yet counts too.
    """
    try:
        (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def published(spark: SparkSession, path: str) -> bool:
    """Whether ``publish`` has completed a version at ``path``."""
    return path_exists(spark, posixpath.join(path, "published"))


def read_published(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The last version that ``publish`` completed at ``path``."""
    log = spark.read.parquet(posixpath.join(path, "published"))
    version = log.orderBy(F.desc("published_at"), F.desc("version")).first()["version"]
    return spark.read.format(fmt).load(posixpath.join(path, version))


def stage(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a version of the table at ``path`` that no reader sees yet, and return the version's name."""
    version = f"version-{uuid.uuid4().hex}"
    df.write.format(fmt).save(posixpath.join(path, version))
    return version


def switch(spark: SparkSession, path: str, version: str) -> None:
    """Make readers of the table at ``path`` see ``version``."""
    done = spark.createDataFrame([(version, _dt.datetime.now(_dt.timezone.utc))], "version string, published_at timestamp")
    done.coalesce(1).write.mode("append").parquet(posixpath.join(path, "published"))


def publish(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back.

    Readers (``read_published``) see the old version until the new one is
    complete, and go on seeing it when the write fails.
    """
    switch(df.sparkSession, path, stage(df, path, fmt))
    return read_published(df.sparkSession, path, fmt)


def publish_checked(df: DataFrame, path: str, accept: Callable[[DataFrame], bool]) -> bool:
    """Write ``df``, let ``accept`` judge what was written, and publish exactly that at ``path`` if it says so.

    ``df`` is computed once, so this also holds for input that changes or that
    comes out differently each time. A refused version is removed again.
    """
    spark, version = df.sparkSession, stage(df, path)
    accepted = accept(spark.read.schema(df.schema).parquet(posixpath.join(path, version)))
    if accepted:
        switch(spark, path, version)
    else:
        remove_made(spark, posixpath.join(path, version))
    return accepted


def remove_made(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has made in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, path: str, asset: str, updates_log: str,
                fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df`` and log one update for ``asset``.

    The log row ``(asset, updated_at)`` is appended only after the write
    succeeded; a failed write adds no row and keeps the last version. Returns the written table read back.
    """
    spark = df.sparkSession
    table = publish(df, path, fmt)
    done = _dt.datetime.now(_dt.timezone.utc)
    log = spark.createDataFrame([(asset, done)], "asset string, updated_at timestamp")
    log.write.mode("append").parquet(updates_log)
    return table


def append_new(batch: DataFrame, path: str, key: str | Sequence[str],
               partition_by: str | None = None) -> None:
    """Append the rows of ``batch`` whose key is not yet in the table at ``path``.

    Rerunning the same batch adds nothing. When the table is partitioned, only
    the partitions the batch touches are read for the key check (the partition
    values are few: one per day), and appends never rewrite earlier partitions.
    """
    spark = batch.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    new = batch
    if path_exists(spark, path):
        existing = spark.read.parquet(path)
        if partition_by is not None:
            touched = [r[0] for r in batch.select(partition_by).distinct().collect()]
            existing = existing.where(F.col(partition_by).isin(touched))
        new = batch.join(existing.select(*keys).distinct(), keys, "left_anti")
    writer = new.write.mode("append")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def refresh_partitions(df: DataFrame, path: str, partition_col: str, values: Sequence) -> None:
    """Recompute and replace only the partitions ``partition_col in values``.

    Uses dynamic partition overwrite: partitions that are not chosen are left
    untouched, files and all. A chosen partition without new rows becomes empty.
    """
    chosen = stored(df.where(F.col(partition_col).isin(list(values))), "partitions")
    (
        chosen.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    filled = {row[0] for row in chosen.select(partition_col).distinct().collect()}
    for value in set(values) - filled:
        partition = posixpath.join(path, f"{partition_col}={value}")
        if path_exists(df.sparkSession, partition):
            chosen.drop(partition_col).limit(0).write.mode("overwrite").parquet(partition)


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per key: the one greatest in ``order`` (a struct maximum, map-side combinable)."""
    cols = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in cols]).alias("_row"))
    return df.groupBy(key).agg(F.max(packed).alias("_m")).select(key, "_m._row.*")


def merge_newest(source: DataFrame, target: DataFrame, key: str, columns: Sequence[str],
                 version: str = "updated_at", tiebreak: str = "synced_at") -> DataFrame:
    """Upsert ``source`` into ``target`` by ``key``: the newest ``version`` wins, ties go to the source.

    Target rows of one key are first reduced to the latest by ``(version,
    tiebreak)``. Returns ``columns`` plus ``from_source``; keys only in the
    target keep their latest row.
    """
    cols = list(columns)
    t = latest_per_key(target.select(key, *[c for c in cols if c != key], tiebreak), key,
                       [version, tiebreak])
    t = t.select(key, F.struct(*[F.col(c) for c in cols if c != key], tiebreak).alias("_t"))
    s = source.select(key, F.struct(*[F.col(c) for c in cols if c != key]).alias("_s"))
    j = s.join(t, key, "full_outer")
    take_target = F.col("_s").isNull() | (
        F.col("_t").isNotNull() & (F.col(f"_t.{version}") > F.col(f"_s.{version}"))
    )
    out = j.select(
        key,
        *[F.when(take_target, F.col(f"_t.{c}")).otherwise(F.col(f"_s.{c}")).alias(c)
          for c in cols if c != key],
        F.when(take_target, F.col(f"_t.{tiebreak}")).otherwise(F.col(f"_s.{version}")).alias(tiebreak),
        (~take_target).alias("from_source"),
    )
    return out

