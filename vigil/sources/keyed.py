"""A table with one row per key that is updated in place.

Rows lie in buckets by a hash of their key. An update rewrites only the buckets
that it touches: it writes their new content beside the old, then publishes a
small list that names the folder of every bucket. Readers follow the list, so
they see all of an update or nothing, and a writer that dies leaves the table as
it was. Content that an update replaced is removed with the next one, by the
writer that made it; of what an earlier writer left, one copy at most stays behind.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.session import stored
from vigil.sources.writers import publish, published, read_published, remove_made

_BUCKET = "_bucket"


class KeyedTable:
    """``keys`` identify a row of ``schema``. ``buckets`` is fixed by the first update; choose it so that one
    bucket's rows fit a task."""

    def __init__(self, spark: SparkSession, path: str, schema: str | T.StructType, keys: Sequence[str], buckets: int = 64):
        self.spark, self.path, self.keys, self.buckets = spark, path, list(keys), buckets
        self.schema = spark.createDataFrame([], schema).schema
        self._made: set[str] = set()  # by this object
        self._replaced: list[str] = []

    def _folders(self) -> dict[int, str]:
        """The folder of each bucket that has rows."""
        index = posixpath.join(self.path, "index")
        if not published(self.spark, index):
            return {}
        rows = read_published(self.spark, index).collect()  # one per bucket
        if rows and rows[0]["buckets"] != self.buckets:
            raise ValueError(f"{self.path} has {rows[0]['buckets']} buckets, not {self.buckets}")
        return {r["bucket"]: r["folder"] for r in rows}

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(posixpath.join(self.path, f) for f in folders))

    def read(self) -> DataFrame:
        """The rows as the last complete update left them."""
        return self._read(list(self._folders().values()))

    def update(self, changes: DataFrame) -> None:
        """Add the rows of ``changes`` (one per key), in place of those with the same keys. Doing it twice changes nothing."""
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        changes = stored(changes.select(*self.schema.names), "changes")
        touched = sorted(r[0] for r in changes.select(bucket).distinct().collect())
        if not touched:
            return
        folders = self._folders()
        old = self._read([folders[b] for b in touched if b in folders])
        same = F.lit(True)
        new_keys = changes.select(*[F.col(k).alias(f"_{k}") for k in self.keys])
        for key in self.keys:
            same &= F.col(key).eqNullSafe(F.col(f"_{key}"))
        rows = old.join(new_keys, same, "left_anti").unionByName(changes)
        version = f"rows-{uuid.uuid4().hex}"
        rows.withColumn(_BUCKET, bucket).repartition(len(touched), _BUCKET).write.partitionBy(_BUCKET).parquet(
            posixpath.join(self.path, version))
        replaced = [folders[b] for b in touched if b in folders]
        folders |= {b: f"{version}/{_BUCKET}={b}" for b in touched}
        index = self.spark.createDataFrame([(b, f, self.buckets) for b, f in folders.items()], "bucket int, folder string, buckets int")
        publish(index.coalesce(1), posixpath.join(self.path, "index"))
        self._made |= {folders[b] for b in touched}
        # Readers that began before this update still use what it replaced, so that goes with the next one.
        for folder in self._replaced:
            remove_made(self.spark, posixpath.join(self.path, folder))
            self._made.remove(folder)
        self._replaced = [f for f in replaced if f in self._made]
