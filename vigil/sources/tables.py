"""Reading named tables from a folder of Parquet tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder by name: ``Tables(spark, root)["orders"]``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)
