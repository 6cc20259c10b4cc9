"""Declarative column contracts: per table and column, a list of tests.

A contract is a plain mapping, for example::

    {"orders": {"o_orderkey": ["not_null", "unique"],
                "o_custkey": [{"relationships": {"to": "customer", "field": "c_custkey"}}]}}

Tests of one table run as one suite, so all its not-null tests share one scan.
Referenced tables are resolved by name from the same mapping of tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators import checks as C
from vigil.operators.suite import run_suite


def _check_for(table: str, column: str, test, tables: Mapping[str, DataFrame]):
    if isinstance(test, str):
        name, args = test, {}
    else:
        (name, args), = test.items()
    label = f"{column}:{name}"
    if name == "not_null":
        return C.not_null(column, label)
    if name == "unique":
        return C.unique(column, label)
    if name == "accepted_values":
        return C.accepted_values(column, args["values"], label)
    if name == "relationships":
        parent = tables[args["to"]]
        return C.relationships(column, parent, args["field"], label)
    raise ValueError(f"unknown test {name} on {table}.{column}")


def run_contract(tables: Mapping[str, DataFrame], contract: Mapping[str, Mapping[str, list]]) -> DataFrame:
    """One verdict row per (table, column, test) of the contract."""
    out = None
    for table, columns in contract.items():
        checks = [_check_for(table, col, test, tables) for col, tests in columns.items() for test in tests]
        res = run_suite(tables[table], checks).select(
            F.lit(table).alias("table_name"),
            F.split(F.col("check_name"), ":").getItem(0).alias("column_name"),
            F.split(F.col("check_name"), ":").getItem(1).alias("test"),
            "n_rows", "n_failed", "passed",
        )
        out = res if out is None else out.unionByName(res)
    return out


SUGGESTIONS = "table_name string, column_name string, test string, accepted array<string>"


def _suggested(table: DataFrame, most_values: int) -> list[tuple[str, str, list[str] | None]]:
    columns = [f for f in table.schema if not isinstance(f.dataType, (T.MapType, T.VariantType))]

    def value(field: T.StructField):
        c = F.col(f"`{field.name}`")
        return F.when(~F.isnan(c), c) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else c

    facts = table.agg(F.count(F.lit(1)), *[x for f in columns for x in (
        F.count(value(f)),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(value(f).isNotNull(), F.xxhash64(value(f))), 14)))]).first()
    n_rows, found = facts[0], []
    few = []
    for field, present, distinct in zip(columns, facts[1::2], facts[2::2], strict=True):
        if n_rows and present == n_rows:
            found.append((field.name, "not_null", None))
        # The estimate is within a few percent; columns that may pass are then looked at exactly.
        if present and distinct > 0.9 * present:
            repeated = table.select(value(field).alias("v")).where("v IS NOT NULL").groupBy("v").count().where("count > 1")
            if repeated.isEmpty():
                found.append((field.name, "unique", None))
        if isinstance(field.dataType, T.StringType) and 0 < distinct <= 2 * most_values:
            few.append(field)
    if few:
        for field, values in zip(few, table.agg(*[F.collect_set(value(f)) for f in few]).first(), strict=True):
            if len(values) <= most_values:
                found.append((field.name, "accepted_values", sorted(values)))
    return found


def suggest_contract(spark: SparkSession, tables: Mapping[str, DataFrame], most_values: int = 10) -> DataFrame:
    """The tests that every column of ``tables`` passes now: never missing, unique, or of few values.

    Missing is NULL or NaN. ``accepted`` lists the values of a string column with
    at most ``most_values`` of them. One aggregate per table rules out most
    columns; only those that look unique are grouped by value. Maps are left out.
    """
    rows = [(name, *found) for name, table in tables.items() for found in _suggested(table, most_values)]
    return spark.createDataFrame(rows, SUGGESTIONS)
