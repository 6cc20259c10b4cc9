"""Landing CSV files with a declared schema.

Every field is first read as text, so a value that does not parse never
drops its row: missing-value tokens become NULL, the rest is converted with
``try_cast``-style functions, and a field that fails to convert becomes NULL
and is counted. Quoted fields may hold commas, doubled quotes and line breaks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tokens that mean "missing" in delivered files, compared with exact case.
DEFAULT_NA_VALUES = ("NA", "N/A", "null")

# A character that never occurs in text files; unquoted empty fields still read as NULL.
_NO_NULL_TOKEN = "\u0000"

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _convert(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.TimestampType):
        return F.coalesce(F.try_to_timestamp(text, F.lit(ISO_TIMESTAMP)), F.try_to_timestamp(text))
    if isinstance(dtype, T.DateType):
        return F.try_to_date(text, "yyyy-MM-dd")
    if isinstance(dtype, T.BooleanType):
        low = F.lower(text)
        return F.when(low == "true", True).when(low == "false", False)
    return text.try_cast(dtype)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType,
             na_values: Sequence[str] = DEFAULT_NA_VALUES) -> DataFrame:
    """Read CSV files with a header into ``schema``.

    Adds ``_parse_errors``: the number of fields of the row that held text but
    did not convert to their column's type. Files are read whole (quoted line
    breaks are allowed), so parallelism comes from the number of files.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.options(header=True, multiLine=True, escape='"', quote='"', mode="PERMISSIVE",
                           nullValue=_NO_NULL_TOKEN, ignoreLeadingWhiteSpace=False,
                           ignoreTrailingWhiteSpace=False)
        .schema(text_schema)
        .csv(path)
    )
    tokens = list(na_values)
    cols, errors = [], []
    for f in schema.fields:
        t = F.col(f"`{f.name}`")
        text = F.when(t.isin(tokens), F.lit(None).cast("string")).otherwise(t)
        value = _convert(text, f.dataType).cast(f.dataType)
        cols.append(value.alias(f.name))
        errors.append(F.when(text.isNotNull() & value.isNull(), 1).otherwise(0))
    total = errors[0]
    for e in errors[1:]:
        total = total + e
    return raw.select(*cols, total.alias("_parse_errors"))


def parse_error_counts(landed: DataFrame) -> DataFrame:
    """One row: rows read and rows with at least one field that failed to parse."""
    return landed.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_parse_errors") > 0).alias("n_failed"),
    )
