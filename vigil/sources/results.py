"""The results history: an append-only table of check verdicts.

Schema::

    asset STRING, check_name STRING, dimension STRING, severity STRING,
    passed BOOLEAN, n_rows BIGINT, n_failed BIGINT,
    metadata MAP<STRING,STRING>, evaluated_at TIMESTAMP, eval_date DATE

partitioned by ``eval_date`` (UTC), so audits and dashboards read only the
days they need and appends never rewrite earlier days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.times import utc_date

HISTORY_COLUMNS = [
    "asset", "check_name", "dimension", "severity", "passed",
    "n_rows", "n_failed", "metadata", "evaluated_at",
]


def now_utc() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def as_history_rows(results: DataFrame, asset: str, evaluated_at: _dt.datetime | None = None,
                    metadata_cols: list[str] | None = None) -> DataFrame:
    """Shape verdict rows into history rows for ``asset`` at ``evaluated_at``.

    Columns missing from ``results`` are filled with NULL; ``metadata_cols``
    are copied into the metadata map as text.
    """
    when = evaluated_at or now_utc()
    cols = set(results.columns)

    def pick(name: str, dtype: str):
        return F.col(name).cast(dtype) if name in cols else F.lit(None).cast(dtype)

    meta = F.lit(None).cast("map<string,string>")
    if metadata_cols:
        meta = F.create_map(*[x for c in metadata_cols for x in (F.lit(c), F.col(c).cast("string"))])
    return results.select(
        F.lit(asset).alias("asset"),
        pick("check_name", "string").alias("check_name"),
        pick("dimension", "string").alias("dimension"),
        pick("severity", "string").alias("severity"),
        pick("passed", "boolean").alias("passed"),
        pick("n_rows", "long").alias("n_rows"),
        pick("n_failed", "long").alias("n_failed"),
        meta.alias("metadata"),
        F.lit(when).cast("timestamp").alias("evaluated_at"),
    )


def record_results(history_rows: DataFrame, path: str) -> None:
    """Append history rows to the results history at ``path``, partitioned by UTC date."""
    (
        history_rows.select(*HISTORY_COLUMNS)
        .withColumn("eval_date", utc_date(F.col("evaluated_at")))
        .write.mode("append")
        .partitionBy("eval_date")
        .parquet(path)
    )
