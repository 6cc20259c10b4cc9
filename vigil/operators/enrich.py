"""Document jobs: skip finished work, cut excerpts, and apply a text generator with retries."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.text import drop_lines, strip_trailing_newlines, utf8_length, utf8_prefix


def pending_inputs(inputs: DataFrame, outputs: DataFrame, key: str | list[str],
                   output_key: str | list[str] | None = None) -> DataFrame:
    """Inputs that have no output yet. Only existence of an output matters.

    The output side is reduced to its distinct keys before a left anti join, so
    repeated outputs cost nothing extra.
    """
    keys = [key] if isinstance(key, str) else list(key)
    okeys = keys if output_key is None else ([output_key] if isinstance(output_key, str) else list(output_key))
    done = outputs.select(*[F.col(o).alias(k) for o, k in zip(okeys, keys)]).distinct()
    return inputs.join(done, keys, "left_anti")


def backlog_counts(inputs: DataFrame, pending: DataFrame) -> DataFrame:
    """One row with the number of pending and skipped (already done) inputs."""
    n_in = inputs.agg(F.count(F.lit(1)).alias("n_inputs")).withColumn("_k", F.lit(0))
    n_pending = pending.agg(F.count(F.lit(1)).alias("n_pending")).withColumn("_k", F.lit(0))
    return n_in.join(n_pending, "_k").select(
        "n_pending", (F.col("n_inputs") - F.col("n_pending")).alias("n_skipped")
    )


def text_excerpt(df: DataFrame, column: str, skip_lines: int = 14, max_bytes: int = 10_000,
                 skip_when=None) -> DataFrame:
    """Cut ``column`` to an excerpt: drop leading lines, cap the UTF-8 size, strip trailing newlines.

    Adds ``excerpt``, ``excerpt_bytes``, ``truncated`` (the text after dropping
    lines was longer than ``max_bytes``) and ``empty``. ``skip_when`` is an
    optional boolean column; where true, no lines are dropped. NULL text gives
    an empty excerpt.
    """
    src = F.col(column)
    body = drop_lines(src, skip_lines)
    if skip_when is not None:
        body = F.when(skip_when, drop_lines(src, 0)).otherwise(body)
    d = df.withColumn("_body", body)
    excerpt = strip_trailing_newlines(utf8_prefix(F.col("_body"), max_bytes))
    return (
        d.withColumn("excerpt", F.coalesce(excerpt, F.lit("")))
        .withColumn("excerpt_bytes", utf8_length(F.col("excerpt")).cast("int"))
        .withColumn("truncated", utf8_length(F.col("_body")) > max_bytes)
        .withColumn("empty", F.col("excerpt") == "")
        .drop("_body")
    )


SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED_EMPTY = "skipped_empty"


def _is_bad_reply(reply) -> bool:
    return reply is None or str(reply).strip() == "" or "Error:" in str(reply)


def enrich_rows(df: DataFrame, text_col: str, key_col: str, fn: Callable[[str], str],
                max_retries: int = 2, backoff: float = 2.0, pause: float = 0.0,
                output_col: str = "output") -> DataFrame:
    """Apply a caller-supplied text function to each row, with up to ``1 + max_retries`` attempts.

    An empty reply, one containing ``Error:`` or a raised exception is retried
    after ``backoff`` seconds; failures do not stop the batch. Adds
    ``output``, ``status`` and ``attempts``. Rows with an empty input are not
    sent. Work is spread over the DataFrame's partitions, so the number of
    partitions bounds how many calls run at once; a task retried by Spark calls
    ``fn`` again, so ``fn`` must be idempotent.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            outputs, statuses, attempts = [], [], []
            for text in pdf[text_col]:
                if text is None or (isinstance(text, str) and text == ""):
                    outputs.append(None)
                    statuses.append(SKIPPED_EMPTY)
                    attempts.append(0)
                    continue
                reply, n, ok = None, 0, False
                while n < 1 + max_retries:
                    n += 1
                    try:
                        reply = fn(text)
                    except Exception as exc:  # the generator's own failure is an outcome
                        reply = f"Error: {exc}"
                    if not _is_bad_reply(reply):
                        ok = True
                        break
                    if n < 1 + max_retries and backoff > 0:
                        time.sleep(backoff)
                outputs.append(reply if ok else None)
                statuses.append(SUCCEEDED if ok else FAILED)
                attempts.append(n)
                if pause > 0:
                    time.sleep(pause)
            out = pdf.copy()
            out[output_col] = outputs
            out["status"] = statuses
            out["attempts"] = pd.Series(attempts, dtype="int32")
            yield out

    schema = T.StructType(
        list(df.schema.fields)
        + [
            T.StructField(output_col, T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("attempts", T.IntegerType()),
        ]
    )
    return df.mapInPandas(run, schema=schema)


def outcome_counts(enriched: DataFrame) -> DataFrame:
    """How many rows ended in each status."""
    return enriched.groupBy("status").agg(F.count(F.lit(1)).alias("n_rows"))
