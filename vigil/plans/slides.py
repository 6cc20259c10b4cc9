"""Jobs over a slides folder listing (``slide_files``): preview backlog, excerpts, descriptions."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators.enrich import (
    FAILED,
    SUCCEEDED,
    backlog_counts,
    enrich_rows,
    outcome_counts,
    pending_inputs,
    text_excerpt,
)
from vigil.plans.common import append_history, open_tables, settle
from vigil.session import input_tag, workspace
from vigil.sources.writers import path_exists

PDF_INPUT = r"\Aslides/[^/]+\.pdf\z"
THUMBNAIL = r"\Aslides/[^/]+\.jpg\z"


def thumbnail_path(path) -> F.Column:
    """The path with its first '.pdf' replaced by '.jpg'."""
    before = F.substring_index(path, ".pdf", 1)
    rest = F.substring(path, F.length(before) + 5, 1 << 30)
    return F.concat(before, F.lit(".jpg"), rest)


def thumbnail_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Slide PDFs still lacking a thumbnail; counts of pending and skipped ones are recorded."""
    files = open_tables(spark, root)["slide_files"].select("path")
    inputs = files.where(F.col("path").rlike(PDF_INPUT)).select(
        "path", thumbnail_path(F.col("path")).alias("thumbnail_path")
    )
    pending = pending_inputs(inputs, files, "thumbnail_path", "path").select("path", "thumbnail_path")
    counts = settle(backlog_counts(inputs, pending).select(
        F.lit("thumbnail_backlog").alias("check_name"), F.lit("completeness").alias("dimension"),
        F.lit("WARN").alias("severity"), (F.col("n_pending") + F.col("n_skipped")).alias("n_rows"),
        F.col("n_pending").alias("n_failed"), (F.col("n_pending") == 0).alias("passed"),
        "n_pending", "n_skipped",
    ))
    append_history(counts, "slide_files", metadata_cols=["n_pending", "n_skipped"])
    return pending


def orphan_thumbnails(spark: SparkSession, root: str) -> DataFrame:
    """Thumbnails whose PDF no longer exists in the folder (exact, case-sensitive names)."""
    files = open_tables(spark, root)["slide_files"]
    thumbs = files.where(F.col("path").rlike(THUMBNAIL)).select(
        "path", "size_bytes", "modified_at",
        F.concat(F.expr("left(path, length(path) - 4)"), F.lit(".pdf")).alias("_pdf"),
    )
    pdfs = files.select(F.col("path").alias("_pdf")).distinct()
    return thumbs.join(pdfs, "_pdf", "left_anti").select("path", "size_bytes", "modified_at")


def deck_excerpts(files: DataFrame) -> DataFrame:
    """Excerpts of Markdown decks (front matter skipped) and PDF text (kept whole), 10,000 bytes at most."""
    decks = files.where(F.col("file_kind").isin("md", "pdf"))
    return text_excerpt(decks, "text", skip_lines=14, max_bytes=10_000,
                        skip_when=F.col("file_kind") == "pdf")


def slide_excerpts(spark: SparkSession, root: str) -> DataFrame:
    """The excerpt of each slide deck that is sent for summarising."""
    files = open_tables(spark, root)["slide_files"].select("file_id", "path", "file_kind", "text")
    return deck_excerpts(files).select("file_id", "path", "excerpt", "excerpt_bytes", "truncated", "empty")


_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")


def lead_sentences(text: str, n: int = 2) -> str:
    """A local stand-in generator: the first ``n`` sentences of the text, on one line."""
    flat = " ".join(line.strip(" #*-") for line in text.splitlines() if line.strip())
    parts = [p for p in _SENTENCE_END.split(flat) if p]
    return " ".join(parts[:n]).strip()


def slide_descriptions(spark: SparkSession, root: str, generator=lead_sentences,
                       max_retries: int = 2, backoff: float = 0.0, pause: float = 0.0) -> DataFrame:
    """A one- or two-sentence description per deck excerpt from a text generator, with retries.

    ``generator`` is any function from text to text (an external model client
    in production). Each excerpt gets up to ``1 + max_retries`` attempts. The
    results are appended to a descriptions table in the workspace; decks that
    already have a successful description are skipped, so a second run only
    retries what failed. Outcome counts of the run go to the results history.
    The returned frame is the table read back: the latest attempt per deck.
    """
    files = open_tables(spark, root)["slide_files"].select("file_id", "path", "file_kind", "text")
    target = workspace(spark, "slide_descriptions", input_tag(root))
    ex = deck_excerpts(files).select("file_id", "path", "excerpt")
    if path_exists(spark, target):
        done = spark.read.parquet(target).where(F.col("status") == SUCCEEDED).select("file_id")
        ex = pending_inputs(ex, done, "file_id")
    run_id = uuid.uuid4().hex
    ex = ex.repartition(max(spark.sparkContext.defaultParallelism, 1))
    out = enrich_rows(ex, "excerpt", "file_id", generator, max_retries=max_retries,
                      backoff=backoff, pause=pause, output_col="description")
    out.select("file_id", "path", "description", "status", "attempts",
               F.lit(run_id).alias("run_id"), F.current_timestamp().alias("generated_at")
               ).write.mode("append").parquet(target)
    table = spark.read.parquet(target)
    counts = settle(outcome_counts(table.where(F.col("run_id") == run_id)).select(
        F.concat(F.lit("descriptions_"), F.col("status")).alias("check_name"),
        F.lit("completeness").alias("dimension"), F.lit("WARN").alias("severity"),
        F.col("n_rows").alias("n_rows"),
        F.when(F.col("status") == FAILED, F.col("n_rows")).otherwise(0).alias("n_failed"),
        (F.col("status") != FAILED).alias("passed"),
    ))
    append_history(counts, "slide_files")
    latest = table.groupBy("file_id").agg(F.max(F.struct("generated_at", "run_id", "path", "description",
                                                          "status", "attempts")).alias("_l"))
    return latest.select("file_id", "_l.path", "_l.description", "_l.status", "_l.attempts")


THUMBNAIL_BACKLOG_SQL = r"""
WITH i AS (SELECT path, regexp_replace(path, '\.pdf', '.jpg') AS thumbnail_path FROM slide_files
           WHERE regexp_full_match(path, 'slides/[^/]+\.pdf'))
SELECT path, thumbnail_path FROM i WHERE thumbnail_path NOT IN (SELECT path FROM slide_files)
"""

ORPHAN_THUMBNAILS_SQL = r"""
SELECT path, size_bytes, modified_at FROM slide_files t
WHERE regexp_full_match(path, 'slides/[^/]+\.jpg')
  AND NOT EXISTS (SELECT 1 FROM slide_files p WHERE p.path = left(t.path, length(t.path) - 4) || '.pdf')
"""
