"""Ready-made jobs over a folder of Parquet tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import (
    archives,
    boilerplate,
    infilling,
    licenses,
    likelihood,
    mixing,
    near_duplicates,
    nearest,
    packing,
    quality,
    sharding,
    toxicity,
)
from vigil.session import checkpoint_root
from vigil.sources.tables import read_table


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out to measure it by."""
    documents, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity.toxicity(documents, labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics of every document and whether the quality rules keep it."""
    return quality.judge(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with large sources thinned out and small ones repeated, in random order."""
    documents = read_table(spark, folder, "documents")
    return mixing.mix(documents, mixing.repetition_rates(documents))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives in the shared folder, and what reading those back gives."""
    target = posixpath.join(checkpoint_root(spark), f"archive-{uuid.uuid4().hex}")
    archives.write_archive(read_table(spark, folder, "pages"), target)
    return archives.read_archive(spark, target, payloads=False).drop("payload").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return boilerplate.drop_boilerplate(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sixteen shards of equal counts that keep equal texts together."""
    return sharding.balanced_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document's text names or contains."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for learning to fill gaps: its cuts, and checksums of the new and the restored text."""
    texts = infilling.restored_texts(infilling.fill_in_middle(read_table(spark, folder, "documents")))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is by a language model; a tenth is held out to measure it by."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True))
    scores = likelihood.likelihoods(read_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
