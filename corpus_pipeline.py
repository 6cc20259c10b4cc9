"""From raw documents to training sequences: filter, clean, de-duplicate, mix and pack.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before it kept, and the folder of tables; all but the last return
documents with the columns they were given. ``run`` applies them to the table
``documents`` and stores what each stage returns, so that a lost executor or a
restarted job never goes back further than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.boilerplate import drop_boilerplate
from vigil.llm.mixing import mix, repetition_rates
from vigil.llm.near_duplicates import near_duplicate_groups
from vigil.llm.packing import pack
from vigil.llm.quality import judge
from vigil.session import stored
from vigil.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose id is not in ``ids``. Stored first, so that the planner knows how small they are."""
    return docs.join(stored(ids.select("doc_id").distinct(), "ids"), "doc_id", "left_anti").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep. Rows without an id cannot be named by a verdict and stay."""
    return _without(docs, judge(docs).where(~F.col("kept")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur across them; all documents stay."""
    length = F.when(F.col("dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return drop_boilerplate(docs).withColumn("n_chars", length).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; of rows that share an id, one stays."""
    groups = stored(near_duplicate_groups(docs), "groups")
    repeated = stored(groups.where("kept AND doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
                      .select("doc_id"), "repeated")
    once = docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return _without(docs, groups.where(~F.col("kept")).select("doc_id").unionByName(repeated)).unionByName(once)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned out, so that small sources gain weight, in random order."""
    return mix(docs, repetition_rates(docs)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of all documents, packed into training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns what the last one returns."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
