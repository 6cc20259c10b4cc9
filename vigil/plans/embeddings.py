"""Near-duplicate detection over the embeddings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators.similarity import near_duplicates_exact, near_duplicates_lsh
from vigil.plans.common import open_tables

THRESHOLD = 0.4


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of records whose embeddings have cosine similarity of at least 0.4, exactly."""
    emb = open_tables(spark, root)["embeddings"]
    return near_duplicates_exact(emb, "vec_id", "embedding", THRESHOLD)


def embedding_duplicates_lsh(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """The same pairs found approximately through SimHash buckets, at sub-quadratic cost."""
    emb = open_tables(spark, root)["embeddings"]
    return near_duplicates_lsh(emb, "vec_id", "embedding", THRESHOLD, seed=seed)


def _nan_sql(x: str) -> str:
    return f"lower(CAST({x} AS VARCHAR)) IN ('nan', '-nan')"


# Reference SQL (DuckDB): all pairs of usable vectors of equal length at or above the threshold.
EXACT_PAIRS_SQL = f"""
WITH v AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
           WHERE embedding IS NOT NULL AND len(embedding) > 0
             AND len(list_filter(embedding, lambda x: x IS NULL OR {_nan_sql('x')})) = 0
             AND list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x)) > 0)
SELECT a.vec_id AS vec_id_a, b.vec_id AS vec_id_b, list_cosine_similarity(a.e, b.e) AS cosine
FROM v a JOIN v b ON a.vec_id < b.vec_id AND len(a.e) = len(b.e)
WHERE list_cosine_similarity(a.e, b.e) >= 0.4
"""
