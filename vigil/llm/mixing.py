"""Mixing sources to target weights by Poisson replication.

A source that should fill more of the mixture than it has text for is repeated,
one with too much is thinned out. Each document is drawn as often as a Poisson
variable says whose mean is its source's repetition rate. The draw inverts the
distribution at a hash of the document, so it needs no state, comes out alike
in every run, and thins and repeats whole documents without favour.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import stored


def poisson_steps(rate: float) -> tuple[int, list[float]]:
    """The first count of a Poisson variable that matters, and the distribution function from there on.

    A uniform draw ``u`` becomes that count plus the number of steps at or below ``u``.
    """
    if not rate > 0:
        return 0, []
    spread = 9 * math.sqrt(rate) + 40
    counts = np.arange(max(0, math.floor(rate - spread)), math.ceil(rate + spread))
    logs = np.concatenate(([math.lgamma(counts[0] + 1)], np.log(counts[1:]))).cumsum()  # of the factorials
    steps = np.exp(counts * math.log(rate) - rate - logs).cumsum()
    return int(counts[0]), steps[steps < 1 - 2**-53].tolist()


def repetition_rates(documents: DataFrame, weights: DataFrame | None = None, evenness: float = 0.5,
                     budget: float | None = None) -> DataFrame:
    """(source, size, rate): how often each source's documents should occur on average.

    ``weights`` (``source``, ``weight``) are the wanted shares of the mixture's
    bytes; a source without a positive weight is left out. Without them a source
    weighs its size to the power ``1 - evenness``: 0 leaves the corpus as it is,
    1 makes all sources equal. ``budget``: bytes of the mixture, by default those
    of the corpus.
    """
    sizes = documents.groupBy("source").agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        rated = sizes.withColumn("weight", F.pow("size", F.lit(1 - evenness)))
    else:
        wanted = weights.groupBy(F.col("source").alias("_source")).agg(F.sum("weight").alias("weight"))
        rated = sizes.join(wanted, F.expr("source <=> _source"), "left").drop("_source")
    rated = stored(rated.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))), "sources")
    total = rated.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    scale = (budget or total["size"] or 0.0) / (total["weight"] or 1.0)
    return rated.select("source", "size", (F.col("weight") * scale / F.col("size")).alias("rate"))


def mix(documents: DataFrame, rates: DataFrame, seed: int = 42) -> DataFrame:
    """``documents`` repeated by their source's ``rate`` and shuffled globally.

    Keeps the columns of ``documents`` and adds ``copy`` (from 1) and
    ``position``: a random number by which the rows of every file are sorted.
    Columns of ``documents`` with these names are replaced.
    A null source is a source like others; null texts count as empty; repeated
    rows are repeated alike.
    """

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [poisson_steps(r) for r in batch["rate"]]
            yield pd.DataFrame({"_source": batch["source"], "_first": [f for f, _ in found],
                                "_steps": [s for _, s in found]})

    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) * F.lit(2.0**-53)
    # Stored, its size is known when the join is planned, so no text moves if it is small.
    table = stored(rates.select("source", "rate").where("rate > 0").mapInPandas(
        steps, "_source string, _first long, _steps array<double>"), "rates")
    kept = [c for c in documents.columns if c.lower() not in ("copy", "position")]
    rows = documents.select(F.struct(*kept).alias("_row"), F.col("source").alias("_from"), draw.alias("_draw"))
    times = F.col("_first") + F.size(F.filter("_steps", lambda s: s <= F.col("_draw")))
    drawn = rows.join(table, F.expr("_from <=> _source")).withColumn("_times", times).where("_times > 0")
    copies = drawn.select("_row", "_draw", F.explode(F.sequence(F.lit(1).cast("long"), "_times")).alias("copy"))
    placed = copies.select("_row.*", "copy", F.xxhash64("_row.doc_id", "copy", "_draw", F.lit(seed + 1)).alias("position"))
    return placed.repartition("position").sortWithinPartitions("position")
