"""Quality rules: base rules on counts, then robust multivariate outliers.

Each text is reduced to a few counts. Documents that pass the base rules are
then judged by how far their transformed statistics lie from the bulk of their
stratum (language and source). The bulk is found by the minimum covariance
determinant: starting from medians, the mean and covariance are estimated anew,
a few times over, from the three quarters of documents nearest to the last
estimate, so junk does not shape the yardstick that it is measured by.
A document is rejected when its Mahalanobis distance exceeds ``cutoff``.

Every estimate covers all documents. A step is one aggregate over the
statistics: documents are counted and their moments summed by stratum and by
step of distance, so a stratum that holds a third of the corpus is one small
group of sums, whatever its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import WordHashes, bounded_batches, window_hashes
from vigil.session import stored

SYMBOLS = "#*$%&|<>"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]
STATISTICS = ", ".join(["doc_id long", "lang string", "source string", *(f"{c} long" for c in _COUNTS)])
_SPACES = b" \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Rules:
    """``min_stratum``: documents a stratum needs for estimates of its own. ``core``: share of documents
    that an estimate rests on. ``cutoff``: the largest distance kept, in standard deviations of the core."""

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    min_stratum: int = 200
    core: float = 0.75
    steps: int = 4
    cutoff: float = 9.0


def repeated_words(h: np.ndarray, width: int) -> int:
    """How many words lie in a window of ``width`` words that occurs twice or more."""
    if len(h) <= width:
        return 0
    windows = window_hashes(h, width)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(len(h) + 1, np.int64)
    found = np.union1d(order[1:][same], order[:-1][same])
    starts[found] += 1
    starts[found + width] -= 1
    return int(np.count_nonzero(np.cumsum(starts) > 0))


def _counts(text: bytes, hashes: WordHashes, window: int) -> list[int]:
    words = text.split()
    letters = text.translate(None, _SPACES)
    plain = len(letters.translate(None, bytes(range(0x80, 0xC0))))  # code points: no continuation bytes
    symbols = len(letters) - len(letters.translate(None, SYMBOLS.encode()))
    upper = len(letters) - len(letters.translate(None, bytes(range(65, 91))))
    marks = len(letters) - len(letters.translate(None, b"!?|=_~^@{}[]\\/+;:"))
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    repeated = repeated_words(hashes.of(words), window)
    return [len(words), plain, symbols, len(lines) - len(set(lines)), repeated, upper, marks]


def text_statistics(documents: DataFrame, window: int = 8) -> DataFrame:
    """The counts of every whole text, with ``doc_id``, ``lang`` and ``source``; a null text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in a window of ``window`` words found twice or
    more), ``n_upper`` (A to Z) and ``n_marks`` (other unusual punctuation).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            counts = np.array([_counts(t or b"", hashes, window) for t in batch.column("text").to_pylist()],
                              np.int64).reshape(-1, len(_COUNTS))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "lang", "source")), *map(pa.array, counts.T)],
                names=["doc_id", "lang", "source", *_COUNTS])

    return bounded_batches(documents.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"),
        F.col("text").cast("binary").alias("text"))).mapInArrow(run, STATISTICS)


def _share(part: str, whole: str, prior: float) -> Column:
    """The root of a share, which evens out its spread; ``prior`` steadies short texts."""
    return F.sqrt(F.col(part) / (F.col(whole) + prior))


def features() -> dict[str, tuple[Column, float]]:
    """What is judged: each statistic's expression and the least standard deviation it is taken to have."""
    return {
        "word_length": (F.log((F.col("word_chars") + 50) / (F.col("n_words") + 10)), 0.06),
        "symbols": (_share("n_symbols", "word_chars", 100), 0.03),
        "repeated_words": (_share("n_repeat_words", "n_words", 50), 0.09),
        "repeated_lines": (_share("n_dup_lines", "n_words", 50), 0.05),
        "capitals": (_share("n_upper", "word_chars", 100), 0.05),
        "marks": (_share("n_marks", "word_chars", 100), 0.04),
    }


def _strata(stats: DataFrame, least: int) -> DataFrame:
    """Add ``stratum``: language and source, or the language or the corpus where those have too few documents."""
    both = stats.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    by_lang = both.groupBy("lang").agg(F.sum(F.when(F.col("n") < least, F.col("n")).otherwise(0)).alias("rest"))
    level = both.alias("b").join(by_lang.alias("l"), F.expr("b.lang <=> l.lang")).select(
        F.col("b.lang").alias("_lang"), F.col("b.source").alias("_source"),
        F.when(F.col("n") >= least, F.to_json(F.array("b.lang", "b.source")))
        .when(F.col("rest") >= least, F.to_json(F.array("b.lang"))).otherwise("[]").alias("stratum"))
    return stats.join(level, F.expr("lang <=> _lang AND source <=> _source")).drop("_lang", "_source")


def _distance2(size: int) -> Column:
    """Squared Mahalanobis distance of array ``x`` from ``mean`` under the whitening rows ``white``."""
    apart = [F.col("x")[i] - F.col("mean")[i] for i in range(size)]
    total = F.lit(0.0)
    for i in range(size):  # white is lower triangular, row by row
        row = F.lit(0.0)
        for j in range(i + 1):
            row = row + F.col("white")[i * size + j] * apart[j]
        total = total + row * row
    return total


def _estimator(size: int, core: float, floors: np.ndarray):
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]

    def estimate(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("step")
        n = group["n"].to_numpy()
        last = int(np.searchsorted(np.cumsum(n), core * n.sum())) + 1
        part = group.iloc[:last]
        total = part["n"].sum()
        mean = np.sum(np.vstack(part["sums"].to_numpy()), axis=0) / total
        products = np.sum(np.vstack(part["products"].to_numpy()), axis=0) / total
        spread = np.zeros((size, size))
        for (i, j), value in zip(pairs, products, strict=True):
            spread[i, j] = spread[j, i] = value - mean[i] * mean[j]
        # The core is cut off at its rim, which shrinks its spread; the floors also keep the matrix invertible.
        spread = spread / core + np.diag(floors**2)
        white = np.linalg.inv(np.linalg.cholesky(spread))
        return pd.DataFrame({"stratum": [group["stratum"].iloc[0]], "mean": [mean.tolist()],
                             "white": [white.ravel().tolist()]})

    return estimate


def robust_distances(points: DataFrame, floors: list[float], rules: Rules) -> DataFrame:
    """Add ``distance`` to ``points`` (``stratum`` and the statistics ``x``), from its stratum's core."""
    size = len(floors)
    medians = points.groupBy("stratum").agg(*[F.expr(f"percentile_approx(x[{i}], 0.5, 1000)").alias(f"m{i}")
                                              for i in range(size)])
    start = np.diag(1 / np.array(floors)).ravel().tolist()
    estimates = medians.select("stratum", F.array(*[f"m{i}" for i in range(size)]).alias("mean"),
                               F.lit(start).cast("array<double>").alias("white"))
    sums = F.array(*[F.sum(F.col("x")[i]) for i in range(size)])
    products = F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(size) for j in range(i + 1)])
    estimate = _estimator(size, rules.core, np.array(floors))
    for _ in range(rules.steps):
        step = F.floor(8 * F.log(_distance2(size) + 1e-6))
        moments = points.join(stored(estimates, "estimates"), "stratum").groupBy("stratum", step.alias("step")).agg(
            F.count(F.lit(1)).alias("n"), sums.alias("sums"), products.alias("products"))
        estimates = moments.groupBy("stratum").applyInPandas(
            estimate, "stratum string, mean array<double>, white array<double>")
    return points.join(stored(estimates, "estimates"), "stratum").withColumn(
        "distance", F.sqrt(_distance2(size))).drop("mean", "white")


def judge(documents: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The counts of every document, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of the words in repeated windows. Such documents,
    null and empty texts among them, have no distance and are not kept. Strata
    with fewer than ``min_stratum`` documents share the estimates of what is
    left of their language, or of the corpus. Null languages and sources are
    strata like others; repeated rows are judged alike; other columns are ignored.
    """
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"))
    stats = stored(text_statistics(documents, rules.window).withColumn("base_failed", failed), "statistics")
    judged = features()
    points = _strata(stats.where(~F.col("base_failed")), rules.min_stratum).withColumn(
        "x", F.array(*[x for x, _ in judged.values()]))
    points = stored(points, "points")
    passed = robust_distances(points, [floor for _, floor in judged.values()], rules).drop("x")
    out = passed.withColumn("kept", F.col("distance") <= rules.cutoff).unionByName(
        stats.where("base_failed").withColumn("kept", F.lit(False)), allowMissingColumns=True)
    return out.select("doc_id", "lang", "source", *_COUNTS, "base_failed", "stratum", "distance", "kept")
