"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its terms: words in lower case without punctuation at
their ends, and the beginnings of words, so that inflected forms of a word
share a term. The model adds a weight for every term and the inner product of
two factor vectors for every pair of terms. The pairs catch what single words
do not show, such as an insult together with the mention of a group.

The model is fitted on the driver to a bounded sample of labelled documents;
scoring reads every document in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import bounded_batches

_ENDS = ".,;:!?\"'()[]{}<>*_-"


@dataclass(frozen=True)
class Settings:
    """``sample``: the most labelled documents the model is fitted to. ``least_documents``: in how many of them a
    term occurs to be part of the model. ``least_z``: how clearly it prefers one label by itself, or ``least_pair_z``
    together with another of the ``paired`` most frequent terms."""

    sample: int = 16_000
    bits: int = 22
    prefixes: tuple[int, ...] = (4, 5, 6)
    least_documents: int = 3
    least_z: float = 4.5
    least_pair_z: float = 7.0
    paired: int = 2000
    factors: int = 8
    epochs: int = 150
    rate: float = 0.1
    decay: float = 1e-4
    seed: int = 42


@dataclass(frozen=True)
class Model:
    """``terms``: sorted hashes; ``weights`` and ``factors`` have a row for each, ``bias`` holds for any text."""

    settings: Settings
    bias: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray


def word_terms(word: str, settings: Settings) -> set[int]:
    """The hashed terms of a word: itself and its beginnings."""
    word = word.strip(_ENDS)
    mask = (1 << settings.bits) - 1
    names = [word] + [f"{word[:n]}*" for n in settings.prefixes if len(word) >= n]
    return {xxhash.xxh64_intdigest(n.encode("utf-8", "replace"), settings.seed) & mask for n in names} if word else set()


class _Terms(dict):
    """The terms of frequent words, only those in ``known`` if it is given, as positions in it."""

    def __init__(self, settings: Settings, known: np.ndarray | None = None):
        super().__init__()
        self.settings = settings
        self.known = None if known is None else {int(t): k for k, t in enumerate(known)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > 500_000:
            self.clear()
        terms = word_terms(word, self.settings)
        if self.known is not None:
            terms = {self.known[t] for t in terms if t in self.known}
        found = self[word] = tuple(terms)
        return found

    def of(self, text: str | None) -> np.ndarray:
        found: set[int] = set()
        for terms in map(self.__getitem__, set((text or "").lower().split())):
            if terms:
                found.update(terms)
        return np.fromiter(found, np.int64, len(found))


def labelled_terms(documents: DataFrame, labels: DataFrame, settings: Settings) -> DataFrame:
    """``toxic`` and the ``terms`` of a sample of labelled documents, chosen by a hash of their ids."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic"))
    total = known.count()
    share = int(1_000_000 * min(1.0, settings.sample / max(total, 1)))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(settings.seed)), F.lit(1_000_000)) < share)
    # The sample has a proven bound, so its ids may go to every task.
    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = _Terms(settings)
        for batch in batches:
            own = [np.sort(terms.of(t)).astype(np.uint32).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(own, pa.binary())], ["toxic", "terms"])

    return bounded_batches(found).mapInArrow(run, "toxic int, terms binary")


def _sums(values: np.ndarray, to: np.ndarray, length: int) -> np.ndarray:
    return np.bincount(to, weights=values, minlength=length)


def _telling_pairs(own: list[np.ndarray], y: np.ndarray, seen: np.ndarray, settings: Settings) -> np.ndarray:
    """Frequent terms that prefer one label together with another one, whatever they do alone.

    Terms that nearly all documents have, or that nearly always come together, say nothing more as a pair.
    """
    common = np.argsort(-seen, kind="stable")[:settings.paired]
    common = common[seen[common] >= settings.least_documents]
    place = np.full(len(seen), -1, np.int32)
    place[common] = np.arange(len(common))
    both, toxic = np.zeros((2, len(common), len(common)), np.float32)
    for first in range(0, len(own), 1000):
        has = np.zeros((len(own[first:first + 1000]), len(common)), np.float32)
        for row, terms in zip(has, own[first:first + 1000], strict=True):
            found = place[terms]
            row[found[found >= 0]] = 1
        both += has.T @ has
        toxic += has.T @ (has * y[first:first + 1000, None].astype(np.float32))
    # What one term leads to expect of a pair is the share of toxic documents among its own.
    alone = (toxic.diagonal() + 1) / (both.diagonal() + 1 / max(y.mean(), 1e-9))
    clear = np.ones_like(both, bool)
    for expected in (alone[:, None], alone[None, :], np.float32(y.mean())):
        spread = np.sqrt(np.maximum(both * expected * (1 - expected), 1))
        clear &= np.abs(toxic - both * expected) >= settings.least_pair_z * spread
    clear &= both >= settings.least_documents
    return common[clear.any(1)]


def fit(examples: list[tuple[int, bytes]], settings: Settings) -> Model:
    """Fit the machine to (label, terms) by Adagrad on the whole sample at a time.

    With one label only, or none, the model has no terms and scores every text alike.
    """
    examples = sorted(examples)  # the order of tasks must not matter
    y = np.array([label for label, _ in examples], np.float64)
    share = (y.sum() + 0.5) / (len(y) + 1.0) if len(y) else 0.01
    bias = float(np.log(share / (1 - share)))
    empty = np.zeros(0, np.int64)
    if not 0 < y.sum() < len(y):
        return Model(settings, bias, empty, np.zeros(0), np.zeros((0, settings.factors)))
    own = [np.frombuffer(terms, np.uint32) for _, terms in examples]
    seen, toxic = np.zeros((2, 1 << settings.bits), np.float32)
    for label, terms in zip(y, own, strict=True):  # a document has each term once
        seen[terms] += 1
        toxic[terms] += label
    p = y.mean()
    often = np.flatnonzero(seen >= settings.least_documents)
    z = (toxic[often] - seen[often] * p) / np.sqrt(seen[often] * p * (1 - p))
    known = np.union1d(often[np.abs(z) >= settings.least_z], _telling_pairs(own, y, seen, settings))
    place = np.full(1 << settings.bits, -1, np.int32)
    place[known] = np.arange(len(known))
    own = [places[places >= 0] for places in (place[terms] for terms in own)]
    row, term = np.repeat(np.arange(len(own)), [len(t) for t in own]), np.concatenate(own)
    n, m, k = len(y), len(known), settings.factors
    w, v = np.zeros(m), np.random.default_rng(settings.seed).normal(0, 0.01, (m, k))
    past_b, past_w, past_v = 1e-8, np.full(m, 1e-8), np.full((m, k), 1e-8)
    for _ in range(settings.epochs):
        sums = np.column_stack([_sums(v[term, f], row, n) for f in range(k)])
        squares = _sums((v**2).sum(1)[term], row, n)
        score = bias + _sums(w[term], row, n) + 0.5 * ((sums**2).sum(1) - squares)
        wrong = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y) / n
        step_b = wrong.sum()
        step_w = _sums(wrong[row], term, m) + settings.decay * w
        from_row = _sums(wrong[row], term, m)[:, None] * v
        step_v = np.column_stack([_sums(wrong[row] * sums[row, f], term, m) for f in range(k)]) - from_row + settings.decay * v
        past_b, past_w, past_v = past_b + step_b**2, past_w + step_w**2, past_v + step_v**2
        bias -= settings.rate * step_b / past_b**0.5
        w -= settings.rate * step_w / np.sqrt(past_w)
        v -= 0.3 * settings.rate * step_v / np.sqrt(past_v)
    return Model(settings, float(bias), known, w, v)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every whole text.

    A null or empty text has no terms and gets the score of the bias alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = _Terms(model.settings, model.terms)
        for batch in batches:
            scores = []
            for text in batch.column("text").to_pylist():
                own = terms.of(text)
                factors = model.factors[own]
                pairs = 0.5 * float((factors.sum(0) ** 2 - (factors**2).sum(0)).sum())
                total = model.bias + float(model.weights[own].sum()) + pairs
                scores.append(1 / (1 + float(np.exp(-max(-30.0, min(30.0, total))))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    return bounded_batches(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))).mapInArrow(
        run, "doc_id long, score double")


def toxicity(documents: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Score all ``documents`` (``doc_id``, ``text``) with a model learnt from ``labels`` (``doc_id``, ``toxic``).

    Rows of ``labels`` with nulls are passed over; several labels of a document
    count as toxic if one does. Other columns are ignored.
    """
    examples = [(r["toxic"], bytes(r["terms"])) for r in labelled_terms(documents, labels, settings).collect()]
    return score(documents, fit(examples, settings))
