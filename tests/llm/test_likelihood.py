"""The hidden Markov model against sums over all paths and plain word counts, on rows made up for the tests."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm import jobs
from vigil.llm.likelihood import Model, Settings, expected_counts, likelihoods, log_likelihoods


def small_model(states=3, words=4):
    rng = np.random.default_rng(1)
    start, moves, emitted = rng.random(states), rng.random((states, states)), rng.random((words, states))
    return Model(start / start.sum(), moves / moves.sum(1, keepdims=True), emitted / emitted.sum(0))


def paths(sequence, model):
    """Every path of states with its probability together with ``sequence``."""
    for path in itertools.product(range(len(model.start)), repeat=len(sequence)):
        p = model.start[path[0]] * model.words[sequence[0], path[0]]
        for before, state, word in zip(path, path[1:], sequence[1:], strict=False):
            p *= model.moves[before, state] * model.words[word, state]
        yield path, p


SEQUENCES = [np.array(s, np.uint16) for s in ([0], [1, 1, 2], [3, 0, 0, 1, 2, 3], [2, 2], [0, 1, 3])]


def test_likelihoods_equal_the_sum_over_all_paths():
    model = small_model()
    want = [math.log10(sum(p for _, p in paths(s, model))) for s in SEQUENCES]
    assert log_likelihoods(SEQUENCES, model) == pytest.approx(want)
    assert np.isfinite(log_likelihoods([np.zeros(50_000, np.uint16)], model)).all()


def test_expected_counts_equal_the_sum_over_all_paths():
    model = small_model()
    start, moves, words = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))
    for s in SEQUENCES:
        all_paths = list(paths(s, model))
        total = sum(p for _, p in all_paths)
        for path, p in all_paths:
            start[path[0]] += p / total
            for before, state in itertools.pairwise(path):
                moves[before, state] += p / total
            for word, state in zip(s, path, strict=True):
                words[word, state] += p / total
    for got, want in zip(expected_counts(SEQUENCES, model), (start, moves, words), strict=True):
        assert got == pytest.approx(want)


def base_scores(rows):
    """By the definition: (tokens, known tokens, score) of each text, learnt from rows marked for it."""
    texts = [[*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in t or "")), None] for _, t, _ in rows]
    counts = Counter(w for words, row in zip(texts, rows, strict=True) if row[2] for w in words)
    n = sum(counts.values())
    return n, [(len(words), sum(w in counts for w in words),
                sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in words)) for words in texts]


@pytest.mark.parametrize("most", [50_000, 40])
def test_scores_of_texts_in_two_languages(spark, most):
    """Made-up texts: two sets of words that never mix, which only a model with states can make use of."""
    rng = random.Random(3)
    rows = []
    for k in range(400):
        kind = "ab"[k % 2]
        rows.append((k, " ".join(f"{kind}{min(rng.randrange(90), rng.randrange(90))}" for _ in range(rng.randrange(5, 80))), k % 5 > 0))
    rows += [(900, None, True), (901, "", False), (902, "Ünknown WORDS \x1f \t\n here", False), (None, "a1 b1", None), (7, "a1", True),
             (7, "a1", True), (903, "a1 " * 30_000, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").selectExpr("*", "1 AS score", "'x' AS word")
    got = likelihoods(docs, F.col("learn"), Settings(words=most)).collect()
    n, want = base_scores(rows)
    assert len(got) == len(rows) and {r["train_tokens"] for r in got} == {n}
    found = sorted((r["doc_id"] or -1, r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in got)
    assert found == sorted((row[0] or -1, t, k, round(score, 6)) for row, (t, k, score) in zip(rows, want, strict=True))
    new = [r for r in got if r["doc_id"] is not None and r["doc_id"] < 400 and r["doc_id"] % 5 == 0]
    gain = sum(r["score"] - r["base_score"] for r in new) / sum(r["n_tokens"] for r in new)
    assert gain > 0.2  # log10(2) = 0.3 at best


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    got = likelihoods(docs, F.lit(False)).collect()
    assert len(got) == 2 and all(r["n_known"] == 0 and math.isfinite(r["score"]) for r in got)
    assert likelihoods(docs.where("false"), F.lit(True)).collect() == []


def test_held_out_documents_are_likelier_by_the_model(spark, sf001):
    got = jobs.likelihood_scores(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert got[2] > 50 and got[0] > 0.95 * got[1]
