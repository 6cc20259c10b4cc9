"""Spelling variants against comparisons of all pairs of words, on rows made up for the tests."""

import random
import re
from collections import Counter

import pytest

from vigil.llm.spelling import Rules, group_variants, spelling_variants, word_counts


def near(a, b):
    """Exactly one letter replaced, more or less."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute_force(counts, dominance=10):
    out = {}
    for word, n in counts.items():
        around = [w for w in counts if near(word, w)]
        best = min(around, key=lambda w: (-counts[w], w), default=None)
        form = best if best is not None and counts[best] >= dominance * n else None
        out[word] = [form, word, n, len(around), form and counts[form]]
    for word in out:
        root = word
        while out[root][0]:
            root = out[root][0]
        out[word][1] = root
    return {word: tuple(row) for word, row in out.items()}


def made_up_words(rng, n):
    letters = "abé"
    words = {"".join(rng.choices(letters, k=rng.randrange(7, 11))) for _ in range(n)}
    words |= {"prefixes" + "".join(rng.choices("abcdefgh", k=3)) for _ in range(n)}
    words |= {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "baaaaaa", "z" * 60, "z" * 61, "ÿ" * 7, "ÿ" * 8}
    return {w: 10 ** rng.randrange(5) * rng.randrange(2, 5) for w in words}


@pytest.mark.parametrize("tile", [1000, 12])
def test_variants_equal_all_pairs(spark, tile):
    counts = made_up_words(random.Random(tile), 250)
    words = spark.createDataFrame(list(counts.items()), "word string, n long").selectExpr("*", "1 AS form", "2 AS size")
    rows = group_variants(words, Rules(tile=tile)).collect()
    assert len(rows) == len(counts)
    assert {r["word"]: tuple(r)[1:] for r in rows} == brute_force(counts)


def test_words_of_texts(spark):
    rng = random.Random(2)
    pieces = ["Spelling", "spelling", "SPELING", "Ünïcodé", "ünïcodé", "short", "don't", "letters7more", "Œuvres", "ß" * 8, "\U0001f600",
              "separated", "×÷×÷×÷×"]
    texts = [rng.choice([" ", "\n", "-"]).join(rng.choices(pieces, k=30)) for _ in range(60)] + [None, "", "onlyonce", "x" * 100_000]
    want = Counter()
    for text in texts:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        want.update("".join(c.lower() if c < "\x80" else c for c in run) for run in runs if len(run) >= 7)
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    assert {r["word"]: r["n"] for r in word_counts(docs).collect()} == {w: n for w, n in want.items() if n >= 2}


def test_no_words(spark):
    empty = spark.createDataFrame([(None,), ("",)], "text string")
    assert spelling_variants(empty).collect() == []
    assert spelling_variants(empty.where("false")).collect() == []
