"""Quality rules, toxicity, boilerplate lines and licences, on rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from vigil.llm import boilerplate, licenses, quality, toxicity

SCHEMA = "doc_id long, text string, lang string, source string"


def prose(rng, n, words=400):
    letters = str.maketrans("0123456789", "abcdefghij")
    return " ".join(f"{rng.choice('klmnopqr')}word{rng.randrange(words)}".translate(letters) for _ in range(n))


def plain_counts(text, window=8):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = Counter(tuple(words[k:k + window]) for k in range(len(words) - window + 1))
    inside = {j for k in range(len(words) - window + 1) if seen[tuple(words[k:k + window])] > 1 for j in range(k, k + window)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(inside))


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(1)
    part = prose(rng, 12)
    texts = [None, "", " \n\t", "one", "é ü   x\x1fy", f"{part} {part}\n{part}\n\n{part}", "# a | b\n# a | b\r\n",
             " ".join(["same"] * 50), prose(rng, 3000), "\U0001f600 " * 9]
    rows = [(k, t, "en", "s") for k, t in enumerate(texts)]
    got = {r["doc_id"]: tuple(r)[3:8] for r in quality.text_statistics(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {k: plain_counts(t) for k, t, *_ in rows}


def test_outliers_are_rejected_and_ordinary_texts_kept(spark):
    rng = random.Random(2)
    rows, junk = [], set()
    for k in range(900):
        text = prose(rng, rng.randrange(40, 200))
        if k % 7 == 0:  # a seventh of a stratum is junk
            text = text.replace(" ", "&&& ")
            junk.add(k)
        rows.append((k, text, "en" if k % 3 else None, "big" if k % 2 else f"s{k % 5}"))
    rows += [(1000, None, "en", "big"), (1001, "", None, None), (1002, "too short", "xx", None)]
    docs = spark.createDataFrame(rows + rows[:1], SCHEMA).selectExpr("*", "1 AS kept", "2 AS n_words")
    got = quality.judge(docs.drop("n_words", "kept")).collect()
    assert len(got) == len(rows) + 1
    assert {r["doc_id"] for r in got if not r["kept"]} == junk | {1000, 1001, 1002}
    assert quality.judge(docs).count() == len(got)
    assert quality.judge(docs.where("false")).collect() == []


def test_pairs_of_terms_decide_toxicity(spark):
    """Made-up texts: only the two words together are marked, so single weights cannot tell them apart."""
    rng = random.Random(3)
    rows, labels = [], []
    for k in range(1600):
        words = [f"w{rng.randrange(60)}" for _ in range(30)]
        insult, group = k % 2, k // 2 % 2
        words += ["grumbly"] * insult + ["marsfolk"] * group
        rng.shuffle(words)
        rows.append((k, " ".join(words)))
        labels.append((k, insult & group))
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    marks = spark.createDataFrame([*labels[:1200], (None, 1), (7, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity(docs, marks).collect()}
    assert len(scores) == len(rows) + 2 and all(0 <= s <= 1 for s in scores.values())
    wrong = [k for k, toxic in labels[1200:] if (scores[k] >= 0.5) != bool(toxic)]
    assert len(wrong) <= 4
    assert scores[5000] == scores[5001] < 0.5
    one_kind = toxicity.toxicity(docs, marks.where("toxic = 0")).select("score").distinct().collect()
    assert len(one_kind) == 1
    assert toxicity.toxicity(docs.where("false"), marks).collect() == []


def test_words_that_say_nothing_alone(spark):
    """Made-up texts, marked if they have both of two words or neither: each word is as frequent in both kinds."""
    rng = random.Random(5)
    rows, labels = [], []
    for k in range(4000):
        one, two = rng.random() < 0.5, rng.random() < 0.5
        words = [f"{rng.choice('abcdefgh')}{rng.randrange(60)}" for _ in range(25)] + ["grumbly"] * one + ["marsfolk"] * two
        rng.shuffle(words)
        rows.append((k, " ".join(words)))
        labels.append((k, int(one == two)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = toxicity.toxicity(docs, spark.createDataFrame(labels[:3000], "doc_id long, toxic int")).where("doc_id >= 3000").collect()
    assert sum((r["score"] >= 0.5) == bool(labels[r["doc_id"]][1]) for r in scores) >= 950


def test_recurring_templates_go_and_copies_stay(spark):
    rng = random.Random(4)
    rows = []
    for k in range(40):
        body = [prose(rng, 12, 5000) for _ in range(3)]
        body.insert(k % 4, f"Posted on 2024-01-{k:02d} by user{k} in the general news section")
        rows.append((k, "\n".join(body)))
    copied = "\n".join(prose(rng, 12, 5000) for _ in range(4))
    rows += [(100 + k, copied) for k in range(50)] + [(200, None), (201, ""), (202, "\n\n"), (None, "Lone row")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 AS line")
    got = {r["doc_id"]: r for r in boilerplate.drop_boilerplate(docs).collect()}
    assert len(got) == len(rows)
    for k, text in rows:
        want = text if text is None else "\n".join(x for x in text.split("\n") if not x.startswith("Posted"))
        assert got[k]["text"] == want and got[k]["line"] == 7
        assert got[k]["dropped_lines"] == (k is not None and k < 40)
    assert boilerplate.drop_boilerplate(docs.where("false")).collect() == []


def test_numbers_and_source_code_stay(spark):
    """Made-up files: rows of numbers and common lines of code are alike in all of them, one notice is too."""
    rng = random.Random(8)
    code = ["}", "return x", "else {", "    i += 1", "import os", "from typing import Any", "for (int i = 0; i < n; i++) {", "#include <stdio.h>"]
    notice = "This file is part of the example collection and comes without warranty"
    rows, want = [], {}
    for k in range(60):
        numbers = [" ".join(str(rng.randrange(10**6)) for _ in range(5)) for _ in range(3)]
        body = [*numbers, *code, prose(rng, 12, 5000)]
        rng.shuffle(body)
        want[k] = "\n".join(body)
        rows.append((k, "\n".join([body[0], notice, *body[1:]])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 AS dropped_lines", "8 AS _id", "9 AS _drops")
    got = boilerplate.drop_boilerplate(docs)
    assert got.columns == ["doc_id", "text", "_id", "_drops", "dropped_lines"]
    assert {r["doc_id"]: r["text"] for r in got.collect()} == want


def brute_force(words, template, threshold):
    """The best Dice coefficient of any passage as long as the template."""
    size = min(len(template), len(words))
    return max((licenses.dice(licenses.bigrams(words[k:k + size]), licenses.bigrams(template))
                for k in range(len(words) - size + 1)), default=0.0)


@pytest.mark.parametrize("changed", range(4))
def test_best_passage_equals_brute_force(changed):
    rng = random.Random(changed)
    template = "this work is licensed under the example public licence version 3".split()
    scanner = licenses.Scanner([("X", " ".join(template))], 0.6)
    for _ in range(60):
        passage = list(template)
        for _ in range(changed):
            passage[rng.randrange(len(passage))] = "other"
        words = [rng.choice(["the", "is", "licensed", "zz"]) for _ in range(rng.randrange(20))]
        at = rng.randrange(len(words) + 1)
        words[at:at] = passage
        best = brute_force(words, template, 0.6)
        found = scanner.scan(" ".join(words))
        assert bool(found) == (best >= 0.6)
        if found:
            assert found[0][1] == pytest.approx(best, abs=0.12) and found[0][1] <= best + 1e-12


def test_licenses_of_documents(spark):
    rows = [(1, "Some text.\nReleased under the MIT License.\nMore text."), (2, None), (3, ""), (4, "The license to kill"),
            (5, "This work is licensed under the GNU General Public License, version 3."),
            (5, "ALL RIGHTS RESERVED - released under the MIT license")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS license")
    got = sorted((r["doc_id"], r["license"] or "") for r in licenses.find_licenses(docs).collect())
    assert got == [(1, "MIT"), (2, ""), (3, ""), (4, ""), (5, "GPL-3.0"), (5, "MIT"), (5, "all-rights-reserved")]
    assert licenses.find_licenses(docs.where("false")).collect() == []


def test_every_notice_is_reported_as_its_own_licence():
    scanner = licenses.Scanner(licenses.TEMPLATES, 0.8)
    for name, text in licenses.TEMPLATES:
        found = scanner.scan(f"some words before {text} and some behind")
        assert [(f[0], f[1]) for f in found] == [(name, 1.0)], name


def test_repeated_windows_of_short_texts():
    h = np.arange(8, dtype=np.uint64)
    assert quality.repeated_words(h, 8) == 0
    assert quality.repeated_words(np.zeros(9, np.uint64), 8) == 9
