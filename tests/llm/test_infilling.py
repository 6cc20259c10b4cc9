"""Fill-in-the-middle texts against a plain reading of the rules, on rows made up for the tests."""

import hashlib
import random
import re

from vigil.llm import infilling, jobs


def plain(doc_id, text):
    """The rules, unit by unit."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    rng = random.Random(5)
    pieces = ["word", "Two", " ", "\n", "é", "\U0001f600", "<", "<P", "S>", "M", ">", "7", "\x00", "ſ", "<S>"]
    made = ["".join(rng.choices(pieces[:-1], k=rng.randrange(1, 40))) for _ in range(400)]
    return [None, "", " ", "x", "a<P>b", "<S>", "<M>" * 3, "ab " * 1000, *made, *made[:20]]


def test_texts_equal_a_plain_computation_and_come_back(spark):
    rows = list(enumerate(texts())) + [(-5, "negative id"), (2**62, "large id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS form", "1 AS output")
    got = {r["doc_id"]: r for r in infilling.restored_texts(infilling.fill_in_middle(docs)).collect()}
    assert len(got) == len(rows)
    assert {r["form"] for r in got.values()} == {"plain", "psm", "spm"}
    for doc_id, text in rows:
        r = got[doc_id]
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == plain(doc_id, text)
        assert r["restored"] == (text or "")
    assert infilling.fill_in_middle(docs.where("false")).collect() == []


def test_rows_without_an_id_and_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(None, "some text"), (None, "some text"), (3, None), (3, None)], "doc_id long, text string")
    got = infilling.fill_in_middle(docs).collect()
    assert len(got) == 4 and got[0] == got[1]


def test_units_of_very_long_texts():
    assert infilling.unit_ends("a" * 3_000_000) == [3_000_000]
    text = "ab 1" * 700_000
    ends = infilling.unit_ends(text)
    assert len(ends) == 2_100_000 and ends[:4] == [2, 3, 4, 6] and ends[-1] == len(text)


def test_the_job_gives_checksums(spark, sf001):
    got = {r["doc_id"]: r for r in jobs.infilling_texts(spark, sf001).collect()}
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len(docs)
    for doc_id, text in docs:
        n, form, prefix, middle, output = plain(doc_id, text)
        want = (n, form, prefix, middle, hashlib.sha256(output.encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
        assert tuple(got[doc_id])[1:] == want
