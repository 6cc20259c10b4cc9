"""Excerpts agree with a plain Python cut of the same texts, on every document."""

import os

import pyarrow.parquet as pq
import pytest

from vigil.plans import shared, slides


def python_excerpt(text, skip_lines, max_bytes):
    if text is None:
        body = ""
    else:
        parts = text.split("\n")
        body = "\n".join(parts[skip_lines:]) if len(parts) > skip_lines else ""
    raw = body.encode("utf-8")
    cut = raw[:max_bytes]
    while True:
        try:
            excerpt = cut.decode("utf-8")
            break
        except UnicodeDecodeError:
            cut = cut[:-1]
    excerpt = excerpt.rstrip("\n")
    return excerpt, len(excerpt.encode("utf-8")), len(raw) > max_bytes, excerpt == ""


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_document_excerpts_match_python(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r["doc_id"]: (r["excerpt"], r["excerpt_bytes"], r["truncated"], r["empty"])
           for r in shared.document_excerpts(spark, root).collect()}
    table = pq.read_table(os.path.join(root, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    assert len(got) == len(table)
    for row in table:
        assert got[row["doc_id"]] == python_excerpt(row["text"], 14, 10_000), row["doc_id"]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_slide_excerpts_match_python(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r["file_id"]: (r["excerpt"], r["excerpt_bytes"], r["truncated"], r["empty"])
           for r in slides.slide_excerpts(spark, root).collect()}
    table = pq.read_table(os.path.join(root, "slide_files.parquet")).to_pylist()
    decks = [r for r in table if r["file_kind"] in ("md", "pdf")]
    assert len(got) == len(decks)
    for row in decks:
        skip = 14 if row["file_kind"] == "md" else 0
        assert got[row["file_id"]] == python_excerpt(row["text"], skip, 10_000), row["file_id"]


def test_multibyte_character_across_the_cap(spark):
    # Made-up text: 9,999 ASCII bytes followed by a three-byte character.
    text = "\n" * 14 + "a" * 9_999 + "€" + "tail"
    df = spark.createDataFrame([(1, text), (2, None), (3, "only\nthree\nlines")], "doc_id long, text string")
    from vigil.operators.enrich import text_excerpt
    rows = {r["doc_id"]: r for r in text_excerpt(df, "text").collect()}
    assert rows[1]["excerpt"] == "a" * 9_999 and rows[1]["truncated"] and rows[1]["excerpt_bytes"] == 9_999
    assert rows[2]["excerpt"] == "" and rows[2]["empty"]
    assert rows[3]["excerpt"] == "" and rows[3]["empty"] and not rows[3]["truncated"]
