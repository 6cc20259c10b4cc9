"""Text enrichment: retries, outcome counts, and reruns that only redo unfinished rows."""

import collections

from vigil.operators.enrich import FAILED, SKIPPED_EMPTY, SUCCEEDED, enrich_rows, outcome_counts
from vigil.plans import slides


def make_flaky():
    """Made-up generator: a text starting with 'fail-N' fails its first N calls."""
    calls = collections.Counter()

    def flaky(text: str) -> str:
        calls[text] += 1
        n = int(text.split()[0].split("-")[1]) if text.startswith("fail-") else 0
        if calls[text] <= n:
            return "Error: busy" if calls[text] % 2 else ""
        return f"summary of {text[:10]}"

    return flaky


def test_retries_and_outcomes(spark):
    flaky = make_flaky()
    # Made-up documents: 0, 1 or 2 failures recover within three attempts; 3 failures exhaust them.
    rows = [(i, f"fail-{i % 4} doc {i}") for i in range(20)] + [(100, ""), (101, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    out = {r["doc_id"]: r for r in enrich_rows(df, "text", "doc_id", flaky, backoff=0, pause=0).collect()}
    for i in range(20):
        r = out[i]
        if i % 4 == 3:
            assert (r["status"], r["attempts"], r["output"]) == (FAILED, 3, None)
        else:
            assert (r["status"], r["attempts"]) == (SUCCEEDED, i % 4 + 1)
            assert r["output"].startswith("summary of")
    assert out[100]["status"] == SKIPPED_EMPTY and out[101]["status"] == SKIPPED_EMPTY
    counts = {r["status"]: r["n_rows"] for r in outcome_counts(
        enrich_rows(df, "text", "doc_id", lambda t: "ok", backoff=0, pause=0)).collect()}
    assert counts == {SUCCEEDED: 20, SKIPPED_EMPTY: 2}


def test_second_run_only_retries_failures(spark, sf001):
    def fails_on_odd_ids(text: str) -> str:
        return "Error: nope" if len(text) % 2 else "a description"

    first = {r["file_id"]: r["status"] for r in
             slides.slide_descriptions(spark, sf001, generator=fails_on_odd_ids).collect()}
    assert set(first.values()) <= {SUCCEEDED, FAILED, SKIPPED_EMPTY}
    again = {r["file_id"]: r["status"] for r in
             slides.slide_descriptions(spark, sf001, generator=lambda t: "a description").collect()}
    assert set(again) == set(first)
    for fid, status in first.items():
        if status == SUCCEEDED:
            assert again[fid] == SUCCEEDED
        if status == FAILED:
            assert again[fid] == SUCCEEDED
