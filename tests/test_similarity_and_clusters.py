"""Similarity joins against NumPy all-pairs, and account clusters against a union-find."""

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from vigil.operators.similarity import lsh_parameters, near_duplicates_exact, near_duplicates_lsh
from vigil.plans import accounts, embeddings


def brute_force_pairs(root, threshold=0.4):
    rows = pq.read_table(os.path.join(root, "embeddings.parquet"), columns=["vec_id", "embedding"]).to_pylist()
    good = []
    for r in rows:
        v = r["embedding"]
        if v is None or len(v) == 0 or any(x is None or math.isnan(x) for x in v):
            continue
        a = np.asarray(v, dtype=np.float64)
        n = np.linalg.norm(a)
        if n > 0:
            good.append((r["vec_id"], a / n))
    out = {}
    for i in range(len(good)):
        for j in range(i + 1, len(good)):
            (ia, va), (ib, vb) = good[i], good[j]
            if len(va) != len(vb):
                continue
            c = float(va @ vb)
            if c >= threshold:
                out[(min(ia, ib), max(ia, ib))] = c
    return out


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_exact_pairs_match_all_pairs(spark, request, which):
    root = request.getfixturevalue(which)
    want = brute_force_pairs(root)
    got = {(r[0], r[1]): r[2] for r in embeddings.embedding_near_duplicates(spark, root).collect()}
    assert set(got) == set(want)
    for k, c in got.items():
        assert abs(c - want[k]) <= 1e-9


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_lsh_pairs_are_true_and_recall_is_high(spark, request, which):
    root = request.getfixturevalue(which)
    want = brute_force_pairs(root)
    first = embeddings.embedding_duplicates_lsh(spark, root, seed=7).collect()
    again = embeddings.embedding_duplicates_lsh(spark, root, seed=7).collect()
    got = {(r[0], r[1]): r[2] for r in first}
    assert sorted(first) == sorted(again)
    assert len(got) == len(first)
    for k, c in got.items():
        assert k in want and abs(c - want[k]) <= 1e-6 * max(1.0, abs(want[k]))
    if want:
        assert len(got) >= 0.8 * len(want)


def made_up_vectors(n, dim):
    """Random vectors, the last quarter near copies of the first one, and their pairs at cosine 0.5 or more."""
    rng = np.random.default_rng(3)
    x = rng.standard_normal((n, dim))
    x[-n // 4:] = x[0] + 0.1 * rng.standard_normal((n // 4, dim))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    cosine = unit @ unit.T
    return x, {(i, j): cosine[i, j] for i, j in zip(*np.nonzero(np.triu(cosine >= 0.5, 1)))}


def test_exact_pairs_of_many_tiles_spread_over_tasks(spark):
    x, want = made_up_vectors(400, 12)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, [1.0] * 5), (1001, [2.0] * 5), (1002, [math.inf] * 5)]
    df = spark.createDataFrame(rows, "id long, v array<double>")
    pairs = near_duplicates_exact(df, "id", "v", 0.5, tile_rows=16)
    got = pairs.collect()
    found = {(r[0], r[1]): r[2] for r in got}
    assert len(found) == len(got)
    assert set(found) == set(want) | {(1000, 1001)}
    assert all(abs(found[k] - c) <= 1e-9 for k, c in want.items())
    # 25 tiles make 325 pairs of tiles: a fixed number of tasks would each hold more of them as the table grows.
    assert pairs.rdd.getNumPartitions() >= 300


def test_lsh_reports_each_pair_once_with_its_cosine(spark):
    x, want = made_up_vectors(400, 12)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<double>")
    got = near_duplicates_lsh(df, "id", "v", 0.5, tile_rows=16, bits=3, bands=12).collect()
    found = {(r[0], r[1]): r[2] for r in got}
    assert len(found) == len(got) >= 0.9 * len(want)
    assert all(abs(c - want[k]) <= 1e-9 for k, c in found.items())


def test_lsh_sends_vectors_to_few_bands():
    bits, bands = lsh_parameters(600_000, 0.4)
    agree = (1 - math.acos(0.4) / math.pi) ** bits
    assert 1 - (1 - agree) ** bands >= 0.9
    assert bands <= 60  # each band holds a copy of every vector
    assert bits >= 5  # and compares a small part of all pairs


def union_find_clusters(root):
    rows = pq.read_table(os.path.join(root, "account_records.parquet")).to_pylist()
    parent = {r["account_id"]: r["account_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    def norm(s):
        return None if s is None else s.lower().strip()

    groups = {}
    for r in rows:
        e = norm(r["email"])
        if e:
            groups.setdefault(("e", e), []).append(r["account_id"])
        f, l = norm(r["first_name"]), norm(r["last_name"])
        if f and l and r["branch_code"] is not None:
            groups.setdefault(("n", f, l, r["branch_code"]), []).append(r["account_id"])
    for ids in groups.values():
        for other in ids[1:]:
            union(ids[0], other)
    comps = {}
    for a in parent:
        comps.setdefault(find(a), []).append(a)
    return {a: (min(ids), len(ids)) for ids in comps.values() if len(ids) > 1 for a in ids}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_account_clusters_match_union_find(spark, request, which):
    root = request.getfixturevalue(which)
    want = union_find_clusters(root)
    got = {r[0]: (r[1], r[2]) for r in accounts.duplicate_account_clusters(spark, root).collect()}
    assert got == want


def test_clusters_chain_through_both_link_kinds(spark):
    # Made-up accounts: 1-2 share an e-mail (case and spaces differ), 2-3 share a name at one
    # branch, 4 has the same name at another branch, 5 and 6 have empty names.
    rows = [
        (1, "Ann", "Lee", " A@x.io", "B1"),
        (2, "bob", "ray", "a@x.io\n", "B1"),
        (3, "BOB", "Ray ", None, "B1"),
        (4, "bob", "ray", None, "B2"),
        (5, "", "", None, "B1"),
        (6, "", "", None, "B1"),
    ]
    df = spark.createDataFrame(rows, "account_id long, first_name string, last_name string, "
                                     "email string, branch_code string")
    from vigil.operators.graph import connected_components, star_links
    from pyspark.sql import functions as F
    from vigil.functions.values import normalize_text as nt
    e = nt(F.col("email"))
    links = star_links(df, "account_id", F.when(e != "", e)).unionByName(
        star_links(df, "account_id", [F.when(nt(F.col("first_name")) != "", nt(F.col("first_name"))),
                                      F.when(nt(F.col("last_name")) != "", nt(F.col("last_name"))),
                                      F.col("branch_code")]))
    comps = {r["node"]: r["comp"] for r in connected_components(links).collect()}
    assert comps == {1: 1, 2: 1, 3: 1}
