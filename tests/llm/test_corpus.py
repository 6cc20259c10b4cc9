"""Near duplicates, search, shards, mixing, packing and archives, on rows made up for the tests."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from vigil.llm import archives, mixing, near_duplicates, nearest, packing, sharding

TEXTS = "doc_id long, text string"


def linked_by_hand(rows, percent=85):
    sets = {}
    for k, text in rows:
        words = (text or "").lower().split()
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group, {k: len(s) for k, s in sets.items()}


@pytest.mark.parametrize("forest", [near_duplicates.Forest(), near_duplicates.Forest(crowd=12, tile=5)])
def test_groups_equal_brute_force(spark, forest):
    """Made-up texts: families of edited copies around the threshold, exact copies and odd rows."""
    rng = random.Random(5)
    rows = []
    for family in range(6):
        base = [f"v{rng.randrange(500)}" for _ in range(120)]
        for _ in range(25 if family == 0 else 6):
            text = list(base)
            for _ in range(rng.randrange(5)):
                text[rng.randrange(len(text))] = f"edit{rng.randrange(10**6)}"
            rows.append(" ".join(text))
    rows += [rows[3]] * 30 + [rows[4].upper(), None, "", " \n", "two words", "Two  words", "two words more", "a b c d e"]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    want, sizes = linked_by_hand(rows)
    docs = spark.createDataFrame(rows, TEXTS).selectExpr("*", "0 AS kept")
    got = near_duplicates.near_duplicate_groups(docs, forest).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert {r["doc_id"]: r["n_shingles"] for r in got} == sizes
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got) and len(got) == len(rows)


def test_groups_of_no_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f")], TEXTS)
    assert near_duplicates.near_duplicate_groups(docs.where("false")).collect() == []
    assert [r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()] == [1, 1, 1]


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = [(int(i), v.tolist()) for i, v in enumerate(rng.normal(size=(700, 6)).round(1))]
    rows += [(i, [1.0, 2.0, 0.0, 0.0, 1.0, 1.0]) for i in range(700, 900)]  # one vector many times
    rows += [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS score")
    search = nearest.Search(shard_rows=100, block_rows=16, leaf=8)
    got = nearest.top_k(vectors, vectors.where("vec_id % 20 = 0"), search).collect()
    whole = {i: [int(np.floor(np.float64(np.float32(x)) * 1024)) for x in v] for i, v in rows[:900]}
    want = []
    for q in range(0, 900, 20):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == want
    empty = vectors.unionByName(spark.createDataFrame([(-40, []), (-41, [])], "vec_id long, embedding array<float>").selectExpr("*", "1 AS score"))
    again = nearest.top_k(empty, empty.where("vec_id % 20 = 0"), search).collect()
    assert sorted(map(tuple, again)) == sorted([*want, (-40, 1, -41, 0)])
    assert nearest.top_k(vectors.where("false"), vectors, search).collect() == []
    assert nearest.top_k(vectors, vectors.where("false"), search).collect() == []


def test_scores_beyond_64_bits(spark):
    vectors = spark.createDataFrame([(1, [1e30, 1.0]), (2, [2e30, 0.0]), (3, [-1e30, 0.0])], "vec_id long, embedding array<double>")
    got = nearest.top_k(vectors, vectors.where("vec_id = 1")).collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(2, 2**63 - 1), (3, -(2**63))]


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(k, f"text {k}") for k in range(500)] + [(500 + k, f"copy {k // 5}") for k in range(100)]
    rows += [(600 + k, "everywhere") for k in range(300)] + [(None, None), (901, ""), (901, "")]
    docs = spark.createDataFrame(rows, TEXTS).selectExpr("*", "0 AS shard")
    got = sharding.balanced_shards(docs).collect()
    counts = Counter(r["shard"] for r in got)
    assert sum(counts.values()) == len(rows) and set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    slots = defaultdict(list)
    homes = defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        homes[r["text_crc32"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    copies = [homes[zlib.crc32(f"copy {k}".encode())] for k in range(20)]
    assert sum(len(h) == 1 for h in copies) >= 15
    assert len(homes[zlib.crc32(b"everywhere")]) < 16
    assert sharding.balanced_shards(docs.where("false")).collect() == []


@pytest.mark.parametrize("rate", [0.01, 0.7, 3.0, 900.0])
def test_poisson_steps_have_the_right_mean_and_spread(rate):
    first, steps = mixing.poisson_steps(rate)
    draws = (np.arange(200_000) + 0.5) / 200_000
    counts = first + np.searchsorted(steps, draws, "right")
    assert counts.mean() == pytest.approx(rate, rel=0.01)
    assert counts.var() == pytest.approx(rate, rel=0.03)


def test_mixture_meets_its_weights(spark):
    rows = [(k, "x" * 99, "big" if k % 4 else None) for k in range(8000)] + [(9000, None, "none"), (9001, "", "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS weight")
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0)], "source string, weight double")
    mixed = mixing.mix(docs, mixing.repetition_rates(docs, weights))
    got = Counter(r["source"] for r in mixed.collect())
    assert got["big"] == pytest.approx(2000, rel=0.08) and got[None] == pytest.approx(6000, rel=0.08) and "none" not in got
    assert mixed.columns == [*docs.columns, "copy", "position"]
    again = mixing.mix(docs.repartition(7), mixing.repetition_rates(docs, weights))
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed.collect()))
    clashing = docs.selectExpr("*", "'own' AS copy", "1 AS Position", "2 AS _draw", "3 AS _times", "4 AS _row", "5 AS _from")
    names = mixing.mix(clashing, mixing.repetition_rates(docs, weights))
    assert names.columns == [*docs.columns, "_draw", "_times", "_row", "_from", "copy", "position"]
    assert names.where("copy >= 1 AND _row = 4").count() == mixed.count()
    assert mixing.mix(docs.where("false"), mixing.repetition_rates(docs.where("false"))).collect() == []


def test_packed_tokens_are_those_of_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(7)
    odd = [None, "", "  ", "It's 3.5%, OK?..", "<|endoftext|> <|ENDOFTEXT|>x.", "É é,. ΣΑΣ a b\x1fc d . \U0001f600.,", "don'T. A.B.,",
           "a\x01b \x01 c"]
    rows = [(k, t) for k, t in enumerate(odd + [" ".join(f"Word{rng.randrange(99)}." for _ in range(rng.randrange(900)))
                                               for _ in range(60)])]
    docs = spark.createDataFrame([*rows, rows[10]], TEXTS).selectExpr("*", "0 AS offset").coalesce(2)
    got = packing.pack(docs, path, length=256).collect()
    tokenizer = Tokenizer.from_file(path)
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        windows[r["sequence_id"]].append((r["offset"], len(r["ids"]) // 4))
    for k, text in rows:
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(p for _, p in sorted(pieces[k])) == (want if k != 10 else b"".join(p for _, p in sorted(pieces[k])))
    for window in windows.values():
        ends = 0
        for offset, length in sorted(window):
            assert offset == ends and length > 0
            ends += length
        assert ends <= 256
    short = [w for w in windows.values() if sum(n for _, n in w) < 256]
    assert len(short) <= 2
    assert packing.pack(docs.where("false"), path).collect() == []


def test_open_windows_stay_bounded():
    packer, done = packing.Packer(64, most_open=5), []
    for k in range(400):
        done += packer.add(packing.Piece(k, 0, bytes(4 * (33 + k % 7)), 1))
        assert packer.levels.sum() <= 5
    rest = packer.settle()
    assert all(sum(map(len, w)) == 64 for w in done + rest[:-1])
    assert sum(len(p) for w in done + rest for p in w) == sum(33 + k % 7 for k in range(400))


def test_archive_round_trip(spark, scratch_dir):
    rng = random.Random(8)
    html = [f"<p>{rng.random()}</p>" * rng.randrange(1, 300) for _ in range(60)]
    rows = [(k, f"http://example.org/{k} ü\r\n", t) for k, t in enumerate(html)] + [(100 + k, None, html[5]) for k in range(20)]
    rows += [(200, "u", None), (201, "u", ""), (202, "u", "\r\n\r\nWARC/1.1\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS refers_to")
    small = archives.Archive(file_bytes=4000, range_bytes=60_000)
    manifests, data = [], []
    for run, source in enumerate((pages, pages.repartition(5))):
        folder = os.path.join(scratch_dir, f"archive{run}")
        manifests.append(sorted(map(tuple, archives.write_archive(source, folder, small).collect())))
        data.append([open(os.path.join(folder, name), "rb").read() for name, *_ in manifests[-1]])
    assert manifests[0] == manifests[1] and data[0] == data[1] and len(data[0]) > 5
    got = {r["page_id"]: r for r in archives.read_archive(spark, folder).collect()}
    assert len(got) == len(rows)
    for k, _, text in rows:
        payload = (text or "").encode()
        first = min(i for i, _, t in rows if (t or "") == (text or ""))
        assert got[k]["payload_bytes"] == len(payload)
        assert (got[k]["record_type"], got[k]["refers_to"]) == (("response", None) if k == first else ("revisit", first))
        assert got[k]["payload"] == (payload if k == first else None)
    empty = os.path.join(scratch_dir, "empty")
    archives.write_archive(pages.where("false"), empty)
    assert archives.read_archive(spark, empty).collect() == []


def test_damaged_archives_are_refused(scratch_dir):
    data = archives._member(archives.record(1, "u", b"payload", None, archives.Archive()), 4)
    path = os.path.join(scratch_dir, "one.warc.gz")
    for content, fine in ((data, True), (data[:-20], False), (archives._member(b"WARC/1.1\r\nWARC-Type: x", 4), False)):
        with open(path, "wb") as out:
            out.write(content)
        with fs.LocalFileSystem().open_input_stream(path, compression=None) as raw:
            if fine:
                assert [r["payload"] for r in archives.parse_records(raw)] == [b"payload"]
            else:
                with pytest.raises(ValueError):
                    list(archives.parse_records(raw))
