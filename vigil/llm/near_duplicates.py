"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every text becomes the set of its word shingles and a signature of MinHash
values, read as several *trees*: each tree is one sorted order of the
documents by its own run of signature values. Documents next to each other in
such an order, with a common prefix of ``shallow`` values, are candidates; a
region of the order that is crowded is cut by longer prefixes (``deep``
values), so the depth follows the local density. Candidates are then compared
on their full shingle sets, so no wrong link is ever reported.

How it stays even at any size:

* texts with the same shingle set are one node from the start, so thousands of
  exact copies cost one row;
* a region that several trees find alike is compared once;
* a region of many different texts is cut into tiles, and each pair of tiles is
  one small group: no task holds a region, and every pair in it is compared;
* a group reports a spanning set of links (at most one per document), never its
  pairs.

At a similarity of exactly 0.85 a pair shares no shallow prefix in any of the
16 trees with a probability under 1 in 100,000, and no deep one with 1 in 2,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import LOWER, WordHashes, bounded_batches, mixed, shingle_set
from vigil.operators.graph import connected_components
from vigil.session import stored


@dataclass(frozen=True)
class Forest:
    """``percent``: least similarity in hundredths. ``crowd``: documents in a region before it is
    cut deeper. ``tile``: documents in a tile of a region that stays large."""

    width: int = 5
    percent: int = 85
    trees: int = 16
    shallow: int = 4
    deep: int = 6
    crowd: int = 1000
    tile: int = 400
    seed: int = 42


SKETCH = "doc_id long, n_shingles long, set_hash string, shallow array<long>, deep array<long>"
_CHUNK = 1 << 16  # shingles hashed at a time, so that they stay in the processor's cache


def _signatures(sets: list[np.ndarray], factors: np.ndarray) -> np.ndarray:
    """MinHash values, a row per set; the sets are not empty."""
    out = np.empty((len(sets), len(factors)), np.uint64)
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    first = 0
    while first < len(sets):
        last = first + max(1, int(np.searchsorted(np.cumsum(lengths[first:]), _CHUNK, "right")))
        part = np.concatenate(sets[first:last])
        starts = np.concatenate(([0], np.cumsum(lengths[first:last - 1])))
        for k, factor in enumerate(factors):
            out[first:last, k] = np.minimum.reduceat(part * factor, starts)
        first = last
    return out


def _prefixes(signature: np.ndarray, forest: Forest, depth: int) -> np.ndarray:
    """A key for each tree: the hash of its first ``depth`` values."""
    trees = signature.reshape(len(signature), forest.trees, forest.deep)
    key = np.arange(forest.trees, dtype=np.uint64) + np.uint64(depth << 32)
    key = np.broadcast_to(mixed(key), trees.shape[:2])
    for k in range(depth):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + trees[:, :, k])
    return key.astype(np.int64)


def sketches(documents: DataFrame, forest: Forest, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: size and hash of its shingle set, and its prefix keys in every tree."""
    values = np.random.default_rng(forest.seed).integers(0, 2**63, forest.trees * forest.deep, np.uint64)
    factors = values * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            ids, texts = (c.to_pylist() for c in batch.columns)
            sets = [shingle_set(hashes.of((t or b"").translate(LOWER).split()), forest.width) for t in texts]
            full = [k for k, s in enumerate(sets) if len(s)]
            # A text without words is a class of its own.
            names = [xxhash.xxh3_128_hexdigest(s.tobytes()) if len(s) else f"none {i}"
                     for i, s in zip(ids, sets, strict=True)]
            shallow, deep = [[] for _ in ids], [[] for _ in ids]
            if full:
                signature = _signatures([sets[k] for k in full], factors)
                for keys, depth in ((shallow, forest.shallow), (deep, forest.deep)):
                    for k, row in zip(full, _prefixes(signature, forest, depth), strict=True):
                        keys[k] = row
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array(names, pa.string()),
                 pa.array(shallow, pa.list_(pa.int64())), pa.array(deep, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_hash", "shallow", "deep"])

    return bounded_batches(documents.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))).mapInArrow(run, SKETCH)


def _regions(entries: DataFrame, key: str) -> DataFrame:
    """Regions of two or more nodes by their prefix ``key``, with ``size``; equal ones of several trees once."""
    # Equal in all of these, two regions are the same nodes but for odds far below one in 2**100.
    alike = {"_sum": F.sum(F.shiftright(F.xxhash64("node"), 20)), "_xor": F.bit_xor(F.xxhash64("node", F.lit(1))),
             "_least": F.min("node"), "_most": F.max("node")}
    sizes = entries.groupBy(key).agg(F.count(F.lit(1)).alias("size"), *[c.alias(name) for name, c in alike.items()])
    return sizes.where("size > 1").groupBy("size", *alike).agg(F.min(key).alias(key)).drop(*alike)


def candidate_tiles(nodes: DataFrame, forest: Forest) -> DataFrame:
    """(node, region, a, b): the nodes to compare with each other; every pair of a region shares a group."""
    entries = nodes.select("node", F.inline(F.arrays_zip("shallow", "deep")))
    near = entries.join(_regions(entries, "shallow"), "shallow")
    crowded = near.where(F.col("size") > forest.crowd).select("node", "deep").distinct()
    member = (near.where(F.col("size") <= forest.crowd).select("node", F.col("shallow").alias("region"), "size")
              .unionByName(crowded.join(_regions(crowded, "deep"), "deep")
                           .select("node", F.col("deep").alias("region"), "size")))
    tiles = F.ceil(F.col("size") / forest.tile).cast("int")
    member = member.withColumn("tiles", tiles).withColumn(
        "tile", F.pmod(F.xxhash64("node", "region"), F.col("tiles")).cast("int"))
    # A pair of tiles also covers the pairs inside each, so only a lone tile meets itself.
    other = F.when(F.col("tiles") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("tiles") - 1), F.col("tile")))
    return member.withColumn("other", F.explode(other)).select(
        "node", "region", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"))


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join what is linked among ``sets``, directly or through others: one per set at most.

    Walks each component from set to set. A step compares one set with all that
    no component has reached yet, so a dense group takes few steps.
    """
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if both and 100 * both >= percent * (len(sets[0]) + len(sets[1]) - both) else []
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.split(codes, np.cumsum(sizes)[:-1])
    mark = np.zeros(int(codes.max()) + 1, np.int32)
    left = np.arange(len(sets))  # not reached yet
    links: list[tuple[int, int]] = []
    queue: list[int] = []
    pool, starts, stale = codes, np.concatenate(([0], np.cumsum(sizes)[:-1])), False
    while len(left):
        if not queue:
            queue.append(int(left[0]))
            left, stale = left[1:], True
            continue
        at = queue.pop()
        if stale:
            pool = np.concatenate([own[k] for k in left])
            starts, stale = np.concatenate(([0], np.cumsum(sizes[left])[:-1])), False
        mark[own[at]] = 1
        both = np.add.reduceat(mark[pool], starts)
        mark[own[at]] = 0
        hit = 100 * both >= percent * (sizes[at] + sizes[left] - both)
        if hit.any():
            links += [(at, int(k)) for k in left[hit]]
            queue += left[hit].tolist()
            left, stale = left[~hit], True
    return links


def confirmed_links(documents: DataFrame, tiles: DataFrame, forest: Forest, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Links (src, dst) between nodes whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, group in groupby(rows, key=lambda r: r[:3]):
            sets = {node: shingle_set(hashes.of((text or b"").translate(LOWER).split()), forest.width)
                    for *_, node, text in group}
            nodes = [k for k, s in sets.items() if len(s)]
            if len(nodes) > 1 and (links := spanning_links([sets[k] for k in nodes], forest.percent)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([nodes[link[side]] for link in links], pa.int64()) for side in (0, 1)],
                    names=["src", "dst"])

    texts = documents.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).cast("binary").alias("text"))
    groups = tiles.join(texts, "node").select("region", "a", "b", "node", "text")
    return (groups.repartition("region", "a", "b").sortWithinPartitions("region", "a", "b", "node")
            .mapInArrow(run, "src long, dst long"))


def near_duplicate_groups(documents: DataFrame, forest: Forest = Forest(), id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Each document's group of near duplicates.

    Returns, per row of ``documents``, ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id that links lead to, its own included) and
    ``kept`` (true for that smallest one).

    A text of fewer than ``width`` words is one shingle; a null text or one
    without words has no shingles and is linked with nothing. Rows with the same
    text are one group; rows that share an id count as one document with several
    texts. A row without an id belongs to its text's group but never names one.
    Other columns are ignored.
    """
    sketched = stored(sketches(documents, forest, id_col, text_col), "sketches")
    classes = stored(sketched.groupBy("set_hash").agg(
        F.min("doc_id").alias("node"), F.first("shallow").alias("shallow"), F.first("deep").alias("deep")), "classes")
    nodes = classes.where(F.col("node").isNotNull() & (F.size("shallow") > 0))
    links = stored(confirmed_links(documents, candidate_tiles(nodes, forest), forest, id_col, text_col), "links")
    groups = connected_components(links)
    named = classes.select("set_hash", "node").join(groups, "node", "left").select(
        "set_hash", F.coalesce("comp", "node").alias("component_id"))
    return sketched.select("doc_id", "n_shingles", "set_hash").join(named, "set_hash").select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
