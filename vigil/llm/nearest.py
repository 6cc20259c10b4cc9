"""Exact top-k search by inner product: a ball tree per shard, searched by branch and bound.

Vectors are dealt to shards around pivots, and shards of one pivot that grow too
large are split by a hash. A shard's task builds a ball tree: each node holds
the centre and radius of its vectors, which bound the inner product of any of
them with a query. A search opens nodes from the highest bound down and stops
where no node can beat the k-th score found so far.

That score is shared between shards. Every query first searches the shard with
the highest bound; its k-th score then rules out most other shards before any
vector is sent to them.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import stored

HITS = "query_id long, vec_id long, score long"
_NONE = -(2**63)


@dataclass(frozen=True)
class Search:
    """``shard_rows`` vectors make a shard and ``block_rows`` queries search it together; pivots are taken from
    a ``sample`` of the vectors."""

    k: int = 10
    scale: int = 1024
    shard_rows: int = 16_384
    block_rows: int = 8_192
    leaf: int = 64
    sample: int = 20_000
    seed: int = 42


def whole(vectors: list[list[float]], scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down, as whole numbers of any size."""
    scaled = np.floor(np.array(vectors, np.float64) * scale)
    small = not scaled.size or np.abs(scaled).max() < 2**24
    return scaled.astype(np.int64) if small else np.array([[int(x) for x in row] for row in scaled], object)


class BallTree:
    """Nodes as arrays; rows of a node lie together in ``vectors`` and ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int):
        order = np.argsort(ids, kind="stable")
        points = vectors.astype(np.float64)
        self.first, self.last, self.left, self.centre, self.radius, self.least = [], [], [], [], [], []
        todo = [(0, len(ids))]
        for first, last in todo:  # grows as nodes are split
            own = points[rows := order[first:last]]
            centre = own.mean(0)
            apart = np.linalg.norm(own - centre, axis=1)
            self.first.append(first)
            self.last.append(last)
            self.centre.append(centre)
            self.radius.append(apart.max())
            self.least.append(ids[rows].min())
            self.left.append(0)
            if last - first > leaf:
                a = own[apart.argmax()]
                b = own[np.linalg.norm(own - a, axis=1).argmax()]
                order[first:last] = rows[np.argsort(own @ (b - a), kind="stable")]
                self.left[-1] = len(todo)
                todo += [(first, (first + last) // 2), ((first + last) // 2, last)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.centre, self.radius = np.array(self.centre), np.array(self.radius)

    def search(self, query_id: int, query: np.ndarray, k: int, floor: float) -> list[tuple[int, int]]:
        """The ``k`` best (score, vec_id) with scores from ``floor``, without ``query_id``; ties to smaller ids."""
        point = query.astype(np.float64)
        length = float(np.linalg.norm(point))
        bounds = upper_bound(self.centre @ point, length * self.radius)
        best: list[tuple[int, int]] = []  # a heap of (score, -id), the worst first
        nodes = [(-bounds[0], self.least[0], 0)]
        while nodes:
            bound, least, at = heapq.heappop(nodes)
            if -bound < floor or len(best) == k and -bound < best[0][0]:
                break
            if len(best) == k and (-bound, -least) < best[0]:
                continue
            if left := self.left[at]:
                for child in (left, left + 1):
                    heapq.heappush(nodes, (-bounds[child], self.least[child], child))
                continue
            first, last = self.first[at], self.last[at]
            scores = self.vectors[first:last] @ query
            near = np.flatnonzero(scores >= max(floor, best[0][0] if len(best) == k else floor))
            for score, i in zip(scores[near].tolist(), self.ids[first:last][near].tolist(), strict=True):
                if i != query_id:
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (score, -i))
        return [(score, -i) for score, i in best]


def upper_bound(centre: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """The largest whole score within ``reach`` of the score of the centre, safe against rounding."""
    return np.floor(centre + reach + 1e-3 + 1e-9 * (np.abs(centre) + reach))


def _usable(vectors: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    fine = F.forall(vec_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return vectors.where(F.col(id_col).isNotNull() & F.col(vec_col).isNotNull() & fine).select(
        F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast("array<double>").alias("vector"))


def _pivots(vectors: DataFrame, count: int, search: Search) -> dict[int, np.ndarray]:
    """By vector length: pivots far from each other, taken from a sample of bounded size."""
    every = max(1, count // search.sample)
    rows = vectors.where(F.pmod(F.xxhash64("id", F.lit(search.seed)), F.lit(every)) == 0).orderBy("id").collect()
    lengths = {r[0] for r in vectors.select(F.size("vector")).distinct().collect()}
    out = {}
    for length in lengths:
        own = np.array([r["vector"] for r in rows if len(r["vector"]) == length], np.float64)
        own = np.floor(own.reshape(len(own), length) * search.scale) if len(own) else np.zeros((1, length))
        chosen = [own.mean(0)]
        apart = np.linalg.norm(own - chosen[0], axis=1)
        for _ in range(min(len(own), count // search.shard_rows)):
            chosen.append(own[apart.argmax()])
            apart = np.minimum(apart, np.linalg.norm(own - chosen[-1], axis=1))
        out[length] = np.array(chosen)
    return out


def _dealt(vectors: DataFrame, pivots: dict[int, np.ndarray], scale: int) -> DataFrame:
    """Add ``pivot`` (its vector length and number) and the distance ``reach`` from it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, reach = [], []
            for v in batch.column("vector").to_pylist():
                own = pivots[len(v)]
                apart = np.linalg.norm(own - np.floor(np.array(v, np.float64) * scale), axis=1)
                names.append(f"{len(v)}/{apart.argmin()}")
                reach.append(float(apart.min()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(reach, pa.float64())],
                                             ["id", "vector", "pivot", "reach"])

    return vectors.mapInArrow(run, "id long, vector array<double>, pivot string, reach double")


def _search(index: DataFrame, queries: DataFrame, search: Search) -> DataFrame:
    """Search every (shard, block): ``index`` has its vectors, ``queries`` its queries with the ``floor`` of scores."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for _, group in groupby(rows, key=lambda r: r[:2]):
            ids, vectors, asked = [], [], []
            for _, _, floor, i, vector in group:
                if floor is None:
                    ids.append(i)
                    vectors.append(vector)
                else:
                    asked.append((-math.inf if floor == _NONE else floor, i, vector))
            if not ids or not asked:
                continue
            tree = BallTree(np.array(ids, np.int64), whole(vectors, search.scale), search.leaf)
            points = whole([v for *_, v in asked], search.scale)
            if object in (points.dtype, tree.vectors.dtype):  # products may need more than 64 bits
                points, tree.vectors = points.astype(object), tree.vectors.astype(object)
            hits = [(i, vec_id, max(-(2**63), min(2**63 - 1, score)))
                    for (floor, i, _), point in zip(asked, points, strict=True)
                    for score, vec_id in tree.search(i, point, search.k, floor)]
            yield pa.RecordBatch.from_arrays([pa.array([h[c] for h in hits], pa.int64()) for c in range(3)],
                                             ["query_id", "vec_id", "score"])

    both = index.select("shard", "block", F.lit(None).cast("long").alias("floor"), "id", "vector").unionByName(
        queries.select("shard", "block", "floor", "id", "vector"))
    return both.repartition("shard", "block").sortWithinPartitions("shard", "block", "id").mapInArrow(run, HITS)


def top_k(vectors: DataFrame, queries: DataFrame, search: Search = Search(), id_col: str = "vec_id",
          vec_col: str = "embedding") -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the highest inner products.

    Both have ``id_col`` and ``vec_col``; components count as ``floor(scale * x)``.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id, and a query's own id is left out. Vectors that are null or
    hold null or non-finite components, and rows without an id, take no part.
    Only vectors of equal length are compared, empty ones too. A repeated row of ``vectors`` is
    one candidate. Scores beyond 64 bits become the largest or smallest ones.
    """
    vectors = _usable(vectors, id_col, vec_col)
    queries = stored(_usable(queries, id_col, vec_col).dropDuplicates(["id"]), "queries")
    count = vectors.count()
    pivots = _pivots(vectors, count, search)
    dealt = stored(_dealt(vectors, pivots, search.scale), "dealt")
    parts = [(name, rows, reach) for name, rows, reach in dealt.groupBy("pivot").agg(
        F.count(F.lit(1)), F.max("reach")).orderBy("pivot").collect()]
    split = {name: -(-rows // search.shard_rows) for name, rows, _ in parts}
    of = {length: [(name, int(name.split("/")[1]), reach) for name, _, reach in parts if name.startswith(f"{length}/")]
          for length in pivots}
    cuts = stored(dealt.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / search.shard_rows).alias("cuts")), "cuts")
    index = dealt.join(cuts, "pivot").withColumn("shard", F.concat_ws("/", "pivot", F.pmod(F.xxhash64("id"), "cuts")))
    blocks = max(1, -(-queries.count() // search.block_rows))

    def aim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The shards that may hold a score from ``floor``, the most promising first."""
        for batch in batches:
            found = []
            for vector, floor in zip(batch.column("vector").to_pylist(), batch.column("floor").to_pylist(), strict=True):
                own = of.get(len(vector), [])
                point = np.floor(np.array(vector, np.float64) * search.scale)
                centre = pivots[len(vector)][[n for _, n, _ in own]] @ point if own else np.zeros(0)
                bounds = upper_bound(centre, np.linalg.norm(point) * np.array([reach for *_, reach in own]))
                order = [k for k in np.argsort(-bounds, kind="stable") if bounds[k] >= floor]
                found.append([f"{own[k][0]}/{s}" for k in order for s in range(split[own[k][0]])])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.string()))],
                                             ["id", "vector", "block", "floor", "shards"])

    aimed = "id long, vector array<double>, block int, floor long, shards array<string>"
    asked = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    home = stored(asked.withColumn("floor", F.lit(_NONE)).mapInArrow(aim, aimed).where(F.size("shards") > 0)
                  .withColumn("shard", F.col("shards")[0]).drop("shards"), "homes")

    def searched(open_: DataFrame) -> DataFrame:
        needed = open_.select("shard", "block").distinct()
        return stored(_search(index.join(needed, "shard"), open_, search), "hits")

    near = searched(home)
    kth = near.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
    known = home.join(kth, F.col("id") == F.col("query_id"), "left").select(
        "id", "vector", "block", F.when(F.col("n") == search.k, F.col("least")).otherwise(_NONE).alias("floor"), "shard")
    others = stored(known.drop("shard").mapInArrow(aim, aimed).select(
        "id", "vector", "block", "floor", F.explode("shards").alias("shard")).join(
        home.select("id", "shard"), ["id", "shard"], "left_anti"), "others")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.unionByName(searched(others)).distinct().withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= search.k).select("query_id", "rank", "vec_id", "score")
