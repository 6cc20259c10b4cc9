"""Cosine-similarity joins of embedding vectors.

Pairs are found by *tiled block products*: vectors travel in packed chunks,
the chunks of a group are dealt into tiles of about ``tile_rows`` vectors, every
pair of tiles becomes one task-sized group, and inside it NumPy multiplies the
two tiles block by block and keeps only the pairs at or above the threshold. No
group holds more than two tiles, and no pair below the threshold is ever kept.

* ``near_duplicates_exact``: one group per vector length; every tile pair is
  compared, so the result is exact (the comparisons are quadratic by nature, the
  memory of a task is constant).
* ``near_duplicates_lsh``: groups are random-hyperplane (SimHash) band
  signatures (Charikar 2002); only vectors that agree on a band are compared,
  so the work grows as n^(1 + rho) with rho < 1 instead of n^2. A pair is
  reported in the first band it agrees on, with its exact cosine, so there are no
  false pairs and no repeats to sort out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAIR_SCHEMA = T.StructType([
    T.StructField("vec_id_a", T.LongType()),
    T.StructField("vec_id_b", T.LongType()),
    T.StructField("cosine", T.DoubleType()),
])
TILE_ROWS = 16_384
TILE_VALUES = 2 ** 21  # long vectors get smaller tiles
BLOCK_ROWS = 1024
GROUP = ["dim", "band", "code"]


def usable_vectors(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Vectors that can match: with an id, non-empty, no NULL or NaN element, non-zero norm.

    Returns (id, vec, dim); ``vec`` is array<float> if it was, else array<double>.
    """
    v = F.col(vec_col)
    ok = (
        F.col(id_col).isNotNull()
        & v.isNotNull()
        & (F.size(v) > 0)
        & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x))
    )
    single = df.schema[vec_col].dataType == T.ArrayType(T.FloatType(), df.schema[vec_col].dataType.containsNull)
    d = df.where(ok).select(F.col(id_col).cast("long").alias("id"),
                            v.cast("array<float>" if single else "array<double>").alias("vec"))
    norm2 = F.aggregate(F.col("vec"), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    return d.where(norm2 > 0).withColumn("dim", F.size("vec"))


def _tile_limit(dim: int, tile_rows: int) -> int:
    return max(1, min(tile_rows, TILE_VALUES // dim))


def _code_type(bits: int) -> np.dtype:
    return np.min_scalar_type((1 << bits) - 1)


def _codes(x: np.ndarray, bits: int, bands: int, seed: int) -> np.ndarray:
    """The side of ``bits`` random hyperplanes on which each row lies, as one number per band."""
    codes = np.zeros((len(x), bands), _code_type(bits))
    if bits:
        x = x.astype(np.float64)
        for band in range(bands):
            planes = np.random.default_rng([seed, x.shape[1], band]).standard_normal((x.shape[1], bits))
            codes[:, band] = ((x @ planes) >= 0) @ (1 << np.arange(bits))
    return codes


def _by_bucket(bits: int, bands: int, seed: int, tile_rows: int, sizes_only: bool):
    """Packs the vectors of a batch that share a bucket into chunks, or only counts them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, dims = (batch.column(c).to_numpy() for c in ("id", "dim"))
            for dim in np.unique(dims).tolist():
                rows = np.flatnonzero(dims == dim)
                x = batch.column("vec").take(pa.array(rows)).flatten().to_numpy().reshape(-1, dim)
                codes = _codes(x, bits, bands, seed)
                most = max(1, _tile_limit(dim, tile_rows) // 64)  # many chunks make tiles of like sizes
                for band in range(bands):
                    order = np.argsort(codes[:, band], kind="stable")
                    code, first, size = np.unique(codes[order, band], return_index=True, return_counts=True)
                    out = {"code": code.astype(np.int64), "size": size}
                    if not sizes_only:
                        spans = [(c, i, min(i + most, end)) for c, start, end in zip(code.tolist(), first, first + size)
                                 for i in range(start, end, most)]
                        sent = (ids[rows[order]], x[order], codes[order, :band])
                        out = {"code": pa.array([c for c, _, _ in spans], pa.int64())} | {
                            name: pa.array([a[i:j].tobytes() for _, i, j in spans], pa.binary())
                            for name, a in zip(("ids", "vecs", "earlier"), sent)}
                    n = len(out["code"])
                    yield pa.RecordBatch.from_pydict(
                        {"dim": np.full(n, dim, np.int32), "band": np.full(n, band, np.int32)} | out)

    return run


class _Tile:
    """Vectors of one tile: ids, values as stored, unit vectors, and codes of the bands before this one."""

    def __init__(self, chunks: list[dict], values: np.dtype, codes: np.dtype):
        def joined(name: str, kind: np.dtype) -> np.ndarray:
            return np.frombuffer(b"".join(c[name] for c in chunks), kind)

        self.ids = joined("ids", np.int64)
        self.vecs = joined("vecs", values).reshape(len(self.ids), -1)
        self.earlier = joined("earlier", codes).reshape(len(self.ids), chunks[0]["band"])
        self.norms = np.concatenate([np.linalg.norm(self.vecs[i:i + BLOCK_ROWS].astype(np.float64), axis=1)
                                     for i in range(0, len(self.ids), BLOCK_ROWS)])
        self.units = np.empty(self.vecs.shape, np.float32)
        np.divide(self.vecs, self.norms[:, None], out=self.units, casting="same_kind")


def _near(a: _Tile, b: _Tile, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs that may reach the threshold, at most 65,536 or so at a time."""
    least = np.float32(threshold - (a.vecs.shape[1] + 4) * np.finfo(np.float32).eps)  # leeway for single precision
    products = np.empty(BLOCK_ROWS * BLOCK_ROWS, np.float32)
    for i in range(0, len(a.ids), BLOCK_ROWS):
        for j in range(i if a is b else 0, len(b.ids), BLOCK_ROWS):
            x, y = a.units[i:i + BLOCK_ROWS], b.units[j:j + BLOCK_ROWS]
            out = products[:len(x) * len(y)]
            np.matmul(x, y.T, out=out.reshape(len(x), len(y)))
            found = np.flatnonzero(out >= least)
            for k in range(0, len(found), 65_536):
                r, c = np.divmod(found[k:k + 65_536], len(y))
                r, c = r + i, c + j
                yield (r[r < c], c[r < c]) if a is b else (r, c)


def _tile_pairs(threshold: float, values: np.dtype, codes: np.dtype):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides: tuple[list, list] = ([], [])
        for batch in batches:
            for chunk in batch.to_pylist():
                sides[chunk["_side"]].append(chunk)
        if not sides[0]:
            return
        same = sides[0][0]["_ta"] == sides[0][0]["_tb"]
        if not same and not sides[1]:
            return
        with np.errstate(all="ignore"):  # infinite elements make NaN, which is near nothing
            a = _Tile(sides[0], values, codes)
            b = a if same else _Tile(sides[1], values, codes)
            held, n = [], 0
            for r, c in _near(a, b, threshold):
                new = (a.ids[r] != b.ids[c]) & ~(a.earlier[r] == b.earlier[c]).any(axis=1)
                r, c = r[new], c[new]
                cosine = np.einsum("ij,ij->i", a.vecs[r], b.vecs[c], dtype=np.float64) / a.norms[r] / b.norms[c]
                r, c, cosine = (z[cosine >= threshold] for z in (r, c, cosine))
                held.append((np.minimum(a.ids[r], b.ids[c]), np.maximum(a.ids[r], b.ids[c]), cosine))
                n += len(r)
                if n >= 65_536:
                    yield _pair_batch(held)
                    held, n = [], 0
            if n:
                yield _pair_batch(held)

    return run


def _pair_batch(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(zip(PAIR_SCHEMA.names, map(np.concatenate, zip(*held)))))


def tiled_pairs(vectors: DataFrame, threshold: float, tile_rows: int = TILE_ROWS,
                bits: int = 0, bands: int = 1, seed: int = 42) -> DataFrame:
    """All pairs with cosine >= ``threshold`` among ``usable_vectors`` that share a bucket of some band.

    Without ``bits`` all vectors of a length share one bucket. A bucket of size ``s`` gets
    ``ceil(s / tile_rows)`` tiles; a chunk is sent once to every tile pair that contains its tile.
    Pairs are unordered with ``vec_id_a < vec_id_b``, and each pair of rows comes once.
    """
    single = vectors.schema["vec"].dataType.elementType == T.FloatType()
    sizes = vectors.mapInArrow(_by_bucket(bits, bands, seed, tile_rows, True), "dim int, band int, code long, size long")
    limit = F.greatest(F.lit(1), F.least(F.lit(tile_rows), F.floor(F.lit(TILE_VALUES) / F.col("dim"))))
    sizes = sizes.groupBy(*GROUP).agg(F.sum("size").alias("_size")).withColumn("_tiles", F.ceil(F.col("_size") / limit).cast("int"))
    # As many partitions as there are pairs of full tiles, so that a task's share stays the same in larger tables.
    parts = sizes.agg(F.ceil(F.sum(F.col("_size") * F.col("_tiles") / limit) / 2)).first()[0] or 1

    # Packing multiplies rows, so it is spread likewise; sorted rows give the same chunks if a task runs again.
    spread = vectors.repartition(math.ceil(parts / 8), "id").sortWithinPartitions("id", "vec")
    chunks = spread.mapInArrow(_by_bucket(bits, bands, seed, tile_rows, False),
                               "dim int, band int, code long, ids binary, vecs binary, earlier binary")
    large = sizes.where("_tiles > 1").drop("_size")  # few: each stands for more than a tile of vectors
    c = chunks.join(F.broadcast(large), GROUP, "left").withColumn("_tiles", F.coalesce("_tiles", F.lit(1)))
    c = c.withColumn("_tile", F.pmod(F.xxhash64("ids"), F.col("_tiles")).cast("int"))
    c = c.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
    c = c.select(
        *GROUP, F.least("_tile", "_other").alias("_ta"), F.greatest("_tile", "_other").alias("_tb"),
        # Side 0 is the lower tile; on the diagonal a tile is compared with itself.
        F.when(F.col("_tile") <= F.col("_other"), F.lit(0)).otherwise(F.lit(1)).alias("_side"),
        "ids", "vecs", "earlier",
    )
    key = [*GROUP, "_ta", "_tb"]
    return c.repartition(int(parts), *key).groupBy(*key).applyInArrow(
        _tile_pairs(threshold, np.dtype(np.float32 if single else np.float64), _code_type(bits)), PAIR_SCHEMA)


def near_duplicates_exact(df: DataFrame, id_col: str, vec_col: str, threshold: float,
                          tile_rows: int = TILE_ROWS) -> DataFrame:
    """Every unordered pair with cosine >= ``threshold`` (vectors of equal length only)."""
    return tiled_pairs(usable_vectors(df, id_col, vec_col), threshold, tile_rows)


def lsh_parameters(n: int, threshold: float, recall: float = 0.9,
                   bucket_rows: int = 8192) -> tuple[int, int]:
    """Bits per band and number of bands for SimHash banding.

    ``bits`` makes a band bucket hold about ``bucket_rows`` unrelated vectors: comparing
    that many costs less than sending each vector to the further bands that smaller buckets need.
    ``bands`` makes a pair at exactly ``threshold`` collide in some band with
    probability ``recall`` (pairs above it collide more often). The band count
    is never capped: fewer bands would silently lose recall.
    """
    p1 = 1.0 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi
    bits = max(1, int(round(math.log2(max(n, 2) / bucket_rows))))
    per_band = p1 ** bits
    bands = int(math.ceil(math.log(1.0 - recall) / math.log(1.0 - per_band)))
    return bits, max(1, bands)


def near_duplicates_lsh(df: DataFrame, id_col: str, vec_col: str, threshold: float,
                        seed: int = 42, recall: float = 0.9, tile_rows: int = TILE_ROWS,
                        bits: int | None = None, bands: int | None = None) -> DataFrame:
    """Pairs with cosine >= ``threshold`` found through SimHash band buckets, verified exactly.

    The same ``seed`` gives the same hyperplanes, hence the same output. ``bits``
    and ``bands`` follow from the number of vectors and ``recall`` unless given;
    given ones keep a pair's fate independent of how many other vectors there are.
    """
    v = usable_vectors(df, id_col, vec_col)
    if bits is None or bands is None:
        largest = v.groupBy("dim").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
        bits, bands = lsh_parameters(largest or 0, threshold, recall)
    # Rows that repeat an id are one record.
    return tiled_pairs(v, threshold, tile_rows, bits, bands, seed).groupBy("vec_id_a", "vec_id_b").agg(
        F.max("cosine").alias("cosine"))
