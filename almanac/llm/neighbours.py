"""Nearest neighbours along shifted space-filling curves.

Vectors are projected to a few random dimensions, shifted, and laid along a
Hilbert curve; this is done anew for several curves.  Spark range-partitions the
index by curve and position.  A query is compared with the rows in a window of
each curve around its own position; what the curves find is merged and ranked by
the true distance.

Windows are shares of all rows, so that recall does not fall as a table grows.
Near-identical or clustered vectors are found with narrow windows; vectors
without any structure need wide ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from almanac.llm.texts import store
from almanac.session import ship_library

SLICES = 40  # of each curve; windows are counted in slices
_DIMENSIONS, _BITS = 8, 6


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of integer grid cells (rows, dimensions) on the Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        p = q - 1
        for i in range(n):
            on = (x[i] & q) > 0
            swap = np.where(on, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(on, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip, q = np.zeros_like(x[0]), top
    while q > 1:
        flip ^= np.where((x[n - 1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


class Curves:
    """Random projections and shifts, one for each curve."""

    def __init__(self, curves: int, width: int, spread: float, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        dims = min(_DIMENSIONS, width)
        self.spread = spread or 1.0
        self.axes = [np.linalg.qr(rng.normal(size=(width, dims)))[0] for _ in range(curves)]
        self.shifts = rng.random((curves, dims))

    def keys(self, vectors: np.ndarray) -> list[np.ndarray]:
        out = []
        for axes, shift in zip(self.axes, self.shifts):
            place = (vectors @ axes / (6 * self.spread) + 0.5 + shift) / 2
            out.append(hilbert_keys(np.clip(place * (1 << _BITS), 0, (1 << _BITS) - 1).astype(np.int64), _BITS))
        return out


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


class Best:
    """The nearest rows so far of a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.squares = (vectors ** 2).sum(1)
        self.near = np.full((len(ids), k), np.inf)
        self.who = np.full((len(ids), k), np.iinfo(np.int64).max)

    def look(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        squares = self.squares[queries][:, None] + (vectors ** 2).sum(1)
        rough = squares - 2 * self.vectors[queries] @ vectors.T
        # Rounding must not hide a tie: what is close to the limit is measured exactly.
        limit = np.full(len(queries), np.inf)
        if len(ids) > self.k + 1:
            limit = np.partition(rough, self.k, 1)[:, self.k]
        limit = np.minimum(limit, self.near[queries, -1] ** 2)
        q, c = np.nonzero((rough <= limit[:, None] + 1e-9 * squares) & (self.ids[queries][:, None] != ids))
        exact = np.sqrt(((self.vectors[queries[q]] - vectors[c]) ** 2).sum(1))
        for i in np.unique(q):
            at, own = queries[i], q == i
            who = np.concatenate([self.who[at], ids[c[own]]])
            near = np.concatenate([self.near[at], exact[own]])
            who, first = np.unique(who, return_index=True)
            near = near[first]
            order = np.lexsort((who, near))[:self.k]
            self.near[at, :len(order)], self.who[at, :len(order)] = near[order], who[order]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, curves: int = 8, reach: int = 6,
            key: str = "vec_id", column: str = "embedding", queries_at_once: int = 20_000) -> DataFrame:
    """The ``k`` nearest rows found for every query: ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``, the Euclidean distance in double precision;
    ties go to the smaller id, a query's own id is left out.

    ``reach`` is how many of a curve's 40 slices a window spans to either side.
    Rows with a null id, vectors that are null, zero or hold a null or non-finite
    component, and vectors of another length than most, take no part.  Of equal
    vectors, the ``k + 1`` smallest ids are enough for any result.  However many
    queries there are, they are sent to the executors in bounded blocks.
    """
    spark = vectors.sparkSession
    ship_library(spark)

    def usable(df: DataFrame) -> DataFrame:
        v = F.col("vector")
        broken = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (df.select(F.col(key).cast("long").alias("id"), F.col(column).cast("array<double>").alias("vector"))
                .where(F.col("id").isNotNull() & v.isNotNull() & ~broken & F.exists(v, lambda x: x != 0)))

    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    widths = (usable(vectors).groupBy(F.size("vector").alias("width"))
              .agg(F.count("*").alias("n"), F.avg(square).alias("square")).orderBy(F.desc("n"), "width").head(1))
    schema = "query_id long, rank int, vec_id long, score double"
    if not widths:
        return spark.createDataFrame([], schema)
    width = widths[0]["width"]
    shape = Curves(curves, width, (widths[0]["square"] / width) ** 0.5)

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for curve, keys in enumerate(shape.keys(_matrix(batch.column("vector")))):
                yield pa.record_batch([pa.array(np.full(len(keys), curve, np.int32)), pa.array(keys),
                                       batch.column("id"), batch.column("vector")], ["curve", "place", "id", "vector"])

    copies = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    index = store(
        usable(vectors).where(F.size("vector") == width).withColumn("copy", copies).where(F.col("copy") <= k + 1)
        .select("id", "vector").mapInArrow(lay, "curve int, place long, id long, vector array<double>")
        .repartitionByRange("curve", "place", "id"), "curve-index")
    cuts = dict(index.groupBy("curve").agg(
        F.percentile_approx("place", [i / SLICES for i in range(1, SLICES)], 10_000)).collect())

    def search(block: list[tuple[int, list[float]]]) -> DataFrame:
        shared = spark.sparkContext.broadcast((np.array([i for i, _ in block]), np.array([v for _, v in block])))

        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(*shared.value, k)
            own = [np.searchsorted(cuts[c], keys) for c, keys in enumerate(shape.keys(best.vectors))]
            for batch in batches:
                curve, ids = batch.column("curve").to_numpy(), batch.column("id").to_numpy()
                place, rows = batch.column("place").to_numpy(), _matrix(batch.column("vector"))
                for c in np.unique(curve):
                    slices = np.where(curve == c, np.searchsorted(cuts[c], place), -1)
                    for s in np.unique(slices[slices >= 0]):
                        near = np.flatnonzero(abs(own[c] - s) <= reach)
                        if len(near):
                            best.look(near, ids[slices == s], rows[slices == s])
            q, r = np.nonzero(np.isfinite(best.near))
            yield pa.record_batch([pa.array(best.ids[q]), pa.array(best.who[q, r]), pa.array(best.near[q, r])],
                                  ["query_id", "vec_id", "score"])

        return index.mapInArrow(look, "query_id long, vec_id long, score double")

    found, block = [], []
    for row in usable(queries).where(F.size("vector") == width).dropDuplicates(["id"]).toLocalIterator():
        block.append((row["id"], row["vector"]))
        if len(block) == queries_at_once:
            found.append(store(search(block), "curve-matches"))
            block = []
    if block:
        found.append(search(block))
    if not found:
        return spark.createDataFrame([], schema)
    merged = found[0]
    for more in found[1:]:
        merged = merged.unionAll(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (merged.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
