"""Centroid clustering of integer vectors with Ptolemaic pivots.

Every vector's distances to a few fixed pivots are computed once and kept beside
it.  For a vector, a centroid and a pair of pivots, Ptolemy's inequality turns
these distances into a lower bound of the distance between vector and centroid.
A centroid is compared in full only where no pair of pivots rules it out.  Bounds
are rounded down and distances are whole numbers, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from almanac.llm.texts import store
from almanac.llm.vectors import lists, matrix, summed
from almanac.session import ship_library

PIVOTS = 6
LARGEST = 1 << 26  # squared distances of such components fit 64 bits up to 64 dimensions


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer matrices, or
    between all rows and one vector."""
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


def far_apart(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` distinct rows, each the farthest from those before it."""
    chosen = [0]
    nearest = squares(points, points[0])
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squares(points, points[chosen[-1]]))
    return points[chosen]


class Search:
    """Finds nearest centroids with the pivot distances of vectors."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray) -> None:
        self.centroids = centroids
        self.pairs = [(p, s, float(squares(pivots[p:p + 1], pivots[s])[0]) ** 0.5)
                      for p, s in combinations(range(len(pivots)), 2)]
        self.to_pivots = np.sqrt(np.stack([squares(centroids, p) for p in pivots], 1).astype(float))

    def bounds(self, near: np.ndarray) -> np.ndarray:
        """Lower bounds of the squared distances of vectors (rows, by their pivot
        distances) from all centroids (columns)."""
        best = np.zeros((len(near), len(self.centroids)))
        for p, s, apart in self.pairs:
            one = near[:, p, None] * self.to_pivots[:, s]
            other = near[:, s, None] * self.to_pivots[:, p]
            # The margin exceeds the rounding of the roots, products and quotient.
            np.maximum(best, (np.abs(one - other) - 1e-12 * (one + other)) / apart, out=best)
        return best ** 2 * (1 - 1e-12)

    def nearest(self, vectors: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Nearest centroid (ties: the smaller number) and squared distance of
        every vector, and how many distances were computed."""
        bounds = self.bounds(near)
        who = bounds.argmin(1)
        least = squares(vectors, self.centroids[who])
        compared = len(vectors)
        for c, centroid in enumerate(self.centroids):
            left = np.flatnonzero((bounds[:, c] <= least) & (who != c))
            found = squares(vectors[left], centroid)
            closer = (found < least[left]) | ((found == least[left]) & (c < who[left]))
            who[left[closer]], least[left[closer]] = c, found[closer]
            compared += len(left)
        return who, least, compared


def starting_points(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 of ``seed:id``, in hash order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(order.alias("order"), "vector").orderBy("order", "vector").limit(count).collect()
    return np.array([row["vector"] for row in rows], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2,
                    key: str = "vec_id", column: str = "vector") -> tuple[DataFrame, np.ndarray]:
    """Assign every row to the nearest of ``clusters`` centroids.

    ``column`` holds equal-length arrays of whole numbers of at most 2^26 in size,
    none null.  Each round moves every centroid to its vectors' componentwise mean,
    rounded down; one without vectors stays.  Returns the rows' ids with ``cluster``
    and ``distance`` (squared), and the final centroids.  Repeated rows count each
    time, null ids are kept.  With fewer rows than clusters there is a cluster for
    each row; an empty table gives no rows and no centroids.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    given = vectors.select(F.col(key).alias("id"), F.col(column).cast("array<bigint>").alias("vector"))
    centroids = starting_points(given, clusters, seed)
    id_type = given.schema["id"].dataType.simpleString()
    assigned = f"id {id_type}, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], assigned), centroids
    pivots, width = far_apart(centroids, PIVOTS), centroids.shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"))
            if len(rows) and np.abs(rows).max() > LARGEST:
                raise ValueError(f"components must be at most {LARGEST} in size")
            near = np.sqrt(np.stack([squares(rows, p) for p in pivots], 1).astype(float)) if len(rows) else rows * 1.0
            yield pa.record_batch([batch.column("id"), batch.column("vector"), lists(near)], ["id", "vector", "near"])

    table = store(given.mapInArrow(measure, f"id {id_type}, vector array<bigint>, near array<double>"),
                  "cluster-vectors")

    def moved(centroids: np.ndarray) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = Search(centroids, pivots)
            totals = np.zeros((len(centroids), width + 1), np.int64)
            for batch in batches:
                if len(batch):
                    rows = matrix(batch.column("vector"))
                    who = search.nearest(rows, matrix(batch.column("near")))[0]
                    np.add.at(totals, who, np.column_stack([rows, np.ones(len(rows), np.int64)]))
            held = np.flatnonzero(totals[:, -1])
            yield pa.record_batch([pa.array(held.astype(np.int32)), lists(totals[held])], ["cluster", "total"])

        after = centroids.copy()
        parts = table.select("vector", "near").mapInArrow(add_up, "cluster int, total array<bigint>")
        for cluster, total in summed(parts, "cluster", "total", width + 1).items():
            after[cluster] = [x // total[-1] for x in total[:-1]]
        return after

    for _ in range(rounds):
        before, centroids = centroids, moved(centroids)
        if (before == centroids).all():
            break
    final = centroids

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(final, pivots)
        for batch in batches:
            if len(batch):
                who, least, _ = search.nearest(matrix(batch.column("vector")), matrix(batch.column("near")))
                yield pa.record_batch([batch.column("id"), pa.array(who.astype(np.int32)), pa.array(least)],
                                      ["id", "cluster", "distance"])

    return store(table.mapInArrow(assign, assigned), "clusters"), final
