"""Whitening of vectors with a few leading principal components.

The components are found by Chebyshev-filtered subspace iteration.  Each step
needs only products of the covariance with a narrow block of directions, and one
pass over the vectors gives such a product: every task centres its rows,
multiplies them with the block and back, and Spark adds up the results.  A
polynomial of such products damps the part of the spectrum below the block's
smallest eigenvalue; QR and a Rayleigh-Ritz step then bring the block closer to
the leading components, until their residuals certify them.  The covariance
itself is never formed, so wide vectors need no more memory than the block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from almanac.llm.texts import packed, store
from almanac.llm.vectors import is_finite, lists, matrix, summed
from almanac.session import ship_library


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: subtract ``mean``, project on ``axes`` (one column
    for each component), divide by the root of ``variances``."""

    rows: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.axes / np.sqrt(self.variances)


def damp(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, degree: int, cut: float, top: float
         ) -> np.ndarray:
    """A Chebyshev polynomial of the matrix behind ``times``, applied to a block:
    it stays small for eigenvalues from 0 to ``cut`` and is about 1 at ``top``."""
    middle = cut / 2
    scale = middle / (top - middle)
    first = scale
    before, now = block, (times(block) - middle * block) * (scale / middle)
    for _ in range(degree - 1):
        after = 1 / (2 / first - scale)
        before, now = now, (times(now) - middle * now) * (2 * after / middle) - scale * after * before
        scale = after
    return now


def leading(times: Callable[[np.ndarray], np.ndarray], width: int, count: int, degree: int = 8,
            tolerance: float = 1e-12, most_rounds: int = 200, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues (falling) of a symmetric matrix without negative
    ones, and their unit eigenvectors as columns; ``times`` multiplies with it.

    A component counts as certified when its residual is at most ``tolerance``
    times the largest eigenvalue.  Fails if that isn't reached in ``most_rounds``.
    """
    held = min(width, max(4 * count, count + 8))  # the components beyond ``count`` speed up convergence
    block = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, held)))[0]
    for _ in range(most_rounds):
        product = times(block)
        values, turn = np.linalg.eigh(block.T @ product)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residuals = np.linalg.norm(product - block * values, axis=0)[:count]
        if values[0] <= 0 or residuals.max() <= tolerance * values[0]:
            return values[:count], block[:, :count]
        cut = max(values[-1], 1e-3 * values[0])
        block = np.linalg.qr(damp(times, block, degree, cut, values[0]) if cut < values[0] else product)[0]
    raise RuntimeError(f"components not certified after {most_rounds} rounds; residuals {residuals}")


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 8) -> Whitening | None:
    """Fit on all rows of ``column``, an array of numbers.

    Vectors that are null or hold null or non-finite components take no part, nor
    do those of another length than most.  Without any vector there is no result.
    Directions without variance can't be scaled and are left out, so equal
    vectors give a result without components.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    usable = (vectors.select(F.col(column).cast("array<double>").alias("vector"))
              .where(is_finite(F.col("vector")) & (F.size("vector") > 0)))
    widths = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").head(1)
    if not widths:
        return None
    width, rows = widths[0]
    table = store(usable.where(F.size("vector") == width), "whitening-vectors")

    def collected(per_block: Callable[[np.ndarray], np.ndarray], out_width: int) -> np.ndarray:
        """Sum over all vectors of a matrix made from each block of them."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                if len(batch):
                    total = total + per_block(matrix(batch.column(0)))
            if not np.isscalar(total):
                yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), lists(total)], ["line", "part"])

        got = summed(table.mapInArrow(run, "line int, part array<double>"), "line", "part", out_width)
        return np.array([got[i] for i in range(len(got))])

    # The second pass starts from the first one's mean and removes its rounding.
    rough = collected(lambda x: x.sum(0, keepdims=True), width)[0] / rows
    mean = rough + collected(lambda x: (x - rough).sum(0, keepdims=True), width)[0] / rows
    total = collected(lambda x: ((x - mean) ** 2).sum(keepdims=True).reshape(1, 1), 1)[0, 0] / rows

    def times(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return collected(product, block.shape[1]) / rows

    if total <= 0:
        return Whitening(rows, mean, np.zeros((width, 0)), np.zeros(0), 0.0)
    variances, axes = leading(times, width, min(components, width))
    varied = variances > 1e-12 * total
    return Whitening(rows, mean, axes[:, varied], variances[varied], float(total))


def whiten(vectors: DataFrame, model: Whitening, column: str = "vector") -> DataFrame:
    """Every input row as the struct ``row``, and ``whitened``: one number for
    each component, null where the vector took no part in the fit."""
    ship_library(vectors.sparkSession)
    width = len(model.mean)
    rows = packed(vectors)
    values = F.col(f"row.`{column}`").cast("array<double>")
    fits = is_finite(values) & (F.size(values) == width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("vector")
            given = held.is_valid().to_numpy(zero_copy_only=False)
            out = np.zeros((len(batch), model.axes.shape[1]))
            if given.any():
                out[given] = model.apply(matrix(held.drop_null()).astype(float))
            column = lists(out, ~given)
            yield pa.record_batch([batch.column("row"), column], ["row", "whitened"])

    given = rows.select("row", F.when(fits, values).alias("vector"))
    return given.mapInArrow(run, StructType([rows.schema["row"], StructField("whitened", ArrayType(DoubleType()))]))


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariance of ``whitened`` and the
    identity matrix, over all rows that have it."""
    w = F.col("whitened")
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    covariances = [F.covar_pop(F.get(w, F.lit(i)), F.get(w, F.lit(j))) for i, j in pairs]
    if not pairs:
        return 0.0
    got = whitened.agg(*covariances).head()
    return max(abs((value or 0.0) - (i == j)) for value, (i, j) in zip(got, pairs))
