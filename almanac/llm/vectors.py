"""Helpers for operators that pass over a table of equal-length vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equal-length lists without nulls as one row each."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def lists(values: np.ndarray, missing: np.ndarray | None = None) -> pa.ListArray:
    """The rows of a matrix as a column of lists, null where ``missing``."""
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * np.int32(width)),
                                    pa.array(values.ravel()), mask=None if missing is None else pa.array(missing))


def is_finite(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components; false for null."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~broken, F.lit(False))


def summed(parts: DataFrame, key: str, column: str, width: int) -> dict[int, list]:
    """Componentwise sums of the vectors of each key.  The executors add up;
    one row per key reaches the driver, so keys must be few by construction."""
    totals = parts.groupBy(key).agg(*[F.sum(F.get(column, F.lit(i))).alias(f"s{i}") for i in range(width)])
    return {row[0]: list(row[1:]) for row in totals.collect()}
