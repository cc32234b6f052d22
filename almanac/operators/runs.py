"""Change detection over long ordered sequences without one-task windows.

A per-key window sorts the whole key in one task.  When one series holds a
large share of all rows (a hot series fetched all day), that task becomes the
job.  ``change_points`` first collapses runs of equal values inside
(key, time bucket) groups, which spreads a hot key over many tasks, then
runs the per-key window over the few rows that remain: the first and last
row of each run.  Every consecutive pair of rows whose values differ is
still adjacent in the reduced sequence, so the result is exact.

Keys that are narrow enough for one task each need no buckets; their rows are
shuffled once instead of twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def same_values(cols: list[str], left: str, right: str) -> Column:
    """Null-safe equality of ``cols`` between two column-name prefixes."""
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}")) for c in cols])


def change_points(rows: DataFrame, keys: list[str], order: list[str], value_cols: list[str],
                  bucket: Column | None = None) -> DataFrame:
    """Rows of ``rows`` with ``prev_<v>`` columns for the previous row of the
    same key (by ``order``), kept only where a value differs from the
    previous row or there is no previous row.  Previous-row order columns
    are returned as ``prev_<o>``."""
    carried = order + value_cols
    out = rows.select(*keys, *carried) if bucket is None else _run_ends(rows, keys, order, value_cols, bucket)
    across = Window.partitionBy(*keys).orderBy(*order)
    for c in carried:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(across))
    out = out.withColumn("_first", F.lag(F.lit(True)).over(across).isNull())
    return (out.filter(F.col("_first") | ~same_values(value_cols, "prev_", ""))
               .drop("_first"))


def _run_ends(rows: DataFrame, keys: list[str], order: list[str], value_cols: list[str], bucket: Column) -> DataFrame:
    """The first and last row of each run of equal values inside a bucket."""
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = rows.withColumn("_bucket", bucket)
    for c in value_cols:
        b = (b.withColumn(f"_p_{c}", F.lag(c).over(within))
              .withColumn(f"_n_{c}", F.lead(c).over(within)))
    b = (b.withColumn("_has_prev", F.lag(F.lit(True)).over(within).isNotNull())
          .withColumn("_has_next", F.lead(F.lit(True)).over(within).isNotNull()))
    starts = ~F.col("_has_prev") | ~same_values(value_cols, "_p_", "")
    ends = ~F.col("_has_next") | ~same_values(value_cols, "_n_", "")
    return b.filter(starts | ends).select(*keys, *order, *value_cols)
