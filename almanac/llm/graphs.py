"""Connected components by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from almanac.llm.texts import store


def components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``label``, the same for all nodes that the edges ``a``,
    ``b`` (longs) connect.

    In every round each node joins its smallest neighbour and the edges move to
    what their ends have joined, until none is left.  Labels should be in random
    order (hashes), so that a round leaves a fraction of the nodes.
    """
    edges = store(edges.select("a", "b").where("a != b").distinct(), "edges")
    labels = store(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                   .withColumn("label", F.col("node")), "labels")
    while not edges.isEmpty():
        joined = store(
            edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .groupBy(F.col("a").alias("old")).agg(F.min("b").alias("new"))
            .select("old", F.least("old", "new").alias("new")), "joined")
        labels = store(labels.join(joined, F.col("label") == F.col("old"), "left")
                       .select("node", F.coalesce("new", "label").alias("label")), "labels")
        other = joined.select(F.col("old").alias("old_b"), F.col("new").alias("new_b"))
        edges = store(edges.join(joined, F.col("a") == F.col("old")).join(other, F.col("b") == F.col("old_b"))
                      .select(F.col("new").alias("a"), F.col("new_b").alias("b")).where("a != b").distinct(), "edges")
    return labels
