"""Mix sources to target weights by systematic sampling.

Every source gets a target size in words.  Each of its documents is expected
the same number of copies; the running sum of these expectations plus one
random offset is taken along the source, and a document is emitted once for
every whole number that the sum crosses at it.  Documents run in order of
size, so each target is met almost exactly whatever the sizes are.

The running sum is taken in strata of size class and id hash: only the strata's
counts are summed in order, and no task ever holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from almanac.llm.texts import packed

WORD = r"[^\x20\x09-\x0D]+"
_PARTS = 64  # strata of each size class


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   ceiling: float) -> DataFrame:
    """Target of every source from its ``source_size`` (one row a source).

    Sources by code point, null last, take the weights in turn and divide
    ``share`` of all sizes.  No target exceeds ``ceiling`` times its source's
    size; what is cut off goes to the others by weight, until none is above.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((turn - 1) % len(weights) + 1).cast("int"))
    by_need = Window.orderBy("need", F.col("source").asc_nulls_last())
    # Were exactly the sources before this one full, the rest would stand at
    # this level; the true level is the highest of these.
    full = F.coalesce(F.sum("most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(ceiling)))
        .withColumn("need", F.col("most") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / rest)
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                ceiling: float = 2.0, seed: int = 7, text: str = "text",
                source: str = "source", key: str = "doc_id") -> DataFrame:
    """Each input row as ``row`` (a struct of all its columns) with ``size``
    (words; null text: 0), ``source_size``, ``target`` and ``copies``, how often
    the mix takes it.

    Null sources are one source.  Rows without words are taken like others and
    add nothing; a source without words gets no copies.  Repeated rows count
    each on their own.  An empty table gives an empty one.  The same rows give
    the same copies in every run, in whatever order they are read.
    """
    size = F.coalesce(F.regexp_count(F.col(f"row.{text}"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = packed(docs).select("row", F.col(f"row.{source}").alias("source"), size.alias("size"))
    sized = sized.select(
        "*",
        F.floor(4 * F.log2(F.col("size") + 1)).cast("int").alias("size_class"),
        F.pmod(F.xxhash64(F.col(f"row.{key}")), F.lit(_PARTS)).cast("int").alias("part"))
    stratum = ["source", "size_class", "part"]

    counts = sized.groupBy(*stratum).agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(counts.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share, ceiling)
    before = F.sum("n").over(Window.partitionBy("source").orderBy("size_class", "part")) - F.col("n")
    counts = counts.withColumn("before", before).alias("c")
    targets = targets.alias("t")
    strata = counts.join(targets, F.col("c.source").eqNullSafe(F.col("t.source"))).select(
        *[F.col(f"c.{x}").alias(f"own_{x}") for x in stratum], "before", "source_size", "target")

    rank = F.row_number().over(
        Window.partitionBy(*stratum).orderBy("size", f"row.{key}", F.xxhash64(f"row.{text}")))
    same = [F.col(x).eqNullSafe(F.col(f"own_{x}")) for x in stratum]
    ranked = sized.withColumn("rank", rank).join(strata, same[0] & same[1] & same[2])

    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    last = F.col("before") + F.col("rank")

    def crossed(place: Column) -> Column:
        return F.floor(place * expected + offset)

    return ranked.select("row", "size", "source_size", "target",
                         (crossed(last) - crossed(last - 1)).cast("int").alias("copies"))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The rows of the mix itself, each as often as it is taken."""
    return (mixed.where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
