"""Exact Jaccard join of documents on word shingles.

Two documents link when their shingle sets overlap enough.  Documents with equal
sets are one set from the start.  Shingles are ordered from rare to frequent; two
sets that link must then share one of the first few, their prefixes.  Counting
the frequencies moves every shingle once, in packed blocks; only shingles that
several sets hold go further, and a set with too few of those can link to
nothing and is done.

Sets that share a prefix shingle are first compared with one leader of that
shingle, which joins groups of near copies without forming all their pairs.  Then
only sets outside a shingle's largest group meet its other sets; these pairs are
filtered by length, position and an upper bound of the overlap, and verified once
each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from almanac.llm.graphs import components
from almanac.llm.texts import mix, shingles, store, text_blocks, words
from almanac.session import ship_library

_U = np.uint64
_BUCKET_SHINGLES = 1 << 21
_CLASSES = 16


def _sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row, where each row's begin, and an id of each
    row's set (0: empty)."""
    grams, begin = shingles(*words(data, offsets), width)
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
        grams[a:b].sort()
    new = np.ones(len(grams), bool)
    new[1:] = grams[1:] != grams[:-1]
    new[begin[:-1][begin[:-1] < len(grams)]] = True
    places = np.concatenate([[0], np.cumsum(new)])
    grams, begin = grams[new], places[begin]
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mix(grams ^ _U(0x5DEECE66D)), out=sums[1:])
    sizes = np.diff(begin)
    ids = mix(sums[begin[1:]] - sums[begin[:-1]] + sizes.astype(np.uint64))
    return grams, begin, np.where(sizes > 0, ids | _U(1), _U(0))


def document_sets(docs: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id`` of every row."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                _, begin, ids = _sets(data, offsets, width)
                yield pa.record_batch([batch.column(0).slice(first, end - first), pa.array(np.diff(begin)),
                                       pa.array(ids.view(np.int64))], ["doc_id", "n_shingles", "set_id"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(
        describe, "doc_id long, n_shingles long, set_id long")


def repeated_shingles(docs: DataFrame, width: int, text: str, total: int) -> DataFrame:
    """Per set, its shingles that other sets hold too: ``set_id``, ``size`` and
    ``grams``, pairs of how many sets hold it and the shingle, in several rows.

    A shingle travels as 5 bytes and its set's number in the block.
    """
    bits = max(0, int(np.ceil(np.log2(max(total, 1) / _BUCKET_SHINGLES))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                grams, begin, ids = _sets(data, offsets, width)
                sizes = np.diff(begin)
                if len(seen) > 1_000_000:
                    seen.clear()
                fresh = np.zeros(len(ids), bool)
                for i, own in enumerate(ids.tolist()):
                    if own and own not in seen:
                        seen.add(own)
                        fresh[i] = True
                grams = grams[np.repeat(fresh, sizes)]
                if not len(grams):
                    continue
                ids, sizes = ids[fresh], sizes[fresh]
                owner = np.repeat(np.arange(len(ids)), sizes).astype(np.min_scalar_type(len(ids)))
                order = np.argsort(grams)
                grams, owner = grams[order], owner[order]
                bucket = (grams >> _U(64 - bits)).astype(np.int64) if bits else np.zeros(len(grams), np.int64)
                rest = (grams << _U(bits)) >> _U(24)
                cuts = np.searchsorted(bucket, np.arange((1 << bits) + 1))
                rows = [(int(b), ids.tobytes(), sizes.astype(np.uint32).tobytes(),
                         (rest[i:j] & _U(0xFFFFFFFF)).astype(np.uint32).tobytes(),
                         (rest[i:j] >> _U(32)).astype(np.uint8).tobytes(), owner[i:j].tobytes())
                        for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
                yield pa.record_batch([pa.array(x, pa.int32() if k == 0 else pa.binary())
                                       for k, x in enumerate(zip(*rows))], ["bucket", "sets", "sizes", "low", "high", "owner"])

    def count(table: pa.Table) -> pa.Table:
        keys, sets, sizes = [], [], []
        bucket = table.column("bucket")[0].as_py()
        for row in table.select(["sets", "sizes", "low", "high", "owner"]).to_batches():
            for ids, size, low, high, owner in zip(*[c.to_pylist() for c in row.columns]):
                low = np.frombuffer(low, np.uint32).astype(np.uint64)
                own = np.frombuffer(owner, f"u{len(owner) // len(low)}")
                keys.append(low | np.frombuffer(high, np.uint8).astype(np.uint64) << _U(32))
                sets.append(np.frombuffer(ids, np.uint64)[own])
                sizes.append(np.frombuffer(size, np.uint32)[own])
        keys, sets, sizes = map(np.concatenate, (keys, sets, sizes))
        order = np.argsort(keys, kind="stable")
        again = keys[order]
        # Only shingles that stand here more than once matter from now on.
        same = again[1:] == again[:-1]
        order = order[np.append(same, False) | np.insert(same, 0, False)]
        keys, sets, sizes = keys[order], sets[order], sizes[order]
        order = np.lexsort((sets, keys))
        keys, sets, sizes = keys[order], sets[order], sizes[order]
        if len(keys):  # a set may come from several tasks
            new = np.append(True, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1]))
            keys, sets, sizes = keys[new], sets[new], sizes[new]
        _, group, held = np.unique(keys, return_inverse=True, return_counts=True)
        held = held[group]
        keep = held > 1
        keys, sets, sizes, held = keys[keep] | _U(bucket << 40), sets[keep], sizes[keep], held[keep]
        order = np.argsort(sets, kind="stable")
        keys, sets, sizes, held = keys[order], sets[order], sizes[order], held[order]
        owners, first = np.unique(sets, return_index=True)
        pairs = pa.StructArray.from_arrays([pa.array(held.astype(np.int64)), pa.array(keys.view(np.int64))], ["held", "gram"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(sets)).astype(np.int32)), pairs)
        return pa.table({"set_id": pa.array(owners.view(np.int64)), "size": pa.array(sizes[first].astype(np.int64)), "grams": lists})

    return (docs.select(text).mapInArrow(
        pack, "bucket int, sets binary, sizes binary, low binary, high binary, owner binary")
        .groupBy("bucket").applyInArrow(count, "set_id long, size long, grams array<struct<held: long, gram: long>>"))


def _linked(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Of candidate pairs ``a``, ``b``, those similar enough."""
    a = profiles.select(F.col("set_id").alias("a"), F.col("size").alias("size_a"),
                        F.col("grams").alias("grams_a"), F.col("classes").alias("classes_a"))
    b = profiles.select(F.col("set_id").alias("b"), F.col("size").alias("size_b"),
                        F.col("grams").alias("grams_b"), F.col("classes").alias("classes_b"))
    both = pairs.join(a, "a").join(b, "b")
    total = F.col("size_a") + F.col("size_b")
    most = F.aggregate(F.zip_with("classes_a", "classes_b", lambda x, y: F.least(x, y)), F.lit(0).cast("long"),
                       lambda n, x: n + x)

    def enough(overlap: Column) -> Column:
        return (100 + percent) * overlap >= percent * total

    overlap = F.when(enough(most), F.size(F.array_intersect("grams_a", "grams_b"))).otherwise(0)
    return both.where(enough(overlap)).select("a", "b")


def link_similar(docs: DataFrame, percent: int = 75, width: int = 5, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row: the smallest
    id that links of ``percent`` Jaccard similarity or more lead to.

    Words are lower-cased (A-Z) and split at ASCII white space.  A text of fewer
    than ``width`` words is one shingle; a null or wordless text has none, links
    with nothing and is its own component, as is a row with a null id if it is
    alone.  Sets and shingles are told apart by 64-bit hashes.
    """
    ship_library(docs.sparkSession)
    members = store(document_sets(docs, width, key, text), "document-sets")
    total = members.agg(F.sum("n_shingles")).head()[0] or 0

    need = F.ceil(F.col("size") * percent / 100)
    classes = F.transform("grams", lambda g: g.bitwiseAND(F.lit(_CLASSES - 1)))
    profiles = store(
        repeated_shingles(docs, width, text, total)
        .groupBy("set_id").agg(F.first("size").alias("size"), F.flatten(F.collect_list("grams")).alias("grams"))
        .where(F.size("grams") >= need)
        .withColumn("grams", F.transform(F.sort_array("grams"), lambda g: g["gram"]))
        # The rarest shingles, which no other set holds, come first in the
        # prefix; the rest of it are this many of the others.
        .withColumn("prefix", (F.size("grams") - need + 1).cast("int"))
        .withColumn("classes", F.transform(
            F.sequence(F.lit(0), F.lit(_CLASSES - 1)),
            lambda c: F.size(F.filter(classes, lambda g: g == c)).cast("long"))), "set-profiles")
    postings = store(profiles.select(
        "set_id", "size", F.size("grams").alias("others"), F.posexplode(F.slice("grams", F.lit(1), F.col("prefix"))).alias("pos", "gram"))
        .select("gram", "set_id", "size", (F.col("others") - F.col("pos")).alias("left"),
                (1 - F.col("others") / F.col("size")).alias("own")), "prefixes")

    # First the most typical set leads, the one with the fewest shingles of its
    # own; then each shingle has a leader of its own, so that a set meets many.
    links, labels = None, None
    for rank in (F.col("own") + F.xxhash64("set_id") / 2.0 ** 90, F.xxhash64("set_id", "gram").cast("double")):
        apart = _outside(_label(postings, labels), rank)
        pairs = apart.where("outside").select(F.col("set_id").alias("a"), F.col("leader").alias("b")).distinct()
        found = _linked(pairs, profiles, percent)
        links = found if links is None else found.unionAll(links)
        labels = components(links)
        links = labels.select(F.col("node").alias("a"), F.col("label").alias("b"))

    apart = store(_outside(_label(postings, labels), F.col("own")), "still-apart")
    x, y = apart.where("outside").alias("x"), apart.alias("y")
    sizes = F.col("x.size") + F.col("y.size")
    pairs = (x.join(y, F.col("x.gram") == F.col("y.gram")).where(
        (F.col("x.label") != F.col("y.label")) & (~F.col("y.outside") | (F.col("x.set_id") < F.col("y.set_id")))
        & (100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))
        & ((100 + percent) * F.least("x.left", "y.left") >= percent * sizes))
        .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct())
    labels = components(_linked(pairs, profiles, percent).unionAll(links))

    labelled = members.join(labels, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "set_id").alias("label"))
    smallest = labelled.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "label", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _label(postings: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        return postings.withColumn("label", F.col("set_id"))
    return (postings.join(labels, F.col("set_id") == F.col("node"), "left")
            .withColumn("label", F.coalesce("label", "set_id")).drop("node"))


def _outside(apart: DataFrame, rank: Column) -> DataFrame:
    """Rows of shingles that sets of several labels hold, each with the shingle's
    ``leader``, the lowest ``rank`` in its most frequent label, and whether the row
    is ``outside`` that label."""
    groups = apart.groupBy("gram", "label").agg(
        F.count("*").alias("n"), F.min_by("set_id", rank).alias("leader"), F.min(rank).alias("rank"))
    mains = (groups.groupBy("gram").agg(F.max_by(F.struct("label", "leader"), F.struct("n", -F.col("rank"), "label")).alias("main"),
                                        F.count("*").alias("labels"))
             .where("labels > 1").select("gram", F.col("main.label").alias("main"), F.col("main.leader").alias("leader")))
    return apart.join(mains, "gram").withColumn("outside", F.col("label") != F.col("main")).drop("main")


def keep_one_of_each(docs: DataFrame, percent: int = 75, key: str = "doc_id") -> DataFrame:
    """The documents without those that are linked to one of a smaller id.  Rows
    that share an id stay or go together; rows with a null id stay."""
    extra = (link_similar(docs, percent, key=key).where("doc_id != component_id")
             .select(F.col("doc_id").alias(key)).distinct())
    return docs.join(extra, key, "left_anti").select(docs.columns)
