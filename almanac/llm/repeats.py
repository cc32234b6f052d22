"""Remove long byte strings that occur more than once.

Every string of ``length`` bytes is a suffix cut off at that length.  Equal ones
share the smallest hash among their inner 64-byte pieces, their anchor, so only
suffixes of equal anchors need comparing.  Neighbouring suffixes of one anchor
form a segment: if the whole segment stands elsewhere too, all its suffixes are
repeated.  The rest, mostly the edges of repeated passages, are put in suffix
order with the segments that share their anchor.  There a suffix's neighbours of
the same first ``length`` bytes are its nearest earlier and later matches, which
is what a longest-previous-factor array and its mirror image say about matches of
at least that length.  Since shorter matches do not count, the order is that of
64-bit fingerprints of the cut-off suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from almanac.llm.texts import _BYTE_CODES, mix, packed, powers, store, text_blocks
from almanac.session import ship_library

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
_BITS = 26  # of the filter of wanted segments
_BUCKET_BYTES = 8 << 20
_CROWD = 20_000  # segments of one anchor that are compared in one task


class Prints:
    """Fingerprints of any byte range of a block."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers(len(data), _BASE), out=self.sums[1:])
        self.back = powers(len(data) + 1, _BACK)

    def all(self, length: int) -> np.ndarray:
        """Of every range of ``length`` bytes, by its first."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * self.back[:n])

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[first]) * self.back[first] + (end - first).astype(np.uint64))


class Segments:
    """The segments of a block of texts: ``row``, ``first`` byte (in the block),
    number of ``suffixes``, ``anchor`` and ``whole`` fingerprint."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int) -> None:
        piece = max(1, length * 4 // 25)
        span = length - piece + 1
        self.row = self.first = self.suffixes = np.zeros(0, np.int64)
        self.anchor = self.whole = np.zeros(0, np.uint64)
        n = len(data) - length + 1
        if n <= 0:
            return
        prints = Prints(data)
        pieces = prints.all(piece)
        # The smallest hash of each window, and, among equals, its first place.
        keys = (pieces >> _U(32) << _U(32)) | np.arange(len(pieces), dtype=np.uint64)
        keys = np.append(keys, np.full(-len(keys) % span, ~_U(0))).reshape(-1, span)
        ahead = np.minimum.accumulate(keys, 1).ravel()
        behind = np.minimum.accumulate(keys[:, ::-1], 1)[:, ::-1].ravel()
        anchors = (np.minimum(behind[:n], ahead[span - 1:span - 1 + n]) & _U(0xFFFFFFFF)).astype(np.int64)
        sizes = np.maximum(np.diff(offsets) - length + 1, 0)
        row = np.repeat(np.arange(len(sizes)), sizes)
        suffix = np.arange(len(row)) + np.repeat(offsets[:-1] - (np.cumsum(sizes) - sizes), sizes)
        if not len(suffix):
            return
        anchors = anchors[suffix]
        begins = np.flatnonzero(np.append(True, (np.diff(anchors) != 0) | (np.diff(row) != 0)))
        self.row, self.first = row[begins], suffix[begins]
        self.suffixes = np.diff(np.append(begins, len(suffix)))
        self.anchor = pieces[anchors[begins]]
        self.whole = mix(prints.of(self.first, self.first + self.suffixes + length - 1)
                         + (anchors[begins] - self.first).astype(np.uint64))


def repeated_spans(docs: DataFrame, length: int = 400, text: str = "text") -> DataFrame:
    """Per distinct text (``text_key``, its 64-bit hash), the byte ranges
    ``spans`` (``first``, ``end``; they may overlap) of its repeated strings."""
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(F.xxhash64(text).alias("text_key"), F.col(text).alias("text")).where(F.octet_length("text") >= length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, _, data, offsets in text_blocks(batch.column(1)):
                s = Segments(data, offsets, length)
                yield pa.record_batch([pa.array(keys[first + s.row]), pa.array(s.first - offsets[s.row]),
                                       pa.array(s.suffixes), pa.array(s.anchor.view(np.int64)), pa.array(s.whole.view(np.int64))],
                                      ["text_key", "first", "suffixes", "anchor", "whole"])

    segments = store(texts.mapInArrow(cut, "text_key long, first long, suffixes long, anchor long, whole long"), "segments")
    alike = Window.partitionBy("anchor")
    counted = store(
        segments.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.max("suffixes").alias("suffixes"))
        .withColumn("kinds", F.count("*").over(alike)).where("n > 1 or kinds > 1"), "segment-counts")
    everywhere = (segments.join(counted.where("n > 1").select("whole"), "whole", "left_semi")
                  .select("text_key", "first", (F.col("first") + F.col("suffixes") + (length - 1)).alias("end")))

    # A filter of fixed size says which segments to compare; what it lets
    # through by chance is compared in vain.
    apart = counted.where("kinds > 1")
    size = apart.agg(F.sum(F.col("suffixes") + length)).head()[0] or 0
    buckets = max(1, -(-size // _BUCKET_BYTES))
    place = F.col("whole").bitwiseAND(F.lit((1 << _BITS) - 1))
    bits = np.zeros(1 << (_BITS - 6), np.int64)
    marks = apart.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(whole & 63 as int))")).alias("bits")).toPandas()
    bits[marks["at"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.int64)
    crowded = apart.where(F.col("kinds") > _CROWD).select("anchor").distinct().toPandas().anchor.to_numpy(np.int64)
    shared = spark.sparkContext.broadcast((bits.view(np.uint64), np.sort(crowded.view(np.uint64))))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, crowded = shared.value
        seen: set[int] = set()
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for start, _, data, offsets in text_blocks(batch.column(1)):
                s = Segments(data, offsets, length)
                at = s.whole & _U((1 << _BITS) - 1)
                rows = []
                for i in np.flatnonzero(wanted[at >> _U(6)] >> (at & _U(63)) & _U(1)).tolist():
                    whole = int(s.whole[i])
                    if whole in seen:
                        continue
                    seen.add(whole)
                    key, a, n = int(keys[start + s.row[i]]), int(s.first[i]), int(s.suffixes[i])
                    place, body = int(a - offsets[s.row[i]]), data[a:a + n + length - 1]
                    if len(crowded) and s.anchor[i] in crowded:
                        # Too many for one task: deal the suffixes out one by one.
                        prints = Prints(body).all(length)
                        for b in np.unique(prints % _U(buckets)).tolist():
                            own = np.flatnonzero(prints % _U(buckets) == b)
                            rows.append((b, whole, key, place, None, prints[own].tobytes(), own.astype(np.uint32).tobytes()))
                    else:
                        rows.append((int(s.anchor[i] % _U(buckets)), whole, key, place, body.tobytes(), None, None))
                if len(seen) > 2_000_000:
                    seen.clear()
                if rows:
                    b, whole, key, place, body, prints, own = zip(*rows)
                    yield pa.record_batch([
                        pa.array(b, pa.int64()), pa.array(np.array(whole, np.uint64).view(np.int64)), pa.array(key, pa.int64()),
                        pa.array(place, pa.int64()), *[pa.array(x, pa.binary()) for x in (body, prints, own)]],
                        ["bucket", "whole", "text_key", "first", "body", "prints", "places"])

    def compare(table: pa.Table) -> pa.Table:
        prints, places, owner = [], [], []
        columns = table.select(["whole", "body", "prints", "places"]).to_pydict()
        seen = set()
        for i, (whole, body, ready, own) in enumerate(zip(*columns.values())):
            if body is not None:
                if whole in seen:  # sent by several tasks
                    continue
                seen.add(whole)
            elif (whole, ready) in seen:
                continue
            else:
                seen.add((whole, ready))
            prints.append(np.frombuffer(ready, np.uint64) if body is None else Prints(np.frombuffer(body, np.uint8)).all(length))
            places.append(np.arange(len(prints[-1])) if own is None else np.frombuffer(own, np.uint32).astype(np.int64))
            owner.append(np.full(len(prints[-1]), i))
        prints, places, owner = map(np.concatenate, (prints, places, owner))
        order = np.argsort(prints, kind="stable")
        same = prints[order][1:] == prints[order][:-1]
        earlier, later = np.insert(same, 0, False), np.append(same, False)
        found = np.sort(order[earlier | later])
        places, owner = places[found], owner[found]
        new = np.ones(len(found), bool)
        new[1:] = (np.diff(places) != 1) | (np.diff(owner) != 0)
        begins = np.flatnonzero(new)
        ends = np.append(begins[1:], len(found))[:len(begins)] - 1
        rows = owner[begins]
        first = table.column("first").to_numpy()[rows] + places[begins]
        return pa.table({"text_key": table.column("text_key").to_numpy()[rows], "first": first,
                         "end": first + places[ends] - places[begins] + length})

    edges = (texts.mapInArrow(send, "bucket long, whole long, text_key long, first long, body binary, prints binary, places binary")
             .groupBy("bucket").applyInArrow(compare, "text_key long, first long, end long"))
    return everywhere.unionAll(edges).groupBy("text_key").agg(F.collect_set(F.struct("first", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 400, text: str = "text") -> DataFrame:
    """Each document as ``row`` with ``n_bytes``, the ``removed`` byte ranges
    (``first``, ``end``; apart from each other) and the ``kept`` bytes.

    A byte goes if a string of ``length`` bytes that covers it also starts at
    another place, in whatever document; all copies go, and strings are judged on
    the input.  A null text is empty.  Repeated rows are copies of each other.
    """
    found = repeated_spans(docs, length, text).withColumnRenamed("text_key", "found_key")
    rows = packed(docs).withColumn("key", F.xxhash64(f"row.{text}")).join(
        found, F.col("key") == F.col("found_key"), "left").select("row", "spans")
    span = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans")
            for first, end, data, offsets in text_blocks(batch.column("row").field(text)):
                sizes, removed, kept = np.diff(offsets), [], []
                for i in range(end - first):
                    body, merged = data[offsets[i]:offsets[i + 1]], []
                    for s in sorted((s["first"], s["end"]) for s in spans[first + i].as_py() or ()):
                        if merged and s[0] <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], s[1])
                        else:
                            merged.append([*s])
                    edges = [0, *(x for s in merged for x in s), len(body)]
                    kept.append(b"".join(body[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
                    removed.append([{"first": a, "end": b} for a, b in merged])
                yield pa.record_batch([batch.column("row").slice(first, end - first), pa.array(sizes),
                                       pa.array(removed, span), pa.array(kept, pa.binary())],
                                      ["row", "n_bytes", "removed", "kept"])

    return rows.mapInArrow(remove, f"row {rows.schema['row'].dataType.simpleString()}, n_bytes long, "
                                   "removed array<struct<first: long, end: long>>, kept binary")
