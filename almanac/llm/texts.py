"""Whole-text helpers shared by the corpus operators.

Texts are handled as UTF-8 bytes in numpy, a bounded block of rows at a time,
so that a task's memory follows its longest text and not its partition.  Words
and shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from almanac.session import checkpoint_root

BLOCK_BYTES = 2 << 20

_U = np.uint64
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes that end a word, after lower-casing A-Z.
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[0x30:0x3A] = NOT_ALPHANUMERIC[0x61:0x7B] = NOT_ALPHANUMERIC[0x80:] = False

_ODD = np.random.default_rng(20260).integers(1 << 62, size=(2, 256), dtype=np.uint64)
_BYTE_CODES, _PLACES = _ODD[0], _ODD[1] * _U(2) + _U(1)


def packed(docs: DataFrame) -> DataFrame:
    """The rows as one struct column, so that an operator's own columns cannot
    clash with columns of the input."""
    return docs.select(F.struct("*").alias("row"))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to shared storage and read it back: later
    steps then survive lost executors and do not repeat the work before."""
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column (null: empty) into runs of rows of about ``limit``
    bytes, one row at least: first row, end row, bytes, row offsets in them."""
    texts = pc.fill_null(column, "").cast(pa.large_binary())
    n = len(texts)
    if not n:
        return
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64, n + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def row_runs(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """The batch in runs of rows whose ``column`` is about a block long, one row at least."""
    values = batch.column(column)
    sizes = pc.fill_null(pc.binary_length(values) if pa.types.is_string(values.type) else pc.list_value_length(values), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(batch):
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
        yield batch.slice(first, end - first), values.slice(first, end - first)
        first = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U(27))) * _U(0x94D049BB133111EB)
    return values ^ (values >> _U(31))


def powers(n: int, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_spans(data: np.ndarray, offsets: np.ndarray, ends_word: np.ndarray = SPACES
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word in order, and where each row's words
    begin (one more entry than rows)."""
    inside = np.concatenate([[False], ~ends_word[LOWER[data]], [False]])
    # A row's first byte begins a word even if the row before ends in one.
    row = np.zeros(len(data) + 1, bool)
    row[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | row))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | row))
    return starts, ends, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray, ends_word: np.ndarray = SPACES
          ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words in order, and where each row's begin.
    No hash is 0."""
    starts, ends, first = word_spans(data, offsets, ends_word)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    lengths = ends - starts
    before = np.cumsum(lengths) - lengths
    place = np.arange(before[-1] + lengths[-1]) - np.repeat(before, lengths)
    codes = _BYTE_CODES[LOWER[data[place + np.repeat(starts, lengths)]]]
    codes *= powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(codes, before)) | _U(1), first


def shingles(hashes: np.ndarray, first: np.ndarray, width: int
             ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``width`` words, and where each row's
    begin.  A row of fewer words has one shingle, its whole word sequence."""
    counts = np.diff(first)
    held = np.where(counts >= width, counts - width + 1, counts > 0)
    where = np.concatenate([[0], np.cumsum(held)])
    if not where[-1]:
        return np.zeros(0, np.uint64), where
    n = len(hashes)
    rolled = np.zeros(n, np.uint64)
    for j in range(min(width, n)):
        rolled[:n - j] += hashes[j:] * _PLACES[j % 256]
    out = rolled[np.arange(where[-1]) + np.repeat(first[:-1] - where[:-1], held)]
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        own = hashes[first[row]:first[row + 1]]
        out[where[row]] = np.sum(own * _PLACES[:len(own)], dtype=np.uint64) + _U(len(own))
    return mix(out), where
