"""Token ids in Arrow files of equal-length sequences.

Documents are encoded, each closed by an end id, and joined in ascending id
order into one stream.  The stream is cut into rows of ``length`` ids: a
fixed-size list of ids and one of mask bits (false: padding, only at the end of
a file).  All batches of a file but the last hold the same number of rows, so a
sequence's place is plain arithmetic, and the uncompressed Arrow file format
lets a reader map it into memory without a copy.  Beside each file lies an index
of its documents.  A Parquet manifest lists the files that count: files of
failed or repeated task attempts are never in it.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from almanac.session import ship_library

BATCH_ROWS = 64
_CACHED = 600_000  # pieces whose ids a Python worker remembers
_SIGNS = ".,;:!?#%&*$|()"
_MANIFEST = "part int, tokens_file string, index_file string, tokens long, documents long"
_INDEX = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("count", pa.int64())])
_caches: dict[int, tuple[dict[str, bytes], dict[str, bytes]]] = {}


def open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    if "://" in folder and not folder.startswith("file:"):
        return pafs.FileSystem.from_uri(folder)
    return pafs.LocalFileSystem(use_mmap=True), re.sub(r"^file:/*", "/", folder)


class Encoder:
    """Encodes whole texts with a byte-level BPE tokenizer, piece by piece.

    The tokenizer never joins text across a space that a non-space follows, nor
    a letter or digit with the signs after it (but for the apostrophe), so texts
    are cut there and every distinct piece is encoded once.
    """

    def __init__(self, tokenizer_json: str, dtype: np.dtype) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.kind = {2: "H", 4: "I"}[dtype.itemsize]
        # Pieces after a space, as texts hold them, and pieces as they are.
        self.known, self.bare = _caches.setdefault(hash(tokenizer_json), ({}, {}))

    def encode(self, text: str) -> bytes:
        if re.search(r" \s", text):
            head, *pieces = re.split(r" (?=\S)", text)
        else:
            head, *pieces = text.split(" ")
        if head not in self.bare:
            self.learn({head})
        start = self.bare[head]
        try:
            return start + b"".join(map(self.known.__getitem__, pieces))
        except KeyError:
            pass
        if len(self.known) > _CACHED:
            self.known.clear()
        if len(self.bare) > _CACHED:
            self.bare.clear()
        cuts = {}
        for piece in {*pieces}:
            if piece not in self.known:
                stem = piece.rstrip(_SIGNS)
                cuts[piece] = (" " + stem, piece[len(stem):]) if stem and stem[-1].isalnum() else (" " + piece, "")
        self.learn({part for cut in cuts.values() for part in cut})
        for piece, (stem, signs) in cuts.items():
            self.known[piece] = self.bare[stem] + self.bare[signs]
        return start + b"".join(map(self.known.__getitem__, pieces))

    def learn(self, pieces: set[str]) -> None:
        new = [p for p in pieces if p not in self.bare]
        for piece, got in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.bare[piece] = array(self.kind, got.ids).tobytes()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, length: int = 2048,
                      end_id: int = 2, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text (null: empty) into ``folder``.

    Null ids come first; repeated ids keep one entry for each row.  An empty
    table gives an empty manifest.  Ids take two bytes where the vocabulary
    allows it.
    """
    from tokenizers import Tokenizer

    ship_library(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    size = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1)
    dtype = np.dtype(np.uint16 if size <= 1 << 16 else np.uint32)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(shared.value, dtype)
        writer = None
        for batch in batches:
            if writer is None:
                writer = SequenceWriter(folder, length, dtype)
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                writer.add(doc, encoder.encode(body.as_py() or "") + dtype.type(end_id).tobytes())
        if writer is not None:
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist([{"part": part, **writer.close()}], pa.schema([
                ("part", pa.int32()), ("tokens_file", pa.string()), ("index_file", pa.string()),
                ("tokens", pa.int64()), ("documents", pa.int64())]))

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    (rows.repartitionByRange("key").sortWithinPartitions("key", "text")
     .mapInArrow(write, _MANIFEST).write.parquet(os.path.join(folder, "manifest")))


class SequenceWriter:
    """One task's files: sequences, and the index of the documents in them."""

    def __init__(self, folder: str, length: int, dtype: np.dtype) -> None:
        self.fs, root = open_folder(folder)
        self.fs.create_dir(root, recursive=True)
        name = uuid.uuid4().hex
        self.names = {"tokens_file": f"tokens-{name}.arrow", "index_file": f"index-{name}.arrow"}
        self.sinks = [self.fs.open_output_stream(f"{root}/{x}") for x in self.names.values()]
        self.length, self.dtype, self.held, self.tokens, self.documents = length, dtype, bytearray(), 0, 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.sequences = pa.ipc.new_file(self.sinks[0], self.schema)
        self.index = pa.ipc.new_file(self.sinks[1], _INDEX)
        self.entries: list[tuple[int | None, int, int]] = []

    def add(self, doc: int | None, ids: bytes) -> None:
        count = len(ids) // self.dtype.itemsize
        self.entries.append((doc, self.tokens, count))
        self.tokens += count
        self.documents += 1
        self.held += ids
        full = BATCH_ROWS * self.length * self.dtype.itemsize
        if len(self.held) >= full:
            end = len(self.held) // full * full
            ready = np.frombuffer(bytes(self.held[:end]), self.dtype)
            del self.held[:end]
            for ids_of_batch in ready.reshape(-1, BATCH_ROWS * self.length):
                self.put(ids_of_batch, len(ids_of_batch))
        if len(self.entries) >= 10_000:
            self.put_index()

    def put(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        self.sequences.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length)], schema=self.schema))

    def put_index(self) -> None:
        if self.entries:
            self.index.write_batch(pa.record_batch(
                [pa.array(x, pa.int64()) for x in zip(*self.entries)], schema=_INDEX))
            self.entries = []

    def close(self) -> dict[str, str | int]:
        rest = np.frombuffer(bytes(self.held), self.dtype)
        if len(rest):
            self.put(np.pad(rest, (0, -len(rest) % self.length)), len(rest))
        self.put_index()
        for writer in (self.sequences, self.index, *self.sinks):
            writer.close()
        return {**self.names, "tokens": self.tokens, "documents": self.documents}


class SequenceReader:
    """Random access to the ids of one file, by their place in its stream."""

    def __init__(self, fs: pafs.FileSystem, path: str) -> None:
        self.reader = pa.ipc.open_file(fs.open_input_file(path))
        self.size = BATCH_ROWS * self.reader.schema.field("ids").type.list_size
        self.at, self.ids = -1, np.zeros(0)

    def slice(self, first: int, count: int) -> np.ndarray:
        parts = []
        while count > 0:
            batch, inside = divmod(first, self.size)
            if batch != self.at:
                self.at, self.ids = batch, self.reader.get_batch(batch).column("ids").flatten().to_numpy()
            parts.append(self.ids[inside:inside + count])
            first, count = first + len(parts[-1]), count - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [self.ids[:0]])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder as its files hold it: ``doc_id``, ``start``
    (ids before it in the whole stream), ``n_tokens`` and ``ids_crc32`` (of its
    ids as little-endian unsigned 32-bit integers)."""
    ship_library(spark)
    order = Window.orderBy("part")
    files = (spark.read.schema(_MANIFEST).parquet(os.path.join(folder, "manifest"))
             .withColumn("before", F.sum("tokens").over(order) - F.col("tokens")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                ids = SequenceReader(fs, f"{root}/{row['tokens_file']}")
                index = pa.ipc.open_file(fs.open_input_file(f"{root}/{row['index_file']}"))
                for i in range(index.num_record_batches):
                    entries = index.get_batch(i)
                    crc = [zlib.crc32(ids.slice(first, count).astype("<u4").tobytes())
                           for first, count in zip(entries["first"].to_pylist(), entries["count"].to_pylist())]
                    yield pa.record_batch(
                        [entries["doc_id"], pa.array(entries["first"].to_numpy() + row["before"]),
                         entries["count"], pa.array(crc, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.repartition("tokens_file").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
