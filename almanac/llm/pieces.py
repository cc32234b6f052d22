"""SentencePiece encoding through a table of distinct words, and decoding.

A SentencePiece model marks the white space before a word with a sign of its own.
When no piece of the vocabulary goes on past such a mark, a text's ids are the ids
of its marked words, one after another.  So each task keeps a table of the distinct
marked words it has met, has the library segment only new ones, and joins the ids
of a text back by the words' places in it.  Ids equal those of whole texts.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from almanac.llm.texts import packed, row_runs
from almanac.session import ship_library

_MARK = "▁"
_KEPT = 150_000  # distinct words after which a task drops those it hasn't met lately
_LONG = 200  # characters; longer words are dropped with their block of texts


class WordTable:
    """Ids of distinct marked words, segmented once each."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        pieces = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        if any(re.search(f"[^{_MARK}]{_MARK}", piece) for piece in pieces):
            raise ValueError("this model has pieces that go on past a white-space mark")
        probe = "  ﬁ  x "
        if self.library.decode(self.library.encode(probe)) != probe:
            raise ValueError("this model changes texts before it segments them")
        # The mark alone, as it stands behind a text's last word.
        alone = self.library.encode("x ")[len(self.library.encode("x")):]
        self.recent, self.older = {"": array("i", alone).tobytes()}, {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as native 32-bit integers."""
        words = [marked_words(text or "") for text in texts]
        new, long = [], []
        for word in set().union(*words):
            if word not in self.recent:
                if word in self.older:
                    self.recent[word] = self.older[word]
                else:
                    new.append(word)
        for word, ids in zip(new, self.library.encode(new, num_threads=1)):
            self.recent[word] = array("i", ids).tobytes()
            if len(word) > _LONG:
                long.append(word)
        joined = [b"".join(map(self.recent.__getitem__, own)) for own in words]
        for word in long:
            del self.recent[word]
        if len(self.recent) > _KEPT:
            self.older, self.recent = self.recent, {"": self.recent[""]}
        return joined


def marked_words(text: str) -> list[str]:
    """The parts of a text that stand behind one mark each, in order; a run of
    marks belongs to the word after it."""
    if not text:
        return []
    if _MARK in text:
        text = text.replace(_MARK, " ")
    return re.split("(?<=[^ ]) ", text) if "  " in text or text[0] == " " else text.split(" ")


def _model(file: str) -> bytes:
    with open(file, "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Every input row as the struct ``row``, and ``ids``: the ids of its whole
    text, without begin or end ids.  Null and empty texts have no ids."""
    spark = docs.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(_model(model_file))
    rows = packed(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in batches:
            table = table or WordTable(shared.value)
            for part, texts in row_runs(batch, "text"):
                ids = table.encode(texts.to_pylist())
                ends = np.cumsum([0, *map(len, ids)]) // 4
                yield pa.record_batch([part.column("row"), pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))], ["row", "ids"])

    given = rows.select("row", F.col(f"row.`{text}`").alias("text"))
    return given.mapInArrow(run, StructType([rows.schema["row"], StructField("ids", ArrayType(IntegerType()))]))


def decode_pieces(encoded: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """Every input row as the struct ``row``, and ``decoded``: the text that its
    ``ids`` stand for; null ids give an empty text."""
    spark = encoded.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(_model(model_file))
    rows = packed(encoded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            for part, held in row_runs(batch, "ids"):
                flat, ends = held.flatten().to_numpy().tolist(), np.cumsum(pc.fill_null(pc.list_value_length(held), 0))
                texts = library.decode([flat[first:end] for first, end in zip([0, *ends], ends)], num_threads=1)
                yield pa.record_batch([part.column("row"), pa.array(texts, pa.string())], ["row", "decoded"])

    given = rows.select("row", F.col(f"row.`{ids}`").alias("ids"))
    return given.mapInArrow(run, StructType([rows.schema["row"], StructField("decoded", StringType())]))
