"""Find and remove training documents that hold benchmark passages.

Each task sorts the word suffixes of its training texts, a block of documents
at a time, and looks every benchmark window up in that suffix array by binary
search.  The interval found gives all places where the window stands word for
word; overlapping places join into the longest verbatim matches.  Suffixes
whose first two words begin no window cannot match and are left out of the
array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from almanac.llm.texts import NOT_ALPHANUMERIC, packed, text_blocks, words
from almanac.session import ship_library

_U = np.uint64
_MATCH_TYPE = ("struct<n_words: bigint, spans: array<struct<first: int, end: int>>, "
               "items: array<string>>")
_MATCH = pa.struct([("n_words", pa.int64()),
                    ("spans", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
                    ("items", pa.list_(pa.string()))])


class Windows:
    """The distinct windows of some benchmark items: ``width`` consecutive
    words, or a shorter item's whole word sequence."""

    def __init__(self, items: list[tuple[str, str | None]], width: int) -> None:
        self.width = width
        column = pa.array([text for _, text in items], pa.string())
        keys, owners = [], []
        for first, _, data, offsets in text_blocks(column):
            hashes, begin = words(data, offsets, NOT_ALPHANUMERIC)
            for i, (a, b) in enumerate(zip(begin, begin[1:])):
                own = np.zeros((max(b - a - width + 1, 1), width), np.uint64)
                for j in range(min(b - a, width)):
                    own[:, j] = hashes[a + j:a + j + len(own)]
                if b > a:
                    keys.append(own)
                    owners += [first + i] * len(own)
        keys = np.concatenate(keys) if keys else np.zeros((0, width), np.uint64)
        self.keys, group = np.unique(keys, axis=0, return_inverse=True)
        self.lengths = (self.keys != 0).sum(1)
        order = np.argsort(group.ravel(), kind="stable")
        self.owners = np.array([items[i][0] for i in owners], object)[order] if owners else np.zeros(0, object)
        self.bounds = np.searchsorted(group.ravel()[order], np.arange(len(self.keys) + 1))
        self.starts = np.unique(self.pair(self.keys[:, 0], self.keys[:, 1] if width > 1 else None))

    @staticmethod
    def pair(one: np.ndarray, two: np.ndarray | None) -> np.ndarray:
        return one if two is None else one + two * _U(0x9E3779B97F4A7C15)

    def search(self, hashes: np.ndarray, begin: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every place of every window in the texts: window, first word, and
        the document it lies in."""
        none = np.zeros(0, np.int64)
        if not len(hashes) or not len(self.keys):
            return none, none, none
        # One zero after each document: no window holds it.
        docs = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
        stream = np.zeros(len(hashes) + len(begin) + self.width, np.uint64)
        place = np.arange(len(hashes)) + docs
        stream[place] = hashes
        following = stream[place + 1] if self.width > 1 else None
        can_start = np.isin(self.pair(hashes, following), self.starts)
        if following is not None and (self.lengths == 1).any():
            can_start |= np.isin(hashes, self.keys[self.lengths == 1, 0])
        suffixes = np.flatnonzero(can_start)
        text = stream[place[suffixes][:, None] + np.arange(self.width)]
        order = np.lexsort(text.T[::-1])
        suffixes, text = suffixes[order], text[order]
        low, high = self.bisect(text, False), self.bisect(text, True)
        counts = high - low
        window = np.repeat(np.arange(len(self.keys)), counts)
        rank = np.arange(len(window)) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        first = suffixes[rank]
        return window, first, docs[first]

    def bisect(self, text: np.ndarray, after: bool) -> np.ndarray:
        """For each window, the number of suffixes before it (``after``: or
        beginning with it) in suffix order."""
        low, high = np.zeros(len(self.keys), np.int64), np.full(len(self.keys), len(text))
        within = np.arange(self.width) < self.lengths[:, None]
        rows = np.arange(len(self.keys))
        while (open_ := low < high).any():
            middle = np.minimum((low + high) // 2, len(text) - 1)
            found = text[middle]
            differs = (found != self.keys) & within
            column = differs.argmax(1)
            less = np.where(differs[rows, column], found[rows, column] < self.keys[rows, column], after)
            low = np.where(open_ & less, middle + 1, low)
            high = np.where(open_ & ~less, middle, high)
        return low


def _match(shared: Broadcast, text: str) -> Callable:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: Windows = shared.value
        for batch in batches:
            column = batch.column("row").field(text)
            earlier = batch.column("match").to_pylist() if "match" in batch.schema.names else None
            for first, end, data, offsets in text_blocks(column):
                hashes, begin = words(data, offsets, NOT_ALPHANUMERIC)
                window, place, doc = windows.search(hashes, begin)
                cover = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(cover, place, 1)
                np.add.at(cover, place + windows.lengths[window], -1)
                held = np.unique(np.stack([doc, window]), axis=1)
                items: dict[int, set[str]] = {}
                for d, w in held.T:
                    items.setdefault(int(d), set()).update(windows.owners[windows.bounds[w]:windows.bounds[w + 1]])
                if earlier:
                    for i, old in enumerate(earlier[first:end]):
                        items.setdefault(i, set()).update(old["items"])
                        for span in old["spans"]:
                            cover[begin[i] + span["first"]] += 1
                            cover[begin[i] + span["end"]] -= 1
                hit = np.cumsum(cover)[:-1] > 0
                out = []
                touched = set(np.unique(np.repeat(np.arange(end - first), np.diff(begin))[hit]).tolist())
                for i in range(end - first):
                    spans = []
                    if i in touched:
                        own = np.concatenate([[False], hit[begin[i]:begin[i + 1]], [False]])
                        edges = np.flatnonzero(own[1:] != own[:-1]).tolist()
                        spans = [{"first": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
                    out.append({"n_words": int(begin[i + 1] - begin[i]), "spans": spans,
                                "items": sorted(items.get(i, set()) - {None})})
                yield pa.record_batch([batch.column("row").slice(first, end - first), pa.array(out, _MATCH)],
                                      ["row", "match"])
    return match


def find_benchmark_text(docs: DataFrame, items: DataFrame, width: int = 10, text: str = "text",
                        item_key: str = "item_id", item_text: str = "text",
                        items_at_once: int = 20_000) -> DataFrame:
    """Each document as ``row`` with ``n_words``, ``n_hit`` (words inside any
    benchmark window), ``spans`` (the longest verbatim matches, as word ranges)
    and ``items`` (ids of the items found, as sorted text).

    Words are runs of ASCII letters and digits and of all other non-ASCII
    characters, lower-cased A-Z.  A null or wordless text has no words and no
    hits; a wordless item has no window; items with a null id can hit but are
    not listed.  Repeated items count once.  However large the benchmark, only
    ``items_at_once`` items are sent to the executors for one pass.
    """
    spark = docs.sparkSession
    ship_library(spark)
    out, passes = packed(docs), 0
    block: list[tuple[str, str | None]] = []

    def searched() -> DataFrame:
        schema = f"row {out.schema['row'].dataType.simpleString()}, match {_MATCH_TYPE}"
        return out.mapInArrow(_match(spark.sparkContext.broadcast(Windows(block, width)), text), schema)

    rows = items.select(F.col(item_key).cast("string"), F.col(item_text)).toLocalIterator()
    for key, body in rows:
        block.append((key, body))
        if len(block) == items_at_once:
            out, block, kind = searched(), [], passes + 1
    if block or not passes:
        out = searched()
    hit = F.aggregate("match.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return out.select("row", "match.n_words", hit.alias("n_hit"), "match.spans", "match.items")


def remove_contaminated(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """The documents that share no window with any benchmark item."""
    return find_benchmark_text(docs, items, width).where("n_hit = 0").select("row.*")
