"""Document quality by attention over passages.

A document is a bag of passages of 64 words.  Every passage of the whole text is
encoded, a gated attention layer, learned from document labels alone, weighs the
passages, and the weighted sum is scored.  Features are shares of character-class
pairs and the rate of repeated words, so that texts in any language can be
scored; no other column is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from almanac.llm.texts import packed, text_blocks, word_spans, words
from almanac.session import ship_library

PASSAGE_WORDS = 64
_CLASSES = np.full(256, 15, np.uint8)  # all other ASCII signs
_CLASSES[0x80:] = 0
_CLASSES[0x61:0x7B] = 1
_CLASSES[0x41:0x5B] = 2
_CLASSES[0x30:0x3A] = 3
for _i, _sign in enumerate([" ", "\n", ".", ",", "!", "|", "#", "%", "&", "*", "$"]):
    _CLASSES[ord(_sign)] = 4 + _i
_PAIRS = 256
N_FEATURES = _PAIRS + 3


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and where each row's begin.  A row without
    words has one passage of zeros."""
    hashes, first = words(data, offsets)
    counts = np.diff(first)
    held = np.maximum(1, -(-counts // PASSAGE_WORDS))
    begin = np.concatenate([[0], np.cumsum(held)])
    out = np.zeros((begin[-1], N_FEATURES), np.float32)
    if not len(hashes):
        return out, begin
    row = np.repeat(np.arange(len(counts)), counts)
    passage = begin[row] + (np.arange(len(hashes)) - first[row]) // PASSAGE_WORDS
    # A byte belongs to the passage of the last word begun.
    begun = np.zeros(len(data), np.int64)
    begun[word_spans(data, offsets)[0]] = 1
    of_byte = passage[np.maximum(np.cumsum(begun) - 1, 0)]
    kinds = _CLASSES[data].astype(np.int64)
    pairs = kinds[:-1] * 16 + kinds[1:]
    n = np.bincount(of_byte[:-1] * _PAIRS + pairs, minlength=len(out) * _PAIRS).reshape(-1, _PAIRS)
    out[:, :_PAIRS] = np.sqrt(n / np.maximum(n.sum(1, keepdims=True), 1))
    in_passage = np.bincount(passage, minlength=len(out))
    for k, lag in enumerate((1, 2)):
        same = (hashes[lag:] == hashes[:-lag]) & (passage[lag:] == passage[:-lag])
        out[:, _PAIRS + k] = np.bincount(passage[lag:][same], minlength=len(out)) / np.maximum(in_passage, 1)
    out[:, _PAIRS + 2] = np.log1p(in_passage) / 4
    return out, begin


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and score, trained by gradient descent."""

    def __init__(self, width: int = 24, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        shape = {"encode": (N_FEATURES + 1, width), "gate": (width, width), "attend": (width, width),
                 "weigh": (width,), "score": (width + 1,)}
        self.w = {k: rng.normal(0, (s[0]) ** -0.5, s).astype(np.float32) for k, s in shape.items()}
        self.center, self.scale = np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32)

    def forward(self, x: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        w = self.w
        x = np.concatenate([(x - self.center) * self.scale, np.ones((len(x), 1), np.float32)], 1)
        h = np.tanh(x @ w["encode"])
        a, g = np.tanh(h @ w["attend"]), _sigmoid(h @ w["gate"])
        e = (a * g) @ w["weigh"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, begin[:-1]), np.diff(begin)))
        p = e / np.repeat(np.add.reduceat(e, begin[:-1]), np.diff(begin))
        z = np.add.reduceat(p[:, None] * h, begin[:-1])
        return _sigmoid(z @ w["score"][:-1] + w["score"][-1]), {"x": x, "h": h, "a": a, "g": g, "p": p, "z": z}

    def gradients(self, x: np.ndarray, begin: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, rows = self.w, np.repeat(np.arange(len(labels)), np.diff(begin))
        y, c = self.forward(x, begin)
        d = (y - labels) / len(labels)
        dz = d[:, None] * w["score"][:-1]
        dp = (dz[rows] * c["h"]).sum(1)
        de = c["p"] * (dp - np.add.reduceat(c["p"] * dp, begin[:-1])[rows])
        da = de[:, None] * w["weigh"] * c["g"] * (1 - c["a"] ** 2)
        dg = de[:, None] * w["weigh"] * c["a"] * c["g"] * (1 - c["g"])
        dh = c["p"][:, None] * dz[rows] + da @ w["attend"].T + dg @ w["gate"].T
        return {"encode": c["x"].T @ (dh * (1 - c["h"] ** 2)), "attend": c["h"].T @ da,
                "gate": c["h"].T @ dg, "weigh": (c["a"] * c["g"]).T @ de,
                "score": np.concatenate([c["z"].T @ d, [d.sum()]])}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 400, seed: int = 5) -> None:
        everything = np.concatenate(bags)
        self.center = everything.mean(0)
        self.scale = (1 / (everything.std(0) + 0.02)).astype(np.float32)
        rng, m, v = np.random.default_rng(seed), {}, {}
        for step in range(1, steps + 1):
            own = rng.choice(len(bags), min(len(bags), 128), replace=False)
            begin = np.concatenate([[0], np.cumsum([len(bags[i]) for i in own])])
            for k, g in self.gradients(np.concatenate([bags[i] for i in own]), begin, labels[own]).items():
                g = g + 1e-4 * self.w[k]
                m[k] = 0.9 * m.get(k, 0) + 0.1 * g
                v[k] = 0.99 * v.get(k, 0) + 0.01 * g * g
                rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
                self.w[k] -= (rate * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-8)
                              ).astype(np.float32)


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = 4000, most_passages: int = 64,
                  key: str = "doc_id", text: str = "text", label: str = "quality") -> AttentionModel | None:
    """Fit on at most ``rows`` labelled documents, picked by a hash of their id,
    and ``most_passages`` evenly spaced passages of each (scores always use whole
    texts).  Null ids and labels are passed over; None without any label."""
    ship_library(docs.sparkSession)
    picked = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .groupBy(F.col(key).alias("label_key")).agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("label_key"), "label_key").limit(rows))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(0)):
                x, begin = passages(data, offsets)
                bags = []
                for a, b in zip(begin, begin[1:]):
                    some = np.unique(np.linspace(a, b - 1, min(b - a, most_passages)).astype(int))
                    bags.append(x[some].astype(np.float16).tobytes())
                yield pa.record_batch([pa.array(bags, pa.binary()), batch.column(1).slice(first, end - first),
                                       batch.column(2).slice(first, end - first)], ["bag", "label", "label_key"])

    sample = (docs.select(F.col(key).alias("own_key"), F.col(text).alias("text"))
              .join(F.broadcast(picked), F.col("own_key") == F.col("label_key"))
              .select("text", F.col("label").cast("double").alias("label"), F.col("own_key").cast("long").alias("label_key"))
              .mapInArrow(encode, "bag binary, label double, label_key long")
              .toPandas().sort_values(["label_key", "bag"]))
    if sample.empty:
        return None
    model = AttentionModel()
    model.fit([np.frombuffer(b, np.float16).reshape(-1, N_FEATURES).astype(np.float32) for b in sample.bag],
              sample.label.to_numpy())
    return model


def score_quality(docs: DataFrame, model: AttentionModel | None, text: str = "text") -> DataFrame:
    """Each document as ``row`` with its ``score`` from 0 to 1 (1: good).

    Null and empty texts are scored as a bag of one empty passage.  Without a
    model (no labels) every score is 0.5.
    """
    rows = packed(docs)
    if model is None:
        return rows.withColumn("score", F.lit(0.5))
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            for first, end, data, offsets in text_blocks(row.field(text)):
                y, _ = shared.value.forward(*passages(data, offsets))
                yield pa.record_batch([row.slice(first, end - first), pa.array(y.astype(float))], ["row", "score"])

    return rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more."""
    return score_quality(docs, train_quality(docs, labels)).where(F.col("score") >= least).select("row.*")
