"""Whitening, clustering and SentencePiece ids against plain computations."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from almanac.llm import clusters
from almanac.llm.jaccard import keep_one_of_each
from almanac.llm.pieces import decode_pieces, encode_pieces
from almanac.llm.whitening import fit_whitening, identity_error, whiten


def _leading(x, k):
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    return values[::-1][:k], (centred @ axes[:, ::-1][:, :k]) / np.sqrt(values[::-1][:k])


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 50)) * np.linspace(3, 1, 50) + 1e5
    df = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(x)], "id int, vector array<double>, whitened string")
    model = fit_whitening(df, components=4)
    out = whiten(df, model)
    variances, expected = _leading(x, 4)
    got = np.array([r.whitened for r in out.orderBy("row.id").collect()])
    assert np.allclose(model.variances, variances, rtol=1e-9)
    assert np.allclose(abs(got), abs(expected), atol=1e-6)
    assert identity_error(out, 4) < 1e-9
    assert out.select("row.whitened").head()[0] == "clash"


def test_whitening_of_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [3.0, 2.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]),
            (5, [float("inf"), 1.0]), (6, [1.0]), (7, []), (None, [2.0, 2.0])]
    df = spark.createDataFrame(rows, "id int, vector array<double>")
    model = fit_whitening(df)
    assert model.rows == 4 and len(model.variances) == 1  # the second component never varies
    left_out = [r.row.id for r in whiten(df, model).where("whitened IS NULL").collect()]
    assert sorted(left_out) == [2, 3, 4, 5, 6, 7]
    assert fit_whitening(df.where("id = 2")) is None
    equal = fit_whitening(df.where("id = 0"))
    assert len(equal.variances) == 0 and whiten(df.where("id = 0"), equal).head().whitened == []


def _clusters(ids, x, start, rounds):
    def near(c):
        d = ((x[:, None] - c[None]) ** 2).sum(2)
        return d.argmin(1), d.min(1)

    for _ in range(rounds):
        who = near(start)[0]
        start = np.array([x[who == c].sum(0) // (who == c).sum() if (who == c).any() else start[c] for c in range(len(start))])
    return sorted(zip(ids, *(a.tolist() for a in near(start)))), start


@pytest.mark.parametrize("spread", [2, 60])  # many ties and equal vectors, or hardly any
def test_clusters_equal_a_full_search(spark, spread):
    rng = np.random.default_rng(spread)
    x = rng.integers(-spread, spread, (300, 5)) + 100 * rng.integers(0, 4, (300, 1))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<long>")
    start = clusters.starting_points(df.withColumnRenamed("vec_id", "id"), 12, 2)
    got, centroids = clusters.cluster_vectors(df, clusters=12, rounds=4)
    expected, last = _clusters(range(300), x, start, 4)
    assert sorted(map(tuple, got.collect())) == expected and (centroids == last).all()


def test_pivots_rule_out_most_centroids_but_never_the_nearest():
    rng = np.random.default_rng(5)
    middles = rng.integers(-5000, 5000, (30, 8))
    x = middles[rng.integers(0, 30, 2000)] + rng.integers(-20, 20, (2000, 8))
    pivots = clusters.far_apart(middles, clusters.PIVOTS)
    search = clusters.Search(middles, pivots)
    near = np.sqrt(np.stack([clusters.squares(x, p) for p in pivots], 1).astype(float))
    true = ((x[:, None] - middles[None]) ** 2).sum(2)
    assert (search.bounds(near) <= true).all()
    who, least, compared = search.nearest(x, near)
    assert (who == true.argmin(1)).all() and (least == true.min(1)).all()
    assert compared < 2000 * 30 / 5


def test_clusters_of_few_repeated_or_no_rows(spark):
    df = spark.createDataFrame([(1, [0, 0]), (1, [0, 0]), (None, [9, 9])], "vec_id long, vector array<long>")
    got, centroids = clusters.cluster_vectors(df, clusters=40)
    assert len(centroids) == 3 and sorted(r.distance for r in got.collect()) == [0, 0, 0]
    got, centroids = clusters.cluster_vectors(df.where("vec_id = 7"))
    assert got.count() == 0 and len(centroids) == 0


def test_piece_ids_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    rng = random.Random(8)
    parts = [" ", "  ", "   ", "▁", "\t", "\n", " ", "　", "\x00", "a", "the", "ing", "é", "é", "ﬁ", "日本", "🙂", "<s>", "0", "."]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(600)]
    texts += [None, "", " ", "the " * 20_000, "x" * 30_000, texts[0]]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "id int, text string, ids string")
    encoded = encode_pieces(df, model)
    got = {r.id: r.ids for r in encoded.select("row.id", "ids").collect()}
    assert [got[i] for i in range(len(texts))] == [library.encode(t or "") for t in texts]
    decoded = decode_pieces(encoded, model).select("row.row.id", "row.ids", "decoded").collect()
    assert all(r.decoded == library.decode(r.ids) for r in decoded)
    assert encode_pieces(df.limit(0), model).count() == 0
    lost = decode_pieces(spark.createDataFrame([(None,)], "ids array<int>"), model).select(F.col("decoded")).head()
    assert lost.decoded == ""


def test_near_copies_go_whatever_the_columns_are_called(spark):
    words = [f"word{i}" for i in range(40)]
    rows = [(2, " ".join(words), 1, 5), (1, " ".join([*words, "end"]), 1, 5), (3, "another text", 1, 5), (None, None, 1, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, extra_id int, component_id int")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, None}
