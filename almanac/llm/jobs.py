"""Ready-made jobs: each takes a session and a folder of tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from almanac.llm.clusters import cluster_vectors
from almanac.llm.decontaminate import find_benchmark_text
from almanac.llm.jaccard import link_similar
from almanac.llm.main_text import extract_main_text, train_labeller
from almanac.llm.mixing import mix_sources
from almanac.llm.neighbours import nearest
from almanac.llm.passages import similar_passages
from almanac.llm.pieces import decode_pieces, encode_pieces
from almanac.llm.quality import score_quality, train_quality
from almanac.llm.repeats import remove_repeats
from almanac.llm.suffix_tree import score_texts
from almanac.llm.token_files import read_token_files, write_token_files
from almanac.llm.vectors import is_finite
from almanac.llm.whitening import fit_whitening, identity_error, whiten
from almanac.session import state_folder
from almanac.sources.landed import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken when sources are mixed 3 : 1 : 2."""
    mixed = mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("row.doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies")


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into sequence files and report what the files hold."""
    target = state_folder(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), target,
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, target)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand inside benchmark passages."""
    found = find_benchmark_text(_table(spark, folder, "documents").select("doc_id", "text"),
                                _table(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out fold."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~held_out)
    scored = score_quality(docs, train_quality(docs, labels)).select("row.doc_id", "score")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages, train_labeller(pages))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned outside the held-out fold."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_texts(_table(spark, folder, "documents").select("doc_id", "text"), ~held_out, keep=["doc_id"])
    return scored.select("row.doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles are 75 % alike."""
    return link_similar(_table(spark, folder, "documents").select("doc_id", "text"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated 400-byte strings."""
    cut = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return cut.select("row.doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that nearly stand in another document."""
    return similar_passages(_table(spark, folder, "documents").select("doc_id", "text"))


def piece_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into SentencePiece ids and decode these again."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(_table(spark, folder, "documents").select("doc_id", "text"), model)
    decoded = decode_pieces(encoded.select("row.doc_id", "ids"), model).select("row.*", "decoded")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def _scaled(vectors: DataFrame, factor: int, added: int = 0) -> DataFrame:
    """Usable vectors with every component as a whole number."""
    vector = F.col("embedding").cast("array<double>")
    return vectors.where(is_finite(vector)).select(
        "vec_id", F.transform(vector, lambda c: F.floor(c * factor) + added).alias("vector"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors on their eight leading components, each with variance one,
    and how far every vector is from the mean."""
    vectors = _scaled(_table(spark, folder, "embeddings"), 1024, 100_000)
    model = fit_whitening(vectors)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if model is None:
        return spark.createDataFrame([], schema)
    width, held = len(model.mean), len(model.variances)
    sums = list(vectors.agg(*[F.sum(F.get("vector", F.lit(i))) for i in range(width)]).head())
    whitened = whiten(vectors, model)
    gaps = F.zip_with("row.vector", F.array(*map(F.lit, sums)), lambda x, s: (x * model.rows - s).cast("decimal(19,0)"))
    # The sum of squares outgrows a long at about a million vectors; it is null from there on.
    deviation = F.aggregate(gaps, F.lit(0).cast("decimal(38,0)"), lambda a, g: (a + g * g).cast("decimal(38,0)"))
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    return whitened.select("row.vec_id", deviation.try_cast("bigint").alias("deviation"),
                           F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, "at").alias("explained"), F.lit(identity_error(whitened, held)).alias("identity_error"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of 64 components, and how tight clusters are."""
    vectors = _scaled(_table(spark, folder, "embeddings").where(F.size("embedding") == 64), 256)
    found, centroids = cluster_vectors(vectors)
    prints = spark.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())],
        "cluster int, centroid_sha256 string")
    # One row for each cluster.
    clusters = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(prints, "cluster")
    inertia = F.lit(found.agg(F.sum("distance")).head()[0]).cast("long")
    return found.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", inertia.alias("inertia"), "centroid_sha256")
