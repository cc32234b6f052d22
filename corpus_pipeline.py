"""Prepare a training corpus: from raw documents to token files.

Each stage takes the session, the documents its predecessor kept, and the folder
of tables, and returns the documents it keeps.  ``run`` writes every stage's
result to shared storage, so that a lost executor repeats part of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from almanac.llm.decontaminate import remove_contaminated
from almanac.llm.jaccard import keep_one_of_each
from almanac.llm.mixing import emit_copies, mix_sources
from almanac.llm.quality import keep_good
from almanac.llm.texts import store
from almanac.llm.token_files import read_token_files, write_token_files
from almanac.session import state_folder
from almanac.sources.landed import table_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return keep_one_of_each(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources in their target weights; a document taken twice is there twice."""
    return emit_copies(mix_sources(docs))


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequence files of token ids, and what they hold of each document."""
    folder = state_folder(spark, "corpus-tokens")
    write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, folder)


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", free_of_benchmarks),
    ("mixing sources to target weights", mixed),
    ("token-ID / binary output", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.split()[0].lower())
    return docs
