"""Readers for the landed logs of the series service.

Each log is a Parquet table in one folder.  Readers only name the table;
callers select the columns they use so that Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Column types of each landed log, as written by the service.
LOG_SCHEMAS = {
    "fetch_requests": (
        "request_id bigint, requested_at timestamp_ntz, raw_id string, "
        "channel string, elapsed_s double"
    ),
    "meta_responses": (
        "response_id bigint, series_id string, fetched_at timestamp_ntz, "
        "landed_at timestamp_ntz, http_status int, body string, error string"
    ),
    "obs_responses": (
        "response_id bigint, series_id string, fetched_at timestamp_ntz, "
        "landed_at timestamp_ntz, req_limit int, req_sort_order string, "
        "http_status int, body string, error string"
    ),
    "summary_requests": (
        "summary_id bigint, requested_at timestamp_ntz, request_id bigint, data string"
    ),
    "model_replies": (
        "reply_id bigint, summary_id bigint, attempt int, replied_at timestamp_ntz, "
        "landed_at timestamp_ntz, model string, reply_text string, error string, "
        "latency_ms bigint"
    ),
}


def table_path(folder: str, name: str) -> str:
    """Location of one landed table inside a folder of tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed log with its declared schema (no inference)."""
    return spark.read.schema(LOG_SCHEMAS[name]).parquet(table_path(folder, name))


def fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, "fetch_requests")


def meta_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, "meta_responses")


def obs_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, "obs_responses")


def summary_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, "summary_requests")


def model_replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, "model_replies")
