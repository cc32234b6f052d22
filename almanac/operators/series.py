"""Per-series selections and documents: what the fetch endpoint returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions import bodies, keys

INFO_TYPE = ("struct<id:string,title:string,units:string,frequency:string,"
             "seasonal_adjustment:string>")
OBS_ARRAY_TYPE = "array<struct<date:string,value:double>>"


def _order(col: str, sort_order: str):
    if sort_order not in ("asc", "desc"):
        raise ValueError("sort_order must be 'asc' or 'desc'")
    return F.col(col).asc_nulls_last() if sort_order == "asc" else F.col(col).desc_nulls_last()


def select_series(observations: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``observations`` whose series is in ``ids`` (a semi-join, so
    repeated requests never repeat rows)."""
    return observations.join(ids.select("series_id"), "series_id", "left_semi")


def missing_series(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid requests whose series has no catalog row, with the not-found message."""
    return (valid.join(catalog.select("series_id"), "series_id", "left_anti")
            .select("request_id", "series_id",
                    F.format_string("Series '%s' not found", F.col("series_id")).alias("message")))


def latest_observations(observations: DataFrame, limit: int = 100,
                        sort_order: str = "desc") -> DataFrame:
    """Per series, the first ``limit`` rows by date (null dates last, then
    source position), renumbered from 0.

    ``row_number() <= limit`` with a literal limit is planned as a
    WindowGroupLimit on both sides of the shuffle, so each task forwards at
    most ``limit`` rows per series.
    """
    w = Window.partitionBy("series_id").orderBy(_order("obs_date", sort_order), F.col("pos").asc())
    return (observations.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= limit)
            .select("series_id", (F.col("_rn") - 1).cast("int").alias("pos"),
                    F.col("pos").alias("source_pos"), "date", "obs_date", "value"))


def nest_observations(observations: DataFrame) -> DataFrame:
    """Per series, its rows as one (date, value) array in ``pos`` order."""
    nested = observations.groupBy("series_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "date", "value"))).alias("_rows"))
    return nested.select(
        "series_id",
        F.transform("_rows", lambda r: F.struct(r["date"].alias("date"), r["value"].alias("value")))
        .cast(OBS_ARRAY_TYPE).alias("observations"),
        F.size("_rows").cast("bigint").alias("observation_count"))


def latest_history(history: DataFrame, limit: int = 100, sort_order: str = "desc") -> DataFrame:
    """The first ``limit`` history rows per series by date, as (series_id, rn,
    date text, value)."""
    w = Window.partitionBy("series_id").orderBy(_order("obs_date", sort_order))
    return (history.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= limit)
            .select("series_id", "_rn", F.date_format("obs_date", "yyyy-MM-dd").alias("date"),
                    "value"))


def series_documents(ids: DataFrame, catalog: DataFrame, history: DataFrame,
                     limit: int = 100, sort_order: str = "desc") -> DataFrame:
    """One document per id in ``ids`` that has a catalog row: metadata, the
    first ``limit`` history rows in date order and their count.

    History is reduced to the found ids before ranking (semi-join), and the
    per-series arrays are bounded by ``limit``.
    """
    found = catalog.join(ids.select("series_id").distinct(), "series_id", "left_semi")
    rows = latest_history(history.join(found.select("series_id"), "series_id", "left_semi"),
                          limit, sort_order)
    nested = rows.groupBy("series_id").agg(
        F.sort_array(F.collect_list(F.struct("_rn", "date", "value"))).alias("_rows"))
    docs = found.join(nested, "series_id", "left")
    observations = F.coalesce(
        F.transform("_rows", lambda r: F.struct(r["date"].alias("date"), r["value"].alias("value"))),
        F.array()).cast(OBS_ARRAY_TYPE)
    return docs.select(
        "series_id",
        F.struct(*[F.col(f) for f in bodies.SERIES_INFO_FIELDS]).cast(INFO_TYPE).alias("series_info"),
        observations.alias("observations"),
        F.coalesce(F.size("_rows"), F.lit(0)).cast("bigint").alias("observation_count"))


def join_series(validated: DataFrame, facts: DataFrame) -> DataFrame:
    """Every validated request with the facts of its series, null where there are none.

    Rejected requests have no series; joined by it, they would all meet in one task.
    """
    found = validated.where("series_id IS NOT NULL").join(facts, "series_id", "left")
    return found.unionByName(validated.where("series_id IS NULL"), allowMissingColumns=True)


def answer_fetch_requests(validated: DataFrame, documents: DataFrame) -> DataFrame:
    """Every request answered as the fetch endpoint would: its series
    document, its rejection reason, or the not-found message."""
    joined = join_series(validated, documents)
    found = F.col("series_info").isNotNull()
    status = (F.when(F.col("reject_reason").isNotNull(), F.lit("invalid_request"))
              .when(~found, F.lit("not_found")).otherwise(F.lit("ok")))
    error = (F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
             .when(~found, F.format_string("Series '%s' not found", F.col("series_id"))))
    return joined.select("request_id", "series_id", status.alias("status"), error.alias("error"),
                         "series_info", "observations", "observation_count")


def refresh_candidates(valid: DataFrame, fetch_state: DataFrame) -> DataFrame:
    """Requested catalog series to fetch again: never fetched, or whose
    latest observation response was not ok.

    ``fetch_state`` has per series ``in_catalog`` (true when it has a
    catalog row), ``obs_code`` (status code of the latest observation
    response, 0 = ok, 1 = upstream_error, 2 = bad_payload) and ``obs_key``
    (its packed fetch key).
    """
    known = fetch_state.filter(F.col("in_catalog"))
    j = (valid.groupBy("series_id").agg(F.count("*").alias("requests"))
         .join(known.select("series_id", "obs_code", "obs_key"), "series_id"))
    reason = (F.when(F.col("obs_code").isNull(), F.lit("never_fetched"))
              .when(F.col("obs_code") == 1, F.lit("upstream_error"))
              .when(F.col("obs_code") == 2, F.lit("bad_payload")))
    return (j.select("series_id", reason.alias("reason"), "requests",
                     keys.key_timestamp(F.col("obs_key")).alias("last_attempt"))
            .filter(F.col("reason").isNotNull()))
