"""Upstream responses as landed: copies, statuses, raw and cleaned rows.

Redelivered copies share a ``response_id`` and are exact row copies.  Every
operator here removes them on the narrowest projection it needs (a
``distinct`` over a handful of columns, hash-aggregated map-side), never by
shuffling whole bodies unless the full row is the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions import bodies, keys, text, values


def dedupe_redeliveries(log: DataFrame, key: str = "response_id") -> DataFrame:
    """One row per distinct ``key`` with all columns unchanged.

    Works for both response logs and for model replies (``key="reply_id"``).
    Nothing but exact copies is removed.
    """
    return log.dropDuplicates([key])


def _kinded(meta: DataFrame, obs: DataFrame) -> DataFrame:
    """Both logs classified, with a ``kind`` column, body dropped."""
    shared = ["response_id", "series_id", "fetched_at", "landed_at", "http_status", "error",
              "status", "n_items"]
    m = bodies.classified_meta(meta)
    o = bodies.classified_obs(obs)
    return (m.select(F.lit("series").alias("kind"), *shared)
            .unionByName(o.select(F.lit("observations").alias("kind"), *shared)))


def classify_payloads(meta: DataFrame, obs: DataFrame) -> DataFrame:
    """Status of every distinct landed response: ok, upstream_error,
    not_found (metadata only) or bad_payload, with the item count when ok."""
    per = (_kinded(meta, obs)
           .groupBy("kind", "response_id", "series_id")
           .agg(F.max(bodies.status_code(F.col("status"))).alias("_code"),
                F.max("n_items").alias("n_items")))
    return per.select("kind", "response_id", "series_id",
                      bodies.status_name(F.col("_code")).alias("status"), "n_items")


def quarantine_bad_payloads(meta: DataFrame, obs: DataFrame) -> DataFrame:
    """Every distinct response that cannot be used, with its status and the
    error text stripped of URL query strings (where credentials travel)."""
    per = (_kinded(meta, obs)
           .groupBy("kind", "response_id", "series_id", "fetched_at", "http_status",
                    text.redact_query_strings(F.col("error")).alias("error"))
           .agg(F.max(bodies.status_code(F.col("status"))).alias("_code")))
    return (per.filter(F.col("_code") != bodies.STATUS_CODES["ok"])
            .select("kind", "response_id", "series_id", "fetched_at", "http_status",
                    bodies.status_name(F.col("_code")).alias("status"), "error"))


def read_catalog(meta: DataFrame) -> DataFrame:
    """One metadata record per distinct ok metadata response (no winner chosen)."""
    c = bodies.classified_meta(meta)
    fields = [F.col("info")[f].alias(f) for f in bodies.SERIES_INFO_FIELDS]
    per = (c.groupBy("response_id", "series_id", "fetched_at", *fields)
           .agg(F.max((F.col("status") == "ok").cast("int")).alias("_ok")))
    return per.filter(F.col("_ok") == 1).drop("_ok")


def observation_lists(obs: DataFrame) -> DataFrame:
    """Every observation response with its parsed ``observations`` array,
    null unless the response is ok.  Copies are kept.

    Nothing is filtered here: consumers drop non-ok rows after an outer
    explode or inside aggregates, so the parse runs once per body.
    """
    c = bodies.classified_obs(obs, keep_observations=True)
    return c.select("response_id", "series_id", "fetched_at", "observations")


def _elements(lists: DataFrame) -> DataFrame:
    """One raw row per list element; rows without a list produce nothing."""
    return lists.select(
        "response_id", "series_id", "fetched_at",
        F.posexplode_outer("observations").alias("pos", "element"),
    ).filter(F.col("pos").isNotNull()).select(
        "response_id", "series_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
        F.col("element.date").alias("raw_date"), F.col("element.value").alias("raw_value"))


def read_observations(obs: DataFrame) -> DataFrame:
    """One raw row per element of every distinct ok observation response,
    keeping list order (``pos``) and every element."""
    # Collapse copies on the parsed list (one row per response), then flatten.
    return _elements(observation_lists(obs).distinct())


def clean_rows(raw: DataFrame) -> DataFrame:
    """Typed ``date`` / ``obs_date`` / ``value`` from raw element text."""
    return raw.select(
        *[c for c in raw.columns if c not in ("raw_date", "raw_value")],
        F.coalesce(F.col("raw_date"), F.lit("")).alias("date"),
        values.clean_date(F.col("raw_date")).alias("obs_date"),
        values.clean_value(F.col("raw_value")).alias("value"),
    )


def clean_observations(obs: DataFrame) -> DataFrame:
    """Every raw observation row with typed values; junk and missing values
    become null and the row stays."""
    return clean_rows(read_observations(obs)).select(
        "response_id", "series_id", "pos", "date", "obs_date", "value")


def upstream_error_rates(meta: DataFrame, obs: DataFrame) -> DataFrame:
    """Daily calls per kind by status, and the share that could not be used."""
    per_response = (_kinded(meta, obs)
                    .groupBy("kind", "response_id", F.to_date("fetched_at").alias("day"))
                    .agg(F.max(bodies.status_code(F.col("status"))).alias("_code")))
    codes = bodies.STATUS_CODES
    counts = per_response.groupBy("kind", "day").agg(
        F.count("*").alias("calls"),
        *[F.count_if(F.col("_code") == codes[s]).alias(s) for s in bodies.STATUSES],
    )
    return counts.select(
        "kind", "day", "calls", "ok", "upstream_error", "not_found", "bad_payload",
        ((F.col("calls") - F.col("ok")) / F.col("calls")).alias("error_share"),
    )


def late_arrivals(meta: DataFrame, obs: DataFrame, replies: DataFrame,
                  threshold_hours: int = 24) -> DataFrame:
    """Landed rows that reached storage more than ``threshold_hours`` after
    the call (or reply) happened, with the delay in whole seconds."""
    parts = [
        meta.select(F.lit("series").alias("kind"), F.col("response_id").alias("id"),
                    F.col("fetched_at").alias("happened_at"), "landed_at"),
        obs.select(F.lit("observations").alias("kind"), F.col("response_id").alias("id"),
                   F.col("fetched_at").alias("happened_at"), "landed_at"),
        replies.select(F.lit("reply").alias("kind"), F.col("reply_id").alias("id"),
                       F.col("replied_at").alias("happened_at"), "landed_at"),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    delay_us = keys.epoch_micros(F.col("landed_at")) - keys.epoch_micros(F.col("happened_at"))
    return (rows
            .filter(delay_us > F.lit(threshold_hours * 3600 * 1_000_000))
            .distinct()
            .withColumn("delay_s", F.floor(delay_us / F.lit(1_000_000)).cast("bigint")))


def junk_value_audit(obs: DataFrame) -> DataFrame:
    """Raw observation values that are neither missing markers nor numbers,
    counted by exact text."""
    junk = (_elements(observation_lists(obs))
            .filter(values.is_junk_value(F.col("raw_value")))
            # copies collapse after the filter, on the few junk rows only
            .select("response_id", "pos", "series_id", "fetched_at", "raw_value")
            .distinct())
    return junk.groupBy("raw_value").agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("series_id").alias("series"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
