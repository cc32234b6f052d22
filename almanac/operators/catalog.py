"""Series catalog from landed metadata responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions import bodies, ids, keys
from almanac.operators import runs

FIELDS = list(bodies.SERIES_INFO_FIELDS)


def ok_metadata(meta: DataFrame) -> DataFrame:
    """Distinct ok metadata responses with the five fields and a packed
    ``(fetched_at, response_id)`` key."""
    c = bodies.classified_meta(meta)
    # One row per distinct response (copies are identical rows, so grouping
    # on all fields is a hash-aggregated dedupe).  The ok flag is an
    # aggregate output, so filtering on it cannot be pushed below the parse.
    per = (c.groupBy("response_id", "series_id", "fetched_at",
                     *[F.col("info")[f].alias(f) for f in FIELDS])
           .agg(F.max((F.col("status") == "ok").cast("int")).alias("_ok")))
    return (per.filter(F.col("_ok") == 1).drop("_ok")
            .withColumn("_key", keys.newest_key(F.col("fetched_at"), F.col("response_id"))))


def latest_per_series(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Per series, ``cols`` of the row with the largest ``_key``.

    Aggregated (map-side partial, then one shuffle on ``series_id``), so a
    hot series is reduced to one row per task before the exchange.
    """
    return (rows.groupBy("series_id")
            .agg(F.max_by(F.struct(*cols), "_key").alias("_w"))
            .select("series_id", *[F.col("_w")[c].alias(c) for c in cols]))


def ingest_catalog(meta: DataFrame) -> DataFrame:
    """Current catalog: per series, the newest ok metadata response wins
    (latest fetched_at, then larger response_id)."""
    return latest_per_series(ok_metadata(meta), FIELDS + ["fetched_at", "response_id"]).select(
        "series_id", *FIELDS, "fetched_at", "response_id")


def newest_catalog(catalogs: DataFrame) -> DataFrame:
    """One catalog from the rows of several: the newest row of each series."""
    rows = catalogs.withColumn("_key", keys.newest_key(F.col("fetched_at"), F.col("response_id")))
    return latest_per_series(rows, FIELDS + ["fetched_at", "response_id"])


def catalog_history(meta: DataFrame) -> DataFrame:
    """Every metadata version per series with its validity interval.

    A version starts at the first response and whenever any of the five
    fields differs from the previous response (nulls equal to each other).
    """
    ok = ok_metadata(meta).drop("_key")
    starts = runs.change_points(ok, ["series_id"], ["fetched_at", "response_id"], FIELDS,
                                F.date_trunc("hour", F.col("fetched_at")))
    w = Window.partitionBy("series_id").orderBy("fetched_at", "response_id")
    return (starts
            .withColumn("version", F.row_number().over(w).cast("int"))
            .withColumn("valid_to", F.lead("fetched_at").over(w))
            .select("series_id", "version", *FIELDS,
                    F.col("fetched_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def series_unit_conversions(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every history row with its value in the series' common unit.

    Units whose first word is thousand, million or billion (or a plural, in any
    case) name a scale: the value is multiplied by it, and the common unit is the
    rest, without a leading "of".  Other units stay as they are.
    """
    units = F.col("units")
    word = F.lower(F.regexp_extract(units, r"(?U)^\s*(\S+)", 1))
    factor = F.coalesce(*[F.when(word.isin(name, name + "s"), F.lit(size)) for name, size in
                          (("thousand", 10**3), ("million", 10**6), ("billion", 10**9))], F.lit(1)).cast("bigint")
    rest = F.regexp_replace(F.regexp_replace(units, r"(?U)^\s*\S+\s*", ""), r"(?iU)^of(\s+|$)", "")
    common = F.when(F.col("factor") == 1, units).otherwise(ids.strip_space(rest))
    scaled = catalog.select("series_id", "units", factor.alias("factor")).withColumn("common_unit", common)
    return history.join(scaled, "series_id", "left").select(
        "series_id", "obs_date", "value", "units", F.coalesce("factor", F.lit(1).cast("bigint")).alias("factor"),
        "common_unit", (F.col("value") * F.coalesce("factor", F.lit(1))).alias("common_value"))


def catalog_field_completeness(catalog: DataFrame) -> DataFrame:
    """How often each metadata field is null or empty across catalog rows."""
    aggs = [F.count("*").alias("series")]
    for f in FIELDS:
        aggs += [F.count_if(F.col(f).isNull()).alias(f"{f}__null"),
                 F.count_if(F.col(f) == "").alias(f"{f}__empty")]
    wide = catalog.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__null`, `{f}__empty`" for f in FIELDS)
    long = wide.selectExpr("series", f"stack({len(FIELDS)}, {stack}) as (field, null_count, empty_count)")
    return long.select(
        "field", "series", "null_count", "empty_count",
        F.when(F.col("series") > 0,
               (F.col("series") - F.col("null_count") - F.col("empty_count")) / F.col("series"))
        .alias("filled_share"))


def requests_with_asof_metadata(valid: DataFrame, history: DataFrame,
                                fields: tuple[str, ...] = ("title", "units")) -> DataFrame:
    """Each valid request with the metadata version current when it arrived.

    An interval join on ``series_id``: version starts are matched by
    equality on the series, then the version whose interval holds
    ``requested_at`` is kept.  Versions per series are few, so the equi-join
    fan-out is bounded by the number of versions of that series.
    """
    v = history.select("series_id", "version", *fields, "valid_from", "valid_to")
    joined = valid.join(v, (valid["series_id"] == v["series_id"])
                        & (v["valid_from"] <= valid["requested_at"])
                        & (v["valid_to"].isNull() | (v["valid_to"] > valid["requested_at"])),
                        "left")
    return joined.select("request_id", valid["series_id"], "requested_at",
                         "version", *fields)
