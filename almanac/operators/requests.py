"""Fetch-request log: validation and request analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions import ids


def validate_series_ids(requests: DataFrame, trim: bool = False) -> DataFrame:
    """Normalized ``series_id`` or the first ``reject_reason`` per request."""
    raw = F.col("raw_id")
    return requests.select(
        "request_id", "raw_id",
        ids.normalized_id(raw, trim).alias("series_id"),
        ids.reject_reason(raw, trim).alias("reject_reason"),
    )


def valid_requests(requests: DataFrame, trim: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Requests that pass validation, with their normalized ``series_id``."""
    raw = F.col("raw_id")
    return (requests
            .select("request_id", *extra, ids.normalized_id(raw, trim).alias("series_id"))
            .filter(F.col("series_id").isNotNull()))


def requested_ids(requests: DataFrame, trim: bool = False) -> DataFrame:
    """Distinct series ids asked for by valid requests."""
    return valid_requests(requests, trim).select("series_id").distinct()


def request_volume_daily(requests: DataFrame) -> DataFrame:
    """Valid requests and distinct channels per calendar day and series."""
    valid = valid_requests(requests, extra=("requested_at", "channel"))
    return (valid.groupBy(F.to_date("requested_at").alias("day"), "series_id")
            .agg(F.count("*").alias("requests"), F.count_distinct("channel").alias("channels")))


def top_requested_series(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested series of each day (ties by id)."""
    daily = (valid_requests(requests, extra=("requested_at",))
             .groupBy(F.to_date("requested_at").alias("day"), "series_id")
             .agg(F.count("*").alias("requests")))
    w = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("series_id").asc())
    return (daily.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int").alias("rank"), "series_id", "requests"))


def reject_reason_counts(requests: DataFrame) -> DataFrame:
    """Rejected requests per calendar day and reason."""
    reason = ids.reject_reason(F.col("raw_id"))
    return (requests.select(F.to_date("requested_at").alias("day"), reason.alias("reject_reason"))
            .filter(F.col("reject_reason").isNotNull())
            .groupBy("day", "reject_reason").agg(F.count("*").alias("requests")))


def approx_distinct_series_daily(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct requested series per day (HyperLogLog++)."""
    return (valid_requests(requests, extra=("requested_at",))
            .groupBy(F.to_date("requested_at").alias("day"))
            .agg(F.approx_count_distinct("series_id", rsd).cast("bigint").alias("est_series")))


def approx_top_requested(requests: DataFrame, share: float = 0.0075) -> DataFrame:
    """Heavily requested series over the whole log.

    Counts are combined map-side per series, so each task ships one small
    row per series; a series is listed when its count reaches ``share`` of
    all valid requests (the total is a scalar subquery, not a join).
    """
    valid = valid_requests(requests)
    total = valid.select(F.count("*")).scalar()
    counts = valid.groupBy("series_id").agg(F.count("*").alias("est_requests"))
    return counts.filter(F.col("est_requests") >= F.lit(share) * total)


def nearest_rank(rows: DataFrame, group: list[str], value: str,
                 quantiles: dict[str, float], extra=(), accuracy: int = 10000) -> DataFrame:
    """Exact nearest-rank quantiles per group: for each ``q``, the smallest
    value whose cumulative count reaches ``ceil(q * n)``.

    No task ranks a whole group.  Values are first counted per distinct
    value (map-side).  A mergeable quantile sketch per group (rank error at
    most n / ``accuracy``) brackets each target rank between two values;
    only the distinct values inside the brackets are ranked exactly, offset
    by the count of values below the bracket.  ``extra`` aggregates over
    the group's rows are added to the result, with ``_n`` (the row count).
    """
    step = 2.0 / accuracy
    probes = []
    for q in quantiles.values():
        probes += [max(q - step, 0.0), min(q + step, 1.0)]
    sketch = (rows.groupBy(*group)
              .agg(F.count("*").alias("_n"),
                   F.percentile_approx(value, probes, accuracy).alias("_probe"), *extra))
    counts = rows.groupBy(*group, value).agg(F.count("*").alias("_w"))
    out = sketch
    for i, (name, q) in enumerate(quantiles.items()):
        lo, hi = F.col("_probe")[2 * i], F.col("_probe")[2 * i + 1]
        bounds = sketch.select(*group, "_n", lo.alias("_lo"), hi.alias("_hi"))
        tagged = counts.join(bounds, group)
        below = (tagged.groupBy(*group)
                 .agg(F.sum(F.when(F.col(value) < F.col("_lo"), F.col("_w"))
                            .otherwise(F.lit(0))).alias("_below")))
        band = tagged.filter((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))
        run = (Window.partitionBy(*group).orderBy(value)
               .rowsBetween(Window.unboundedPreceding, 0))
        need = F.ceil(F.col("_n").cast("decimal(38,0)") * F.lit(q).cast("decimal(10,6)"))
        picked = (band.join(below, group)
                  .withColumn("_cum", F.col("_below") + F.sum("_w").over(run))
                  .groupBy(*group)
                  .agg(F.min(F.when(F.col("_cum") >= need, F.col(value))).alias(name)))
        out = out.join(picked, group, "left")
    return out.drop("_probe")


def request_latency_by_channel(requests: DataFrame) -> DataFrame:
    """Daily request counts and nearest-rank p50 / p95 / max handling time per channel."""
    base = requests.select("channel", F.to_date("requested_at").alias("day"), "elapsed_s")
    q = nearest_rank(base, ["channel", "day"], "elapsed_s", {"p50_s": 0.5, "p95_s": 0.95},
                     extra=(F.max("elapsed_s").alias("max_s"),))
    return q.select("channel", "day", F.col("_n").cast("bigint").alias("requests"),
                    "p50_s", "p95_s", "max_s")
