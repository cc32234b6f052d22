"""Observation lists and the merged observation history.

The history is keyed by ``(series_id, obs_date)``, never by series alone: a hot
series fetched thousands of times spreads over its dates, and each task adds up
its own points before they are shuffled once.  Copies of responses and dates that
a list repeats are settled before the lists are flattened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions import bodies, keys, values
from almanac.operators import responses, runs

HISTORY_COLUMNS = ["series_id", "obs_date", "value", "fetched_at", "response_id", "fetch_count"]
# Copied responses that may be sent to all tasks: 16 bytes each.
MOST_COPIED = 1_000_000
# Points that one task sorts, about 120 MB in memory.
SORTED_POINTS = 1_000_000


def dated_points(obs: DataFrame) -> DataFrame:
    """One row per (response, obs_date) of ok responses: cleaned value of
    the last element listing that date.  Copies collapse here too."""
    elements = responses.clean_rows(responses._elements(responses.observation_lists(obs)))
    return (elements.filter(F.col("obs_date").isNotNull())
            .groupBy("series_id", "obs_date", "response_id", "fetched_at")
            .agg(F.max_by("value", "pos").alias("value")))


def merge_points(points: DataFrame) -> DataFrame:
    """Fold dated points into a history: per (series_id, obs_date) the value
    of the newest fetch, and how many responses held the date."""
    return _newest_values(_keyed(points), F.count("*"))


def add_up_histories(histories: DataFrame) -> DataFrame:
    """One history from the rows of several that rest on different responses."""
    return _newest_values(_keyed(histories), F.sum("fetch_count"))


def _newest_values(rows: DataFrame, fetches: Column) -> DataFrame:
    """Per series and date the value at the largest ``_key``, with the time and
    the response it came from.  These are carried along: taking them out of the key
    again would take about as long as all the rest."""
    return (rows.groupBy("series_id", "obs_date")
            .agg(F.max_by("value", "_key").alias("value"),
                 F.max("fetched_at").alias("fetched_at"),
                 F.max_by("response_id", "_key").alias("response_id"),
                 fetches.alias("fetch_count")))


def _keyed(rows: DataFrame) -> DataFrame:
    """Rows with their ``_key``; those without one have no time, either."""
    keyed = rows.withColumn("_key", keys.newest_key(F.col("fetched_at"), F.col("response_id")))
    return keyed.withColumn("fetched_at", F.when(F.col("_key").isNotNull(), F.col("fetched_at")))


def _copied(obs: DataFrame) -> DataFrame:
    """Responses delivered more than once, with the number of copies."""
    return (obs.groupBy("response_id").agg(F.count("*").alias("_copies")).where("_copies > 1")
            .withColumnRenamed("response_id", "_copied_id"))


def _last_per_date(observations: Column) -> Column:
    """A list of observations without those whose date comes again later in it."""
    dates = F.transform(observations, lambda o: o["date"])
    ranked = F.array_sort(F.transform(observations, lambda o, i: F.struct(
        o["date"].alias("date"), i.alias("pos"), o["value"].alias("value"))))
    # The sorted list is bound to a name, so that its elements can look at their neighbours.
    last = F.flatten(F.transform(F.array(ranked), lambda all_: F.filter(
        all_, lambda o, i: ~o["date"].eqNullSafe(F.get(all_, i + 1)["date"]))))
    return F.when(F.size(F.array_distinct(dates)) == F.size(dates), observations).otherwise(
        F.transform(last, lambda o: F.struct(o["date"].alias("date"), o["value"].alias("value"))))


def _listed_points(lists: DataFrame, *columns: str) -> DataFrame:
    """Cleaned value of each date in every list, with these columns of the list.
    Copies of responses are kept."""
    points = lists.select("series_id", *columns, F.explode_outer(_last_per_date(F.col("observations"))).alias("_o"))
    return points.select("series_id", *columns, values.clean_date(F.col("_o.date")).alias("obs_date"),
                         values.clean_value(F.col("_o.value")).alias("value")).where("obs_date IS NOT NULL")


def merge_observation_history(obs: DataFrame) -> DataFrame:
    """Every ok observation response merged into one row per series and
    date, the newest fetch's value winning (nulls from newer fetches too).

    Each of ``n`` copies of a response counts as one n-th fetch.  The copies are
    counted first, from the ids alone; they are sent to all tasks if they are few,
    and else removed with a shuffle of the points.
    """
    copied = _copied(obs)
    copies = copied.count()
    if copies > MOST_COPIED:
        return merge_points(dated_points(obs))
    lists = responses.observation_lists(obs).withColumn("_fetch", F.lit(1.0))
    if copies:
        lists = lists.join(F.broadcast(copied), F.col("response_id") == F.col("_copied_id"), "left").withColumn(
            "_fetch", 1.0 / F.coalesce("_copies", F.lit(1)))
    points = _listed_points(_keyed(lists), "_fetch", "_key", "fetched_at", "response_id")
    return _newest_values(points, F.round(F.sum("_fetch")).cast("bigint"))


def history_as_of(obs: DataFrame, as_of: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    """The history as known at ``as_of``: only fetches made by then count.

    The bound is a plain column filter, so it reaches the Parquet scan.
    """
    known = obs.filter(F.col("fetched_at") <= keys.ntz_literal(as_of))
    return merge_observation_history(known)


def ingest_observations(obs: DataFrame) -> DataFrame:
    """Per series, the cleaned rows of its newest ok observation response,
    one per listed element, in list order."""
    # Non-ok responses carry a null list and therefore a null key, which
    # max_by skips; no row filter sits on the parsed body.
    lists = responses.observation_lists(obs).withColumn(
        "_key", F.when(F.col("observations").isNotNull(),
                       keys.newest_key(F.col("fetched_at"), F.col("response_id"))))
    newest = (lists.groupBy("series_id")
              .agg(F.max_by(F.struct("response_id", "observations"), "_key").alias("_w"))
              .filter(F.col("_w").isNotNull()))
    raw = newest.select(
        "series_id", F.col("_w.response_id").alias("response_id"),
        F.posexplode("_w.observations").alias("pos", "element"),
    ).select("series_id", "response_id", F.col("pos").cast("int").alias("pos"),
             F.col("element.date").alias("raw_date"), F.col("element.value").alias("raw_value"))
    return responses.clean_rows(raw).select(
        "series_id", "response_id", "pos", "date", "obs_date", "value")


def observation_revisions(obs: DataFrame) -> DataFrame:
    """Each observation whose value changed between successive ok fetches
    holding its date (null differs from numbers; two nulls are equal).

    Points are shuffled once, over more tasks the more of them were asked for, so that
    each task can sort its points in memory.  Copies of a response stand next to each
    other and have equal values, so they are no changes.
    """
    points = _listed_points(responses.observation_lists(obs), "fetched_at", "response_id")
    # A limit may be far above what a series has; few lists are longer than 1,000.
    asked = obs.agg(F.sum(F.least("req_limit", F.lit(1000)))).head()[0] or 0
    tasks = -(-asked // SORTED_POINTS)
    if tasks > int(obs.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        points = points.repartition(tasks, "series_id", "obs_date")
    changes = runs.change_points(points, ["series_id", "obs_date"], ["fetched_at", "response_id"], ["value"])
    return (changes.filter(F.col("prev_response_id").isNotNull())
            .select("series_id", "obs_date",
                    F.col("prev_value").alias("old_value"), F.col("value").alias("new_value"),
                    F.col("prev_response_id").alias("old_response_id"),
                    F.col("response_id").alias("new_response_id"),
                    F.col("fetched_at").alias("revised_at")))


def revision_summary(revisions: DataFrame) -> DataFrame:
    """Per series: revised dates, revision rows, largest absolute revision
    and the latest revision time."""
    return revisions.groupBy("series_id").agg(
        F.count_distinct("obs_date").alias("revised_dates"),
        F.count("*").alias("revisions"),
        F.max(F.abs(F.col("new_value") - F.col("old_value"))).alias("max_abs_revision"),
        F.max("revised_at").alias("last_revised_at"),
    )


def fetch_stats(obs: DataFrame) -> DataFrame:
    """Per series: distinct ok observation responses and the latest ok fetch time."""
    c = bodies.classified_obs(obs)
    ok = F.col("status") == "ok"
    return (c.groupBy("series_id")
            .agg(F.count_distinct(F.when(ok, F.col("response_id"))).alias("fetches"),
                 F.max(F.when(ok, F.col("fetched_at"))).alias("last_obs_fetch")))


def series_coverage(history: DataFrame, stats: DataFrame) -> DataFrame:
    """Per series with history: date span, size, missing share and ok fetches."""
    h = history.groupBy("series_id").agg(
        F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"),
        F.count("*").alias("observations"),
        F.count_if(F.col("value").isNull()).alias("missing"))
    return h.join(stats.select("series_id", "fetches"), "series_id", "left").select(
        "series_id", "first_date", "last_date", "observations", "missing",
        (F.col("missing") / F.col("observations")).alias("missing_share"),
        F.coalesce(F.col("fetches"), F.lit(0)).cast("bigint").alias("fetches"))


def latest_value_per_series(history: DataFrame) -> DataFrame:
    """Each series' latest dated non-null value."""
    present = history.filter(F.col("value").isNotNull())
    return (present.groupBy("series_id")
            .agg(F.max("obs_date").alias("obs_date"), F.max_by("value", "obs_date").alias("value")))


def series_freshness(catalog: DataFrame, history: DataFrame, stats: DataFrame) -> DataFrame:
    """Per catalog series: latest valued date, latest ok observation fetch,
    latest metadata fetch and the lag in days between the first two."""
    last_value = (history.filter(F.col("value").isNotNull())
                  .groupBy("series_id").agg(F.max("obs_date").alias("last_value_date")))
    last_fetch = stats.select("series_id", "last_obs_fetch")
    return (catalog.select("series_id", F.col("fetched_at").alias("last_meta_fetch"))
            .join(last_value, "series_id", "left")
            .join(last_fetch, "series_id", "left")
            .select("series_id", "last_value_date", "last_obs_fetch", "last_meta_fetch",
                    F.date_diff(F.to_date("last_obs_fetch"), F.col("last_value_date"))
                    .cast("int").alias("lag_days")))


# How long after its newest observation a series of each frequency is still fresh.
FRESH_DAYS = {"daily": 7, "weekly": 21}
FRESH_MONTHS = {"monthly": 3, "quarterly": 9, "annual": 36}


def newest_dates(obs: DataFrame) -> DataFrame:
    """How each series' newest observation date grew: ``newest_date`` and the time
    ``since`` when a fetch had first brought it."""
    dates = F.transform(F.col("observations"), lambda o: values.clean_date(o["date"]))
    first_seen = (responses.observation_lists(obs).select("series_id", "fetched_at", F.array_max(dates).alias("newest_date"))
                  .groupBy("series_id", "newest_date").agg(F.min("fetched_at").alias("since"))
                  .where("newest_date IS NOT NULL"))
    earlier = (Window.partitionBy("series_id").orderBy("since", F.desc("newest_date"))
               .rowsBetween(Window.unboundedPreceding, -1))
    return (first_seen.withColumn("_before", F.max("newest_date").over(earlier))
            .where("_before IS NULL OR newest_date > _before").drop("_before"))


def stale_documents_served(requests: DataFrame, obs: DataFrame) -> DataFrame:
    """Requests whose document was older than the series' frequency allows.

    ``requests`` holds ``request_id``, ``series_id``, ``requested_at`` and the
    ``frequency`` known at that time.  Instead of a history for each request, every
    series' newest date is followed over time, cut into months, and joined with the
    requests of the same series and month; a request meets only that month's dates.
    """
    month = F.trunc(F.to_date("requested_at"), "month")
    word = F.lower(F.regexp_extract("frequency", r"(?U)^\s*([^\s,]+)", 1))
    asked = requests.select("request_id", "series_id", "requested_at", "frequency", month.alias("month"),
                            word.alias("word")).where(F.col("word").isin(*FRESH_DAYS, *FRESH_MONTHS))
    last = asked.select(F.max("month")).scalar()
    in_order = Window.partitionBy("series_id").orderBy("since")
    spans = (newest_dates(obs).withColumn("until", F.lead("since").over(in_order))
             .withColumn("first_month", F.trunc(F.to_date("since"), "month"))
             .withColumn("last_month", F.coalesce(F.trunc(F.to_date("until"), "month"), last))
             .where("first_month <= last_month")
             .select(F.col("series_id").alias("_series"), "newest_date", "since", "until",
                     F.explode(F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("_month")))
    served = asked.join(spans, (F.col("series_id") == F.col("_series")) & (F.col("month") == F.col("_month"))
                        & (F.col("since") <= F.col("requested_at"))
                        & (F.col("until").isNull() | (F.col("requested_at") < F.col("until"))))
    newest, day = F.col("newest_date"), F.to_date("requested_at")
    allowed = F.coalesce(*[F.when(F.col("word") == w, F.date_add(newest, n)) for w, n in FRESH_DAYS.items()],
                         *[F.when(F.col("word") == w, F.add_months(newest, n)) for w, n in FRESH_MONTHS.items()])
    return (served.select("request_id", "series_id", "requested_at", "frequency", "newest_date",
                          allowed.alias("allowed_until"), F.date_diff(day, newest).alias("age_days"))
            .where(F.to_date("requested_at") > F.col("allowed_until")))


def approx_value_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of each series' non-null values.

    ``percentile_approx`` keeps a mergeable sketch per series, combined
    map-side; rank error is at most n / accuracy.
    """
    present = history.filter(F.col("value").isNotNull())
    q = (present.groupBy("series_id")
         .agg(F.count("*").alias("n"),
              F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_q")))
    return q.select("series_id", "n", F.col("_q")[0].alias("q50"),
                    F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99"))
