"""Deterministic trend and notable-point analysis over the latest dates.

Each operator first keeps a series' latest ``n`` dates with a
``row_number() <= n`` filter (a WindowGroupLimit), so all later windows
work on at most ``n`` rows per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_dates(history: DataFrame, n: int) -> DataFrame:
    """The ``n`` latest-dated history rows of each series."""
    w = Window.partitionBy("series_id").orderBy(F.col("obs_date").desc())
    return (history.select("series_id", "obs_date", "value")
            .withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= n).drop("_rn"))


def series_trends(history: DataFrame, n: int = 10) -> DataFrame:
    """Span, extremes, mean, net change, slope per day and direction over
    each series' latest ``n`` dates."""
    win = latest_dates(history, n)
    valued_date = F.when(F.col("value").isNotNull(), F.col("obs_date"))
    day = F.unix_date("obs_date").cast("double")
    agg = win.groupBy("series_id").agg(
        F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"),
        F.count("*").alias("rows"), F.count_if(F.col("value").isNull()).alias("missing"),
        F.count("value").alias("_valued"),
        F.min_by("value", valued_date).alias("earliest_value"),
        F.max_by("value", valued_date).alias("latest_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.regr_slope("value", day).alias("_slope"),
    )
    two = F.col("_valued") >= 2
    net = F.when(two, F.col("latest_value") - F.col("earliest_value"))
    return agg.select(
        "series_id", "first_date", "last_date", "rows", "missing",
        "earliest_value", "latest_value", "min_value", "max_value", "mean_value",
        net.alias("net_change"),
        F.when(two, F.col("_slope")).alias("slope_per_day"),
        F.when(net > 0, F.lit("up")).when(net < 0, F.lit("down"))
        .when(net == 0, F.lit("flat")).alias("direction"),
    )


def period_changes(history: DataFrame) -> DataFrame:
    """Per history row: the previous non-null value by date, the change and
    the change relative to the absolute previous value.

    Partitioned by series over its whole history; a series holds one row per
    date, so a partition is bounded by the length of its calendar.
    """
    w = (Window.partitionBy("series_id").orderBy("obs_date")
         .rowsBetween(Window.unboundedPreceding, -1))
    prev = F.last("value", ignorenulls=True).over(w)
    out = history.select("series_id", "obs_date", "value").withColumn("prev_value", prev)
    change = F.col("value") - F.col("prev_value")
    return out.select(
        "series_id", "obs_date", "value", "prev_value", change.alias("change"),
        F.when(F.col("prev_value") != 0, change / F.abs(F.col("prev_value"))).alias("pct_change"))


def _flag(cond):
    return F.coalesce(cond, F.lit(False))


def notable_observations(history: DataFrame, n: int = 10, z: float = 2.0) -> DataFrame:
    """Flags within each series' latest ``n`` dates: high, low, largest
    move, outliers (at least ``z`` sample deviations from the mean) and
    missing values.  Ties go to the latest date; flags are never null."""
    win = latest_dates(history, n)
    by_series = Window.partitionBy("series_id")
    before = (Window.partitionBy("series_id").orderBy("obs_date")
              .rowsBetween(Window.unboundedPreceding, -1))
    s1 = (win
          .withColumn("move", F.col("value") - F.last("value", ignorenulls=True).over(before))
          .withColumn("_max", F.max("value").over(by_series))
          .withColumn("_min", F.min("value").over(by_series))
          .withColumn("_big", F.max(F.abs("move")).over(by_series))
          .withColumn("_mean", F.avg("value").over(by_series))
          .withColumn("_sd", F.stddev_samp("value").over(by_series)))
    s2 = (s1
          .withColumn("_hi_d", F.max(F.when(F.col("value") == F.col("_max"), F.col("obs_date")))
                      .over(by_series))
          .withColumn("_lo_d", F.max(F.when(F.col("value") == F.col("_min"), F.col("obs_date")))
                      .over(by_series))
          .withColumn("_mv_d", F.max(F.when(F.abs("move") == F.col("_big"), F.col("obs_date")))
                      .over(by_series)))
    outlier = ((F.col("_sd") > 0)
               & (F.abs(F.col("value") - F.col("_mean")) >= F.lit(z) * F.col("_sd")))
    return s2.select(
        "series_id", "obs_date", "value", "move",
        _flag(F.col("obs_date") == F.col("_hi_d")).alias("is_high"),
        _flag(F.col("obs_date") == F.col("_lo_d")).alias("is_low"),
        _flag(F.col("obs_date") == F.col("_mv_d")).alias("is_largest_move"),
        _flag(outlier).alias("is_outlier"),
        F.col("value").isNull().alias("is_missing"),
    )


def series_frequency_rollup(history: DataFrame, period: str = "quarter") -> DataFrame:
    """Each series' history rolled up to calendar periods ('month',
    'quarter' or 'year'): rows, valued rows, mean, first and last valued
    value, low and high, so series of different frequencies can be compared.

    Grouped by (series_id, period start): a long daily series spreads over
    its periods and every aggregate combines map-side.
    """
    if period not in ("month", "quarter", "year"):
        raise ValueError("period must be 'month', 'quarter' or 'year'")
    valued_date = F.when(F.col("value").isNotNull(), F.col("obs_date"))
    return (history
            .withColumn("period_start", F.to_date(F.date_trunc(period, F.col("obs_date"))))
            .groupBy("series_id", "period_start")
            .agg(F.count("*").alias("rows"), F.count("value").alias("valued"),
                 F.avg("value").alias("mean_value"),
                 F.min_by("value", valued_date).alias("first_value"),
                 F.max_by("value", valued_date).alias("last_value"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value")))
