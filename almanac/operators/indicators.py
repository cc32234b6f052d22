"""Monthly movements: which series lead another one, and where each is heading."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from almanac import session


def monthly_values(history: DataFrame) -> DataFrame:
    """Mean of each series' non-null values per calendar month, counted from year 0."""
    month = F.year("obs_date") * 12 + F.month("obs_date") - 1
    return (history.where("value IS NOT NULL").groupBy("series_id", month.cast("int").alias("month"))
            .agg(F.avg("value").alias("value")))


def most_requested(valid: DataFrame, monthly: DataFrame) -> str | None:
    """The series with values that most valid requests ask for (ties: smallest id)."""
    asked = valid.groupBy("series_id").agg(F.count("*").alias("requests"))
    first = (monthly.select("series_id").distinct().join(asked, "series_id", "left")
             .orderBy(F.coalesce("requests", F.lit(0)).desc(), "series_id").head())
    return first and first["series_id"]


def leading_indicators(monthly: DataFrame, target: str, lags: int = 12, least_pairs: int = 24) -> DataFrame:
    """For each series the lag, in months, at which its monthly changes correlate
    most with later changes of ``target``.

    The target's changes, one for each month at most, are sent to all tasks; every
    other series only adds up its sums for each lag.  A series that never changes its
    pace has no correlation.  Levels and positive scales make no difference.
    """
    in_order = Window.partitionBy("series_id").orderBy("month")
    follows = F.lag("month").over(in_order) == F.col("month") - 1
    changes = (monthly.withColumn("change", F.when(follows, F.col("value") - F.lag("value").over(in_order)))
               .where("change IS NOT NULL"))
    to_match = changes.where(F.col("series_id") == target).select(
        F.col("month").alias("_month"), F.col("change").alias("_change"), F.abs("value").alias("_level"))
    pairs = (changes.where(F.col("series_id") != target)
             .select("series_id", "month", "change", F.abs("value").alias("level"),
                     F.explode(F.sequence(F.lit(0), F.lit(lags))).alias("lag_months"))
             .join(F.broadcast(to_match), F.col("month") + F.col("lag_months") == F.col("_month")))

    found = (pairs.groupBy("series_id", "lag_months")
             .agg(F.count("*").alias("pairs"), F.covar_pop("change", "_change").alias("together"),
                  F.stddev_pop("change").alias("own"), F.stddev_pop("_change").alias("other"),
                  # Equal changes differ by the rounding of the levels they come from.
                  (1e-12 * F.max("level")).alias("own_rounding"), (1e-12 * F.max("_level")).alias("other_rounding"))
             .where((F.col("pairs") >= least_pairs) & (F.col("own") > F.col("own_rounding"))
                    & (F.col("other") > F.col("other_rounding")))
             .withColumn("correlation", F.try_divide("together", F.col("own") * F.col("other"))))
    # Rounded, so that equal correlations tie.
    strength = F.struct(F.round(F.abs("correlation"), 10), -F.col("lag_months"))
    return (found.groupBy("series_id").agg(F.max_by(F.struct("lag_months", "correlation", "pairs"), strength).alias("best"))
            .select("series_id", F.lit(target).alias("target_id"), "best.lag_months", "best.correlation", "best.pairs"))


def smoothed(values: np.ndarray, ends: np.ndarray, shares: np.ndarray, ahead: int) -> np.ndarray:
    """Forecasts by exponential smoothing of level, damped trend and twelve seasonal
    offsets, for many monthly series at once.

    Each row of ``values`` is a series, read up to its place in ``ends``, which must not
    grow from row to row.  ``shares`` holds those of level, trend and season, by row and
    way of smoothing; the forecasts have one row for each of both."""
    shares = np.broadcast_to(shares, (3, len(values), shares.shape[2]))
    kept = 1 - shares
    mean = values[:, :12].mean(1)
    level = np.repeat(mean[:, None], shares.shape[2], 1)
    trend = np.zeros_like(level)
    season = np.repeat((values[:, :12] - mean[:, None]).T[:, :, None], shares.shape[2], 2)
    for i in range(12, ends[0]):
        n = int(np.searchsorted(-ends, -i))  # the series that are longer
        value, before, offset = values[:n, i, None], level[:n].copy(), season[i % 12, :n]
        level[:n] = shares[0, :n] * (value - offset) + kept[0, :n] * (before + 0.95 * trend[:n])
        trend[:n] = shares[1, :n] * (level[:n] - before) + kept[1, :n] * 0.95 * trend[:n]
        season[i % 12, :n] = shares[2, :n] * (value - level[:n]) + kept[2, :n] * offset
    damping = np.cumsum(0.95 ** np.arange(1, ahead + 1))
    later = season[(ends[:, None] + np.arange(ahead)) % 12, np.arange(len(values))[:, None]]
    return level[:, :, None] + trend[:, :, None] * damping + later.transpose(0, 2, 1)


SHARES = [(a, b, c) for a in (0.2, 0.5, 0.9) for b in (0.0, 0.1) for c in (0.1, 0.4)]
_VALUES_AT_ONCE = 1 << 18
SCHEMA = ("series_id string, month date, forecast double, low double, high double, model string, "
          "error double, last_year_error double")


def forecast_values(months: np.ndarray, values: np.ndarray, ahead: int) -> tuple[np.ndarray, float, float, str]:
    """The forecasts of a single series, see :func:`forecast_many`."""
    return forecast_many([(months, values)], ahead)[0]


def forecast_many(series: list[tuple[np.ndarray, np.ndarray]], ahead: int) -> list[tuple[np.ndarray, float, float, str]]:
    """For the months and values of each series: forecasts after the last month, their
    error and that of repeating the last year, both measured on up to twelve months
    that the fit did not see.

    Missing months take the value between their neighbours.  The smoothing is chosen
    on the year before the one held back; where it does no better than the last year
    there, or the series has under four years, the last year (or last value) stands.
    """
    full = [np.interp(np.arange(months[0], months[-1] + 1), months, values) for months, values in series]
    out = [_last_value(values, ahead) if len(values) < 48 else None for values in full]
    order = sorted((i for i, found in enumerate(out) if found is None), key=lambda i: -len(full[i]))
    while order:
        # Series of similar length are fitted together, as many as fit into a few megabytes.
        together = max(1, min(256, _VALUES_AT_ONCE // len(full[order[0]])))
        for i, found in zip(order, _fitted([full[i] for i in order[:together]], ahead)):
            out[i] = found
        order = order[together:]
    return out


def _last_value(full: np.ndarray, ahead: int) -> tuple[np.ndarray, float, float, str]:
    held = min(12, len(full) // 2)
    error = float(np.abs(full[len(full) - held:] - full[-held - 1]).mean()) if held else float("nan")
    return np.repeat(full[-1], ahead), error, error, "last value"


def _fitted(full: list[np.ndarray], ahead: int) -> Iterator[tuple[np.ndarray, float, float, str]]:
    """Forecasts and errors of series with four or more years, the longest first."""
    ends = np.array([len(values) for values in full])
    values = np.zeros((len(full), ends[0]))
    for row, own in zip(values, full):
        row[:len(own)] = own

    def year(back: int) -> np.ndarray:
        """The twelve months that begin ``back`` months before the end."""
        return np.take_along_axis(values, ends[:, None] - back + np.arange(12), 1)

    shares = np.array(SHARES).T[:, None, :]
    tried = np.abs(year(24)[:, None] - smoothed(values, ends - 24, shares, 12)).mean(2)
    best = tried.argmin(1)
    chosen = shares[:, 0, best][:, :, None]
    smooth = smoothed(values, ends, chosen, ahead)[:, 0]
    error = np.abs(year(12) - smoothed(values, ends - 12, chosen, 12)[:, 0]).mean(1)
    repeated = np.abs(year(12) - year(24)).mean(1)
    stands = tried[np.arange(len(full)), best] >= np.abs(year(24) - year(36)).mean(1)
    for i, own in enumerate(full):
        if stands[i]:
            yield np.resize(own[-12:], ahead), float(repeated[i]), float(repeated[i]), "last year"
        else:
            yield smooth[i], float(error[i]), float(repeated[i]), "smoothing"


def forecast_series(monthly: DataFrame, ahead: int = 12) -> DataFrame:
    """The next ``ahead`` monthly values of every series, with a range of twice the
    measured mean error around each.

    Series are fitted in parallel, and within a task many at once; each has at most one
    value for each month.  A series with a single value has no error and no range.
    """
    session.ship_library(monthly.sparkSession)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2048):
                part = batch.slice(start, 2048)
                points = part.column("points")
                months, values = (c.to_numpy(zero_copy_only=False) for c in points.flatten().flatten())
                bounds = np.cumsum(points.value_lengths().to_numpy())[:-1]
                months, values = np.split(months, bounds), np.split(values, bounds)
                found, error, repeated, model = zip(*forecast_many(list(zip(months, values)), ahead))
                first = np.array([m[-1] + 1 for m in months], np.int64) - 12 * 1970
                later = (first[:, None] + np.arange(ahead)).ravel().astype("datetime64[M]").astype("datetime64[D]")
                of = np.repeat(np.arange(len(part)), ahead)
                found, error, repeated = np.concatenate(found), np.array(error)[of], np.array(repeated)[of]
                # What could not be measured is null.
                low, high, error, repeated = (pa.array(x, from_pandas=True) for x in (found - 2 * error, found + 2 * error, error, repeated))
                yield pa.record_batch(
                    [part.column("series_id").take(pa.array(of)), pa.array(later), pa.array(found, from_pandas=True), low, high,
                     pa.array(model).take(pa.array(of)), error, repeated],
                    [c.split()[0] for c in SCHEMA.split(", ")])

    points = F.sort_array(F.collect_list(F.struct("month", "value"))).alias("points")
    return monthly.groupBy("series_id").agg(points).mapInArrow(fit, SCHEMA)
