"""Stretches of a series' history that no fetch has covered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MONTHS = {"monthly": 1, "quarterly": 3, "annual": 12}
_MONDAY = "DATE'1970-01-05'"


def _period(word: Column, date: Column) -> Column:
    """Number of the period that holds ``date``, counted on without holes; null
    for weekends of daily series and for words that name no period."""
    days = F.date_diff(date, F.expr(_MONDAY))
    week, weekday = F.floor(days / 7), F.pmod(days, F.lit(7))
    months = F.year(date) * 12 + F.month(date) - 1
    number = F.when((word == "daily") & (weekday < 5), week * 5 + weekday).when(word == "weekly", week)
    for name, length in _MONTHS.items():
        number = number.when(word == name, F.floor(months / length))
    return number.cast("long")


def _first_day(word: Column, number: Column) -> Column:
    """First day of a period; for daily series its only one."""
    def after_monday(days: Column) -> Column:
        return F.date_add(F.expr(_MONDAY), days.cast("int"))

    day = (F.when(word == "daily", after_monday(F.floor(number / 5) * 7 + F.pmod(number, F.lit(5))))
           .when(word == "weekly", after_monday(number * 7)))
    for name, length in _MONTHS.items():
        months = number * length
        day = day.when(word == name, F.make_date(F.floor(months / 12).cast("int"),
                                                 (F.pmod(months, F.lit(12)) + 1).cast("int"), F.lit(1)))
    return day


def find_history_gaps(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Longest runs of periods without any history row, between a series' first
    and last covered ones: what a backfill has to ask for.

    The first word of the catalog's frequency names the period: a working day,
    a week from Monday, or a calendar month, quarter or year.  Series of another
    frequency have no rows.  Dates become period numbers, so that a gap is a
    step of more than one, and no calendar is built for any series.
    """
    word = F.lower(F.regexp_extract("frequency", r"(?U)^\s*([^\s,]+)", 1))
    known = (catalog.select("series_id", "frequency", word.alias("word"))
             .where(F.col("word").isin("daily", "weekly", *_MONTHS)))
    covered = (history.select("series_id", "obs_date").join(known, "series_id")
               .select("series_id", "frequency", "word", _period(F.col("word"), F.col("obs_date")).alias("period"))
               .where("period IS NOT NULL"))
    before = F.lag("period").over(Window.partitionBy("series_id").orderBy("period"))
    word, period = F.col("word"), F.col("period")
    # A daily gap ends on its last working day, any other on the day before the next period.
    end = F.when(word == "daily", _first_day(word, period - 1)).otherwise(F.date_sub(_first_day(word, period), 1))
    return (covered.withColumn("before", before).where("period > before + 1")
            .select("series_id", "frequency", _first_day(word, F.col("before") + 1).alias("gap_start"),
                    end.alias("gap_end"), (period - F.col("before") - 1).alias("periods")))
