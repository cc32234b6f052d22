"""Gaps in histories against a walk through the calendar day by day."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from almanac import jobs
from almanac.operators import gaps
from tests.conftest import data_root

PERIODS = {
    "daily": lambda d: d if d.weekday() < 5 else None,
    "weekly": lambda d: d - dt.timedelta(d.weekday()),
    "monthly": lambda d: (d.year, d.month),
    "quarterly": lambda d: (d.year, (d.month - 1) // 3),
    "annual": lambda d: d.year,
}


def walked(history, frequencies):
    dates = defaultdict(set)
    for series, date in history:
        dates[series].add(date)
    out = set()
    for series, frequency in frequencies:
        words = (frequency or "").replace(",", " , ").split()
        period = PERIODS.get(words[0].lower()) if words else None
        covered = {period(d) for d in dates[series]} - {None} if period else set()
        if not covered:
            continue
        # Whole periods around all dates, so that gaps have their full length.
        day, last = min(dates[series]), max(dates[series])
        run, days = [], []
        while day <= last:
            own = period(day)
            if own in covered:
                if run and days[0] > min(d for d in dates[series] if period(d) is not None):
                    out.add((series, frequency, days[0], days[-1], len(run)))
                run, days = [], []
            elif own is not None:
                run += [own] if own not in run[-1:] else []
                days.append(day)
            day += dt.timedelta(1)
    return out


def test_gaps_are_those_of_a_walk_through_the_calendar(spark):
    rng = random.Random(5)
    frequencies = [("D", "Daily, Close"), ("D7", " daily"), ("W", "Weekly, Ending Friday"), ("M", "MONTHLY"), ("Q", "Quarterly"),
                   ("A", "Annual\t"), ("B", "Biweekly"), ("N", None), ("E", ""), ("X", "Monthly-ish"), ("Z", "Daily")]
    start = dt.date(1968, 11, 3)
    history = [(s, start + dt.timedelta(rng.randrange(span))) for s, _ in frequencies[:-1]
               for span, n in ((60, 15), (900, 12), (9000, 8)) for _ in range(n)]
    history += [("none", start), history[0]]
    rows = spark.createDataFrame(history, "series_id string, obs_date date")
    catalog = spark.createDataFrame(frequencies, "series_id string, frequency string")
    got = [tuple(r) for r in gaps.find_history_gaps(rows, catalog).collect()]
    assert len(got) == len(set(got)) and set(got) == walked(history, frequencies)
    assert {r[0] for r in got} == {"D", "D7", "W", "M", "Q", "A"}
    assert gaps.find_history_gaps(rows.limit(0), catalog).count() == 0


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_gaps_of_landed_histories(spark, name):
    folder = os.path.join(data_root(), name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    history = [tuple(r) for r in jobs.merge_observation_history(spark, folder).select("series_id", "obs_date").collect()]
    frequencies = [tuple(r) for r in jobs.ingest_catalog(spark, folder).select("series_id", "frequency").collect()]
    assert {tuple(r) for r in jobs.find_history_gaps(spark, folder).collect()} == walked(history, frequencies)
