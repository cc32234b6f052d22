"""Suggestions, stale documents, indicators, forecasts and the summary cache
against plain computations over the same rows."""

import calendar
import datetime as dt
import json
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from almanac import jobs
from almanac.operators import analysis, catalog, history, indicators, prompts, suggestions
from almanac.operators import requests as rq
from almanac.sources import landed
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _suggested(typed, known):
    best = min(((_edits(typed, k), k) for k in known if abs(len(k) - len(typed)) <= 2), default=(9, None))
    return (best[1], best[0]) if best[0] <= 2 else (None, None)


def test_suggestions_equal_comparing_all_ids(spark, folder):
    known = {r.series_id for r in jobs.ingest_catalog(spark, folder).collect()}
    status = {r.request_id: r.status for r in jobs.answer_fetch_requests(spark, folder).select("request_id", "status").collect()}
    counts = Counter(r.raw_id.strip().upper() for r in landed.fetch_requests(spark, folder).collect()
                     if status[r.request_id] != "ok" and (r.raw_id or "").strip())
    want = {(t, n, *_suggested(t, known)) for t, n in counts.items()}
    assert {tuple(r) for r in jobs.suggest_series_ids(spark, folder).collect()} == want


def test_suggestions_for_short_long_and_non_latin_ids(spark):
    rng = random.Random(4)
    known = {"".join(rng.choices("AB1É", k=rng.randrange(1, 6))) for _ in range(40)}
    typed = {"".join(rng.choices("AB1É", k=rng.randrange(1, 8))) for _ in range(200)} | {"A" * 5000} - known
    requests = spark.createDataFrame([(i, t) for i, t in enumerate(typed - known)], "request_id int, raw_id string")
    cat = spark.createDataFrame([(k,) for k in known], "series_id string")
    got = {r.typed_id: (r.suggested_id, r.distance) for r in suggestions.suggest_series_ids(requests, cat).collect()}
    assert got == {t: _suggested(t, known) for t in typed - known}
    assert {r.distance for r in suggestions.suggest_series_ids(requests, cat.limit(0)).collect()} == {None}


def _months_later(day, months):
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def test_stale_documents_equal_a_history_for_each_request(spark, folder):
    obs = landed.obs_responses(spark, folder)
    valid = rq.valid_requests(landed.fetch_requests(spark, folder), extra=("requested_at",))
    versions = defaultdict(list)
    for v in jobs.catalog_history(spark, folder).collect():
        versions[v.series_id].append(v)
    dates = defaultdict(set)
    for r in history.dated_points(obs).select("series_id", "fetched_at", "obs_date").collect():
        dates[r.series_id].add((r.fetched_at, r.obs_date))
    want = set()
    for r in valid.collect():
        version = [v for v in versions[r.series_id] if v.valid_from <= r.requested_at
                   and (v.valid_to is None or v.valid_to > r.requested_at)]
        known = [d for at, d in dates[r.series_id] if at <= r.requested_at]
        if not version or not known or not version[0].frequency:
            continue
        word = version[0].frequency.replace(",", " ").split()[0].lower()
        newest, allowed = max(known), None
        if word in history.FRESH_DAYS:
            allowed = newest + dt.timedelta(history.FRESH_DAYS[word])
        elif word in history.FRESH_MONTHS:
            allowed = _months_later(newest, history.FRESH_MONTHS[word])
        if allowed and r.requested_at.date() > allowed:
            want.add((r.request_id, r.series_id, r.requested_at, version[0].frequency, newest, allowed,
                      (r.requested_at.date() - newest).days))
    got = jobs.stale_documents_served(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_leading_series_are_found_at_their_lag(spark):
    rng = np.random.default_rng(2)
    steps = rng.normal(size=80)
    level = np.cumsum(steps)
    rows = [("TARGET", 24000 + m, float(v)) for m, v in enumerate(level)]
    rows += [("LEADS", 24000 + m - 5, float(v * 3 + 7)) for m, v in enumerate(level)]
    rows += [("AGAINST", 24000 + m, float(-v)) for m, v in enumerate(level)]
    rows += [("STEADY", 24000 + m, 0.1 * m) for m in range(80)] + [("SHORT", 24000 + m, float(m % 3)) for m in range(20)]
    noise = np.cumsum(rng.normal(size=80))
    rows += [("NOISE", 24000 + m, float(v)) for m, v in enumerate(noise) if m % 20]
    monthly = spark.createDataFrame(rows, "series_id string, month int, value double")
    got = {r.series_id: r for r in indicators.leading_indicators(monthly, "TARGET").collect()}
    assert set(got) == {"LEADS", "AGAINST", "NOISE"}
    assert (got["LEADS"].lag_months, got["LEADS"].pairs) == (5, 79) and math.isclose(got["LEADS"].correlation, 1)
    assert got["AGAINST"].lag_months == 0 and math.isclose(got["AGAINST"].correlation, -1)
    # The changes of each month whose month before is there too, against numpy.
    moves = {m: noise[m] - noise[m - 1] for m in range(1, 80) if m % 20 and (m - 1) % 20}
    tried = []
    for lag in range(13):
        pairs = [(moves[m - lag], steps[m]) for m in range(1, 80) if m - lag in moves]
        tried.append((abs(np.corrcoef(*zip(*pairs))[0, 1]), -lag, len(pairs)))
    assert (got["NOISE"].lag_months, got["NOISE"].pairs) == (-max(tried)[1], max(tried)[2])
    assert math.isclose(abs(got["NOISE"].correlation), max(tried)[0])


def test_forecasts_follow_trend_and_season():
    months = np.arange(24000, 24120)
    truth = 100 + 0.5 * np.arange(132) + 8 * np.sin(np.arange(132) * np.pi / 6)
    values, error, repeated, model = indicators.forecast_values(months, truth[:120], 12)
    assert model == "smoothing" and error < repeated / 2
    assert np.abs(values - truth[120:]).mean() < np.abs(truth[108:120] - truth[120:]).mean() / 2


def test_series_forecast_together_equal_those_forecast_alone():
    rng, ahead = np.random.default_rng(3), 14
    series = []
    for n in (1, 2, 47, 48, 49, 60, 61, 200, 300):
        months = np.sort(rng.choice(np.arange(24000, 24000 + n + n // 4), n, replace=False))
        series.append((months, 50 + rng.normal(size=n).cumsum() + n % 2 * 9 * np.sin(months * np.pi / 6)))
    series.append((np.arange(24000, 24072), np.tile(np.arange(12.0), 6)))  # every year is the same
    together = indicators.forecast_many(series, ahead)
    assert {found[3] for found in together} == {"last value", "last year", "smoothing"}
    for one, found in zip(series, together):
        alone = indicators.forecast_values(*one, ahead)
        assert np.array_equal(alone[0], found[0]) and alone[3] == found[3] and np.array_equal(alone[1:3], found[1:3], equal_nan=True)


def test_every_series_is_forecast(spark, folder):
    monthly = indicators.monthly_values(jobs.merge_observation_history(spark, folder))
    last = {r["series_id"]: r["max(month)"] for r in monthly.groupBy("series_id").max("month").collect()}
    got = jobs.forecast_series(spark, folder).toPandas()
    assert set(got["series_id"]) == set(last) and (got.groupby("series_id").size() == 12).all()
    first = got.groupby("series_id")["month"].min()
    assert all(first[s].year * 12 + first[s].month - 1 == m + 1 for s, m in last.items())
    fitted = got[got["model"] == "smoothing"].drop_duplicates("series_id")
    assert fitted.empty or fitted["error"].mean() < fitted["last_year_error"].mean()


def test_summary_cache_equals_a_replay_of_the_calls(spark, folder):
    posted = {r.summary_id: r for r in landed.summary_requests(spark, folder).collect()}
    replied = {}
    for r in landed.model_replies(spark, folder).orderBy("attempt", "replied_at", "reply_id").collect():
        if r.reply_text:
            replied.setdefault(r.summary_id, r)
    calls = defaultdict(list)
    for r in jobs.summary_prompts(spark, folder).collect():
        if r.prompt is not None:
            calls[r.prompt].append(r.summary_id)
    want = set()
    for prompt, asked in calls.items():
        answers = sorted((replied[i].replied_at, i) for i in asked if i in replied)
        if answers:
            at, own = answers[0]
            spared = sum(i != own and posted[i].requested_at is not None and posted[i].requested_at >= at for i in asked)
            want.add((prompt, own, replied[own].reply_text, at, len(asked), spared))
    assert {tuple(r) for r in jobs.build_summary_cache(spark, folder).collect()} == want


def test_units_with_a_scale_get_a_common_unit(spark):
    units = {"Thousands of Persons": (1000, "Persons"), "Millions": (10**6, ""), " billion  OF  Dollars ": (10**9, "Dollars"),
             "Dollars per Thousand Feet": (1, "Dollars per Thousand Feet"), "": (1, ""), None: (1, None), "Percent ": (1, "Percent "),
             "Thousands Offshore": (1000, "Offshore"), "Thousandth": (1, "Thousandth")}
    rows = spark.createDataFrame([(str(i), dt.date(2026, 1, 1), 2.0 if i else None) for i in range(len(units) + 1)],
                                 "series_id string, obs_date date, value double")
    cat = spark.createDataFrame([(str(i), u) for i, u in enumerate(units)], "series_id string, units string")
    got = {r.series_id: r for r in catalog.series_unit_conversions(rows, cat).collect()}
    for i, (factor, common) in enumerate(units.values()):
        assert (got[str(i)].factor, got[str(i)].common_unit) == (factor, common)
        assert got[str(i)].common_value == (2.0 * factor if i else None)
    assert (got[str(len(units))].factor, got[str(len(units))].common_unit) == (1, None)


def test_records_of_any_table_read_back_from_their_prompts(spark, folder):
    trends = analysis.series_trends(jobs.merge_observation_history(spark, folder))
    want = {r.series_id: r.asDict() for r in trends.collect()}
    got = jobs.table_record_prompts(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        head, record, tail = r.prompt.split("\n\n")
        read = json.loads(record)
        assert list(read) == trends.columns
        for name, value in want[r.series_id].items():
            if isinstance(value, float):
                assert read[name] == pytest.approx(value, rel=1e-9)
            else:
                assert read[name] == (str(value) if isinstance(value, dt.date) else value)
        assert (head, tail) == (prompts.GENERIC_HEADER, prompts.GENERIC_FOOTER + "\n")


def test_prompts_keep_odd_names_and_texts(spark):
    table = spark.createDataFrame([("Zürich\n\"x\"", None, True)] * 2, "`a.b` string, `c d` int, e boolean")
    got = prompts.table_record_prompts(table, ["e", "a.b", "c d"], keep=("a.b",)).collect()
    assert len(got) == 2 and '{"e":true,"a.b":"Zürich\\n\\"x\\"","c d":null}' in got[0].prompt
