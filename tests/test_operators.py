"""Operators on small hand-made tables, including odd rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from almanac.operators import analysis, catalog, history, prompts, responses
from almanac.operators import requests as rq
from almanac.operators import series
from almanac.sources.landed import LOG_SCHEMAS

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def obs_log(spark, rows):
    """rows: (response_id, series_id, minutes after T0, http_status, body)."""
    data = [(rid, sid, T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m, seconds=5),
             100, "desc", status, body, None) for rid, sid, m, status, body in rows]
    return spark.createDataFrame(data, LOG_SCHEMAS["obs_responses"])


def meta_log(spark, rows):
    data = [(rid, sid, T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m, seconds=5),
             status, body, None) for rid, sid, m, status, body in rows]
    return spark.createDataFrame(data, LOG_SCHEMAS["meta_responses"])


def body(points):
    return json.dumps({"observations": [{"date": d, "value": v} for d, v in points]})


GDP = [("2024-01-01", "25000.0"), ("2023-10-01", "24800.0"), ("2023-07-01", "24600.0")]


def test_payload_statuses(spark):
    meta = meta_log(spark, [
        (1, "A", 0, 200, '{"seriess": []}'), (2, "B", 0, 200, "{}"), (3, "C", 0, 404, None),
        (4, "D", 0, 200, '{"seriess": [{"id": "D", "title": "t"}]}'), (5, "E", 0, 200, "[1]"),
        (6, "F", 0, 200, '{"seriess": {"id": 1}}'), (7, "G", 0, None, None),
        (4, "D", 0, 200, '{"seriess": [{"id": "D", "title": "t"}]}')])
    obs = obs_log(spark, [
        (11, "A", 0, 200, "{}"), (12, "B", 0, 200, '{"observations": []}'),
        (13, "C", 0, 503, "<html>"), (14, "D", 0, 200, '{"observations": [{"date"'),
        (15, "E", 0, 200, '{"observations": "x"}'), (16, "F", 0, 200, body(GDP))])
    got = {(r.kind, r.response_id): (r.status, r.n_items)
           for r in responses.classify_payloads(meta, obs).collect()}
    assert got == {
        ("series", 1): ("not_found", None), ("series", 2): ("not_found", None),
        ("series", 3): ("upstream_error", None), ("series", 4): ("ok", 1),
        ("series", 5): ("bad_payload", None), ("series", 6): ("not_found", None),
        ("series", 7): ("upstream_error", None),
        ("observations", 11): ("bad_payload", None), ("observations", 12): ("ok", 0),
        ("observations", 13): ("upstream_error", None), ("observations", 14): ("bad_payload", None),
        ("observations", 15): ("bad_payload", None), ("observations", 16): ("ok", 3)}


def test_clean_rows_keep_missing_and_junk(spark):
    raw = [("2024-01-01", "25000.0"), ("2023-12-01", "."), ("2023-11-01", "24800.0"),
           ("2023-10-01", "not_a_number"), ("2024-13-01", "1"), (None, None)]
    obs = obs_log(spark, [(1, "GDP", 0, 200, body(raw))])
    rows = sorted(responses.clean_observations(obs).collect(), key=lambda r: r.pos)
    assert [r.value for r in rows] == [25000.0, None, 24800.0, None, 1.0, None]
    assert rows[4].date == "2024-13-01" and rows[4].obs_date is None
    assert rows[5].date == "" and [r.pos for r in rows] == list(range(6))


def test_merge_newest_fetch_wins_and_null_replaces(spark):
    obs = obs_log(spark, [
        (1, "S", 0, 200, body([("2024-01-01", "1"), ("2024-02-01", "2")])),
        (2, "S", 60, 200, body([("2024-02-01", "."), ("2024-03-01", "3")])),
        (3, "S", 30, 200, body([("2024-02-01", "9"), ("2024-02-01", "8")])),
        (2, "S", 60, 200, body([("2024-02-01", "."), ("2024-03-01", "3")])),
        (4, "S", 90, 500, None)])
    h = {r.obs_date.isoformat(): (r.value, r.response_id, r.fetch_count)
         for r in history.merge_observation_history(obs).collect()}
    assert h == {"2024-01-01": (1.0, 1, 1), "2024-02-01": (None, 2, 3), "2024-03-01": (3.0, 2, 1)}
    # applying the same responses again (or in another order) changes nothing
    again = history.merge_observation_history(obs.unionByName(obs).orderBy(F.rand(3)))
    assert sorted(again.collect()) == sorted(history.merge_observation_history(obs).collect())


def test_revisions_follow_fetch_order(spark):
    obs = obs_log(spark, [
        (1, "S", 0, 200, body([("2024-01-01", "1")])),
        (2, "S", 10, 200, body([("2024-01-01", "2")])),
        (3, "S", 20, 200, body([("2024-01-01", "2")])),
        (4, "S", 30, 200, body([("2024-01-01", "1")])),
        (5, "S", 40, 200, body([("2024-01-01", ".")])),
        (6, "S", 50, 200, body([("2024-01-01", ".")]))])
    got = sorted(((r.old_value, r.new_value, r.old_response_id, r.new_response_id)
                  for r in history.observation_revisions(obs).collect()), key=lambda t: t[3])
    assert got == [(1.0, 2.0, 1, 2), (2.0, 1.0, 3, 4), (1.0, None, 4, 5)]


def test_revisions_of_more_points_take_more_tasks(spark, monkeypatch):
    # Made-up answers: 12 responses of which each may list 100 points.
    obs = obs_log(spark, [(i, "S", i, 200, body([("2024-01-01", str(i)), ("2024-02-01", "1")])) for i in range(12)])
    want = sorted(history.observation_revisions(obs).collect())
    monkeypatch.setattr(history, "SORTED_POINTS", 60)
    spread = history.observation_revisions(obs)
    plan = spread._jdf.queryExecution().executedPlan().toString()
    assert sorted(spread.collect()) == want and len(want) == 11
    assert plan.count("Exchange hashpartitioning") == 1 and ", 20), REPARTITION_BY_NUM" in plan


def test_revisions_match_brute_force_across_hour_buckets(spark):
    import random
    rng = random.Random(5)
    rows, values = [], {}
    for i in range(300):
        v = rng.choice(["1", "2", "."])
        rows.append((i + 1, "HOT", i * 7, 200, body([("2024-01-01", v)])))
        values[i + 1] = None if v == "." else float(v)
    got = sorted((r.old_response_id, r.new_response_id)
                 for r in history.observation_revisions(obs_log(spark, rows)).collect())
    ids = sorted(values)
    want = sorted((a, b) for a, b in zip(ids, ids[1:]) if values[a] != values[b])
    assert got == want


def test_latest_observations_ascending_limit(spark):
    obs = obs_log(spark, [(1, "GDP", 0, 200, body(GDP))])
    ing = history.ingest_observations(obs)
    rows = series.latest_observations(ing, limit=2, sort_order="asc").orderBy("pos").collect()
    assert [r.date for r in rows] == ["2023-07-01", "2023-10-01"]
    assert [r.source_pos for r in rows] == [2, 1]


def test_latest_observations_plans_a_group_limit(spark):
    obs = obs_log(spark, [(1, "GDP", 0, 200, body(GDP))])
    plan = series.latest_observations(history.ingest_observations(obs))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "WindowGroupLimit" in plan


def _history(spark, values):
    base = dt.date(2024, 1, 1)
    rows = [("S", base + dt.timedelta(days=30 * i), v, T0, 1, 1) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id string, obs_date date, value double, "
                                       "fetched_at timestamp_ntz, response_id bigint, fetch_count bigint")


def test_period_changes_example(spark):
    rows = analysis.period_changes(_history(spark, [0.0, 5.0, None, 10.0])).orderBy("obs_date").collect()
    assert [r.change for r in rows] == [None, 5.0, None, 5.0]
    assert [r.pct_change for r in rows] == [None, None, None, 1.0]


def test_series_trends_gdp(spark):
    h = _history(spark, [24600.0, 24800.0, 25000.0])
    r = analysis.series_trends(h).collect()[0]
    assert (r.net_change, r.mean_value, r.direction, r.rows) == (400.0, 24800.0, "up", 3)
    one = analysis.series_trends(_history(spark, [None, 5.0])).collect()[0]
    assert one.direction is None and one.net_change is None and one.latest_value == 5.0


def test_notable_constant_and_single_series(spark):
    for vals in ([7.0] * 6, [3.0]):
        rows = analysis.notable_observations(_history(spark, vals)).collect()
        assert not any(r.is_outlier for r in rows)
        assert sum(r.is_high for r in rows) == 1 and sum(r.is_low for r in rows) == 1
    vals = [10.0, 10.5, 9.8, 10.1, 50.0, 10.2, None, 9.9, 10.0, 10.3]
    rows = {r.obs_date: r for r in analysis.notable_observations(_history(spark, vals)).collect()}
    flagged = [r for r in rows.values() if r.is_outlier]
    assert len(flagged) == 1 and flagged[0].value == 50.0 and flagged[0].is_high
    assert sum(r.is_missing for r in rows.values()) == 1


def _docs(spark, obs_values, info=("GDP", "Gross Domestic Product", "Billions of Dollars",
                                   "Quarterly", "Seasonally Adjusted Annual Rate")):
    schema = ("series_id string, series_info struct<id:string,title:string,units:string,"
              "frequency:string,seasonal_adjustment:string>, "
              "observations array<struct<date:string,value:double>>, observation_count bigint")
    obs = [(f"2024-{(i % 12) + 1:02d}-01", v) for i, v in enumerate(obs_values)]
    return spark.createDataFrame([("GDP", info, obs, len(obs))], schema)


def test_series_prompt_lines(spark):
    doc = _docs(spark, [0.0, 12345678.9, None],
                info=("UNRATE", "Unemployment Rate", None, "Monthly", None))
    p = prompts.series_prompts(doc).collect()[0].prompt
    assert "- Units: N/A\n" in p and "- Seasonal Adjustment: N/A\n" in p
    assert "- 2024-01-01: 0.0\n" in p and "- 2024-02-01: 12345678.9\n" in p
    assert "- 2024-03-01: No data available\n" in p
    assert "Recent Observations (showing 3 most recent):\n" in p
    assert p.endswith("4. Keep the summary concise (2-3 paragraphs maximum)\n")
    long = prompts.series_prompts(_docs(spark, [float(i) for i in range(19)])).collect()[0].prompt
    assert "showing 10 most recent" in long and long.count("\n- 2024") == 10


def test_routes_and_generic_prompt(spark):
    docs = ['{"series_info": null, "observations": null}', '{"series_info": {}}', "[1]",
            '{"custom": "data", "value": 42}', "{}", '"text"', "{bad", '{"ünï": "çødé"}']
    df = spark.createDataFrame(list(enumerate(docs)), "summary_id long, data string")
    routes = [r.route for r in prompts.route_documents(df).orderBy("summary_id").collect()]
    assert routes == ["series", "generic", "invalid", "generic", "generic", "invalid", "invalid",
                      "generic"]
    gp = {r.summary_id: r.prompt for r in prompts.generic_prompts(df).collect()}
    assert '{"custom": "data", "value": 42}' in gp[3] and "2-3 paragraphs" in gp[3]
    assert '{"ünï": "çødé"}' in gp[7]


def test_catalog_newest_wins_and_history_versions(spark):
    def info(t, u):
        return json.dumps({"seriess": [{"id": "X", "title": t, "units": u}]})

    meta = meta_log(spark, [
        (1, "X", 0, 200, info("A", "u")), (2, "X", 10, 200, info("B", "u")),
        (3, "X", 20, 200, info("A", "u")), (4, "X", 30, 200, info("A", None)),
        (5, "X", 40, 200, info("A", None)), (6, "X", 50, 503, None), (0, "X", 5, 200, info("Z", "u"))])
    cat = catalog.ingest_catalog(meta).collect()
    assert [(r.title, r.units, r.response_id) for r in cat] == [("A", None, 5)]
    hist = catalog.catalog_history(meta).orderBy("version").collect()
    assert [(h.version, h.title, h.units, h.is_current) for h in hist] == [
        (1, "A", "u", False), (2, "Z", "u", False), (3, "B", "u", False), (4, "A", "u", False),
        (5, "A", None, True)]
    assert hist[0].valid_to == hist[1].valid_from


def test_request_validation_counts(spark):
    reqs = spark.createDataFrame(
        [(i, T0, raw, "web", 0.1) for i, raw in enumerate(["gdp", "GDP", " GDP ", None, "G@P", "GDP"])],
        LOG_SCHEMAS["fetch_requests"])
    vol = rq.request_volume_daily(reqs).collect()
    assert [(r.series_id, r.requests, r.channels) for r in vol] == [("GDP", 3, 1)]
    rej = {r.reject_reason: r.requests for r in rq.reject_reason_counts(reqs).collect()}
    assert rej == {"characters": 2, "missing": 1}


def test_missing_series_message(spark):
    valid = spark.createDataFrame([(1, "GDP"), (2, "NOPE"), (3, "NOPE")], "request_id long, series_id string")
    cat = spark.createDataFrame([("GDP",)], "series_id string")
    got = sorted((r.request_id, r.message) for r in series.missing_series(valid, cat).collect())
    assert got == [(2, "Series 'NOPE' not found"), (3, "Series 'NOPE' not found")]


def test_nearest_rank_exact_with_coarse_sketch(spark):
    import math
    import random
    rng = random.Random(9)
    rows = []
    for g in range(3):
        n = rng.randint(2000, 6000)
        for _ in range(n):
            v = rng.random() * 10 if rng.random() < 0.7 else float(rng.randint(0, 5))
            rows.append((g, v))
    rows.append((3, 1.5))
    df = spark.createDataFrame(rows, "g int, v double")
    qs = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    got = {r.g: r for r in rq.nearest_rank(df, ["g"], "v", qs, accuracy=50).collect()}
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    for g, vals in by_group.items():
        vals.sort()
        assert got[g]._n == len(vals)
        for name, q in qs.items():
            assert getattr(got[g], name) == vals[math.ceil(q * len(vals)) - 1], (g, name)
