"""Queries without expected-result SQL, checked against exact computations:
estimates within their stated tolerances, exact round trips, and agreement
between jobs that must tell the same story."""

import json
import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from almanac import jobs
from almanac.operators import prompts
from almanac.sources import landed
from tests.conftest import data_root


def _folder(name="sf0.01"):
    return os.path.join(data_root(), name)


def test_distinct_series_estimate_within_five_percent(spark):
    got = {r.day: r.est_series for r in jobs.approx_distinct_series_daily(spark, _folder()).collect()}
    exact = defaultdict(set)
    for r in jobs.validate_series_ids(spark, _folder()).join(
            landed.fetch_requests(spark, _folder()).select("request_id", "requested_at"),
            "request_id").filter(F.col("series_id").isNotNull()).collect():
        exact[r.requested_at.date()].add(r.series_id)
    assert set(got) == set(exact)
    assert all(abs(got[d] - len(s)) <= 0.05 * len(s) for d, s in exact.items())


def test_value_quantiles_within_one_percent_of_rank(spark):
    hist = jobs.merge_observation_history(spark, _folder()).filter(F.col("value").isNotNull())
    values = defaultdict(list)
    for r in hist.select("series_id", "value").collect():
        values[r.series_id].append(r.value)
    got = {r.series_id: r for r in jobs.approx_value_quantiles(spark, _folder()).collect()}
    assert set(got) == set(values)
    for sid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[sid].n == n
        for q, est in ((0.5, got[sid].q50), (0.9, got[sid].q90), (0.99, got[sid].q99)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (sid, q)


def test_heavy_hitters_listing_rule(spark):
    valid = [r.series_id for r in jobs.validate_series_ids(spark, _folder()).collect()
             if r.series_id is not None]
    counts, total = Counter(valid), len(valid)
    got = {r.series_id: r.est_requests for r in jobs.approx_top_requested(spark, _folder()).collect()}
    for sid, c in counts.items():
        if c >= 0.01 * total:
            assert sid in got
        if c < 0.005 * total:
            assert sid not in got
    assert all(abs(got[s] - counts[s]) <= 0.005 * total for s in got)


def test_template_summaries_agree_with_trends_and_flags(spark):
    folder = _folder()
    tpl = {r.series_id: r for r in jobs.template_summaries(spark, folder).collect()}
    trends = {r.series_id: r for r in jobs.series_trends(spark, folder).collect()}
    flags = defaultdict(list)
    for r in jobs.notable_observations(spark, folder).collect():
        if r.is_high or r.is_low or r.is_largest_move or r.is_outlier:
            flags[r.series_id].append(r.obs_date)
    catalog = {r.series_id for r in jobs.ingest_catalog(spark, folder).collect()}
    assert set(tpl) == catalog
    for sid, t in tpl.items():
        assert t.summary.count("\n\n") == 2 and sid in t.summary.split("\n\n")[0]
        tr = trends.get(sid)
        assert t.direction == (tr.direction if tr else None)
        assert t.net_change == (tr.net_change if tr else None)
        assert t.notable_dates == sorted(flags.get(sid, []))


def test_exported_documents_round_trip(spark):
    folder = _folder("odd")
    exported = {r.series_id: json.loads(r.doc) for r in jobs.export_series_json(spark, folder).collect()}
    hist = defaultdict(list)
    for r in jobs.merge_observation_history(spark, folder).collect():
        hist[r.series_id].append((r.obs_date.isoformat(), r.value))
    catalog = {r.series_id: r for r in jobs.ingest_catalog(spark, folder).collect()}
    assert set(exported) == set(catalog)
    for sid, doc in exported.items():
        assert set(doc) == {"series_id", "series_info", "observations", "observation_count"}
        c = catalog[sid]
        assert doc["series_info"] == {f: getattr(c, f) for f in
                                      ("id", "title", "units", "frequency", "seasonal_adjustment")}
        want = sorted(hist[sid], reverse=True)[:100]
        assert [(o["date"], o["value"]) for o in doc["observations"]] == want
        assert doc["observation_count"] == len(want)
        assert all("value" in o for o in doc["observations"])


def test_summary_prompts_follow_both_forms(spark):
    folder = _folder()
    posted = landed.summary_requests(spark, folder)
    got = {r.summary_id: r for r in prompts.summary_prompts(posted).collect()}
    generic = {r.summary_id: r.prompt for r in prompts.generic_prompts(posted).collect()}
    for sid, r in got.items():
        if r.route == "generic":
            assert r.prompt == generic[sid]
        elif r.route == "invalid":
            assert r.prompt is None
        else:
            assert r.prompt.startswith("Please provide a clear and concise summary of the "
                                       "following economic data:\n\nSeries Information:\n- Title: ")
            shown = int(r.prompt.split("(showing ")[1].split(" ")[0])
            assert shown <= 10 and r.prompt.count("\n- ") == 5 + shown


def test_refresh_counts_match_the_jobs(spark):
    folder = _folder("sf0.001")
    counts = {r.stage: r.rows_written for r in jobs.daily_refresh_run(spark, folder).collect()}
    assert counts["catalog"] == jobs.ingest_catalog(spark, folder).count()
    assert counts["quarantine"] == jobs.quarantine_bad_payloads(spark, folder).count()
    assert counts["history"] == jobs.merge_observation_history(spark, folder).count()
    assert counts["documents"] == jobs.fetch_series(spark, folder).count()
    assert counts["outcomes"] == landed.fetch_requests(spark, folder).count()
    assert counts["summaries"] == landed.summary_requests(spark, folder).count()


def test_user_flow_statuses(spark):
    folder = _folder()
    rows = jobs.fetch_and_summarize(spark, folder).collect()
    assert len(rows) == landed.fetch_requests(spark, folder).count()
    for r in rows:
        if r.summary_source == "model":
            assert r.status == "ok" and r.summary
        if r.summary_source == "template":
            assert r.status == "ok" and r.summary and r.observation_count is not None
        if r.status in ("invalid_request", "not_found"):
            assert r.summary is None and r.observation_count is None


def test_results_do_not_depend_on_partitioning_or_order(spark):
    from almanac.operators import catalog, history, responses
    folder = _folder("odd")
    meta, obs = landed.meta_responses(spark, folder), landed.obs_responses(spark, folder)
    shuffled_meta = meta.repartition(3).orderBy(F.rand(1))
    shuffled_obs = obs.repartition(5).orderBy(F.rand(2)).coalesce(2)
    for build in (lambda m, o: catalog.ingest_catalog(m),
                  lambda m, o: catalog.catalog_history(m),
                  lambda m, o: responses.classify_payloads(m, o),
                  lambda m, o: history.merge_observation_history(o),
                  lambda m, o: history.observation_revisions(o),
                  lambda m, o: history.ingest_observations(o)):
        assert (Counter(map(tuple, build(meta, obs).collect()))
                == Counter(map(tuple, build(shuffled_meta, shuffled_obs).collect())))
