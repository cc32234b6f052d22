"""The resumable merge and the scheduled refresh: stops, restarts, reruns."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from almanac import jobs
from almanac.operators import history
from almanac.plans import publish, refresh, storage
from almanac.sources import landed
from tests.conftest import data_root


def _folder(name="sf0.001"):
    return os.path.join(data_root(), name)


def test_resume_after_stops_equals_full_merge(spark, scratch):
    obs = landed.obs_responses(spark, _folder("odd"))
    bounds = refresh.month_boundaries(obs)
    assert len(bounds) > 3
    state = os.path.join(scratch, "state")
    assert refresh.apply_batches(spark, obs, state, bounds, stop_after=1) == 1
    # a batch stopped midway leaves an uncommitted attempt that is ignored
    refresh.apply_batches(spark, obs, state, bounds, interrupt_batch=2)
    partial = refresh.history_from_state(spark, state)
    refresh.apply_batches(spark, obs, state, bounds)
    # running again after the end does nothing
    assert refresh.apply_batches(spark, obs, state, bounds) == 0
    got = refresh.history_from_state(spark, state)
    want = history.merge_observation_history(obs)
    assert sorted(got.collect()) == sorted(want.collect())
    assert partial.count() <= got.count()


def _inputs(spark, folder):
    return {n: landed.read_log(spark, folder, n) for n in landed.LOG_SCHEMAS}


def _tables(spark, root):
    return {t: sorted(map(str, publish.read_current(spark, root, t).collect())) for t in publish.STAGES}


def _merged(spark, state):
    return sorted(refresh.history_from_state(spark, state).collect())


def test_merge_goes_on_with_other_boundaries_and_late_rows(spark, scratch):
    obs = landed.obs_responses(spark, _folder("odd"))
    want = sorted(history.merge_observation_history(obs).collect())
    months, quarters = refresh.month_boundaries(obs), refresh.month_boundaries(obs, months=3)

    state = os.path.join(scratch, "other-boundaries")
    refresh.apply_batches(spark, obs, state, quarters, stop_after=2)
    refresh.apply_batches(spark, obs, state, months)
    assert _merged(spark, state) == want

    state = os.path.join(scratch, "earlier-start")
    refresh.apply_batches(spark, obs.where("landed_at >= '2026-03-10'"), state, refresh.month_boundaries(
        obs.where("landed_at >= '2026-03-10'"), months=2))
    refresh.apply_batches(spark, obs, state, quarters)
    assert _merged(spark, state) == want

    # rows that become visible after rows of the same landing time, or of later ones, were merged
    state = os.path.join(scratch, "late-rows")
    refresh.apply_batches(spark, obs.where("response_id % 7 <> 0"), state, months)
    refresh.apply_batches(spark, obs, state, months)
    assert _merged(spark, state) == want


def test_refreshes_of_arriving_rows_equal_one_full_run(spark, scratch, monkeypatch):
    inputs = _inputs(spark, _folder("odd"))
    whole, root = os.path.join(scratch, "whole"), os.path.join(scratch, "steps")
    assert publish.refresh_tables(spark, inputs, whole)
    publish.refresh_tables(spark, inputs, root, dt.datetime(2026, 5, 1))
    publish.refresh_tables(spark, inputs, root, dt.datetime(2026, 8, 17, 13))
    before = _tables(spark, root)

    def full(message, *args):
        raise OSError("disk full")

    monkeypatch.setattr(publish.oc, "resolve_requests", full)
    with pytest.raises(OSError):
        publish.refresh_tables(spark, inputs, root)
    monkeypatch.undo()
    assert _tables(spark, root) == before  # readers see nothing of the stopped run
    assert publish.refresh_tables(spark, inputs, root)
    assert _tables(spark, root) == _tables(spark, whole)
    assert not publish.refresh_tables(spark, inputs, root)
    assert len(storage.child_files(spark, os.path.join(root, "current"))) == 3

    folder = _folder("odd")
    for stage, job in {"catalog": jobs.ingest_catalog, "quarantine": jobs.quarantine_bad_payloads,
                       "history": jobs.merge_observation_history, "documents": jobs.fetch_series,
                       "outcomes": jobs.request_outcomes, "summaries": jobs.summary_outcomes}.items():
        assert _tables(spark, whole)[stage] == sorted(map(str, job(spark, folder).collect())), stage


def test_refresh_takes_rows_that_became_visible_late(spark, scratch):
    inputs = _inputs(spark, _folder())
    partly = {n: df.where(f"{publish.IDS[n]} % 5 <> 0") for n, df in inputs.items()}
    root, whole = os.path.join(scratch, "late"), os.path.join(scratch, "whole")
    publish.refresh_tables(spark, partly, root)
    publish.refresh_tables(spark, inputs, root, overlap=dt.timedelta(days=400))
    publish.refresh_tables(spark, inputs, whole)
    assert _tables(spark, root) == _tables(spark, whole)


def test_daily_refresh_rerun_is_a_no_op(spark, scratch):
    root = os.path.join(scratch, "refresh")
    first = publish.daily_refresh_run(spark, _inputs(spark, _folder()), root).collect()
    second = publish.daily_refresh_run(spark, _inputs(spark, _folder()), root).collect()
    assert first == second and [r.stage for r in first] == list(publish.STAGES)
    assert len(storage.child_files(spark, os.path.join(root, "current"))) == 1


def test_daily_refresh_checks_schemas_before_writing(spark, scratch):
    inputs = _inputs(spark, _folder())
    root = os.path.join(scratch, "refresh")
    for broken in ({"obs_responses": inputs["obs_responses"].drop("body")},
                   {"fetch_requests": inputs["fetch_requests"].withColumn("elapsed_s", F.lit("x"))}):
        with pytest.raises(publish.InputSchemaError):
            publish.daily_refresh_run(spark, inputs | broken, root)
    assert not os.path.exists(root)


def test_rows_landing_later_in_a_merged_period_are_kept(spark, scratch):
    obs = landed.obs_responses(spark, _folder("odd"))
    state = os.path.join(scratch, "state")
    early = obs.filter("landed_at < timestamp_ntz'2026-05-15 00:00:00'")
    refresh.apply_batches(spark, early, state, refresh.month_boundaries(early))
    refresh.apply_batches(spark, obs, state, refresh.month_boundaries(obs))
    assert _merged(spark, state) == sorted(history.merge_observation_history(obs).collect())
