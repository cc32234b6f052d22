"""Physical plans keep the hot paths JVM-side and parse each body once."""

import inspect
import os

import pytest

from almanac import jobs
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
STATEFUL = {"daily_refresh_run", "publish_incremental_refresh",
            "build_summary_cache", "forecast_series", "resume_ingest_after_stop", "export_series_json"}
JOB_NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                   if f.__module__ == "almanac.jobs" and not n.startswith("_")
                   and n not in STATEFUL and not n.startswith("stream_"))


def _plan(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_in_jobs(spark, name):
    plan = _plan(spark, name)
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", ["merge_observation_history", "read_observations",
                                  "clean_observations", "history_as_of", "observation_revisions",
                                  "junk_value_audit", "period_changes"])
def test_observation_bodies_parsed_once(spark, name):
    plan = _plan(spark, name)
    assert plan.count("StructField(_corrupt") == 1, name
    # Any other parse stands behind the flag of bodies that the first one could not read.
    others = [line for line in plan.splitlines() if "from_json" in line and "StructField(_corrupt" not in line]
    assert all(line.index("isnull(_parsed") < line.index("from_json") for line in others), name


def test_history_merge_shuffles_points_once(spark):
    plan = _plan(spark, "merge_observation_history")
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    # Beside the points, only ids are shuffled, to find responses that were delivered twice.
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert [("obs_date" in line, "response_id" in line) for line in shuffles] in (
        [(True, False)], [(True, False), (False, True)])


def test_revisions_shuffle_points_once(spark):
    plan = _plan(spark, "observation_revisions")
    assert plan.count("Exchange hashpartitioning") == 1


def test_revision_summary_adds_no_shuffle_of_points(spark):
    shuffles = [line for line in _plan(spark, "revision_summary").splitlines() if "Exchange hashpartitioning" in line]
    # Points are shuffled by series and date; what follows are revisions only.
    assert ["obs_date" in line.split("ENSURE")[0] for line in shuffles].count(True) <= 2
    assert sum("response_id" in line for line in shuffles) == 0


def test_shortened_ids_are_not_sent_to_all_tasks(spark):
    # Small tables, which would be sent to all tasks otherwise.
    small = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(small)
    spark.conf.set(small, "10MB")
    try:
        plan = _plan(spark, "suggest_series_ids")
    finally:
        spark.conf.set(small, before)
    assert any("SortMergeJoin [form" in line for line in plan.splitlines())
    assert not any("BroadcastHashJoin [form" in line for line in plan.splitlines())


@pytest.mark.parametrize("name", ["latest_observations", "series_trends", "fetch_series"])
def test_latest_rows_use_group_limit(spark, name):
    assert "WindowGroupLimit" in _plan(spark, name)


def test_time_bound_reaches_the_scan(spark):
    plan = _plan(spark, "history_as_of")
    assert "PushedFilters: [IsNotNull(fetched_at), LessThanOrEqual(fetched_at" in plan


def test_merged_points_are_not_taken_out_of_their_keys(spark):
    plan = _plan(spark, "merge_observation_history")
    # Taking a time or an id out of a packed key is a decimal division for each row.
    assert "pmod" not in plan and "FLOOR" not in plan.upper()
