"""Ready-to-run jobs over a folder of landed tables.

Each function takes a session and the folder holding the landed logs
(``fetch_requests``, ``meta_responses``, ``obs_responses``,
``summary_requests``, ``model_replies`` as Parquet) and returns the job's
result as a lazy DataFrame.  Jobs that keep durable state write it under
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac import session
from almanac.operators import analysis, catalog, gaps, history, indicators, prompts, reports
from almanac.operators import requests as rq
from almanac.operators import responses, series, suggestions, summaries
from almanac.plans import outcomes, publish, refresh, storage
from almanac.sources import landed
from almanac.streaming import jobs as streams


# -- request log -------------------------------------------------------------

def validate_series_ids(spark: SparkSession, folder: str) -> DataFrame:
    return rq.validate_series_ids(landed.fetch_requests(spark, folder))


def request_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    return rq.request_volume_daily(landed.fetch_requests(spark, folder))


def top_requested_series(spark: SparkSession, folder: str) -> DataFrame:
    return rq.top_requested_series(landed.fetch_requests(spark, folder))


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rq.reject_reason_counts(landed.fetch_requests(spark, folder))


def approx_distinct_series_daily(spark: SparkSession, folder: str) -> DataFrame:
    return rq.approx_distinct_series_daily(landed.fetch_requests(spark, folder))


def approx_top_requested(spark: SparkSession, folder: str) -> DataFrame:
    return rq.approx_top_requested(landed.fetch_requests(spark, folder))


def request_latency_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return rq.request_latency_by_channel(landed.fetch_requests(spark, folder))


# -- landed responses ----------------------------------------------------------

def _logs(spark, folder):
    return landed.meta_responses(spark, folder), landed.obs_responses(spark, folder)


def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    return responses.dedupe_redeliveries(landed.obs_responses(spark, folder))


def classify_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return responses.classify_payloads(*_logs(spark, folder))


def quarantine_bad_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return responses.quarantine_bad_payloads(*_logs(spark, folder))


def upstream_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    return responses.upstream_error_rates(*_logs(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return responses.late_arrivals(*_logs(spark, folder), landed.model_replies(spark, folder))


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return responses.read_catalog(landed.meta_responses(spark, folder))


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    return responses.read_observations(landed.obs_responses(spark, folder))


def clean_observations(spark: SparkSession, folder: str) -> DataFrame:
    return responses.clean_observations(landed.obs_responses(spark, folder))


def junk_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    return responses.junk_value_audit(landed.obs_responses(spark, folder))


# -- catalog -----------------------------------------------------------------

def ingest_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.ingest_catalog(landed.meta_responses(spark, folder))


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_history(landed.meta_responses(spark, folder))


def catalog_field_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.catalog_field_completeness(ingest_catalog(spark, folder))


def requests_with_asof_metadata(spark: SparkSession, folder: str) -> DataFrame:
    valid = rq.valid_requests(landed.fetch_requests(spark, folder), extra=("requested_at",))
    return catalog.requests_with_asof_metadata(valid, catalog_history(spark, folder))


# -- observations and history ------------------------------------------------

def ingest_observations(spark: SparkSession, folder: str) -> DataFrame:
    return history.ingest_observations(landed.obs_responses(spark, folder))


def merge_observation_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.merge_observation_history(landed.obs_responses(spark, folder))


def history_as_of(spark: SparkSession, folder: str,
                  as_of: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    return history.history_as_of(landed.obs_responses(spark, folder), as_of)


def observation_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return history.observation_revisions(landed.obs_responses(spark, folder))


def revision_summary(spark: SparkSession, folder: str) -> DataFrame:
    return history.revision_summary(observation_revisions(spark, folder))


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    obs = landed.obs_responses(spark, folder)
    return history.series_coverage(history.merge_observation_history(obs),
                                   history.fetch_stats(obs))


def series_freshness(spark: SparkSession, folder: str) -> DataFrame:
    meta, obs = _logs(spark, folder)
    return history.series_freshness(catalog.ingest_catalog(meta),
                                    history.merge_observation_history(obs),
                                    history.fetch_stats(obs))


def latest_value_per_series(spark: SparkSession, folder: str) -> DataFrame:
    return history.latest_value_per_series(merge_observation_history(spark, folder))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return history.approx_value_quantiles(merge_observation_history(spark, folder))


def select_series(spark: SparkSession, folder: str) -> DataFrame:
    ids = rq.requested_ids(landed.fetch_requests(spark, folder))
    return series.select_series(ingest_observations(spark, folder), ids)


def latest_observations(spark: SparkSession, folder: str) -> DataFrame:
    return series.latest_observations(ingest_observations(spark, folder))


def nest_observations(spark: SparkSession, folder: str) -> DataFrame:
    return series.nest_observations(ingest_observations(spark, folder))


def missing_series(spark: SparkSession, folder: str) -> DataFrame:
    valid = rq.valid_requests(landed.fetch_requests(spark, folder))
    return series.missing_series(valid, ingest_catalog(spark, folder))


def refresh_candidates(spark: SparkSession, folder: str) -> DataFrame:
    meta, obs = _logs(spark, folder)
    return series.refresh_candidates(rq.valid_requests(landed.fetch_requests(spark, folder)),
                                     outcomes.series_fetch_state(meta, obs))


def suggest_series_ids(spark: SparkSession, folder: str) -> DataFrame:
    return suggestions.suggest_series_ids(landed.fetch_requests(spark, folder), ingest_catalog(spark, folder))


def stale_documents_served(spark: SparkSession, folder: str) -> DataFrame:
    valid = rq.valid_requests(landed.fetch_requests(spark, folder), extra=("requested_at",))
    dated = catalog.requests_with_asof_metadata(valid, catalog_history(spark, folder), ("frequency",))
    return history.stale_documents_served(dated, landed.obs_responses(spark, folder))


def series_unit_conversions(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.series_unit_conversions(merge_observation_history(spark, folder), ingest_catalog(spark, folder))


def find_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.find_history_gaps(merge_observation_history(spark, folder), ingest_catalog(spark, folder))


# -- documents and reports -----------------------------------------------------

def fetch_series(spark: SparkSession, folder: str) -> DataFrame:
    meta, obs = _logs(spark, folder)
    ids = rq.requested_ids(landed.fetch_requests(spark, folder))
    return series.series_documents(ids, catalog.ingest_catalog(meta),
                                   history.merge_observation_history(obs))


def answer_fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    validated = rq.validate_series_ids(landed.fetch_requests(spark, folder))
    return series.answer_fetch_requests(validated, fetch_series(spark, folder))


def export_series_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write every catalog series as a JSON Lines folder under the state
    root and return the documents read back from it."""
    meta, obs = _logs(spark, folder)
    cat = catalog.ingest_catalog(meta)
    docs = series.series_documents(cat.select("series_id"), cat,
                                   history.merge_observation_history(obs))
    path = session.state_folder(spark, "series-json")
    reports.export_series_json(docs, path)
    text = spark.read.text(path)
    return text.select(F.get_json_object("value", "$.series_id").alias("series_id"),
                       F.col("value").alias("doc"))


def preview_observations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.preview_observations(fetch_series(spark, folder))


def series_cards(spark: SparkSession, folder: str) -> DataFrame:
    return reports.series_cards(fetch_series(spark, folder))


# -- analysis ----------------------------------------------------------------

def series_trends(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.series_trends(merge_observation_history(spark, folder))


def period_changes(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.period_changes(merge_observation_history(spark, folder))


def notable_observations(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.notable_observations(merge_observation_history(spark, folder))


def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly values of every series, written down for the steps that follow."""
    path = session.state_folder(spark, "monthly-values")
    storage.write_table(indicators.monthly_values(merge_observation_history(spark, folder)), path)
    return spark.read.parquet(path)


def leading_indicators(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Series that move with or ahead of ``target``, by default the most requested."""
    monthly = _monthly(spark, folder)
    valid = rq.valid_requests(landed.fetch_requests(spark, folder))
    return indicators.leading_indicators(monthly, target or indicators.most_requested(valid, monthly) or "")


def forecast_series(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.forecast_series(_monthly(spark, folder))


# -- prompts and summaries -----------------------------------------------------

def route_documents(spark: SparkSession, folder: str) -> DataFrame:
    return prompts.route_documents(landed.summary_requests(spark, folder))


def series_prompts(spark: SparkSession, folder: str) -> DataFrame:
    return prompts.series_prompts(fetch_series(spark, folder))


def generic_prompts(spark: SparkSession, folder: str) -> DataFrame:
    return prompts.generic_prompts(landed.summary_requests(spark, folder))


def summary_prompts(spark: SparkSession, folder: str) -> DataFrame:
    return prompts.summary_prompts(landed.summary_requests(spark, folder))


def prompt_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    return prompts.prompt_size_stats(summary_prompts(spark, folder))


def posted_document_checks(spark: SparkSession, folder: str) -> DataFrame:
    return prompts.posted_document_checks(landed.summary_requests(spark, folder))


def table_record_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Prompts that ask for a summary of each series' recent trend."""
    return prompts.table_record_prompts(series_trends(spark, folder), keep=("series_id",))


def build_summary_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Write the reusable summaries as a table and return it."""
    posted = landed.summary_requests(spark, folder)
    calls = prompts.summary_prompts(posted).join(posted.select("summary_id", "requested_at"), "summary_id")
    path = session.state_folder(spark, "summary-cache")
    storage.write_table(summaries.summary_cache(calls, summaries.reply_rollup(landed.model_replies(spark, folder))), path)
    return spark.read.parquet(path)


def summary_reply_quality(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.summary_reply_quality(landed.model_replies(spark, folder))


def summary_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.summary_outcomes(landed.summary_requests(spark, folder),
                                      landed.model_replies(spark, folder))


def summary_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.summary_status_daily(landed.summary_requests(spark, folder),
                                          summary_outcomes(spark, folder))


def model_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.model_latency_stats(landed.model_replies(spark, folder))


def template_summaries(spark: SparkSession, folder: str) -> DataFrame:
    hist = merge_observation_history(spark, folder)
    return summaries.template_summaries(ingest_catalog(spark, folder),
                                        analysis.series_trends(hist),
                                        analysis.notable_observations(hist))


# -- whole flows -----------------------------------------------------------------

def request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    meta, obs = _logs(spark, folder)
    return outcomes.request_outcomes(
        landed.fetch_requests(spark, folder), meta, obs,
        landed.summary_requests(spark, folder), summary_outcomes(spark, folder))


def fetch_and_summarize(spark: SparkSession, folder: str) -> DataFrame:
    meta, obs = _logs(spark, folder)
    hist = history.merge_observation_history(obs)
    cat = catalog.ingest_catalog(meta)
    templates = summaries.template_summaries(cat, analysis.series_trends(hist),
                                             analysis.notable_observations(hist))
    return outcomes.fetch_and_summarize(
        landed.fetch_requests(spark, folder), cat, hist,
        landed.summary_requests(spark, folder), summary_outcomes(spark, folder), templates)


def _published(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], str]:
    """The landed logs of a folder, and where their refreshed tables live."""
    inputs = {name: landed.read_log(spark, folder, name) for name in landed.LOG_SCHEMAS}
    name = hashlib.sha256(folder.encode("utf-8")).hexdigest()[:12]
    return inputs, os.path.join(session.checkpoint_root(spark), "published", name)


def daily_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run over the rows that have landed since the last one; a
    rerun on the same input is a no-op."""
    return publish.daily_refresh_run(spark, *_published(spark, folder))


def publish_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh quarter by quarter, as the rows arrived, and report what readers
    find after each run."""
    inputs, _ = _published(spark, folder)
    root = session.state_folder(spark, "published-by-quarter")
    found = []
    for until in (dt.datetime(2026, 4, 1), dt.datetime(2026, 7, 1), dt.datetime(2026, 10, 1), None):
        publish.refresh_tables(spark, inputs, root, until)
        found += [(len(found) // len(publish.STAGES) + 1, *row) for row in publish.rows_held(spark, root).collect()]
    return spark.createDataFrame(found, "run int, stage string, rows_held bigint")


def resume_ingest_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the observation log in quarterly landing batches; the run is
    stopped after the first batch and again in the middle of the next one,
    then restarted, and the history is read from the committed batches."""
    obs = landed.obs_responses(spark, folder)
    state = session.state_folder(spark, "history-batches")
    bounds = refresh.month_boundaries(obs, months=3)
    refresh.apply_batches(spark, obs, state, bounds, stop_after=1)
    refresh.apply_batches(spark, obs, state, bounds, interrupt_batch=min(1, len(bounds) - 2))
    refresh.apply_batches(spark, obs, state, bounds)
    return refresh.history_from_state(spark, state)


# -- streams -----------------------------------------------------------------------

def stream_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    state = session.state_folder(spark, "catalog-stream")
    return streams.stream_catalog_upsert(
        spark, streams.read_stream(spark, folder, "meta_responses"), state)


def stream_observation_ingest(spark: SparkSession, folder: str) -> DataFrame:
    state = session.state_folder(spark, "observation-stream")
    return streams.stream_observation_ingest(
        spark, streams.read_stream(spark, folder, "obs_responses"), state)


def stream_summary_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    state = session.state_folder(spark, "outcome-stream")
    return streams.stream_summary_outcomes(
        spark, streams.read_stream(spark, folder, "model_replies"),
        landed.summary_requests(spark, folder), state)


def stream_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    state = session.state_folder(spark, "request-count-stream")
    return streams.stream_request_counts(
        spark, streams.read_stream(spark, folder, "fetch_requests"), state)


def stream_upstream_error_windows(spark: SparkSession, folder: str) -> DataFrame:
    state = session.state_folder(spark, "error-window-stream")
    return streams.stream_upstream_error_windows(
        spark, streams.read_stream(spark, folder, "meta_responses"),
        streams.read_stream(spark, folder, "obs_responses"), state)


def series_frequency_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly roll-up of every series' merged history."""
    return analysis.series_frequency_rollup(merge_observation_history(spark, folder))
