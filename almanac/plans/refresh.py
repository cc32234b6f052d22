"""The resumable incremental merge of observation responses.

Batches of landed rows are folded one after the other into partial histories.
Each commit holds, besides its part of the history, the ids of the responses in
it.  Whatever boundaries a later run uses, and whenever a row became visible, it
merges exactly the responses that no commit holds.  A commit's marker is written
last; an interrupted attempt leaves a folder that later runs ignore.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions import keys
from almanac.operators import history as hist
from almanac.plans import storage

_BATCH_MARKER = "_committed.json"
_HISTORY = ("series_id string, obs_date date, value double, fetched_at timestamp_ntz, response_id bigint, "
            "fetch_count bigint")


def month_boundaries(obs: DataFrame, months: int = 1) -> list[dt.datetime]:
    """Batch boundaries every ``months`` landing months, from the first
    landing month (two scalars are read to find the range)."""
    row = obs.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    if row["lo"] is None:
        return []
    bounds = [dt.datetime(row["lo"].year, row["lo"].month, 1)]
    while bounds[-1] <= row["hi"]:
        b = bounds[-1]
        index = b.year * 12 + b.month - 1 + months
        bounds.append(dt.datetime(index // 12, index % 12 + 1, 1))
    return bounds


def _committed(spark: SparkSession, state: str) -> list[tuple[str, dt.datetime, dt.datetime]]:
    """Folders of committed batches, with the landing times they span."""
    found = []
    for name in storage.child_dirs(spark, os.path.join(state, "batches")):
        folder = os.path.join(state, "batches", name)
        marker = storage.read_marker(spark, os.path.join(folder, _BATCH_MARKER))
        if marker is not None:
            found.append((folder, *(dt.datetime.fromisoformat(marker[k]) for k in ("from", "to"))))
    return found


def apply_batches(spark: SparkSession, obs: DataFrame, state: str,
                  boundaries: list[dt.datetime], stop_after: int | None = None,
                  interrupt_batch: int | None = None) -> int:
    """Merge landing-time batches ``[b[i], b[i+1])`` into the history state.

    Responses that a commit already holds are skipped, so the call can be
    repeated after any stop, with the same or other boundaries.  ``stop_after``
    stops after that many batches of this call; ``interrupt_batch`` writes that
    batch without committing it, then stops (as a crash would).  Returns the
    number of batches committed by this call.
    """
    applied = 0
    for i, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
        if stop_after is not None and applied >= stop_after:
            break
        landed = F.col("landed_at")
        within = (landed >= keys.ntz_literal(start)) & (landed < keys.ntz_literal(end))
        rows = obs.where(within)
        # Copies are equal rows and land at the same time: only commits of that time can hold them.
        held = [folder for folder, first, last in _committed(spark, state) if first < end and start < last]
        if held:
            known = spark.read.parquet(*[os.path.join(f, "ids") for f in held]).where(within)
            rows = rows.join(known.select("response_id"), "response_id", "left_anti")
        attempt = os.path.join(state, "batches", f"attempt-{uuid.uuid4().hex[:12]}")
        ids = os.path.join(attempt, "ids")
        storage.write_table(rows.select("response_id", "landed_at").distinct(), ids)
        if spark.read.parquet(ids).isEmpty():
            continue
        storage.write_table(hist.merge_observation_history(rows), os.path.join(attempt, "history"))
        if interrupt_batch is not None and i == interrupt_batch:
            return applied
        storage.write_marker(spark, os.path.join(attempt, _BATCH_MARKER),
                             {"from": start.isoformat(), "to": end.isoformat()})
        applied += 1
    return applied


def history_from_state(spark: SparkSession, state: str) -> DataFrame:
    """The history table: the committed parts folded together."""
    paths = [os.path.join(folder, "history") for folder, _, _ in _committed(spark, state)]
    if not paths:
        return spark.createDataFrame([], _HISTORY)
    return hist.add_up_histories(spark.read.parquet(*paths))
