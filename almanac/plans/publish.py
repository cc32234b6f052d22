"""The refresh that keeps all tables current as new rows arrive.

A refresh reads only rows that arrived since the last one, folds them into the
tables of that run, and publishes the new tables together: a numbered marker
names where each table lies, and readers follow the newest marker.  The marker is
written last, so a refresh that stops midway leaves the old tables current, and
the next one does the same work again.  Tables and working state hold what the
raw logs said, so no response body is ever parsed twice.

Folding rests on facts that can be added up: the newest response per series, per
series and date the newest value and how many responses held it, the first usable
and the last reply of each summary.  Rows that arrive late and redelivered copies
therefore give the same tables as one run over all rows.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almanac.functions import bodies, keys
from almanac.operators import catalog as cat, history as hist, prompts, responses
from almanac.operators import requests as rq
from almanac.operators import series as ser, summaries as sm
from almanac.plans import outcomes as oc, storage
from almanac.sources.landed import LOG_SCHEMAS

STAGES = ("catalog", "quarantine", "history", "documents", "outcomes", "summaries")
_ARRIVED = {name: "landed_at" if "landed_at" in schema else "requested_at" for name, schema in LOG_SCHEMAS.items()}
IDS = {name: schema.split()[0] for name, schema in LOG_SCHEMAS.items()}
_MARKERS = "current"


class InputSchemaError(ValueError):
    """An input table lacks a column or has one of the wrong type."""


def check_schemas(inputs: dict[str, DataFrame]) -> None:
    """Fail unless every landed log is there and has its columns with their types."""
    for name, schema in LOG_SCHEMAS.items():
        if name not in inputs:
            raise InputSchemaError(f"missing input table {name}")
        actual = {f.name: f.dataType for f in inputs[name].schema.fields}
        for field in StructType.fromDDL(schema).fields:
            if field.name not in actual:
                raise InputSchemaError(f"{name}: missing column {field.name}")
            if actual[field.name] != field.dataType:
                raise InputSchemaError(f"{name}.{field.name}: expected {field.dataType.simpleString()}, "
                                       f"got {actual[field.name].simpleString()}")


def _newest(spark: SparkSession, root: str) -> tuple[int, dict] | None:
    """Number and content of the newest marker."""
    names = storage.child_files(spark, os.path.join(root, _MARKERS))
    if not names:
        return None
    return int(names[-1].split(".")[0]), storage.read_marker(spark, os.path.join(root, _MARKERS, names[-1]))


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table as the last complete refresh published it."""
    found = _newest(spark, root)
    if found is None:
        raise LookupError(f"nothing has been published under {root}")
    return spark.read.parquet(*found[1]["tables"][table])


def refresh_tables(spark: SparkSession, inputs: dict[str, DataFrame], root: str, until: dt.datetime | None = None,
                   overlap: dt.timedelta = dt.timedelta(days=1)) -> bool:
    """Fold the rows that have arrived since the last refresh into the tables
    under ``root`` and publish them.  Returns False if there were none.

    ``until`` leaves out rows that arrived at or after it.  Rows that arrived up to
    ``overlap`` before the last refresh's newest row are looked at again, in case they
    became visible late; ids tell which are known.  Give a longer overlap once if
    storage was behind for longer.
    """
    return _Refresh(spark, inputs, root, until, overlap).run()


def rows_held(spark: SparkSession, root: str) -> DataFrame:
    """How many rows each published table holds."""
    counts = [read_current(spark, root, stage).agg(F.lit(stage).alias("stage"), F.count("*").alias("rows")) for stage in STAGES]
    return reduce(DataFrame.unionAll, counts)


def daily_refresh_run(spark: SparkSession, inputs: dict[str, DataFrame], root: str) -> DataFrame:
    """The scheduled job: check the inputs, fold in what has arrived, and report
    the rows that each table holds.  Inputs are checked before anything is written."""
    check_schemas(inputs)
    refresh_tables(spark, inputs, root)
    return rows_held(spark, root).withColumnRenamed("rows", "rows_written")


class _Refresh:
    """One refresh: where the last one stands, and the folders of this one."""

    def __init__(self, spark, inputs, root, until, overlap):
        self.spark, self.inputs, self.root, self.until, self.overlap = spark, inputs, root, until, overlap
        self.number, last = _newest(spark, root) or (0, {"tables": {}, "reached": {}})
        self.last, self.reached = last["tables"], dict(last["reached"])
        self.folder = os.path.join(root, "runs", f"{self.number + 1:06d}-{uuid.uuid4().hex[:12]}")
        self.tables: dict[str, list[str]] = {}

    def run(self) -> bool:
        new = {name: self.arrived(name) for name in LOG_SCHEMAS}
        if not self.note_ids(new):
            return False
        requests, posted = new["fetch_requests"], new["summary_requests"]
        meta = self.write("new_meta", bodies.classified_meta(new["meta_responses"]))
        obs = self.write("new_obs", bodies.classified_obs(new["obs_responses"], keep_observations=True))

        catalog = self.fold("catalog", cat.ingest_catalog(meta), cat.newest_catalog)
        history = self.fold("history", hist.merge_observation_history(obs), hist.add_up_histories)
        self.append("quarantine", responses.quarantine_bad_payloads(meta, obs))
        states = self.fold("series_states", oc.series_fetch_state(meta, obs), oc.add_up_fetch_states)
        validated = self.append("validated", rq.validate_series_ids(requests).drop("raw_id"))
        routes = self.append("routes", posted.select("summary_id", "requested_at", "request_id",
                                                     prompts.route_of(F.col("data")).alias("route")))
        rollups = self.fold("replies", sm.reply_rollup(new["model_replies"]), sm.add_up_rollups)

        ids = validated.select("series_id").where("series_id IS NOT NULL").distinct()
        self.write("documents", ser.series_documents(ids, catalog, history))
        summaries = self.write("summaries", sm.resolve_outcomes(routes.select("summary_id", "route"), rollups))
        self.write("outcomes", oc.resolve_requests(validated, states, oc.linked_summaries(routes, summaries)))
        storage.write_marker(self.spark, os.path.join(self.root, _MARKERS, f"{self.number + 1:09d}.json"),
                             {"tables": self.tables, "reached": self.reached})
        return True

    def arrived(self, name: str) -> DataFrame:
        """Rows of a log that no refresh has folded in yet."""
        rows, at, key = self.inputs[name], F.col(_ARRIVED[name]), IDS[name]
        if self.until is not None:
            rows = rows.where(at < keys.ntz_literal(self.until))
        if name not in self.reached:
            return rows
        reached = dt.datetime.fromisoformat(self.reached[name])
        recent = keys.ntz_literal(reached - self.overlap)
        known = (self.previous("known_ids").where((F.col("log") == name) & (F.col("at") >= recent))
                 .select(F.col("id").alias(key)))
        # Only rows of the overlap can be known, so only they are joined.
        again = rows.where((at >= recent) & (at <= keys.ntz_literal(reached))).join(known, key, "left_anti")
        return rows.where(at > keys.ntz_literal(reached)).unionByName(again)

    def note_ids(self, new: dict[str, DataFrame]) -> bool:
        """Write down which rows this refresh folds in, and how far each log has
        come.  False if there are none."""
        ids = [rows.select(F.lit(name).alias("log"), F.col(IDS[name]).alias("id"), F.col(_ARRIVED[name]).alias("at"))
               for name, rows in new.items()]
        self.append("known_ids", reduce(DataFrame.unionByName, ids))
        latest = self.spark.read.parquet(self.tables["known_ids"][-1]).groupBy("log").agg(F.max("at")).collect()
        for name, at in latest:
            self.reached[name] = max(self.reached.get(name, ""), at.isoformat(timespec="microseconds"))
        return bool(latest)

    def previous(self, table: str) -> DataFrame | None:
        return self.spark.read.parquet(*self.last[table]) if table in self.last else None

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write a whole table of this run and read it back."""
        path = os.path.join(self.folder, table)
        storage.write_table(rows, path)
        self.tables[table] = [path]
        return self.spark.read.parquet(path)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Write new rows beside those of earlier runs."""
        self.write(table, rows)
        self.tables[table] = [*self.last.get(table, []), *self.tables[table]]
        return self.spark.read.parquet(*self.tables[table])

    def fold(self, table: str, rows: DataFrame, add_up: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Write the last run's table with new rows added up into it."""
        before = self.previous(table)
        return self.write(table, rows if before is None else add_up(before.unionByName(rows)))
