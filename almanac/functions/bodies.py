"""Parsing and classification of landed upstream response bodies.

Bodies are parsed once, with a fixed schema that names only the fields the
jobs use, so the JSON reader skips everything else (long notes, realtime
dates, ...).

The reader stops at the end of the first value and ignores what follows it.
Texts are therefore parsed inside a list that a mark of their own closes: text
after an object shifts or hides the mark, and no text holds its own hash.  Only
texts that fail this parse pay for a second one, which tells objects with
fields of unexpected types from text that is no object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CORRUPT = "_corrupt"
_STRICT = {"allowSingleQuotes": "false"}
_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", **_STRICT}

SERIES_INFO_FIELDS = ("id", "title", "units", "frequency", "seasonal_adjustment")
_INFO_SCHEMA = "id string, title string, units string, frequency string, seasonal_adjustment string"
_POINT_SCHEMA = "date string, value string"


def _body_schema(fields: str) -> str:
    return f"items array<struct<{fields}, _end: string>>, {_CORRUPT} string"


META_BODY_SCHEMA = _body_schema(f"seriess: array<struct<{_INFO_SCHEMA}>>")
OBS_BODY_SCHEMA = _body_schema(f"observations: array<struct<{_POINT_SCHEMA}>>")

STATUSES = ("ok", "upstream_error", "not_found", "bad_payload")
# Integer codes of the statuses.  Jobs aggregate codes (fixed width, hash
# aggregated) instead of filtering on the status text: a filter on a column
# derived from the parsed body would be pushed below the parse by the
# optimizer and re-evaluate the parse.
STATUS_CODES = {"ok": 0, "upstream_error": 1, "bad_payload": 2, "not_found": 3}


def status_code(status: Column) -> Column:
    """Integer code of a status name."""
    return F.create_map(*[F.lit(x) for kv in STATUS_CODES.items() for x in kv])[status]


def status_name(code: Column) -> Column:
    """Status name of an integer code."""
    return F.create_map(*[F.lit(x) for kv in STATUS_CODES.items() for x in kv[::-1]])[code]


def _mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def is_one_object(text: Column) -> Column:
    """True for exactly one JSON object with nothing after it."""
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), _mark(text), F.lit('"]')), "array<string>", _STRICT)
    return F.coalesce((F.size(listed) == 2) & (F.get(listed, 1) == _mark(text))
                      & F.startswith(F.ltrim(F.get(listed, 0)), F.lit("{")), F.lit(False))


def _http_ok(status: Column) -> Column:
    return status.isNotNull() & status.between(200, 299)


def _parse(body: Column, schema: str) -> Column:
    closed = F.concat(F.lit('{"items":['), body, F.lit(',{"_end":"'), _mark(body), F.lit('"}]}'))
    return F.from_json(closed, schema, _OPTIONS)


def parse_meta_body(body: Column) -> Column:
    return _parse(body, META_BODY_SCHEMA)


def parse_obs_body(body: Column) -> Column:
    return _parse(body, OBS_BODY_SCHEMA)


def _list_of(field: str, schema: str, absent: Column, body: Column, parsed: Column) -> Column:
    """The array ``field`` of a parsed body, ``absent`` if the object has none,
    null if the body is not one JSON object.

    A list may hold elements that are not objects; they count as elements
    without any field.  Only bodies that the first parse flagged are parsed again.
    """
    items = parsed["items"]
    clean = (parsed[_CORRUPT].isNull() & (F.size(items) == 2) & F.get(items, 0).isNotNull()
             & (F.get(items, 1)["_end"] == _mark(body)))
    elements = F.from_json(body, f"{field} array<string>", _STRICT)[field]
    return (F.when(clean, F.coalesce(F.get(items, 0)[field], absent))
            .when(is_one_object(body), F.coalesce(F.transform(elements, lambda e: F.from_json(e, schema)), absent)))


def observation_list(body: Column, parsed: Column) -> Column:
    """The ``observations`` array of a parsed body, null if it has none."""
    return _list_of("observations", _POINT_SCHEMA, F.lit(None), body, parsed)


def series_list(body: Column, parsed: Column) -> Column:
    """The ``seriess`` array of a parsed body, empty if it has none; null if the
    body is not one JSON object."""
    return _list_of("seriess", _INFO_SCHEMA, F.array(), body, parsed)


def meta_status(http_status: Column, seriess: Column) -> Column:
    """ok / upstream_error / bad_payload / not_found for a metadata response."""
    return (F.when(~_http_ok(http_status), F.lit("upstream_error"))
            .when(seriess.isNull(), F.lit("bad_payload"))
            .when(F.size(seriess) == 0, F.lit("not_found"))
            .otherwise(F.lit("ok")))


def obs_status(http_status: Column, observations: Column) -> Column:
    """ok / upstream_error / bad_payload for an observation response."""
    return (F.when(~_http_ok(http_status), F.lit("upstream_error"))
            .when(observations.isNull(), F.lit("bad_payload"))
            .otherwise(F.lit("ok")))


def series_info(seriess: Column, series_id: Column) -> Column:
    """The five metadata fields of the first ``seriess`` element.

    ``id`` falls back to the requested id and ``title`` to ''; text is kept
    exactly as sent.
    """
    first = F.get(seriess, 0)
    return F.struct(
        F.coalesce(first["id"], series_id).alias("id"),
        F.coalesce(first["title"], F.lit("")).alias("title"),
        first["units"].alias("units"),
        first["frequency"].alias("frequency"),
        first["seasonal_adjustment"].alias("seasonal_adjustment"),
    )


def is_classified(df) -> bool:
    """True for a response table that already carries ``status`` (and no body)."""
    return "status" in df.columns and "body" not in df.columns


def classified_meta(meta_df, columns=("response_id", "series_id", "fetched_at", "landed_at",
                                      "http_status", "error")):
    """Metadata responses with ``status``, ``n_items`` and ``info`` columns.

    Keeps every input row (copies included) and drops the body.  A table
    that is already classified (for example one landed earlier in the same
    run) passes through, so bodies are parsed once per run.
    """
    if is_classified(meta_df):
        return meta_df
    cols = [c for c in columns if c in meta_df.columns]
    ok = F.col("status") == "ok"
    return (meta_df
            .withColumn("_parsed", parse_meta_body(F.col("body")))
            .withColumn("_list", series_list(F.col("body"), F.col("_parsed")))
            .withColumn("status", meta_status(F.col("http_status"), F.col("_list")))
            .select(*cols, "status", F.when(ok, F.size("_list")).cast("int").alias("n_items"),
                    F.when(ok, series_info(F.col("_list"), F.col("series_id"))).alias("info")))


def classified_obs(obs_df, keep_observations: bool = False,
                   columns=("response_id", "series_id", "fetched_at", "landed_at", "http_status",
                            "error")):
    """Observation responses with ``status`` and ``n_items`` columns, and
    (optionally) the parsed ``observations`` array, null unless ok.

    Keeps every input row (copies included) and drops the body.  A table
    that is already classified passes through.
    """
    if is_classified(obs_df):
        if keep_observations and "observations" not in obs_df.columns:
            raise ValueError("classified observation table lacks its observations")
        return obs_df
    cols = [c for c in columns if c in obs_df.columns]
    out = (obs_df
           .withColumn("_parsed", parse_obs_body(F.col("body")))
           .withColumn("_list", observation_list(F.col("body"), F.col("_parsed")))
           .withColumn("status", obs_status(F.col("http_status"), F.col("_list"))))
    extra = [F.when(F.col("status") == "ok", F.size("_list"))
             .cast("int").alias("n_items")]
    if keep_observations:
        extra.append(F.when(F.col("status") == "ok", F.col("_list")).alias("observations"))
    return out.select(*cols, "status", *extra)
