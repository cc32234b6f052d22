"""Packed ordering keys for "newest wins" aggregations.

Many jobs pick, per group, the row with the latest ``(timestamp, id)``.  A
struct-valued ``max`` would force Spark onto sort-based aggregation; packing
both parts into one ``decimal(38,0)`` keeps ``max`` / ``max_by`` in the
code-generated hash aggregate with map-side partial aggregation, so a hot
group is reduced before it is shuffled.

Layout: ``(epoch_micros + 10**17) * 10**20 + (id + 2**63)``.  Both parts are
non-negative and the id part is below ``10**20``, so decimal order equals
``(timestamp, id)`` order for any timestamp between years -1200 and 5100.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_TYPE = "decimal(38,0)"
_TS_SHIFT = 10**17
_ID_SHIFT = 2**63
_ID_SPAN = 10**20


def _dec(value: int) -> Column:
    return F.expr(f"CAST('{value}' AS {KEY_TYPE})")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp (session zone ignored)."""
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"),
                            ts.cast("timestamp_ntz"))


def newest_key(ts: Column, ident: Column) -> Column:
    """One sortable decimal standing for ``(ts, ident)``; null if either is null."""
    ts_part = (epoch_micros(ts) + F.lit(_TS_SHIFT)).cast(KEY_TYPE) * _dec(_ID_SPAN)
    id_part = ident.cast(KEY_TYPE) + _dec(_ID_SHIFT)
    return (ts_part + id_part).cast(KEY_TYPE)


def key_ident(key: Column) -> Column:
    """The id part of a packed key."""
    return (F.pmod(key, _dec(_ID_SPAN)) - _dec(_ID_SHIFT)).cast("bigint")


def key_timestamp(key: Column) -> Column:
    """The timestamp part of a packed key, as timestamp_ntz."""
    micros = (F.floor(key / _dec(_ID_SPAN)) - F.lit(_TS_SHIFT)).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a naive datetime, independent of
    the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'")
