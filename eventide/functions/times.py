"""Time expressions: minute buckets, day keys, RFC 3339 parsing and sampling grids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest second representable by the stored unsigned 32-bit seconds.
MAX_STORED_SECOND = 4294967295

_RFC3339 = (
    r"^(\d{4})-(\d{2})-(\d{2})[Tt](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?"
    r"([Zz]|[+-]\d{2}:\d{2})\z"
)


def to_datetime(value) -> dt.datetime:
    """A naive UTC datetime from a datetime or ISO text."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    text = str(value).strip().replace("T", " ").rstrip("Z")
    return dt.datetime.fromisoformat(text)


def ts_lit(value) -> Column:
    """A TIMESTAMP literal for a UTC instant."""
    return F.lit(to_datetime(value).replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def minute_of(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return F.date_trunc("minute", ts)


def day_key(ts: Column) -> Column:
    """UTC calendar day of ``ts`` as the integer yyyymmdd."""
    return F.date_format(ts, "yyyyMMdd").cast("int")


def ceil_to_minute(value: dt.datetime) -> dt.datetime:
    floor = value.replace(second=0, microsecond=0)
    return floor if floor == value else floor + dt.timedelta(minutes=1)


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 date-time with ``Z`` or a numeric offset.

    Returns a struct ``(micros, seconds)``: the UTC instant in epoch
    microseconds (finer digits cut off) and in whole epoch seconds, or NULL when
    the text is not such a date-time, names an impossible date or time, or
    lies outside the stored range 1970-01-01T00:00:00Z to 2106-02-07T06:28:15Z.
    One regular-expression check fixes the shape; fields are then read by
    position.
    """
    ok = F.coalesce(text.rlike(_RFC3339), F.lit(False))

    def num(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).try_cast("int")

    rest = F.substring(text, 20, 64)
    zulu = F.upper(F.substring(text, -1, 1)) == "Z"
    offset = F.when(zulu, F.lit("Z")).otherwise(F.substring(text, -6, 6))
    frac = F.rpad(F.substring(F.regexp_extract(rest, r"^\.([0-9]+)", 1), 1, 6), 6, "0")
    seconds = F.concat(F.substring(text, 18, 2), F.lit("."), frac).try_cast("decimal(8,6)")
    local = F.try_make_timestamp(num(1, 4), num(6, 2), num(9, 2), num(12, 2), num(15, 2), seconds, F.lit("UTC"))
    off_h = F.substring(offset, 2, 2).try_cast("int")
    off_m = F.substring(offset, 5, 2).try_cast("int")
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_s = F.when(zulu, F.lit(0)).otherwise(sign * (off_h * 3600 + off_m * 60))
    offset_ok = zulu | ((off_h <= 23) & (off_m <= 59))
    micros = F.unix_micros(local) - offset_s.cast("long") * F.lit(1_000_000)
    whole = F.floor(micros / F.lit(1_000_000)).cast("long")
    in_range = micros.between(0, MAX_STORED_SECOND * 1_000_000)
    valid = ok & offset_ok & (num(18, 2) <= 59) & local.isNotNull() & in_range
    return F.when(valid, F.struct(micros.alias("micros"), whole.alias("seconds")))


def grid_instant(index: Column, origin: dt.datetime, step_s: int) -> Column:
    origin_us = int(origin.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(origin_us) + index * F.lit(step_s * 1_000_000))
