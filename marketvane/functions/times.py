"""Minute-level timestamp arithmetic, and ISO-8601 parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

# Matches timestamps outside the years 1 to 9999, or whose offset could push them out of range.
_OUT_OF_RANGE_PATTERN = r"0000|(0001-01-01.*\+|9999-12-31.*-)(?!00:00)"
_ISO_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?"
_ISO_MINUTE_PREFIX_LENGTH = len("yyyy-MM-ddTHH:mm")
ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.make_dt_interval(mins=F.lit(count))


def floor_minutes(timestamp: Column | str, bucket_minutes: Column | int = 1) -> Column:
    """Floor ``timestamp`` to a multiple of ``bucket_minutes`` minutes since midnight."""
    micros = F.unix_micros(timestamp)
    micros_since_midnight = F.pmod(micros, F.lit(MINUTES_PER_DAY * MICROS_PER_MINUTE))
    bucket_micros = F.lit(bucket_minutes).cast("long") * MICROS_PER_MINUTE
    return F.timestamp_micros(micros - micros_since_midnight % bucket_micros)


def minute_number(timestamp: Column | str) -> Column:
    """Return the number of whole minutes since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / 60)


def quarter_hour_number(timestamp: Column | str) -> Column:
    """Return the number of whole 15-minute intervals since the Unix epoch."""
    return F.floor(minute_number(timestamp) / 15)


def minute_of_day(timestamp: Column | str) -> Column:
    """Return the number of whole minutes since midnight."""
    return F.pmod(minute_number(timestamp), F.lit(MINUTES_PER_DAY)).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the minutes from ``start`` to ``end``, rounded down."""
    return F.floor(seconds_between(start, end) / 60)


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, returning null for other formats and invalid dates.

    Seconds, fractional seconds and the offset are optional. Offsets are converted to UTC, and a
    missing offset means UTC. The format is validated first because a plain cast also accepts
    year-only and time-only strings.
    """
    with_seconds = F.overlay(text, F.lit(":00"), _ISO_MINUTE_PREFIX_LENGTH + 1, 0)
    # The session time zone is UTC, so strip the common +00:00 offset to avoid a zone lookup.
    normalized = F.replace(text, F.lit("+00:00"))
    parsed = F.coalesce(
        normalized.try_cast("timestamp"), with_seconds.try_cast("timestamp")
    )
    return F.when(text.rlike(rf"\A(?!{_OUT_OF_RANGE_PATTERN}){_ISO_PATTERN}\z"), parsed)


def format_iso(timestamp: Column | str) -> Column:
    """Format a timestamp like ``2025-01-31T09:05:00.200000+00:00``, omitting a zero fraction."""
    text = F.replace(F.date_format(timestamp, ISO_MICROS_FORMAT), F.lit(".000000"))
    return F.concat(text, F.lit("+00:00"))
