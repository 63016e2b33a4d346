"""Arithmetic, parsing and formatting for wall-clock times (``timestamp_ntz``), where every day has 24 hours.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonepulse.spec import HOUR, Period

# Message timestamp format: date, a space or T, time of day, and optional fractional seconds.
TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that supports Parquet predicate pushdown."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def is_in_period(timestamp: Column, period: Period) -> Column:
    """Check whether ``timestamp`` is in the half-open interval ``[period.start, period.end)``."""
    return (timestamp >= timestamp_ntz_literal(period.start)) & (
        timestamp < timestamp_ntz_literal(period.end)
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the whole hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("interval hour").cast("bigint")


def to_hour_index(timestamp: Column) -> Column:
    """Return the whole hours since 0001-01-01, for use in hourly range frames."""
    return hours_between(timestamp_ntz_literal(datetime.min), timestamp)


def to_second_index(timestamp: Column) -> Column:
    """Return the whole seconds since 0001-01-01."""
    return (timestamp - timestamp_ntz_literal(datetime.min)).cast("bigint")


def add_hours(timestamp: Column, hours: Column | int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), timestamp)


def bucket_start(timestamp: Column, width: timedelta = HOUR) -> Column:
    """Truncate ``timestamp`` to the start of its bucket. Spark allows only one time window per projection."""
    # ``window`` uses plain integer arithmetic, but drops rows with null timestamps unless they are coalesced.
    bucket = F.window(
        F.coalesce(timestamp, timestamp_ntz_literal(datetime.min)),
        f"{width // timedelta(seconds=1)} seconds",
    )
    return F.when(timestamp.isNotNull(), bucket["start"])


def parse_time(text: Column) -> Column:
    """Parse a timestamp in the message format, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{TIME_PATTERN}\z"), text.try_cast("timestamp_ntz"))


def format_message_time(timestamp: Column) -> Column:
    """Format as ``2025-01-05 10:05:00``, appending six fractional digits only if they are nonzero."""
    text = timestamp.cast("string")
    dot_position = F.instr(text, ".")
    return F.when(dot_position > 0, F.rpad(text, dot_position + 6, "0")).otherwise(text)


def format_iso_time(timestamp: Column) -> Column:
    """Format as ISO 8601, e.g. ``2025-01-05T10:00:00``."""
    return F.translate(timestamp.cast("string"), " ", "T")


def format_hour_minute(timestamp: Column) -> Column:
    """Format as ``HH:mm``, e.g. ``09:00``."""
    return F.format_string("%02d:%02d", F.hour(timestamp), F.minute(timestamp))
