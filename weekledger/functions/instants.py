"""Helpers for instants: UTC timestamps as 17-digit yyyyMMddHHmmssSSS strings, which sort chronologically.

The column functions operate on TIMESTAMP_NTZ values and are independent of the session time zone.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    rpad,
    substring,
    timestamp_diff,
    to_timestamp_ntz,
    translate,
)

INSTANT_PATTERN = "[0-9]{17}"
BEFORE_ALL_COMMITS = "0" * 17


def validate_instant(instant: str) -> str:
    """Return the instant, or raise if it is malformed. Other lengths would compare incorrectly with commit times."""
    if not isinstance(instant, str) or not re.fullmatch(INSTANT_PATTERN, instant):
        raise ValueError(f"an instant is 17 digits, yyyyMMddHHmmssSSS, not {instant!r}")
    return instant


def instant_from_number(number: int) -> str:
    return validate_instant(str(number).zfill(17))


def validate_instant_range(start: str | None, end: str | None) -> None:
    """Raise if a bound is malformed or the end precedes the start. ``None`` leaves that side unbounded."""
    bounds = [validate_instant(bound) for bound in (start, end) if bound is not None]
    if bounds != sorted(bounds):
        raise ValueError(f"the range ends at {end}, before its start {start}")


def _format_instant(timestamp: datetime) -> str:
    return f"{timestamp:%Y%m%d%H%M%S%f}"[:17]


def next_commit_time(previous: str, now: datetime | None = None) -> str:
    """Return the current instant, or ``previous`` plus one millisecond if the clock has not advanced past it."""
    current = _format_instant(now or datetime.now(timezone.utc))
    if current > previous:
        return current
    return _format_instant(
        datetime.strptime(previous, "%Y%m%d%H%M%S%f") + timedelta(milliseconds=1)
    )


def to_instant(timestamp: Column) -> Column:
    """Format a timestamp as an instant, truncated to milliseconds."""
    return rpad(translate(timestamp.cast("string"), "-: .", ""), 17, "0")


def from_instant(instant: Column) -> Column:
    """Parse an instant into a timestamp."""
    timestamp_str = concat(
        substring(instant, 1, 14), lit("."), substring(instant, 15, 3)
    )
    return to_timestamp_ntz(timestamp_str, lit("yyyyMMddHHmmss.SSS"))


def duration_seconds(duration: Column) -> Column:
    """Convert the interval between two timestamps to fractional seconds."""
    return duration.cast("decimal(20,6)").cast("double")


def epoch_microseconds(col_name: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to microseconds since the epoch, regardless of the session time zone."""
    return timestamp_diff(
        "MICROSECOND", lit("1970-01-01").cast("timestamp_ntz"), col(col_name)
    )
