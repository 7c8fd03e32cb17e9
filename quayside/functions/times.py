"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``timestampdiff``, ``unix_micros`` and ``date_trunc`` first convert to the session time zone, which
shifts values around daylight saving transitions. Subtracting two wall-clock timestamps does not.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_TIMESTAMP = datetime(1900, 1, 1)
EPOCH = datetime(1970, 1, 1)


def time_or_now(timestamp: datetime | None) -> datetime:
    """Return the given timestamp, defaulting to the current UTC time as a naive datetime."""
    return timestamp or datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` would interpret the datetime in the local time zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"Expected a time without a zone, got {timestamp!r}.")
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00."""
    return (seconds_between(timestamp_ntz_literal(EPOCH), timestamp) * 1_000_000).cast(
        "bigint"
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_literal(EPOCH) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.day(timestamp),
        F.hour(timestamp),
        F.lit(0),
        F.lit(0),
    )
