"""Arithmetic on ``timestamp_ntz`` values.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert these values using the session
time zone, which shifts them around daylight-saving transitions. Interval arithmetic does not.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_minute(time: Column) -> Column:
    """Round half up to the nearest minute, so 23:59:30 rolls over to the next day."""
    origin = F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return origin + (time - origin + F.expr("INTERVAL 30 SECONDS")).cast(
        "interval minute"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, rounded toward negative infinity."""
    return F.floor((end - start).cast("decimal(20,6)")).cast("bigint")


def month_start(time: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(F.to_date(time), "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from date ``start`` to date ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz`` in UTC."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + micros * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def instant_to_utc(instant: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(F.unix_micros(instant))


def epoch_micros(timestamp: datetime | None = None) -> int:
    """Convert a datetime (default: now) to epoch microseconds. Naive values are treated as UTC."""
    timestamp = timestamp or datetime.now(timezone.utc)
    epoch = datetime(1970, 1, 1, tzinfo=timestamp.tzinfo and timezone.utc)
    return (timestamp - epoch) // timedelta(microseconds=1)
