"""Time arithmetic on epoch milliseconds, always in UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def epoch_ms(iso_string: str) -> int:
    """Convert an ISO date or timestamp to epoch milliseconds, assuming UTC if it has no offset."""
    instant = datetime.fromisoformat(iso_string)
    instant = instant.replace(tzinfo=instant.tzinfo or timezone.utc)
    return (
        int(instant.replace(microsecond=0).timestamp()) * SECOND_MS
        + instant.microsecond // 1000
    )


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round ``value`` down to the nearest multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor`` using exact integer arithmetic."""
    return F.call_function("div", floor_to_multiple(value, divisor), F.lit(divisor))


def utc_date(timestamp_ms: Column) -> Column:
    """Return the UTC date, or null if it is out of range, as when a producer sends nanoseconds."""
    return F.date_from_unix_date(floor_div(timestamp_ms, DAY_MS).try_cast("int"))


def arrival_ms() -> Column:
    """Return the time at which the broker received the message, in epoch milliseconds."""
    return F.unix_millis("msg_time")
