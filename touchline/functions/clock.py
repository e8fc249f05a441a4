"""Date and time arithmetic on epoch milliseconds.

Event timestamps come from client clocks and can be any 64-bit value, so these functions are overflow-safe. Calendar
values are derived with integer arithmetic and do not depend on the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    from_utc_timestamp,
    greatest,
    least,
    lit,
    pmod,
    timestamp_millis,
    to_utc_timestamp,
    try_add,
    try_subtract,
    unix_micros,
    unix_millis,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

MIN_EPOCH_MS = -(2**63)
MAX_EPOCH_MS = 2**63 - 1

_EPOCH_WEEKDAY = 3  # 1970-01-01 was a Thursday, and Monday is 0.
_YEAR_9999_MS = 253_402_300_799_999


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def epoch_ms(moment: str) -> int:
    """Convert an ISO date or datetime to epoch milliseconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(moment)
    return round(parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp() * SECOND_MS)


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    value = _to_column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def saturating_add(ms: Column | str, delta: int) -> Column:
    """Return ``ms + delta``, clamped to the 64-bit range."""
    if delta >= 0:
        return when(_to_column(ms) > MAX_EPOCH_MS - delta, MAX_EPOCH_MS).otherwise(
            _to_column(ms) + delta
        )
    return when(_to_column(ms) < MIN_EPOCH_MS - delta, MIN_EPOCH_MS).otherwise(
        _to_column(ms) + delta
    )


def elapsed_ms(start_ms: Column | str, end_ms: Column | str) -> Column:
    """Return ``end_ms - start_ms``, clamped to the 64-bit range."""
    start_ms = _to_column(start_ms)
    end_ms = _to_column(end_ms)
    limit = when(end_ms > start_ms, MAX_EPOCH_MS).when(end_ms < start_ms, MIN_EPOCH_MS)
    return coalesce(try_subtract(end_ms, start_ms), limit)


def utc_day(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(ms, DAY_MS).try_cast("int"))


def weekday(ms: Column | str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return pmod(floor_div(ms, DAY_MS) + _EPOCH_WEEKDAY, lit(7)).cast("int")


def hour_of_day(ms: Column | str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return pmod(floor_div(ms, HOUR_MS), lit(24)).cast("int")


def utc_week(ms: Column | str) -> Column:
    """Return the start date (Monday) of the UTC week containing ``ms``."""
    return date_sub(utc_day(ms), weekday(ms))


def utc_hour(ms: Column | str) -> Column:
    """Return ``ms`` as a timestamp truncated to the UTC hour."""
    return timestamp_millis(floor_div(ms, HOUR_MS) * HOUR_MS)


def _clamp_to_calendar_range(ms: Column) -> Column:
    return greatest(least(ms, lit(_YEAR_9999_MS)), lit(-_YEAR_9999_MS))


def to_local_millis(ms: Column | str, time_zone: Column) -> Column:
    """Shift epoch milliseconds by the UTC offset of ``time_zone`` to get local wall-clock time."""
    clamped_ms = _clamp_to_calendar_range(_to_column(ms))
    offset_ms = (
        unix_millis(from_utc_timestamp(timestamp_millis(clamped_ms), time_zone))
        - clamped_ms
    )
    return try_add(_to_column(ms), offset_ms)


def next_local_hour(ms: Column | str, time_zone: Column, hour: int) -> Column:
    """Return the next start of ``hour`` in ``time_zone`` strictly after ``ms``, or null outside the calendar range."""
    ms = _to_column(ms)
    day = floor_div(to_local_millis(ms, time_zone) - hour * HOUR_MS, DAY_MS) + 1
    next_ts = to_utc_timestamp(
        timestamp_millis(day * DAY_MS + hour * HOUR_MS), time_zone
    )
    return when(ms == _clamp_to_calendar_range(ms), next_ts)


def classify_timeliness(
    event_ms: Column | str, arrival_ms: Column | str, tolerance_ms: int
) -> Column:
    """Classify event time relative to arrival time as ``untimed``, ``late``, ``ahead`` or ``timely``."""
    event_ms = _to_column(event_ms)
    arrival_ms = _to_column(arrival_ms)
    return (
        when(event_ms.isNull(), "untimed")
        .when(event_ms < saturating_add(arrival_ms, -tolerance_ms), "late")
        .when(event_ms > saturating_add(arrival_ms, tolerance_ms), "ahead")
        .otherwise("timely")
    )


def exact_millis(timestamp: Column | str) -> Column:
    """Convert a timestamp to decimal epoch milliseconds, preserving microsecond precision for comparisons."""
    return unix_micros(timestamp).cast("decimal(19,0)") / SECOND_MS
