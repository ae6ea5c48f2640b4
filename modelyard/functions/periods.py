"""Reporting periods in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    unix_micros,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The Unix epoch (1970-01-01) was a Thursday; Monday is 0.
EPOCH_WEEKDAY = 3


def _floor_divide(micros: Column, unit: int) -> Column:
    """Perform floor division using integer arithmetic."""
    return call_function("div", micros - pmod(micros, lit(unit)), lit(unit))


def window_start(timestamp: Column, duration_micros: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp."""
    return timestamp_micros(
        _floor_divide(unix_micros(timestamp), duration_micros) * duration_micros
    )


def utc_hour(timestamp: Column) -> Column:
    return window_start(timestamp, HOUR)


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(_floor_divide(unix_micros(timestamp), DAY).cast("int"))


def utc_week(timestamp: Column) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    epoch_day = _floor_divide(unix_micros(timestamp), DAY)
    return date_from_unix_date(
        (epoch_day - pmod(epoch_day + EPOCH_WEEKDAY, lit(7))).cast("int")
    )


def format_date_partition(timestamp: Column) -> Column:
    """Format the timestamp as a daily partition name, such as ``2025-03-03``."""
    return utc_date(timestamp).cast("string")


def format_hour_partition(timestamp: Column) -> Column:
    """Format the timestamp as an hourly partition name, such as ``2025-03-03-07``."""
    hour = pmod(_floor_divide(unix_micros(timestamp), HOUR), lit(24))
    return concat_ws(
        "-", format_date_partition(timestamp), lpad(hour.cast("string"), 2, "0")
    )


def micros_between(start: Column, end: Column) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / float(SECOND)


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Return elapsed minutes rounded down, so the result is negative whenever ``end`` precedes ``start``."""
    return _floor_divide(micros_between(start, end), MINUTE)
