"""Event-time functions. All timestamps are UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    next_day,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3600
DAY = 86400

# Enforce yyyy-MM-dd HH:mm:ss. A cast alone would also accept fractional seconds, time zones and date-only values.
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def _epoch() -> Column:
    return lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_seconds(text: Column | str = "date") -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp into Unix epoch seconds, or null if it is invalid."""
    text_col = col(text) if isinstance(text, str) else text
    return (
        when(text_col.rlike(_TIME_PATTERN), text_col.try_cast("timestamp_ntz"))
        - _epoch()
    ).cast("long")


def parse_time(text: Column | str = "date") -> Column:
    """Parse a string into a timestamp, using the same rules as :func:`epoch_seconds`."""
    return timestamp_seconds(epoch_seconds(text))


def format_time(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``; the inverse of :func:`parse_time`."""
    return timestamp_add("SECOND", unix_seconds(timestamp), _epoch()).cast("string")


def period_number(seconds: Column, length: int) -> Column:
    """Return the index of the epoch-aligned ``length``-second period containing the time; negative before 1970."""
    return floor(seconds / length)


def period_start(timestamp: Column | str, length: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned period of ``length`` seconds."""
    return timestamp_seconds(period_number(unix_seconds(timestamp), length) * length)


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(unix_seconds(timestamp), DAY).cast("int"))


def start_of_week(day: Column) -> Column:
    return date_sub(next_day(day, "Monday"), 7)
