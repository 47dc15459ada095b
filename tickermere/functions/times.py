"""SQL expressions for UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from tickermere.functions.sql_text import matches

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = DATE_PATTERN + r" \d\d:\d\d:\d\d"

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_index(time: str, period_seconds: int) -> str:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    return f"floor(unix_seconds({time}) / {period_seconds})"


def truncate_to_second(time: str) -> str:
    """Truncate a timestamp to whole seconds."""
    return f"timestamp_seconds(unix_seconds({time}))"


def utc_hour(time: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds({period_index(time, HOUR)} * {HOUR})"


def utc_day(time: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST({period_index(time, DAY)} AS INT))"


def utc_month(time: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return f"trunc({utc_day(time)}, 'MONTH')"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time in fractional seconds."""
    return f"((unix_micros({end}) - unix_micros({start})) / 1000000)"


def format_time(time: str) -> str:
    """Format a timestamp as ``TIME_FORMAT`` in UTC."""
    return f"CAST(timestampadd(SECOND, unix_seconds({time}), TIMESTAMP_NTZ '1970-01-01') AS STRING)"


def parse_time(text: str) -> str:
    """Parse a UTC timestamp, returning null unless it is valid and matches ``TIME_FORMAT`` exactly."""
    return f"IF({matches(text, TIME_PATTERN)}, try_cast(concat({text}, 'Z') AS TIMESTAMP), NULL)"
