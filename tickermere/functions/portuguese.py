"""Parsers for Brazilian number and date formats. Input is already normalized, so it has no thousands separators."""

from __future__ import annotations

from tickermere.functions.json_values import finite_or_null
from tickermere.functions.sql_text import literal, matches

_INTEGER = r" *[+-]?\d++ *"
_DECIMAL = r" *[+-]?(?:\d++,?\d*+|,\d++) *"
_DAY_MONTH_YEAR = r"(\d\d?)/(\d\d?)/(?!0000)(\d{4})"


def parse_integer(text: str) -> str:
    """Parse ASCII digits as a 64-bit integer, returning null on invalid input or overflow."""
    return f"IF({matches(text, _INTEGER)}, try_cast({text} AS BIGINT), NULL)"


def parse_decimal(text: str) -> str:
    """Parse a number with a decimal comma as a double. Percent signs are ignored: ``-12,5%`` becomes -12.5."""
    stripped = f"replace({text}, '%')"
    return finite_or_null(
        f"IF({matches(stripped, _DECIMAL)}, try_cast(replace({stripped}, ',', '.') AS DOUBLE), NULL)"
    )


def parse_date(text: str) -> str:
    """Parse a day/month/year date as a timestamp at midnight UTC, returning null if it is invalid."""
    timestamp_text = (
        f"regexp_replace({text}, {literal(_DAY_MONTH_YEAR)}, '$3-$2-$1 00:00:00Z')"
    )
    return f"IF({matches(text, _DAY_MONTH_YEAR)}, try_cast({timestamp_text} AS TIMESTAMP), NULL)"
