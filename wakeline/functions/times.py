"""Parsing and arithmetic for UTC timestamps stored as ``timestamp_ntz``.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert these values through the session time zone
and give wrong results at DST transitions. Interval arithmetic does not, so this module uses it exclusively.
"""

import re
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    isnull,
    lit,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from wakeline.functions.numbers import as_column, int_div

SECOND = 1
MINUTE = 60
HOUR = 3600
DAY = 86400

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
UTC_TEXT_PATTERN = rf"\A{_DATE} \d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})? UTC\z"
HOUR_TEXT_PATTERN = rf"\A{_DATE} \d{{2}}\z"

# UTC timestamp formats used by exports, keyed by name. See :func:`parse_time_as`.
TIME_FORMATS = {
    "export": "YYYY-MM-DD hh:mm:ss UTC",
    "iso": "YYYY-MM-DDThh:mm:ssZ",
    "plain": "YYYY-MM-DD hh:mm:ss",
    "hour": "YYYY-MM-DD hh",
}
# The regex for each format placeholder.
_PLACEHOLDERS = {
    "YYYY": r"(?!0000)\d{4}",
    **dict.fromkeys(("MM", "DD", "hh", "mm"), r"\d\d"),
    "ss": r"[0-5]\d(?:\.\d{1,6})?",
}


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a number of seconds to a timestamp."""
    return as_column(timestamp) + expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration from ``start`` to ``end``, truncated to whole seconds: 900.9 s becomes 900."""
    return (as_column(end) - as_column(start)).cast("long")


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the period containing the timestamp. Counted from year 1, so it is never negative."""
    return int_div(
        seconds_between(timestamp_ntz_lit(datetime.min), timestamp), period_seconds
    )


def period_start(index: Column | str, period_seconds: int) -> Column:
    """Return the start timestamp of a period numbered by :func:`period_index`."""
    return add_seconds(
        timestamp_ntz_lit(datetime.min), as_column(index) * period_seconds
    )


def truncate_time(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its second, minute, hour or day."""
    return period_start(period_index(timestamp, period_seconds), period_seconds)


def parse_utc_text(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff] UTC``. Other formats and invalid timestamps yield null."""
    text = as_column(text)
    return when(
        text.rlike(UTC_TEXT_PATTERN),
        substring_index(text, " ", 2).try_cast("timestamp_ntz"),
    )


def parse_hour_text(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH``. Other formats and invalid timestamps yield null."""
    text = as_column(text)
    return when(
        text.rlike(HOUR_TEXT_PATTERN),
        concat(text, lit(":00:00")).try_cast("timestamp_ntz"),
    )


def parse_time_as(text: Column | str, time_format: str) -> Column:
    """Read a whole text in a format such as ``DD.MM.YYYY hh:mm``. Any other, or an impossible moment, gives null.

    ``YYYY``, ``MM`` and ``DD`` must occur once. ``hh``, ``mm`` and ``ss`` may, and are 0 if they do not. Each stands
    for that many digits, and seconds may carry a point and up to six more. All other characters stand for themselves.
    """
    tokens = re.split(f"({'|'.join(_PLACEHOLDERS)})", time_format)
    placeholders = tokens[1::2]
    if len(set(placeholders)) < len(placeholders) or not {"YYYY", "MM", "DD"} <= set(
        placeholders
    ):
        raise ValueError(
            f"the time format {time_format!r} needs YYYY, MM and DD, and no placeholder twice"
        )
    body = "".join(
        (
            f"(?<{token}>{_PLACEHOLDERS[token]})"
            if token in placeholders
            else re.escape(token)
        )
        for token in tokens
    )
    replacements = {
        name: f"${{{name}}}" if name in placeholders else "00" for name in _PLACEHOLDERS
    }
    text, pattern = as_column(text), rf"\A{body}\z"
    normalized = regexp_replace(
        text, pattern, "{YYYY}-{MM}-{DD} {hh}:{mm}:{ss}".format(**replacements)
    )
    return when(text.rlike(pattern), normalized.try_cast("timestamp_ntz"))


def parse_mixed_times(
    text: Column | str, formats: Mapping[str, str] = TIME_FORMATS
) -> Column:
    """Parse with the first matching format and return a struct of the ``time`` and the ``format`` name.

    If parsing fails, the name is ``missing`` for null input and ``unreadable`` otherwise.
    """

    def make_result(timestamp: Column, format_name: Column) -> Column:
        return struct(timestamp.alias("time"), format_name.alias("format"))

    parsed = {
        name: parse_time_as(text, time_format) for name, time_format in formats.items()
    }
    fallback = make_result(
        lit(None).cast("timestamp_ntz"),
        when(isnull(text), "missing").otherwise("unreadable"),
    )
    return coalesce(
        *(
            when(timestamp.isNotNull(), make_result(timestamp, lit(name)))
            for name, timestamp in parsed.items()
        ),
        fallback,
    )
