"""Expressions for lap times, duration strings and dates. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stintlake.functions.columns import ColumnOrName, column
from stintlake.functions.numbers import finite
from stintlake.functions.text import (
    WHITESPACE,
    empty_to_null,
    matches,
    read_number,
    anchor_pattern,
)

_PADDING_PATTERN = (
    "[" + "".join(rf"\u{ord(character):04x}" for character in WHITESPACE) + "]*"
)
_TIME_PATTERN = anchor_pattern(
    rf"{_PADDING_PATTERN}(?:([0-9]+):(?![+-]))?([+-]?[0-9]+(?:\.[0-9]*)?){_PADDING_PATTERN}"
)
_STANDARD_TIME_PATTERN = r"[0-9]:[0-9]{2}\.[0-9]{3}"
_TIMEDELTA_PATTERN = r"-?[0-9]+ days \+?[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ](?:[01][0-9]|2[0-3])(?::[0-5][0-9]){1,2})?"


def time_text_to_ms(text: ColumnOrName) -> Column:
    """Parse ``97.5`` or ``1:37.5`` to integer milliseconds, ignoring surrounding whitespace; null for other formats.

    Seconds are parsed as a decimal, so half-up rounding is exact. Values that overflow a bigint are null.
    """
    text = column(text)
    minutes = F.concat(F.lit("0"), F.regexp_extract(text, _TIME_PATTERN, 1)).try_cast(
        "bigint"
    )
    seconds = empty_to_null(F.regexp_extract(text, _TIME_PATTERN, 2)).try_cast(
        "decimal(19,3)"
    )
    fallback_ms = F.try_add(
        F.try_multiply(minutes, F.lit(60_000)), (seconds * 1000).try_cast("bigint")
    )
    # Fast path: nearly all times are M:SS.mmm, which is three times as fast to parse at fixed offsets.
    minute, second, milli = (
        F.substring(text, *span).try_cast("bigint") for span in ((1, 1), (3, 2), (6, 3))
    )
    return F.when(
        matches(text, _STANDARD_TIME_PATTERN), minute * 60_000 + second * 1000 + milli
    ).otherwise(fallback_ms)


def time_text_to_seconds(text: ColumnOrName) -> Column:
    """Parse a time string like :func:`time_text_to_ms`, but return seconds."""
    return time_text_to_ms(text) / 1000


def seconds_to_ms(seconds: ColumnOrName) -> Column:
    """Convert seconds to the nearest integer millisecond; null if not finite or if it overflows a bigint."""
    return F.round(finite(seconds) * 1000).try_cast("bigint")


def is_timedelta_string(text: ColumnOrName) -> Column:
    """Whether ``text`` is a printed duration such as ``0 days 00:01:39.019000``."""
    return column(text).contains(" days ") & matches(text, _TIMEDELTA_PATTERN)


def day_form_to_seconds(text: ColumnOrName) -> Column:
    """Seconds of a printed duration. The clock always counts forward: ``-1 days +23:58:20`` is -100."""
    text = column(text)
    time_part = F.substring_index(text, " ", -1)
    days = F.substring_index(text, " ", 1).try_cast("double")
    hours = F.substring_index(time_part, ":", 1).try_cast("int")
    minutes = F.substring(F.substring_index(time_part, ":", -2), 1, 2).try_cast("int")
    seconds = F.substring_index(time_part, ":", -1).try_cast("double")
    return F.when(
        is_timedelta_string(text), days * 86_400 + hours * 3600 + minutes * 60 + seconds
    )


def duration_to_seconds(text: ColumnOrName) -> Column:
    """Parse a duration to seconds from either a timedelta string or a decimal number."""
    return F.coalesce(day_form_to_seconds(text), read_number(text))


def read_iso_date(text: ColumnOrName) -> Column:
    """Parse the date from ``YYYY-MM-DD``, optionally followed by a valid time; null for invalid dates."""
    return F.when(
        matches(text, _ISO_DATE_PATTERN),
        F.substring(column(text), 1, 10).try_cast("date"),
    )


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before ``timestamp``."""
    return F.trunc(column(timestamp).cast("date"), "week")


def minute_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp without time zone to the minute."""
    return column(timestamp) - F.make_dt_interval(
        secs=F.extract(F.lit("SECOND"), column(timestamp))
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds between two timestamps, as a decimal so that sums don't depend on row order."""
    return (column(end) - column(start)).try_cast("decimal(18,6)")
