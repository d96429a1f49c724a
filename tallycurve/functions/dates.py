"""Date and timestamp expressions, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    raise_error,
    regexp_replace,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

COMPACT_DATE = "yyyyMMdd"

# Source date formats, each mapped to a strict regex and a replacement that produces an ISO date.
# Casting the result needs no date formatter and does not depend on the session's parser policy.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERNS = {
    "M/d/yy": (r"\A(\d\d?)/(\d\d?)/(\d\d)\z", "20$3-$1-$2"),
    "M/d/yyyy": (rf"\A(\d\d?)/(\d\d?)/({_YEAR_PATTERN})\z", "$3-$1-$2"),
    "yyyy-MM-dd": (rf"\A({_YEAR_PATTERN})-(\d\d)-(\d\d)\z", "$1-$2-$3"),
    COMPACT_DATE: (rf"\A({_YEAR_PATTERN})(\d\d)(\d\d)\z", "$1-$2-$3"),
}
DATE_FORMATS = tuple(_DATE_PATTERNS)


def try_parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse ``text`` as a date in one of ``formats``; null if invalid. ``yy`` means 20yy."""
    candidates = (
        when(text.rlike(pattern), regexp_replace(text, pattern, replacement))
        for pattern, replacement in (_DATE_PATTERNS[fmt] for fmt in formats)
    )
    return coalesce(*candidates).try_cast("date")


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Like :func:`try_parse_date`, but fail the job on invalid non-null input."""
    parse_error = raise_error(concat(lit("Not a date: "), text))
    return when(text.isNotNull(), coalesce(try_parse_date(text, formats), parse_error))


def try_parse_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp formatted like ``2020-04-01T20:15:00Z``; null if invalid."""
    pattern = rf"\A{_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
    return when(text.rlike(pattern), text.try_cast("timestamp"))


def day_trunc(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def hour_trunc(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))


def seconds_since_midnight(day: Column, timestamp: Column) -> Column:
    """Return the whole seconds from 00:00 UTC on ``day`` to ``timestamp``."""
    return unix_seconds(timestamp) - unix_date(day).cast("bigint") * SECONDS_PER_DAY


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def date_key(day: Column) -> Column:
    """Format a date as a ``yyyyMMdd`` grouping key that sorts chronologically."""
    return date_format(day, COMPACT_DATE)
