"""Helpers for report timestamps. All functions use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName, column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

_ISO_8601_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?\z"
)


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Returns null for any other string.

    A plain cast is too lenient: it also accepts dates without a time, padded strings and time zone names.
    """
    text = column(text)
    has_offset = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    with_offset = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_ISO_8601_PATTERN), with_offset.try_cast("timestamp"))


def period_index(time: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period that contains a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(time) / period_seconds)


def floor_timestamp(time: ColumnOrName, period_seconds: int) -> Column:
    return F.timestamp_seconds(period_index(time, period_seconds) * period_seconds)


def utc_date(time: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_index(time, SECONDS_PER_DAY).cast("int"))


def start_of_day(date: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC on a date."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def add_seconds(time: ColumnOrName, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + round(seconds * MICROS_PER_SECOND))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / (
        SECONDS_PER_HOUR * MICROS_PER_SECOND
    )


def period_starts(first: Column, last: Column, period_seconds: int) -> Column:
    """Return the start times of periods ``first`` to ``last`` as an array of epoch seconds; null if the range is empty."""
    return F.when(
        first <= last,
        F.sequence(
            first * period_seconds, last * period_seconds, F.lit(period_seconds)
        ),
    )


def ceil_period_index(time: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the first period that starts at or after a timestamp."""
    return period_index(add_seconds(time, -1 / MICROS_PER_SECOND), period_seconds) + 1
