"""Convert epoch seconds to calendar dates, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    floor,
    lit,
    timestamp_add,
    trunc,
    when,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
# The first second of the year 1 and the last second of the year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def is_valid_epoch(seconds: Column) -> Column:
    """Return whether an epoch timestamp is non-null and within years 1 to 9999."""
    return seconds.isNotNull() & seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def utc_day(seconds: Column) -> Column:
    """Return the UTC date, or null if the timestamp is null or outside years 1 to 9999."""
    return when(
        is_valid_epoch(seconds),
        date_from_unix_date(floor(seconds / SECONDS_PER_DAY).try_cast("int")),
    )


def local_day(seconds: Column, time_zone: str) -> Column:
    """Return the DST-aware date in ``time_zone``, or null outside years 1 to 9999."""
    bounded_seconds = when(
        seconds.between(
            MIN_EPOCH_SECONDS - SECONDS_PER_DAY, MAX_EPOCH_SECONDS + SECONDS_PER_DAY
        ),
        seconds,
    )
    utc_time = timestamp_add(
        "SECOND", bounded_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    day = convert_timezone(lit("UTC"), lit(time_zone), utc_time).cast("date")
    return when(year(day).between(1, 9999), day)


def utc_month(seconds: Column) -> Column:
    """Return the UTC date truncated to the first day of the month."""
    return trunc(utc_day(seconds), "month")


def utc_week(seconds: Column) -> Column:
    """Return the UTC date truncated to the start of the week (Monday)."""
    return trunc(utc_day(seconds), "week")
