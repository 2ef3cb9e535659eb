"""UTC date and time functions that are independent of the session and system time zones."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    substring,
    unix_seconds,
)

from skillweave.functions.numbers import floor_div

_SECONDS_PER_DAY = 86_400
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM`` in UTC."""
    return substring(utc_date(timestamp).cast("string"), 1, 7)


def utc_stamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss`` in UTC."""
    seconds = pmod(unix_seconds(timestamp), lit(_SECONDS_PER_DAY))
    time_of_day = format_string(
        "%02d%02d%02d",
        floor_div(seconds, 3600),
        floor_div(seconds, 60) % 60,
        seconds % 60,
    )
    return concat(date_format(utc_date(timestamp), "yyyyMMdd"), time_of_day)


def from_unix_micros(microseconds: int) -> datetime:
    """Convert a collected ``unix_micros`` value to a UTC datetime. Collecting a timestamp would lose its time zone."""
    return _EPOCH + timedelta(microseconds=microseconds)
