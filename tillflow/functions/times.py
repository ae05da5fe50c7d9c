"""Timestamp, date and time bucket helpers, always in UTC."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    overlay,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

_LOCAL_TIME = r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_LOAD_TIME = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the bucket containing ``timestamp``, for buckets of ``seconds`` counted from the epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def bucket_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its time bucket."""
    return timestamp_seconds(time_bucket(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS


def start_of_day(day: date) -> Column:
    """Return midnight UTC at the start of ``day`` as a timestamp literal."""
    return lit(datetime.combine(day, time(), timezone.utc))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no zone offset. Invalid input returns null."""
    # Seconds are optional in ISO 8601, but Spark requires them before a zone offset.
    with_seconds = when(substring(text, 17, 1) == ":", text).otherwise(
        overlay(text, lit(":00"), 17, 0)
    )
    with_zone = when(text.rlike(rf"{_LOCAL_TIME}{_ZONE}\z"), with_seconds)
    return with_zone.when(
        text.rlike(rf"{_LOCAL_TIME}\z"), concat(with_seconds, lit("Z"))
    ).try_cast("timestamp")


def load_time_now() -> Column:
    """Return the current time as a ``load_time`` string for raw tables. The value is the same for every row."""
    return lit(datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S"))


def parse_load_time(text: Column) -> Column:
    """Parse a load time string (``yyyy-MM-dd HH:mm:ss``) as a timestamp. Invalid input returns null."""
    return when(text.rlike(_LOAD_TIME), concat(text, lit("Z"))).try_cast("timestamp")
