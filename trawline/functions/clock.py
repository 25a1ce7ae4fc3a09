"""Timestamp arithmetic in epoch microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR
# Roughly the year 287,000, close to the maximum timestamp value.
MAX_TIMESTAMP_MICROS = 9 * 10**18

_EPOCH = datetime.fromtimestamp(0, UTC)


def iso_to_micros(iso_time: str | None) -> int:
    """Convert an ISO 8601 string to epoch microseconds, defaulting to UTC. Return the current time for None."""
    parsed = datetime.fromisoformat(iso_time) if iso_time else datetime.now(UTC)
    return (parsed.replace(tzinfo=parsed.tzinfo or UTC) - _EPOCH) // timedelta(
        microseconds=1
    )


def micros_to_iso(micros: int) -> str:
    return (_EPOCH + timedelta(microseconds=micros)).isoformat()


def timestamp_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def floor_time(timestamp: Column, interval_micros: int) -> Column:
    """Truncate `timestamp` to the start of its UTC interval of length `interval_micros`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(interval_micros)))


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        (F.unix_micros(floor_time(timestamp, DAY)) / DAY).cast("int")
    )


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / SECOND


def add_micros(timestamp: Column, micros: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def seconds_to_decimal_micros(seconds: Column) -> Column:
    """Convert seconds to decimal microseconds, avoiding floating-point error: 1.001 gives exactly 1001000."""
    return seconds.cast("decimal(30,18)") * SECOND
