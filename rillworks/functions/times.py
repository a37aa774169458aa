"""Epoch-based timestamp arithmetic, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are rejected because they depend on the system time zone."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} needs a time zone")
    return F.lit(timestamp)


def period_index(time: Column, seconds: int) -> Column:
    """Return the index of the epoch-aligned period of length `seconds` that contains `time`."""
    return floor_div(F.unix_micros(time), seconds * _MICROS_PER_SECOND)


def period_start(time: Column, seconds: int) -> Column:
    """Return the start of the epoch-aligned period of length `seconds` that contains `time`."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * _MICROS_PER_SECOND))
    )


def add_seconds(time: Column, seconds: int) -> Column:
    """Add a number of elapsed seconds to `time`."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * _MICROS_PER_SECOND)


def millis_between(start: Column, end: Column) -> Column:
    """Return `end - start` in milliseconds, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), 1000)


def utc_date(time: Column) -> Column:
    """Return the UTC date of `time`."""
    return F.date_from_unix_date(period_index(time, _SECONDS_PER_DAY).cast("int"))


def utc_clock_text(time: Column) -> Column:
    """Format `time` in UTC as `dd-MM-yyyy hh:mm:ss`, using a 12-hour clock without AM or PM."""
    hour = F.pmod(period_index(time, 3600) - 1, F.lit(12)) + 1
    minute = F.pmod(period_index(time, 60), F.lit(60))
    second = F.pmod(period_index(time, 1), F.lit(60))
    formatted_time = F.concat_ws(
        ":", *[F.lpad(part.cast("string"), 2, "0") for part in (hour, minute, second)]
    )
    return F.concat(F.date_format(utc_date(time), "dd-MM-yyyy "), formatted_time)
