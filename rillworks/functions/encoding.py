"""Wire formats of the values that the stateful jobs publish."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillworks.functions.times import utc_clock_text


def long_to_bytes(number: Column) -> Column:
    """Encode a signed 64-bit integer as 8 big-endian bytes, compatible with Kafka's `LongDeserializer`."""
    return F.unhex(F.lpad(F.hex(number), 16, "0"))


def bytes_to_long(payload: Column) -> Column:
    """Decode 8 big-endian bytes as a signed 64-bit integer. Inverse of `long_to_bytes`."""
    return F.conv(F.hex(payload), 16, -10).cast("long")


def format_minimum_message(number: Column, tag: Column, time: Column) -> Column:
    """Format a message as `<number>_<tag>_end:<time>`. A null time is rendered as an empty string."""
    formatted_time = F.coalesce(utc_clock_text(time), F.lit(""))
    return F.concat(
        number.cast("string"), F.lit("_"), tag, F.lit("_end:"), formatted_time
    )
