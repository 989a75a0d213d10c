"""Date and time arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_SECONDS = 10


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ or date to fractional seconds since the Unix epoch."""
    return (timestamp.cast("timestamp_ntz") - _epoch()).cast("decimal(18,6)")


def to_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    return _epoch() + F.unix_micros(timestamp) * F.expr("INTERVAL 1 MICROSECOND")


def slot_number(timestamp: Column) -> Column:
    """Return the index of the epoch-aligned ten-second tumbling window containing a timestamp."""
    return F.floor(epoch_seconds(timestamp) / SLOT_SECONDS).cast("bigint")


def slot_start(slot_index: Column) -> Column:
    """Return the start time of the window with the given :func:`slot_number`."""
    return _epoch() + slot_index * F.expr(f"INTERVAL {SLOT_SECONDS} SECONDS")


def truncate_to_day(timestamp: Column) -> Column:
    return timestamp.cast("date")


def truncate_to_week(timestamp: Column) -> Column:
    """Truncate a timestamp to the Monday that starts its week."""
    return F.trunc(truncate_to_day(timestamp), "week")
