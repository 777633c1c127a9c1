"""Time arithmetic on epoch values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def slot_start(time: Column, width: int) -> Column:
    """Floor `time` to the start of its epoch-aligned bucket. `width` must use the same unit."""
    return time - F.pmod(time, F.lit(width))


def window_start(millis: Column, width_ms: int) -> Column:
    """Return the start timestamp of the tumbling window containing the epoch milliseconds."""
    return F.timestamp_millis(slot_start(millis, width_ms))


def date_from_millis(millis: Column, zone: str = "UTC") -> Column:
    """Convert epoch milliseconds to a date in the given time zone."""
    if zone != "UTC":
        millis = F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(millis), zone))
    return F.date_from_unix_date(F.floor(millis / DAY_MS).cast("int"))


def date_from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_millis(seconds * SECOND_MS)
