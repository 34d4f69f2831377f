"""Timestamp parsing and bucketing into windows and days.

All calculations use epoch arithmetic in UTC, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MICROS_PER_SECOND = 1_000_000

# Options that let timestamps round-trip losslessly through Spark's JSON writer and reader.
ISO_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_DATE_AND_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?"
_WITH_ZONE = _DATE_AND_TIME + r"(?:Z|[+-]\d\d:\d\d)\z"
_WITHOUT_ZONE = _DATE_AND_TIME + r"\z"
_EPOCH_MILLIS = r"\A\d{1,13}\z"


def event_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, truncated to microseconds; null if invalid. The time zone defaults to UTC."""
    zoned_text = F.when(text.rlike(_WITH_ZONE), text).when(
        text.rlike(_WITHOUT_ZONE), F.concat(text, F.lit("Z"))
    )
    return zoned_text.try_cast("timestamp")


def message_time(attribute: Column) -> Column:
    """Parse a producer's timestamp attribute, in epoch milliseconds or ISO-8601; null if invalid."""
    from_millis = F.timestamp_millis(attribute.cast("bigint"))
    return F.when(attribute.rlike(_EPOCH_MILLIS), from_millis).otherwise(
        event_time(attribute)
    )


def add_seconds(timestamp: Column | str, seconds: int | Column) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def truncate_to_millis(timestamp: Column | str) -> Column:
    """Truncate a timestamp to millisecond precision."""
    return F.timestamp_millis(F.unix_millis(timestamp))


def window_start(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the inclusive start of the epoch-aligned tumbling window containing the timestamp."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(window_seconds))
    )


def window_end(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the exclusive end of the epoch-aligned tumbling window containing the timestamp."""
    return add_seconds(window_start(timestamp, window_seconds), window_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))
