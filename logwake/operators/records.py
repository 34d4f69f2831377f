"""Row-level transformations on typed log records, for both batch and streaming DataFrames."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwake.functions.requests import request_path
from logwake.functions.times import event_time, truncate_to_millis
from logwake.operators.columns import drop_fields, with_computed_columns

# Default columns and thresholds for the filtered table.
PERSONAL_FIELDS = ("user_agent",)
FILTERED_FIELDS = ("ip", "lat", "lng", "timestamp", "num_bytes")
BYTES_ABOVE = 150
BYTES_UP_TO = 400
FILTER_AFTER = datetime.fromisoformat("2025-03-03T22:07:40.214042Z")


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_ts``: the parsed ``timestamp`` field, or null if it cannot be parsed."""
    return with_computed_columns(df, event_ts=event_time(F.col("timestamp")))


def filter_with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_ts`` and drop records without a valid event time."""
    return with_event_time(df).where(F.isnotnull("event_ts"))


def page_requests(df: DataFrame) -> DataFrame:
    """Extract ``path`` from the request and drop records without one."""
    return with_computed_columns(df, path=request_path()).where(F.isnotnull("path"))


def filter_by_bytes_range(
    df: DataFrame, lower_bound: int = BYTES_ABOVE, upper_bound: int = BYTES_UP_TO
) -> DataFrame:
    """Return records with ``lower_bound < num_bytes <= upper_bound``."""
    return df.where(_is_in_range(lower_bound, upper_bound))


def filter_after_timestamp(df: DataFrame, cutoff: datetime = FILTER_AFTER) -> DataFrame:
    """Return records whose ``event_ts`` is strictly after ``cutoff``. A naive datetime is treated as UTC."""
    return df.where(_is_after(cutoff))


def passes_filter(
    lower_bound: int = BYTES_ABOVE,
    upper_bound: int = BYTES_UP_TO,
    cutoff: datetime = FILTER_AFTER,
) -> Column:
    """Build the filtered table's predicate on ``num_bytes`` and ``event_ts``."""
    return _is_in_range(lower_bound, upper_bound) & _is_after(cutoff)


def filter_records(
    df: DataFrame,
    lower_bound: int = BYTES_ABOVE,
    upper_bound: int = BYTES_UP_TO,
    cutoff: datetime = FILTER_AFTER,
) -> DataFrame:
    """Filter records by byte range and event time, and select ``FILTERED_FIELDS``.

    IP address and coordinates are retained. Use ``jobs.privacy.export_for_analysts`` for anonymised output.
    """
    return df.where(passes_filter(lower_bound, upper_bound, cutoff)).select(
        *FILTERED_FIELDS
    )


def drop_personal_fields(df: DataFrame) -> DataFrame:
    """Drop the columns listed in ``PERSONAL_FIELDS``."""
    return drop_fields(df, *PERSONAL_FIELDS)


def build_audit_rows(
    df: DataFrame, processing_time_col: str | None = None
) -> DataFrame:
    """Return the user, event time and processing time of each record with a valid event time.

    Timestamps are truncated to milliseconds. In a streaming query, processing time is the micro-batch start
    time, which Spark preserves across retries. Pass ``processing_time_col`` to use a previously recorded value.
    """
    return filter_with_event_time(df).select(
        "user_id",
        truncate_to_millis("event_ts").alias("event_timestamp"),
        truncate_to_millis(processing_time_col or F.current_timestamp()).alias(
            "processing_timestamp"
        ),
    )


def _is_in_range(lower_bound: int, upper_bound: int) -> Column:
    return (F.col("num_bytes") > lower_bound) & (F.col("num_bytes") <= upper_bound)


def _is_after(cutoff: datetime) -> Column:
    return F.col("event_ts") > cutoff.replace(tzinfo=cutoff.tzinfo or UTC)
