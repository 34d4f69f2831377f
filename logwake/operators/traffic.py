"""The two core aggregations: byte statistics per user and page views per window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwake.functions.times import MINUTE, add_seconds, window_end, window_start

# The grace period for messages after a window ends, and the maximum inactivity gap within a session.
GRACE_SECONDS = 10
SESSION_GAP_SECONDS = 30 * MINUTE

USER_STATISTICS = (
    "TotalNumOfBytes",
    "TotalSumOfBytes",
    "MaxValueOfBytes",
    "MinValueOfBytes",
)

# SQL equivalent of ``count_views_per_minute``, for use with ``spark.sql(statement, logs=df)``.
MINUTE_VIEWS_SQL = """
SELECT count(*) AS pageviews, window.start AS minute
FROM {logs}
GROUP BY window(event_ts, '1 minute')
"""


def aggregate_user_bytes(df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute the count, sum, max and min of ``num_bytes`` per ``user_id``, plus any ``extra_aggregates``.

    Despite its name, ``TotalNumOfBytes`` is the number of records; the byte total is ``TotalSumOfBytes``.
    """
    aggregates = (
        F.count("*"),
        F.sum("num_bytes"),
        F.max("num_bytes"),
        F.min("num_bytes"),
    )
    aliased_aggregates = [
        aggregate.alias(name) for aggregate, name in zip(aggregates, USER_STATISTICS)
    ]
    return df.groupBy("user_id").agg(*aliased_aggregates, *extra_aggregates)


def nest_user_stats(stats_df: DataFrame) -> DataFrame:
    """Convert to the storage schema: a ``key`` struct for the user and a ``value`` struct for the four statistics."""
    return stats_df.select(
        F.struct("user_id").alias("key"), F.struct(*USER_STATISTICS).alias("value")
    )


def flatten_user_stats(nested_df: DataFrame) -> DataFrame:
    """Flatten the ``key`` and ``value`` structs produced by ``nest_user_stats``."""
    return nested_df.select("key.*", "value.*")


def with_window(df: DataFrame, time_col: str, seconds: int = MINUTE) -> DataFrame:
    """Add ``window_start`` (inclusive) and ``window_end`` (exclusive) of the row's tumbling window."""
    return df.withColumns(
        {
            "window_start": window_start(time_col, seconds),
            "window_end": window_end(time_col, seconds),
        }
    )


def count_per_window(df: DataFrame, time_col: str, seconds: int = MINUTE) -> DataFrame:
    """Return ``window_start``, ``window_end`` and ``pageviews`` for each non-empty tumbling window."""
    counts_df = (
        df.where(F.isnotnull(time_col))
        .groupBy(window_start(time_col, seconds).alias("window_start"))
        .count()
    )
    end = add_seconds("window_start", seconds)
    return counts_df.select(
        "window_start", end.alias("window_end"), F.col("count").alias("pageviews")
    )


def label_windows(counts_df: DataFrame, boundary_col: str) -> DataFrame:
    """Select ``pageviews`` and ``minute``: 'window_start' for batch tables, 'window_end' for streaming tables."""
    return counts_df.select("pageviews", F.col(boundary_col).alias("minute"))


def count_views_per_minute(df: DataFrame) -> DataFrame:
    """Count ``pageviews`` per ``minute`` of ``event_ts``, labelled by window start."""
    return label_windows(count_per_window(df, "event_ts"), "window_start")


def window_deadline(
    time_col: str, window_seconds: int = MINUTE, grace_seconds: int = GRACE_SECONDS
) -> Column:
    """Return the window end for ``time_col`` plus the grace period. Messages published at or after it are late."""
    return add_seconds(window_end(time_col, window_seconds), grace_seconds)


def is_on_time(
    time_col: str, window_seconds: int = MINUTE, grace_seconds: int = GRACE_SECONDS
) -> Column:
    """Check whether a message was published before its window's deadline."""
    return F.col("publish_time") < window_deadline(
        time_col, window_seconds, grace_seconds
    )
