"""Match server errors to the same user's next successful request for the page."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwake.functions.requests import is_server_error, is_success
from logwake.functions.times import MINUTE, add_seconds, window_end
from logwake.operators.caching import cached
from logwake.operators.records import page_requests
from logwake.options import require_at_least, validate_locations
from logwake.sources.tables import append_once, read_table
from logwake.streaming.runner import StreamRunner
from logwake.streaming.state import (
    HORIZON_SECONDS,
    with_close_time,
    parse_records_within_horizon,
)

RETRY_SECONDS = 5 * MINUTE

# Period length as a multiple of ``retry_seconds``. Longer periods duplicate fewer successes but create larger groups.
_RETRIES_PER_PERIOD = 4

# Periods are sorted in time slices of this length, to spread a burst from one user across many tasks.
_SLICE_MILLIS = 100


def error_recovery(
    spark: SparkSession,
    runner: StreamRunner,
    *,
    source: str,
    table: str,
    retry_seconds: int = RETRY_SECONDS,
    horizon_seconds: int = HORIZON_SECONDS,
) -> list[StreamingQuery]:
    """Append each server error with the time of the user's next success for that path, if within ``retry_seconds``.

    Each error is written once, when an earlier success can no longer arrive.

    A stream-stream join would pair every error of a high-volume user with each of their successes. Instead, requests
    are buffered in state until their period is complete, then sorted to find each error's next success.
    """
    validate_locations(source=source, table=table)
    require_at_least(1, retry_seconds=retry_seconds)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            append_once(
                spark,
                match_errors_to_recoveries(batch_df, retry_seconds),
                table,
                batch_id,
            )

    records = page_requests(
        parse_records_within_horizon(runner.messages(spark, source), horizon_seconds)
    )
    return [
        runner.on_final(
            "requests",
            _emit_complete_periods(records, retry_seconds, horizon_seconds),
            write_batch,
        )
    ]


def read_recoveries(spark: SparkSession, table: str) -> DataFrame:
    """Read the output table of ``error_recovery``.

    Columns are ``message_id``, ``user_id``, ``path``, ``failed_at`` and ``recovered_at`` (null if not recovered).
    """
    return read_table(spark, table)


def match_errors_to_recoveries(requests: DataFrame, retry_seconds: int) -> DataFrame:
    """Match each error in a complete period to the next success in the same time slice or a later one.

    Slices without errors contribute only their first success, so their rows are never sorted by time.
    """
    period_keys = ["user_id", "path", "closes_at"]
    success_ts = F.when(F.isnull("error_id"), F.col("message_ts"))
    sliced = requests.withColumn(
        "slice", F.floor(F.unix_millis("message_ts") / _SLICE_MILLIS)
    )
    later_slices_window = (
        Window.partitionBy(*period_keys)
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    error_slices = (
        sliced.groupBy(*period_keys, "slice")
        .agg(
            F.min(success_ts).alias("first_success"),
            F.count("error_id").alias("errors"),
        )
        .withColumn("afterwards", F.min("first_success").over(later_slices_window))
        .where(F.col("errors") > 0)
    )

    # Sort latest first, with errors first on ties, so a success at the same timestamp does not count as a recovery.
    later_rows_window = (
        Window.partitionBy(*period_keys, "slice")
        .orderBy(F.desc("message_ts"), F.asc_nulls_last("error_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_success_ts = F.coalesce(
        F.min(success_ts).over(later_rows_window), "afterwards"
    )
    matched = sliced.join(error_slices, [*period_keys, "slice"]).select(
        F.col("error_id").alias("message_id"),
        "user_id",
        "path",
        F.col("message_ts").alias("failed_at"),
        F.when(
            next_success_ts <= add_seconds("message_ts", retry_seconds), next_success_ts
        ).alias("recovered_at"),
    )
    return matched.where(F.isnotnull("message_id"))


def _emit_complete_periods(
    records: DataFrame, retry_seconds: int, horizon_seconds: int
) -> DataFrame:
    """Emit each period's distinct errors (with an ``error_id``) and successes together, once the period closes.

    A success early in a period is also assigned to the previous period, whose last errors it may match.
    """
    period_seconds = retry_seconds * _RETRIES_PER_PERIOD
    earliest_match_ts = F.when(
        is_success(), add_seconds("message_ts", -retry_seconds)
    ).otherwise(F.col("message_ts"))
    period_ends = F.array_distinct(
        F.array(
            window_end("message_ts", period_seconds),
            window_end(earliest_match_ts, period_seconds),
        )
    )
    period_requests = records.where(is_success() | is_server_error()).select(
        "publish_time",
        "user_id",
        "path",
        "message_ts",
        F.when(is_server_error(), F.col("message_id")).alias("error_id"),
        F.explode(period_ends).alias("period_end"),
    )
    expiring_requests = with_close_time(
        period_requests, add_seconds("period_end", retry_seconds + horizon_seconds)
    ).drop("period_end")
    return expiring_requests.groupBy(*expiring_requests.columns).count()
