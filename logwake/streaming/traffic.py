"""Streaming page view counts: each window's count is appended once, when the window closes.

A window closes at its *deadline*, its end plus a grace period, as measured by publish time. Messages
published later are excluded here; ``streaming.late_traffic`` continues to count them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwake.functions.times import MINUTE, add_seconds, window_end
from logwake.operators.caching import cached
from logwake.operators.parsing import filter_valid, parse_messages, parse_timed_records
from logwake.operators.records import build_audit_rows
from logwake.operators.traffic import (
    GRACE_SECONDS,
    window_deadline,
    is_on_time,
    label_windows,
    with_window,
)
from logwake.options import side_output_path, require_at_least, validate_locations
from logwake.schemas import RECORD_FIELDS
from logwake.sources.folders import READ_ALL_FILES_OPTIONS, make_folder
from logwake.sources.tables import append_once
from logwake.sources.topics import is_message, read_deliveries
from logwake.streaming.dead_letters import append_dead_letters, flush_dead_letters
from logwake.streaming.runner import StreamRunner
from logwake.streaming.state import with_close_time

_CLOSED_MINUTES_SQL = """
SELECT count(*) AS pageviews, window.start AS minute
FROM {logs}
GROUP BY window(event_ts, '1 minute'), closes_at
"""

_WINDOW_COUNTS_SCHEMA = "window_end timestamp, messages bigint, publish_time timestamp"


def live_traffic(
    spark: SparkSession,
    runner: StreamRunner,
    *,
    source: str,
    table: str,
    audit_table: str,
    window_seconds: int = MINUTE,
    grace_seconds: int = GRACE_SECONDS,
    dead_letters: str | None = None,
    strict: bool = False,
) -> list[StreamingQuery]:
    """Append the page view count for each window of message time, and an audit row for each event.

    ``minute`` is the window's end. The audit table also includes events that arrived too late to be counted.
    Invalid messages go to ``dead_letters`` (by default ``<table>_rejects``) or, if ``strict``, fail the job.

    One query reads and parses each message once. It writes the audit rows and dead letters, and passes a few
    partial counts per micro-batch to a second query, which holds the state for open windows.
    """
    dead_letters = dead_letters or side_output_path(table, "rejects")
    validate_locations(
        source=source, table=table, audit_table=audit_table, dead_letters=dead_letters
    )
    require_at_least(1, window_seconds=window_seconds)
    require_at_least(0, grace_seconds=grace_seconds)

    partial_counts_path = make_folder(spark, f"{runner.checkpoint}/tallies")

    def write_batch(deliveries: DataFrame, batch_id: int) -> None:
        with cached(deliveries):
            messages = deliveries.where(is_message())
            append_once(
                spark,
                build_audit_rows(filter_valid(messages, strict), "processed_at"),
                audit_table,
                batch_id,
            )
            if not strict:
                append_dead_letters(messages, dead_letters, batch_id)
            append_once(
                spark,
                _count_batch_by_window(deliveries, window_seconds, grace_seconds),
                partial_counts_path,
                batch_id,
            )

    ingest_query = runner.on_final(
        "intake",
        _project_deliveries(read_deliveries(spark, source, runner.max_per_batch)),
        write_batch,
    )
    if runner.available_now:
        ingest_query.awaitTermination()

    partial_counts = (
        spark.readStream.schema(_WINDOW_COUNTS_SCHEMA)
        .options(**READ_ALL_FILES_OPTIONS)
        .parquet(partial_counts_path)
    )
    watermarked = partial_counts.withWatermark(
        "publish_time", f"{runner.disorder_seconds} seconds"
    )
    deadline = add_seconds("window_end", grace_seconds)
    # A filter on the window alone would be pushed below the watermark, so rows without a window could not advance it.
    windowed = watermarked.where(
        F.col("publish_time") < F.coalesce(deadline, "publish_time")
    )
    grouped = with_close_time(windowed, deadline).groupBy("window_end", "closes_at")
    counts = label_windows(
        grouped.agg(F.sum("messages").alias("pageviews")), "window_end"
    )
    return [runner.with_window_state().append("counts", counts, table), ingest_query]


def live_traffic_sql(
    spark: SparkSession,
    runner: StreamRunner,
    *,
    source: str,
    table: str,
    grace_seconds: int = GRACE_SECONDS,
    with_minute: bool = False,
    dead_letters: str | None = None,
    strict: bool = False,
) -> list[StreamingQuery]:
    """Append the page view count for each minute of event time, computed with Spark SQL.

    The table has only ``pageviews``, unless ``with_minute`` adds the minute's start. The producer's timestamp
    attribute is ignored. Invalid messages are handled as in ``live_traffic``.
    """
    dead_letters = dead_letters or side_output_path(table, "rejects")
    validate_locations(source=source, table=table, dead_letters=dead_letters)
    require_at_least(0, grace_seconds=grace_seconds)

    parsed = parse_timed_records(runner.messages(spark, source))
    counts = count_closed_minutes_sql(filter_valid(parsed, strict), grace_seconds)
    queries = [
        runner.with_window_state().append(
            "counts", counts if with_minute else counts.drop("minute"), table
        )
    ]
    if not strict:
        queries.append(flush_dead_letters(parsed, dead_letters, runner))
    return queries


def count_closed_windows(
    messages: DataFrame,
    window_seconds: int = MINUTE,
    grace_seconds: int = GRACE_SECONDS,
) -> DataFrame:
    """Return ``window_end`` and on-time ``pageviews`` per window of ``message_ts``, finalized at the deadline."""
    on_time = _filter_on_time(messages, "message_ts", window_seconds, grace_seconds)
    grouped = with_window(on_time, "message_ts", window_seconds).groupBy(
        "window_end", "closes_at"
    )
    return grouped.agg(F.count("*").alias("pageviews")).drop("closes_at")


def count_closed_minutes_sql(
    records: DataFrame, grace_seconds: int = GRACE_SECONDS
) -> DataFrame:
    """Count on-time ``pageviews`` per ``minute`` of ``event_ts``, finalized at the deadline."""
    on_time = _filter_on_time(records, "event_ts", MINUTE, grace_seconds)
    return records.sparkSession.sql(
        _CLOSED_MINUTES_SQL,
        logs=on_time.select(*RECORD_FIELDS, "event_ts", "closes_at"),
    )


def _project_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse deliveries and select the columns ``live_traffic`` needs. Only rejected rows keep their payload."""
    reject_columns = [
        F.when(F.isnotnull("problem"), F.col(name)).alias(name)
        for name in ("timestamp_attr", "value")
    ]
    time_columns = (
        "publish_time",
        "message_ts",
        "timestamp",
        F.current_timestamp().alias("processed_at"),
    )
    return parse_messages(deliveries).select(
        "message_id", "user_id", "problem", *time_columns, *reject_columns
    )


def _count_batch_by_window(
    deliveries: DataFrame, window_seconds: int, grace_seconds: int
) -> DataFrame:
    """Count valid, on-time messages per window. The rest form a null-window row that only advances the watermark.

    The result is coalesced into one file, so the watermark never advances without the corresponding counts.
    """
    is_countable = F.isnull("problem") & is_on_time(
        "message_ts", window_seconds, grace_seconds
    )
    grouped = deliveries.groupBy(
        F.when(is_countable, window_end("message_ts", window_seconds)).alias(
            "window_end"
        )
    )
    return grouped.agg(
        F.count("*").alias("messages"), F.max("publish_time").alias("publish_time")
    ).coalesce(1)


def _filter_on_time(
    stream: DataFrame, time_col: str, window_seconds: int, grace_seconds: int
) -> DataFrame:
    on_time = stream.where(is_on_time(time_col, window_seconds, grace_seconds))
    return with_close_time(
        on_time, window_deadline(time_col, window_seconds, grace_seconds)
    )
