"""Plans that run a single step of the core jobs so it can be inspected or benchmarked in isolation."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwake.operators import records, traffic
from logwake.operators.parsing import (
    filter_valid,
    parse_messages,
    parse_timed_records,
    validate_messages,
)
from logwake.plans.staging import stage_stored_messages, replay
from logwake.schemas import RECORD_FIELDS
from logwake.sources.dataset import log_lines, request_logs
from logwake.sources.folders import create_unique_folder
from logwake.sources.keyed_table import KeyedTable
from logwake.sources.tables import read_table, replace_table
from logwake.sources.text_files import read_lines, write_named_lines
from logwake.streaming.dead_letters import read_dead_letters
from logwake.streaming.ingest import collect_dead_letters
from logwake.streaming.late_traffic import count_open_windows, filter_within_lateness
from logwake.streaming.runner import await_all
from logwake.streaming.traffic import (
    count_closed_minutes_sql,
    count_closed_windows,
    live_traffic,
)


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log files as text and return each line with its source file name."""
    log_dir = f"{create_unique_folder(spark, 'log_files')}/files"
    write_named_lines(log_lines(spark, data_dir), log_dir)
    return read_lines(spark, log_dir).select("source_file", "value")


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a per-minute traffic table from the historical logs, overwrite it from the log files, and return it."""
    table = f"{create_unique_folder(spark, 'replace_table')}/table"
    replace_table(
        traffic.count_views_per_minute(
            records.filter_with_event_time(request_logs(spark, data_dir))
        ),
        table,
    )
    replace_table(
        traffic.count_views_per_minute(
            filter_valid(parse_timed_records(log_lines(spark, data_dir)))
        ),
        table,
    )
    return read_table(spark, table)


def drop_pii_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the user agent column from the historical logs."""
    return records.drop_personal_fields(request_logs(spark, data_dir))


def select_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the filtered table's columns from the historical logs."""
    return request_logs(spark, data_dir).select(*records.FILTERED_FIELDS)


def filter_bytes_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the historical logs to records with more than 150 and at most 400 bytes."""
    return records.filter_by_bytes_range(request_logs(spark, data_dir))


def filter_after_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log file records strictly after the filtered table's start timestamp."""
    return records.filter_after_timestamp(
        filter_valid(parse_timed_records(log_lines(spark, data_dir)))
    ).select(*RECORD_FIELDS)


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical logs with each record's timestamp parsed as its event time."""
    return records.with_event_time(request_logs(spark, data_dir))


def user_byte_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user request counts and byte statistics from the historical logs."""
    return traffic.aggregate_user_bytes(request_logs(spark, data_dir))


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical event with the bounds of its one-minute tumbling window."""
    events = records.filter_with_event_time(request_logs(spark, data_dir)).select(
        "user_id", "event_ts"
    )
    return traffic.with_window(events, "event_ts")


def count_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical page views per one-minute window, keeping the window start and end."""
    return traffic.count_per_window(
        records.filter_with_event_time(request_logs(spark, data_dir)), "event_ts"
    )


def label_window_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical page views per minute, labelled by window start as in the batch tables."""
    return traffic.label_windows(count_per_window(spark, data_dir), "window_start")


def label_window_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical page views per minute, labelled by window end as in the streaming tables."""
    return traffic.label_windows(count_per_window(spark, data_dir), "window_end")


def sql_tumble_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical page views per minute using Spark SQL."""
    return spark.sql(
        traffic.MINUTE_VIEWS_SQL,
        logs=records.filter_with_event_time(request_logs(spark, data_dir)),
    )


def append_stream_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stream's valid records to a table across a query restart, and return the table."""
    return _append_and_read_table(
        spark,
        data_dir,
        lambda messages: filter_valid(parse_messages(messages)).select(*RECORD_FIELDS),
    )


def emit_on_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each window's on-time count once, when the watermark closes the window."""
    return _append_and_read_table(
        spark,
        data_dir,
        lambda messages: count_closed_windows(
            filter_valid(validate_messages(messages))
        ),
    )


def sql_stream_tumble_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stream's on-time page views using Spark SQL, returning each minute with its count."""
    return _append_and_read_table(
        spark,
        data_dir,
        lambda messages: count_closed_minutes_sql(
            filter_valid(parse_timed_records(messages))
        ),
    )


def allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each window's running count, accepting late data for up to a day after its deadline."""
    table = KeyedTable(
        f"{create_unique_folder(spark, 'open_windows')}/table", ("window_end",)
    )
    for runner, topic in stage_stored_messages(spark, data_dir):
        totals = count_open_windows(
            filter_within_lateness(
                filter_valid(validate_messages(runner.messages(spark, topic)))
            )
        )
        await_all(
            [runner.with_window_state().on_change("totals", totals, table.upsert)]
        )
    return table.read(spark)


def processing_time_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full dead-letter records as flushed: each rejected message with its rejection reason."""
    output_dir = create_unique_folder(spark, "collect_dead_letters")
    replay(spark, data_dir, collect_dead_letters, dead_letters=output_dir)
    return read_dead_letters(spark, output_dir)


def fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages from a single stream that reach each sink of the live traffic job."""
    output_dir = create_unique_folder(spark, "live_traffic")
    traffic_table = f"{output_dir}/traffic"
    audit_table = f"{output_dir}/audit"
    dead_letter_dir = f"{output_dir}/rejects"
    replay(
        spark,
        data_dir,
        live_traffic,
        table=traffic_table,
        audit_table=audit_table,
        dead_letters=dead_letter_dir,
    )
    sink_counts = (
        read_table(spark, traffic_table)
        .select(F.lit("traffic").alias("output"), F.col("pageviews").alias("messages"))
        .union(read_table(spark, audit_table).select(F.lit("audit"), F.lit(1)))
        .union(
            read_dead_letters(spark, dead_letter_dir).select(
                F.lit("dead_letters"), F.lit(1)
            )
        )
    )
    return sink_counts.groupBy("output").agg(F.sum("messages").alias("messages"))


def _append_and_read_table(
    spark: SparkSession, data_dir: str, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    table = f"{create_unique_folder(spark, 'appended')}/table"
    for runner, topic in stage_stored_messages(spark, data_dir):
        await_all(
            [
                runner.with_window_state().append(
                    "step", step(runner.messages(spark, topic)), table
                )
            ]
        )
    return read_table(spark, table)
