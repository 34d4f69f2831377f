"""Plans that replay the data directory's messages through the streaming jobs in arrival order."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logwake.plans.staging import stage_stored_messages, stage_messages, replay
from logwake.sources.dataset import history_path, message_deliveries
from logwake.sources.folders import make_folder, create_unique_folder
from logwake.sources.tables import read_table
from logwake.streaming import (
    ingest,
    late_deliveries,
    late_traffic,
    monitors,
    quotas,
    recovery,
    traffic,
    users,
)
from logwake.streaming.dead_letters import read_dead_letters
from logwake.streaming.runner import await_all


def job_stream_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write streaming page views and the audit table; return the page views, labelled by window end."""
    output_dir = create_unique_folder(spark, "live_traffic")
    replay(
        spark,
        data_dir,
        traffic.live_traffic,
        table=f"{output_dir}/traffic",
        audit_table=f"{output_dir}/audit",
    )
    return read_table(spark, f"{output_dir}/traffic")


def job_stream_traffic_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the streaming page views per minute, computed with Spark SQL."""
    return read_table(
        spark, _replay_to_table(spark, data_dir, traffic.live_traffic_sql)
    )


def job_stream_late_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dead letters and streaming page views corrected for late data; return each window's latest total."""
    output_dir = create_unique_folder(spark, "late_traffic")
    replay(
        spark,
        data_dir,
        late_traffic.late_traffic,
        table=f"{output_dir}/panes",
        dead_letters=f"{output_dir}/rejects",
    )
    return late_traffic.get_latest_totals(
        late_traffic.read_panes(spark, f"{output_dir}/panes")
    )


def accumulating_late_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's full history: its on-time count and one corrected total per late message."""
    return late_traffic.read_panes(
        spark, _replay_to_table(spark, data_dir, late_traffic.pane_history)
    )


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every raw delivery with its message time, and return the landing table."""
    return read_table(spark, _replay_to_table(spark, data_dir, ingest.land_topic))


def split_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each message to a typed table or the dead-letter directory, and return the typed table."""
    output_dir = create_unique_folder(spark, "parse_topic")
    replay(
        spark,
        data_dir,
        ingest.parse_topic,
        table=f"{output_dir}/records",
        dead_letters=f"{output_dir}/rejects",
    )
    return read_table(spark, f"{output_dir}/records")


def write_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected messages to a dead-letter directory, then read back and return their payloads."""
    output_dir = create_unique_folder(spark, "collect_dead_letters")
    replay(spark, data_dir, ingest.collect_dead_letters, dead_letters=output_dir)
    return read_dead_letters(spark, output_dir).select("value")


def stamp_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit table: each event's user, event time and processing time."""
    return read_table(spark, _replay_to_table(spark, data_dir, ingest.audit_topic))


def route_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update window counts in a catalog table from out-of-order deliveries; return each late delivery's outcome."""
    output_dir = create_unique_folder(spark, "route_deliveries")
    table_name = f"window_counts_{uuid.uuid4().hex}"
    spark.catalog.createTable(
        table_name,
        make_folder(spark, f"{output_dir}/counts"),
        "parquet",
        late_deliveries.PANE_SCHEMA,
    )
    tables = {"table": table_name, "expired_table": f"{output_dir}/expired"}
    for runner, source in stage_messages(
        message_deliveries(spark, data_dir), "received_at"
    ):
        await_all(
            late_deliveries.route_deliveries(spark, runner, source=source, **tables)
        )
    return late_deliveries.read_late_deliveries(spark, **tables)


def live_processing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate and monitor the audit table, and return the lag per minute. Expect high lag for replayed data."""
    output_dir = create_unique_folder(spark, "processing_lag")
    for runner, topic in stage_stored_messages(spark, data_dir):
        await_all(
            ingest.audit_topic(spark, runner, source=topic, table=f"{output_dir}/audit")
        )
        await_all(
            monitors.processing_lag(
                spark,
                runner,
                audit_table=f"{output_dir}/audit",
                table=f"{output_dir}/lag",
            )
        )
    return monitors.processing_lag_table(f"{output_dir}/lag").read(spark)


def stream_dedup_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming page views per minute after deduplicating requests."""
    return monitors.distinct_traffic_table(
        _replay_to_table(spark, data_dir, monitors.distinct_traffic)
    ).read(spark)


def stream_sliding_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the server error rate over a five-minute window that slides every minute."""
    return monitors.error_rate_table(
        _replay_to_table(spark, data_dir, monitors.error_rate)
    ).read(spark)


def stream_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested paths per hour."""
    return monitors.top_paths_table(
        _replay_to_table(spark, data_dir, monitors.top_paths)
    ).read(spark)


def stream_approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page views and approximate distinct user count per hour."""
    return monitors.hourly_users_table(
        _replay_to_table(spark, data_dir, monitors.hourly_users)
    ).read(spark)


def stream_dead_letter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message rejection rate per ten-minute window of publish time."""
    return read_table(
        spark, _replay_to_table(spark, data_dir, monitors.dead_letter_rate)
    )


def stream_user_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the byte statistics per user, updated incrementally from the stream."""
    return users.live_user_traffic_table(
        _replay_to_table(spark, data_dir, users.live_user_traffic)
    ).read(spark)


def stream_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first message from each user who is absent from the historical data."""
    table_path = _replay_to_table(
        spark, data_dir, users.new_users, history=history_path(data_dir)
    )
    return users.new_users_table(table_path).read(spark)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions built from the stream, including late messages."""
    return read_table(spark, _replay_to_table(spark, data_dir, users.live_sessions))


def stream_error_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server error with the same user's next successful request for that path."""
    return recovery.read_recoveries(
        spark, _replay_to_table(spark, data_dir, recovery.error_recovery)
    )


def stream_byte_quota_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each user and day on which the byte quota was exceeded."""
    return quotas.quota_alerts_table(
        _replay_to_table(spark, data_dir, quotas.quota_alerts)
    ).read(spark)


def _replay_to_table(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., list[StreamingQuery]],
    **options: str,
) -> str:
    table_path = f"{create_unique_folder(spark, job.__name__)}/table"
    replay(spark, data_dir, job, table=table_path, **options)
    return table_path
