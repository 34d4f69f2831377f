"""Tests of streaming job output after each batch of messages. Every deliver() call also restarts the job."""

import logging
import os
import time
from collections import Counter
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logwake.functions.times import DAY, HOUR
from logwake.options import OptionError
from logwake.session import session_settings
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
from logwake.streaming.progress import MessagesOutOfOrderError
from logwake.streaming.runner import StreamRunner, await_all
from tests.comparing import sort_rows, collect_rows
from tests.samples import (
    LiveJob,
    timestamp_at,
    make_delivery,
    create_dataframe,
    make_json_line,
    make_message,
    make_record,
)

YEAR = 365 * DAY

# Page view counting jobs, mapped to the extra output path options that each requires.
COUNTING_JOBS = {
    traffic.live_traffic: ["audit_table"],
    traffic.live_traffic_sql: [],
    late_traffic.late_traffic: ["dead_letters"],
}


def make_counting_job_runner(spark, base_dir: Path, job) -> LiveJob:
    return LiveJob(
        spark,
        base_dir,
        job,
        **{name: str(base_dir / name) for name in COUNTING_JOBS[job]},
    )


def test_window_is_appended_once_when_it_closes(spark, tmp_path):
    job = LiveJob(
        spark, tmp_path, traffic.live_traffic, audit_table=str(tmp_path / "audit")
    )
    future_message = make_message(YEAR, published=20)
    job.deliver(
        make_message(10),
        future_message,
        make_message(59.999, published=69.999),
        make_message(0, value="junk"),
    )
    assert collect_rows(read_table(spark, job.table)) == []

    job.deliver(
        make_message(0, published=69.999),
        make_message(30, published=70),
        make_message(75),
    )
    assert collect_rows(read_table(spark, job.table)) == [(3, timestamp_at(60))]

    job.lose_last_commit()
    job.run()
    job.close()
    assert collect_rows(read_table(spark, job.table)) == [
        (1, timestamp_at(120)),
        (1, timestamp_at(YEAR + 60)),
        (3, timestamp_at(60)),
    ]
    assert job.state_rows() == 0
    assert read_table(spark, str(tmp_path / "audit")).count() == 6
    assert read_dead_letters(spark, f"{job.table}_rejects").count() == 1


def test_sql_job_windows_by_payload_time_and_writes_to_catalog_table(spark, tmp_path):
    options = {
        "table": "live_minutes",
        "dead_letters": str(tmp_path / "dead"),
        "grace_seconds": 0,
    }
    job = LiveJob(spark, tmp_path, traffic.live_traffic_sql, **options)
    job.deliver(
        make_message(0) | {"timestamp_attr": None},
        make_message(60, lat=None),
        make_message(0, published=60),
    )
    job.close()
    assert collect_rows(spark.table("live_minutes")) == [(1,), (1,)]


def test_running_job_processes_new_messages_without_restart(spark, tmp_path):
    job = LiveJob(
        spark, tmp_path, traffic.live_traffic_sql, strict=True, with_minute=True
    )
    (query,) = job.job(
        spark,
        replace(job.runner, available_now=False, trigger_seconds=0),
        **job.options,
    )
    try:
        job.publish(make_message(0), make_message(100))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(read_table(spark, job.table)) == [(1, timestamp_at(0))]


def test_out_of_order_message_is_counted_within_disorder_seconds(spark, tmp_path):
    job = LiveJob(
        spark, tmp_path, traffic.live_traffic_sql, strict=True, with_minute=True
    )
    job.runner = replace(job.runner, disorder_seconds=200)
    job.deliver(make_message(0), make_message(200))
    job.deliver(make_message(1), make_message(1000))
    assert (2, timestamp_at(0)) in collect_rows(read_table(spark, job.table))


@pytest.mark.parametrize("counting", COUNTING_JOBS)
def test_job_fails_when_out_of_order_message_is_dropped(spark, tmp_path, counting):
    job = make_counting_job_runner(spark, tmp_path, counting)
    job.deliver(make_message(0), make_message(200))
    with pytest.raises(MessagesOutOfOrderError, match="raise disorder_seconds"):
        job.deliver(make_message(1), make_message(1000))


@pytest.mark.parametrize("counting", COUNTING_JOBS)
def test_end_of_input_closes_window_at_max_timestamp(spark, tmp_path, counting):
    job = make_counting_job_runner(spark, tmp_path, counting)
    max_timestamp = "9999-12-31T23:59:59-12:00"
    job.publish(
        make_message(0),
        make_message(1, timestamp=max_timestamp) | {"timestamp_attr": max_timestamp},
    )
    job.close()
    assert collect_rows(read_table(spark, job.table).select("pageviews")) == [
        (1,),
        (1,),
    ]


def test_topic_file_with_old_modification_time_is_read(spark, tmp_path):
    job = LiveJob(spark, tmp_path, ingest.land_topic)
    job.deliver(make_message(0))
    existing_files = set(job.topic.iterdir())
    job.publish(make_message(1))
    (new_file,) = set(job.topic.iterdir()) - existing_files
    os.utime(new_file, (time.time() - 30 * DAY,) * 2)
    job.run()
    assert read_table(spark, job.table).count() == 2


def test_live_traffic_parses_each_message_once_and_writes_to_catalog_tables(
    spark, tmp_path, capsys
):
    tables = {
        "table": "live_counts",
        "audit_table": "live_audit",
        "dead_letters": str(tmp_path / "dead"),
    }
    job = LiveJob(spark, tmp_path, traffic.live_traffic, **tables)
    job.deliver(make_message(0), make_message(1))
    assert read_table(spark, "live_audit").count() == 2
    job.deliver(make_message(100))
    for query in job.queries:
        query.explain()
    assert capsys.readouterr().out.count("from_json(StructField(user_id") == 1
    assert (
        collect_rows(read_table(spark, "live_counts")),
        spark.table("live_audit").count(),
    ) == ([(2, timestamp_at(60))], 3)


def test_strict_mode_fails_on_invalid_message(spark, tmp_path):
    job = LiveJob(
        spark,
        tmp_path,
        traffic.live_traffic,
        audit_table=str(tmp_path / "audit"),
        strict=True,
    )
    with pytest.raises(StreamingQueryException, match="no_message_time"):
        job.deliver(make_message(0), make_message(1) | {"timestamp_attr": "pending"})
    assert not any(query.isActive for query in job.queries)


def test_strict_mode_fails_on_invalid_message_excluded_from_counts(spark, tmp_path):
    job = LiveJob(spark, tmp_path, traffic.live_traffic_sql, strict=True)
    with pytest.raises(StreamingQueryException, match="bad_syntax"):
        job.deliver(make_message(0), make_message(1, value="junk"))


@pytest.mark.parametrize(
    "changed",
    [
        {"window_seconds": 0},
        {"grace_seconds": -1},
        {"lateness_days": 0.5},
        {"table": ""},
    ],
)
def test_options_are_validated_before_job_starts(spark, tmp_path, changed):
    job = LiveJob(
        spark,
        tmp_path,
        late_traffic.late_traffic,
        dead_letters=str(tmp_path / "dead"),
        **changed,
    )
    with pytest.raises(OptionError):
        job.run()
    with pytest.raises(OptionError):
        StreamRunner(checkpoint="")


def test_late_messages_append_running_totals_until_window_expires(spark, tmp_path):
    job = LiveJob(
        spark, tmp_path, late_traffic.late_traffic, dead_letters=str(tmp_path / "dead")
    )

    def collect_first_window_panes():
        panes = collect_rows(late_traffic.read_panes(spark, job.table))
        return [
            (pageviews, timing)
            for pageviews, window_end, timing in panes
            if window_end == timestamp_at(60)
        ]

    job.deliver(make_message(10), make_message(20), make_message(65))
    assert collect_first_window_panes() == []
    job.deliver(
        make_message(30, published=70),
        make_message(40, published=71),
        make_message(200),
    )
    assert collect_first_window_panes() == [(2, "on_time"), (4, "late")]

    job.lose_last_commit()
    job.run()
    job.deliver(
        make_message(5, published=DAY + 69.999),
        make_message(5, published=DAY + 70),
        make_message(2 * DAY),
    )
    job.deliver(make_message(3 * DAY))
    job.close()
    assert collect_first_window_panes() == [(2, "on_time"), (4, "late"), (5, "late")]
    assert job.state_rows() == 0


def test_single_late_message_immediately_appends_correction_to_catalog_table(
    spark, tmp_path
):
    job = LiveJob(
        spark,
        tmp_path,
        late_traffic.late_traffic,
        table="late_views",
        dead_letters=str(tmp_path / "dead"),
    )

    def list_checkpoint_dirs():
        return {
            path for path in Path(job.runner.checkpoint).rglob("*") if path.is_dir()
        }

    job.deliver(make_message(10), make_message(100))
    assert collect_rows(late_traffic.read_panes(spark, "late_views")) == [
        (1, timestamp_at(60), "on_time")
    ]
    initial_dirs = list_checkpoint_dirs()
    job.deliver(make_message(20, published=101))
    assert collect_rows(late_traffic.read_panes(spark, "late_views")) == [
        (1, timestamp_at(60), "on_time"),
        (2, timestamp_at(60), "late"),
    ]
    assert list_checkpoint_dirs() == initial_dirs


@pytest.mark.parametrize(
    "keeping", [quotas.quota_alerts, users.live_user_traffic, monitors.error_rate]
)
def test_upsert_jobs_reject_catalog_table_name(spark, tmp_path, keeping):
    with pytest.raises(OptionError, match="must be a folder"):
        LiveJob(spark, tmp_path, keeping, table="some_name").run()


def test_out_of_order_delivery_corrects_window_immediately_and_expired_delivery_is_stored(
    spark, tmp_path
):
    tables = {"table": "routed_counts", "expired_table": f"{tmp_path}/expired"}
    job = LiveJob(spark, tmp_path, late_deliveries.route_deliveries, **tables)

    def collect_first_window_panes():
        panes_df = read_table(spark, "routed_counts").where(
            F.col("window_end") == timestamp_at(60)
        )
        return collect_rows(panes_df.select("pageviews", "outcome", "overtaken"))

    # The malformed payload is synthetic; it still advances the watermark.
    job.deliver(
        make_delivery(make_message(5), received=70),
        make_delivery(make_message(70, value="junk"), received=70),
    )
    job.deliver(make_delivery(make_message(6), received=71))
    job.lose_last_commit()
    expired_delivery = make_delivery(
        make_message(7, published=DAY + 70), received=DAY + 71
    )
    job.deliver(
        make_delivery(make_message(8, published=DAY + 69.999), received=DAY + 70),
        expired_delivery,
    )
    assert collect_first_window_panes() == [
        (1, "on_time", None),
        (2, "corrected", True),
        (3, "corrected", False),
    ]
    assert collect_rows(
        read_table(spark, tables["expired_table"]).select(*expired_delivery)
    ) == [tuple(expired_delivery.values())]
    assert (
        spark.read.parquet(f"{job.runner.checkpoint}/carried/0")
        .where("window_end IS NOT NULL")
        .isEmpty()
    )


def test_corrected_totals_handle_duplicates_nulls_and_empty_batch(spark, tmp_path):
    job = LiveJob(
        spark,
        tmp_path,
        late_deliveries.route_deliveries,
        expired_table=f"{tmp_path}/expired",
    )
    # The malformed payload and the null fields are synthetic.
    initial_deliveries = [
        make_delivery(make_message(5), received=5),
        make_delivery(make_message(70, value="junk"), received=70),
    ]
    duplicate_deliveries = [make_delivery(make_message(6), received=71)] * 2
    deliveries_with_nulls = [
        make_delivery(make_message(7), received=72) | {name: None}
        for name in ("publish_time", "timestamp_attr", "value")
    ]
    job.deliver(
        *initial_deliveries,
        *duplicate_deliveries,
        *deliveries_with_nulls,
        make_delivery(make_message(-30), received=73),
    )
    job.deliver()
    job.deliver(make_delivery(make_message(8), received=80))
    panes_df = read_table(spark, job.table).select(
        "window_end", "pageviews", "outcome", "overtaken"
    )
    assert collect_rows(panes_df) == [
        (timestamp_at(0), 1, "corrected", True),
        (timestamp_at(60), 1, "on_time", None),
        (timestamp_at(60), 2, "corrected", True),
        (timestamp_at(60), 3, "corrected", True),
        (timestamp_at(60), 4, "corrected", None),
        (timestamp_at(60), 5, "corrected", True),
    ]


def test_pane_history_emits_running_total_per_message_in_large_batch(spark, tmp_path):
    job = LiveJob(spark, tmp_path, late_traffic.pane_history)
    job.deliver(
        *[make_message(0, published=100)] * 25_000, make_message(0, published=200)
    )
    job.close()
    assert collect_rows(late_traffic.read_panes(spark, job.table)) == [
        (n, timestamp_at(60), "late") for n in range(1, 25_002)
    ]


def test_dead_letters_round_trip_through_at_most_ten_files(spark, tmp_path):
    job = LiveJob(
        spark, tmp_path, ingest.parse_topic, dead_letters=str(tmp_path / "dead")
    )
    # Intentionally malformed payloads.
    invalid_messages = [
        make_message(0.000001, value=text)
        for text in ("", " a\r\nb\n", '"\\n"', "\N{BYTE ORDER MARK}é \0")
    ] * 10
    invalid_messages.append(make_message(1) | {"timestamp_attr": None})
    job.deliver(make_message(0, published=YEAR, timestamp="bad"), *invalid_messages)
    assert collect_rows(
        read_dead_letters(spark, str(tmp_path / "dead")).drop("problem")
    ) == sort_rows(tuple(message.values()) for message in invalid_messages)
    assert 1 <= len(list((tmp_path / "dead" / "deadletter").glob("*.txt"))) <= 10
    assert read_table(spark, job.table).count() == 1


def test_dead_letters_are_flushed_promptly_regardless_of_trigger_interval(
    spark, tmp_path
):
    job = LiveJob(spark, tmp_path, ingest.collect_dead_letters)
    hourly_runner = replace(job.runner, available_now=False, trigger_seconds=HOUR)
    (query,) = job.job(
        spark, hourly_runner, source=str(job.topic), dead_letters=str(tmp_path / "dead")
    )
    try:
        for expected_count in (1, 2):
            job.publish(make_message(0, value="junk"))
            deadline = time.monotonic() + 60
            while (
                sum(progress.numInputRows for progress in query.recentProgress)
                < expected_count
            ):
                assert time.monotonic() < deadline
                time.sleep(0.2)
    finally:
        query.stop()
    assert read_dead_letters(spark, str(tmp_path / "dead")).count() == 2


def test_audit_rows_preserve_processing_time_on_replay(spark, tmp_path):
    job = LiveJob(spark, tmp_path, ingest.audit_topic)
    start_time = datetime.now(UTC) - timedelta(milliseconds=1)
    job.deliver(make_message(1.234567), make_message(2, timestamp="bad"))
    ((user, event_time, processing_time),) = audit_rows = collect_rows(
        read_table(spark, job.table)
    )
    assert (user, event_time, processing_time.microsecond % 1000) == (
        "u1",
        timestamp_at(1.234),
        0,
    )
    assert start_time <= processing_time <= datetime.now(UTC)
    job.lose_last_commit()
    job.run()
    assert collect_rows(read_table(spark, job.table)) == audit_rows


@pytest.mark.parametrize(
    ("ages", "behind"), [((0, 0, DAY), False), ((0, HOUR, HOUR), True)]
)
def test_lag_monitor_warns_only_if_most_events_are_delayed(
    spark, tmp_path, caplog, ages, behind
):
    job = LiveJob(spark, tmp_path, ingest.audit_topic)
    job.deliver(
        *(make_message(time.time() - timestamp_at(0).timestamp() - age) for age in ages)
    )
    with caplog.at_level(logging.WARNING):
        await_all(
            monitors.processing_lag(
                spark, job.runner, audit_table=job.table, table=str(tmp_path / "lag")
            )
        )
    (lag_row,) = (
        monitors.processing_lag_table(str(tmp_path / "lag")).read(spark).collect()
    )
    assert (lag_row.events, lag_row.behind, "is behind" in caplog.text) == (
        3,
        behind,
        behind,
    )
    assert lag_row.max_lag_seconds == pytest.approx(max(ages), abs=120)


def test_lag_monitor_warns_when_audit_stream_stalls(spark, tmp_path, caplog):
    job = LiveJob(spark, tmp_path, ingest.audit_topic)
    job.deliver(make_message(time.time() - timestamp_at(0).timestamp() + HOUR))
    interval_runner = replace(job.runner, available_now=False, trigger_seconds=1)
    (query,) = monitors.processing_lag(
        spark,
        interval_runner,
        audit_table=job.table,
        table=f"{tmp_path}/lag",
        limit_seconds=2,
    )
    try:
        deadline = time.monotonic() + 60
        while "has stalled" not in caplog.text:
            assert time.monotonic() < deadline
            time.sleep(0.2)
    finally:
        query.stop()
    assert "is behind" not in caplog.text


def test_distinct_traffic_deduplicates_requests_and_evicts_state(spark, tmp_path):
    job = LiveJob(spark, tmp_path, monitors.distinct_traffic)
    message = make_message(0, lat=0.0)
    job.deliver(message, message, make_message(1))
    job.deliver(
        make_message(
            0, published=DAY, value=make_json_line(lat=-0.0, num_bytes="200", extra=1)
        ),
        make_message(2, published=DAY),
    )
    job.lose_last_commit()
    job.run()
    job.deliver(make_message(3, published=2 * DAY))
    job.close()
    assert collect_rows(monitors.distinct_traffic_table(job.table).read(spark)) == [
        (timestamp_at(0), 3)
    ]
    assert job.state_rows() == 0


def test_path_can_leave_and_reenter_top_paths(spark, tmp_path):
    job = LiveJob(spark, tmp_path, monitors.top_paths, places=2)

    def deliver_and_collect(*paths):
        job.deliver(*(make_message(0, path=path) for path in paths))
        return [
            row[2:]
            for row in collect_rows(monitors.top_paths_table(job.table).read(spark))
        ]

    assert deliver_and_collect("/b", "/a", "/c") == [("/a", 1), ("/b", 1)]
    assert deliver_and_collect("/c") == [("/c", 2), ("/a", 1)]
    assert deliver_and_collect("/b") == [("/b", 2), ("/c", 2)]


def test_user_statistics_are_updated_after_each_batch(spark, tmp_path):
    job = LiveJob(spark, tmp_path, users.live_user_traffic)
    table = users.live_user_traffic_table(job.table)
    job.deliver(make_message(0), make_message(1, user_id="u2"))
    assert collect_rows(table.read(spark)) == [
        ("u1", 1, 200, 200, 200, timestamp_at(0)),
        ("u2", 1, 200, 200, 200, timestamp_at(1)),
    ]
    job.deliver(make_message(-YEAR, published=5, num_bytes=-1))
    assert collect_rows(table.read(spark)) == [
        ("u1", 2, 199, 200, -1, timestamp_at(5)),
        ("u2", 1, 200, 200, 200, timestamp_at(1)),
    ]


def test_new_users_keeps_earliest_message_per_user(spark, tmp_path):
    create_dataframe(spark, [make_record(user_id="known")]).write.parquet(
        str(tmp_path / "history")
    )
    job = LiveJob(spark, tmp_path, users.new_users, history=str(tmp_path / "history"))
    first_message = make_message(0, ip="first")
    tied_message = make_message(0, ip="tied")
    later_message = make_message(1, ip="later")
    job.deliver(tied_message, make_message(0, user_id="known"))
    job.deliver(first_message, later_message)
    job.deliver(later_message)
    assert collect_rows(users.new_users_table(job.table).read(spark)) == [
        ("u1", timestamp_at(0), first_message["message_id"], "first")
    ]


def test_late_message_merges_two_sessions(spark, tmp_path):
    job = LiveJob(spark, tmp_path, users.live_sessions)
    job.deliver(
        make_message(0),
        make_message(3600),
        make_message(5400.001),
        make_message(DAY + 1800, user_id="u2"),
    )
    assert collect_rows(read_table(spark, job.table)) == []
    job.deliver(
        make_message(1800, published=DAY + 1800), make_message(DAY + 5402, user_id="u2")
    )
    assert collect_rows(read_table(spark, job.table)) == [
        ("u1", timestamp_at(0), timestamp_at(3600), 3, 600)
    ]
    job.close()
    assert (read_table(spark, job.table).count(), job.state_rows()) == (4, 0)


def test_error_recovery_waits_for_late_successes_and_writes_each_error_once(
    spark, tmp_path
):
    job = LiveJob(spark, tmp_path, recovery.error_recovery)
    errors = [
        make_message(seconds, http_response=503)
        for seconds in (3299.999, 3300, 3590, 3600)
    ]
    job.deliver(
        *errors,
        errors[0],
        make_message(3700),
        make_message(3400, path="/other"),
        make_message(3400, user_id="u2"),
    )
    assert collect_rows(recovery.read_recoveries(spark, job.table)) == []
    job.deliver(make_message(3600, published=3600 + DAY))
    job.close()
    assert collect_rows(
        recovery.read_recoveries(spark, job.table).select("failed_at", "recovered_at")
    ) == [
        (timestamp_at(3299.999), None),
        (timestamp_at(3300), timestamp_at(3600)),
        (timestamp_at(3590), timestamp_at(3600)),
        (timestamp_at(3600), timestamp_at(3700)),
    ]


def test_recovery_matching_spreads_skewed_key_across_partitions(spark):
    requests_df = spark.range(30_000).select(
        *(F.lit("-").alias(name) for name in ("user_id", "path", "closes_at")),
        F.timestamp_millis(2 * F.col("id")).alias("message_ts"),
        F.when(F.col("id") % 1000 < 999, F.col("id")).alias("error_id"),
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = recovery.match_errors_to_recoveries(requests_df, 300).withColumn(
            "task", F.spark_partition_id()
        )
        rows = matched_df.select(
            "message_id", F.unix_millis("recovered_at"), "task"
        ).collect()
    assert len(rows) == 29_970 and all(
        recovered_at_ms == 2 * (error_id // 1000 * 1000 + 999)
        for error_id, recovered_at_ms, _ in rows
    )
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values()) < len(rows) / 4
    )


def test_quota_alerts_count_out_of_order_message_without_rereading_earlier_hours(
    spark, tmp_path
):
    job = LiveJob(spark, tmp_path, quotas.quota_alerts, quota_bytes=400)
    job.deliver(make_message(10))
    job.deliver(make_message(11))
    job.deliver(make_message(7.5))
    assert collect_rows(quotas.quota_alerts_table(job.table).read(spark)) == [
        ("u1", date(2025, 3, 1), timestamp_at(11), 600)
    ]
    # Corrupt the ledger files so that the job fails if it reads them again.
    for ledger_file in Path(job.runner.checkpoint, "ledger").rglob("*.parquet"):
        ledger_file.write_bytes(b"unreadable")
    job.deliver(make_message(HOUR), make_message(HOUR, user_id="u2", num_bytes=401))
    assert collect_rows(quotas.quota_alerts_table(job.table).read(spark)) == [
        ("u1", date(2025, 3, 1), timestamp_at(11), 800),
        ("u2", date(2025, 3, 1), timestamp_at(HOUR), 401),
    ]


def test_late_message_updates_quota_alert_without_duplicating_it(spark, tmp_path):
    job = LiveJob(spark, tmp_path, quotas.quota_alerts, quota_bytes=400)

    def deliver_and_collect(*messages):
        job.deliver(*messages)
        return collect_rows(quotas.quota_alerts_table(job.table).read(spark))

    redelivered_message = make_message(HOUR)
    assert (
        deliver_and_collect(
            make_message(10), redelivered_message, make_message(20, num_bytes=-500)
        )
        == []
    )
    assert deliver_and_collect(
        redelivered_message, make_message(2 * HOUR, num_bytes=1)
    ) == [("u1", date(2025, 3, 1), timestamp_at(2 * HOUR), 401)]
    job.lose_last_commit()
    job.run()
    assert deliver_and_collect(make_message(0, published=3 * HOUR, num_bytes=201)) == [
        ("u1", date(2025, 3, 1), timestamp_at(10), 602)
    ]
    assert deliver_and_collect(make_message(4 * HOUR)) == [
        ("u1", date(2025, 3, 1), timestamp_at(10), 802)
    ]
