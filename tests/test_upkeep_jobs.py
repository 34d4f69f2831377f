"""Tests of jobs that modify stored tables. Each job must be crash-safe and idempotent."""

import os
import random
from dataclasses import replace
from datetime import date
from itertools import groupby
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logwake.functions.times import DAY
from logwake.jobs import addresses, batch, loading, maintenance, privacy
from logwake.operators.timelines import time_cuts
from logwake.options import OptionError
from logwake.plans import upkeep
from logwake.session import session_settings
from logwake.sources import tables
from logwake.sources.tables import (
    append_to_day_partitions,
    read_log_table,
    read_table,
    replace_days,
    with_log_day,
)
from logwake.sources.text_files import read_archive, write_archive
from logwake.streaming.ingest import land_topic, parse_topic
from logwake.streaming.traffic import live_traffic, live_traffic_sql
from tests.comparing import sort_rows, query_duckdb, collect_rows
from tests.samples import (
    LiveJob,
    timestamp_at,
    create_dataframe,
    make_json_line,
    make_message,
    make_record,
    write_log_file,
)


class SimulatedCrash(Exception):
    """Raised to simulate a crash in the middle of a job."""


def stop(*args, **kwargs):
    raise SimulatedCrash


def append_records(spark, table: str, records: list[dict]) -> None:
    append_to_day_partitions(with_log_day(create_dataframe(spark, records)), table)


def list_data_files(table: str, day: str) -> set[Path]:
    return set(Path(table, f"day={day}").glob("part-*"))


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


def test_each_file_is_loaded_once_regardless_of_modification_time(
    spark, tmp_path, table
):
    input_path = write_log_file(
        tmp_path / "in" / "a.json",
        [make_json_line(0), make_json_line(0), make_json_line(DAY), "junk"],
    )
    options = {
        "input_path": input_path,
        "table": table,
        "checkpoint": str(tmp_path / "checkpoint"),
    }
    loading.load_new_files(spark, **options)
    write_log_file(tmp_path / "in" / "late.json", [make_json_line(1)])
    os.utime(tmp_path / "in" / "late.json", (1e9, 1e9))
    for _ in range(2):
        loading.load_new_files(spark, **options)
    assert collect_rows(
        read_table(spark, table).groupBy("source_file", "event_day").count()
    ) == [
        ("a.json", date(2025, 3, 1), 2),
        ("a.json", date(2025, 3, 2), 1),
        ("late.json", date(2025, 3, 1), 1),
    ]
    assert collect_rows(read_table(spark, f"{table}_rejects")) == [
        ("a.json", "bad_syntax", "junk")
    ]


def test_merge_inserts_only_new_records(spark, tmp_path, table):
    append_records(
        spark,
        table,
        [
            make_record(lat=None),
            make_record(lat=None),
            make_record(timestamp="bad", lat=0.0),
        ],
    )
    duplicate_lines = [
        make_json_line(lat=None, num_bytes="200"),
        make_json_line(timestamp="bad", lat=-0.0),
    ]
    input_path = write_log_file(
        tmp_path / "in" / "a.json",
        [*duplicate_lines, make_json_line(5), make_json_line(5, extra=1)],
    )
    assert collect_rows(
        loading.merge_logs(spark, input_path=input_path, table=table)
    ) == [tuple(make_record(5).values())]
    assert loading.merge_logs(spark, input_path=input_path, table=table).isEmpty()
    assert read_log_table(spark, table).count() == 4


def test_merge_creates_missing_table(spark, tmp_path, table):
    loading.merge_logs(
        spark,
        input_path=write_log_file(
            tmp_path / "in" / "a.json", [make_json_line(), make_json_line()]
        ),
        table=table,
    )
    assert collect_rows(read_log_table(spark, table)) == [
        (*make_record().values(), "2025-03-01")
    ]


def test_user_totals_process_each_file_once_and_read_history_only_on_first_run(
    spark, tmp_path, table
):
    history_path = str(tmp_path / "history")
    create_dataframe(
        spark, [make_record(user_id="idle"), make_record(user_id="old")]
    ).write.parquet(history_path)
    options = {
        "input_path": str(tmp_path / "in"),
        "table": table,
        "checkpoint": str(tmp_path / "checkpoint"),
    }
    write_log_file(
        tmp_path / "in" / "a.json",
        [make_json_line(user_id="old", num_bytes=-1), make_json_line(user_id="new")],
    )
    loading.update_user_totals(spark, history=history_path, **options)
    write_log_file(
        tmp_path / "in" / "b.json", [make_json_line(user_id="new", num_bytes=5)]
    )
    for _ in range(2):
        loading.update_user_totals(spark, history=str(tmp_path / "gone"), **options)
    assert collect_rows(loading.user_totals_table(table).read(spark)) == [
        ("idle", 1, 200, 200, 200, "unchanged"),
        ("new", 2, 205, 200, 5, "inserted"),
        ("old", 2, 199, 200, -1, "updated"),
    ]


def test_late_record_splits_address_interval_and_duplicate_file_is_noop(
    spark, tmp_path, table
):
    history_records = [
        make_record(seconds, ip="b") for seconds in (-10, 10, 30, DAY)
    ] + [make_record(15, ip="-"), make_record(DAY, ip="c")]
    create_dataframe(spark, history_records).write.parquet(f"{tmp_path}/history")
    options = {
        "history": f"{tmp_path}/history",
        "table": table,
        "checkpoint": f"{tmp_path}/checkpoint",
    }
    for name in ("a.json", "copy.json"):
        input_path = write_log_file(
            tmp_path / "in" / name, [make_json_line(20, ip="a")]
        )
        addresses.update_address_history(spark, input_path=input_path, **options)
        assert collect_rows(read_table(spark, table)) == [
            ("u1", "a", timestamp_at(20), timestamp_at(30), timestamp_at(20)),
            ("u1", "b", timestamp_at(-10), timestamp_at(20), timestamp_at(10)),
            ("u1", "b", timestamp_at(30), None, timestamp_at(DAY)),
        ]


def test_address_intervals_are_merged_across_time_slices_days_and_runs(
    spark, tmp_path, table
):
    rng = random.Random(3)
    time_offsets = [
        day * DAY + step / 4 for day in (0, 1, 5) for step in range(-200, 200)
    ]
    users = rng.choices(["busy", "quiet", "rare"], [100, 10, 1], k=1500)
    events = [
        (user, rng.choice(time_offsets), rng.choice("abbbbbbc")) for user in users
    ]
    late_events = [event for event in events[1000:] if event[1] < DAY]
    events = events[:1000]
    create_dataframe(
        spark,
        [make_record(seconds, user_id=user, ip=ip) for user, seconds, ip in events],
    ).write.parquet(f"{tmp_path}/history")
    input_path = write_log_file(
        tmp_path / "in" / "a.json",
        [
            make_json_line(seconds, user_id=user, ip=ip)
            for user, seconds, ip in late_events
        ],
    )
    addresses.update_address_history(
        spark,
        history=f"{tmp_path}/history",
        input_path=input_path,
        table=table,
        checkpoint=f"{tmp_path}/checkpoint",
    )

    expected = []
    for user in set(users):
        min_ip_by_time = {
            timestamp_at(seconds): ip
            for event_user, seconds, ip in sorted(events + late_events, reverse=True)
            if event_user == user
        }
        intervals = [
            (ip, list(times))
            for ip, times in groupby(sorted(min_ip_by_time), min_ip_by_time.get)
        ]
        end_times = [times[0] for _, times in intervals[1:]] + [None]
        expected += [
            (user, ip, times[0], end_time, times[-1])
            for (ip, times), end_time in zip(intervals, end_times)
        ]
    assert collect_rows(read_table(spark, table)) == sort_rows(expected)


def test_time_slice_boundaries_use_affected_days_without_rereading_new_events(
    spark, tmp_path, table, monkeypatch
):
    input_counts = []

    def spy_time_cuts(df, time):
        source_files_df = spark.read.schema("user_id string").parquet(*df.inputFiles())
        input_counts.append({"rows": df.count(), "from_files": source_files_df.count()})
        return time_cuts(df, time)

    monkeypatch.setattr(addresses, "time_cuts", spy_time_cuts)
    create_dataframe(
        spark, [make_record(0), make_record(1), make_record(DAY)]
    ).write.parquet(f"{tmp_path}/history")
    input_path = write_log_file(
        tmp_path / "in" / "a.json", [make_json_line(2), make_json_line(3)]
    )
    addresses.update_address_history(
        spark,
        history=f"{tmp_path}/history",
        input_path=input_path,
        table=table,
        checkpoint=f"{tmp_path}/checkpoint",
    )
    assert input_counts == [{"rows": 3, "from_files": 0}, {"rows": 4, "from_files": 2}]


def test_address_history_ignores_nulls_duplicates_and_files_without_usable_records(
    spark, tmp_path, table
):
    history_records = [
        make_record(0),
        make_record(0),
        make_record(1, user_id="?"),
        make_record(2, ip="?"),
        make_record(timestamp="?", ip="b"),
    ]
    create_dataframe(spark, history_records).replace("?", None).write.parquet(
        f"{tmp_path}/history"
    )
    # These synthetic lines are intentionally unusable.
    input_path = write_log_file(
        tmp_path / "in" / "a.json", ["", "junk", make_json_line(3, ip="-")]
    )
    addresses.update_address_history(
        spark,
        history=f"{tmp_path}/history",
        input_path=input_path,
        table=table,
        checkpoint=f"{tmp_path}/checkpoint",
    )
    assert collect_rows(read_table(spark, table)) == [
        ("u1", "192.0.2.1", timestamp_at(0), None, timestamp_at(0))
    ]


def test_append_sorts_day_partitions_when_order_is_given(spark, table):
    df = with_log_day(
        create_dataframe(spark, [make_record(num_bytes=size) for size in (3, 1, 2)])
    )
    append_to_day_partitions(df, table, order=["num_bytes"])
    assert [row.num_bytes for row in read_log_table(spark, table).collect()] == [
        1,
        2,
        3,
    ]


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path, table):
    live_job = LiveJob(
        spark,
        tmp_path,
        live_traffic,
        table=str(tmp_path / "live"),
        audit_table=str(tmp_path / "audit"),
    )
    live_job.publish(*(make_message(day * DAY) for day in range(4)))
    live_job.close()
    input_path = write_log_file(
        tmp_path / "in" / "a.json",
        [make_json_line(0), make_json_line(DAY + 60), make_json_line(DAY + 61)],
    )
    options = {
        "first_day": date(2025, 3, 2),
        "last_day": date(2025, 3, 3),
        "live_table": live_job.table,
    }
    loading.backfill_minutes(spark, input_path=input_path, table=table, **options)
    files_before = list_data_files(table, "2025-03-01")
    loading.backfill_minutes(spark, input_path=input_path, table=table, **options)
    assert collect_rows(loading.read_minute_table(spark, table).drop("day")) == [
        (timestamp_at(0), 1, "stream"),
        (timestamp_at(DAY + 60), 2, "files"),
        (timestamp_at(3 * DAY), 1, "stream"),
    ]
    assert list_data_files(table, "2025-03-01") == files_before


def test_backfill_rejects_reversed_date_range():
    with pytest.raises(OptionError):
        loading.backfill_minutes(
            None, input_path="/a", table="/b", first_day=date.max, last_day=date.min
        )


def test_dead_letter_recovery_is_idempotent(spark, tmp_path):
    job = LiveJob(spark, tmp_path, parse_topic, dead_letters=str(tmp_path / "dead"))
    # Both payloads are intentionally malformed.
    wrapped_message = make_message(0, value=f"[{make_json_line()}]")
    truncated_message = make_message(0, value=make_json_line()[:20])
    job.deliver(
        wrapped_message,
        wrapped_message,
        truncated_message,
        make_message(0) | {"timestamp_attr": None},
    )
    recovered_table = str(tmp_path / "recovered")
    for _ in range(2):
        loading.recover_dead_letters(
            spark, dead_letters=str(tmp_path / "dead"), table=recovered_table
        )
    assert collect_rows(read_table(spark, recovered_table)) == [
        (wrapped_message["message_id"], "extracted", *make_record().values())
    ]
    assert collect_rows(read_table(spark, f"{recovered_table}_unrecovered")) == [
        tuple(truncated_message.values())
    ]


def test_landing_table_round_trips_through_republish(spark, tmp_path):
    landing_job = LiveJob(spark, tmp_path, land_topic)
    attributes = [None, "pending", "5", "2025-11-02T01:30:00.000001-03:30"]
    landing_job.deliver(
        *(
            make_message(0, value="a\nb") | {"timestamp_attr": attribute}
            for attribute in attributes
        )
    )
    loading.republish(
        spark, table=landing_job.table, topic=str(tmp_path / "republished")
    )
    replay_job = LiveJob(
        spark, tmp_path / "again", land_topic, source=str(tmp_path / "republished")
    )
    replay_job.run()
    assert collect_rows(read_table(spark, replay_job.table)) == collect_rows(
        read_table(spark, landing_job.table)
    )


def test_republished_topic_can_be_read_one_file_per_batch(spark, tmp_path):
    landing_job = LiveJob(spark, tmp_path, land_topic)
    for start in range(4):
        landing_job.publish(*(make_message(100 * i) for i in range(start, 40, 4)))
    landing_job.run()
    four_partition_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, four_partition_conf):
        loading.republish(
            spark, table=landing_job.table, topic=f"{tmp_path}/republished"
        )
    replay_job = LiveJob(
        spark,
        tmp_path / "again",
        live_traffic_sql,
        source=f"{tmp_path}/republished",
        strict=True,
    )
    replay_job.runner = replace(replay_job.runner, max_per_batch=1)
    replay_job.run()
    assert collect_rows(read_table(spark, replay_job.table)) == [(1,)] * 40
    assert replay_job.queries[0].lastProgress.batchId >= 4


def test_crash_during_partition_swap_loses_no_records(spark, table, monkeypatch):
    append_records(spark, table, [make_record(0), make_record(DAY)] * 2)

    def delete_partition_files_and_crash(spark, folder, file_format):
        if list(Path(folder).glob("_*/day=*")):
            for path in list_data_files(folder, "2025-03-01"):
                path.unlink()
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(tables, "finish_replacing", delete_partition_files_and_crash)
        maintenance.compact_logs(spark, table=table)
    assert collect_rows(read_log_table(spark, table).select("day")) == [
        ("2025-03-01",),
        ("2025-03-02",),
    ]

    append_records(spark, table, [make_record(1)])
    assert collect_rows(
        maintenance.compact_logs(spark, table=table).select("rows_after")
    ) == [(1,), (2,)]
    assert not list(Path(table).glob("_*/day=*"))


def test_merge_and_erasure_leave_shared_directory_empty(
    spark, tmp_path, table, monkeypatch
):
    lines = [
        make_json_line(http_request="DELETE /account HTTP/1.1"),
        make_json_line(user_id="b"),
    ]
    input_path = write_log_file(tmp_path / "in" / "a.json", lines)
    monkeypatch.setattr(
        "logwake.sources.folders.shared_root", lambda spark: f"{tmp_path}/shared"
    )
    batch.archive_lines(spark, input_path=input_path, archive=f"{tmp_path}/archive")
    loading.merge_logs(spark, input_path=input_path, table=table)
    privacy.erase_closed_accounts(
        spark,
        table=table,
        archive=f"{tmp_path}/archive",
        closed_accounts=f"{table}_ids",
    )
    assert not list(tmp_path.glob("shared/*"))
    assert {row.user_id for row in read_log_table(spark, table).collect()} == {"b"}


def test_compaction_skips_partitions_before_since_date(spark, table):
    append_records(spark, table, [make_record(0), make_record(DAY)] * 2)
    assert collect_rows(
        maintenance.compact_logs(spark, table=table, since=date(2025, 3, 2))
    ) == [("2025-03-02", 2, 1, 200)]
    assert read_log_table(spark, table).count() == 3


def test_in_place_compaction_deduplicates_and_writes_one_file_per_partition(
    spark, table
):
    for _ in range(3):
        append_records(
            spark,
            table,
            [make_record(lat=None), make_record(timestamp="bad", num_bytes=-1)],
        )
    assert collect_rows(maintenance.compact_logs(spark, table=table)) == [
        ("2025-03-01", 3, 1, 200),
        ("unknown", 3, 1, -1),
    ]
    assert collect_rows(maintenance.compact_logs(spark, table=table)) == [
        ("2025-03-01", 1, 1, 200),
        ("unknown", 1, 1, -1),
    ]
    assert len(list_data_files(table, "2025-03-01")) == 1


def test_failed_partition_overwrite_leaves_table_unchanged(spark, table):
    append_records(spark, table, [make_record(0), make_record(DAY, num_bytes=0)])
    logs_df = read_log_table(spark, table)
    rows_before = collect_rows(logs_df)
    with pytest.raises((PySparkException, Py4JJavaError)):
        replace_days(
            logs_df.where(F.assert_true(F.col("num_bytes") > 0).isNull()), table
        )
    assert collect_rows(read_log_table(spark, table)) == rows_before


def test_expiry_counts_each_record_once_despite_crash_and_late_arrivals(
    spark, tmp_path, table, monkeypatch
):
    retained_records = [make_record(0), make_record(timestamp="bad")]
    append_records(
        spark,
        table,
        [
            *retained_records,
            make_record(-1e-6),
            make_record(-1),
            make_record(-2 * DAY, http_response=404, num_bytes=-1),
        ],
    )
    options = {
        "table": table,
        "summary_table": str(tmp_path / "summary"),
        "as_of": date(2025, 3, 15),
    }
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(maintenance, "empty_days", stop)
        maintenance.expire_logs(spark, **options)
    maintenance.expire_logs(spark, **options)
    append_records(spark, table, [make_record(-1)])
    for _ in range(2):
        maintenance.expire_logs(spark, **options)
    assert collect_rows(read_table(spark, options["summary_table"])) == [
        (date(2025, 2, 27), 404, 1, -1),
        (date(2025, 2, 28), 200, 3, 600),
    ]
    assert collect_rows(read_log_table(spark, table).drop("day")) == collect_rows(
        create_dataframe(spark, retained_records)
    )


def test_erasure_resumes_after_crash_and_is_idempotent(
    spark, tmp_path, table, monkeypatch
):
    delete_request = {"http_request": "DELETE /account HTTP/1.1", "http_response": 204}
    forbidden_request = delete_request | {"http_response": 403}
    retained_records = [
        make_record(user_id="-", **delete_request),
        make_record(user_id="gone "),
        make_record(2 * DAY, **forbidden_request),
    ]
    append_records(
        spark,
        table,
        [
            *retained_records,
            make_record(user_id="gone"),
            make_record(DAY, user_id="gone", **delete_request),
        ],
    )
    files_before = list_data_files(table, "2025-03-03")
    # The second line is intentionally invalid, so it is not attributed to any user.
    retained_lines = [make_json_line(), make_json_line(user_id="gone", num_bytes="x")]
    input_path = write_log_file(
        tmp_path / "in" / "a.json",
        [
            *retained_lines,
            make_json_line(user_id="gone"),
            make_json_line(user_id="gone"),
        ],
    )
    options = {
        "table": table,
        "archive": str(tmp_path / "archive"),
        "closed_accounts": str(tmp_path / "closed"),
    }
    batch.archive_lines(spark, input_path=input_path, archive=options["archive"])

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(privacy, "replace_archive_days", stop)
        privacy.erase_closed_accounts(spark, **options)
    assert collect_rows(privacy.erase_closed_accounts(spark, **options)) == [
        ("gone", 0, 2)
    ]
    assert privacy.erase_closed_accounts(spark, **options).isEmpty()

    assert collect_rows(read_log_table(spark, table).drop("day")) == collect_rows(
        create_dataframe(spark, retained_records)
    )
    assert sorted(
        row.value for row in read_archive(spark, options["archive"]).collect()
    ) == sorted(retained_lines)
    assert list_data_files(table, "2025-03-03") == files_before


@pytest.mark.parametrize("marked", [False, True])
def test_erasure_rescans_archive_only_if_byte_order_mark_is_detected(
    spark, tmp_path, table, monkeypatch, marked
):
    append_records(spark, table, [make_record(http_request="DELETE /account HTTP/1.1")])
    # The malformed line is synthetic.
    lines = [
        make_json_line(),
        make_json_line(user_id="other"),
        "\N{BYTE ORDER MARK}" * marked + "junk",
    ]
    archive_rows = [
        {"source_file": "a", "file_time": timestamp_at(0), "value": line}
        for line in lines
    ]
    archive = str(tmp_path / "archive")
    write_archive(create_dataframe(spark, archive_rows, "log_lines"), archive)
    original_files = {path.name for path in list_data_files(archive, "2025-03-01")}
    scanned_files = set()
    original_count = type(spark.range(0)).count

    def spy_count(df):
        scanned_files.update(Path(path).name for path in df.inputFiles())
        return original_count(df)

    monkeypatch.setattr(type(spark.range(0)), "count", spy_count)
    privacy.erase_closed_accounts(
        spark, table=table, archive=archive, closed_accounts=f"{table}_closed"
    )
    assert bool(scanned_files & original_files) == marked
    assert read_archive(spark, archive).count() == 2


def test_erasure_retains_null_and_invalid_rows_and_does_not_overcount_duplicates(
    spark, tmp_path, table
):
    closure_record = make_record(
        user_id="gone", http_request="DELETE /account HTTP/1.1"
    )
    retained_records = [
        make_record(DAY, user_id="?", http_request=closure_record["http_request"]),
        make_record(http_request="?", timestamp="?"),
    ]
    logs_df = create_dataframe(
        spark,
        [
            *retained_records,
            closure_record,
            closure_record,
            make_record(DAY, user_id="listed"),
        ],
    ).replace("?", None)
    append_to_day_partitions(with_log_day(logs_df), table)
    # Synthetic invalid lines, which are not attributed to any user.
    retained_lines = [
        make_json_line(user_id="gone", ip=None),
        make_json_line(user_id=None),
        "",
        "junk",
        "junk",
    ]
    lines_by_time = {
        0: [*retained_lines, make_json_line(user_id="gone")],
        DAY: [make_json_line(user_id="listed")] * 2,
    }
    archive_rows = [
        {"source_file": "a", "file_time": timestamp_at(seconds), "value": line}
        for seconds in lines_by_time
        for line in lines_by_time[seconds]
    ]
    options = {
        "table": table,
        "archive": f"{tmp_path}/archive",
        "closed_accounts": f"{tmp_path}/closed",
    }
    write_archive(
        create_dataframe(spark, archive_rows, "log_lines"), options["archive"]
    )
    create_dataframe(spark, [make_record(user_id="listed")] * 2).select(
        "user_id"
    ).write.parquet(options["closed_accounts"])

    assert collect_rows(privacy.erase_closed_accounts(spark, **options)) == [
        ("gone", 2, 1),
        ("listed", 1, 2),
    ]
    assert collect_rows(read_log_table(spark, table).drop("day")) == collect_rows(
        create_dataframe(spark, retained_records).replace("?", None)
    )
    assert sorted(
        row.value for row in read_archive(spark, options["archive"]).collect()
    ) == sorted(retained_lines)


def test_erasure_fails_if_records_remain(spark, tmp_path, table, monkeypatch):
    append_records(
        spark,
        table,
        [
            make_record(user_id="other"),
            make_record(http_request="DELETE /account HTTP/1.1"),
        ],
    )
    archive = str(tmp_path / "archive")
    batch.archive_lines(
        spark,
        input_path=write_log_file(tmp_path / "in" / "a.json", [""]),
        archive=archive,
    )
    monkeypatch.setattr(privacy, "replace_days", lambda df, folder: None)
    with pytest.raises(privacy.ErasureError):
        privacy.erase_closed_accounts(
            spark,
            table=table,
            archive=archive,
            closed_accounts=str(tmp_path / "closed"),
        )


def test_erasure_rejects_missing_or_unpartitioned_archive(spark, tmp_path, table):
    append_records(spark, table, [make_record(http_request="DELETE /account HTTP/1.1")])
    for archive in (
        str(tmp_path / "missing"),
        write_log_file(tmp_path / "flat" / "a.json", [make_json_line()]),
    ):
        with pytest.raises(OptionError):
            privacy.erase_closed_accounts(
                spark, table=table, archive=archive, closed_accounts=f"{table}_closed"
            )
    assert read_log_table(spark, table).count() == 1


def test_export_preserves_all_rows_and_assigns_distinct_user_keys(spark, data_dir):
    export_df = upkeep.export_without_pii(spark, data_dir)
    assert export_df.columns == [
        "user_key",
        "lat_cell",
        "lng_cell",
        "timestamp",
        "path",
        "http_response",
        "num_bytes",
    ]
    grid_cells_sql = (
        "CASE WHEN @located THEN floor(lat) END, CASE WHEN @located THEN floor(lng) END"
    )
    expected = query_duckdb(
        data_dir,
        f"SELECT {grid_cells_sql}, timestamp, path, http_response, num_bytes FROM @requests",
    )
    assert collect_rows(export_df.drop("user_key")) == expected
    user_totals_df = (
        export_df.groupBy("user_key")
        .agg(F.count("*"), F.sum("num_bytes"))
        .drop("user_key")
    )
    assert collect_rows(user_totals_df) == query_duckdb(
        data_dir, "SELECT count(*), sum(num_bytes) FROM request_logs GROUP BY user_id"
    )


def test_sample_covers_all_records_for_ten_percent_of_users(spark, data_dir):
    all_user_totals = query_duckdb(
        data_dir,
        "SELECT user_id, count(*), sum(num_bytes) FROM request_logs GROUP BY user_id",
    )
    sample = collect_rows(upkeep.sample_user_logs(spark, data_dir))
    assert set(sample) <= set(all_user_totals)
    assert (
        abs(len(sample) - len(all_user_totals) / 10)
        <= 1.5 * len(all_user_totals) ** 0.5
    )
    assert collect_rows(upkeep.sample_user_logs(spark, data_dir)) == sample
