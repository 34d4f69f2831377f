"""End-to-end tests for the core batch jobs, from files to tables. The malformed lines are synthetic."""

import gzip
import os
from datetime import UTC, datetime

import pytest

from logwake.jobs import batch, intake
from logwake.jobs.intake import InvalidInputError
from logwake.operators.caching import cached
from logwake.operators.traffic import flatten_user_stats
from logwake.options import OptionError
from logwake.sources.tables import read_table
from logwake.sources.text_files import read_archive, read_lines, write_named_lines
from tests.comparing import collect_rows
from tests.samples import make_json_line, write_log_file

BOUNDARY_LINES = [
    make_json_line(
        user_id="u1", timestamp="2025-03-03T22:07:00.000000Z", num_bytes=150
    ),
    make_json_line(
        user_id="u1", timestamp="2025-03-03T22:07:40.214042Z", num_bytes=200
    ),
    make_json_line(
        user_id="u1", timestamp="2025-03-03T22:07:40.214043Z", num_bytes=151
    ),
    make_json_line(
        user_id="u2",
        timestamp="2025-03-03T14:07:59.999999-08:00",
        num_bytes=400,
        lat=None,
        lng=None,
    ),
    make_json_line(
        user_id="u2", timestamp="2025-03-03T22:08:00.000000Z", num_bytes=401
    ),
    make_json_line(
        user_id="u3", timestamp="2025-03-03T22:10:30.000000Z", num_bytes=150
    ),
]
INVALID_TIMESTAMP_LINE = make_json_line(user_id="u3", timestamp="unknown", num_bytes=-1)
LINES = [*BOUNDARY_LINES, INVALID_TIMESTAMP_LINE, "", " junk é "]


def timestamp_at_minute(minute: int) -> datetime:
    return datetime(2025, 3, 3, 22, minute, tzinfo=UTC)


@pytest.fixture
def files(tmp_path):
    write_log_file(tmp_path / "in" / "a.json", LINES[:4])
    return write_log_file(tmp_path / "in" / "b.json", LINES[4:])


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_archive_and_filter_is_idempotent(spark, files, out):
    for _ in range(2):
        batch.archive_and_filter(
            spark, input_path=files, archive=f"{out}/archive", table=f"{out}/table"
        )
    assert collect_rows(read_table(spark, f"{out}/table")) == [
        ("192.0.2.1", None, None, "2025-03-03T14:07:59.999999-08:00", 400),
        ("192.0.2.1", 1.5, -2.5, "2025-03-03T22:07:40.214043Z", 151),
    ]
    assert sorted(
        row.value for row in read_archive(spark, f"{out}/archive").collect()
    ) == sorted(LINES)
    assert collect_rows(read_table(spark, f"{out}/table_rejects")) == [
        ("b.json", "bad_syntax", " junk é "),
        ("b.json", "bad_time", INVALID_TIMESTAMP_LINE),
        ("b.json", "blank", ""),
    ]


def test_user_traffic_writes_nested_schema_and_ignores_timestamps(spark, files, out):
    batch.user_traffic(spark, input_path=files, table=out)
    stored_df = read_table(spark, out)
    assert stored_df.columns == ["key", "value"]
    assert collect_rows(flatten_user_stats(stored_df)) == [
        ("u1", 3, 501, 200, 150),
        ("u2", 2, 801, 401, 400),
        ("u3", 2, 149, 150, -1),
    ]


@pytest.mark.parametrize("job", [batch.minute_traffic, batch.minute_traffic_sql])
def test_minute_traffic_overwrites_catalog_table(spark, files, job):
    job(spark, input_path=f"{files}/b*.json", table="minutes")
    assert collect_rows(spark.table("minutes")) == [
        (1, timestamp_at_minute(8)),
        (1, timestamp_at_minute(10)),
    ]
    job(spark, input_path=files, table="minutes")
    assert collect_rows(spark.table("minutes")) == [
        (1, timestamp_at_minute(8)),
        (1, timestamp_at_minute(10)),
        (4, timestamp_at_minute(7)),
    ]
    assert spark.table("minutes_rejects").count() == 3


def test_custom_sql_can_reference_all_columns(spark, files, out):
    statement = "SELECT count(*) AS pageviews FROM {logs} WHERE lat IS NULL AND user_agent LIKE 'Agent%'"
    batch.minute_traffic_sql(spark, input_path=files, table=out, statement=statement)
    assert collect_rows(read_table(spark, out)) == [(1,)]


def test_loaded_and_rejected_counts_reconcile_for_gzip_input(spark, tmp_path, out):
    (tmp_path / "a.json.gz").write_bytes(gzip.compress("\r\n".join(LINES).encode()))
    batch.load_logs(spark, input_path=str(tmp_path / "a.json.gz"), table=out)
    loaded_df = read_table(spark, out)
    assert (loaded_df.count(), loaded_df.where("event_ts IS NULL").count()) == (7, 1)
    assert read_table(spark, f"{out}_rejects").count() == 2


def test_archive_preserves_non_utf8_bytes(spark, tmp_path, out):
    content = b"first\n\xff\xfe\x00\n\xef\xbb\xbfmarked\n\n"
    (tmp_path / "a.log").write_bytes(content)
    batch.archive_lines(spark, input_path=str(tmp_path / "a.log"), archive=out)
    archived = collect_rows(
        read_archive(spark, out).selectExpr("cast(value AS binary)")
    )
    assert archived == [(line,) for line in sorted(content.splitlines())]


def test_single_line_file_preserves_byte_order_mark(spark, tmp_path, out):
    bom_rows = [
        ("a", "\N{BYTE ORDER MARK}alone"),
        *[("b", "\N{BYTE ORDER MARK}")] * 2,
        ("b", "plain"),
    ]
    write_named_lines(
        spark.createDataFrame(bom_rows, "source_file string, value string"),
        f"{tmp_path}/in",
    )
    assert collect_rows(
        read_lines(spark, f"{tmp_path}/in").select("source_file", "value")
    ) == sorted(bom_rows)
    batch.archive_lines(spark, input_path=f"{tmp_path}/in", archive=out)
    assert collect_rows(read_archive(spark, out).select("value")) == sorted(
        (line,) for _, line in bom_rows
    )


def test_reads_subdirectories_and_preserves_output_when_no_files_match(
    spark, tmp_path, out
):
    outputs = {"archive": f"{out}/archive", "table": f"{out}/table"}
    write_log_file(tmp_path / "logs" / "2025-03-01" / "a.json", LINES)
    write_log_file(tmp_path / "logs" / "b.json", [make_json_line()])
    batch.archive_and_filter(spark, input_path=f"{tmp_path}/logs", **outputs)
    write_log_file(tmp_path / "bare" / "day" / "_SUCCESS", [])
    for path_without_files in ("bare", "missing", "logs/*.gz"):
        with pytest.raises(OptionError, match="no file"):
            batch.archive_and_filter(
                spark, input_path=f"{tmp_path}/{path_without_files}", **outputs
            )
    assert read_archive(spark, outputs["archive"]).count() == len(LINES) + 1

    batch.archive_and_filter(
        spark, input_path=write_log_file(tmp_path / "quiet" / "a.json", []), **outputs
    )
    assert read_archive(spark, outputs["archive"]).isEmpty()


def test_rejects_output_path_symlinked_to_input(spark, files, tmp_path):
    (tmp_path / "link").symlink_to(files)
    with pytest.raises(OptionError, match="overlap"):
        batch.archive_lines(spark, input_path=files, archive=f"{tmp_path}/link")


def test_jobs_cache_only_required_rows_and_columns(spark, files, out, monkeypatch):
    cache_calls = []

    def record_and_cache(df):
        cache_calls.append(
            (
                df.drop("source_file", "problem", "value").columns,
                df.where("problem IS NULL").count(),
            )
        )
        return cached(df)

    monkeypatch.setattr(intake, "cached", record_and_cache)
    batch.load_logs(spark, input_path=files, table=f"{out}/logs")
    batch.archive_and_filter(
        spark, input_path=files, archive=f"{out}/archive", table=f"{out}/filtered"
    )
    batch.minute_traffic_sql(spark, input_path=files, table=f"{out}/minutes")
    statement = (
        "SELECT max(num_bytes) AS largest FROM (SELECT ip, num_bytes FROM {logs})"
    )
    batch.minute_traffic_sql(
        spark, input_path=files, table=f"{out}/largest", statement=statement
    )
    assert cache_calls == [
        (["ip", "lat", "lng", "timestamp", "num_bytes"], 2),
        (["event_ts"], 6),
        (["num_bytes"], 6),
    ]
    assert collect_rows(read_table(spark, f"{out}/largest")) == [(401,)]


def test_reports_file_quality_and_quarantines_invalid_lines(spark, files, out):
    batch.check_log_files(spark, input_path=files, table=out)
    assert collect_rows(read_table(spark, out)) == [
        ("a.json", 4, 0, 0, 0, 0, 0, 4),
        ("b.json", 5, 1, 1, 0, 0, 1, 2),
    ]
    assert read_table(spark, f"{out}_quarantine").count() == 3


def test_strict_mode_fails_before_writing_table(spark, files, out):
    batch.minute_traffic(spark, input_path=f"{files}/a.json", table=out, strict=True)
    with pytest.raises(InvalidInputError, match="b.json"):
        batch.minute_traffic(spark, input_path=files, table=out, strict=True)
    assert collect_rows(read_table(spark, out)) == [(4, timestamp_at_minute(7))]


@pytest.mark.parametrize(
    "changed",
    [
        {"input_path": ""},
        {"table": " "},
        {"archive": "/data/in/"},
        {"archive": "/data"},
        {"table": "file:///data/archive/table"},
        {"input_path": "/data/*/*.json"},
        {"archive": "/data/other/../in"},
        {"input_path": "logs", "archive": os.path.abspath("logs")},
        {"input_path": "hdfs://NODE/a/./b", "archive": "hdfs:///a//b/c"},
        {"bytes_up_to": 150},
    ],
)
def test_validates_options_before_using_spark(changed):
    options = {
        "input_path": "/data/in",
        "archive": "/data/archive",
        "table": "/data/table",
    }
    with pytest.raises(OptionError):
        batch.archive_and_filter(None, **options | changed)
