"""Tests for the command-line interface."""

import pytest

from logwake.cli import JOBS, SECRET_VARIABLE, main
from logwake.sources.tables import read_table
from logwake.streaming.ingest import land_topic
from tests.comparing import collect_rows
from tests.samples import LiveJob, make_json_line, make_message, write_log_file


def run(command: str) -> None:
    main(command.split())


@pytest.mark.parametrize("job", JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(f"{job.__name__.replace('_', '-')} --help")
    assert exc_info.value.code == 0 and "--secret" not in capsys.readouterr().out


def test_batch_job_receives_typed_options(spark, tmp_path):
    input_path = write_log_file(
        tmp_path / "in" / "a.json",
        [
            make_json_line(0, num_bytes=7),
            make_json_line(1, num_bytes=8),
            make_json_line(2),
        ],
    )
    output_args = f"--archive {tmp_path}/archive --table {tmp_path}/table"
    filter_args = "--bytes-above 0 --bytes-up-to 9 --after 2025-03-01T00:00:00"
    run(f"archive-and-filter --input-path {input_path} {output_args} {filter_args}")
    assert collect_rows(read_table(spark, f"{tmp_path}/table").select("num_bytes")) == [
        (8,)
    ]


def test_streaming_job_supports_available_now_trigger(spark, tmp_path):
    job = LiveJob(spark, tmp_path, land_topic)
    job.publish(make_message(0), make_message(1))
    run(
        f"land-topic --source {job.topic} --table {job.table} --checkpoint {tmp_path}/checkpoint --available-now"
    )
    assert read_table(spark, job.table).count() == 2


def test_run_plan_prints_result_or_writes_table(spark, data_dir, tmp_path, capsys):
    run(f"run-plan --name user_byte_stats --data-dir {data_dir}")
    assert "TotalSumOfBytes" in capsys.readouterr().out
    run(
        f"run-plan --name user_byte_stats --data-dir {data_dir} --table {tmp_path}/table"
    )
    assert not read_table(spark, f"{tmp_path}/table").isEmpty()


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("user-traffic --input-path /in", "--table"),
        ("user-traffic --input-path /in --table /in/out", "must not overlap"),
        ("run-plan --name nothing --data-dir /in", "there is no plan"),
        ("export-for-analysts --source /in --table /out", SECRET_VARIABLE),
        ("run-plan --name export_without_pii --data-dir /in", SECRET_VARIABLE),
    ],
)
def test_invalid_options_exit_with_error_message(
    spark, capsys, monkeypatch, command, complaint
):
    monkeypatch.delenv(SECRET_VARIABLE, raising=False)
    with pytest.raises(SystemExit) as exc_info:
        run(command)
    assert exc_info.value.code == 2 and complaint in capsys.readouterr().err
