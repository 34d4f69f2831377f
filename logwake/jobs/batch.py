"""Core batch jobs that load raw log files into the archive, the typed table and the traffic tables.

``input_path`` is a file, directory or glob of text files with one JSON record per line. Directories are read
recursively, and a path with no files is an error. Each table is created or overwritten, so the jobs are
idempotent. Invalid lines are written to ``rejects`` (by default ``<table>_rejects``); with ``strict`` they
fail the run instead.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwake.jobs.intake import read_input_lines, write_rejects, usable_records
from logwake.operators.columns import find_required_columns
from logwake.operators.parsing import (
    filter_valid,
    parse_records,
    parse_timed_records,
    filter_invalid,
    validate,
)
from logwake.operators.records import (
    BYTES_ABOVE,
    BYTES_UP_TO,
    FILTER_AFTER,
    FILTERED_FIELDS,
    filter_records,
    passes_filter,
    with_event_time,
    drop_personal_fields,
)
from logwake.operators.traffic import (
    MINUTE_VIEWS_SQL,
    count_views_per_minute,
    nest_user_stats,
    aggregate_user_bytes,
)
from logwake.options import side_output_path, require_at_least, validate_locations
from logwake.reports.quality import summarize_file_quality
from logwake.schemas import RECORD_FIELDS
from logwake.sources.tables import read_table, replace_table
from logwake.sources.text_files import read_archive, write_archive


def archive_lines(spark: SparkSession, *, input_path: str, archive: str) -> None:
    """Copy every raw log line to the archive directory."""
    validate_locations(input_path=input_path, archive=archive)
    write_archive(read_input_lines(spark, input_path), archive)


def load_logs(
    spark: SparkSession,
    *,
    input_path: str,
    table: str,
    rejects: str | None = None,
    strict: bool = False,
) -> None:
    """Load the log files into a typed table with the nine record fields and ``event_ts``.

    Records with an unparseable timestamp are kept with a null ``event_ts``. The input is scanned twice, first only to
    find invalid lines, because caching every record for a second output would take a third of the input size.
    """
    rejects = rejects or side_output_path(table, "rejects")
    validate_locations(input_path=input_path, table=table, rejects=rejects)
    lines = read_input_lines(spark, input_path)
    write_rejects(validate(lines), rejects, strict)
    replace_table(
        with_event_time(filter_valid(parse_records(lines)).select(*RECORD_FIELDS)),
        table,
    )


def archive_and_filter(
    spark: SparkSession,
    *,
    input_path: str,
    archive: str,
    table: str,
    bytes_above: int = BYTES_ABOVE,
    bytes_up_to: int = BYTES_UP_TO,
    after: datetime = FILTER_AFTER,
    rejects: str | None = None,
    strict: bool = False,
) -> None:
    """Archive every line and write a narrow table filtered by response size and event time.

    The table contains records with ``bytes_above < num_bytes <= bytes_up_to`` and an event time strictly
    later than ``after``. The user, request, user agent and status columns are dropped.
    """
    rejects = rejects or side_output_path(table, "rejects")
    validate_locations(
        input_path=input_path, archive=archive, table=table, rejects=rejects
    )
    require_at_least(bytes_above + 1, bytes_up_to=bytes_up_to)
    lines = read_input_lines(spark, input_path)
    parsed = drop_personal_fields(parse_timed_records(lines))
    filter_condition = passes_filter(bytes_above, bytes_up_to, after)
    with usable_records(
        parsed, FILTERED_FIELDS, rejects, strict, filter_condition
    ) as records:
        write_archive(lines, archive)
        replace_table(records, table)


def user_traffic(
    spark: SparkSession,
    *,
    input_path: str,
    table: str,
    rejects: str | None = None,
    strict: bool = False,
) -> None:
    """Write each user's request count and byte statistics, nested as ``key`` and ``value``."""
    rejects = rejects or side_output_path(table, "rejects")
    validate_locations(input_path=input_path, table=table, rejects=rejects)
    parsed = parse_records(read_input_lines(spark, input_path))
    with usable_records(parsed, ["user_id", "num_bytes"], rejects, strict) as records:
        replace_table(nest_user_stats(aggregate_user_bytes(records)), table)


def minute_traffic(
    spark: SparkSession,
    *,
    input_path: str,
    table: str,
    rejects: str | None = None,
    strict: bool = False,
) -> None:
    """Write page view counts per one-minute event-time window, keyed by window start."""
    rejects = rejects or side_output_path(table, "rejects")
    validate_locations(input_path=input_path, table=table, rejects=rejects)
    parsed = parse_timed_records(read_input_lines(spark, input_path))
    with usable_records(parsed, ["event_ts"], rejects, strict) as records:
        replace_table(count_views_per_minute(records), table)


def minute_traffic_sql(
    spark: SparkSession,
    *,
    input_path: str,
    table: str,
    statement: str = MINUTE_VIEWS_SQL,
    rejects: str | None = None,
    strict: bool = False,
) -> None:
    """Write page view counts per minute, computed by a SQL statement.

    The statement queries ``{logs}``, which has the nine record fields and ``event_ts``. Unused columns are pruned.
    """
    rejects = rejects or side_output_path(table, "rejects")
    validate_locations(input_path=input_path, table=table, rejects=rejects)
    parsed = parse_timed_records(read_input_lines(spark, input_path))
    logs_df = parsed.select(*RECORD_FIELDS, "event_ts")
    required_columns = find_required_columns(
        lambda logs: spark.sql(statement, logs=logs), logs_df
    )
    # A statement may reference a column it never uses, so replace pruned columns with typed nulls.
    null_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in logs_df.dtypes
        if name not in required_columns
    }
    with usable_records(parsed, required_columns, rejects, strict) as records:
        replace_table(
            spark.sql(
                statement,
                logs=records.withColumns(null_columns).select(*logs_df.columns),
            ),
            table,
        )


def all_batch_outputs(
    spark: SparkSession,
    *,
    input_path: str,
    archive: str,
    filtered_table: str,
    user_table: str,
    minute_table: str,
    rejects: str,
    strict: bool = False,
) -> DataFrame:
    """Write the archive and the filtered, user and minute tables, listing and parsing the input only once.

    Returns control totals computed from the written data: one row per ``output`` with its ``row_count`` and a
    ``total`` of bytes or page views.
    """
    validate_locations(
        input_path=input_path,
        archive=archive,
        filtered_table=filtered_table,
        user_table=user_table,
        minute_table=minute_table,
        rejects=rejects,
    )
    lines = read_input_lines(spark, input_path)
    parsed = with_event_time(parse_records(lines))
    with usable_records(
        parsed, ["user_id", *FILTERED_FIELDS, "event_ts"], rejects, strict
    ) as records:
        write_archive(lines, archive)
        replace_table(filter_records(records), filtered_table)
        replace_table(nest_user_stats(aggregate_user_bytes(records)), user_table)
        replace_table(count_views_per_minute(records), minute_table)

    return (
        _control_totals(
            "archive", read_archive(spark, archive), F.octet_length("value")
        )
        .union(
            _control_totals(
                "filtered", read_table(spark, filtered_table), F.col("num_bytes")
            )
        )
        .union(
            _control_totals(
                "user_traffic",
                read_table(spark, user_table),
                F.col("value.TotalSumOfBytes"),
            )
        )
        .union(
            _control_totals(
                "minute_traffic", read_table(spark, minute_table), F.col("pageviews")
            )
        )
    )


def check_log_files(
    spark: SparkSession, *, input_path: str, table: str, quarantine: str | None = None
) -> None:
    """Count valid and invalid lines per file, writing invalid ones to ``quarantine`` with their file and reason."""
    quarantine = quarantine or side_output_path(table, "quarantine")
    validate_locations(input_path=input_path, quarantine=quarantine, table=table)
    replace_table(
        quarantine_lines(read_input_lines(spark, input_path), quarantine), table
    )


def quarantine_lines(lines: DataFrame, quarantine: str) -> DataFrame:
    """Overwrite the quarantine table with the invalid lines and return the counts per file."""
    invalid_df = filter_invalid(parse_timed_records(lines)).select(
        "source_file", "problem", "value"
    )
    replace_table(invalid_df.hint("rebalance"), quarantine)
    return summarize_file_quality(lines, read_table(lines.sparkSession, quarantine))


def _control_totals(output_name: str, df: DataFrame, measure: Column) -> DataFrame:
    total = F.coalesce(F.sum(measure), F.lit(0))
    return df.agg(
        F.lit(output_name).alias("output"),
        F.count("*").alias("row_count"),
        total.alias("total"),
    )
