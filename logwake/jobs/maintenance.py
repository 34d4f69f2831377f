"""Compaction and retention jobs for the log table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwake.options import side_output_path, require_at_least, validate_locations
from logwake.schemas import RECORD_FIELDS
from logwake.sources.folders import materialised
from logwake.sources.tables import (
    collect_distinct_days,
    empty_days,
    finish_replacing,
    read_log_table,
    read_or_create_folder,
    read_table,
    replace_days,
    replace_table,
    with_log_day,
)

RETENTION_DAYS = 14

_COMPACTED_FILES_SCHEMA = "day string, file string, http_response bigint, pageviews bigint, total_bytes bigint"


def compact_logs(
    spark: SparkSession,
    *,
    table: str,
    source: str | None = None,
    since: date | None = None
) -> DataFrame:
    """Deduplicate the log table and compact each day partition into a few files.

    With ``source``, records are read from that typed table instead of from ``table`` itself. With ``since``,
    only that day and later ones are rewritten. A failure loses no records, even during the partition swap:
    ``read_log_table`` still returns them all, and the next job on the table completes the swap. Returns
    ``rows_before``, ``rows_after`` and ``total_bytes`` per day.
    """
    if source is None:
        validate_locations(table=table)
        finish_replacing(spark, table)
        records = read_log_table(spark, table)
    else:
        validate_locations(table=table, source=source)
        records = with_log_day(read_table(spark, source).select(*RECORD_FIELDS))
    day_filter = F.col("day").try_cast("date") >= since if since else F.lit(True)
    records = records.where(day_filter)

    before = materialised(records.groupBy("day").agg(F.count("*").alias("rows_before")))
    replace_days(records.distinct(), table)
    after = read_log_table(spark, table).where(day_filter).groupBy("day")
    return before.join(
        after.agg(
            F.count("*").alias("rows_after"), F.sum("num_bytes").alias("total_bytes")
        ),
        "day",
    )


def expire_logs(
    spark: SparkSession,
    *,
    table: str,
    summary_table: str,
    as_of: date,
    retention_days: int = RETENTION_DAYS
) -> None:
    """Replace records dated more than ``retention_days`` before ``as_of`` with totals per day and status.

    The totals contain no user, address or location. Records without an event time never expire, and retained
    partitions are not scanned.

    Totals are first recorded per data file in the folder ``<table>_folded``. This prevents double counting
    when an interrupted run is retried or late-arriving records are added.
    """
    file_totals_path = side_output_path(table, "folded")
    validate_locations(
        table=table, summary_table=summary_table, folded_files=file_totals_path
    )
    require_at_least(0, retention_days=retention_days)

    finish_replacing(spark, table)
    records = read_log_table(spark, table)
    expired = records.where(
        F.col("day").try_cast("date") < as_of - timedelta(retention_days)
    )
    file_totals = expired.groupBy(
        "day", F.col("_metadata.file_name").alias("file"), "http_response"
    ).agg(F.count("*").alias("pageviews"), F.sum("num_bytes").alias("total_bytes"))
    # Write all totals for a data file to a single output file so they are recorded atomically.
    new_totals = file_totals.join(
        read_or_create_folder(spark, file_totals_path, _COMPACTED_FILES_SCHEMA),
        ["day", "file"],
        "left_anti",
    )
    new_totals.repartition("day", "file").write.mode("append").parquet(file_totals_path)

    all_totals = read_or_create_folder(spark, file_totals_path, _COMPACTED_FILES_SCHEMA)
    summary = all_totals.groupBy(
        F.col("day").cast("date").alias("day"), "http_response"
    )
    replace_table(
        summary.agg(
            *(F.sum(name).alias(name) for name in ("pageviews", "total_bytes"))
        ),
        summary_table,
    )
    empty_days(spark, table, collect_distinct_days(expired))
