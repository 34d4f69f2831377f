"""Incremental load jobs that add new input to stored tables without reprocessing. All are safe to rerun."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from logwake.functions.times import MINUTE, add_seconds, utc_day
from logwake.jobs.intake import read_input_lines, usable_records
from logwake.operators.caching import cached
from logwake.operators.parsing import (
    filter_valid,
    parse_records,
    parse_timed_records,
    filter_invalid,
)
from logwake.operators.repairs import repair_messages
from logwake.operators.traffic import (
    USER_STATISTICS,
    count_views_per_minute,
    aggregate_user_bytes,
)
from logwake.options import OptionError, side_output_path, validate_locations
from logwake.schemas import MESSAGE_SCHEMA, RECORD_SCHEMA, RECORD_FIELDS
from logwake.sources.folders import exists, make_folder, partition_values
from logwake.sources.keyed_table import KeyedTable
from logwake.sources.replay import landed_to_messages, publish_in_order
from logwake.sources.tables import (
    append_to_day_partitions,
    collect_distinct_days,
    empty_days,
    list_partition_files,
    finish_replacing,
    read_log_table,
    read_or_create_folder,
    read_table,
    replace_days,
    replace_table,
    with_log_day,
)
from logwake.sources.text_files import stream_lines
from logwake.streaming.dead_letters import read_dead_letters
from logwake.streaming.runner import StreamRunner, await_all

LOADED_TABLE_SCHEMA = StructType(
    [
        *RECORD_SCHEMA,
        StructField("event_ts", TimestampType()),
        StructField("source_file", StringType()),
        StructField("event_day", DateType()),
    ]
)


def load_new_files(
    spark: SparkSession,
    *,
    input_path: str,
    table: str,
    checkpoint: str,
    rejects: str | None = None,
) -> None:
    """Append unprocessed log files to a typed table partitioned by ``event_day``.

    The checkpoint tracks processed files and a run's output is committed atomically, so an interrupted run can
    be retried without loading a file twice. Late-arriving data goes to the partition for its event day.
    """
    rejects = rejects or side_output_path(table, "rejects")
    validate_locations(
        input_path=input_path, table=table, checkpoint=checkpoint, rejects=rejects
    )
    runner = StreamRunner(checkpoint, available_now=True)
    parsed = parse_timed_records(stream_lines(spark, input_path))
    records = (
        filter_valid(parsed)
        .withColumn("event_day", utc_day("event_ts"))
        .select(*LOADED_TABLE_SCHEMA.names)
    )
    await_all(
        [
            runner.append("records", records, table, partition_by=["event_day"]),
            runner.append(
                "rejects",
                filter_invalid(parsed).select("source_file", "problem", "value"),
                rejects,
            ),
        ]
    )


def merge_logs(
    spark: SparkSession, *, input_path: str, table: str, rejects: str | None = None
) -> DataFrame:
    """Insert the distinct input records that are not already in the log table, and return them.

    Duplicates share a day, so only the day partitions present in the input are scanned. The result is
    read from the table's new files, so no copy of a record is stored anywhere else.
    """
    rejects = rejects or side_output_path(table, "rejects")
    validate_locations(input_path=input_path, table=table, rejects=rejects)
    parsed = with_log_day(parse_records(read_input_lines(spark, input_path)))
    with usable_records(parsed, [*RECORD_FIELDS, "day"], rejects) as incoming:
        finish_replacing(spark, make_folder(spark, table))
        days = collect_distinct_days(incoming)
        old_files = list_partition_files(spark, table, days)
        existing = read_log_table(spark, table).where(F.col("day").isin(days))
        # Aggregate instead of anti-joining: grouping is null-safe and removes duplicates before the shuffle.
        combined = incoming.withColumn("stored", F.lit(False)).unionByName(
            existing.withColumn("stored", F.lit(True))
        )
        deduplicated = combined.groupBy(*incoming.columns).agg(
            F.max("stored").alias("stored")
        )
        append_to_day_partitions(
            deduplicated.where(~F.col("stored")).drop("stored"), table
        )
    return spark.read.schema(RECORD_SCHEMA).parquet(
        *sorted(list_partition_files(spark, table, days) - old_files)
    )


def user_totals_table(path: str) -> KeyedTable:
    """Return the target table of ``update_user_totals``: ``user_id``, the four byte statistics and ``outcome``."""
    return KeyedTable(path, ("user_id",))


def update_user_totals(
    spark: SparkSession,
    *,
    history: str,
    input_path: str,
    table: str,
    checkpoint: str,
    rejects: str | None = None,
) -> None:
    """Upsert per-user byte statistics from unprocessed log files.

    The first run initialises the table from the typed ``history``, which is not read again. ``outcome`` indicates
    whether a user is 'unchanged' since then, was 'updated', or was 'inserted' from the files.
    """
    rejects = rejects or side_output_path(table, "rejects")
    validate_locations(
        history=history,
        input_path=input_path,
        table=table,
        checkpoint=checkpoint,
        rejects=rejects,
    )
    totals = user_totals_table(table)
    if not totals.exists(spark):
        totals.upsert(
            aggregate_user_bytes(
                read_table(spark, history), F.lit("unchanged").alias("outcome")
            ),
            version=0,
        )

    def upsert_batch(lines: DataFrame, batch_id: int) -> None:
        parsed = parse_records(lines)
        with usable_records(
            parsed, ["user_id", "num_bytes"], f"{rejects}/batch={batch_id}"
        ) as records:
            updates = aggregate_user_bytes(records)
            totals.upsert(
                _merge_user_totals(totals.before(batch_id + 1, like=updates), updates),
                batch_id + 1,
            )

    runner = StreamRunner(checkpoint, available_now=True)
    await_all([runner.on_final("files", stream_lines(spark, input_path), upsert_batch)])


def read_minute_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table of per-minute pageviews partitioned by day."""
    return spark.read.schema(
        "minute timestamp, pageviews bigint, origin string, day date"
    ).parquet(table)


def backfill_minutes(
    spark: SparkSession,
    *,
    input_path: str,
    table: str,
    first_day: date,
    last_day: date,
    live_table: str | None = None,
    rejects: str | None = None,
) -> None:
    """Overwrite an inclusive range of UTC days in a minute table with complete counts from the log files.

    Minutes in the range with no log lines are removed; other partitions are not rewritten. Each row's
    ``origin`` is 'files' or 'stream': a table that does not exist yet is first seeded from ``live_table``,
    the one-minute counts of ``streaming.traffic.live_traffic``.
    """
    rejects = rejects or side_output_path(table, "rejects")
    validate_locations(input_path=input_path, table=table, rejects=rejects)
    if last_day < first_day:
        raise OptionError(f"last_day ({last_day}) is before first_day ({first_day})")
    backfill_days = {
        str(first_day + timedelta(offset))
        for offset in range((last_day - first_day).days + 1)
    }

    lines = read_input_lines(spark, input_path)
    finish_replacing(spark, table)
    if live_table and not partition_values(spark, table, "day"):
        views_by_window_start = read_table(spark, live_table).withColumn(
            "minute", add_seconds("minute", -MINUTE)
        )
        _write_minute_table(views_by_window_start, "stream", table)

    parsed = parse_timed_records(lines).withColumn("day", utc_day("event_ts"))
    with usable_records(parsed, ["event_ts", "day"], rejects) as records:
        in_range = records.where(F.col("day").between(first_day, last_day))
        _write_minute_table(count_views_per_minute(in_range), "files", table)
        empty_days(
            spark, table, backfill_days.difference(collect_distinct_days(in_range))
        )


def recover_messages(messages: DataFrame, table: str, unrecovered: str) -> None:
    """Repair invalid messages and append the recovered records to ``table``, skipping message ids already there.

    Messages that cannot be repaired overwrite the ``unrecovered`` table. Valid messages are ignored.
    """
    spark = messages.sparkSession
    with cached(repair_messages(messages)) as repair_results:
        replace_table(
            filter_invalid(repair_results).select(*MESSAGE_SCHEMA.names), unrecovered
        )
        recovered = filter_valid(repair_results).select(
            "message_id", "repair", *RECORD_FIELDS
        )
        existing_ids = read_or_create_folder(spark, table, "message_id bigint")
        recovered.join(existing_ids, "message_id", "left_anti").hint(
            "rebalance"
        ).write.mode("append").parquet(table)


def recover_dead_letters(
    spark: SparkSession,
    *,
    dead_letters: str,
    table: str,
    unrecovered: str | None = None,
) -> None:
    """Recover records from dead-letter messages that were prefixed, wrapped, concatenated or double-encoded."""
    unrecovered = unrecovered or side_output_path(table, "unrecovered")
    validate_locations(dead_letters=dead_letters, table=table, unrecovered=unrecovered)
    recover_messages(read_dead_letters(spark, dead_letters), table, unrecovered)


def republish(spark: SparkSession, *, table: str, topic: str) -> None:
    """Copy a landing table into a new, closed topic folder that any streaming job can replay."""
    validate_locations(table=table, topic=topic)
    if exists(spark, topic):
        raise OptionError(f"{topic} exists already")
    publish_in_order(landed_to_messages(read_table(spark, table)), topic)


def _write_minute_table(views: DataFrame, origin: str, table: str) -> None:
    rows = views.select(
        "minute",
        "pageviews",
        F.lit(origin).alias("origin"),
        utc_day("minute").alias("day"),
    )
    replace_days(rows, table)


def _merge_user_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the merged totals for the users in ``updates``."""
    count_col, sum_col, max_col, min_col = USER_STATISTICS
    was_in_history = F.col("old.outcome") != "inserted"
    return (
        updates.alias("new")
        .join(existing.alias("old"), "user_id", "left")
        .select(
            "user_id",
            *(
                (F.col(f"new.{name}") + F.zeroifnull(f"old.{name}")).alias(name)
                for name in (count_col, sum_col)
            ),
            F.greatest(f"new.{max_col}", f"old.{max_col}").alias(max_col),
            F.least(f"new.{min_col}", f"old.{min_col}").alias(min_col),
            F.when(was_in_history, "updated").otherwise("inserted").alias("outcome"),
        )
    )
