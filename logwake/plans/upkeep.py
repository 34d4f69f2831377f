"""Plans that load, maintain or export stored tables. They operate on copies of the data directory's tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwake.jobs import addresses, loading, maintenance, privacy
from logwake.operators.parsing import filter_valid, validate_messages
from logwake.operators.traffic import count_per_window, is_on_time, label_windows
from logwake.plans.staging import log_files, log_table
from logwake.sources.dataset import history_path, log_lines, log_messages
from logwake.sources.folders import materialised, create_unique_folder, scratch_folder
from logwake.sources.replay import land_log_files
from logwake.sources.tables import read_table, replace_table
from logwake.sources.text_files import write_archive

log = logging.getLogger(__name__)

# This secret is public, so pseudonyms derived from it offer no protection. It only makes trial runs reproducible.
TRIAL_SECRET = "for trial runs only"


def incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load log files incrementally over several runs and return record and byte totals per file and event day."""
    table = f"{create_unique_folder(spark, 'load_new_files')}/table"
    with scratch_folder(spark) as scratch_dir:
        landing_dir = f"{scratch_dir}/inbox"
        checkpoint_dir = f"{scratch_dir}/checkpoint"
        for _ in land_log_files(log_lines(spark, data_dir), landing_dir):
            loading.load_new_files(
                spark, input_path=landing_dir, table=table, checkpoint=checkpoint_dir
            )
    loaded_records = spark.read.schema(loading.LOADED_TABLE_SCHEMA).parquet(table)
    return _aggregate_records_and_bytes(loaded_records, "source_file", "event_day")


def merge_new_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log files into the historical logs and return the newly inserted records."""
    with log_table(spark, data_dir) as table, log_files(spark, data_dir) as log_dir:
        # The temporary table is deleted on exit, so materialise the result in a separate directory.
        return materialised(
            loading.merge_logs(spark, input_path=log_dir, table=table),
            create_unique_folder(spark, "merge_logs"),
        )


def upsert_user_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user byte statistics, seeded from the historical logs and upserted as log files arrive."""
    table = f"{create_unique_folder(spark, 'update_user_totals')}/table"
    with scratch_folder(spark) as scratch_dir:
        landing_dir = f"{scratch_dir}/inbox"
        checkpoint_dir = f"{scratch_dir}/checkpoint"
        for _ in land_log_files(log_lines(spark, data_dir), landing_dir):
            loading.update_user_totals(
                spark,
                history=history_path(data_dir),
                input_path=landing_dir,
                table=table,
                checkpoint=checkpoint_dir,
            )
    return loading.user_totals_table(table).read(spark)


def user_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's IP address history, seeded from the historical logs and updated as log files arrive."""
    table = f"{create_unique_folder(spark, 'update_address_history')}/table"
    with scratch_folder(spark) as scratch_dir:
        landing_dir = f"{scratch_dir}/inbox"
        checkpoint_dir = f"{scratch_dir}/checkpoint"
        for _ in land_log_files(log_lines(spark, data_dir), landing_dir):
            addresses.update_address_history(
                spark,
                history=history_path(data_dir),
                input_path=landing_dir,
                table=table,
                checkpoint=checkpoint_dir,
            )
    return read_table(spark, table)


def backfill_minute_traffic(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 2),
    last_day: date = date(2025, 3, 5),
) -> DataFrame:
    """Write the stream's on-time counts, backfill a date range from the log files, and return the table."""
    output_dir = create_unique_folder(spark, "backfill_minutes")
    live_table = f"{output_dir}/live"
    table = f"{output_dir}/table"
    on_time_messages = filter_valid(
        validate_messages(log_messages(spark, data_dir))
    ).where(is_on_time("message_ts"))
    replace_table(
        label_windows(count_per_window(on_time_messages, "message_ts"), "window_end"),
        live_table,
    )
    with log_files(spark, data_dir) as log_dir:
        loading.backfill_minutes(
            spark,
            input_path=log_dir,
            table=table,
            first_day=first_day,
            last_day=last_day,
            live_table=live_table,
        )
    return loading.read_minute_table(spark, table).drop("day")


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the invalid messages where possible and return the recovered records."""
    output_dir = create_unique_folder(spark, "recover_messages")
    loading.recover_messages(
        log_messages(spark, data_dir),
        f"{output_dir}/recovered",
        f"{output_dir}/unrecovered",
    )
    return read_table(spark, f"{output_dir}/recovered")


def compact_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact the historical logs by day, and return daily row counts before and after."""
    table = f"{create_unique_folder(spark, 'compact_logs')}/table"
    return maintenance.compact_logs(spark, source=history_path(data_dir), table=table)


def expire_old_logs(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 3, 1)
) -> DataFrame:
    """Expire old records from the historical logs and return the daily totals that replace them."""
    summary_table = f"{create_unique_folder(spark, 'expire_logs')}/summary"
    with log_table(spark, data_dir) as table:
        maintenance.expire_logs(
            spark, table=table, summary_table=summary_table, as_of=as_of
        )
    return read_table(spark, summary_table)


def export_without_pii(
    spark: SparkSession, data_dir: str, secret: str = TRIAL_SECRET
) -> DataFrame:
    """Export the historical logs for analysts and return the export. The default ``secret`` is for trial runs only."""
    table = f"{create_unique_folder(spark, 'export_for_analysts')}/table"
    if secret == TRIAL_SECRET:
        log.warning("no secret was given, so anyone can undo this export's pseudonyms")
    privacy.export_for_analysts(
        spark, source=history_path(data_dir), table=table, secret=secret
    )
    return read_table(spark, table)


def sample_user_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records for a 10% sample of users to a table, and return record and byte totals per user."""
    table = f"{create_unique_folder(spark, 'sample_users')}/table"
    privacy.sample_users(spark, source=history_path(data_dir), table=table)
    return _aggregate_records_and_bytes(read_table(spark, table), "user_id")


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts from the historical logs and the raw archive, and return a per-user deletion summary."""
    with log_table(spark, data_dir) as table, scratch_folder(spark) as scratch_dir:
        write_archive(log_lines(spark, data_dir), f"{scratch_dir}/archive")
        closed_accounts_dir = create_unique_folder(spark, "closed_accounts")
        return privacy.erase_closed_accounts(
            spark,
            table=table,
            archive=f"{scratch_dir}/archive",
            closed_accounts=closed_accounts_dir,
        )


def _aggregate_records_and_bytes(records: DataFrame, *keys: str) -> DataFrame:
    return records.groupBy(*keys).agg(
        F.count("*").alias("records"), F.sum("num_bytes").alias("total_bytes")
    )
