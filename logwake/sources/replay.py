"""Replay stored log lines and messages into a folder in their original arrival order.

This lets a file-source streaming job run on historical data. No rows are modified or added.
"""

import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwake.functions.times import ISO_JSON_OPTIONS
from logwake.options import require_at_least
from logwake.sources.folders import (
    exists,
    list_folder,
    make_folder,
    move,
    scratch_folder,
    set_file_time,
)
from logwake.sources.text_files import write_named_lines
from logwake.sources.topics import write_end_marker

REPLAY_BATCHES = 2

# The end marker gets its modification time from the storage system and must sort last even if that clock lags.
_CLOCK_SLACK_SECONDS = 3600


def land_messages(
    messages: DataFrame,
    topic: str,
    num_batches: int = REPLAY_BATCHES,
    arrival: str = "publish_time",
) -> Iterator[int]:
    """Write messages to a topic folder by ``arrival`` time, yielding after each batch. The last adds the end marker."""

    def write_parquet(df: DataFrame, folder: str, partition_col: str) -> None:
        df.write.partitionBy(partition_col).parquet(folder)

    for batch_index in _land_in_batches(
        messages, arrival, write_parquet, topic, num_batches
    ):
        if batch_index == num_batches - 1:
            write_end_marker(messages.sparkSession, topic)
        yield batch_index


def publish_in_order(messages: DataFrame, topic: str) -> None:
    """Write messages to a topic folder, range-partitioned by publish time, followed by the end marker.

    A file stream reads files by modification time, so those times are set in publish order. This preserves the order
    for any number of files per trigger.
    """
    spark = messages.sparkSession
    staging_dir = f"{topic}/_waiting"
    messages.repartitionByRange("publish_time", "message_id").write.option(
        "maxRecordsPerFile", 0
    ).parquet(staging_dir)
    file_names = sorted(
        list_folder(spark, staging_dir), key=lambda name: int(name.split("-")[1])
    )
    for mtime, name in enumerate(
        file_names, int(time.time()) - _CLOCK_SLACK_SECONDS - len(file_names)
    ):
        move(spark, f"{staging_dir}/{name}", f"{topic}/{name}")
        set_file_time(spark, f"{topic}/{name}", mtime)
    write_end_marker(spark, topic)


def landed_to_messages(landed_df: DataFrame) -> DataFrame:
    """Convert rows written by ``streaming.ingest.land_topic`` back to messages, preserving their message times."""
    iso_timestamp = F.btrim(
        F.to_json(F.array("message_ts"), ISO_JSON_OPTIONS), F.lit('["]')
    )
    timestamp_attr = F.when(F.isnotnull("message_ts"), iso_timestamp).alias(
        "timestamp_attr"
    )
    return landed_df.select("message_id", "publish_time", timestamp_attr, "value")


def land_log_files(
    lines: DataFrame, landing_dir: str, num_batches: int = REPLAY_BATCHES
) -> Iterator[int]:
    """Write lines to a folder as text files by file time, yielding after each batch."""
    return _land_in_batches(
        lines, "file_time", write_named_lines, landing_dir, num_batches
    )


def _land_in_batches(
    df: DataFrame,
    arrival: str,
    write_fn: Callable[[DataFrame, str, str], None],
    landing_dir: str,
    num_batches: int,
) -> Iterator[int]:
    """Split rows into equal time intervals, stage them in one write, then move them in one batch at a time."""
    require_at_least(1, instalments=num_batches)
    spark = df.sparkSession
    arrival_ts = F.unix_seconds(arrival)
    min_ts, max_ts = (
        bound or 0 for bound in df.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
    )
    batched_df = df.withColumn(
        "instalment",
        F.floor((arrival_ts - min_ts) * num_batches / (max_ts - min_ts + 1)),
    )

    make_folder(spark, landing_dir)
    with scratch_folder(spark) as scratch_dir:
        write_fn(batched_df, f"{scratch_dir}/waiting", "instalment")
        for batch_index in range(num_batches):
            staging_dir = f"{scratch_dir}/waiting/instalment={batch_index}"
            if exists(spark, staging_dir):
                move(spark, staging_dir, f"{landing_dir}/instalment={batch_index}")
            yield batch_index
