"""Helpers for streaming state that expires by publish time rather than by the timestamp it is grouped on."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logwake.functions.times import DAY, MICROS_PER_SECOND, micros_between
from logwake.operators.parsing import filter_valid, parse_messages
from logwake.options import require_at_least

# Maximum absolute difference between a message's timestamp and its publish time for the monitors to count it.
HORIZON_SECONDS = DAY


def with_close_time(stream: DataFrame, close_time: Column) -> DataFrame:
    """Replace ``publish_time`` with ``closes_at``: the publish time after which the row's group cannot change.

    An aggregation that groups by ``closes_at`` emits (in append mode) and evicts each group when the
    publish-time watermark reaches it. Spark compares the watermark with whichever grouping column carries
    the watermark metadata, as ``window()`` results do, so that metadata is copied to the new column.
    ``close_time`` is a timestamp or, for state that passes through pandas, epoch microseconds.
    """
    watermark_metadata = stream.schema["publish_time"].metadata
    other_columns = [column for column in stream.columns if column != "publish_time"]
    return stream.select(
        *other_columns, close_time.alias("closes_at", metadata=watermark_metadata)
    )


def filter_within_horizon(
    messages: DataFrame, time_col: str, horizon_seconds: int
) -> DataFrame:
    """Keep messages whose ``time_col`` is at most ``horizon_seconds`` before or after their publish time.

    The lower bound determines when a window is complete; the upper bound keeps far-future windows out of the state.
    """
    require_at_least(0, horizon_seconds=horizon_seconds)
    return messages.where(
        F.abs(micros_between(time_col, "publish_time"))
        <= horizon_seconds * MICROS_PER_SECOND
    )


def parse_records_within_horizon(
    messages: DataFrame, horizon_seconds: int
) -> DataFrame:
    """Parse messages and keep the valid records whose message time is within the horizon."""
    return filter_within_horizon(
        filter_valid(parse_messages(messages)), "message_ts", horizon_seconds
    )


def preaggregate_within_partitions(stream: DataFrame) -> DataFrame:
    """Combine duplicate rows within each Arrow batch of a partition, counting them in ``copies``. Use on narrow rows.

    This reduces hot-key skew before a stateful operator. Built-in streaming aggregations cannot do this,
    as they are all stateful themselves.
    """
    columns = stream.columns

    def combine_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.rename_columns([*columns, "copies"]).to_batches()

    return stream.mapInArrow(
        combine_duplicates,
        StructType([*stream.schema.toNullable(), StructField("copies", LongType())]),
    )


def flag_first_seen(stream: DataFrame) -> DataFrame:
    """Deduplicate each micro-batch and set ``is_first`` on rows not seen in an earlier one.

    Use it in update mode after ``with_close_time``. ``dropDuplicates`` would send all duplicates of a row to one
    task; an aggregation combines them before the shuffle. ``current_timestamp`` identifies the
    micro-batch: it is constant within a batch and stable across retries.
    """
    timestamped = stream.withColumn("batch", F.current_timestamp())
    return timestamped.groupBy(*stream.columns).agg(
        (F.min("batch") == F.max("batch")).alias("is_first")
    )
