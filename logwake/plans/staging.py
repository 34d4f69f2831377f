"""Helpers that stage a data directory's tables as job inputs: text files, a topic or the log table."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logwake.sources.dataset import log_lines, log_messages, request_logs
from logwake.sources.folders import scratch_folder
from logwake.sources.replay import land_messages
from logwake.sources.tables import append_to_day_partitions, with_log_day
from logwake.sources.text_files import write_lines
from logwake.streaming.runner import StreamRunner, await_all


@contextmanager
def log_files(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary directory containing the stored log lines as text files, deleted on exit."""
    with scratch_folder(spark) as scratch_dir:
        write_lines(log_lines(spark, data_dir), f"{scratch_dir}/files")
        yield f"{scratch_dir}/files"


@contextmanager
def log_table(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield the path to a temporary copy of the historical logs, partitioned by day and deleted on exit."""
    with scratch_folder(spark) as scratch_dir:
        append_to_day_partitions(
            with_log_day(request_logs(spark, data_dir)), f"{scratch_dir}/logs"
        )
        yield f"{scratch_dir}/logs"


def stage_stored_messages(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[StreamRunner, str]]:
    """Replay the stored messages into a topic, yielding a runner and the topic directory after each batch."""
    return stage_messages(log_messages(spark, data_dir), "publish_time")


def stage_messages(
    messages: DataFrame, arrival_col: str
) -> Iterator[tuple[StreamRunner, str]]:
    """Replay ``messages`` in ``arrival_col`` order, yielding a runner and the topic directory after each batch."""
    spark = messages.sparkSession
    with scratch_folder(spark) as scratch_dir:
        runner = StreamRunner(
            f"{scratch_dir}/checkpoint",
            available_now=True,
            state_partitions=_get_state_partition_count(messages),
        )
        for _ in land_messages(messages, f"{scratch_dir}/topic", arrival=arrival_col):
            yield runner, f"{scratch_dir}/topic"


def replay(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., list[StreamingQuery]],
    **options: object,
) -> None:
    """Run a streaming job over the stored messages, stopping after each batch and resuming for the next."""
    for runner, topic in stage_stored_messages(spark, data_dir):
        await_all(job(spark, runner, source=topic, **options))


def _get_state_partition_count(messages: DataFrame) -> int:
    """Return the larger of the core count and the input partition count. Streaming does not tune this automatically."""
    return max(
        messages.sparkSession.sparkContext.defaultParallelism,
        messages.rdd.getNumPartitions(),
    )
