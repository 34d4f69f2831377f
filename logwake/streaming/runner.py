"""Configure and start streaming queries: checkpoints, triggers, state and sinks.

A job may run several queries, each with its own checkpoint. Every sink here is exactly-once: a micro-batch
retried after a failure overwrites or completes the output of its first attempt.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logwake.options import require_at_least, validate_locations
from logwake.session import session_settings
from logwake.sources.tables import is_catalog_table
from logwake.sources.topics import read_topic
from logwake.streaming.progress import GuardedQuery

# Each partition costs a task and a commit in every micro-batch, and state that holds one row per window
# stays small regardless of traffic volume.
WINDOW_STATE_PARTITIONS = 4

_STATE_SETTINGS = {
    # RocksDB keeps state off-heap, and changelog checkpointing uploads only the changes on each commit.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Also merge sessions before the shuffle, so a high-volume user shuffles a row per task rather than per request.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamRunner:
    """Starts a streaming job's queries with shared settings.

    Attributes:
        checkpoint: Folder on shared storage for the job's progress and state. A job restarted with the same
            checkpoint resumes; its tables are tied to that checkpoint and must not be reused with another.
        available_now: Process all available data and stop, instead of running until stopped.
        trigger_seconds: Trigger interval between the starts of micro-batches.
        state_partitions: Number of partitions for state that grows with traffic, fixed by the first run.
            Defaults to the session's number of shuffle partitions.
        disorder_seconds: Watermark delay relative to the latest publish time. It must exceed the source's
            maximum out-of-order delay; the job fails if the watermark drops a message.
        max_per_batch: Maximum number of files or Kafka messages read per micro-batch.
    """

    checkpoint: str
    available_now: bool = False
    trigger_seconds: int = 10
    state_partitions: int | None = None
    disorder_seconds: int = 1
    max_per_batch: int | None = None

    def __post_init__(self) -> None:
        validate_locations(checkpoint=self.checkpoint)
        require_at_least(0, trigger_seconds=self.trigger_seconds)
        require_at_least(1, disorder_seconds=self.disorder_seconds)
        limits = {
            "state_partitions": self.state_partitions,
            "max_per_batch": self.max_per_batch,
        }
        require_at_least(
            1, **{name: limit for name, limit in limits.items() if limit is not None}
        )

    def with_window_state(self) -> "StreamRunner":
        """Return a copy of this runner tuned for queries with about one state row per window."""
        return replace(self, state_partitions=WINDOW_STATE_PARTITIONS)

    def messages(self, spark: SparkSession, source: str) -> DataFrame:
        """Read a topic's messages as a streaming DataFrame."""
        return read_topic(spark, source, self.disorder_seconds, self.max_per_batch)

    def append(
        self,
        name: str,
        df: DataFrame,
        table: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> StreamingQuery:
        """Append each row to a table once it is final, creating the table if it is missing."""
        with self._starting(name, df, "append") as writer:
            writer.format(file_format)
            if partition_by:
                writer.partitionBy(*partition_by)
            return GuardedQuery(
                writer.toTable(table)
                if is_catalog_table(table)
                else writer.start(table)
            )

    def on_final(
        self, name: str, df: DataFrame, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Call ``write_batch(batch_df, batch_id)`` with the rows finalized in each micro-batch (append mode)."""
        with self._starting(name, df, "append") as writer:
            return GuardedQuery(writer.foreachBatch(write_batch).start())

    def on_change(
        self, name: str, df: DataFrame, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Call ``write_batch(batch_df, batch_id)`` with the rows updated in each micro-batch (update mode)."""
        with self._starting(name, df, "update") as writer:
            return GuardedQuery(writer.foreachBatch(write_batch).start())

    @contextmanager
    def _starting(
        self, name: str, df: DataFrame, output_mode: str
    ) -> Iterator[DataStreamWriter]:
        """Yield a configured writer. Start it inside the block, as a query copies the session settings on start."""
        # Strip watermark metadata, which would otherwise be stored in the table and affect downstream streams.
        output_df = df.select(
            *(F.col(column).alias(column, metadata={}) for column in df.columns)
        )
        writer = output_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", f"{self.checkpoint}/{name}"
        )
        if self.available_now:
            writer.trigger(availableNow=True)
        else:
            writer.trigger(processingTime=f"{self.trigger_seconds} seconds")

        # In append mode, no-data micro-batches emit closed windows. In update mode they would only evict
        # expired state, which can wait for the next input.
        settings = {
            **_STATE_SETTINGS,
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                output_mode == "append"
            ),
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with session_settings(df.sparkSession, settings):
            yield writer


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
