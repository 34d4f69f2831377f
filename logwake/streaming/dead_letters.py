"""Read and write the dead-letter folder, which stores rejected messages as text files.

Payloads may contain line breaks, so each line is a JSON object with the message's columns and its ``problem``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from logwake.functions.times import ISO_JSON_OPTIONS
from logwake.operators.parsing import filter_invalid
from logwake.schemas import MESSAGE_SCHEMA
from logwake.sources.tables import append_once
from logwake.streaming.runner import StreamRunner

FLUSH_SECONDS = 10
FILES_PER_FLUSH = 10

DEAD_LETTER_SCHEMA = StructType([*MESSAGE_SCHEMA, StructField("problem", StringType())])


def flush_dead_letters(
    validated_df: DataFrame, location: str, runner: StreamRunner
) -> StreamingQuery:
    """Start a query that writes each invalid message to ``<location>/deadletter`` exactly once."""
    flush_runner = replace(runner, trigger_seconds=FLUSH_SECONDS)
    return flush_runner.append(
        "dead_letters",
        _to_dead_letter_lines(validated_df),
        f"{location}/deadletter",
        file_format="text",
    )


def append_dead_letters(validated_df: DataFrame, location: str, batch_id: int) -> None:
    """Idempotently append one micro-batch's dead letters, for jobs that also use the batch for other outputs."""
    append_once(
        validated_df.sparkSession,
        _to_dead_letter_lines(validated_df),
        f"{location}/deadletter",
        batch_id,
        "text",
    )


def read_dead_letters(spark: SparkSession, location: str) -> DataFrame:
    """Read the original messages from ``<location>/deadletter``, with the rejection reason in ``problem``."""
    return (
        spark.read.schema(DEAD_LETTER_SCHEMA)
        .options(**ISO_JSON_OPTIONS)
        .json(f"{location}/deadletter")
    )


def _to_dead_letter_lines(validated_df: DataFrame) -> DataFrame:
    lines = filter_invalid(validated_df).select(
        F.to_json(F.struct(*DEAD_LETTER_SCHEMA.names), ISO_JSON_OPTIONS).alias("value")
    )
    # Shuffling the few rejected rows is cheap; ``coalesce`` would limit the upstream validation to ten tasks.
    return lines.repartition(FILES_PER_FLUSH)
