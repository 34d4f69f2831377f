"""Message topic sources: a landing folder of Parquet message files, or a Kafka topic.

The watermark is based on the broker's publish time. Producer timestamps can be days old or years ahead, and a single
future-dated message would make all others late, whereas publish times increase monotonically.
"""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwake.schemas import MESSAGE_SCHEMA
from logwake.sources.folders import READ_ALL_FILES_OPTIONS

KAFKA_PREFIX = "kafka://"

# Publish time, in epoch seconds, of the marker written by ``write_end_marker``. It is about 90,000 years after
# the maximum message timestamp, and therefore past every window's deadline.
_END_OF_INPUT = 3 * 10**12

_TIME_HEADER = "timestamp"
_OFFSET_BITS = 48


def read_topic(
    spark: SparkSession,
    source: str,
    watermark_delay_seconds: int = 1,
    max_per_batch: int | None = None,
) -> DataFrame:
    """Stream messages from a folder or ``kafka://host:port/topic``, with a watermark on publish time.

    ``watermark_delay_seconds`` must exceed the maximum lag of a delivery's publish time behind any read in an
    earlier micro-batch. ``max_per_batch`` limits the number of files or Kafka messages per micro-batch.
    """
    deliveries = read_deliveries(spark, source, max_per_batch)
    return deliveries.withWatermark(
        "publish_time", f"{watermark_delay_seconds} seconds"
    ).where(is_message())


def read_deliveries(
    spark: SparkSession, source: str, max_per_batch: int | None = None
) -> DataFrame:
    """Stream the topic's rows, including the end marker, without a watermark."""
    if source.startswith(KAFKA_PREFIX):
        url = urlsplit(source)
        options = {
            "kafka.bootstrap.servers": url.netloc,
            "subscribe": url.path.lstrip("/"),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        rate_limit = {"maxOffsetsPerTrigger": max_per_batch} if max_per_batch else {}
        return from_kafka(
            spark.readStream.format("kafka").options(**options, **rate_limit).load()
        )
    rate_limit = {"maxFilesPerTrigger": max_per_batch} if max_per_batch else {}
    return (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .options(**READ_ALL_FILES_OPTIONS, **rate_limit)
        .parquet(source)
    )


def is_message() -> Column:
    """Return a predicate that matches messages and excludes the end marker."""
    return F.col("publish_time") < F.timestamp_seconds(F.lit(_END_OF_INPUT))


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema. The topic must use broker timestamps (``LogAppendTime``)."""
    time_headers = F.filter("headers", lambda header: header["key"] == _TIME_HEADER)
    return kafka_df.select(
        (
            F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
            + F.col("offset")
        ).alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.try_element_at(time_headers, F.lit(-1))["value"]
        .cast("string")
        .alias("timestamp_attr"),
        F.coalesce(F.col("value").cast("string"), F.lit("")).alias("value"),
    )


def write_end_marker(spark: SparkSession, folder: str) -> None:
    """Write an end-of-input marker to a topic folder so that its consumers close all their windows.

    The marker is not a message: ``read_topic`` uses it to advance the watermark and then filters it out.
    """
    marker = spark.range(1, numPartitions=1).select(
        F.timestamp_seconds(F.lit(_END_OF_INPUT)).alias("publish_time")
    )
    marker.write.mode("append").parquet(f"{folder}/end")
