"""Loaders for the tables in a data folder, which are the inputs to the named plans."""

from pyspark.sql import DataFrame, SparkSession

from logwake.schemas import DELIVERY_SCHEMA, MESSAGE_SCHEMA, RECORD_SCHEMA

_LOG_LINES_SCHEMA = "source_file string, file_time timestamp, value string"
_BOT_REVIEWS_SCHEMA = (
    "review_id bigint, user_id string, reviewed_at timestamp, is_bot boolean"
)


def history_path(data_dir: str) -> str:
    """Return the path of the historical request log table."""
    return f"{data_dir}/request_logs.parquet"


def request_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical request logs as typed records."""
    return spark.read.schema(RECORD_SCHEMA).parquet(history_path(data_dir))


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw server log lines, with each source file's name and landing time."""
    return spark.read.schema(_LOG_LINES_SCHEMA).parquet(f"{data_dir}/log_lines.parquet")


def log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the messages delivered by the topic."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{data_dir}/log_messages.parquet")


def message_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the messages as received by one consumer, out of publish order."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(
        f"{data_dir}/message_deliveries.parquet"
    )


def bot_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manual reviews that label whether a user is a bot."""
    return spark.read.schema(_BOT_REVIEWS_SCHEMA).parquet(
        f"{data_dir}/bot_reviews.parquet"
    )
