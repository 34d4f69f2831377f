"""Streaming metrics per user. Every job aggregates before the shuffle to avoid skew from hot keys such as crawlers."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwake.functions.times import add_seconds
from logwake.operators.parsing import filter_valid, parse_records
from logwake.operators.traffic import SESSION_GAP_SECONDS, aggregate_user_bytes
from logwake.options import require_at_least, validate_locations
from logwake.sources.folders import exists
from logwake.sources.keyed_table import KeyedTable
from logwake.sources.tables import read_table, replace_table
from logwake.streaming.runner import StreamRunner
from logwake.streaming.state import (
    HORIZON_SECONDS,
    with_close_time,
    parse_records_within_horizon,
)


def live_user_traffic_table(folder: str) -> KeyedTable:
    """Return the output table of ``live_user_traffic``: ``user_id``, four byte statistics and ``last_published``."""
    return KeyedTable(folder, ("user_id",))


def live_user_traffic(
    spark: SparkSession, runner: StreamRunner, *, source: str, table: str
) -> list[StreamingQuery]:
    """Maintain byte statistics per user. Every valid message is counted, regardless of its timestamps."""
    validate_locations(source=source, table=table)
    records = filter_valid(parse_records(runner.messages(spark, source)))
    stats = aggregate_user_bytes(records, F.max("publish_time").alias("last_published"))
    return [runner.on_change("users", stats, live_user_traffic_table(table).upsert)]


def new_users_table(folder: str) -> KeyedTable:
    """Return the output table of ``new_users``: ``user_id``, ``first_published``, ``message_id`` and ``ip``."""
    return KeyedTable(folder, ("user_id",))


def new_users(
    spark: SparkSession, runner: StreamRunner, *, source: str, history: str, table: str
) -> list[StreamingQuery]:
    """Record the first message of each user who was not in the ``history`` table when the job first ran.

    Known users are loaded into state in the first micro-batch, so later batches need no join with the history.
    """
    validate_locations(source=source, history=history, table=table)
    known_users_path = f"{runner.checkpoint}/known_users"
    if not exists(spark, f"{known_users_path}/_SUCCESS"):
        replace_table(
            read_table(spark, history).select("user_id").distinct(), known_users_path
        )
    known_users = (
        spark.readStream.schema("user_id string")
        .parquet(known_users_path)
        .withColumn("is_known", F.lit(True))
    )

    # ``current_timestamp`` identifies the micro-batch, so a user is written only when their first message
    # arrives and not again with every later one.
    batch_ts = F.current_timestamp().alias("batch")
    message = F.struct(
        F.col("publish_time").alias("first_published"), "message_id", "ip", batch_ts
    )
    user_messages = filter_valid(parse_records(runner.messages(spark, source))).select(
        "user_id", message.alias("message")
    )
    first_messages = (
        user_messages.unionByName(known_users, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.max("is_known").alias("is_known"),
            F.min("message").alias("first"),
            F.max("message.batch").alias("now"),
        )
        .where(F.isnull("is_known") & (F.col("first.batch") == F.col("now")))
        .select("user_id", "first.first_published", "first.message_id", "first.ip")
    )
    return [runner.on_change("users", first_messages, new_users_table(table).upsert)]


def live_sessions(
    spark: SparkSession,
    runner: StreamRunner,
    *,
    source: str,
    table: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    horizon_seconds: int = HORIZON_SECONDS,
) -> list[StreamingQuery]:
    """Append each session once no late message can extend it or merge it with another.

    A session is a sequence of one user's messages, by message time, with no gap longer than ``gap_seconds``.
    """
    validate_locations(source=source, table=table)
    require_at_least(1, gap_seconds=gap_seconds)
    records = parse_records_within_horizon(
        runner.messages(spark, source), horizon_seconds
    )
    # Shifting every timestamp by the horizon preserves the gaps and keeps a session window open until it is final.
    sessions = (
        with_close_time(records, add_seconds("message_ts", horizon_seconds))
        .groupBy("user_id", F.session_window("closes_at", f"{gap_seconds} seconds"))
        .agg(
            F.min("message_ts").alias("session_start"),
            F.max("message_ts").alias("session_end"),
            F.count("*").alias("pageviews"),
            F.sum("num_bytes").alias("total_bytes"),
        )
    )
    return [runner.append("sessions", sessions.drop("session_window"), table)]
