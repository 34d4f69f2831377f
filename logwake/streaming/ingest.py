"""Stateless streaming jobs that land, parse or audit each message on arrival. Late messages are never dropped."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from logwake.operators.parsing import (
    filter_valid,
    parse_messages,
    validate_messages,
    with_message_time,
)
from logwake.operators.records import build_audit_rows
from logwake.options import validate_locations
from logwake.schemas import RECORD_FIELDS
from logwake.streaming.dead_letters import flush_dead_letters
from logwake.streaming.runner import StreamRunner


def land_topic(
    spark: SparkSession, runner: StreamRunner, *, source: str, table: str
) -> list[StreamingQuery]:
    """Append every raw delivery, with its message time, to a table."""
    validate_locations(source=source, table=table)
    messages = with_message_time(runner.messages(spark, source))
    return [
        runner.append(
            "landed",
            messages.select("message_id", "publish_time", "message_ts", "value"),
            table,
        )
    ]


def parse_topic(
    spark: SparkSession,
    runner: StreamRunner,
    *,
    source: str,
    table: str,
    dead_letters: str
) -> list[StreamingQuery]:
    """Append valid messages with a message time to a typed table, and route the rest to the dead-letter folder."""
    validate_locations(source=source, table=table, dead_letters=dead_letters)
    messages = runner.messages(spark, source)
    records = filter_valid(parse_messages(messages)).select(
        "message_id", "message_ts", *RECORD_FIELDS
    )
    return [
        runner.append("records", records, table),
        flush_dead_letters(validate_messages(messages), dead_letters, runner),
    ]


def collect_dead_letters(
    spark: SparkSession, runner: StreamRunner, *, source: str, dead_letters: str
) -> list[StreamingQuery]:
    """Write only the dead letters: messages that are invalid or have no message time."""
    validate_locations(source=source, dead_letters=dead_letters)
    return [
        flush_dead_letters(
            validate_messages(runner.messages(spark, source)), dead_letters, runner
        )
    ]


def audit_topic(
    spark: SparkSession, runner: StreamRunner, *, source: str, table: str
) -> list[StreamingQuery]:
    """Append each event's user, event time and processing time to an audit table."""
    validate_locations(source=source, table=table)
    return [
        runner.append(
            "audit",
            build_audit_rows(
                filter_valid(parse_messages(runner.messages(spark, source)))
            ),
            table,
        )
    ]
