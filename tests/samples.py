"""Builders for small test inputs. All users, addresses and malformed lines are synthetic."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from logwake.schemas import DELIVERY_SCHEMA, MESSAGE_SCHEMA, RECORD_SCHEMA
from logwake.sources.topics import write_end_marker
from logwake.streaming.runner import StreamRunner, await_all

START = datetime(2025, 3, 1, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
SCHEMAS = {
    "request_logs": to_arrow_schema(RECORD_SCHEMA),
    "log_messages": to_arrow_schema(MESSAGE_SCHEMA),
    "message_deliveries": to_arrow_schema(DELIVERY_SCHEMA),
    "log_lines": pa.schema(
        {"source_file": pa.string(), "file_time": _TIMESTAMP_TYPE, "value": pa.string()}
    ),
    "bot_reviews": pa.schema(
        {
            "review_id": pa.int64(),
            "user_id": pa.string(),
            "reviewed_at": _TIMESTAMP_TYPE,
            "is_bot": pa.bool_(),
        }
    ),
}

_message_ids = count(1)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_record(seconds: float = 0, path: str = "/", **overrides) -> dict:
    """Build a request log record from default values and the given field overrides."""
    return {
        "user_id": "u1",
        "ip": "192.0.2.1",
        "lat": 1.5,
        "lng": -2.5,
        "timestamp": timestamp_at(seconds).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        "http_request": f"GET {path} HTTP/1.1",
        "user_agent": "Agent/1.0",
        "http_response": 200,
        "num_bytes": 200,
    } | overrides


def make_json_line(*args, **overrides) -> str:
    """Return the result of ``make_record`` as a JSON line."""
    return json.dumps(
        make_record(*args, **overrides), separators=(",", ":"), ensure_ascii=False
    )


def make_message(
    seconds: float,
    published: float | None = None,
    value: str | None = None,
    **overrides,
) -> dict:
    """Build a message with a unique id and event time ``seconds``. Publish time defaults to the event time."""
    return {
        "message_id": next(_message_ids),
        "publish_time": timestamp_at(seconds if published is None else published),
        "timestamp_attr": str(round(timestamp_at(seconds).timestamp() * 1000)),
        "value": make_json_line(seconds, **overrides) if value is None else value,
    }


def make_delivery(message: dict, received: float) -> dict:
    """Build a consumer's delivery record for ``message``. ``delivery_id`` increases with each call."""
    return message | {
        "delivery_id": next(_message_ids),
        "received_at": timestamp_at(received),
    }


def create_dataframe(spark, rows: list[dict], table_name: str = "request_logs"):
    """Create a DataFrame from ``rows`` using the named table's schema."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table_name]))


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write each table to ``folder`` as Parquet and return the folder path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_log_file(path: Path, lines: list[str]) -> str:
    """Write ``lines`` to a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path.parent)


class LiveJob:
    """Run a streaming job on a dedicated topic, restarting it from its checkpoint for each delivery."""

    def __init__(self, spark, folder: Path, job, **options):
        self.spark, self.job = spark, job
        self.topic = folder / "topic"
        self.topic.mkdir(parents=True)
        self.options = {
            "source": str(self.topic),
            "table": str(folder / "table"),
        } | options
        self.table = self.options["table"]
        self.runner = StreamRunner(
            str(folder / "checkpoint"), available_now=True, state_partitions=2
        )
        self.queries = []

    def publish(self, *messages: dict) -> None:
        arrow_table = pa.Table.from_pylist(
            list(messages), SCHEMAS["message_deliveries"]
        )
        pq.write_table(arrow_table, self.topic / f"{uuid.uuid4().hex}.parquet")

    def run(self) -> None:
        self.queries = self.job(self.spark, self.runner, **self.options)
        await_all(self.queries)

    def deliver(self, *messages: dict) -> None:
        self.publish(*messages)
        self.run()

    def close(self) -> None:
        write_end_marker(self.spark, str(self.topic))
        self.run()

    def lose_last_commit(self) -> None:
        """Delete each query's latest checkpoint commit to simulate a crash between writing output and committing."""
        for commits_dir in Path(self.runner.checkpoint).glob("*/commits"):
            latest_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
            )
            latest_commit.unlink()
            (commits_dir / f".{latest_commit.name}.crc").unlink(missing_ok=True)

    def state_rows(self) -> int:
        return sum(
            operator.numRowsTotal
            for operator in self.queries[0].lastProgress.stateOperators
        )
