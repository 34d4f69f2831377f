"""Schemas for log records, topic messages, deliveries and audit rows."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One request as logged by a web server. Only the coordinates are nullable.
RECORD_SCHEMA = StructType(
    [
        StructField("user_id", StringType(), nullable=False),
        StructField("ip", StringType(), nullable=False),
        StructField("lat", DoubleType()),
        StructField("lng", DoubleType()),
        StructField("timestamp", StringType(), nullable=False),
        StructField("http_request", StringType(), nullable=False),
        StructField("user_agent", StringType(), nullable=False),
        StructField("http_response", LongType(), nullable=False),
        StructField("num_bytes", LongType(), nullable=False),
    ]
)
RECORD_FIELDS = tuple(RECORD_SCHEMA.names)
REQUIRED_FIELDS = tuple(field.name for field in RECORD_SCHEMA if not field.nullable)

# The broker sets the id and the publish time; the producer sets the timestamp attribute and the payload.
MESSAGE_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("publish_time", TimestampType()),
        StructField("timestamp_attr", StringType()),
        StructField("value", StringType()),
    ]
)

# A message as received by one consumer. Deliveries are ordered by ``received_at``, then by ``delivery_id``.
DELIVERY_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("received_at", TimestampType()),
        *MESSAGE_SCHEMA,
    ]
)

AUDIT_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("event_timestamp", TimestampType()),
        StructField("processing_timestamp", TimestampType()),
    ]
)
