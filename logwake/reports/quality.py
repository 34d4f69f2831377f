"""Data quality reports: malformed lines, schema drift, and reconciliation between the files and the topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from logwake.functions.json_values import json_type, parse_json_object
from logwake.functions.times import MINUTE, window_start
from logwake.operators.columns import with_computed_columns
from logwake.operators.parsing import (
    LINE_PROBLEMS,
    filter_valid,
    is_canonical_record,
    parse_records,
    parse_timed_records,
    validate_messages,
)
from logwake.operators.traffic import is_on_time
from logwake.schemas import RECORD_SCHEMA, RECORD_FIELDS


def summarize_file_quality(lines: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count total ``lines``, quarantined lines by problem, and ``usable`` lines for each ``source_file``."""
    problem = F.col("problem")
    combined = lines.select("source_file").unionByName(
        quarantined.select("source_file", problem), allowMissingColumns=True
    )
    return combined.groupBy("source_file").agg(
        F.count_if(problem.isNull()).alias("lines"),
        *(F.count_if(problem == name).alias(name) for name in LINE_PROBLEMS),
        (F.count_if(problem.isNull()) - F.count(problem)).alias("usable"),
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report how often and when each top-level field and JSON type occurs, and whether the field is expected.

    Every line that is a single JSON object is counted, even if it is not a valid record. For duplicate keys,
    only the last occurrence counts.
    """
    value = F.col("value")
    is_canonical = F.col("plain")
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    # There are few distinct schemas, so aggregate by schema before exploding into fields.
    schema_counts = (
        with_computed_columns(lines, plain=is_canonical_record(value))
        .withColumns(
            {"first_seen": F.col("file_time"), "last_seen": F.col("file_time")}
        )
        .groupBy(
            F.when(is_canonical, _plain_line_field_types(value))
            .otherwise(_json_field_types(value))
            .alias("layout")
        )
        .agg(F.count("*").alias("lines"), *time_range_aggs)
        .withColumn("layout", F.reverse("layout"))
    )
    unique_fields = F.filter(
        "layout",
        lambda entry, i: F.array_position("layout.field", entry["field"]) == i + 1,
    )
    return (
        schema_counts.select("*", F.inline(unique_fields))
        .groupBy("field", "kind")
        .agg(F.sum("lines").alias("lines"), *time_range_aggs)
        .withColumn("expected", F.col("field").isin(*RECORD_FIELDS))
    )


def reconcile_minute_counts(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare per-minute batch counts with streaming and late message counts, and report the unexplained difference."""
    file_views = filter_valid(parse_timed_records(lines)).select(
        window_start("event_ts", MINUTE).alias("minute"),
        F.lit("batch_views").alias("side"),
    )
    topic_views = filter_valid(validate_messages(messages)).select(
        window_start("message_ts", MINUTE).alias("minute"),
        F.when(is_on_time("message_ts"), "stream_views")
        .otherwise("late_views")
        .alias("side"),
    )
    counts = [
        F.count_if(F.col("side") == side).alias(side)
        for side in ("batch_views", "stream_views", "late_views")
    ]
    unexplained = F.col("batch_views") - F.col("stream_views") - F.col("late_views")
    return (
        file_views.unionByName(topic_views)
        .groupBy("minute")
        .agg(*counts)
        .withColumn("unexplained", unexplained)
    )


def find_unmatched_records(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the distinct records found only in the 'files' or only in the 'topic', with their occurrence counts."""
    combined = lines.select("value", F.lit(True).alias("in_files")).unionByName(
        messages.select("value", F.lit(False).alias("in_files"))
    )
    return (
        filter_valid(parse_records(combined))
        .groupBy(*RECORD_FIELDS)
        .agg(F.count("*").alias("copies"), F.count_if("in_files").alias("in_files"))
        .where((F.col("in_files") == 0) | (F.col("in_files") == F.col("copies")))
        .select(
            *RECORD_FIELDS,
            F.when(F.col("in_files") > 0, "files").otherwise("topic").alias("only_in"),
            "copies",
        )
    )


def _json_field_types(text: Column) -> Column:
    """Return the name (``field``) and type (``kind``) of each entry in a JSON object, in source order."""
    entries = F.map_entries(parse_json_object(text))
    return F.transform(
        entries,
        lambda entry: _field_type_struct(entry["key"], json_type(entry["value"])),
    )


def _plain_line_field_types(text: Column) -> Column:
    """Compute ``_json_field_types`` without JSON parsing for a canonical line, where only nullable fields vary."""

    def infer_json_type(field: StructField) -> Column:
        schema_type = F.lit("string" if field.dataType == StringType() else "number")
        return (
            F.when(text.rlike(f'"{field.name}": ?null'), "null").otherwise(schema_type)
            if field.nullable
            else schema_type
        )

    return F.array(
        *(
            _field_type_struct(F.lit(field.name), infer_json_type(field))
            for field in RECORD_SCHEMA
        )
    )


def _field_type_struct(field_name: Column, field_type: Column) -> Column:
    return F.struct(field_name.alias("field"), field_type.alias("kind"))
