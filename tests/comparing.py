"""Helpers for collecting results as Python values and comparing a plan with its reference SQL."""

from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from logwake.plans.catalog import expected_sql, expand_shared_sql

TABLES = (
    "request_logs",
    "log_lines",
    "log_messages",
    "message_deliveries",
    "bot_reviews",
)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with timestamps normalised to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_to_utc(value) for value in column.to_pylist()] for column in table.columns
    ]
    return sort_rows(zip(*columns))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by value, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a query against ``data_dir`` and return its rows. The query may use the plans' shared subqueries."""
    return collect_rows(
        connect_duckdb(data_dir).sql(expand_shared_sql(sql)).to_arrow_table()
    )


def assert_matches_sql(actual: pa.Table, plan_name: str, data_dir: str) -> None:
    """Assert that a plan's result has the same columns, types and rows as its reference SQL."""
    expected = connect_duckdb(data_dir).sql(expected_sql()[plan_name]).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(collect_rows(actual), collect_rows(expected)):
        assert row == tuple(map(_with_tolerance, expected_row))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, ignoring timestamp units and time zones."""
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _with_tolerance(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
