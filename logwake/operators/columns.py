"""Helpers for adding, pruning and dropping columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected column's expression into every downstream filter that references it. It cannot
    do that across a generator, so the columns are produced by a single-row generator.
    """
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*aliased_columns))))


def find_required_columns(
    query: Callable[[DataFrame], DataFrame], rows: DataFrame
) -> list[str]:
    """Return the columns of ``rows`` that ``query`` needs after Catalyst's column pruning, without executing it.

    The query is planned over an empty table with the same schema. PySpark has no public API for inspecting plans.
    """
    plan = (
        query(rows.sparkSession.read.schema(rows.schema).parquet())
        ._jdf.queryExecution()
        .sparkPlan()
    )
    if plan.subqueriesAll().nonEmpty():
        return rows.columns
    scans = plan.collectLeaves()
    scanned_columns = {
        name
        for index in range(scans.size())
        for name in scans.apply(index).schema().fieldNames()
    }
    return [name for name in rows.columns if name in scanned_columns]


def drop_fields(rows: DataFrame, *names: str) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, this raises on an unknown name, so a typo cannot leak a field."""
    unknown_columns = [name for name in names if name not in rows.columns]
    if unknown_columns:
        raise ValueError(
            f"cannot drop {unknown_columns}: the columns are {rows.columns}"
        )
    return rows.drop(*names)
