"""Helpers for joining narrow decision tables back to wide document tables."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key and a few numeric columns take about 100 bytes in a hash table, so this caps a broadcast at about 32 MB.
BROADCAST_ROWS = 320_000


def temp_column_name() -> str:
    """Return a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has few rows. Triggers a count; expects narrow, fixed-width, materialised rows.

    Broadcasting avoids shuffling the document text. Above the limit, Spark uses a shuffle join and splits skewed keys.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def semi_join(
    documents: DataFrame, join_key: Column, decisions: DataFrame
) -> DataFrame:
    """Return the documents whose join key is in the ``key`` column of ``decisions``."""
    return _join_on_key(documents, join_key, decisions, "left_semi")


def anti_join(
    documents: DataFrame, join_key: Column, decisions: DataFrame
) -> DataFrame:
    """Return the documents whose join key is not in the ``key`` column of ``decisions``."""
    return _join_on_key(documents, join_key, decisions, "left_anti")


def _join_on_key(
    documents: DataFrame, join_key: Column, decisions: DataFrame, how: str
) -> DataFrame:
    key_col = temp_column_name()
    keys = broadcast_if_small(decisions.select(F.col("key").alias(key_col)))
    return (
        documents.withColumn(key_col, join_key).join(keys, key_col, how).drop(key_col)
    )
