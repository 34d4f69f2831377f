"""Skew-tolerant joins between rows and their per-group aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a summary DataFrame that has at most one row per join key.

    Adaptive query execution (AQE) broadcasts the summary if it is small at runtime, and otherwise splits skewed
    partitions across tasks. Skew join optimisation requires both sides to come directly from a shuffle, which
    is not the case for a summary already partitioned by the join key. The extra shuffle partitions by a hash
    of the key, so it stays deterministic when a task is retried.
    """
    return df.join(summary_df.repartition(F.xxhash64(*keys)), list(keys), how)


def with_share(counts_df: DataFrame, keys: Sequence[str], amount_col: str) -> DataFrame:
    """Add ``share``: the row's ``amount_col`` divided by the total of all rows with the same keys."""
    totals_df = counts_df.groupBy(*keys).agg(F.sum(amount_col).alias("_total"))
    share = F.col(amount_col) / F.col("_total")
    return join_summary(counts_df, totals_df, keys).select(
        *counts_df.columns, share.alias("share")
    )
