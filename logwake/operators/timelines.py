"""Skew-tolerant lag, forward fill and running totals that avoid sorting all rows of a key in one task.

A window partitioned only by user would put a crawler's entire history into a single task. Instead, time is
bucketed into slices with roughly equal row counts: narrow during traffic spikes and wide during quiet periods.
Each operator runs within a key's slices, then combines the results using one or two rows per slice. The input
must have a ``slice`` column, which can hold any value that is non-decreasing over time.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logwake.operators.records import filter_with_event_time

_SLICES_PER_CORE = 8
_ROWS_PER_SLICE = 2_000_000
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 50


def time_cuts(df: DataFrame, time_col: str | None = None) -> list[int]:
    """Return boundaries, in epoch microseconds, that split the records into slices of roughly equal size.

    Boundaries are estimated from a sample, which affects only load balancing, never results. ``time_col`` names
    a timestamp column to use instead of parsing the ``timestamp`` field.
    """
    row_count = df.count()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_slices = min(
        max(num_cores * _SLICES_PER_CORE, row_count // _ROWS_PER_SLICE), _MAX_SLICES
    )
    sample_size = num_slices * _SAMPLES_PER_SLICE
    sample_df = df.select(time_col or "timestamp").sample(
        fraction=sample_size / max(row_count, sample_size), seed=1
    )
    times_df = (
        sample_df.toDF("event_ts") if time_col else filter_with_event_time(sample_df)
    )
    quantiles = [index / num_slices for index in range(1, num_slices)]
    return (
        times_df.agg(
            F.percentile_approx(F.unix_micros("event_ts"), quantiles, 2 * num_slices)
        ).first()[0]
        or []
    )


def with_time_slice(
    df: DataFrame, time_col: str, boundaries: Iterable[int]
) -> DataFrame:
    """Add ``slice``: the index of the interval between ``boundaries`` that contains the row's timestamp."""
    # ``Bucketizer`` provides a built-in binary search. It requires at least one finite split.
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, 0.0, *map(float, boundaries), math.inf}),
        inputCol="_at",
        outputCol="_in",
    )
    bucketed_df = bucketizer.transform(df.withColumn("_at", F.unix_micros(time_col)))
    return bucketed_df.select(
        *df.columns, F.zeroifnull(F.col("_in").cast("int")).alias("slice")
    )


def with_previous_row(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``previous``: a struct of the ``order_by`` columns from the key's preceding row, or null if none exists.

    ``order_by`` must start with the time column and have no ties within a key.
    """
    slice_window = Window.partitionBy(key, "slice").orderBy(*order_by)
    lagged_df = df.withColumns(
        {
            "previous": F.lag(F.struct(*order_by)).over(slice_window),
            "_ends_slice": F.lead("slice").over(slice_window).isNull(),
        }
    )
    is_slice_start = F.col("previous").isNull()

    # The predecessor of a slice's first row is the last row of an earlier slice, so only boundary rows are needed.
    slice_starts_df = (
        lagged_df.where(is_slice_start | F.col("_ends_slice"))
        .withColumn(
            "_across",
            F.lag(F.struct(*order_by)).over(Window.partitionBy(key).orderBy(*order_by)),
        )
        .where(is_slice_start)
        .select(*df.columns, F.col("_across").alias("previous"))
    )
    return (
        lagged_df.where(~is_slice_start)
        .drop("_ends_slice")
        .unionByName(slice_starts_df)
    )


def forward_fill_nulls(
    df: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Return only the rows where ``value_col`` is null, filled with the key's latest value at or before their time.

    Timestamp ties are broken by taking the smallest value.
    """
    value = F.col(value_col)
    recency_key = F.when(value.isNotNull(), F.struct(-F.unix_micros(time_col), value))
    prior_values_df = (
        df.groupBy(key, "slice")
        .agg(F.min(recency_key)[value_col].alias("_last"))
        .select(
            key,
            "slice",
            F.last("_last", ignorenulls=True)
            .over(_preceding_slices_window([key]))
            .alias("_inherited"),
        )
    )
    slice_window = Window.partitionBy(key, "slice").orderBy(
        time_col, value.desc_nulls_last()
    )
    nulls_df = df.withColumn(
        "_own", F.last(value, ignorenulls=True).over(slice_window)
    ).where(value.isNull())
    filled_df = nulls_df.join(prior_values_df, [key, "slice"]).withColumn(
        value_col, F.coalesce("_own", "_inherited")
    )
    return filled_df.select(*df.columns)


def with_running_total(
    df: DataFrame, keys: Sequence[str], time_col: str, amount_col: str
) -> DataFrame:
    """Add ``so_far``: the running total of ``amount_col`` per key, up to and including the row's timestamp."""
    offsets_df = (
        df.groupBy(*keys, "slice")
        .agg(F.sum(amount_col).alias("_sum"))
        .select(
            *keys,
            "slice",
            F.sum("_sum").over(_preceding_slices_window(keys)).alias("_offset"),
        )
    )
    running_sum = F.sum(amount_col).over(
        Window.partitionBy(*keys, "slice").orderBy(time_col)
    )
    return df.join(offsets_df, [*keys, "slice"]).select(
        *df.columns, (F.zeroifnull("_offset") + running_sum).alias("so_far")
    )


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
