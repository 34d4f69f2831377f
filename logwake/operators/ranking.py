"""Compute ranks and exact percentiles without sorting a whole table or group in a single task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwake.operators.joins import join_summary
from logwake.sources.folders import materialised

# Each histogram band is about 4% wide, so roughly 2,000 bands cover the full 64-bit range.
_BANDS_PER_DOUBLING = 16


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank``. Spark applies the limit per task before shuffling."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[Column],
    scratch_dir: str | None = None,
    **amounts: Column,
) -> DataFrame:
    """Add a global running sum for each integer expression in ``amounts``, named after its keyword.

    ``order_by`` must have no ties. The running sum of 1 is the row's rank. Rows are range-partitioned and
    summed within each partition, then offset by the totals of the preceding partitions (one collected row per
    partition). The result reads a materialised copy of the input, stored in ``scratch_dir`` if provided.
    """
    partitioned_df = (
        df.withColumns(amounts)
        .repartitionByRange(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    # Range boundaries are sampled, so both passes must read the same materialised result.
    partitioned_df = materialised(partitioned_df, scratch_dir)
    sum_exprs = [F.sum(name).alias(name) for name in amounts]
    totals = {
        row["_range"]: row
        for row in partitioned_df.groupBy("_range").agg(*sum_exprs).collect()
    }

    partition_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {}
    for name in amounts:
        partition_sums = (
            totals[index][name] if index in totals else 0
            for index in range(max(totals, default=0))
        )
        offsets = F.lit(list(accumulate(partition_sums, initial=0)))
        running_sums[name] = offsets[F.col("_range")] + F.sum(name).over(
            partition_window
        )
    return partitioned_df.withColumns(running_sums).drop("_range")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's row count ``n`` and each named percentile, at position ``ceil(percent * n / 100)``.

    Values must not be null. A coarse histogram first identifies the band containing each position, so only
    the distinct values in those bands need to be sorted.
    """
    counts_df = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_band", _value_band(F.col(value_col)))
    )
    positions = {
        name: F.expr(f"({percent:d} * n + 99) DIV 100")
        for name, percent in percentiles.items()
    }

    group_window = Window.partitionBy(*keys)
    offset, size = F.col("_before"), F.col("_size")
    target_bands_df = (
        counts_df.groupBy(*keys, "_band")
        .agg(F.sum("_copies").alias("_size"))
        .withColumns(
            {
                "n": F.sum(size).over(group_window),
                "_before": F.sum(size).over(group_window.orderBy("_band")) - size,
            }
        )
        .where(
            reduce(
                or_,
                (pos.between(offset + 1, offset + size) for pos in positions.values()),
            )
        )
    )

    band_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    cumulative_df = join_summary(
        counts_df, target_bands_df, [*keys, "_band"]
    ).withColumn("_reaches", offset + F.sum("_copies").over(band_window))
    agg_exprs = [
        F.min(F.when(F.col("_reaches") >= pos, F.col(value_col))).alias(name)
        for name, pos in positions.items()
    ]
    return cumulative_df.groupBy(*keys, "n").agg(*agg_exprs)


def _value_band(value: Column) -> Column:
    """Map a value to an order-preserving, log-scale band.

    The result is non-nullable so that an inferred null filter cannot prevent reuse of the shared scan.
    """
    signed_log = F.signum(value) * F.log2(F.abs(value.cast("double")) + 1)
    return F.coalesce(F.floor(signed_log * _BANDS_PER_DOUBLING), F.lit(0))
