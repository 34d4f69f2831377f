"""Approximate aggregations that shuffle bounded-size sketches instead of raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwake.functions.requests import request_path
from logwake.functions.sketches import hll_sketch
from logwake.functions.times import utc_day
from logwake.operators.records import filter_with_event_time
from logwake.options import OptionError

# The relative rank error of a reported quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# This many counters per potential heavy hitter keeps the count error below a twelfth of the minimum share.
_COUNTERS_PER_HEAVY_HITTER = 45
# Spark's limit for one sketch.
_MAX_COUNTERS = 1_000_000
_MERGE_GROUPS = 64


def build_daily_user_sketches(records: DataFrame) -> DataFrame:
    """Build daily page view counts and HLL user sketches, to store as the input of ``estimate_unique_users``."""
    by_day = filter_with_event_time(records).groupBy(utc_day("event_ts").alias("day"))
    return by_day.agg(
        F.count("*").alias("pageviews"), hll_sketch("user_id").alias("sketch")
    )


def estimate_unique_users(daily_sketches: DataFrame) -> DataFrame:
    """Return page views and estimated distinct users per 'day', per 'week' (starting Monday) and over 'all' days."""
    day = F.col("day")
    periods = F.create_map(
        F.lit("day"),
        day,
        F.lit("week"),
        F.date_sub(day, F.weekday(day)),
        F.lit("all"),
        F.lit(None),
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min(day)).alias("period_start"),
            F.sum("pageviews").alias("pageviews"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"),
        )
        .drop("period")
    )


def estimate_size_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate daily response size percentiles, with the count of records whose size is known."""
    quantiles = F.percentile_approx(
        "num_bytes", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        filter_with_event_time(records.where(F.col("num_bytes") >= 0))
        .groupBy(utc_day("event_ts").alias("day"))
        .agg(
            F.count("*").alias("records"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("sizes"),
        )
        .select("day", "records", F.explode("sizes").alias("percentile", "num_bytes"))
        .select("day", "percentile", "records", "num_bytes")
    )


def find_heavy_hitters(records: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find the users, IP addresses and paths estimated to account for at least ``min_share`` of all requests.

    A single pass builds one frequent-items sketch per task. Sketches are merged in two stages, so the final
    task merges a fixed number of them. The default share finds all items above 0.5% and none below 0.4%.
    Smaller shares need larger sketches; a share that would exceed the sketch size limit raises ``OptionError``.
    """
    if not _COUNTERS_PER_HEAVY_HITTER / _MAX_COUNTERS <= min_share <= 1:
        raise OptionError(
            f"min_share must lie between {_COUNTERS_PER_HEAVY_HITTER / _MAX_COUNTERS} and 1, got {min_share}"
        )
    dimensions = ("user_id", "ip", "path")
    max_tracked = F.lit(math.floor(_COUNTERS_PER_HEAVY_HITTER / min_share))
    partial_sketches = (
        records.withColumn("path", request_path())
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("group"))
        .agg(
            F.count("*").alias("rows"),
            *(
                F.call_function(
                    "approx_top_k_accumulate", F.col(name), max_tracked
                ).alias(name)
                for name in dimensions
            ),
        )
    )
    # At most 1 / min_share items can qualify. Request one more, since the null path takes a slot.
    top_k = F.lit(int(1 / min_share) + 1)
    return (
        partial_sketches.unpivot("rows", list(dimensions), "dimension", "sketch")
        .groupBy("dimension")
        .agg(
            F.sum("rows").alias("rows"),
            F.call_function("approx_top_k_combine", "sketch", max_tracked).alias(
                "sketch"
            ),
        )
        .select(
            "dimension",
            "rows",
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
        )
        .where(F.isnotnull("item") & (F.col("count") >= min_share * F.col("rows")))
        .select("dimension", "item", F.col("count").alias("requests"))
    )
