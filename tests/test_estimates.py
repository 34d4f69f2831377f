"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from logwake.options import OptionError
from logwake.plans import live, reports
from logwake.reports.estimates import (
    build_daily_user_sketches,
    find_heavy_hitters,
    estimate_unique_users,
)
from tests.comparing import query_duckdb, collect_rows
from tests.samples import create_dataframe, make_record


def assert_user_counts_close(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that rows match, allowing the last column to differ by 5% or 2, whichever is larger."""
    assert estimated == [
        (*row[:-1], pytest.approx(row[-1], rel=0.05, abs=2)) for row in exact
    ]


def test_unique_users(spark, data_dir):
    counts_sql = "count(*), count(DISTINCT user_id) FROM @timed_requests"
    exact = query_duckdb(
        data_dir,
        f"""SELECT 'day', day, {counts_sql} GROUP BY ALL
        UNION ALL SELECT 'week', date_trunc('week', day)::DATE, {counts_sql} GROUP BY ALL
        UNION ALL SELECT 'all', min(day), {counts_sql}""",
    )
    assert_user_counts_close(
        collect_rows(reports.approx_unique_users(spark, data_dir)), exact
    )


def test_streaming_unique_users(spark, data_dir):
    sql = "SELECT date_trunc('hour', message_ts), count(*), count(DISTINCT user_id) FROM @timely_messages GROUP BY ALL"
    assert_user_counts_close(
        collect_rows(live.stream_approx_unique_users(spark, data_dir)),
        query_duckdb(data_dir, sql),
    )


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    records = spark.range(500_000).selectExpr(
        "string(id) AS user_id", "'2025-03-01T00:00:00Z' AS timestamp"
    )
    sketches = build_daily_user_sketches(records)
    assert len(sketches.first().sketch) < 17_000
    assert [row.users for row in estimate_unique_users(sketches).collect()] == [
        pytest.approx(500_000, rel=0.05)
    ] * 3


def test_empty_user_id_is_counted(spark):
    assert {
        row.users
        for row in estimate_unique_users(
            build_daily_user_sketches(
                create_dataframe(spark, [make_record(user_id="")])
            )
        ).collect()
    } == {1}


def test_byte_quantile_rank_error_is_within_half_a_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    sql = "SELECT day, list(num_bytes ORDER BY num_bytes) FROM @timed_requests WHERE num_bytes >= 0 GROUP BY day"
    sizes_by_day = dict(query_duckdb(data_dir, sql))
    estimates = collect_rows(reports.approx_byte_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (day, p, len(sizes_by_day[day])) for day in sizes_by_day for p in (50, 90, 99)
    ]
    for day, percentile, row_count, size in estimates:
        lower_rank = bisect_left(sizes_by_day[day], size)
        upper_rank = bisect_right(sizes_by_day[day], size)
        assert lower_rank < upper_rank
        assert (
            lower_rank <= (percentile + 0.5) / 100 * row_count
            and upper_rank >= (percentile - 0.5) / 100 * row_count
        )


def test_heavy_hitters(spark, data_dir):
    ((row_count,),) = query_duckdb(data_dir, "SELECT count(*) FROM request_logs")
    sql = "SELECT kind, item, count(*) FROM @requests UNPIVOT (item FOR kind IN (user_id, ip, path)) GROUP BY ALL"
    exact = {row[:2]: row[2] for row in query_duckdb(data_dir, sql)}
    estimated = {
        row[:2]: row[2]
        for row in collect_rows(reports.approx_heavy_hitters(spark, data_dir))
    }
    assert {item for item, count in exact.items() if count >= 0.005 * row_count} <= set(
        estimated
    )
    assert all(exact[item] >= 0.004 * row_count for item in estimated)
    assert all(
        abs(count - exact[item]) <= 0.001 * row_count
        for item, count in estimated.items()
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    item = (
        F.when(bucket < 5, "heavy")
        .when(bucket < 8, "light")
        .otherwise(F.col("id").cast("string"))
    )
    records = spark.range(400_000, numPartitions=3).select(
        item.alias("user_id"), item.alias("ip")
    )
    heavy_hitters = collect_rows(
        find_heavy_hitters(records.withColumn("http_request", F.lit("-")))
    )
    assert heavy_hitters == [
        (dimension, "heavy", pytest.approx(2000, abs=400))
        for dimension in ("ip", "user_id")
    ]


def test_heavy_hitters_with_small_min_share_returns_all_items_or_raises(spark):
    records = spark.range(15_000, numPartitions=2).selectExpr(
        "string(id) AS user_id", "'' AS ip", "'' AS http_request"
    )
    assert (
        find_heavy_hitters(records, min_share=0.00005)
        .where("dimension = 'user_id'")
        .count()
        == 15_000
    )
    with pytest.raises(OptionError):
        find_heavy_hitters(records, min_share=0.000001)
