"""Audience reports: user agents, bandwidth, sessions and retention. Placeholder IDs count as regular users."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwake.functions.requests import agent_family, bytes_served, request_path
from logwake.functions.times import add_seconds, utc_day, window_start
from logwake.operators.joins import with_share
from logwake.operators.ranking import with_running_sums
from logwake.operators.records import filter_with_event_time
from logwake.operators.traffic import SESSION_GAP_SECONDS

ACTIVE_USER_WINDOW_DAYS = (1, 7, 28)


def compute_user_agent_share(records: DataFrame) -> DataFrame:
    """Compute each browser or crawler family's daily page views and its share of the daily total."""
    by_day_and_family = filter_with_event_time(records).groupBy(
        utc_day("event_ts").alias("day"), agent_family().alias("family")
    )
    return with_share(
        by_day_and_family.agg(F.count("*").alias("pageviews")), ["day"], "pageviews"
    )


def rank_users_by_bandwidth(records: DataFrame) -> DataFrame:
    """Rank all users by bytes served (descending, ties broken by user ID) and add the cumulative share of bytes."""
    user_totals = records.groupBy("user_id").agg(
        F.sum(bytes_served()).alias("total_bytes")
    )
    sort_cols = [F.desc("total_bytes"), F.asc("user_id")]
    ranked = with_running_sums(
        user_totals, sort_cols, rank=F.lit(1), so_far=F.col("total_bytes")
    )
    share = F.try_divide("so_far", ranked.select(F.sum("total_bytes")).scalar())
    return ranked.select(
        "user_id", "total_bytes", "rank", share.alias("cumulative_share")
    )


def sessionize(records: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Group each user's requests into sessions separated by more than ``gap_seconds`` of inactivity.

    Requests in the same ``gap_seconds`` tumbling window always share a session, so they are pre-aggregated to one
    row per user and window. Only those rows are sorted: a few dozen per day, even for a crawler.
    """
    request = F.struct("event_ts", "http_request")
    partial_sessions = (
        filter_with_event_time(records)
        .groupBy("user_id", window_start("event_ts", gap_seconds).alias("window"))
        .agg(
            F.min(request).alias("first"),
            F.max(request).alias("last"),
            F.count("*").alias("pageviews"),
            F.sum("num_bytes").alias("total_bytes"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("window")
    exceeds_gap = F.col("first.event_ts") > add_seconds(
        F.lag("last.event_ts").over(user_window), gap_seconds
    )
    with_session_ids = partial_sessions.withColumn("after_gap", exceeds_gap).withColumn(
        "visit", F.count_if("after_gap").over(user_window)
    )
    first_request = F.min("first")
    last_request = F.max("last")
    return (
        with_session_ids.groupBy("user_id", "visit")
        .agg(
            first_request["event_ts"].alias("session_start"),
            last_request["event_ts"].alias("session_end"),
            F.sum("pageviews").alias("pageviews"),
            F.sum("total_bytes").alias("total_bytes"),
            request_path(first_request["http_request"]).alias("entry_path"),
            request_path(last_request["http_request"]).alias("exit_path"),
        )
        .drop("visit")
    )


def summarize_entry_pages(sessions: DataFrame) -> DataFrame:
    """Aggregate ``sessionize`` output into session count, bounces, bounce rate and mean page views per entry path."""
    bounces = F.count_if(F.col("pageviews") == 1)
    return (
        sessions.where(F.isnotnull("entry_path"))
        .groupBy("entry_path")
        .agg(
            F.count("*").alias("visits"),
            bounces.alias("bounces"),
            (bounces / F.count("*")).alias("bounce_rate"),
            F.avg("pageviews").alias("pageviews_per_visit"),
        )
    )


def count_active_users(records: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts and new user counts for each day with traffic.

    Each active day starts an interval that lasts until the user's next active day, so a user counts at most once
    per date. This replaces distinct counts with sums over a table of start days and interval lengths, whose size
    is bounded by the date range.
    """
    max_window_days = max(ACTIVE_USER_WINDOW_DAYS)
    user_window = Window.partitionBy("user_id").orderBy("day")
    interval_days = F.least(
        F.date_diff(F.lead("day").over(user_window), "day"), F.lit(max_window_days)
    )
    interval_counts = (
        _get_active_user_days(records)
        .select(
            "day",
            interval_days.alias("days"),
            F.lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "days")
        .agg(F.count("*").alias("users"), F.count_if("is_first").alias("new_users"))
    )
    age = F.col("age")
    active_user_aggs = [
        F.sum(F.when(age < days, F.col("users"))).alias(f"users_{days}d")
        for days in ACTIVE_USER_WINDOW_DAYS
    ]
    return (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .groupBy(F.date_add("day", age).alias("day"))
        .agg(
            *active_user_aggs,
            F.sum(F.when(age == 0, F.col("new_users"))).alias("new_users"),
        )
        .where(F.isnotnull("new_users"))
    )


def compute_cohort_retention(records: DataFrame) -> DataFrame:
    """Compute day-N retention counts and rates, with cohorts defined by each user's first active day."""
    first_day = F.min("day").over(Window.partitionBy("user_id"))
    cohort_counts = (
        _get_active_user_days(records)
        .withColumn("cohort_day", first_day)
        .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_since"))
        .agg(F.count("*").alias("users"))
    )
    cohort_size = F.max("users").over(Window.partitionBy("cohort_day"))
    return cohort_counts.withColumn("retained", F.col("users") / cohort_size)


def _get_active_user_days(records: DataFrame) -> DataFrame:
    return (
        filter_with_event_time(records)
        .select("user_id", utc_day("event_ts").alias("day"))
        .distinct()
    )
