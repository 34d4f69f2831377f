"""Time series reports on site traffic. Records without an event time are excluded; duplicates are counted."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwake.functions.requests import bytes_served, is_server_error
from logwake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    utc_day,
    window_start,
)
from logwake.operators.joins import join_summary
from logwake.operators.records import filter_with_event_time
from logwake.operators.traffic import count_views_per_minute

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

# A spike has at least SPIKE_MIN_VIEWS views and exceeds SPIKE_FACTOR times the baseline. A minute with no views
# is silent only if its baseline is at least SILENCE_MIN_BASELINE.
SPIKE_MIN_VIEWS = 10
SPIKE_FACTOR = 3
SILENCE_MIN_BASELINE = 5
BASELINE_MINUTES = 60

# A window is part of an incident if its server errors reach both the count and the error rate threshold.
INCIDENT_WINDOW = 5 * MINUTE
INCIDENT_MIN_ERRORS = 3
INCIDENT_MAX_REQUESTS_PER_ERROR = 5

BILLING_WINDOW = 5 * MINUTE
BILLING_PERCENTILE = 95


def roll_up_traffic(records: DataFrame) -> DataFrame:
    """Aggregate page views, bytes and exact distinct users per minute, hour and day.

    Each grain is built from the per-user rows of the finer one, so the logs are read and shuffled once.
    """
    sums = [F.sum(name).alias(name) for name in ("pageviews", "total_bytes")]
    per_user = filter_with_event_time(records).select(
        F.col("event_ts").alias("period_start"),
        "user_id",
        F.lit(1).alias("pageviews"),
        F.col("num_bytes").alias("total_bytes"),
    )
    rollups = []
    for grain, seconds in GRAINS.items():
        per_user = per_user.groupBy(
            window_start("period_start", seconds).alias("period_start"), "user_id"
        ).agg(*sums)
        period_totals = per_user.groupBy("period_start").agg(
            *sums, F.count("*").alias("users")
        )
        rollups.append(period_totals.select(F.lit(grain).alias("grain"), "*"))
    return reduce(DataFrame.unionByName, rollups)


def compute_minute_trend(records: DataFrame) -> DataFrame:
    """Return page views, their trailing one-hour average and a ``state`` for every minute of each day with traffic.

    The state is 'spike', 'silent' or 'normal'.
    """
    views = F.col("pageviews")
    trailing_views = F.col("recent")
    baseline_window = (
        Window.partitionBy("midnight")
        .orderBy("minute")
        .rowsBetween(-BASELINE_MINUTES, -1)
    )
    state = (
        F.when(
            (views >= SPIKE_MIN_VIEWS)
            & (views * BASELINE_MINUTES > SPIKE_FACTOR * trailing_views),
            "spike",
        )
        .when(
            (views == 0) & (trailing_views >= SILENCE_MIN_BASELINE * BASELINE_MINUTES),
            "silent",
        )
        .otherwise("normal")
    )
    return (
        _fill_missing_minutes(
            count_views_per_minute(filter_with_event_time(records)),
            lead_in=BASELINE_MINUTES,
        )
        .withColumn("recent", F.sum(views).over(baseline_window))
        .where(F.col("minute") >= F.col("midnight"))
        .select(
            "minute",
            "pageviews",
            (trailing_views / BASELINE_MINUTES).alias("baseline"),
            state.alias("state"),
        )
    )


def detect_incidents(records: DataFrame) -> DataFrame:
    """Merge consecutive five-minute windows with high server error rates into incidents, and count affected users."""
    windowed = filter_with_event_time(records).withColumn(
        "window", window_start("event_ts", INCIDENT_WINDOW)
    )
    high_error_windows = (
        windowed.groupBy("window")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_server_error()).alias("errors"),
        )
        .where(
            (F.col("errors") >= INCIDENT_MIN_ERRORS)
            & (F.col("errors") * INCIDENT_MAX_REQUESTS_PER_ERROR >= F.col("requests"))
        )
    )
    # An unkeyed session window runs in a single task, but it only sees high-error windows: at most 288 rows per day.
    incidents = (
        high_error_windows.groupBy(
            F.session_window("window", f"{INCIDENT_WINDOW} seconds").alias("run")
        )
        .agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
        .select(
            F.col("run.start").alias("started"),
            F.col("run.end").alias("ended"),
            "requests",
            "errors",
        )
    )
    starts = F.sequence(
        F.unix_seconds("started"), F.unix_seconds("ended") - 1, F.lit(INCIDENT_WINDOW)
    )
    incident_windows = incidents.withColumn("window", F.explode(starts)).withColumn(
        "window", F.timestamp_seconds("window")
    )
    errors = windowed.where(is_server_error()).select("window", "user_id").distinct()
    affected_users = join_summary(errors, incident_windows, ["window"])
    return affected_users.groupBy(*incidents.columns).agg(
        F.count_distinct("user_id").alias("users_hit")
    )


def compute_peak_bandwidth(records: DataFrame) -> DataFrame:
    """Compute each day's total bytes, peak five-minute window and 95th percentile of five-minute volumes."""
    windows_per_day = DAY // BILLING_WINDOW
    percentile_index = windows_per_day - math.ceil(
        windows_per_day * BILLING_PERCENTILE / 100
    )
    by_window = filter_with_event_time(records).groupBy(
        window_start("event_ts", BILLING_WINDOW).alias("start")
    )
    daily_stats = (
        by_window.agg(F.sum(bytes_served()).alias("volume"))
        .groupBy(window_start("start", DAY).alias("midnight"))
        .agg(
            F.sum("volume").alias("total_bytes"),
            F.max("volume").alias("peak_bytes"),
            F.min_by("start", F.struct(-F.col("volume"), "start")).alias("busiest"),
            F.sort_array(F.collect_list("volume"), asc=False).alias("volumes"),
        )
    )
    # Empty windows have no row here. They count as volume 0, which can also be the day's peak.
    return daily_stats.select(
        utc_day("midnight").alias("day"),
        "total_bytes",
        "peak_bytes",
        F.when(F.col("peak_bytes") > 0, F.col("busiest"))
        .otherwise(F.col("midnight"))
        .alias("peak_start"),
        F.zeroifnull(F.get("volumes", percentile_index)).alias("p95_bytes"),
    )


def _fill_missing_minutes(views: DataFrame, lead_in: int) -> DataFrame:
    """Return a zero-filled minute series for each day with views, starting ``lead_in`` minutes before ``midnight``.

    The overlap with the previous day lets each day be processed independently.
    """
    day_starts = F.array(
        window_start("minute", DAY),
        window_start(add_seconds("minute", lead_in * MINUTE), DAY),
    )
    views_by_minute = F.map_from_entries(
        F.collect_list(F.struct("minute", "pageviews"))
    )
    minute = add_seconds("midnight", F.col("offset") * MINUTE)
    return (
        views.withColumn("midnight", F.explode(F.array_distinct(day_starts)))
        .groupBy("midnight")
        .agg(views_by_minute.alias("views"), F.max("minute").alias("last"))
        .where(F.col("last") >= F.col("midnight"))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(-lead_in), F.lit(DAY // MINUTE - 1)))
        )
        .select(
            "midnight",
            minute.alias("minute"),
            F.zeroifnull(F.try_element_at("views", minute)).alias("pageviews"),
        )
    )
