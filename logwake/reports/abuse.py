"""Abuse detection reports: request floods, shared accounts and account farms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwake.functions.geo import great_circle_km, has_valid_coordinates
from logwake.functions.requests import is_placeholder
from logwake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    add_seconds,
)
from logwake.operators.graphs import connected_components
from logwake.operators.joins import join_summary
from logwake.operators.records import filter_with_event_time
from logwake.operators.timelines import (
    time_cuts,
    with_previous_row,
    with_time_slice,
    with_running_total,
)
from logwake.sources.folders import materialised, scratch_folder

# Shorter distances may be geolocation errors, and no airliner exceeds this speed.
MIN_JUMP_KM = 500
MAX_SPEED_KMH = 1000


def compute_peak_rates(records: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Return each IP's total requests, its peak count in any sliding window, and when that peak first occurred.

    Each request increments the IP's count at its event time and decrements it ``window_seconds`` later. The
    windowed count is therefore a running sum, whose cost does not depend on how many requests a window holds.
    """
    request_count = F.col("count")
    stacked_deltas = F.stack(
        F.lit(2),
        F.col("event_ts"),
        request_count,
        add_seconds("event_ts", window_seconds),
        -request_count,
    )
    deltas = (
        filter_with_event_time(records)
        .groupBy("ip", "event_ts")
        .count()
        .select("ip", stacked_deltas.alias("time", "change"))
    )
    boundaries = [
        boundary + offset
        for boundary in time_cuts(records)
        for offset in (0, window_seconds * MICROS_PER_SECOND)
    ]
    return (
        with_running_total(
            with_time_slice(deltas, "time", boundaries), ["ip"], "time", "change"
        )
        .where(F.col("change") > 0)
        .groupBy("ip")
        .agg(
            F.sum("change").alias("requests"),
            F.max("so_far").alias("peak_requests"),
            F.min_by("time", F.struct(-F.col("so_far"), "time")).alias("peak_time"),
        )
    )


def detect_impossible_travel(records: DataFrame) -> DataFrame:
    """Find consecutive geolocated requests by the same user that are too far apart for the elapsed time."""
    geolocated = filter_with_event_time(
        records.where(has_valid_coordinates() & ~is_placeholder("user_id"))
    )
    positions = with_time_slice(
        geolocated.select("user_id", "event_ts", "lat", "lng").distinct(),
        "event_ts",
        time_cuts(records),
    )
    position_pairs = with_previous_row(
        positions, "user_id", ["event_ts", "lat", "lng"]
    ).select(
        "user_id",
        F.col("previous.event_ts").alias("from_time"),
        F.col("event_ts").alias("to_time"),
        F.col("lat").alias("to_lat"),
        F.col("lng").alias("to_lng"),
        great_circle_km(
            F.col("previous.lat"), F.col("previous.lng"), F.col("lat"), F.col("lng")
        ).alias("km"),
    )
    elapsed_hours = micros_between("from_time", "to_time") / (HOUR * MICROS_PER_SECOND)
    return position_pairs.where(
        F.col("km") > F.greatest(F.lit(MIN_JUMP_KM), MAX_SPEED_KMH * elapsed_hours)
    )


def group_users_by_shared_ip(
    records: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Group users into connected components by shared IP, identifying each group by its smallest user ID.

    Placeholder users are excluded and placeholder IPs create no edges. Users of an IP are linked only to its
    smallest user ID, which yields the same components as linking every pair. The result is written to
    ``output_dir``, or to the shared directory by default; intermediate data is deleted.
    """
    ip = F.when(~is_placeholder("ip"), F.col("ip")).alias("ip")
    with scratch_folder(records.sparkSession) as scratch_dir:
        user_ips = materialised(
            records.where(~is_placeholder("user_id")).select("user_id", ip).distinct(),
            scratch_dir,
        )
        return materialised(_compute_user_groups(user_ips, scratch_dir), output_dir)


def _compute_user_groups(user_ips: DataFrame, scratch_dir: str) -> DataFrame:
    ip_summary = user_ips.groupBy("ip").agg(
        F.min("user_id").alias("dst"), F.count("*").alias("users")
    )
    edges = join_summary(user_ips, ip_summary.where(F.col("users") > 1), ["ip"]).select(
        F.col("user_id").alias("src"), "dst"
    )
    components = connected_components(edges, scratch_dir).withColumnRenamed(
        "node", "user_id"
    )

    groups = components.groupBy("component").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    members = join_summary(components, groups, ["component"])
    return (
        user_ips.select("user_id")
        .distinct()
        .join(members, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
