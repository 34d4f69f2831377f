"""Reports on request geolocation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwake.functions.geo import grid_cell, has_valid_coordinates
from logwake.functions.requests import is_placeholder
from logwake.operators.joins import join_summary
from logwake.operators.records import filter_with_event_time, with_event_time
from logwake.operators.timelines import forward_fill_nulls, time_cuts, with_time_slice


def aggregate_grid_traffic(records: DataFrame) -> DataFrame:
    """Aggregate page views, distinct users and bytes per one-degree grid cell, skipping invalid coordinates."""
    by_cell = records.where(has_valid_coordinates()).groupBy(*grid_cell())
    return by_cell.agg(
        F.count("*").alias("pageviews"),
        F.count_distinct("user_id").alias("users"),
        F.sum("num_bytes").alias("total_bytes"),
    )


def fill_missing_positions(records: DataFrame) -> DataFrame:
    """Return the records that lack valid coordinates, forward-filled with their IP's last known position.

    Ties on event time resolve to the smallest position. ``lat`` and ``lng`` are null if the IP had no known
    position yet or is a placeholder, or if the record has no event time.
    """
    position = F.when(has_valid_coordinates(), F.struct("lat", "lng")).alias("position")
    ip_positions = (
        filter_with_event_time(records.where(~is_placeholder("ip")))
        .select("ip", "event_ts", position)
        .distinct()
    )
    last_known = forward_fill_nulls(
        with_time_slice(ip_positions, "event_ts", time_cuts(records)),
        "ip",
        "event_ts",
        "position",
    )
    missing_position = with_event_time(records.where(~has_valid_coordinates()))
    filled = join_summary(missing_position, last_known, ["ip", "event_ts"], "left")
    return filled.select("user_id", "ip", "timestamp", "position.lat", "position.lng")
