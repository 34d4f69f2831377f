"""Reports on page popularity and response statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwake.functions.requests import is_client_error, is_server_error
from logwake.functions.times import utc_day
from logwake.operators.ranking import exact_percentiles, top_n_per_group
from logwake.operators.records import page_requests, filter_with_event_time


def get_top_paths(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's most requested paths with their page views and distinct users, breaking ties by path."""
    per_user = (
        filter_with_event_time(page_requests(records))
        .groupBy(utc_day("event_ts").alias("day"), "path", "user_id")
        .count()
    )
    path_counts = per_user.groupBy("day", "path").agg(
        F.sum("count").alias("pageviews"), F.count("*").alias("users")
    )
    top_paths = top_n_per_group(
        path_counts, ["day"], [F.desc("pageviews"), F.asc("path")], top_n
    )
    return top_paths.select("day", "rank", "path", "pageviews", "users")


def compute_response_stats(records: DataFrame) -> DataFrame:
    """Compute per-path request and error counts, and the exact median and 95th percentile of known response sizes."""
    requests = page_requests(records)
    counts = requests.groupBy("path").agg(
        F.count("*").alias("requests"),
        F.count_if(is_client_error()).alias("client_errors"),
        F.count_if(is_server_error()).alias("server_errors"),
    )
    known_sizes = requests.where(F.col("num_bytes") >= 0)
    size_percentiles = exact_percentiles(
        known_sizes, ["path"], "num_bytes", {"median_bytes": 50, "p95_bytes": 95}
    )
    return counts.join(size_percentiles.drop("n"), "path", "left")
