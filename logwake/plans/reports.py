"""Plans that run the read-only reports against the data directory."""

from pyspark.sql import DataFrame, SparkSession

from logwake.reports import (
    abuse,
    audience,
    delivery,
    estimates,
    navigation,
    pages,
    places,
    quality,
    traffic,
)
from logwake.reports.attribution import compute_referral_attribution
from logwake.sources.dataset import (
    log_lines,
    log_messages,
    message_deliveries,
    request_logs,
)
from logwake.sources.folders import create_unique_folder
from logwake.sources.tables import read_table, replace_table


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field names and JSON types observed in the log files."""
    return quality.detect_schema_drift(log_lines(spark, data_dir))


def reconcile_batch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare batch and streaming page view counts per minute."""
    return quality.reconcile_minute_counts(
        log_lines(spark, data_dir), log_messages(spark, data_dir)
    )


def unmatched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that appear in either the log files or the topic, but not both."""
    return quality.find_unmatched_records(
        log_lines(spark, data_dir), log_messages(spark, data_dir)
    )


def topic_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consumer backlog size and the age of the oldest pending message per minute."""
    return delivery.compute_backlog(message_deliveries(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute completed checkouts to referral sources using first-touch, last-touch and linear models."""
    return compute_referral_attribution(request_logs(spark, data_dir))


def allowed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many messages an allowed lateness of 0 to 7 days would keep and drop."""
    return delivery.profile_allowed_lateness(log_messages(spark, data_dir))


def grace_period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that would be on time under each candidate grace period."""
    return delivery.profile_grace_periods(log_messages(spark, data_dir))


def repeated_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much redeliveries and retries inflate the streaming counts per day."""
    return delivery.count_duplicate_deliveries(log_messages(spark, data_dir))


def file_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days it takes for all of a day's records to land in files."""
    return delivery.compute_file_delays(log_lines(spark, data_dir))


def delivery_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of request-to-publish latency per hour."""
    return delivery.compute_delivery_lag(log_messages(spark, data_dir))


def clock_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a message's two timestamps fall in different minutes."""
    return delivery.compute_clock_skew(log_messages(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page views, bytes and distinct users by minute, hour and day."""
    return traffic.roll_up_traffic(request_logs(spark, data_dir))


def minute_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled time series of page views per minute, flagging spikes and periods with no traffic."""
    return traffic.compute_minute_trend(request_logs(spark, data_dir))


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of elevated server errors and count the affected users."""
    return traffic.detect_incidents(request_logs(spark, data_dir))


def daily_peak_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak and 95th-percentile five-minute traffic volume per day."""
    return traffic.compute_peak_bandwidth(request_logs(spark, data_dir))


def top_paths_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested paths per day."""
    return pages.get_top_paths(request_logs(spark, data_dir))


def path_response_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request counts, error counts and exact response size percentiles per path."""
    return pages.compute_response_stats(request_logs(spark, data_dir))


def geo_grid_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic on a one-degree latitude/longitude grid."""
    return places.aggregate_grid_traffic(request_logs(spark, data_dir))


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that lack coordinates, forward-filled with their IP's last known position."""
    return places.fill_missing_positions(request_logs(spark, data_dir))


def user_agent_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each browser or crawler family's share of page views per day."""
    return audience.compute_user_agent_share(request_logs(spark, data_dir))


def user_bandwidth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by bytes served and compute the cumulative share."""
    return audience.rank_users_by_bandwidth(request_logs(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's requests into sessions separated by more than 30 minutes of inactivity."""
    return audience.sessionize(request_logs(spark, data_dir))


def entry_page_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session counts and bounce rates per entry page."""
    return audience.summarize_entry_pages(user_sessions(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active users, along with new users."""
    return audience.count_active_users(request_logs(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who return on each day after their first visit."""
    return audience.compute_cohort_retention(request_logs(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize visitor transitions between consecutive paths."""
    return navigation.compute_path_transitions(request_logs(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages from which visitors navigate to a path that is not found."""
    return navigation.find_broken_links(request_logs(spark, data_dir))


def path_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily user conversion funnel from catalogue to completed checkout."""
    return navigation.compute_funnel(request_logs(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each path in the navigation graph."""
    return navigation.compute_path_pagerank(request_logs(spark, data_dir))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each path's click depth from the home page using observed transitions."""
    return navigation.compute_click_depth(request_logs(spark, data_dir))


def ip_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each IP's peak request count over a 60-second sliding window."""
    return abuse.compute_peak_rates(request_logs(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive requests by the same user that imply an impossible travel speed."""
    return abuse.detect_impossible_travel(request_logs(spark, data_dir))


def link_users_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users who are connected through shared IP addresses."""
    return abuse.group_users_by_shared_ip(request_logs(spark, data_dir))


def approx_byte_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of response size per day."""
    return estimates.estimate_size_quantiles(request_logs(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, IPs and paths that account for the most traffic."""
    return estimates.find_heavy_hitters(request_logs(spark, data_dir))


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day, per week and overall from stored daily sketches."""
    sketch_table = f"{create_unique_folder(spark, 'user_sketches')}/table"
    replace_table(
        estimates.build_daily_user_sketches(request_logs(spark, data_dir)), sketch_table
    )
    return estimates.estimate_unique_users(read_table(spark, sketch_table))
