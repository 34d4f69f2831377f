"""Plans that train the models on the historical logs in the data directory."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from logwake.models.anomalies import detect_anomalous_days
from logwake.models.bots import bot_scores, count_human_and_bot_views
from logwake.models.forecast import forecast_next_week
from logwake.models.segments import user_segments
from logwake.sources.dataset import bot_reviews, request_logs


def forecast_hourly_traffic(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 2, 1)
) -> DataFrame:
    """Train on three weeks of data and forecast hourly page views for the fourth."""
    return forecast_next_week(request_logs(spark, data_dir), first_day)


def cluster_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by request count, bytes and page diversity."""
    return user_segments(request_logs(spark, data_dir))


def classify_bots(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2025, 3, 6, tzinfo=UTC),
) -> DataFrame:
    """Predict each user's bot probability, training on review labels from before ``train_before``."""
    return bot_scores(
        request_logs(spark, data_dir), bot_reviews(spark, data_dir), train_before
    )


def human_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily page views, split into human and likely bot traffic."""
    return count_human_and_bot_views(
        request_logs(spark, data_dir), classify_bots(spark, data_dir)
    )


def unusual_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every user-day by anomaly score."""
    return detect_anomalous_days(request_logs(spark, data_dir))
