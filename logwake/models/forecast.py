"""Hourly page view forecasting based on daily and weekly seasonality."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwake.functions.times import HOUR, add_seconds
from logwake.operators.records import filter_with_event_time
from logwake.operators.traffic import count_per_window
from logwake.options import require_at_least

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY

# Weight of the hour-of-week median in the forecast. It captures weekday-specific patterns, but is based on
# few observations.
SAME_HOUR_WEIGHT = 0.25


def forecast_next_week(
    records: DataFrame, start_date: date, training_weeks: int = 3
) -> DataFrame:
    """Return ``hour``, ``actual`` and ``forecast`` for the week after a training period starting on ``start_date``.

    The seasonal component is the weekday's median total times the hour's median share of its day. Medians keep
    traffic spikes and outages in the training period from carrying over into the forecast.
    """
    require_at_least(1, training_weeks=training_weeks)
    hour_index = F.col("id")
    calendar = records.sparkSession.range((training_weeks + 1) * HOURS_PER_WEEK).select(
        add_seconds(
            F.lit(datetime.combine(start_date, time(), UTC)), hour_index * HOUR
        ).alias("hour"),
        F.floor(hour_index / HOURS_PER_WEEK).alias("week"),
        F.floor(hour_index % HOURS_PER_WEEK / HOURS_PER_DAY).alias("weekday"),
        (hour_index % HOURS_PER_DAY).alias("hour_of_day"),
    )
    counts = count_per_window(
        filter_with_event_time(records), "event_ts", HOUR
    ).withColumnRenamed("window_start", "hour")
    hourly_views = (
        calendar.join(counts, "hour", "left")
        .withColumn("actual", F.zeroifnull("pageviews"))
        .withColumn(
            "day_total", F.sum("actual").over(Window.partitionBy("week", "weekday"))
        )
    )

    def training_median(value: Column, *partition_columns: str) -> Column:
        return F.median(F.when(F.col("week") < training_weeks, value)).over(
            Window.partitionBy(*partition_columns)
        )

    hourly_share = F.zeroifnull(
        training_median(F.try_divide("actual", "day_total"), "hour_of_day")
    )
    seasonal_component = training_median(F.col("day_total"), "weekday") * hourly_share
    same_hour_median = training_median(F.col("actual"), "weekday", "hour_of_day")
    forecast = (
        1 - SAME_HOUR_WEIGHT
    ) * seasonal_component + SAME_HOUR_WEIGHT * same_hour_median
    next_week = hourly_views.withColumn("forecast", forecast).where(
        F.col("week") == training_weeks
    )
    return next_week.select("hour", "actual", "forecast")
