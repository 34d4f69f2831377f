"""Reports on message and file delivery, used to tune job options."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwake.functions.requests import record_digest
from logwake.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    utc_day,
    window_start,
)
from logwake.operators.joins import with_share
from logwake.operators.parsing import (
    filter_valid,
    parse_messages,
    parse_records,
    parse_timed_records,
    validate_messages,
)
from logwake.operators.ranking import exact_percentiles
from logwake.operators.records import filter_with_event_time
from logwake.operators.traffic import window_deadline, is_on_time
from logwake.sources.folders import materialised


def profile_allowed_lateness(messages: DataFrame, max_days: int = 7) -> DataFrame:
    """Count the messages the streaming job would keep and drop for 0 to ``max_days`` days of allowed lateness.

    ``corrected_windows`` counts windows that would get a late update, and ``short_windows`` counts those that
    would permanently miss a message.
    """
    lateness_options = range(max_days + 1)
    lateness_micros = micros_between("deadline", "publish_time")
    days_needed_expr = F.greatest(
        F.floor(lateness_micros / (DAY * MICROS_PER_SECOND)) + 1, F.lit(0)
    )
    days_needed = F.col("days_needed")
    windows = (
        filter_valid(validate_messages(messages))
        .withColumn("deadline", window_deadline("message_ts"))
        .withColumn("days_needed", days_needed_expr)
        .groupBy("deadline")
        .agg(
            F.count("*").alias("messages"),
            F.array(
                *(F.count_if(days_needed <= days) for days in lateness_options)
            ).alias("kept"),
            F.min(F.when(days_needed > 0, days_needed)).alias("first_correction"),
            F.max(days_needed).alias("complete"),
        )
    )
    outcomes = [
        F.struct(
            F.lit(days).alias("lateness_days"),
            F.zeroifnull(F.sum(F.col("kept")[days])).alias("kept"),
            F.zeroifnull(F.sum(F.col("messages") - F.col("kept")[days])).alias(
                "dropped"
            ),
            F.count_if(F.col("first_correction") <= days).alias("corrected_windows"),
            F.count_if(F.col("complete") > days).alias("short_windows"),
        )
        for days in lateness_options
    ]
    return windows.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def profile_grace_periods(
    messages: DataFrame, grace_periods: Sequence[int] = (0, 1, 2, 5, 10, 30, 60, 300)
) -> DataFrame:
    """Count on-time messages and complete windows for each grace period, given in seconds.

    A longer grace period makes a window's first result more accurate, but delays it by the same duration.
    """
    windows = (
        filter_valid(validate_messages(messages))
        .groupBy(window_start("message_ts", MINUTE))
        .agg(
            F.count("*").alias("messages"),
            F.array(
                *(
                    F.count_if(is_on_time("message_ts", MINUTE, grace))
                    for grace in grace_periods
                )
            ).alias("on_time"),
        )
    )
    on_time_by_grace = F.explode(
        F.map_from_arrays(F.lit(list(grace_periods)), "on_time")
    ).alias("grace_seconds", "on_time")
    late_count = F.col("messages") - F.col("on_time")
    return (
        windows.select("messages", on_time_by_grace)
        .groupBy("grace_seconds")
        .agg(
            F.sum("on_time").alias("on_time"),
            F.sum(late_count).alias("late"),
            F.count_if(late_count == 0).alias("complete_windows"),
            F.count_if(late_count > 0).alias("short_windows"),
        )
    )


def count_duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Count distinct requests and their duplicate deliveries by day of first publication.

    Broker ``redeliveries`` reuse the message id; producer ``retries`` resend the record with a new id.
    """
    requests = (
        filter_valid(parse_records(messages))
        .groupBy(record_digest())
        .agg(
            utc_day(F.min("publish_time")).alias("day"),
            F.count("*").alias("deliveries"),
            F.count_distinct("message_id").alias("ids"),
        )
    )
    return requests.groupBy("day").agg(
        F.count("*").alias("requests"),
        F.sum(F.col("ids") - 1).alias("retries"),
        F.sum(F.col("deliveries") - F.col("ids")).alias("redeliveries"),
        F.avg(F.col("deliveries") - 1).alias("overcount"),
    )


def compute_file_delays(lines: DataFrame) -> DataFrame:
    """Compute the cumulative share of each event day's records that landed in files 0, 1, 2, ... days later.

    Use this to decide when a day's batch results are final, or when a backfill is worth running.
    """
    counts_by_delay = (
        filter_valid(parse_timed_records(lines))
        .withColumn("day", utc_day("event_ts"))
        .groupBy("day", F.date_diff(utc_day("file_time"), "day").alias("days_later"))
        .agg(F.count("*").alias("records"))
    )
    by_day = Window.partitionBy("day")
    return counts_by_delay.withColumn(
        "complete",
        F.sum("records").over(by_day.orderBy("days_later"))
        / F.sum("records").over(by_day),
    )


def compute_delivery_lag(messages: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-publish lag, in microseconds, per publish hour.

    Redeliveries are deduplicated. Negative lags caused by clock skew are included unchanged.
    """
    lags = filter_valid(parse_timed_records(messages)).select(
        "message_id",
        window_start("publish_time", HOUR).alias("hour"),
        micros_between("event_ts", "publish_time").alias("lag"),
    )
    percentiles = {"p50_us": 50, "p95_us": 95, "p99_us": 99, "max_us": 100}
    return exact_percentiles(
        lags.distinct(), ["hour"], "lag", percentiles
    ).withColumnRenamed("n", "messages")


def compute_clock_skew(messages: DataFrame) -> DataFrame:
    """Count messages per publish day by how many minute windows the timestamp attribute leads the event time."""
    skew_micros = micros_between(
        window_start("event_ts", MINUTE), window_start("message_ts", MINUTE)
    )
    skews = filter_with_event_time(filter_valid(parse_messages(messages))).select(
        "message_id",
        utc_day("publish_time").alias("day"),
        F.round(skew_micros / (MINUTE * MICROS_PER_SECOND))
        .cast("bigint")
        .alias("shift_minutes"),
    )
    counts = (
        skews.distinct()
        .groupBy("day", "shift_minutes")
        .agg(F.count("*").alias("messages"))
    )
    return with_share(counts, ["day"], "messages")


def compute_backlog(deliveries: DataFrame) -> DataFrame:
    """Compute per-minute ``published``, ``received`` and ``waiting`` message counts, and the ``oldest_wait_ms``.

    A message's receive time is the later of its first delivery and its publish time. Days with a publication or
    a receipt get a row for every minute. Running aggregates are partitioned by day, and carried across days
    using one summary row per day.
    """
    millis_per_minute = 1000 * MINUTE
    minutes_per_day = DAY // MINUTE
    published_ms = F.unix_millis(F.min("publish_time"))
    times = F.array(
        published_ms, F.greatest(published_ms, F.unix_millis(F.min("received_at")))
    )
    messages = deliveries.groupBy("message_id").agg(
        published_ms.alias("since"), times.alias("times")
    )
    events = messages.select(
        "since", F.posexplode("times").alias("is_receipt", "millis")
    )
    is_receipt = F.col("is_receipt") == 1
    active_minutes = events.groupBy(
        F.floor(F.col("millis") / millis_per_minute).alias("minute")
    ).agg(
        F.count_if(~is_receipt).alias("published"),
        F.count_if(is_receipt).alias("received"),
        F.min(F.when(is_receipt, F.col("since"))).alias("since"),
    )
    active_minutes = materialised(
        active_minutes.withColumn("growth", F.col("published") - F.col("received"))
    )

    # A message is in the backlog at the end of a minute if it was published by then and is received later.
    days_asc = Window.orderBy("day")
    minutes_asc = Window.partitionBy("day").orderBy("minute")
    days_desc = Window.orderBy(F.desc("day"))
    minutes_desc = Window.partitionBy("day").orderBy(F.desc("minute"))
    days = (
        active_minutes.groupBy(F.floor(F.col("minute") / minutes_per_day).alias("day"))
        .agg(F.sum("growth").alias("growth"), F.min("since").alias("since"))
        .select(
            "day",
            (F.sum("growth").over(days_asc) - F.col("growth")).alias("waiting_before"),
            F.min("since")
            .over(days_desc.rowsBetween(Window.unboundedPreceding, -1))
            .alias("since_after"),
        )
    )
    day_start = F.col("day") * minutes_per_day
    all_minutes = days.withColumn(
        "minute", F.explode(F.sequence(day_start, day_start + minutes_per_day - 1))
    )
    window_end_ms = (F.col("minute") + 1) * millis_per_minute
    backlog = F.col("waiting_before") + F.zeroifnull(F.sum("growth").over(minutes_asc))
    oldest_ms = F.least(
        "since_after",
        F.min("since").over(minutes_desc.rowsBetween(Window.unboundedPreceding, -1)),
    )
    return all_minutes.join(active_minutes, "minute", "left").select(
        F.timestamp_millis(window_end_ms).alias("window_end"),
        F.zeroifnull("published").alias("published"),
        F.zeroifnull("received").alias("received"),
        backlog.alias("waiting"),
        F.when(oldest_ms < window_end_ms, window_end_ms - oldest_ms).alias(
            "oldest_wait_ms"
        ),
    )
