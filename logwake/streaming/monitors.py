"""Streaming metrics per time window, updated as messages arrive.

Unless documented otherwise, a job counts messages whose timestamp is within ``horizon_seconds`` of their publish
time, and evicts a window's state once no such message can arrive. Use the ``*_table`` functions to read the outputs.
"""

import logging
import threading
import time

from pyspark.sql import DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwake.functions.requests import is_server_error, record_digest
from logwake.functions.sketches import hll_sketch
from logwake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    add_seconds,
    window_start,
)
from logwake.operators.caching import cached
from logwake.operators.parsing import (
    filter_valid,
    parse_timed_records,
    validate_messages,
)
from logwake.operators.ranking import top_n_per_group
from logwake.operators.records import page_requests
from logwake.options import require_at_least, validate_locations
from logwake.schemas import AUDIT_SCHEMA
from logwake.sources.keyed_table import KeyedTable
from logwake.streaming.runner import StreamRunner
from logwake.streaming.state import (
    HORIZON_SECONDS,
    with_close_time,
    flag_first_seen,
    parse_records_within_horizon,
    filter_within_horizon,
)

log = logging.getLogger(__name__)


def distinct_traffic_table(folder: str) -> KeyedTable:
    """Return the output table of ``distinct_traffic``: ``minute`` and ``pageviews``."""
    return KeyedTable(folder, ("minute",))


def distinct_traffic(
    spark: SparkSession,
    runner: StreamRunner,
    *,
    source: str,
    table: str,
    horizon_seconds: int = HORIZON_SECONDS,
) -> list[StreamingQuery]:
    """Count deduplicated page views per minute of event time.

    A producer retry gets a new message id, so requests are deduplicated on their nine fields. Storing the
    SHA-256 digest instead of the fields reduces the state to an eighth of the size.
    """
    validate_locations(source=source, table=table)
    output_table = distinct_traffic_table(table)

    def upsert_pageviews(batch_df: DataFrame, batch_id: int) -> None:
        new_counts = (
            batch_df.where("is_first")
            .groupBy("minute")
            .agg(F.count("*").alias("pageviews"))
        )
        previous_counts = output_table.before(
            batch_id, like=new_counts
        ).withColumnRenamed("pageviews", "known")
        total = F.col("pageviews") + F.coalesce("known", F.lit(0))
        output_table.upsert(
            new_counts.join(previous_counts, "minute", "left").select(
                "minute", total.alias("pageviews")
            ),
            batch_id,
        )

    records = filter_valid(parse_timed_records(runner.messages(spark, source)))
    requests = filter_within_horizon(records, "event_ts", horizon_seconds).select(
        "publish_time",
        window_start("event_ts", MINUTE).alias("minute"),
        record_digest().alias("request"),
    )
    expiring_requests = with_close_time(
        requests, add_seconds("minute", MINUTE + horizon_seconds)
    )
    return [
        runner.on_change(
            "requests", flag_first_seen(expiring_requests), upsert_pageviews
        )
    ]


def error_rate_table(folder: str) -> KeyedTable:
    """Return the output table of ``error_rate``: ``window_end``, ``requests``, ``errors`` and ``error_rate``."""
    return KeyedTable(folder, ("window_end",))


def error_rate(
    spark: SparkSession,
    runner: StreamRunner,
    *,
    source: str,
    table: str,
    window_seconds: int = 5 * MINUTE,
    slide_seconds: int = MINUTE,
    horizon_seconds: int = HORIZON_SECONDS,
) -> list[StreamingQuery]:
    """Track the server error rate over sliding windows of message time."""
    validate_locations(source=source, table=table)
    require_at_least(1, slide_seconds=slide_seconds)
    require_at_least(slide_seconds, window_seconds=window_seconds)
    records = parse_records_within_horizon(
        runner.messages(spark, source), horizon_seconds
    )
    window = F.window(
        "message_ts", f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )
    windowed = records.select(
        "publish_time", "http_response", window["end"].alias("window_end")
    )
    rates = (
        with_close_time(windowed, add_seconds("window_end", horizon_seconds))
        .groupBy("window_end", "closes_at")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_server_error()).alias("errors"),
        )
        .select(
            "window_end",
            "requests",
            "errors",
            (F.col("errors") / F.col("requests")).alias("error_rate"),
        )
    )
    return [
        runner.with_window_state().on_change(
            "rates", rates, error_rate_table(table).upsert
        )
    ]


def top_paths_table(folder: str) -> KeyedTable:
    """Return the output table of ``top_paths``: ``hour``, ``rank``, ``path`` and ``pageviews``."""
    return KeyedTable(folder, ("hour", "rank"))


def top_paths(
    spark: SparkSession,
    runner: StreamRunner,
    *,
    source: str,
    table: str,
    places: int = 5,
    horizon_seconds: int = HORIZON_SECONDS,
) -> list[StreamingQuery]:
    """Maintain a ranking of the most requested paths per hour of message time.

    Counts only increase, so an hour's ranking can be recomputed from its previous ranking and the updated paths.
    """
    validate_locations(source=source, table=table)
    require_at_least(1, places=places)
    output_table = top_paths_table(table)

    def select_top_paths(counts: DataFrame) -> DataFrame:
        return top_n_per_group(
            counts, ["hour"], [F.desc("pageviews"), F.asc("path")], places
        )

    def upsert_rankings(batch_df: DataFrame, batch_id: int) -> None:
        with cached(select_top_paths(batch_df)) as candidates:
            previous_top = output_table.before(batch_id, like=candidates).join(
                candidates, "hour", "left_semi"
            )
            counts = (
                candidates.unionByName(previous_top)
                .groupBy("hour", "path")
                .agg(F.max("pageviews").alias("pageviews"))
            )
            output_table.upsert(
                select_top_paths(counts).select("hour", "rank", "path", "pageviews"),
                batch_id,
            )

    records = page_requests(
        parse_records_within_horizon(runner.messages(spark, source), horizon_seconds)
    )
    counts = _group_by_hour(records, horizon_seconds, "path").agg(
        F.count("*").alias("pageviews")
    )
    return [runner.on_change("paths", counts.drop("closes_at"), upsert_rankings)]


def hourly_users_table(folder: str) -> KeyedTable:
    """Return the output table of ``hourly_users``: ``hour``, ``pageviews`` and ``users``."""
    return KeyedTable(folder, ("hour",))


def hourly_users(
    spark: SparkSession,
    runner: StreamRunner,
    *,
    source: str,
    table: str,
    horizon_seconds: int = HORIZON_SECONDS,
) -> list[StreamingQuery]:
    """Count page views and estimate distinct users per hour of message time, using one HLL sketch per hour."""
    validate_locations(source=source, table=table)
    records = parse_records_within_horizon(
        runner.messages(spark, source), horizon_seconds
    )
    hourly_stats = _group_by_hour(records, horizon_seconds).agg(
        F.count("*").alias("pageviews"),
        F.hll_sketch_estimate(hll_sketch("user_id")).alias("users"),
    )
    return [
        runner.with_window_state().on_change(
            "hours", hourly_stats.drop("closes_at"), hourly_users_table(table).upsert
        )
    ]


def dead_letter_rate(
    spark: SparkSession,
    runner: StreamRunner,
    *,
    source: str,
    table: str,
    window_seconds: int = 10 * MINUTE,
) -> list[StreamingQuery]:
    """Append the message rejection rate for each window of publish time, once the window closes."""
    validate_locations(source=source, table=table)
    require_at_least(1, window_seconds=window_seconds)
    rates = (
        validate_messages(runner.messages(spark, source))
        .groupBy(F.window("publish_time", f"{window_seconds} seconds"))
        .agg(F.count("*").alias("messages"), F.count("problem").alias("rejected"))
        .select(F.col("window.end").alias("window_end"), "messages", "rejected")
        .withColumn("rejected_share", F.col("rejected") / F.col("messages"))
    )
    return [runner.with_window_state().append("rates", rates, table)]


def processing_lag_table(folder: str) -> KeyedTable:
    """Return the output table of ``processing_lag``.

    Each ``minute`` has ``events``, lag statistics, ``behind`` and ``last_processed``.
    """
    return KeyedTable(folder, ("minute",))


def processing_lag(
    spark: SparkSession,
    runner: StreamRunner,
    *,
    audit_table: str,
    table: str,
    limit_seconds: int = 5 * MINUTE,
) -> list[StreamingQuery]:
    """Monitor an audit table's folder and log a warning while the job that writes to it is lagging.

    Lag is processing time minus event time. A minute of processing time is flagged as ``behind`` when its
    median lag exceeds the limit; the median is robust to a few producers with delays or clock skew.
    A stalled job writes nothing, so a timer also warns once the latest audit row is older than the limit.
    """
    validate_locations(audit_table=audit_table, table=table)
    require_at_least(0, limit_seconds=limit_seconds)
    output_table = processing_lag_table(table)

    def get_latest_stats(lag_stats: DataFrame) -> Row | None:
        return (
            lag_stats.withColumn("seconds", F.unix_seconds("last_processed"))
            .orderBy(F.desc("minute"))
            .first()
        )

    previous_stats = (
        get_latest_stats(output_table.read(spark))
        if output_table.exists(spark)
        else None
    )
    last_processed = previous_stats.seconds if previous_stats else time.time()

    def upsert_and_check_lag(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_processed
        with cached(batch_df):
            output_table.upsert(batch_df, batch_id)
            latest = get_latest_stats(batch_df)
        if latest:
            last_processed = latest.seconds
        if latest and latest.behind:
            log.warning(
                "%s is behind: events are processed after %.0f s",
                audit_table,
                latest.median_lag_seconds,
            )

    def warn_if_stalled() -> None:
        if (idle_seconds := time.time() - last_processed) > limit_seconds:
            log.warning(
                "%s has stalled: no event was processed for %.0f s",
                audit_table,
                idle_seconds,
            )

    def poll_for_stalls() -> None:
        while query.isActive:
            if query.lastProgress:
                warn_if_stalled()
            time.sleep(max(1, runner.trigger_seconds))

    lag = micros_between("event_timestamp", "processing_timestamp") / MICROS_PER_SECOND
    lag_stats = (
        spark.readStream.schema(AUDIT_SCHEMA)
        .parquet(audit_table)
        .withWatermark("processing_timestamp", "1 minute")
        .groupBy(F.window("processing_timestamp", "1 minute"))
        .agg(
            F.count("*").alias("events"),
            F.percentile_approx(lag, [0.5, 0.95, 1.0], 1000).alias("lags"),
            F.max("processing_timestamp").alias("last_processed"),
        )
        .select(
            F.col("window.start").alias("minute"),
            "events",
            F.col("lags")[0].alias("median_lag_seconds"),
            F.col("lags")[1].alias("p95_lag_seconds"),
            F.col("lags")[2].alias("max_lag_seconds"),
            (F.col("lags")[0] > limit_seconds).alias("behind"),
            "last_processed",
        )
    )
    query = runner.with_window_state().on_change("lag", lag_stats, upsert_and_check_lag)
    if runner.available_now:
        query.awaitTermination()
        warn_if_stalled()
    else:
        threading.Thread(target=poll_for_stalls, daemon=True).start()
    return [query]


def _group_by_hour(records: DataFrame, horizon_seconds: int, *keys: str) -> GroupedData:
    hourly = records.withColumn("hour", window_start("message_ts", HOUR))
    return with_close_time(hourly, add_seconds("hour", HOUR + horizon_seconds)).groupBy(
        "hour", *keys, "closes_at"
    )
