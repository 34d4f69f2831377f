"""Incrementally maintain each user's IP address history as validity intervals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwake.functions.requests import is_placeholder
from logwake.functions.times import utc_day
from logwake.jobs.intake import usable_records
from logwake.operators.caching import cached
from logwake.operators.parsing import parse_records
from logwake.operators.records import filter_with_event_time
from logwake.operators.timelines import time_cuts, with_time_slice
from logwake.options import side_output_path, validate_locations
from logwake.sources.folders import exists, make_folder, write_bytes
from logwake.sources.tables import (
    append_to_day_partitions,
    collect_distinct_days,
    read_day_partitions,
    read_table,
    replace_days,
    replace_table,
)
from logwake.sources.text_files import stream_lines
from logwake.streaming.runner import StreamRunner, await_all

_OBSERVATIONS_SCHEMA = "user_id string, ip string, event_ts timestamp, day string"
_IP_INTERVALS_SCHEMA = (
    "user_id string, ip string, valid_from timestamp, valid_to timestamp, last_seen timestamp, "
    "moved boolean, day string"
)


def update_address_history(
    spark: SparkSession,
    *,
    history: str,
    input_path: str,
    table: str,
    checkpoint: str,
    rejects: str | None = None,
) -> None:
    """Merge unprocessed log files into each user's IP address history.

    Each row is an interval of consecutive requests by a user from one ``ip``, from ``valid_from`` to ``last_seen``.
    ``valid_to`` is the start of the next interval. Timestamp ties resolve to the smallest address, and placeholders
    are excluded. The first run bootstraps the table from the typed ``history`` table, which is not read again.

    A late record can split an interval, so observations are stored under the checkpoint directory, partitioned by
    day. Each run recomputes intervals for the affected days only, then merges them across days. Files may arrive
    out of order or more than once.
    """
    rejects = rejects or side_output_path(table, "rejects")
    validate_locations(
        history=history,
        input_path=input_path,
        table=table,
        checkpoint=checkpoint,
        rejects=rejects,
    )
    observations_path, intervals_path = (
        make_folder(spark, f"{checkpoint}/{name}")
        for name in ("sightings", "daily_stays")
    )

    def merge_records(records: DataFrame) -> None:
        with cached(_extract_ip_observations(records)) as new_df:
            affected_days = collect_distinct_days(new_df)
            # Computing slice boundaries takes two passes, so do it while the new observations are cached.
            existing_df = read_day_partitions(
                spark,
                observations_path,
                "parquet",
                _OBSERVATIONS_SCHEMA,
                only=affected_days,
            )
            slice_boundaries = time_cuts(existing_df.unionByName(new_df), "event_ts")
            append_to_day_partitions(
                new_df, observations_path, order=["user_id", "event_ts"]
            )
        # Re-read the observations from the sorted files so they compress better in the shuffle.
        affected_df = read_day_partitions(
            spark,
            observations_path,
            "parquet",
            _OBSERVATIONS_SCHEMA,
            only=affected_days,
        )
        replace_days(
            _build_daily_intervals(affected_df, slice_boundaries), intervals_path
        )
        replace_table(
            _merge_intervals(
                read_day_partitions(
                    spark, intervals_path, "parquet", _IP_INTERVALS_SCHEMA
                ),
                "user_id",
            ).drop("moved"),
            table,
        )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with usable_records(
            parse_records(lines),
            ["user_id", "ip", "timestamp"],
            f"{rejects}/batch={batch_id}",
        ) as valid_df:
            merge_records(valid_df)

    if not exists(spark, f"{checkpoint}/_has_history"):
        merge_records(read_table(spark, history))
        write_bytes(spark, f"{checkpoint}/_has_history", b"")
    await_all(
        [
            StreamRunner(checkpoint, available_now=True).on_final(
                "files", stream_lines(spark, input_path), process_batch
            )
        ]
    )


def _extract_ip_observations(records: DataFrame) -> DataFrame:
    valid_df = filter_with_event_time(
        records.where(~is_placeholder("user_id") & ~is_placeholder("ip"))
    )
    return (
        valid_df.select("user_id", "ip", "event_ts")
        .distinct()
        .withColumn("day", utc_day("event_ts").cast("string"))
    )


def _build_daily_intervals(
    observations: DataFrame, slice_boundaries: list[int]
) -> DataFrame:
    """Build IP intervals per user and day.

    Observations are shuffled once, by time slice; later shuffles move only the aggregated intervals.
    """
    slice_keys = ("user_id", "day", "slice")
    sliced_df = with_time_slice(observations, "event_ts", slice_boundaries).repartition(
        *slice_keys
    )
    deduped_df = sliced_df.groupBy(
        *slice_keys, F.col("event_ts").alias("valid_from")
    ).agg(F.min("ip").alias("ip"))
    point_intervals = deduped_df.withColumns(
        {
            "valid_to": F.lit(None).cast("timestamp"),
            "last_seen": F.col("valid_from"),
            "moved": F.lit(False),
        }
    )
    return _merge_intervals(
        _merge_intervals(point_intervals, *slice_keys), "user_id", "day"
    )


def _merge_intervals(intervals: DataFrame, *keys: str) -> DataFrame:
    """Merge each key's consecutive same-IP intervals that were computed over separate time ranges.

    ``moved`` is true once an interval has a known predecessor, and ``valid_to`` is set once it has a known successor.
    An interval with both is final and gets its own window partition, so only the first and last intervals of each
    time range need to be processed in the same task.
    """
    is_final = F.col("moved") & F.isnotnull("valid_to")
    window_spec = Window.partitionBy(*keys, "apart").orderBy("valid_from")
    linked_df = intervals.withColumn(
        "apart", F.when(is_final, F.col("valid_from"))
    ).withColumns(
        {
            "moved": F.col("moved") | (F.col("ip") != F.lag("ip").over(window_spec)),
            "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window_spec)),
        }
    )
    return (
        linked_df.withColumn("moves", F.count_if("moved").over(window_spec))
        .groupBy(*keys, "apart", "moves", "ip")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(
            *keys,
            "ip",
            "valid_from",
            "valid_to",
            "last_seen",
            (F.col("moves") > 0).alias("moved"),
        )
    )
