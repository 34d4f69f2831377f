"""Alerts for users who exceed a daily quota of bytes served."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logwake.functions.requests import bytes_served
from logwake.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    add_seconds,
    utc_day,
    window_end,
)
from logwake.operators.caching import cached
from logwake.operators.timelines import with_running_total
from logwake.options import require_at_least, validate_locations
from logwake.sources.keyed_table import KeyedTable
from logwake.streaming.runner import StreamRunner
from logwake.streaming.state import (
    HORIZON_SECONDS,
    with_close_time,
    preaggregate_within_partitions,
    parse_records_within_horizon,
)

QUOTA_BYTES = 10_000_000

_USER_DAY_KEYS = ["user_id", "day"]
_HOURS_PER_DAY = DAY // HOUR
_MICROS_PER_HOUR = HOUR * MICROS_PER_SECOND

# ``instant`` is in epoch microseconds and ``hour`` is in hours since the epoch.
_LEDGER_SCHEMA = "user_id string, instant bigint, bytes bigint, hour bigint"

# Each user's ledger rows are salted into this many buckets to reduce join skew.
_SALT_BUCKETS = 32


class _QuotaAlertsTable(KeyedTable):
    """Alerts merged by minimum ``crossed_at`` and maximum ``day_bytes``.

    Crossing times only move earlier and totals only increase, so an upsert need not read the existing row.
    """

    def merged(self, history: DataFrame) -> DataFrame:
        aggregations = F.min("crossed_at").alias("crossed_at"), F.max(
            "day_bytes"
        ).alias("day_bytes")
        return history.groupBy(*self.keys).agg(*aggregations)


def quota_alerts_table(folder: str) -> KeyedTable:
    """Return the output table of ``quota_alerts``: ``user_id``, ``day``, ``crossed_at`` and ``day_bytes``."""
    return _QuotaAlertsTable(folder, tuple(_USER_DAY_KEYS))


def quota_alerts(
    spark: SparkSession,
    runner: StreamRunner,
    *,
    source: str,
    table: str,
    quota_bytes: int = QUOTA_BYTES,
    horizon_seconds: int = HORIZON_SECONDS,
) -> list[StreamingQuery]:
    """Upsert one alert for each user and UTC day of message time that exceeds the quota.

    Each message id is counted once. Streaming state holds hourly byte totals per user-day, which give the daily total
    and the hour in which the quota was crossed. The exact timestamp comes from a narrow ledger table in the
    checkpoint folder. The ledger is read only when a new message falls in or before that hour, and then only
    for that hour, from the message's timestamp onward.
    """
    validate_locations(source=source, table=table)
    require_at_least(0, quota_bytes=quota_bytes)
    alerts_table = quota_alerts_table(table)
    ledger_path = f"{runner.checkpoint}/ledger"

    def update_ledger_and_alerts(totals: DataFrame, batch_id: int) -> None:
        with cached(totals):
            hour = F.floor(F.col("instant") / _MICROS_PER_HOUR).alias("hour")
            entries = totals.where(F.isnotnull("instant")).select(
                "user_id", "instant", "bytes", hour
            )
            # Each entry is the cumulative total for its timestamp and readers take the max, so retries are idempotent.
            entries.repartitionByRange("instant", "user_id").write.parquet(
                ledger_path, "append", "hour"
            )
            with cached(_filter_over_quota(totals, quota_bytes)) as over_quota:
                updates = over_quota.join(
                    _find_quota_crossings(over_quota, ledger_path, quota_bytes),
                    _USER_DAY_KEYS,
                    "left",
                )
                alerts_table.upsert(
                    updates.select(*_USER_DAY_KEYS, "crossed_at", "day_bytes"), batch_id
                )

    records = parse_records_within_horizon(
        runner.messages(spark, source), horizon_seconds
    )
    return [
        runner.on_change(
            "usage",
            _compute_running_sums(records, horizon_seconds),
            update_ledger_and_alerts,
        )
    ]


def _compute_running_sums(records: DataFrame, horizon_seconds: int) -> DataFrame:
    """Sum ``bytes`` per user, day and ``instant``. Rows with a null ``instant`` hold daily totals and ``by_hour``."""
    usage = records.select(
        "publish_time",
        "message_id",
        "user_id",
        "message_ts",
        bytes_served().alias("bytes"),
    )
    expiring_usage = with_close_time(
        usage.where(F.col("bytes") > 0),
        add_seconds(window_end("message_ts", DAY), horizon_seconds),
    )
    hour_of_day = F.floor(F.pmod(F.unix_seconds("message_ts"), F.lit(DAY)) / HOUR)
    hourly_sums = [
        F.sum(F.when(F.col("hour_of_day") == hour, F.col("bytes")).otherwise(0))
        for hour in range(_HOURS_PER_DAY)
    ]
    return (
        preaggregate_within_partitions(expiring_usage)
        .dropDuplicates(expiring_usage.columns)
        .withColumns({"day": utc_day("message_ts"), "hour_of_day": hour_of_day})
        .withColumn(
            "instant", F.explode(F.array(F.lit(None), F.unix_micros("message_ts")))
        )
        .groupBy(*_USER_DAY_KEYS, "instant", "closes_at")
        .agg(
            F.sum("bytes").alias("bytes"),
            F.when(F.isnull("instant"), F.array(*hourly_sums)).alias("by_hour"),
        )
    )


def _filter_over_quota(totals: DataFrame, quota_bytes: int) -> DataFrame:
    """Return the updated user-days that exceed the quota.

    ``hour`` is the hour in which the quota was crossed, ``through`` is the cumulative bytes at the end of that
    hour, and ``earliest`` is the earliest timestamp updated in this micro-batch.
    """

    def accumulate_until_over_quota(acc: Column, hour_bytes: Column) -> Column:
        return F.when(acc[1] > quota_bytes, acc).otherwise(
            F.array(acc[0] + 1, acc[1] + hour_bytes)
        )

    initial_acc = F.array(F.unix_date("day") * _HOURS_PER_DAY - 1, F.lit(0)).cast(
        "array<bigint>"
    )
    crossing = F.aggregate("by_hour", initial_acc, accumulate_until_over_quota)
    over_quota = totals.where(
        F.isnull("instant") & (F.col("bytes") > quota_bytes)
    ).select(
        *_USER_DAY_KEYS,
        F.col("bytes").alias("day_bytes"),
        crossing[0].alias("hour"),
        crossing[1].alias("through"),
    )
    return over_quota.join(
        totals.groupBy(*_USER_DAY_KEYS).agg(F.min("instant").alias("earliest")),
        _USER_DAY_KEYS,
    )


def _find_quota_crossings(
    over_quota: DataFrame, ledger_path: str, quota_bytes: int
) -> DataFrame:
    """Compute ``crossed_at`` for user-days where it may have changed. Totals before ``earliest`` are unchanged."""
    candidates = over_quota.where(
        F.col("earliest") < (F.col("hour") + 1) * _MICROS_PER_HOUR
    )
    # Collects only one row per calendar hour to the driver.
    earliest_by_hour = dict(candidates.groupBy("hour").agg(F.min("earliest")).collect())
    reader = over_quota.sparkSession.read.schema(_LEDGER_SCHEMA).option(
        "basePath", ledger_path
    )
    entries = reader.parquet(
        *(f"{ledger_path}/hour={hour}" for hour in earliest_by_hour)
    )
    if earliest_by_hour:
        # Most crossings are in the latest hour, and predicate pushdown lets Parquet skip that hour's earlier files.
        latest_hour = max(earliest_by_hour)
        entries = entries.where(
            (F.col("instant") < latest_hour * _MICROS_PER_HOUR)
            | (F.col("instant") >= earliest_by_hour[latest_hour])
        )

    salted = candidates.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    reverse_timeline = (
        entries.withColumn("salt", F.pmod(F.hash("instant"), F.lit(_SALT_BUCKETS)))
        .join(salted, ["user_id", "hour", "salt"])
        .where(F.col("instant") >= F.col("earliest"))
        .groupBy(*_USER_DAY_KEYS, "through", "instant")
        .agg(F.max("bytes").alias("bytes"))
        .withColumns(
            {
                "back": -F.col("instant"),
                "slice": F.floor(-F.col("instant") / MICROS_PER_SECOND),
            }
        )
    )
    later_bytes = F.col("so_far") - F.col("bytes")
    return (
        with_running_total(reverse_timeline, _USER_DAY_KEYS, "back", "bytes")
        .where(F.col("through") - later_bytes > quota_bytes)
        .groupBy(*_USER_DAY_KEYS)
        .agg(F.timestamp_micros(F.min("instant")).alias("crossed_at"))
    )
