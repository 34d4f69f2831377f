"""Streaming page view counts with corrections for late messages.

A window's history is a series of append-only rows called *panes*: the on-time count at the deadline, followed by
running totals as late messages arrive. Panes are cumulative, so summing them would overcount; the current total is
their maximum. Messages that exceed the allowed lateness are dropped.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logwake.functions.times import DAY, MINUTE, add_seconds
from logwake.operators.parsing import filter_valid, validate_messages
from logwake.operators.traffic import (
    GRACE_SECONDS,
    window_deadline,
    is_on_time,
    with_window,
)
from logwake.options import require_at_least, validate_locations
from logwake.sources.tables import read_table
from logwake.streaming.dead_letters import flush_dead_letters
from logwake.streaming.runner import StreamRunner
from logwake.streaming.state import with_close_time, preaggregate_within_partitions

LATENESS_DAYS = 1

PANE_COLUMNS = ("pageviews", "window_end", "timing")

# Adjacent windows share a state row, since each row costs a call into Python.
_WINDOWS_PER_STATE = 128
_PANES_PER_RUN = 10_000


def late_traffic(
    spark: SparkSession,
    runner: StreamRunner,
    *,
    source: str,
    table: str,
    dead_letters: str,
    window_seconds: int = MINUTE,
    grace_seconds: int = GRACE_SECONDS,
    lateness_days: int = LATENESS_DAYS,
) -> list[StreamingQuery]:
    """Append each window's on-time count and corrected totals, routing invalid messages to the dead-letter folder.

    Each micro-batch writes one correction per affected window, covering all of its late messages in that batch.
    """
    validate_locations(source=source, table=table, dead_letters=dead_letters)
    validated_df = validate_messages(runner.messages(spark, source))
    panes = emit_window_panes(
        filter_valid(validated_df), window_seconds, grace_seconds, lateness_days
    )
    return [
        runner.with_window_state().append("panes", panes.select(*PANE_COLUMNS), table),
        flush_dead_letters(validated_df, dead_letters, runner),
    ]


def pane_history(
    spark: SparkSession,
    runner: StreamRunner,
    *,
    source: str,
    table: str,
    window_seconds: int = MINUTE,
    grace_seconds: int = GRACE_SECONDS,
    lateness_days: int = LATENESS_DAYS,
) -> list[StreamingQuery]:
    """Append each window's full history: the on-time count, then one running total per late message.

    Invalid messages are dropped.
    """
    validate_locations(source=source, table=table)
    messages = filter_valid(validate_messages(runner.messages(spark, source)))
    panes = _explode_late_panes(
        emit_window_panes(messages, window_seconds, grace_seconds, lateness_days)
    )
    return [
        runner.with_window_state().append("panes", panes.select(*PANE_COLUMNS), table)
    ]


def read_panes(spark: SparkSession, table: str) -> DataFrame:
    """Read all panes written so far as ``pageviews``, ``window_end`` and ``timing`` ('on_time' or 'late')."""
    return read_table(spark, table)


def get_latest_totals(panes: DataFrame) -> DataFrame:
    """Return the latest total for each window."""
    return (
        panes.groupBy("window_end")
        .agg(F.max("pageviews").alias("pageviews"))
        .select("pageviews", "window_end")
    )


def filter_within_lateness(
    messages: DataFrame,
    window_seconds: int = MINUTE,
    grace_seconds: int = GRACE_SECONDS,
    lateness_days: int = LATENESS_DAYS,
) -> DataFrame:
    """Keep messages published before their window expires, adding ``window_end`` and ``expires_at``."""
    expires_at = add_seconds(
        window_deadline("message_ts", window_seconds, grace_seconds),
        lateness_days * DAY,
    )
    windowed_df = with_window(messages, "message_ts", window_seconds).withColumn(
        "expires_at", expires_at
    )
    return windowed_df.where(F.col("publish_time") < F.col("expires_at"))


def count_open_windows(messages: DataFrame) -> DataFrame:
    """Count ``filter_within_lateness`` output per window for update mode, keeping state until the window expires."""
    windows = with_close_time(messages, F.col("expires_at")).groupBy(
        "window_end", "closes_at"
    )
    return windows.agg(F.count("*").alias("pageviews")).drop("closes_at")


def emit_window_panes(
    messages: DataFrame,
    window_seconds: int = MINUTE,
    grace_seconds: int = GRACE_SECONDS,
    lateness_days: int = LATENESS_DAYS,
) -> DataFrame:
    """Return a stream of panes, each with its number of new messages in ``added``.

    No Spark output mode waits for a deadline and then emits updates, so this uses custom state. Messages are
    pre-aggregated within each partition, so a high-volume window reaches the stateful operator as only a few rows.
    """
    require_at_least(1, window_seconds=window_seconds)
    require_at_least(0, grace_seconds=grace_seconds, lateness_days=lateness_days)
    # Offsets from a window's end to its deadline and its expiry. State timestamps are epoch milliseconds.
    grace_ms = 1000 * grace_seconds
    ttl_ms = 1000 * (grace_seconds + lateness_days * DAY)

    def update_window_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        # Maps window end to [emitted total, pending late count, pending on-time count].
        windows = {
            end: counts for end, *counts in (state.get[0] if state.exists else [])
        }
        for batch in batches:
            for end, was_on_time, count in zip(
                *(batch[name].tolist() for name in ("end", "is_on_time", "copies"))
            ):
                windows.setdefault(end, [0, 0, 0])[2 if was_on_time else 1] += count

        watermark_ms, panes = state.getCurrentWatermarkMs(), []
        for end, (total, late, on_time) in windows.items():
            if watermark_ms >= end + grace_ms:
                panes += [
                    (end, total + on_time, on_time, "on_time"),
                    (end, total + on_time + late, late, "late"),
                ]
                windows[end] = [total + on_time + late, 0, 0]

        if unexpired := [
            [end, *counts]
            for end, counts in windows.items()
            if watermark_ms < end + ttl_ms
        ]:
            state.update((unexpired,))
            timeout_ms = min(
                end + (grace_ms if watermark_ms < end + grace_ms else ttl_ms)
                for end, *_ in unexpired
            )
            # Subtract 1 ms because a timeout fires only once the watermark is strictly past it.
            state.setTimeoutTimestamp(max(1, timeout_ms - 1))
        else:
            state.remove()
        if nonempty_panes := [pane for pane in panes if pane[2]]:
            yield pd.DataFrame(
                nonempty_panes, columns=["end", "pageviews", "added", "timing"]
            )

    on_time = is_on_time("message_ts", window_seconds, grace_seconds)
    close_time = F.when(on_time, add_seconds("window_end", grace_seconds)).otherwise(
        F.col("expires_at")
    )
    accepted_df = filter_within_lateness(
        messages, window_seconds, grace_seconds, lateness_days
    ).withColumn("is_on_time", on_time)
    projected_df = with_close_time(accepted_df, F.unix_micros(close_time)).select(
        F.unix_millis("window_end").alias("end"), "is_on_time", "closes_at"
    )
    return (
        preaggregate_within_partitions(projected_df)
        .withColumn(
            "stretch",
            F.floor(F.col("end") / (1000 * window_seconds * _WINDOWS_PER_STATE)),
        )
        .groupBy("stretch")
        .applyInPandasWithState(
            update_window_state,
            "end bigint, pageviews bigint, added bigint, timing string",
            "windows array<array<bigint>>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .withColumn("window_end", F.timestamp_millis("end"))
    )


def _explode_late_panes(panes: DataFrame) -> DataFrame:
    """Explode late panes into one running total per message, chunking and repartitioning first to avoid skew."""
    total = F.col("pageviews")
    first_total = F.when(
        F.col("timing") == "late", total - F.col("added") + 1
    ).otherwise(total)
    chunks = panes.withColumn(
        "start", F.explode(F.sequence(first_total, total, F.lit(_PANES_PER_RUN)))
    )
    num_partitions = panes.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = chunks.repartition(
        num_partitions, F.floor(F.col("start") / _PANES_PER_RUN)
    )
    chunk_end = F.least(F.col("start") + _PANES_PER_RUN - 1, total)
    return repartitioned_df.withColumn(
        "pageviews", F.explode(F.sequence("start", chunk_end))
    )
