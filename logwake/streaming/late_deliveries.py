"""Track every late delivery in a stream that arrives out of publish order.

A delivery's *clock* is a per-record watermark: the maximum publish time up to and including that delivery. It depends
only on arrival order. Spark's watermark advances only between micro-batches, so this job maintains its own.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logwake.functions.times import DAY, MINUTE, add_seconds, window_end, window_start
from logwake.operators.caching import cached
from logwake.operators.joins import join_summary
from logwake.operators.parsing import filter_valid, validate_messages
from logwake.operators.ranking import with_running_sums
from logwake.operators.traffic import GRACE_SECONDS
from logwake.options import side_output_path, require_at_least, validate_locations
from logwake.schemas import DELIVERY_SCHEMA
from logwake.sources.folders import READ_ALL_FILES_OPTIONS, materialised, scratch_folder
from logwake.sources.tables import append_once, read_table
from logwake.sources.topics import is_message
from logwake.streaming.dead_letters import append_dead_letters
from logwake.streaming.late_traffic import LATENESS_DAYS
from logwake.streaming.runner import StreamRunner

# Output table schema. The delivery-level columns are null in a window's on-time count row.
PANE_SCHEMA = (
    StructType()
    .add("delivery_id", "long")
    .add("message_id", "long")
    .add("window_end", "timestamp")
    .add("outcome", "string")
    .add("pageviews", "long")
    .add("overtaken", "boolean")
)

# State persisted between micro-batches: one row per unexpired window, plus one for the watermark (``clock``).
_WINDOW_STATE_SCHEMA = (
    "window_end timestamp, total bigint, is_closed boolean, clock timestamp"
)


def route_deliveries(
    spark: SparkSession,
    runner: StreamRunner,
    *,
    source: str,
    table: str,
    expired_table: str,
    window_seconds: int = MINUTE,
    grace_seconds: int = GRACE_SECONDS,
    lateness_days: int = LATENESS_DAYS,
    dead_letters: str | None = None,
) -> list[StreamingQuery]:
    """Append each window's on-time count and a corrected total per late delivery, storing expired ones separately.

    ``source`` is a folder where Parquet files of deliveries land in ``received_at`` order. A delivery is late if its
    watermark has reached its window's deadline, and expired once the allowed lateness has also passed. It is flagged
    ``overtaken`` if it was published on time. Expired deliveries are written to ``expired_table`` as received.
    """
    dead_letters = dead_letters or side_output_path(expired_table, "rejects")
    validate_locations(
        source=source,
        table=table,
        expired_table=expired_table,
        dead_letters=dead_letters,
    )
    require_at_least(1, window_seconds=window_seconds)
    require_at_least(0, grace_seconds=grace_seconds, lateness_days=lateness_days)

    # The end marker has only a publish time, which sorts it last in arrival order.
    arrival = F.struct(
        F.coalesce("received_at", "publish_time").alias("time"), "delivery_id"
    )
    timing_cols = {
        "window_end": window_end("message_ts", window_seconds),
        "arrival": arrival,
        # The end of the latest window that this publish time closes.
        "clock": window_start(
            add_seconds("publish_time", -grace_seconds), window_seconds
        ),
    }

    def get_state_path(batch_id: int) -> str:
        # A retried batch needs only the previous batch's state, so alternate between two folders.
        return f"{runner.checkpoint}/carried/{batch_id % 2}"

    def process_batch(deliveries: DataFrame, batch_id: int) -> None:
        prev_state = deliveries.sparkSession.read.schema(_WINDOW_STATE_SCHEMA).parquet(
            *[get_state_path(batch_id - 1)] * (batch_id > 0)
        )
        with cached(deliveries.withColumns(timing_cols)) as batch_df, scratch_folder(
            spark
        ) as scratch_dir:
            cutoffs = materialised(
                _compute_window_cutoffs(batch_df, prev_state, lateness_days),
                scratch_dir,
            )
            classified_df = _classify_deliveries(filter_valid(batch_df), cutoffs)
            totals = materialised(
                _compute_window_totals(classified_df, cutoffs, prev_state), scratch_dir
            )

            append_once(
                spark, _build_panes(classified_df, totals, scratch_dir), table, batch_id
            )
            expired_df = classified_df.where(F.col("outcome") == "expired").select(
                *DELIVERY_SCHEMA.names, "window_end", "overtaken"
            )
            append_once(spark, expired_df, expired_table, batch_id)
            append_dead_letters(batch_df.where(is_message()), dead_letters, batch_id)

            next_state = totals.where(~F.col("is_expired")).select(
                "window_end", "total", "is_closed", "clock"
            )
            next_state.write.parquet(get_state_path(batch_id), "overwrite")

    rate_limit = (
        {"maxFilesPerTrigger": runner.max_per_batch} if runner.max_per_batch else {}
    )
    stream = (
        spark.readStream.schema(DELIVERY_SCHEMA)
        .options(**READ_ALL_FILES_OPTIONS, **rate_limit)
        .parquet(source)
    )
    return [runner.on_final("deliveries", validate_messages(stream), process_batch)]


def read_late_deliveries(
    spark: SparkSession, table: str, expired_table: str
) -> DataFrame:
    """Read one row per late delivery from both tables, with its ``outcome``. Expired rows have null ``pageviews``."""
    corrected_df = read_table(spark, table).where(F.col("outcome") == "corrected")
    expired_df = read_table(spark, expired_table).withColumns(
        {"outcome": F.lit("expired"), "pageviews": F.lit(None)}
    )
    return corrected_df.union(expired_df.select(*corrected_df.columns))


def _compute_window_cutoffs(
    deliveries: DataFrame, prev_state: DataFrame, lateness_days: int
) -> DataFrame:
    """Find the arrivals at which the watermark closes (``closed_from``) and expires (``expired_from``) each window.

    The row with a null window holds the latest ``clock``. The watermark is only needed at window granularity, so the
    single globally ordered pass handles at most three rows per time window.
    """
    # Populate the cache with a single scan. Concurrent scans would each validate the deliveries not yet cached.
    valid_window = F.when(F.isnull("problem"), F.col("window_end")).alias("window_end")
    first_arrivals = deliveries.groupBy("clock", valid_window).agg(
        F.min("arrival").alias("arrival")
    )
    # A struct of nulls sorts before every arrival.
    sentinel_arrival = F.struct(
        F.lit(None).alias("time"), F.lit(None).alias("delivery_id")
    )
    watermarks_and_windows = (
        first_arrivals.union(prev_state.select("clock", "window_end", sentinel_arrival))
        .groupingSets([["clock"], ["window_end"]], "clock", "window_end")
        .agg(F.min("arrival").alias("arrival"))
    )

    # For each window's close and expiry thresholds, find the first arrival that advanced the watermark that far.
    is_watermark = F.isnull("window_end")
    thresholds = {
        "closed_from": F.col("window_end"),
        "expired_from": add_seconds("window_end", lateness_days * DAY),
    }
    timestamps = F.when(is_watermark, F.array("clock")).otherwise(
        F.array(*thresholds.values())
    )
    reached_at = F.min(F.when(is_watermark, F.col("arrival"))).over(
        Window.orderBy(F.desc("clock"))
    )
    timeline_df = watermarks_and_windows.withColumn(
        "clock", F.explode(timestamps)
    ).withColumn("reached", reached_at)
    cutoff_aggs = [
        F.min(F.when(F.col("clock") == ts, F.col("reached"))).alias(name)
        for name, ts in thresholds.items()
    ]
    return timeline_df.groupBy("window_end").agg(
        *cutoff_aggs, F.max(F.when(is_watermark, F.col("clock"))).alias("clock")
    )


def _classify_deliveries(deliveries: DataFrame, cutoffs: DataFrame) -> DataFrame:
    arrival = F.col("arrival")
    outcome = F.when(arrival >= F.col("expired_from"), "expired").when(
        arrival >= F.col("closed_from"), "corrected"
    )
    outcome_cols = {
        "outcome": outcome.otherwise("on_time"),
        "overtaken": F.col("clock") < F.col("window_end"),
    }
    return deliveries.join(cutoffs.drop("clock"), "window_end").withColumns(
        outcome_cols
    )


def _compute_window_totals(
    classified_df: DataFrame, cutoffs: DataFrame, prev_state: DataFrame
) -> DataFrame:
    """Compute each window's count before (``before_corrections``) and after (``total``) this batch's corrections.

    ``just_closed`` flags the windows that closed in this batch. The watermark (``clock``) row is passed through.
    """
    status_cols = F.isnotnull("closed_from").alias("is_closed"), F.isnotnull(
        "expired_from"
    ).alias("is_expired")
    prev_totals = prev_state.select(
        "window_end",
        F.col("total").alias("earlier"),
        F.col("is_closed").alias("was_closed"),
    )
    before_corrections = F.zeroifnull(F.sum("earlier")) + F.count_if(
        F.col("outcome") == "on_time"
    )
    return (
        classified_df.select("window_end", "outcome")
        .unionByName(
            cutoffs.select("window_end", "clock", *status_cols),
            allowMissingColumns=True,
        )
        .unionByName(prev_totals, allowMissingColumns=True)
        .groupBy("window_end")
        .agg(
            before_corrections.alias("before_corrections"),
            (before_corrections + F.count_if(F.col("outcome") == "corrected")).alias(
                "total"
            ),
            (F.bool_or("is_closed") & (F.count_if("was_closed") == 0)).alias(
                "just_closed"
            ),
            F.bool_or("is_closed").alias("is_closed"),
            F.bool_or("is_expired").alias("is_expired"),
            F.max("clock").alias("clock"),
        )
    )


def _build_panes(
    classified_df: DataFrame, totals: DataFrame, scratch_dir: str
) -> DataFrame:
    """Build the on-time counts for newly closed windows and a running total for each corrected delivery."""
    detail_cols = ("delivery_id", "message_id", "window_end", "outcome")
    late_df = classified_df.where(F.col("outcome") == "corrected").select(
        *detail_cols, "overtaken", "arrival"
    )
    numbered_df = with_running_sums(
        late_df, [F.col("window_end"), F.col("arrival")], scratch_dir, number=F.lit(1)
    )
    # Row numbers are global across windows, so offset them to make each window's last number equal its total.
    num_corrections = F.col("total") - F.col("before_corrections")
    last_row_number = F.sum(num_corrections).over(Window.orderBy("window_end"))
    offsets = totals.where(num_corrections > 0).select(
        "window_end", (F.col("total") - last_row_number).alias("offset")
    )
    running_total = (F.col("offset") + F.col("number")).alias("pageviews")
    corrections = join_summary(numbered_df, offsets, ["window_end"]).select(
        *detail_cols, running_total, "overtaken"
    )

    newly_closed_df = totals.where(
        F.col("just_closed") & (F.col("before_corrections") > 0)
    )
    on_time_df = newly_closed_df.select(
        "window_end", F.col("before_corrections").alias("pageviews")
    )
    return corrections.unionByName(
        on_time_df.withColumn("outcome", F.lit("on_time")), allowMissingColumns=True
    )
