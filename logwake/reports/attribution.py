"""Attribution of purchases to referral sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwake.functions.requests import is_placeholder, query_parameter
from logwake.functions.times import DAY, add_seconds
from logwake.operators.ranking import with_running_sums
from logwake.operators.records import page_requests, filter_with_event_time
from logwake.sources.folders import materialised, scratch_folder

PURCHASE_PATH = "/checkout/done"
REFERRAL_PARAMETER = "ref"
LOOKBACK_SECONDS = 7 * DAY

# Event types, in tie-break order for equal timestamps. This makes the lookback window inclusive at both ends.
_LOOKBACK_START, _TOUCH, _PURCHASE = range(3)


def compute_referral_attribution(
    records: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Compute ``first_touch``, ``last_touch`` and linear (``shared_credit``) purchase attribution per ``source``.

    A touch is a request with a ``ref`` parameter. Linear attribution splits each purchase equally among the user's
    touches in its lookback window. Purchases with no touches are attributed to the empty-string source.
    Records are deduplicated and placeholder users are excluded.

    To avoid joining purchases to touches, touches are numbered in user and time order so that each purchase maps to
    an index range. A running sum of the credit deltas at the range boundaries then gives each touch its credit.
    """
    sort_cols = [F.col(name) for name in ("user_id", "at", "kind", "source")]
    is_touch = F.col("kind") == _TOUCH
    with scratch_folder(records.sparkSession) as scratch_dir:
        events = materialised(
            _extract_attribution_events(records, lookback_seconds), scratch_dir
        )
        indexed_events = materialised(
            with_running_sums(
                events, sort_cols, scratch_dir, number=is_touch.cast("int")
            ),
            scratch_dir,
        )
        touches = indexed_events.where(is_touch).select("number", "source")
        purchases = indexed_events.where(~is_touch).groupBy("user_id", "event_ts")
        touch_ranges = purchases.agg(
            (F.min("number") + 1).alias("first"), F.max("number").alias("last")
        )

        has_touches = F.col("first") <= F.col("last")
        touch_deltas = touches.join(
            _compute_range_deltas(touch_ranges.where(has_touches)), "number", "left"
        )
        touch_credits = with_running_sums(
            touch_deltas,
            [F.col("number")],
            scratch_dir,
            shared_credit=F.zeroifnull("change"),
        )
        metric_cols = ("first_touch", "last_touch", "shared_credit")
        unattributed = touch_ranges.where(~has_touches).select(
            F.lit(""), *[F.lit(1)] * len(metric_cols)
        )
        by_source = (
            touch_credits.select("source", *metric_cols)
            .union(unattributed)
            .groupBy("source")
        )
        totals = by_source.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in metric_cols)
        )
        credit = F.col("shared_credit")
        return materialised(
            totals.where(credit > 0).withColumn("shared_credit", credit.cast("double"))
        )


def _extract_attribution_events(records: DataFrame, lookback_seconds: int) -> DataFrame:
    """Return distinct touch and purchase events, plus a lookback start event for each purchase."""

    def build_event(
        condition: Column, event_type: int, timestamp: Column, source: Column
    ) -> Column:
        return F.when(
            condition,
            F.struct(
                F.lit(event_type).alias("kind"),
                timestamp.alias("at"),
                source.alias("source"),
            ),
        )

    is_purchase = (F.col("path") == PURCHASE_PATH) & F.col("http_response").between(
        200, 299
    )
    source = query_parameter(REFERRAL_PARAMETER)
    event_ts = F.col("event_ts")
    events = F.array(
        build_event(
            is_purchase,
            _LOOKBACK_START,
            add_seconds(event_ts, -lookback_seconds),
            F.lit(""),
        ),
        build_event(source != "", _TOUCH, event_ts, source),
        build_event(is_purchase, _PURCHASE, event_ts, F.lit("")),
    )
    request = F.col("http_request")
    is_candidate = request.contains(PURCHASE_PATH) | request.contains(
        f"{REFERRAL_PARAMETER}="
    )
    requests = filter_with_event_time(
        page_requests(records.where(is_candidate & ~is_placeholder("user_id")))
    )
    return requests.select(
        "user_id", "event_ts", F.inline(F.array_compact(events))
    ).distinct()


def _compute_range_deltas(touch_ranges: DataFrame) -> DataFrame:
    """Count the ranges that start and end at each touch ``number``, and compute the change in per-touch credit."""

    def build_delta(
        touch_index: Column, start_count: int, end_count: int, credit_delta: Column
    ) -> Column:
        counts = F.lit(start_count).alias("first_touch"), F.lit(end_count).alias(
            "last_touch"
        )
        return F.struct(
            touch_index.alias("number"),
            *counts,
            credit_delta.cast("decimal(19, 18)").alias("change"),
        )

    # Deltas are decimals so that adding and later subtracting a share cancels exactly.
    first, last = F.col("first"), F.col("last")
    share = 1 / (last - first + 1)
    deltas = F.array(
        build_delta(first, 1, 0, share),
        build_delta(last, 0, 1, F.lit(0)),
        build_delta(last + 1, 0, 0, -share),
    )
    sums = [F.sum(name).alias(name) for name in ("first_touch", "last_touch", "change")]
    return touch_ranges.select(F.inline(deltas)).groupBy("number").agg(*sums)
