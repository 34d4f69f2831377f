"""Clickstream reports on site navigation. Records without an event time or a path are excluded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwake.functions.times import add_seconds, utc_day
from logwake.operators.graphs import shortest_path_lengths, page_rank
from logwake.operators.joins import with_share
from logwake.operators.records import page_requests, filter_with_event_time
from logwake.operators.timelines import time_cuts, with_previous_row, with_time_slice
from logwake.operators.traffic import SESSION_GAP_SECONDS
from logwake.sources.folders import materialised

HOME_PATH = "/"

# SQL LIKE patterns for the funnel steps, from product view to completed purchase.
PURCHASE_FUNNEL = ("/catalog/%", "/cart", "/checkout", "/checkout/done")


def count_path_arrivals(records: DataFrame) -> DataFrame:
    """Count the direct ``transitions`` from each ``from_path`` to each ``to_path``.

    A user's requests are ordered by time, with ties broken by path. ``from_path`` is null for the first request
    of a session, so every path appears as a ``to_path``. The result is materialised eagerly.
    """
    views = (
        filter_with_event_time(page_requests(records))
        .groupBy("user_id", "event_ts", "path")
        .agg(F.count("*").alias("copies"))
    )
    # Among duplicate requests, the first follows the previous request and the rest count as self-transitions.
    transition_rows = F.stack(
        F.lit(2),
        _previous_path_in_session(),
        F.lit(1).cast("bigint"),
        F.col("path"),
        F.col("copies") - 1,
    )
    return materialised(
        with_previous_row(
            with_time_slice(views, "event_ts", time_cuts(records)),
            "user_id",
            ["event_ts", "path"],
        )
        .select(
            F.col("path").alias("to_path"),
            transition_rows.alias("from_path", "transitions"),
        )
        .where(F.col("transitions") > 0)
        .groupBy("from_path", "to_path")
        .agg(F.sum("transitions").alias("transitions"))
    )


def compute_path_transitions(records: DataFrame) -> DataFrame:
    """Count in-session path transitions, with each one's ``share`` of the source path's outgoing transitions."""
    return with_share(
        count_path_arrivals(records).where(F.isnotnull("from_path")),
        ["from_path"],
        "transitions",
    )


def compute_path_pagerank(records: DataFrame) -> DataFrame:
    """Compute each path's PageRank ``score`` over the transition graph, excluding self-loops."""
    edges = count_path_arrivals(records).toDF("src", "dst", "weight")
    nodes = edges.select(F.col("dst").alias("node")).distinct()
    return page_rank(
        nodes, edges.where(F.col("src") != F.col("dst"))
    ).withColumnRenamed("node", "path")


def compute_click_depth(records: DataFrame, home_path: str = HOME_PATH) -> DataFrame:
    """Compute each path's ``depth``: the fewest observed transitions from the home page, or null if unreachable."""
    edges = count_path_arrivals(records).select(
        F.col("from_path").alias("src"), F.col("to_path").alias("dst")
    )
    nodes = edges.select(F.col("dst").alias("node")).distinct()
    depths = shortest_path_lengths(edges, nodes.where(F.col("node") == home_path))
    return nodes.join(depths, "node", "left").withColumnRenamed("node", "path")


def find_broken_links(records: DataFrame) -> DataFrame:
    """Find pages with broken links by counting transitions to a different path that returned HTTP 404."""
    views = (
        filter_with_event_time(page_requests(records))
        .select("user_id", "event_ts", "path", "http_response")
        .distinct()
    )
    order_by = ["event_ts", "path", "http_response"]
    return (
        with_previous_row(
            with_time_slice(views, "event_ts", time_cuts(records)), "user_id", order_by
        )
        .where(
            (F.col("http_response") == 404)
            & (_previous_path_in_session() != F.col("path"))
        )
        .groupBy(
            _previous_path_in_session().alias("from_path"),
            F.col("path").alias("missing_path"),
        )
        .agg(F.count("*").alias("failures"), F.count_distinct("user_id").alias("users"))
    )


def compute_funnel(
    records: DataFrame, steps: Sequence[str] = PURCHASE_FUNNEL
) -> DataFrame:
    """Count the users per day who completed each funnel step and all earlier ones that day, in strict time order.

    To avoid sorting a user's entire day, each time slice is reduced to a state transition table:
    ``progress[k]`` is the number of steps completed after the slice, given k completed before it. The tables
    are then applied in slice order.
    """
    matches = F.array(*(F.col("path").like(pattern) for pattern in steps))
    views = filter_with_event_time(
        page_requests(records).where(F.array_contains(matches, True))
    )
    views = views.select("user_id", "event_ts", matches.alias("matches")).distinct()
    sliced_views = with_time_slice(
        views.withColumn("day", utc_day("event_ts")), "event_ts", time_cuts(records)
    )

    ordered_slices = F.sort_array(F.collect_list(F.struct("slice", "progress")))
    completed_steps = F.aggregate(
        ordered_slices, F.lit(0), lambda acc, time_slice: time_slice["progress"][acc]
    )
    return (
        _compute_funnel_progress(sliced_views, len(steps))
        .groupBy("user_id", "day")
        .agg(completed_steps.alias("reached"))
        .where(F.col("reached") > 0)
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(steps)))))
        .groupBy("day", "step")
        .agg(F.count_if(F.col("reached") >= F.col("step")).alias("users"))
    )


def _previous_path_in_session() -> Column:
    """Return the path of the ``previous`` request if it is in the same session, otherwise null."""
    is_same_session = F.col("event_ts") <= add_seconds(
        "previous.event_ts", SESSION_GAP_SECONDS
    )
    return F.when(is_same_session, F.col("previous.path"))


def _compute_funnel_progress(views: DataFrame, num_steps: int) -> DataFrame:
    """Compute the ``progress`` array per user, day and slice. ``matches`` flags the steps each request matches."""
    # Column ``at_k_s`` is the earliest time of step s (zero-based), given k steps completed before the slice.
    slice_window = Window.partitionBy("user_id", "day", "slice")
    for step in range(num_steps):
        earliest_times = {}
        for completed in range(step + 1):
            in_order = (
                F.col("event_ts") > F.col(f"at_{completed}_{step - 1}")
                if completed < step
                else F.lit(True)
            )
            step_ts = F.when(F.col("matches")[step] & in_order, F.col("event_ts"))
            earliest_times[f"at_{completed}_{step}"] = F.min(step_ts).over(slice_window)
        views = views.withColumns(earliest_times)
    progress = [
        sum(
            (
                F.isnotnull(f"at_{completed}_{step}").cast("int")
                for step in range(completed, num_steps)
            ),
            F.lit(completed),
        )
        for completed in range(num_steps + 1)
    ]
    return views.select(
        "user_id", "day", "slice", F.array(*progress).alias("progress")
    ).distinct()
