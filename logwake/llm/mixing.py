"""Resample sources to target weights by entropy balancing, using native Spark functions.

Among all sampling rates that meet each source's target word count, entropy balancing (Hainmueller, 2012) picks those
closest in relative entropy to using every document once. The rates are ``min(max_copies, exp(tilt * size))``, where
``tilt`` is the Lagrange multiplier of the source's constraint. The rates of the longest documents change most, which
affects the fewest documents but also shifts a source's mean length. The tilts minimise a convex dual by Newton's
method. Sources are disjoint, so the Hessian is diagonal and one aggregation computes a step for all of them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwake.llm.decisions import broadcast_if_small, temp_column_name
from logwake.llm.expressions import row_key, sanitise_text, split_words
from logwake.operators.joins import join_summary
from logwake.operators.ranking import with_running_sums
from logwake.options import OptionError, require_at_least
from logwake.sources.folders import materialised, scratch_folder

# Absolute and relative tolerance. Newton's method stops once every source's expected word count is this near target.
_TOLERANCE_WORDS, _TOLERANCE_SHARE = 0.25, 1e-6
_MAX_STEPS = 100

# Large enough to push any document's sampling rate to zero or to the cap, depending on the sign.
_SATURATING_TILT = 1000.0

# Fixed-point scale. Fractional copies are summed as integers so that the result does not depend on summation order.
_PARTS = 2**24


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = documents.select("source").distinct()
    numbered = with_running_sums(sources, [F.asc_nulls_last("source")], number=F.lit(1))
    weight = F.lit([float(weight) for weight in cycle])[
        ((F.col("number") - 1) % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_source_mix(
    documents: DataFrame, weights: DataFrame, volume: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``rate`` and ``copies``.

    Sizes are in words. A budget of ``volume`` times the total word count is split across sources by weight. Targets
    are capped at ``max_copies`` times the source size, and the excess is redistributed. The words ``taken`` from a
    source are within about half its longest document of the target, and do not depend on row order or partitioning.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and duplicate weight
    entries are summed. Documents with no words get zero copies. Rows with the same id, source and text share one plan
    row, counted in ``n_rows``; ``copies`` applies to each, and ``taken`` covers them all. Other columns are ignored.
    """
    plan = _build_mix_plan(documents, weights, volume, max_copies)
    sampled_words = (F.col("size") * F.col("copies") * F.col("n_rows")).alias("taken")
    detail_columns = "origin.source", "rate", "copies", "n_rows"
    return plan.select(
        "key.doc_id", "size", "source_size", "target", sampled_words, *detail_columns
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, volume: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Return as many copies of each row as ``plan_source_mix`` specifies, preserving all columns."""
    key_col = temp_column_name()
    copies_col = temp_column_name()
    changed = _build_mix_plan(documents, weights, volume, max_copies).where(
        F.col("copies") != 1
    )
    copy_counts = broadcast_if_small(
        changed.select(
            F.col("key").alias(key_col), F.col("copies").cast("int").alias(copies_col)
        )
    )
    joined = documents.withColumn(key_col, row_key("text", "source")).join(
        copy_counts, key_col, "left"
    )
    repeats = F.array_repeat(F.lit(0), F.coalesce(copies_col, F.lit(1)))
    return joined.withColumn(copies_col, F.explode(repeats)).drop(key_col, copies_col)


def _origin() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _build_mix_plan(
    documents: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    require_at_least(1, max_copies=max_copies)
    if not 0 <= volume < math.inf:
        raise OptionError(f"volume must be a number of at least 0, got {volume}")
    word_count = F.size(split_words(sanitise_text())).cast("bigint").alias("size")
    with scratch_folder(documents.sparkSession) as scratch:
        doc_sizes = documents.select(
            row_key("text", "source").alias("key"), _origin(), word_count
        )
        doc_sizes = materialised(
            doc_sizes.groupBy("key", "origin", "size").agg(
                F.count("*").alias("n_rows")
            ),
            scratch,
        )
        # Documents with the same source and size share a rate, so the solver only needs their total word count.
        total_words = F.sum(F.col("size") * F.col("n_rows")).alias("words")
        histogram = materialised(
            doc_sizes.groupBy("origin", "size").agg(total_words), scratch
        )

        sources = _with_targets(
            materialised(_aggregate_sources(histogram, weights), scratch),
            volume,
            max_copies,
        )
        source_tilts = _with_tilts(sources, histogram, max_copies, scratch).select(
            "origin", "source_size", "target", "tilt"
        )
        doc_rates = doc_sizes.join(source_tilts, "origin").withColumn(
            "rate", _sampling_rate(max_copies)
        )
        return materialised(_with_copies(doc_rates, scratch))


def _aggregate_sources(histogram: DataFrame, weights: DataFrame) -> DataFrame:
    source_stats = histogram.groupBy("origin").agg(
        F.sum("words").alias("source_size"),
        F.min(F.nullif("size", F.lit(0))).alias("shortest"),
        F.max(F.nullif("size", F.lit(0))).alias("longest"),
        F.exp(
            F.try_divide(F.sum(F.log("size") * F.col("words")), F.sum("words"))
        ).alias("typical"),
    )
    source_weights = weights.groupBy(_origin()).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    return source_stats.join(source_weights, "origin", "left").withColumn(
        "weight", F.greatest(F.nanvl("weight", F.lit(0)), F.lit(0))
    )


def _with_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no more sources reach capacity."""
    capacity = max_copies * F.col("source_size")
    weight = F.col("weight")
    level, n_capped = 0.0, -1
    while True:
        is_capped = level * weight >= capacity
        remaining_words = volume * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, weight))
        next_n_capped, next_level = sources.agg(
            F.count_if(is_capped), F.try_divide(remaining_words, uncapped_weight)
        ).first()
        if next_level is None or next_n_capped <= n_capped:
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), level * weight)
            )
        level, n_capped = next_level, next_n_capped


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(max_copies))
    return F.when(F.col("size") > 0, capped_rate).otherwise(0.0)


def _with_tilts(
    sources: DataFrame, histogram: DataFrame, max_copies: int, scratch: str
) -> DataFrame:
    """Add the ``tilt`` at which the dual's gradient (a source's expected word count minus its target) is zero.

    Newton steps use the log of the expected word count, which is nearly linear in the tilt. Each source keeps a
    bracket around its root and falls back to bisection if a step would leave it, which the cap on copies can cause.
    """
    target = F.col("target")
    tilt = F.col("tilt")
    expected = F.col("expected")
    log_ratio = F.log(F.try_divide(target, "source_size"))
    bounds = log_ratio / F.col("shortest"), log_ratio / F.col("longest")
    initial_tilt = (
        F.when(target <= 0, -_SATURATING_TILT)
        .when(target >= max_copies * F.col("source_size"), _SATURATING_TILT)
        .otherwise(log_ratio / F.col("typical"))
    )
    state = sources.withColumns(
        {
            "low": F.least(*bounds),
            "high": F.greatest(*bounds),
            "tilt": _to_single_precision(initial_tilt),
        }
    )

    rate = _sampling_rate(max_copies)
    has_converged = (
        F.abs(expected - target) <= _TOLERANCE_WORDS + _TOLERANCE_SHARE * target
    )
    for _ in range(_MAX_STEPS):
        by_source = histogram.join(state, "origin").groupBy(
            "origin", "source_size", "target", "low", "high", "tilt"
        )
        hessian = F.sum(
            F.when(rate < max_copies, rate * F.col("words") * F.col("size"))
        ).alias("hessian")
        state = materialised(
            by_source.agg(F.sum(rate * F.col("words")).alias("expected"), hessian),
            scratch,
        )
        if state.where(~has_converged).isEmpty():
            return state

        low = F.when(expected < target, tilt).otherwise(F.col("low"))
        high = F.when(expected > target, tilt).otherwise(F.col("high"))
        newton_tilt = tilt - F.try_divide(
            (F.log(expected) - F.log(target)) * expected, "hessian"
        )
        next_tilt = F.when(
            (low < newton_tilt) & (newton_tilt < high), newton_tilt
        ).otherwise(F.signum(high) * F.sqrt(low * high))
        state = state.withColumns(
            {
                "low": low,
                "high": high,
                "tilt": F.when(has_converged, tilt).otherwise(
                    _to_single_precision(next_tilt)
                ),
            }
        )
    raise ArithmeticError(f"the rates did not settle within {_MAX_STEPS} steps")


def _to_single_precision(tilt: Column) -> Column:
    """Round a tilt to single precision to hide floating-point differences caused by summation order."""
    return tilt.cast("float").cast("double")


def _with_copies(doc_rates: DataFrame, scratch: str) -> DataFrame:
    """Add ``copies`` by systematic rounding: round up where the running sum of fractional rates crosses a half.

    Within each source, the sum is ordered by descending document size, with ties broken by key hash. Rounding
    errors therefore cancel out between documents of similar size.
    """
    scaled_rate = F.round(F.col("rate") * _PARTS).cast("bigint")
    sort_keys = [F.col("origin"), F.desc("size"), F.xxhash64("key"), F.col("key")]
    running_sums = with_running_sums(doc_rates, sort_keys, scratch, through=scaled_rate)
    source_offsets = running_sums.groupBy("origin").agg(
        F.min(F.col("through") - scaled_rate).alias("start")
    )
    cumulative = F.col("through") - F.col("start") + _PARTS // 2
    copies = F.call_function("div", cumulative, F.lit(_PARTS)) - F.call_function(
        "div", cumulative - scaled_rate, F.lit(_PARTS)
    )
    return (
        join_summary(running_sums, source_offsets, ["origin"])
        .withColumn("copies", copies)
        .drop("tilt", "through", "start")
    )
