"""Unsupervised anomaly detection on daily user activity."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwake.functions.geo import grid_cell
from logwake.functions.requests import (
    bytes_served,
    is_client_error,
    is_placeholder,
    is_server_error,
)
from logwake.functions.times import utc_day
from logwake.operators.ranking import with_running_sums
from logwake.operators.records import filter_with_event_time
from logwake.options import require_at_least
from logwake.sources.folders import materialised, scratch_folder

MEASURES = ("requests", "total_bytes", "errors", "places")

# Added to every variance so that a near-constant measure cannot dominate the score.
_VARIANCE_FLOOR = 0.01


def detect_anomalous_days(
    records: DataFrame, top: int | None = None, folder: str | None = None
) -> DataFrame:
    """Return all user-days, or the ``top`` most anomalous, with their measures, ``score``, ``rank`` and ``reason``.

    The baseline is the mean and covariance of the log-transformed measures across all user-days. The score is the
    Mahalanobis distance from that baseline, so it also flags unusual combinations of individually common values,
    such as many errors in few requests. ``reason`` is the measure least explained by the others. Placeholder ids
    are excluded because they represent many users. The result is materialised in ``folder``, which defaults to
    the shared folder.
    """
    if top is not None:
        require_at_least(1, top=top)
    with scratch_folder(records.sparkSession) as scratch_dir:
        scored = _with_anomaly_scores(
            materialised(aggregate_user_days(records), scratch_dir)
        )
        ranked = with_running_sums(
            scored,
            [F.desc("score"), F.asc("user_id"), F.asc("day")],
            scratch_dir,
            rank=F.lit(1),
        )
        return materialised(
            ranked if top is None else ranked.where(F.col("rank") <= top), folder
        )


def _with_anomaly_scores(user_days: DataFrame) -> DataFrame:
    log_measures = [F.log1p(measure) for measure in MEASURES]
    means, covariances = user_days.agg(
        F.array(*(F.zeroifnull(F.avg(column)) for column in log_measures)),
        F.array(
            *(
                F.zeroifnull(F.covar_pop(a, b))
                for a in log_measures
                for b in log_measures
            )
        ),
    ).first()
    n_measures = len(MEASURES)
    precision = np.linalg.inv(
        np.reshape(covariances, (n_measures, n_measures))
        + _VARIANCE_FLOOR * np.eye(n_measures)
    ).tolist()

    deviations = [column - mean for column, mean in zip(log_measures, means)]
    weighted_deviations = [
        sum(weight * deviation for weight, deviation in zip(row, deviations))
        for row in precision
    ]
    score = F.sqrt(
        F.abs(
            sum(
                deviation * weighted
                for deviation, weighted in zip(deviations, weighted_deviations)
            )
        )
    )
    standardised_residuals = [
        F.struct(
            (F.abs(weighted) / precision[index][index] ** 0.5).alias("size"),
            F.lit(measure).alias("measure"),
        )
        for index, (weighted, measure) in enumerate(zip(weighted_deviations, MEASURES))
    ]
    return user_days.withColumns(
        {"score": score, "reason": F.greatest(*standardised_residuals)["measure"]}
    )


def aggregate_user_days(records: DataFrame) -> DataFrame:
    """Aggregate ``requests``, ``total_bytes``, ``errors`` and ``places`` (one-degree cells) by user and UTC day."""
    cell_totals = (
        filter_with_event_time(records.where(~is_placeholder("user_id")))
        .groupBy("user_id", utc_day("event_ts").alias("day"), *grid_cell())
        .agg(
            F.count("*").alias("requests"),
            F.sum(bytes_served()).alias("total_bytes"),
            F.count_if(is_client_error() | is_server_error()).alias("errors"),
        )
    )
    sums = [F.sum(name).alias(name) for name in ("requests", "total_bytes", "errors")]
    return cell_totals.groupBy("user_id", "day").agg(
        *sums, F.count("lat_cell").alias("places")
    )
