"""User segmentation by k-means clustering on browsing volume and path diversity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwake.functions.requests import bytes_served, request_path
from logwake.operators.ranking import with_running_sums
from logwake.options import require_at_least
from logwake.sources.folders import materialised

MEASURES = ("records", "total_bytes", "paths")

# Stop iterating once at most this fraction of users would be reassigned.
CONVERGENCE_THRESHOLD = 0.01

_FEATURE_COLUMNS = tuple(f"scaled_{measure}" for measure in MEASURES)

Centroids = Mapping[int, Sequence[float]]


def user_segments(records: DataFrame, n_segments: int = 5) -> DataFrame:
    """Return each user's ``records``, ``total_bytes``, distinct ``paths`` and zero-based ``segment``.

    The three measures are log-transformed and standardised. Centroids are initialised from equal-sized groups of
    users ordered by activity, which MLlib's k-means does not support. This initialisation needs no seed, numbers
    the segments roughly from light to heavy users, and gives a simple baseline that fitting can only improve on.
    With very few distinct users, a segment may end up empty.
    """
    require_at_least(1, segments=n_segments)
    users = materialised(_aggregate_user_measures(records))
    features, n_users = _standardise_measures(users)
    if n_users == 0:
        return users.withColumn("segment", F.lit(0))

    ranked = with_running_sums(
        features, [F.asc("records"), F.asc("user_id")], rank=F.lit(1)
    )
    initial_centroids = ranked.groupBy(
        F.floor((F.col("rank") - 1) * n_segments / n_users).alias("segment")
    ).avg(*_FEATURE_COLUMNS)
    centroids = {
        segment: centroid for segment, *centroid in initial_centroids.collect()
    }

    # ``centroids`` are the segment means under the ``previous_centroids`` assignment, which is returned on convergence.
    previous_centroids = None
    while True:
        is_reassigned = (
            F.col("segment") != _nearest_centroid(previous_centroids)
            if previous_centroids
            else F.lit(True)
        )
        clusters = features.withColumn("segment", _nearest_centroid(centroids)).groupBy(
            "segment"
        )
        cluster_stats = clusters.agg(
            F.count_if(is_reassigned).alias("moved"), *map(F.avg, _FEATURE_COLUMNS)
        ).collect()
        if sum(row.moved for row in cluster_stats) <= CONVERGENCE_THRESHOLD * n_users:
            return features.select(
                "user_id",
                *MEASURES,
                _nearest_centroid(previous_centroids).alias("segment"),
            )
        previous_centroids = centroids
        centroids = {segment: centroid for segment, _, *centroid in cluster_stats}


def _aggregate_user_measures(records: DataFrame) -> DataFrame:
    return records.groupBy("user_id").agg(
        F.count("*").alias("records"),
        F.sum(bytes_served()).alias("total_bytes"),
        F.count_distinct(request_path()).alias("paths"),
    )


def _standardise_measures(users: DataFrame) -> tuple[DataFrame, int]:
    """Return the users with z-scores of their log-transformed measures (0 if constant), and the user count."""
    log_measures = [F.log1p(measure) for measure in MEASURES]
    n_users, means, stddevs = users.agg(
        F.count("*"),
        F.array(*map(F.avg, log_measures)),
        F.array(*map(F.stddev_pop, log_measures)),
    ).first()
    scaled = [
        (column - mean) / stddev if stddev else F.lit(0.0)
        for column, mean, stddev in zip(log_measures, means, stddevs)
    ]
    return users.withColumns(dict(zip(_FEATURE_COLUMNS, scaled))), n_users


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the segment with the nearest centroid, breaking ties by lowest segment number."""

    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({column} - ({value!r}D), 2)"
            for column, value in zip(_FEATURE_COLUMNS, centroid)
        )

    candidates = (
        f"struct({squared_distance_sql(centroid)} AS distance, {segment} AS segment)"
        for segment, centroid in centroids.items()
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).segment")
