"""Evaluate the models on held-out data or against simple baselines."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from logwake.functions.times import DAY, HOUR
from logwake.models.anomalies import detect_anomalous_days
from logwake.models.bots import bot_scores, count_human_and_bot_views
from logwake.models.forecast import forecast_next_week
from logwake.models.segments import user_segments
from logwake.plans import models, reports
from logwake.sources.dataset import bot_reviews, request_logs
from tests.comparing import query_duckdb, collect_rows
from tests.samples import timestamp_at, create_dataframe, make_record

SCALES = ["sf0.001", "sf0.01", "sf0.1"]


@pytest.mark.parametrize("scale", SCALES)
def test_forecast_beats_hour_of_week_mean_baseline(spark, data_root, scale):
    data_dir = str(data_root / scale)
    sql = "SELECT date_diff('hour', TIMESTAMP '2025-02-01', event_ts), count(*) FROM @timed_requests GROUP BY ALL"
    counts = dict(query_duckdb(data_dir, sql))
    weeks = np.array([counts.get(hour, 0) for hour in range(4 * 168)]).reshape(4, 168)

    hours, actual, forecast = zip(
        *collect_rows(models.forecast_hourly_traffic(spark, data_dir))
    )
    assert list(hours) == [timestamp_at(hour * HOUR) for hour in range(-168, 0)]
    assert list(actual) == weeks[3].tolist() and min(forecast) >= 0
    assert (
        np.abs(forecast - weeks[3]).mean()
        <= np.abs(weeks[:3].mean(axis=0) - weeks[3]).mean()
    )


def test_forecast_uses_only_training_window(spark):
    nightly_records = [make_record(day * DAY + 3 * HOUR) for day in range(21)]
    excluded_records = [
        make_record(-1),
        make_record(21 * DAY),
        make_record(22 * DAY + 3 * HOUR),
        make_record(timestamp="bad"),
    ] * 50
    predicted = collect_rows(
        forecast_next_week(
            create_dataframe(spark, nightly_records + excluded_records),
            date(2025, 3, 1),
        )
    )
    assert [forecast for _, _, forecast in predicted] == [
        float(hour % 24 == 3) for hour in range(168)
    ]


@pytest.mark.parametrize("scale", SCALES)
def test_segments_converge_and_beat_activity_quintile_baseline(spark, data_root, scale):
    data_dir = str(data_root / scale)
    users = collect_rows(models.cluster_users(spark, data_dir))
    sql = "SELECT user_id, count(*), sum(greatest(num_bytes, 0)), count(DISTINCT path) FROM @requests GROUP BY ALL"
    assert [user[:4] for user in users] == query_duckdb(data_dir, sql)

    users.sort(key=lambda user: (user[1], user[0]))
    log_features = np.log1p([user[1:4] for user in users])
    segments = np.array([user[4] for user in users])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    baseline_inertia = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum()
        for quintile in np.array_split(points, 5)
    )
    assert ((points - centroids[segments]) ** 2).sum() <= baseline_inertia


def test_identical_users_share_a_segment(spark):
    records_df = create_dataframe(
        spark,
        [
            make_record(user_id=str(number), num_bytes=-1, http_request="-")
            for number in range(7)
        ],
    )
    assert len({row.segment for row in user_segments(records_df).collect()}) == 1


def test_bot_scores_meet_auc_threshold_on_held_out_users(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    users = collect_rows(models.classify_bots(spark, data_dir))
    assert [user[:3] for user in users] == query_duckdb(
        data_dir,
        """SELECT user_id, is_bot, CASE WHEN is_bot IS NULL THEN 'unlabelled'
                                        WHEN reviewed_at < '2025-03-06T00:00:00Z' THEN 'train' ELSE 'test' END
        FROM (SELECT DISTINCT user_id FROM request_logs)
        LEFT JOIN (SELECT * FROM bot_reviews WHERE is_bot IS NOT NULL) USING (user_id)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY reviewed_at DESC, review_id DESC) = 1""",
    )
    assert all(0 <= score <= 1 for *_, score in users)
    positive_scores, negative_scores = (
        np.array([user[3] for user in users if user[1:3] == (label, "test")])
        for label in (True, False)
    )
    area_under_curve = (
        np.sign(positive_scores[:, None] - negative_scores).mean() + 1
    ) / 2
    assert area_under_curve >= 0.88


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir):
    records_df = request_logs(spark, data_dir)
    reviews_df = bot_reviews(spark, data_dir)
    cutoff = timestamp_at(5 * DAY)
    flipped_df = reviews_df.withColumn(
        "is_bot", F.col("is_bot") == (F.col("reviewed_at") < cutoff)
    )

    def compute_scores(labels_df):
        return dict(
            collect_rows(
                bot_scores(records_df, labels_df, cutoff).select("user_id", "score")
            )
        )

    assert compute_scores(flipped_df) == pytest.approx(compute_scores(reviews_df))


def test_single_class_training_labels_yield_neutral_scores(spark):
    reviews_df = create_dataframe(
        spark,
        [
            {
                "review_id": 1,
                "user_id": "u1",
                "reviewed_at": timestamp_at(0),
                "is_bot": True,
            }
        ],
        "bot_reviews",
    )
    scores_df = bot_scores(
        create_dataframe(
            spark, [make_record(), make_record(user_id="", timestamp="bad")]
        ),
        reviews_df,
        timestamp_at(1),
    )
    assert collect_rows(scores_df) == [
        ("", None, "unlabelled", 0.5),
        ("u1", True, "train", 0.5),
    ]


def test_views_are_split_by_score(spark):
    records_df = create_dataframe(
        spark,
        [
            make_record(0),
            make_record(1),
            make_record(2, user_id=""),
            make_record(DAY),
            make_record(timestamp="bad"),
        ],
    )
    scores_df = spark.sql(
        "SELECT * FROM VALUES ('u1', 0.9), ('', 0.5) AS scores(user_id, score)"
    )
    assert collect_rows(count_human_and_bot_views(records_df, scores_df)) == [
        (date(2025, 3, 1), 1, 2),
        (date(2025, 3, 2), 0, 1),
    ]


def test_injected_anomalies_rank_highest(spark):
    normal_records = [
        make_record(user_id=str(user), num_bytes=500 + 37 * user % 900)
        for user in range(300)
        for _ in range(2 + user % 7)
    ]
    anomalous_records = [
        *(
            make_record(user_id="prober", http_response=404, num_bytes=900)
            for _ in range(6)
        ),
        *(make_record(user_id="downloader", num_bytes=10**9) for _ in range(4)),
        *(
            make_record(user_id="traveller", lat=float(lat), num_bytes=900)
            for lat in range(6)
        ),
        *(make_record(user_id="-", num_bytes=10**12) for _ in range(4)),
    ]
    days = (
        detect_anomalous_days(
            create_dataframe(spark, normal_records + anomalous_records), top=3
        )
        .orderBy("rank")
        .collect()
    )
    assert {day.user_id: day.reason for day in days} == {
        "prober": "errors",
        "downloader": "total_bytes",
        "traveller": "places",
    }
    assert [day.rank for day in days] == [1, 2, 3] and days[0].score >= days[
        1
    ].score >= days[2].score
    assert sorted(
        day.rank
        for day in detect_anomalous_days(
            create_dataframe(spark, normal_records + anomalous_records)
        ).collect()
    ) == list(range(1, 304))


def test_page_importance_matches_exact_pagerank_within_tolerance(spark, data_dir):
    paths = [
        path
        for (path,) in query_duckdb(
            data_dir, "SELECT DISTINCT path FROM @timed_requests WHERE path IS NOT NULL"
        )
    ]
    path_index = {path: i for i, path in enumerate(paths)}
    transition_counts = np.zeros((len(paths), len(paths)))
    for source, target in query_duckdb(
        data_dir, "SELECT * FROM @moves WHERE from_path <> to_path"
    ):
        transition_counts[path_index[source], path_index[target]] += 1
    transition_counts[transition_counts.sum(axis=1) == 0] = 1
    damped_transitions = (
        0.85 * transition_counts / transition_counts.sum(axis=1, keepdims=True)
    )
    expected_pagerank = np.linalg.solve(
        np.eye(len(paths)) - damped_transitions.T,
        np.full(len(paths), 0.15 / len(paths)),
    )
    assert dict(
        collect_rows(reports.page_importance(spark, data_dir))
    ) == pytest.approx(dict(zip(paths, expected_pagerank)), rel=1e-3)
