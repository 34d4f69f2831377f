"""Bot detection from behavioural features, trained on manual review verdicts."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwake.functions.requests import is_client_error
from logwake.functions.times import HOUR, MINUTE, utc_day, window_start
from logwake.operators.records import filter_with_event_time, with_event_time
from logwake.sources.folders import materialised

# Limits overfitting when the labels are few and noisy.
REGULARISATION = 0.05

# Well-behaved crawlers identify themselves or include a contact URL in the user agent.
_CRAWLER_AGENT = r"(?i)bot|crawl|spider|https?://"


def bot_scores(
    records: DataFrame, verdicts: DataFrame, train_before: datetime
) -> DataFrame:
    """Return each user's latest ``is_bot`` verdict, its ``split``, and a ``score`` from 0 (human) to 1 (bot).

    Fits a logistic regression on users whose verdict predates ``train_before`` ('train'). Later verdicts ('test')
    are held out for evaluation, and users without a verdict are 'unlabelled'. If the training set does not
    contain both classes, every score is 0.5.
    """
    split = (
        F.when(F.isnull("is_bot"), "unlabelled")
        .when(F.col("reviewed_at") < train_before, "train")
        .otherwise("test")
    )
    labelled = (
        build_user_features(records)
        .join(get_latest_verdicts(verdicts), "user_id", "left")
        .withColumn("split", split)
    )
    users = materialised(labelled).withColumn("features", array_to_vector("features"))
    training = users.where(F.col("split") == "train").withColumn(
        "label", F.col("is_bot").cast("double")
    )

    if training.select("label").distinct().count() < 2:
        return users.select("user_id", "is_bot", "split", F.lit(0.5).alias("score"))
    model = LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(training)
    return model.transform(users).select(
        "user_id", "is_bot", "split", vector_to_array("probability")[1].alias("score")
    )


def count_human_and_bot_views(
    records: DataFrame, scores: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Count daily human and bot page views, treating users who score above ``threshold`` as bots."""
    daily_user_views = (
        filter_with_event_time(records)
        .groupBy("user_id", utc_day("event_ts").alias("day"))
        .count()
    )
    is_bot = F.col("score") > threshold
    views = F.col("count")
    return (
        daily_user_views.join(scores, "user_id")
        .groupBy("day")
        .agg(
            F.sum(F.when(is_bot, 0).otherwise(views)).alias("human_views"),
            F.sum(F.when(is_bot, views).otherwise(0)).alias("bot_views"),
        )
    )


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest non-null verdict for each user, breaking ties by highest ``review_id``."""
    latest = F.max(F.struct("reviewed_at", "review_id", "is_bot")).alias("latest")
    non_null_verdicts = verdicts.where(F.isnotnull("is_bot"))
    return (
        non_null_verdicts.groupBy("user_id")
        .agg(latest)
        .select("user_id", "latest.reviewed_at", "latest.is_bot")
    )


def build_user_features(records: DataFrame) -> DataFrame:
    """Build a ``features`` array per user: request volume, request rate and the fraction matching each indicator."""
    request = F.col("http_request")
    indicators = {
        "refused": is_client_error(),
        "crawler_agent": F.col("user_agent").rlike(_CRAWLER_AGENT),
        "head": request.startswith("HEAD "),
        "post": request.startswith("POST "),
        "catalogue": request.contains(" /catalog/"),
        "static": request.contains(" /static/"),
        "shopping": request.contains(" /cart") | request.contains(" /checkout"),
        "night": F.pmod(F.unix_seconds("event_ts"), F.lit(24 * HOUR)) < 6 * HOUR,
    }
    minute_counts = (
        with_event_time(records)
        .groupBy("user_id", window_start("event_ts", MINUTE))
        .agg(
            F.count("*").alias("requests"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in indicators.items()
            )
        )
    )
    total_requests = F.sum("requests")
    volume_and_rate = [
        F.log(total_requests),
        F.log(F.avg("requests")),
        F.log(F.max("requests")),
    ]
    features = F.array(
        *volume_and_rate, *(F.sum(name) / total_requests for name in indicators)
    )
    return minute_counts.groupBy("user_id").agg(features.alias("features"))
