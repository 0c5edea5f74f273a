"""Machine learning jobs on silver. Tweets are deduplicated to their earliest processed row.

Each job writes to a new `output_dir` and returns the `predictions` saved there. Reusable models are saved under
`model`, and jobs with ground truth save their holdout evaluation metrics under `quality`.
"""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirplake.functions.measures import total_engagement
from chirplake.functions.times import timestamp_or_now
from chirplake.models import content, segments, sentiment, topics, virality, volume
from chirplake.models.training import split_by_time
from chirplake.operators.cleaning import get_first_processed
from chirplake.workspace import temporary_workspace

log = logging.getLogger(__name__)


def model_path(output_dir: str) -> str:
    """Return the path where a job saves its model."""
    return f"{output_dir}/model"


def train_sentiment(silver: DataFrame, output_dir: str, training_end: datetime) -> None:
    """Train and save the `train_and_score_sentiment` model for streaming inference, without scoring."""
    train_df, _ = split_by_time(_select_sentiment_inputs(silver), training_end)
    with temporary_workspace(silver.sparkSession, "sentiment") as workspace:
        sentiment.train(
            workspace.store(train_df.select("terms", "sentiment_score")),
            model_path(output_dir),
        )


def train_and_score_sentiment(
    silver: DataFrame, output_dir: str, training_end: datetime
) -> DataFrame:
    """Train a sentiment model on tweets created before `training_end`, and score the rest."""
    with temporary_workspace(silver.sparkSession, "sentiment") as workspace:
        train_df, test_df = split_by_time(
            workspace.store(_select_sentiment_inputs(silver)), training_end
        )
        sentiment.train(train_df, model_path(output_dir))
        predictions = sentiment.score(test_df, model_path(output_dir)).select(
            "tweet_id", "sentiment_score", "predicted_score"
        )
        predictions = _save_predictions(predictions, output_dir)
        _save_metrics(sentiment.quality(predictions, train_df), output_dir)
    return predictions


def train_and_classify_content(
    silver: DataFrame, labels: DataFrame, output_dir: str, training_end: datetime
) -> DataFrame:
    """Train a content classifier on labelled tweets created before `training_end`, and classify all later tweets."""
    tweets = get_first_processed(
        silver, "created_at", "text", "hashtags", "language"
    ).join(labels, "tweet_id", "left")
    is_labelled_or_test = F.col("topic").isNotNull() | (
        F.col("created_at") >= timestamp_or_now(training_end)
    )
    tweets = tweets.filter(is_labelled_or_test).select(
        "tweet_id", "created_at", "topic", content.terms()
    )
    with temporary_workspace(silver.sparkSession, "content") as workspace:
        train_df, test_df = split_by_time(workspace.store(tweets), training_end)
        content.train(train_df, model_path(output_dir))
        predictions = content.classify(test_df, model_path(output_dir)).select(
            "tweet_id", "topic", "predicted_topic"
        )
        predictions = _save_predictions(predictions, output_dir)
    _save_metrics(content.evaluate(predictions), output_dir)
    return predictions


def train_and_predict_virality(
    silver: DataFrame, output_dir: str, training_end: datetime
) -> DataFrame:
    """Train a virality model on tweets created before `training_end`, and predict probabilities for the rest."""
    tweets = get_first_processed(
        silver, "created_at", virality.feature_array(), virality.viral()
    )
    with temporary_workspace(silver.sparkSession, "virality") as workspace:
        train_df, test_df = split_by_time(workspace.store(tweets), training_end)
        virality.train(train_df, model_path(output_dir))
        predictions = virality.predict(test_df, model_path(output_dir)).select(
            "tweet_id", "viral", "viral_probability"
        )
        predictions = _save_predictions(predictions, output_dir)
    _save_metrics(virality.quality(predictions), output_dir)
    return predictions


def forecast_volume(
    silver: DataFrame, output_dir: str, history_start: date, forecast_date: date
) -> DataFrame:
    """Forecast each region's hourly volume on `forecast_date` from the days since `history_start`."""
    tweets = get_first_processed(silver, "created_at", "region")
    predictions = _save_predictions(
        volume.forecast(tweets, history_start, forecast_date), output_dir
    )
    _save_metrics(volume.quality(predictions), output_dir)
    return predictions


def segment_users(
    silver: DataFrame, output_dir: str, num_segments: int = 5
) -> DataFrame:
    """Cluster users into `num_segments` behavioural segments, and save the centroids as the model."""
    tweets = get_first_processed(
        silver, "user_id", "followers_count", "sentiment_score", total_engagement()
    )
    with temporary_workspace(silver.sparkSession, "segments") as workspace:
        profiles = workspace.store(segments.build_user_profiles(tweets))
        segmented = _save_predictions(
            segments.segment(profiles, num_segments), output_dir
        )
    segments.compute_centroids(segmented).write.parquet(model_path(output_dir))
    return segmented.drop(*segments.FEATURE_SQL)


def discover_topics(
    silver: DataFrame, output_dir: str, num_topics: int = 6
) -> DataFrame:
    """Discover `num_topics` topics in unlabelled tweets, and return their top terms and daily shares."""
    tweets = get_first_processed(silver, "created_at", "text", "hashtags", "language")
    with temporary_workspace(silver.sparkSession, "topics") as workspace:
        return _save_predictions(
            topics.daily_shares(*topics.discover(tweets, num_topics, workspace)),
            output_dir,
        )


def _select_sentiment_inputs(silver: DataFrame) -> DataFrame:
    tweets = get_first_processed(
        silver, "created_at", "sentiment_score", "text", "language"
    )
    return tweets.select("tweet_id", "created_at", "sentiment_score", sentiment.terms())


def _save_predictions(predictions: DataFrame, output_dir: str) -> DataFrame:
    predictions.write.parquet(f"{output_dir}/predictions")
    return predictions.sparkSession.read.schema(predictions.schema).parquet(
        f"{output_dir}/predictions"
    )


def _save_metrics(metrics: DataFrame, output_dir: str) -> None:
    metrics.write.json(f"{output_dir}/quality")
    log.info(
        "Quality of %s: %s",
        output_dir,
        metrics.sparkSession.read.text(f"{output_dir}/quality").first().value,
    )
