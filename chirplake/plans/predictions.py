"""Models trained on older tweets and applied to newer ones."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from chirplake.jobs import learning
from chirplake.models.training import split_by_time
from chirplake.plans.defaults import TRAINING_END
from chirplake.sources.extracts import read_extract, stream_extract
from chirplake.sources.lake import Lake
from chirplake.streaming import scoring
from chirplake.streaming.progress import Progress
from chirplake.workspace import Workspace


def sentiment_model(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train a text sentiment model, save it with its error metrics, and return scores for newer tweets."""
    return learning.train_and_score_sentiment(
        _read_silver(spark, data_dir), Workspace(spark, "sentiment").root, training_end
    )


def stream_sentiment_scoring(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train the sentiment model on silver, then classify newer bronze rows as they stream in."""
    workspace = Workspace(spark, "scoring")
    lake = Lake.under(workspace.root)
    progress = Progress(workspace.path("progress"))
    learning.train_sentiment(
        _read_silver(spark, data_dir), workspace.root, training_end
    )
    _, scoring_stream = split_by_time(
        stream_extract(spark, data_dir, "bronze_tweets"), training_end
    )
    scoring.score_sentiment(
        scoring_stream, learning.model_path(workspace.root), lake, progress
    ).awaitTermination()
    return scoring.scored_table(lake).read(spark)


def content_classifier(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train a content classifier on manual labels, save it with its accuracy, and classify newer tweets."""
    labels = read_extract(spark, data_dir, "tweet_labels")
    return learning.train_and_classify_content(
        _read_silver(spark, data_dir),
        labels,
        Workspace(spark, "content").root,
        training_end,
    )


def viral_prediction(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train a virality model, save it with its evaluation metrics, and return probabilities for newer tweets."""
    return learning.train_and_predict_virality(
        _read_silver(spark, data_dir), Workspace(spark, "virality").root, training_end
    )


def hourly_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    day: date = date(2024, 1, 16),
) -> DataFrame:
    """Forecast hourly volume per region for `day` from the history since `first_day`, and save the error metrics."""
    output_dir = Workspace(spark, "forecast").root
    return learning.forecast_volume(
        _read_silver(spark, data_dir), output_dir, first_day, day
    ).drop("flat_tweets")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five behavioural segments, save the centroids, and return each user's segment."""
    return learning.segment_users(
        _read_silver(spark, data_dir), Workspace(spark, "segments").root
    )


def topic_discovery(spark: SparkSession, data_dir: str, count: int = 6) -> DataFrame:
    """Fit an unsupervised model with `count` topics and return each topic's daily share and top terms."""
    return learning.discover_topics(
        _read_silver(spark, data_dir), Workspace(spark, "topics").root, count
    )


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "silver_tweets")
