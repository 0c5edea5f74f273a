"""Streaming query that scores incoming tweets with a saved sentiment model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirplake.functions.measures import sentiment_category
from chirplake.models import sentiment
from chirplake.schemas import STRING, TIMESTAMP, struct
from chirplake.sources.lake import Lake
from chirplake.streaming.progress import AppendOnlyTable, Progress


def scored_table(lake: Lake) -> AppendOnlyTable:
    """Return the table of each tweet's predicted category and the actual category from its source score, if any."""
    schema = struct(
        tweet_id=STRING,
        created_at=TIMESTAMP,
        actual_category=STRING,
        predicted_category=STRING,
    )
    return AppendOnlyTable(f"{lake.gold}/scored_sentiment", schema)


def score_sentiment(
    tweets: DataFrame, model_path: str, lake: Lake, progress: Progress
) -> StreamingQuery:
    """Score flattened tweets with non-null text and append them to `scored_table` exactly once."""
    terms_df = tweets.filter(F.col("text").isNotNull()).withColumn(
        "terms", sentiment.terms()
    )
    label = F.when(F.col("sentiment_score").isNotNull(), sentiment_category())
    return scored_table(lake).fill(
        sentiment.score(terms_df, model_path).withColumn("actual_category", label),
        progress,
    )
