"""Tweet virality prediction with logistic regression on features available at posting time."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirplake.functions.measures import VIRAL_ENGAGEMENT_THRESHOLD, total_engagement
from chirplake.models.training import count_examples

# Nulls default to 0. Engagement counts, engagement_score and reach_estimate are excluded to avoid target leakage.
FEATURE_SQL = (
    "log1p(followers_count)",
    "followers_count IS NULL",
    "log1p(following_count)",
    "verified",
    "has_media",
    "has_url",
    "lower(trim(tweet_type)) = 'retweet'",
    "lower(trim(tweet_type)) = 'reply'",
    "lower(trim(tweet_type)) = 'quote'",
    "log1p(array_size(hashtags))",
    "log1p(array_size(mentions))",
    "abs(sentiment_score)",
)
ROC_BINS = 10_000


def feature_array() -> Column:
    """Build the `signals` feature array for a flattened tweet."""
    features_sql = ", ".join(
        f"coalesce(CAST({sql} AS double), 0)" for sql in FEATURE_SQL
    )
    return F.expr(f"array({features_sql})").alias("signals")


def viral() -> Column:
    """Build the boolean `viral` label for a flattened tweet; null if its engagement is null."""
    return (total_engagement() > VIRAL_ENGAGEMENT_THRESHOLD).alias("viral")


def train(tweets: DataFrame, path: str) -> None:
    """Fit the model on rows with `signals` and a non-null `viral` label, and save it to `path`."""
    examples = tweets.filter(F.col("viral").isNotNull())
    regression = LogisticRegression(
        family="binomial", regParam=1 / count_examples(examples), maxIter=30, tol=1e-5
    )
    training_data = examples.select(
        array_to_vector("signals"), F.col("viral").cast("double")
    ).toDF("features", "label")
    regression.fit(training_data).save(path)


def predict(tweets: DataFrame, path: str) -> DataFrame:
    """Add viral_probability to rows with `signals`, using the model saved at `path`."""
    predictions = LogisticRegressionModel.load(path).transform(
        tweets.withColumn("features", array_to_vector("signals"))
    )
    return predictions.select(
        *tweets.columns, vector_to_array("probability")[1].alias("viral_probability")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Approximate ROC AUC from a histogram of the predicted probabilities with `ROC_BINS` bins."""
    histogram = (
        predictions.filter(F.col("viral").isNotNull())
        .groupBy(F.floor(F.col("viral_probability") * ROC_BINS).alias("step"))
        .agg(
            F.count_if("viral").alias("hits"),
            F.count_if(~F.col("viral")).alias("misses"),
        )
        .withColumn(
            "outranked",
            F.sum("misses").over(Window.orderBy("step")) - F.col("misses") / 2,
        )
    )
    return histogram.selectExpr(
        "sum(hits + misses) AS tweets",
        "try_divide(sum(hits * outranked), double(sum(hits)) * sum(misses)) AS auc",
    )
