"""Tweet sentiment prediction with ridge regression on binary bag-of-words features."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirplake.actions import cached
from chirplake.functions import text
from chirplake.functions.measures import sentiment_category
from chirplake.models.training import HASH_WIDTH, count_examples, term_vectorizer

# L2 penalty as an equivalent number of examples, so regularisation weakens as the training set grows.
PENALTY_EXAMPLES = 1.5


def terms() -> Column:
    """Build the `terms` input column from a flattened tweet's words and language."""
    return F.concat(text.words(), text.language_term()).alias("terms")


def train(tweets: DataFrame, path: str, width: int = HASH_WIDTH) -> None:
    """Fit a model of `width` features on rows with `terms` and a non-null sentiment_score, and save it to `path`."""
    examples = tweets.filter(F.col("sentiment_score").isNotNull()).select(
        "terms", "sentiment_score"
    )
    num_examples = count_examples(examples)
    vectorizer = term_vectorizer(width)
    regression = LinearRegression(
        labelCol="sentiment_score",
        regParam=PENALTY_EXAMPLES / num_examples,
        standardization=False,
        solver="l-bfgs",
        maxIter=30,
        tol=1e-4,
    )
    with cached(vectorizer.transform(examples).drop("terms")) as features:
        PipelineModel([vectorizer, regression.fit(features)]).save(path)


def score(tweets: DataFrame, path: str) -> DataFrame:
    """Add predicted_score, clipped to [-1, 1], and predicted_category to a batch or stream with `terms`."""
    predictions = PipelineModel.load(path).transform(tweets)
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "prediction"))
    scored = predictions.select(*tweets.columns, clipped.alias("predicted_score"))
    return scored.withColumn(
        "predicted_category", sentiment_category("predicted_score")
    )


def quality(predictions: DataFrame, training_data: DataFrame) -> DataFrame:
    """Compute the RMSE of the predictions and of a baseline that always predicts the training mean."""
    training_mean = training_data.agg(F.avg("sentiment_score")).first()[0]
    actual = F.col("sentiment_score")
    return predictions.agg(
        F.count(actual).alias("tweets"),
        F.sqrt(F.avg((F.col("predicted_score") - actual) ** 2)).alias("rmse"),
        F.sqrt(F.avg((actual - training_mean) ** 2)).alias("rmse_of_mean"),
    )
