"""Topic classification with naive Bayes on words and hashtags, trained on manually labelled tweets.

Naive Bayes trains in a single counting pass and is robust to a small amount of label noise.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer, VarianceThresholdSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirplake.functions import text
from chirplake.models.training import HASH_WIDTH, count_examples, term_vectorizer


def terms() -> Column:
    """Build the model's `terms` input from a flattened tweet's words, hashtags and language."""
    return F.concat(
        text.words(), text.normalised_hashtags(), text.language_term()
    ).alias("terms")


def train(tweets: DataFrame, path: str, width: int = HASH_WIDTH) -> None:
    """Train on rows with a non-null `topic`, hashing `terms` into `width` features, and save the model to `path`."""
    examples = tweets.filter(F.col("topic").isNotNull())
    count_examples(examples)
    indexer = StringIndexer(
        inputCol="topic", outputCol="label", stringOrderType="alphabetAsc"
    )
    # Drop unused hash buckets: each would receive smoothing mass, biasing the model towards larger classes.
    selector = VarianceThresholdSelector(outputCol="in_use")
    Pipeline(
        stages=[
            indexer,
            term_vectorizer(width),
            selector,
            NaiveBayes(featuresCol="in_use"),
        ]
    ).fit(examples).save(path)


def classify(tweets: DataFrame, path: str) -> DataFrame:
    """Apply the model saved at `path` to `terms` and add `predicted_topic`, one of the training topics."""
    indexer, *stages = PipelineModel.load(path).stages
    predictions = PipelineModel(stages).transform(tweets)
    topic = F.get(F.lit(list(indexer.labels)), F.col("prediction").cast("int"))
    return predictions.select(*tweets.columns, topic.alias("predicted_topic"))


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return the number of labelled tweets and the prediction accuracy on them."""
    is_correct = (F.col("topic") == F.col("predicted_topic")).cast("double")
    return predictions.agg(
        F.count("topic").alias("tweets"), F.avg(is_correct).alias("accuracy")
    )
