"""Shared training utilities: a time-based train/test split and common ML pipeline stages."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirplake.functions.times import timestamp_or_now

# Number of hash buckets for text features. Bounds the size of the model, which every task holds in memory.
HASH_WIDTH = 2**18


def split_by_time(tweets: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split tweets into a training set created before `cutoff` and a test set created at or after it."""
    is_before_cutoff = F.col("created_at") < timestamp_or_now(cutoff)
    return tweets.filter(is_before_cutoff), tweets.filter(~is_before_cutoff)


def count_examples(examples: DataFrame) -> int:
    """Count the training examples, raising ValueError if there are none."""
    count = examples.count()
    if count == 0:
        raise ValueError("There are no examples to learn from.")
    return count


def term_vectorizer(width: int) -> HashingTF:
    """Create a stage that hashes `terms` into a binary `features` vector of size `width`. No terms are dropped."""
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=width, binary=True
    )


def k_means(
    num_clusters: int, prediction_col: str, seed: int, iterations: int = 20
) -> KMeans:
    """Create a stage that groups `features` into at most `num_clusters` clusters, with ids in `prediction_col`."""
    # The block solver, which Spark would pick, fails if there are fewer distinct points than clusters.
    return KMeans(
        k=num_clusters,
        predictionCol=prediction_col,
        seed=seed,
        maxIter=iterations,
        tol=1e-2,
        solver="row",
    )
