"""User segmentation with k-means on activity, follower count, engagement and sentiment."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirplake.models.training import k_means

# Count features are heavy-tailed, so they are log-transformed.
FEATURE_SQL = {
    "activity": "log1p(tweets)",
    "following": "log1p(followers_count)",
    "engagement": "log1p(avg_engagement)",
    "sentiment": "avg_sentiment",
}
# A standard deviation below this threshold is floating-point noise in a constant feature.
_SPREAD_EPSILON = 1e-12


def build_user_profiles(tweets: DataFrame) -> DataFrame:
    """Aggregate tweets, followers_count, avg_engagement and avg_sentiment per user, filling nulls with 0."""
    by_user = tweets.filter(F.col("user_id").isNotNull()).groupBy("user_id")
    return by_user.agg(
        F.count("*").alias("tweets"),
        F.max("followers_count").alias("followers_count"),
        F.avg("total_engagement").alias("avg_engagement"),
        F.avg("sentiment_score").alias("avg_sentiment"),
    ).fillna(0)


def segment(profiles: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Add standardised features and a `segment` column to the materialised output of `build_user_profiles`."""
    feature_stats = profiles.selectExpr(
        *(
            f"struct(avg({sql}), stddev_pop({sql})) AS {name}"
            for name, sql in FEATURE_SQL.items()
        )
    ).first()
    z_scores = {
        name: (
            (F.expr(FEATURE_SQL[name]) - mean) / stddev
            if (stddev or 0) > _SPREAD_EPSILON
            else F.lit(0.0)
        )
        for name, (mean, stddev) in feature_stats.asDict().items()
    }
    scaled_profiles = profiles.withColumns(z_scores)
    if feature_stats.activity[0] is None:
        return scaled_profiles.withColumn("segment", F.lit(0))
    features = scaled_profiles.withColumn(
        "features", array_to_vector(F.array(*FEATURE_SQL))
    )
    model = k_means(num_segments, "segment", seed, iterations=40).fit(features)
    return model.transform(features).drop("features")


def compute_centroids(segmented_profiles: DataFrame) -> DataFrame:
    """Return each segment's user count and centroid, in both standardised features and raw profile metrics."""
    metric_cols = [
        *FEATURE_SQL,
        "tweets",
        "followers_count",
        "avg_engagement",
        "avg_sentiment",
    ]
    means = [F.avg(name).alias(name) for name in metric_cols]
    return segmented_profiles.groupBy("segment").agg(
        F.count("*").alias("users"), *means
    )
