"""Approximate aggregations using bounded-size sketches that are built per task and merged by Spark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirplake.functions.measures import influence_level, total_engagement

# 2^14 one-byte registers give a standard error below 1%. Low cardinalities are nearly exact.
USER_SKETCH_BITS = 14
# The rank error of a quantile is at most 1/10,000 of its group's row count.
QUANTILE_ACCURACY = 10_000
# Sketch capacity per possible frequent hashtag. Keeps the count error within a tenth of the share threshold.
TRACKED_PER_FREQUENT_HASHTAG = 18
MAX_TRACKED_HASHTAGS = 1_000_000
MERGE_GROUPS = 256


def user_sketch() -> Column:
    """Aggregate a group's non-null user_ids into a HyperLogLog sketch."""
    # Hash the IDs first because the sketch would skip an empty string.
    return F.hll_sketch_agg(
        F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id")), USER_SKETCH_BITS
    )


def build_daily_user_sketches(tweets: DataFrame) -> DataFrame:
    """Compute the tweet count and a distinct-user sketch per day and region."""
    grouped = tweets.groupBy(F.to_date("created_at").alias("day"), "region")
    return grouped.agg(F.count("*").alias("tweet_count"), user_sketch().alias("users"))


def estimate_rolling_users(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct users per region, daily and over a trailing window of `days`, using only daily sketches."""
    is_same_day = F.col("days_later") == 0
    return (
        sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("day", "days_later").alias("day"), "region")
        .agg(
            F.sum(F.when(is_same_day, F.col("tweet_count"))).alias("tweet_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("users"))).alias(
                "daily_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("period_users"),
        )
        .filter(F.col("tweet_count").isNotNull())
    )


def estimate_engagement_percentiles(tweets: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of non-null engagement per language and influence level."""
    quantiles = F.percentile_approx(
        "total_engagement", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        tweets.select("language", influence_level(), total_engagement())
        .filter(F.col("total_engagement").isNotNull())
        .groupBy("language", "influence_level")
        .agg(F.count("*").alias("tweets"), quantiles.alias("q"))
        .selectExpr(
            "language",
            "influence_level",
            "tweets",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


def find_frequent_hashtags(tweets: DataFrame, share: float = 0.0045) -> DataFrame:
    """Find hashtags whose estimated count is at least `share` of all uses, without shuffling the rare ones.

    Per-task frequent-items sketches are merged in two stages, so no task receives all of them. Sketch capacity is
    derived from `share`; a share too small for Spark's maximum sketch capacity raises ValueError.
    """
    if not TRACKED_PER_FREQUENT_HASHTAG / MAX_TRACKED_HASHTAGS <= share <= 1:
        raise ValueError(
            f"No sketch can tell a share of {share}; count the hashtags exactly instead."
        )
    capacity = int(TRACKED_PER_FREQUENT_HASHTAG / share)
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {capacity})"
    )
    return (
        tweets.select(F.explode("hashtags").alias("hashtag"))
        .filter(F.col("hashtag").isNotNull())
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(hashtag, {capacity}) AS sketch"),
            F.count("*").alias("uses"),
        )
        .groupBy(F.lit("all"))
        .agg(F.expr(top_k_sql).alias("top"), F.sum("uses").alias("total_uses"))
        .select(F.inline("top").alias("hashtag", "estimated_uses"), "total_uses")
        .filter(F.col("estimated_uses") >= share * F.col("total_uses"))
    )
