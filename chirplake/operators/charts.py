"""Dashboard and report queries. Ties are broken by name, so results are deterministic."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirplake.functions.measures import (
    influence_level,
    sentiment_category,
    total_engagement,
)
from chirplake.functions.times import timestamp_or_now
from chirplake.operators.gold import explode_hashtags
from chirplake.operators.ordering import top_per_group


def processed_today(silver: DataFrame, now: datetime | None = None) -> DataFrame:
    """Filter to rows processed today, regardless of when the tweets were created."""
    return silver.filter(F.col("processing_date") == F.to_date(timestamp_or_now(now)))


def start_of_today(now: datetime | None = None) -> Column:
    """Return `now` truncated to midnight."""
    return F.date_trunc("day", timestamp_or_now(now))


def one_day_ago(now: datetime | None = None) -> Column:
    """Return the timestamp 24 hours before `now`."""
    return timestamp_or_now(now) - F.expr("INTERVAL 24 HOURS")


def layer_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each layer."""
    counts = [
        df.agg(F.lit(name).alias("layer"), F.count("*").alias("tweet_count"))
        for name, df in layers.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def count_by_date(bronze: DataFrame) -> DataFrame:
    """Count rows per date partition, newest first."""
    return _count_by(bronze, "partition_date", "tweet_count").orderBy(
        F.desc("partition_date")
    )


def sample_rows(bronze: DataFrame, n: int = 5) -> DataFrame:
    """Return `n` arbitrary rows as a preview."""
    return bronze.select("tweet_id", "text", "created_at", "hashtags").limit(n)


def volume_by_hour(tweets: DataFrame) -> DataFrame:
    """Count tweets per hour of day, 0 to 23."""
    return _count_by(tweets, F.hour("created_at").alias("hour"), "tweet_count").orderBy(
        "hour"
    )


def regional_activity(tweets: DataFrame) -> DataFrame:
    """Count tweets per region."""
    return _count_by(tweets, "region", "tweet_count")


def sentiment_distribution(tweets: DataFrame) -> DataFrame:
    """Count tweets per sentiment category."""
    return _count_by(tweets, sentiment_category(), "count")


def tweet_types(tweets: DataFrame) -> DataFrame:
    """Count tweets per type."""
    return _count_by(tweets, "tweet_type", "count")


def top_hashtags(tweets: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` hashtags by usage count."""
    return _order_by_measure(
        _count_by(explode_hashtags(tweets), "hashtag", "usage_count"),
        "usage_count",
        "hashtag",
    ).limit(k)


def top_users(tweets: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` profiles (username, display name, follower count) by mean engagement."""
    profile_cols = ["username", "display_name", "followers_count"]
    user_stats = tweets.groupBy(*profile_cols).agg(
        F.count("*").alias("tweet_count"),
        F.avg(total_engagement()).alias("avg_engagement"),
    )
    return _order_by_measure(user_stats, "avg_engagement", *profile_cols).limit(k)


def top_tweets(tweets: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` rows by total engagement."""
    tweet_engagement = tweets.select(
        "tweet_id", "text", total_engagement(), "processed_at"
    )
    return (
        _order_by_measure(
            tweet_engagement, "total_engagement", "tweet_id", "processed_at"
        )
        .limit(k)
        .drop("processed_at")
    )


def engagement_by_influence(tweets: DataFrame) -> DataFrame:
    """Compute mean engagement per author influence level."""
    return tweets.groupBy(influence_level()).agg(
        F.avg(total_engagement()).alias("avg_engagement")
    )


def trending_hashtags(
    hourly_hashtags: DataFrame, now: datetime | None = None, k: int = 15
) -> DataFrame:
    """Return the `k` most used hashtags across hourly buckets starting no earlier than 24 hours before `now`."""
    recent = hourly_hashtags.filter(F.col("hour") >= one_day_ago(now))
    totals = recent.groupBy("hashtag").agg(F.sum("tweet_count").alias("total_mentions"))
    return _order_by_measure(totals, "total_mentions", "hashtag").limit(k)


def language_performance(
    hourly_languages: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Aggregate the last 24 hours' volume, sentiment and engagement per language, weighting hours equally."""
    recent = hourly_languages.filter(F.col("hour") >= one_day_ago(now))
    totals = recent.groupBy("language").agg(
        F.sum("tweet_count").alias("total_tweets"),
        F.avg("avg_sentiment").alias("overall_sentiment"),
        F.avg("avg_engagement").alias("overall_engagement"),
    )
    return _order_by_measure(totals, "total_tweets", "language")


def hashtag_heatmap(
    hourly_hashtags: DataFrame, now: datetime | None = None, k: int = 5
) -> DataFrame:
    """Return the `k` most used hashtags for each hour since midnight."""
    today_counts = hourly_hashtags.filter(F.col("hour") >= start_of_today(now)).select(
        "hour", "hashtag", "tweet_count"
    )
    top_per_hour = top_per_group(
        today_counts, "hour", "tweet_count", "hashtag", k, "rank_in_hour"
    )
    return top_per_hour.select(
        "hour", F.hour("hour").alias("hour_of_day"), "hashtag", "tweet_count"
    )


def hashtags_by_engagement(hourly_hashtags: DataFrame) -> DataFrame:
    """Sum all-time engagement per hashtag; tweet_count is the number of hours in which it was used."""
    totals = hourly_hashtags.groupBy("hashtag").agg(
        F.sum("total_engagement").alias("total_engagement"),
        F.count("*").alias("tweet_count"),
    )
    return _order_by_measure(totals, "total_engagement", "hashtag")


def rollup(hourly_metrics: DataFrame, key: str) -> DataFrame:
    """Compute all-time volume and unweighted mean hourly sentiment per `key`; see also `compute_weighted_totals`."""
    totals = hourly_metrics.groupBy(key).agg(
        F.sum("tweet_count").alias("total_tweets"),
        F.avg("avg_sentiment").alias("avg_sentiment"),
    )
    return _order_by_measure(totals, "total_tweets", key)


def rank_users_by_activity(daily_users: DataFrame) -> DataFrame:
    """Sort all daily user rows by tweet count, descending."""
    # Most rows tie at one tweet; the extra sort keys spread them across tasks to avoid skew.
    sorted_users = _order_by_measure(
        daily_users, "tweets_count", "username", "user_id", "day"
    )
    return sorted_users.select(
        "username", "tweets_count", "followers_count", "total_engagement"
    )


def build_dashboard_extracts(silver: DataFrame, hashtags: int = 10) -> DataFrame:
    """Build the five count charts per processing date in long format: chart, label and tweet_count."""
    dimensions = {
        "hour": F.lpad(F.hour("created_at").cast("string"), 2, "0"),
        "region": F.col("region"),
        "type": F.col("tweet_type"),
        "sentiment": sentiment_category(),
    }
    # Pre-aggregate by all dimensions so that the unpivot only multiplies a small number of rows.
    preaggregated = silver.groupBy(
        "processing_date", *(label.alias(chart) for chart, label in dimensions.items())
    ).count()
    dimension_counts = (
        preaggregated.unpivot(
            ["processing_date", "count"], list(dimensions), "chart", "label"
        )
        .groupBy("processing_date", "chart", "label")
        .agg(F.sum("count").alias("tweet_count"))
    )
    hashtag_counts = (
        explode_hashtags(silver)
        .groupBy("processing_date", "hashtag")
        .agg(F.count("*").alias("tweet_count"))
    )
    top_per_date = top_per_group(
        hashtag_counts, "processing_date", "tweet_count", "hashtag", hashtags, "rank"
    )
    return dimension_counts.union(
        top_per_date.select(
            "processing_date", F.lit("hashtag"), "hashtag", "tweet_count"
        )
    )


def compute_weighted_totals(tweets: DataFrame) -> DataFrame:
    """Compute volume, share, distinct users and per-tweet mean sentiment by region and language, with subtotals."""
    # Pre-aggregate per user so that the cube does not expand every individual tweet.
    per_user = tweets.groupBy("region", "language", "user_id").agg(
        F.count("*").alias("tweets"),
        F.sum("sentiment_score").alias("sentiment_sum"),
        F.count("sentiment_score").alias("scored"),
    )
    grouping_level = F.get(
        F.lit(["region_language", "region", "language", "all"]),
        F.grouping_id().cast("int"),
    )
    totals = per_user.cube("region", "language").agg(
        grouping_level.alias("level"),
        F.sum("tweets").alias("total_tweets"),
        F.count_distinct("user_id").alias("unique_users"),
        F.try_divide(F.sum("sentiment_sum"), F.sum("scored")).alias("avg_sentiment"),
    )
    share = F.col("total_tweets") / F.sum("total_tweets").over(
        Window.partitionBy("level")
    )
    return totals.select(
        "level",
        "region",
        "language",
        "total_tweets",
        share.alias("share"),
        "unique_users",
        "avg_sentiment",
    )


def get_rising_hashtags(tweets: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top `k` hashtags by day-over-day increase in usage."""
    daily_counts = (
        explode_hashtags(tweets)
        .filter(F.col("hashtag").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"), "hashtag")
        .agg(F.count("*").alias("uses"))
    )
    hashtag_window = Window.partitionBy("hashtag").orderBy("day")
    is_consecutive_day = F.datediff("day", F.lag("day").over(hashtag_window)) == 1
    rising = (
        daily_counts.withColumn(
            "previous_uses",
            F.when(is_consecutive_day, F.lag("uses").over(hashtag_window)).otherwise(0),
        )
        .withColumn("gain", F.col("uses") - F.col("previous_uses"))
        .withColumn("growth", F.try_divide("gain", "previous_uses"))
        .filter("gain > 0")
    )
    return top_per_group(rising, "day", "gain", "hashtag", k, "rank_in_day")


def _count_by(df: DataFrame, key: str | Column, count_col: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias(count_col))


def _order_by_measure(df: DataFrame, measure: str, *tiebreakers: str) -> DataFrame:
    return df.orderBy(
        F.desc_nulls_last(measure), *(F.asc_nulls_last(name) for name in tiebreakers)
    )
