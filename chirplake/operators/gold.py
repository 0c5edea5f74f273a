"""Gold-layer aggregations over silver rows.

The full tables contain the metrics used by dashboards. The core tables, rebuilt by the daily job, are
cheaper variants without distinct user counts. All rows are counted, and null keys form their own groups.

The four keyed full tables also accept streaming input. Distinct users are then estimated with an HLL sketch,
since exact sets would have to be kept in streaming state. If given, `lateness` sets a watermark that lets
Spark evict a period's state, and drop its late rows, that long after the period ends.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirplake.functions.measures import total_engagement
from chirplake.operators.sketches import user_sketch

_PERIODS = {"hour": timedelta(hours=1), "day": timedelta(days=1)}


def with_period(
    tweets: DataFrame, unit: str = "hour", lateness: timedelta | None = None
) -> DataFrame:
    """Add a column named `unit` ('hour' or 'day') with created_at truncated to it; watermark it if `lateness` is set."""
    bucketed = tweets.withColumn(unit, F.date_trunc(unit, "created_at"))
    if lateness is None:
        return bucketed
    return bucketed.withWatermark(
        unit, f"{int((lateness + _PERIODS[unit]).total_seconds())} seconds"
    )


def explode_hashtags(tweets: DataFrame) -> DataFrame:
    """Explode hashtags into one row per element, including duplicates and null elements."""
    return tweets.withColumn("hashtag", F.explode("hashtags"))


def popular_hashtags(tweets: DataFrame, lateness: timedelta | None = None) -> DataFrame:
    """Aggregate usage count, distinct users, mean sentiment and total engagement per hour and hashtag."""
    exploded = explode_hashtags(with_period(tweets, "hour", lateness))
    return exploded.groupBy("hour", "hashtag").agg(
        F.count("*").alias("tweet_count"),
        _distinct_user_count(tweets).alias("unique_mentions"),
        _avg_sentiment(),
        _sum_engagement(),
    )


def active_users(tweets: DataFrame, lateness: timedelta | None = None) -> DataFrame:
    """Aggregate tweet count, followers, total engagement and mean sentiment per day, user_id and username."""
    grouped = with_period(tweets, "day", lateness).groupBy("day", "user_id", "username")
    return grouped.agg(
        *_activity_metrics(), _sum_engagement(), _avg_sentiment()
    ).withColumn("day", F.to_date("day"))


def volume_by_region(tweets: DataFrame, lateness: timedelta | None = None) -> DataFrame:
    """Aggregate tweet count, distinct users and mean sentiment per hour, region and language."""
    grouped = with_period(tweets, "hour", lateness).groupBy(
        "hour", "region", "language"
    )
    return grouped.agg(
        F.count("*").alias("tweet_count"),
        _distinct_user_count(tweets).alias("unique_users"),
        _avg_sentiment(),
    )


def metrics_by_language(
    tweets: DataFrame, lateness: timedelta | None = None
) -> DataFrame:
    """Count tweets and distinct users, and average length, sentiment and engagement score, per hour and language."""
    grouped = with_period(tweets, "hour", lateness).groupBy("hour", "language")
    return grouped.agg(
        *_language_metrics(), _distinct_user_count(tweets).alias("unique_users")
    )


def hourly_facets(tweets: DataFrame, lateness: timedelta | None = None) -> DataFrame:
    """Compute additive hourly totals for every user, region and hashtag (`facet`, `name`) in a single pass."""
    # The array position identifies the facet: 0 is the user, 1 is the region and the rest are hashtags.
    facet_values = F.concat(
        F.array("user_id", "region"), F.coalesce("hashtags", F.array())
    )
    facet = (
        F.when(F.col("pos") == 0, "user")
        .when(F.col("pos") == 1, "region")
        .otherwise("hashtag")
    )
    return (
        with_period(tweets, "hour", lateness)
        .select(
            "hour",
            "sentiment_score",
            total_engagement(),
            F.posexplode(facet_values).alias("pos", "name"),
        )
        .groupBy("hour", facet.alias("facet"), "name")
        .agg(
            F.count("*").alias("uses"),
            F.sum("total_engagement").alias("engagement"),
            F.sum("sentiment_score").alias("sentiment_sum"),
            F.count("sentiment_score").alias("scored"),
        )
    )


def summarize_facets(facets: DataFrame) -> DataFrame:
    """Build the hourly summary from `hourly_facets`. Totals use the user facet, which counts each tweet once."""

    def user_facet_value(column: str) -> Column:
        return F.when(F.col("facet") == "user", F.col(column))

    def top_facet_value(facet: str) -> Column:
        sort_key = F.struct(
            -F.col("uses"), F.col("engagement").isNull(), -F.col("engagement"), "name"
        )
        return F.min(F.when(F.col("facet") == facet, sort_key))["name"].alias(
            f"top_{facet}"
        )

    return (
        facets.filter("facet = 'user' OR name IS NOT NULL")
        .groupBy("hour")
        .agg(
            F.sum(user_facet_value("uses")).alias("total_tweets"),
            F.count(user_facet_value("name")).alias("unique_users"),
            F.try_divide(
                F.sum(user_facet_value("sentiment_sum")),
                F.sum(user_facet_value("scored")),
            ).alias("avg_sentiment"),
            F.sum(user_facet_value("engagement")).alias("total_engagement"),
            top_facet_value("hashtag"),
            top_facet_value("region"),
        )
    )


def hourly_summary(tweets: DataFrame) -> DataFrame:
    """Return hourly totals with the most frequent hashtag and region, breaking ties by engagement, then name."""
    return summarize_facets(hourly_facets(tweets))


def popular_hashtags_core(tweets: DataFrame) -> DataFrame:
    """Count occurrences per hour and hashtag; unique_mentions is the group's distinct hashtag count (1 or 0)."""
    counts = (
        explode_hashtags(with_period(tweets))
        .groupBy("hour", "hashtag")
        .agg(F.count("*").alias("tweet_count"))
    )
    return counts.withColumn("unique_mentions", _non_null_indicator("hashtag"))


def active_users_core(tweets: DataFrame) -> DataFrame:
    """Aggregate tweet count and followers per day (a midnight timestamp), user_id and username."""
    return (
        with_period(tweets, "day")
        .groupBy("day", "user_id", "username")
        .agg(*_activity_metrics())
    )


def volume_by_region_core(tweets: DataFrame) -> DataFrame:
    """Count tweets per hour, region and language; unique_regions is the group's distinct region count (1 or 0)."""
    counts = (
        with_period(tweets)
        .groupBy("hour", "region", "language")
        .agg(F.count("*").alias("tweet_count"))
    )
    return counts.withColumn("unique_regions", _non_null_indicator("region"))


def metrics_by_language_core(tweets: DataFrame) -> DataFrame:
    """Aggregate tweet count and mean length, sentiment and engagement score per hour and language."""
    return with_period(tweets).groupBy("hour", "language").agg(*_language_metrics())


def _distinct_user_count(tweets: DataFrame) -> Column:
    return (
        F.hll_sketch_estimate(user_sketch())
        if tweets.isStreaming
        else F.count_distinct("user_id")
    )


def _avg_sentiment() -> Column:
    return F.avg("sentiment_score").alias("avg_sentiment")


def _sum_engagement() -> Column:
    return F.sum(total_engagement()).alias("total_engagement")


def _activity_metrics() -> list[Column]:
    return [
        F.count("*").alias("tweets_count"),
        F.max("followers_count").alias("followers_count"),
    ]


def _language_metrics() -> list[Column]:
    return [
        F.count("*").alias("tweet_count"),
        F.avg(F.length("text")).alias("avg_tweet_length"),
        _avg_sentiment(),
        F.avg("engagement_score").alias("avg_engagement"),
    ]


def _non_null_indicator(key: str) -> Column:
    return F.col(key).isNotNull().cast("long")
