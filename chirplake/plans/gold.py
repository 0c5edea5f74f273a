"""Named queries for the gold tables and their ranked views."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirplake.functions.times import to_utc_date, timestamp_or_now
from chirplake.jobs import gold
from chirplake.operators import views
from chirplake.operators.cleaning import add_silver_columns
from chirplake.operators.gold import with_period
from chirplake.plans import sql_parts as parts
from chirplake.plans.defaults import NOW
from chirplake.sources.extracts import read_extract
from chirplake.sources.lake import Lake
from chirplake.workspace import Workspace


def gold_popular_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of hashtags per hour, with users, sentiment and engagement."""
    return _build_gold_table(spark, data_dir, gold.POPULAR_HASHTAGS)


GOLD_POPULAR_HASHTAGS_SQL = f"""
    SELECT {parts.HOUR} AS hour, hashtag, count(*) AS tweet_count, count(DISTINCT user_id) AS unique_mentions,
           avg(sentiment_score) AS avg_sentiment, sum({parts.ENGAGEMENT})::BIGINT AS total_engagement
    FROM {parts.explode_hashtags()} GROUP BY ALL
"""


def gold_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of user activity per day."""
    return _build_gold_table(spark, data_dir, gold.ACTIVE_USERS)


GOLD_ACTIVE_USERS_SQL = f"""
    SELECT created_at::DATE AS day, user_id, username, count(*) AS tweets_count,
           max(followers_count) AS followers_count, sum({parts.ENGAGEMENT})::BIGINT AS total_engagement,
           avg(sentiment_score) AS avg_sentiment
    FROM silver_tweets GROUP BY ALL
"""


def gold_volume_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of volume per hour, region and language."""
    return _build_gold_table(spark, data_dir, gold.VOLUME_BY_REGION)


GOLD_VOLUME_BY_REGION_SQL = f"""
    SELECT {parts.HOUR} AS hour, region, language, count(*) AS tweet_count, count(DISTINCT user_id) AS unique_users,
           avg(sentiment_score) AS avg_sentiment
    FROM silver_tweets GROUP BY ALL
"""


def gold_metrics_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of tweet length, sentiment and engagement per hour and language."""
    return _build_gold_table(spark, data_dir, gold.METRICS_BY_LANGUAGE)


GOLD_METRICS_BY_LANGUAGE_SQL = f"""
    SELECT {parts.HOUR} AS hour, language, count(*) AS tweet_count, avg(length(text)) AS avg_tweet_length,
           avg(sentiment_score) AS avg_sentiment, avg(engagement_score) AS avg_engagement,
           count(DISTINCT user_id) AS unique_users
    FROM silver_tweets GROUP BY ALL
"""


def gold_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the hourly summary table, with each hour's top hashtag and top region."""
    return _build_gold_table(spark, data_dir, gold.HOURLY_SUMMARY)


def _top_per_hour_sql(name: str, rows: str) -> str:
    return f"""(
        SELECT {parts.HOUR} AS hour, {name} AS top_{name} FROM {rows} WHERE {name} IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (
            PARTITION BY {parts.HOUR} ORDER BY count(*) DESC, sum({parts.ENGAGEMENT}) DESC NULLS LAST, {name}) = 1)"""


GOLD_HOURLY_SUMMARY_SQL = f"""
    SELECT * FROM (
        SELECT {parts.HOUR} AS hour, count(*) AS total_tweets, count(DISTINCT user_id) AS unique_users,
               avg(sentiment_score) AS avg_sentiment, sum({parts.ENGAGEMENT})::BIGINT AS total_engagement
        FROM silver_tweets GROUP BY ALL)
    LEFT JOIN {_top_per_hour_sql("hashtag", parts.explode_hashtags())} USING (hour)
    LEFT JOIN {_top_per_hour_sql("region", "silver_tweets")} USING (hour)
"""


def gold_popular_hashtags_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the daily job's table of hashtag counts per hour."""
    return _build_gold_table(spark, data_dir, gold.CORE_HASHTAGS)


GOLD_POPULAR_HASHTAGS_CORE_SQL = f"""
    SELECT {parts.HOUR} AS hour, hashtag, count(*) AS tweet_count, count(DISTINCT hashtag) AS unique_mentions
    FROM {parts.explode_hashtags()} GROUP BY ALL
"""


def gold_active_users_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the daily job's table of tweet and follower counts per day and user."""
    return _build_gold_table(spark, data_dir, gold.CORE_USERS)


GOLD_ACTIVE_USERS_CORE_SQL = f"""
    SELECT day::TIMESTAMP AS day, user_id, username, tweets_count, followers_count FROM ({GOLD_ACTIVE_USERS_SQL})
"""


def gold_volume_by_region_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the daily job's table of tweet counts per hour, region and language."""
    return _build_gold_table(spark, data_dir, gold.CORE_REGIONS)


GOLD_VOLUME_BY_REGION_CORE_SQL = f"""
    SELECT {parts.HOUR} AS hour, region, language, count(*) AS tweet_count, count(DISTINCT region) AS unique_regions
    FROM silver_tweets GROUP BY ALL
"""


def gold_metrics_by_language_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the daily job's table of average metrics per hour and language."""
    return _build_gold_table(spark, data_dir, gold.CORE_LANGUAGES)


GOLD_METRICS_BY_LANGUAGE_CORE_SQL = (
    f"SELECT * EXCLUDE (unique_users) FROM ({GOLD_METRICS_BY_LANGUAGE_SQL})"
)


def gold_rebuild_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four core tables from all of silver in one job and return their union."""
    lake = Lake.under(Workspace(spark, "gold").root)
    gold.rebuild(read_extract(spark, data_dir, "silver_tweets"), lake, gold.CORE_TABLES)
    return union_core_tables(spark, lake)


GOLD_REBUILD_ALL_SQL = f"""
    SELECT 'tweet_volume_by_region' AS gold_table, hour AS period, region AS key_1, language AS key_2, tweet_count,
           unique_regions AS distinct_keys
    FROM ({GOLD_VOLUME_BY_REGION_CORE_SQL})
    UNION ALL BY NAME
    SELECT 'popular_hashtags_by_hour' AS gold_table, hour AS period, hashtag AS key_1, tweet_count,
           unique_mentions AS distinct_keys
    FROM ({GOLD_POPULAR_HASHTAGS_CORE_SQL})
    UNION ALL BY NAME
    SELECT 'active_users_by_day' AS gold_table, day AS period, user_id AS key_1, username AS key_2,
           tweets_count AS tweet_count, followers_count
    FROM ({GOLD_ACTIVE_USERS_CORE_SQL})
    UNION ALL BY NAME
    SELECT 'tweet_metrics_by_language' AS gold_table, hour AS period, language AS key_1, * EXCLUDE (hour, language)
    FROM ({GOLD_METRICS_BY_LANGUAGE_CORE_SQL})
"""


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, built_at: datetime = NOW
) -> DataFrame:
    """Build the regional table as of `built_at`, refresh the hours affected by newer rows, and return it."""
    lake = Lake.under(Workspace(spark, "refresh").root)
    aggregate = gold.VOLUME_BY_REGION
    lake.silver_tweets.overwrite(
        add_silver_columns(
            read_extract(spark, data_dir, "silver_tweets"), F.col("processed_at")
        )
    )
    silver = lake.silver_tweets.read(spark)
    is_new = F.col("processed_at") >= timestamp_or_now(built_at)
    gold.rebuild(silver.filter(~is_new), lake, [aggregate])
    gold.index_sources(silver.filter(~is_new), lake)
    gold.update(spark, lake, [aggregate], since=built_at)
    new_tweets = lake.silver_tweets.read_since(spark, to_utc_date(built_at)).filter(
        is_new
    )
    affected_hours = (
        with_period(new_tweets)
        .select("hour")
        .distinct()
        .withColumn("refreshed", F.lit(True))
    )
    return (
        aggregate.table(lake)
        .read(spark)
        .join(affected_hours, "hour", "left")
        .fillna(False, ["refreshed"])
    )


GOLD_INCREMENTAL_REFRESH_SQL = f"""
    SELECT *, hour IN (SELECT {parts.HOUR} FROM silver_tweets WHERE processed_at >= '2024-01-15 12:00:00') AS refreshed
    FROM ({GOLD_VOLUME_BY_REGION_SQL})
"""


def ranked_hashtags_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return `gold_popular_hashtags_view`, which ranks all hashtags per hour."""
    return views.POPULAR_HASHTAGS.register(gold_popular_hashtags(spark, data_dir))


RANKED_HASHTAGS_VIEW_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY hour ORDER BY tweet_count DESC, hashtag) AS rank_in_hour
    FROM ({GOLD_POPULAR_HASHTAGS_SQL})
"""


def ranked_users_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return `gold_active_users_view`, which ranks all users per day."""
    return views.ACTIVE_USERS.register(gold_active_users(spark, data_dir))


RANKED_USERS_VIEW_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY tweets_count DESC, user_id, username) AS rank_in_day
    FROM ({GOLD_ACTIVE_USERS_SQL})
"""


def ranked_regions_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return `gold_regional_activity_view`, which ranks all region-language pairs per hour."""
    silver = read_extract(spark, data_dir, "silver_tweets")
    return views.REGIONAL_ACTIVITY.register(gold.VOLUME_BY_REGION.build(silver))


RANKED_REGIONS_VIEW_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY hour ORDER BY tweet_count DESC, region, language) AS rank_in_hour
    FROM ({GOLD_VOLUME_BY_REGION_SQL})
"""


def ranked_languages_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return `gold_language_metrics_view`, which ranks all languages per hour."""
    silver = read_extract(spark, data_dir, "silver_tweets")
    return views.LANGUAGE_METRICS.register(gold.METRICS_BY_LANGUAGE.build(silver))


RANKED_LANGUAGES_VIEW_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY hour ORDER BY tweet_count DESC, language) AS rank_in_hour
    FROM ({GOLD_METRICS_BY_LANGUAGE_SQL})
"""


def union_core_tables(spark: SparkSession, lake: Lake) -> DataFrame:
    """Union the four stored core tables, using common names for their period, key and count columns."""

    def read_normalized(aggregate: gold.Aggregate) -> DataFrame:
        renames = dict(zip(aggregate.keys, ("period", "key_1", "key_2"), strict=False))
        renames |= {
            aggregate.count: "tweet_count",
            "unique_mentions": "distinct_keys",
            "unique_regions": "distinct_keys",
        }
        df = aggregate.table(lake).read(spark).withColumnsRenamed(renames)
        return df.withColumn("gold_table", F.lit(aggregate.name.removeprefix("core/")))

    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        map(read_normalized, gold.CORE_TABLES),
    )
    measures = [
        "distinct_keys",
        "followers_count",
        "avg_tweet_length",
        "avg_sentiment",
        "avg_engagement",
    ]
    return combined.select(
        "gold_table", "period", "key_1", "key_2", "tweet_count", *measures
    )


def _build_gold_table(
    spark: SparkSession, data_dir: str, aggregate: gold.Aggregate
) -> DataFrame:
    table = aggregate.table(Lake.under(Workspace(spark, "gold").root))
    table.overwrite(aggregate.build(read_extract(spark, data_dir, "silver_tweets")))
    return table.read(spark)
