"""Dashboard charts and reports.

Standalone gold charts are aggregated from silver on the fly here; the optimizer prunes unused measures.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chirplake import schemas
from chirplake.functions.measures import with_derived_columns
from chirplake.functions.times import to_utc_date
from chirplake.jobs import catalog
from chirplake.jobs.dashboards import query_charts
from chirplake.jobs.gold import METRICS_BY_LANGUAGE, POPULAR_HASHTAGS, refresh, update
from chirplake.operators import charts, gold
from chirplake.plans import gold as gold_plans
from chirplake.plans import sql_parts as parts
from chirplake.plans.defaults import NOW
from chirplake.sources.extracts import read_extract
from chirplake.sources.lake import Lake
from chirplake.workspace import Workspace

_STACKED_COLUMNS = (
    "chart string, hour timestamp, hour_of_day int, label string, display_name string, followers_count long, "
    "tweet_count long, avg_sentiment double, avg_engagement double"
)


def volume_by_hour_today(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count the tweets processed today by the hour of day they were created."""
    return charts.volume_by_hour(_read_processed_today(spark, data_dir, now))


VOLUME_BY_HOUR_TODAY_SQL = f"""
    SELECT hour(created_at)::INT AS hour, count(*) AS tweet_count FROM {parts.TODAYS_ROWS} GROUP BY ALL ORDER BY 1
"""


def top_hashtags_today(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return today's ten most used hashtags."""
    return charts.top_hashtags(_read_processed_today(spark, data_dir, now))


TOP_HASHTAGS_TODAY_SQL = f"""
    SELECT hashtag, count(*) AS usage_count FROM {parts.explode_hashtags(parts.TODAYS_ROWS)}
    GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
"""


def regional_activity_today(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count today's tweets per region."""
    return charts.regional_activity(_read_processed_today(spark, data_dir, now))


REGIONAL_ACTIVITY_TODAY_SQL = (
    f"SELECT region, count(*) AS tweet_count FROM {parts.TODAYS_ROWS} GROUP BY ALL"
)


def sentiment_today(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count today's tweets per sentiment category."""
    return charts.sentiment_distribution(_read_processed_today(spark, data_dir, now))


SENTIMENT_TODAY_SQL = f"""
    SELECT {parts.SENTIMENT} AS sentiment_category, count(*) AS count FROM {parts.TODAYS_ROWS} GROUP BY ALL
"""


def top_users_today(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return today's top twenty users by mean engagement."""
    return charts.top_users(_read_processed_today(spark, data_dir, now))


TOP_USERS_TODAY_SQL = f"""
    SELECT username, display_name, followers_count, count(*) AS tweet_count, avg({parts.ENGAGEMENT}) AS avg_engagement
    FROM {parts.TODAYS_ROWS} GROUP BY ALL ORDER BY 5 DESC, 1, 2, 3 LIMIT 20
"""


def engagement_by_influence_today(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute today's mean engagement by author influence level."""
    return charts.engagement_by_influence(_read_processed_today(spark, data_dir, now))


ENGAGEMENT_BY_INFLUENCE_TODAY_SQL = f"""
    SELECT {parts.INFLUENCE} AS influence_level, avg({parts.ENGAGEMENT}) AS avg_engagement
    FROM {parts.TODAYS_ROWS} GROUP BY ALL
"""


def tweet_types_today(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count today's tweets per type."""
    return charts.tweet_types(_read_processed_today(spark, data_dir, now))


TWEET_TYPES_TODAY_SQL = (
    f"SELECT tweet_type, count(*) AS count FROM {parts.TODAYS_ROWS} GROUP BY ALL"
)


def trending_hashtags_24h(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the fifteen most used hashtags of the last 24 hours."""
    return charts.trending_hashtags(
        gold.popular_hashtags(
            _read_tweets_since(spark, data_dir, charts.one_day_ago(now))
        ),
        now,
    )


TRENDING_HASHTAGS_24H_SQL = f"""
    SELECT hashtag, count(*) AS total_mentions FROM {parts.explode_hashtags()} WHERE {parts.HOUR} >= '2024-01-14 12:00:00'
    GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 15
"""


def language_performance_24h(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute volume, sentiment and engagement per language over the last 24 hours."""
    return charts.language_performance(
        gold.metrics_by_language(
            _read_tweets_since(spark, data_dir, charts.one_day_ago(now))
        ),
        now,
    )


LANGUAGE_PERFORMANCE_24H_SQL = f"""
    SELECT language, sum(tweet_count)::BIGINT AS total_tweets, avg(avg_sentiment) AS overall_sentiment,
           avg(avg_engagement) AS overall_engagement
    FROM ({gold_plans.GOLD_METRICS_BY_LANGUAGE_SQL}) WHERE hour >= '2024-01-14 12:00:00'
    GROUP BY ALL ORDER BY 2 DESC, 1
"""


def hashtag_heatmap_today(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the top five hashtags for each hour since the start of today."""
    return charts.hashtag_heatmap(
        gold.popular_hashtags(
            _read_tweets_since(spark, data_dir, charts.start_of_today(now))
        ),
        now,
    )


HASHTAG_HEATMAP_TODAY_SQL = f"""
    SELECT hour, hour(hour)::INT AS hour_of_day, hashtag, tweet_count
    FROM ({gold_plans.RANKED_HASHTAGS_VIEW_SQL}) WHERE hour >= '2024-01-15' AND rank_in_hour <= 5
"""


def dashboard_sql_over_views(
    spark: SparkSession, data_dir: str, now: datetime = NOW, prefix: str = "dashboards_"
) -> DataFrame:
    """Set up the catalog with rows before today, append the rest, and return the union of all ten SQL charts."""
    lake = catalog.get_default_lake(spark, prefix)
    tables = [POPULAR_HASHTAGS, METRICS_BY_LANGUAGE]
    silver = with_derived_columns(_read_silver(spark, data_dir))
    is_historical = F.col("processing_date") < to_utc_date(now)
    lake.silver_tweets.overwrite(silver.filter(is_historical))
    update(spark, lake, tables)
    catalog.set_up_catalog(spark, lake, prefix)

    lake.silver_tweets.append(silver.filter(~is_historical))
    refresh(
        partial(lake.silver_tweets.read, spark),
        lake.silver_tweets.read_since(spark, to_utc_date(now)),
        lake,
        tables,
    )

    combined = schemas.empty_dataframe(spark, StructType.fromDDL(_STACKED_COLUMNS))
    for name, chart in query_charts(spark, now, prefix).items():
        combined = combined.unionByName(
            chart.withColumn("chart", F.lit(name)), allowMissingColumns=True
        )
    return Workspace(spark, "charts").store(combined)


DASHBOARD_SQL_OVER_VIEWS_SQL = "SELECT {} FROM ({})".format(
    ", ".join(column.split()[0] for column in _STACKED_COLUMNS.split(",")),
    " UNION ALL BY NAME ".join(
        f"SELECT '{name}' AS chart, * FROM ({sql}) AS shown({columns})"
        for name, sql, columns in [
            ("volume_by_hour_today", VOLUME_BY_HOUR_TODAY_SQL, "hour_of_day"),
            ("top_hashtags_today", TOP_HASHTAGS_TODAY_SQL, "label, tweet_count"),
            ("regional_activity_today", REGIONAL_ACTIVITY_TODAY_SQL, "label"),
            ("sentiment_today", SENTIMENT_TODAY_SQL, "label, tweet_count"),
            ("top_users_today", TOP_USERS_TODAY_SQL, "label"),
            (
                "engagement_by_influence_today",
                ENGAGEMENT_BY_INFLUENCE_TODAY_SQL,
                "label",
            ),
            ("tweet_types_today", TWEET_TYPES_TODAY_SQL, "label, tweet_count"),
            ("trending_hashtags_24h", TRENDING_HASHTAGS_24H_SQL, "label, tweet_count"),
            (
                "language_performance_24h",
                LANGUAGE_PERFORMANCE_24H_SQL,
                "label, tweet_count, avg_sentiment, avg_engagement",
            ),
            (
                "hashtag_heatmap_today",
                HASHTAG_HEATMAP_TODAY_SQL,
                "hour, hour_of_day, label",
            ),
        ]
    ),
)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in bronze, silver and the gold hashtag table."""
    bronze = read_extract(spark, data_dir, "bronze_tweets")
    silver = _read_silver(spark, data_dir)
    return charts.layer_counts(
        {
            "bronze": bronze,
            "silver": silver,
            "gold_hashtags": gold.popular_hashtags(silver),
        }
    )


LAYER_COUNTS_SQL = f"""
    SELECT 'bronze' AS layer, count(*) AS tweet_count FROM bronze_tweets
    UNION ALL SELECT 'silver', count(*) FROM silver_tweets
    UNION ALL SELECT 'gold_hashtags', count(*) FROM ({gold_plans.GOLD_POPULAR_HASHTAGS_SQL})
"""


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all tweets per sentiment category."""
    return charts.sentiment_distribution(_read_silver(spark, data_dir))


SENTIMENT_DISTRIBUTION_SQL = f"""
    SELECT {parts.SENTIMENT} AS sentiment_category, count(*) AS count FROM silver_tweets GROUP BY ALL
"""


def top_tweets_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tweets by total engagement."""
    return charts.top_tweets(_read_silver(spark, data_dir))


TOP_TWEETS_BY_ENGAGEMENT_SQL = f"""
    SELECT tweet_id, text, {parts.ENGAGEMENT} AS total_engagement FROM silver_tweets
    ORDER BY 3 DESC, tweet_id, processed_at LIMIT 10
"""


def hashtags_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the hourly table to all-time engagement per hashtag."""
    return charts.hashtags_by_engagement(
        gold.popular_hashtags(_read_silver(spark, data_dir))
    )


HASHTAGS_BY_ENGAGEMENT_SQL = f"""
    SELECT hashtag, sum({parts.ENGAGEMENT})::BIGINT AS total_engagement, count(DISTINCT {parts.HOUR}) AS tweet_count
    FROM {parts.explode_hashtags()} GROUP BY ALL ORDER BY 2 DESC, 1
"""


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the hourly table to all-time volume and sentiment per region."""
    return charts.rollup(gold.volume_by_region(_read_silver(spark, data_dir)), "region")


REGIONAL_ROLLUP_SQL = f"""
    SELECT region, sum(tweet_count)::BIGINT AS total_tweets, avg(avg_sentiment) AS avg_sentiment
    FROM ({gold_plans.GOLD_VOLUME_BY_REGION_SQL}) GROUP BY ALL ORDER BY 2 DESC, 1
"""


def language_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the hourly table to all-time volume and sentiment per language."""
    return charts.rollup(
        gold.metrics_by_language(_read_silver(spark, data_dir)), "language"
    )


LANGUAGE_ROLLUP_SQL = f"""
    SELECT language, sum(tweet_count)::BIGINT AS total_tweets, avg(avg_sentiment) AS avg_sentiment
    FROM ({gold_plans.GOLD_METRICS_BY_LANGUAGE_SQL}) GROUP BY ALL ORDER BY 2 DESC, 1
"""


def user_activity_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily user activity, sorted by tweet count descending."""
    return charts.rank_users_by_activity(
        gold.active_users(_read_silver(spark, data_dir))
    )


USER_ACTIVITY_SORTED_SQL = f"""
    SELECT username, tweets_count, followers_count, total_engagement FROM ({gold_plans.GOLD_ACTIVE_USERS_SQL})
    ORDER BY tweets_count DESC, username, user_id, day
"""


def dashboard_extracts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the five count-based charts for every processing date and return the stored extract."""
    extracts = charts.build_dashboard_extracts(_read_silver(spark, data_dir))
    table = Lake.under(Workspace(spark, "extracts").root).gold_table(
        "dashboard_extracts", extracts.schema
    )
    table.overwrite(extracts)
    return table.read(spark)


DASHBOARD_EXTRACTS_REFRESH_SQL = f"""
    SELECT processing_date, chart, label, count(*) AS tweet_count
    FROM (SELECT processing_date, 'hour' AS chart, strftime(created_at, '%H') AS label FROM silver_tweets
          UNION ALL SELECT processing_date, 'region', region FROM silver_tweets
          UNION ALL SELECT processing_date, 'type', tweet_type FROM silver_tweets
          UNION ALL SELECT processing_date, 'sentiment', {parts.SENTIMENT} FROM silver_tweets
          UNION ALL SELECT processing_date, 'hashtag', hashtag FROM {parts.explode_hashtags()})
    GROUP BY processing_date, chart, label
    QUALIFY chart <> 'hashtag'
         OR row_number() OVER (PARTITION BY processing_date, chart ORDER BY count(*) DESC, label) <= 10
"""


def weighted_sentiment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and tweet-weighted sentiment by region and language, with subtotals and a grand total."""
    return charts.compute_weighted_totals(_read_silver(spark, data_dir))


WEIGHTED_SENTIMENT_TOTALS_SQL = """
    SELECT ['region_language', 'region', 'language', 'all'][grouping(region, language) + 1] AS level, region, language,
           count(*) AS total_tweets, count(*) / (SELECT count(*) FROM silver_tweets) AS share,
           count(DISTINCT user_id) AS unique_users, avg(sentiment_score) AS avg_sentiment
    FROM silver_tweets GROUP BY CUBE (region, language) HAVING count(*) > 0
"""


def hashtag_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten hashtags by day-over-day increase in uses."""
    return charts.get_rising_hashtags(_read_silver(spark, data_dir))


HASHTAG_DAILY_TREND_SQL = f"""
    WITH daily AS (
        SELECT created_at::DATE AS day, hashtag, count(*) AS uses FROM {parts.explode_hashtags()}
        WHERE hashtag IS NOT NULL GROUP BY ALL
    ), compared AS (
        SELECT d.*, coalesce(p.uses, 0) AS previous_uses, d.uses - previous_uses AS gain, gain / p.uses AS growth
        FROM daily d LEFT JOIN daily p ON p.hashtag = d.hashtag AND p.day = d.day - 1)
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY gain DESC, hashtag) AS rank_in_day
    FROM compared WHERE gain > 0 QUALIFY rank_in_day <= 10
"""


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "silver_tweets")


def _read_processed_today(
    spark: SparkSession, data_dir: str, now: datetime
) -> DataFrame:
    return charts.processed_today(_read_silver(spark, data_dir), now)


def _read_tweets_since(spark: SparkSession, data_dir: str, moment: Column) -> DataFrame:
    """Read tweets created at or after `moment`.

    The filter on created_at is pushed down to the Parquet scan; a filter on the truncated hour would not be.
    """
    return _read_silver(spark, data_dir).filter(F.col("created_at") >= moment)
