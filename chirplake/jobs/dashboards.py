"""The ten dashboard charts, built from the lake tables or queried from the catalog views with SQL."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from chirplake.functions.times import to_utc_date
from chirplake.jobs import gold
from chirplake.operators import charts
from chirplake.sources.lake import Lake

_NOW_SQL = "CAST(:now AS timestamp)"
_TODAYS_ROWS_SQL = (
    f"{{prefix}}silver.tweets_view WHERE processing_date = to_date({_NOW_SQL})"
)
_LAST_DAY_PREDICATE = f"hour >= {_NOW_SQL} - INTERVAL 24 HOURS"

# Queries for a dashboard front end, parameterized by `now`.
CHART_SQL = {
    "volume_by_hour_today": f"""
        SELECT hour(created_at) AS hour_of_day, count(*) AS tweet_count FROM {_TODAYS_ROWS_SQL} GROUP BY ALL ORDER BY 1
    """,
    "top_hashtags_today": f"""
        SELECT label, count(*) AS tweet_count FROM (SELECT explode(hashtags) AS label FROM {_TODAYS_ROWS_SQL})
        GROUP BY ALL ORDER BY tweet_count DESC, label NULLS LAST LIMIT 10
    """,
    **{
        chart: f"SELECT {column} AS label, count(*) AS tweet_count FROM {_TODAYS_ROWS_SQL} GROUP BY ALL"
        for chart, column in [
            ("regional_activity_today", "region"),
            ("sentiment_today", "sentiment_category"),
            ("tweet_types_today", "tweet_type"),
        ]
    },
    "top_users_today": f"""
        SELECT username AS label, display_name, followers_count, count(*) AS tweet_count,
               avg(total_engagement) AS avg_engagement
        FROM {_TODAYS_ROWS_SQL} GROUP BY ALL
        ORDER BY avg_engagement DESC, label NULLS LAST, display_name NULLS LAST, followers_count NULLS LAST LIMIT 20
    """,
    "engagement_by_influence_today": f"""
        SELECT influence_level AS label, avg(total_engagement) AS avg_engagement FROM {_TODAYS_ROWS_SQL} GROUP BY ALL
    """,
    "trending_hashtags_24h": f"""
        SELECT hashtag AS label, sum(tweet_count) AS tweet_count FROM {{prefix}}gold.popular_hashtags_view
        WHERE {_LAST_DAY_PREDICATE} GROUP BY ALL ORDER BY 2 DESC, label NULLS LAST LIMIT 15
    """,
    "language_performance_24h": f"""
        SELECT language AS label, sum(tweet_count) AS tweet_count, avg(avg_sentiment) AS avg_sentiment,
               avg(avg_engagement) AS avg_engagement
        FROM {{prefix}}gold.language_metrics_view WHERE {_LAST_DAY_PREDICATE} GROUP BY ALL ORDER BY 2 DESC, label NULLS LAST
    """,
    # The view would rank every hashtag in an hour. Filtering to the top five lets Spark apply the limit in each task.
    "hashtag_heatmap_today": f"""
        SELECT hour, hour(hour) AS hour_of_day, hashtag AS label, tweet_count
        FROM (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY tweet_count DESC, hashtag NULLS LAST) AS place
              FROM {{prefix}}gold.popular_hashtags_view WHERE hour >= date_trunc('day', {_NOW_SQL}))
        WHERE place <= 5
    """,
}


def build_dashboards(
    spark: SparkSession, lake: Lake, now: datetime | None = None
) -> dict[str, dict[str, DataFrame]]:
    """Return the charts by dashboard and name. Seven read today's silver partition, three the full gold tables."""
    now = now or datetime.now(UTC)
    today = to_utc_date(now)
    todays_tweets = lake.silver_tweets.read(spark, [today])
    hashtags = gold.POPULAR_HASHTAGS.table(lake).read_since(
        spark, today - timedelta(days=1)
    )
    languages = gold.METRICS_BY_LANGUAGE.table(lake).read_since(
        spark, today - timedelta(days=1)
    )
    return {
        "overview": {
            "volume_by_hour": charts.volume_by_hour(todays_tweets),
            "top_hashtags": charts.top_hashtags(todays_tweets),
            "regional_activity": charts.regional_activity(todays_tweets),
            "sentiment": charts.sentiment_distribution(todays_tweets),
        },
        "engagement": {
            "top_users": charts.top_users(todays_tweets),
            "engagement_by_influence": charts.engagement_by_influence(todays_tweets),
            "tweet_types": charts.tweet_types(todays_tweets),
        },
        "trends": {
            "trending_hashtags": charts.trending_hashtags(hashtags, now),
            "language_performance": charts.language_performance(languages, now),
            "hashtag_heatmap": charts.hashtag_heatmap(hashtags, now),
        },
    }


def query_charts(
    spark: SparkSession, now: datetime | None = None, prefix: str = ""
) -> dict[str, DataFrame]:
    """Return the charts by name, querying the views created by `catalog.set_up_catalog` with the same `prefix`."""
    parameters = {"now": (now or datetime.now(UTC)).isoformat()}
    return {
        name: spark.sql(sql.format(prefix=prefix), parameters)
        for name, sql in CHART_SQL.items()
    }
