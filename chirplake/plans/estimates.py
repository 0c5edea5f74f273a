"""Approximate queries based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from chirplake.operators import sketches
from chirplake.sources.extracts import read_extract
from chirplake.sources.lake import Lake
from chirplake.workspace import Workspace


def approx_unique_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store user sketches per day and region, and use them to estimate daily and seven-day distinct users."""
    daily = sketches.build_daily_user_sketches(
        read_extract(spark, data_dir, "silver_tweets")
    )
    table = Lake.under(Workspace(spark, "sketches").root).gold_table(
        "user_sketches_by_day", daily.schema
    )
    table.overwrite(daily)
    return sketches.estimate_rolling_users(table.read(spark), days=7).withColumnRenamed(
        "period_users", "weekly_users"
    )


def approx_engagement_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 engagement per language and influence level."""
    return sketches.estimate_engagement_percentiles(
        read_extract(spark, data_dir, "silver_tweets")
    )


def approx_heavy_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated counts for all hashtags with at least 0.5% of total uses, and for none below 0.4%."""
    return sketches.find_frequent_hashtags(
        read_extract(spark, data_dir, "silver_tweets")
    )
