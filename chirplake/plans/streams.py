"""Streaming jobs that each process all available data in an extract and then stop."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from chirplake import schemas
from chirplake.functions.measures import DERIVED_COLUMN_SQL
from chirplake.jobs import gold
from chirplake.plans import gold as gold_plans
from chirplake.plans import sql_parts as parts
from chirplake.sources.extracts import (
    extract_path,
    write_replay_files,
    read_extract,
    stream_extract,
    stream_parquet,
)
from chirplake.sources.lake import Lake
from chirplake.sources.topics import ParquetMessageLog
from chirplake.streaming import aggregates, arrivals, layers
from chirplake.streaming.closing import WatermarkedHourlyVolume
from chirplake.streaming.progress import AppendOnlyTable, Progress, await_all
from chirplake.workspace import Workspace


def topic_to_gold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log through bronze, silver and gold, and return the hourly hashtag table."""
    lake, progress = _create_lake_and_progress(spark)
    messages = ParquetMessageLog(extract_path(data_dir, "topic_messages")).stream(spark)
    layers.stream_messages_to_gold(
        messages, lake, progress, [gold.POPULAR_HASHTAGS]
    ).awaitTermination()
    return (
        gold.POPULAR_HASHTAGS.table(lake)
        .read(spark)
        .select("hour", "hashtag", "tweet_count", "total_engagement")
    )


TOPIC_TO_GOLD_STREAM_SQL = f"""
    WITH decoded AS (SELECT arrived_at, partition_id, msg_offset, {parts.FLAT_JSON_FIELDS} FROM {parts.MESSAGES}),
         silver_tweets AS {parts.deduplicate_valid("decoded", "arrived_at, partition_id, msg_offset")}
    SELECT hour, hashtag, tweet_count, total_engagement FROM ({gold_plans.GOLD_POPULAR_HASHTAGS_SQL})
"""


def stream_silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of raw records into silver and return one row per tweet."""
    lake, progress = _create_lake_and_progress(spark)
    layers.clean_records(
        stream_extract(spark, data_dir, "raw_tweets"), lake, progress
    ).awaitTermination()
    return lake.silver_tweets.read(spark).select(
        "tweet_id", "created_at", "user_id", *DERIVED_COLUMN_SQL, "processing_date"
    )


STREAM_SILVER_INCREMENTAL_SQL = f"""
    SELECT tweet_id, created_at, user_id, {parts.DERIVED}, stored_at::DATE AS processing_date FROM {parts.CLEAN_RECORDS}
"""


def stream_dedup_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete and duplicate tweets from the bronze stream and return the remaining rows."""
    lake, progress = _create_lake_and_progress(spark)
    sink = AppendOnlyTable(f"{lake.silver}/passed_tweets", schemas.BRONZE)
    sink.fill(
        arrivals.deduplicate_stream(stream_extract(spark, data_dir, "bronze_tweets")),
        progress,
    ).awaitTermination()
    return sink.read(spark).select(
        "tweet_id", "text", "created_at", "user_id", "like_count", "ingested_at"
    )


def stream_popular_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hourly hashtag table from the silver stream, with approximate distinct user counts."""
    return _run_streaming_aggregate(spark, data_dir, gold.POPULAR_HASHTAGS)


def stream_volume_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hourly regional table from the silver stream, with approximate distinct user counts."""
    return _run_streaming_aggregate(spark, data_dir, gold.VOLUME_BY_REGION)


def stream_metrics_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hourly language table from the silver stream, with approximate distinct user counts."""
    return _run_streaming_aggregate(spark, data_dir, gold.METRICS_BY_LANGUAGE)


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily active users table from the silver stream."""
    return _run_streaming_aggregate(spark, data_dir, gold.ACTIVE_USERS)


STREAM_ACTIVE_USERS_SQL = gold_plans.GOLD_ACTIVE_USERS_SQL


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each hour's totals, top hashtag and top region from the silver stream."""
    lake, progress = _create_lake_and_progress(spark)
    aggregates.start_hourly_summary_stream(
        stream_extract(spark, data_dir, "silver_tweets"), lake, progress
    ).awaitTermination()
    return gold.HOURLY_SUMMARY.table(lake).read(spark)


STREAM_HOURLY_SUMMARY_SQL = gold_plans.GOLD_HOURLY_SUMMARY_SQL


def stream_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the top 15 hashtags per 24-hour sliding window from the silver stream."""
    lake, progress = _create_lake_and_progress(spark)
    aggregates.start_trending_stream(
        stream_extract(spark, data_dir, "silver_tweets"), lake, progress
    ).awaitTermination()
    return aggregates.trending_table(lake).read(spark)


STREAM_TRENDING_HASHTAGS_SQL = f"""
    SELECT window_end, hashtag, count(*) AS total_mentions,
           row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, hashtag) AS rank_in_window
    FROM (SELECT {parts.HOUR} + to_hours(unnest(range(1, 25))) AS window_end, hashtag FROM {parts.explode_hashtags()})
    GROUP BY window_end, hashtag QUALIFY rank_in_window <= 15
"""


def stream_hashtag_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alerts for hashtags whose hourly count spikes above their recent baseline."""
    lake, progress = _create_lake_and_progress(spark)
    aggregates.start_spike_alert_stream(
        stream_extract(spark, data_dir, "silver_tweets"), lake, progress
    ).awaitTermination()
    return aggregates.alerts_table(lake).read(spark)


STREAM_HASHTAG_SPIKE_ALERTS_SQL = f"""
    SELECT *, coalesce(sum(uses) OVER (PARTITION BY hashtag ORDER BY hour
                  RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0)::BIGINT AS prior_uses
    FROM (SELECT {parts.HOUR} AS hour, hashtag, count(*) AS uses FROM {parts.explode_hashtags()}
          WHERE hashtag IS NOT NULL GROUP BY ALL)
    QUALIFY uses >= 5 AND 24 * uses > 5 * prior_uses
"""


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split off bronze rows that arrive after the grace period and return hourly on-time and late counts."""
    lake, progress = _create_lake_and_progress(spark)
    job = arrivals.LateArrivals(lake)
    await_all(job.start(stream_extract(spark, data_dir, "bronze_tweets"), progress))
    return job.report(spark)


STREAM_LATE_ARRIVALS_SQL = f"""
    SELECT hour, count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late,
           max(ingested_at) FILTER (is_late) AS last_late_at
    FROM (SELECT {parts.HOUR} AS hour, ingested_at, ingested_at >= hour + INTERVAL 2 HOURS AS is_late
          FROM bronze_tweets)
    WHERE is_late IS NOT NULL GROUP BY ALL
"""


def stream_gold_with_lateness(
    spark: SparkSession, data_dir: str, lateness: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Replay silver in order into a watermarked hourly regional gold table and return on-time and late counts."""
    lake, progress = _create_lake_and_progress(spark)
    silver = read_extract(spark, data_dir, "silver_tweets")
    replay_dir = f"{lake.silver}/queue"
    files_per_batch = write_replay_files(
        silver, ["processed_at", "tweet_id"], replay_dir
    )
    job = WatermarkedHourlyVolume(lake, progress, lateness)
    job.start(
        stream_parquet(spark, replay_dir, silver.schema, files_per_batch)
    ).awaitTermination()
    return job.report(spark)


STREAM_GOLD_WITH_LATENESS_SQL = f"""
    WITH judged AS (
        SELECT *, {parts.HOUR} AS hour, hour + INTERVAL 3 HOURS <= max(created_at) OVER () AS closed,
               coalesce(hour + INTERVAL 3 HOURS <= max(created_at) OVER earlier, false) AS late
        FROM silver_tweets
        WINDOW earlier AS (ORDER BY processed_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP))
    SELECT hour, region, language, count(*) FILTER (NOT late) AS tweet_count,
           count(DISTINCT user_id) FILTER (NOT late) AS unique_users,
           avg(sentiment_score) FILTER (NOT late) AS avg_sentiment, count(*) FILTER (late) AS late_count, closed
    FROM judged GROUP BY ALL
"""


def _create_lake_and_progress(spark: SparkSession) -> tuple[Lake, Progress]:
    workspace = Workspace(spark, "stream")
    return Lake.under(workspace.root), Progress(workspace.path("progress"))


def _run_streaming_aggregate(
    spark: SparkSession, data_dir: str, aggregate: gold.Aggregate
) -> DataFrame:
    lake, progress = _create_lake_and_progress(spark)
    tweets = stream_extract(spark, data_dir, "silver_tweets")
    aggregates.start_aggregate_stream(
        tweets, lake, aggregate, progress
    ).awaitTermination()
    return aggregate.table(lake).read(spark)
