"""Pipeline health and data quality reports for each layer."""

from pyspark.sql import DataFrame, SparkSession

from chirplake.operators import monitoring
from chirplake.operators.positions import compute_consumer_lag
from chirplake.plans import sql_parts as parts
from chirplake.sources.extracts import read_extract
from chirplake.workspace import Workspace

# Maps each layer to its extract name and arrival timestamp column.
ARRIVAL_TIMES = {
    "topic": ("topic_messages", "arrived_at"),
    "bronze": ("bronze_objects", "stored_at"),
    "silver": ("silver_tweets", "processed_at"),
}


def run_funnel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, corrupt, invalid, duplicate and written files for each daily run."""
    return monitoring.compute_run_funnel(
        read_extract(spark, data_dir, "bronze_objects")
    )


RUN_FUNNEL_METRICS_SQL = f"""
    SELECT folder_date, count(*) AS files, count(*) FILTER (corrupt) AS corrupt,
           count(*) FILTER (NOT corrupt AND NOT valid) AS invalid,
           count(*) FILTER (valid) - count(DISTINCT tweet_id) FILTER (valid) AS duplicates,
           count(DISTINCT tweet_id) FILTER (valid) AS written, count(*) FILTER (NOT valid) / count(*) AS error_rate
    FROM (SELECT *, tweet_id IS NOT NULL AND text IS NOT NULL AND created_at IS NOT NULL AS valid
          FROM {parts.FLAT_FILES})
    GROUP BY folder_date
"""


def layer_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly throughput and per-minute peaks for each layer, including hours with no records."""
    return monitoring.compute_throughput(
        {
            layer: read_extract(spark, data_dir, name).select(ts_col)
            for layer, (name, ts_col) in ARRIVAL_TIMES.items()
        }
    )


LAYER_THROUGHPUT_SQL = """
    WITH minutes AS (
        SELECT layer, date_trunc('minute', moment) AS minute, count(*) AS n
        FROM (SELECT 'topic' AS layer, arrived_at AS moment FROM topic_messages
              UNION ALL SELECT 'bronze', stored_at FROM bronze_objects
              UNION ALL SELECT 'silver', processed_at FROM silver_tweets)
        GROUP BY ALL
    ), hours AS (
        SELECT layer, day + to_hours(unnest(range(24))) AS hour
        FROM (SELECT DISTINCT layer, minute::DATE AS day FROM minutes))
    SELECT h.layer, hour, coalesce(sum(n), 0)::BIGINT AS records, coalesce(sum(n), 0) / 3600 AS per_second,
           coalesce(max(n), 0) AS peak_minute_records
    FROM hours h LEFT JOIN minutes m ON m.layer = h.layer AND date_trunc('hour', minute) = hour GROUP BY ALL
"""


def ingest_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate and counts by rejection reason per day and log partition."""
    return monitoring.compute_error_rates(
        read_extract(spark, data_dir, "topic_messages")
    )


INGEST_ERROR_RATES_SQL = f"""
    SELECT arrived_at::DATE AS day, partition_id, count(*) AS messages, count(*) FILTER (reason = 'empty') AS empty,
           count(*) FILTER (reason = 'malformed') AS malformed, count(*) FILTER (reason = 'not_object') AS not_object,
           count(*) - count(reason) AS accepted, count(reason) / count(*) AS error_rate
    FROM {parts.MESSAGES} GROUP BY ALL
"""


def end_to_end_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily latency percentiles from tweet creation to first load into silver."""
    return monitoring.compute_latency(
        read_extract(spark, data_dir, "silver_tweets"), Workspace(spark, "latency")
    )


END_TO_END_LATENCY_SQL = f"""
    SELECT processing_date, tweets, from_earlier_days, sorted[(tweets * 50 + 99) // 100] AS p50_seconds,
           sorted[(tweets * 95 + 99) // 100] AS p95_seconds, sorted[(tweets * 99 + 99) // 100] AS p99_seconds,
           sorted[tweets] AS max_seconds
    FROM (SELECT processing_date, count(*) AS tweets,
                 count(*) FILTER (created_at < processing_date) AS from_earlier_days,
                 list_sort(list((epoch_us(processed_at) - epoch_us(created_at)) / 1e6)) AS sorted
          FROM {parts.FIRST_ROWS} GROUP BY ALL)
"""


def bronze_storage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily volume and growth rate of bronze storage."""
    return monitoring.compute_storage_growth(
        read_extract(spark, data_dir, "bronze_objects")
    )


BRONZE_STORAGE_GROWTH_SQL = """
    SELECT *, (sum(bytes) OVER (ORDER BY day))::BIGINT AS total_bytes,
           bytes / nullif(sum(bytes) OVER (ORDER BY day) - bytes, 0) AS growth_rate
    FROM (SELECT stored_at::DATE AS day, count(*) AS files, sum(strlen(body))::BIGINT AS bytes,
                 max(strlen(body)) AS largest_file
          FROM bronze_objects GROUP BY ALL)
"""


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag for each consumer group and log partition."""
    messages = read_extract(spark, data_dir, "topic_messages")
    commits = read_extract(spark, data_dir, "offset_commits")
    return compute_consumer_lag(messages, commits, Workspace(spark, "lag"))


CONSUMER_GROUP_LAG_SQL = f"""
    SELECT group_id, partition_id, next_offset, committed_at,
           count(*) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS unread,
           min(arrived_at) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_unread_at
    FROM (SELECT *, unnest((SELECT list(DISTINCT group_id) FROM offset_commits)) AS group_id FROM topic_messages)
    LEFT JOIN {parts.LATEST_COMMITS} USING (group_id, partition_id)
    GROUP BY ALL
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and silver, marking each tweet as `loaded`, `pending`, `invalid` or `no_source`."""
    bronze = read_extract(spark, data_dir, "bronze_tweets")
    silver = read_extract(spark, data_dir, "silver_tweets")
    return monitoring.reconcile_layers(bronze, silver)


LAYER_RECONCILIATION_SQL = """
    SELECT tweet_id,
           CASE WHEN b.n IS NULL THEN 'no_source' WHEN s.n IS NOT NULL THEN 'loaded' WHEN loadable THEN 'pending'
                ELSE 'invalid' END AS status,
           coalesce(b.n, 0) AS bronze_rows, coalesce(s.n, 0) AS silver_rows, first_ingested_at, first_processed_at
    FROM (SELECT tweet_id, count(*) AS n, min(ingested_at) AS first_ingested_at,
                 bool_or(text IS NOT NULL AND created_at IS NOT NULL) AS loadable
          FROM bronze_tweets WHERE tweet_id IS NOT NULL GROUP BY ALL) b
    FULL JOIN (SELECT tweet_id, count(*) AS n, min(processed_at) AS first_processed_at
               FROM silver_tweets GROUP BY ALL) s USING (tweet_id)
"""


def bronze_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and empty values in each bronze column per date partition."""
    return monitoring.count_missing_values(
        read_extract(spark, data_dir, "bronze_tweets"), "partition_date"
    )


BRONZE_MISSING_VALUES_SQL = """
    SELECT partition_date, column_name, count(*) AS total_rows, count(*) - count(cell) AS null_rows,
           count(*) FILTER (cell = if(column_name IN ('hashtags', 'mentions'), '[]', '')) AS empty_rows,
           (null_rows + empty_rows) / total_rows AS missing_rate
    FROM (SELECT partition_date, COLUMNS(* EXCLUDE (partition_date))::VARCHAR FROM bronze_tweets)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (partition_date))))
    GROUP BY partition_date, column_name
"""
