"""Ingest the message log into bronze and publish records as messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirplake import schemas
from chirplake.functions.times import timestamp_or_now, parse_timestamp
from chirplake.jobs import landing
from chirplake.operators import messages as ops
from chirplake.operators.cleaning import ARRIVAL_ORDER
from chirplake.operators.decoding import decode
from chirplake.operators.messages import POSITION_COLUMNS
from chirplake.plans import sql_parts as parts
from chirplake.sources.extracts import (
    extract_path,
    write_replay_files,
    read_extract,
    stream_parquet,
)
from chirplake.sources.lake import Lake
from chirplake.sources.topics import ParquetMessageLog, Outbox
from chirplake.streaming.layers import land_messages
from chirplake.streaming.progress import Progress
from chirplake.streaming.publishing import publish_records
from chirplake.workspace import Workspace


def topic_to_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log into bronze partitions and return all landed messages."""
    workspace = Workspace(spark, "landing")
    lake = Lake.under(workspace.root)
    message_log = ParquetMessageLog(extract_path(data_dir, "topic_messages"))
    land_messages(
        message_log.stream(spark), lake, Progress(workspace.path("progress"))
    ).awaitTermination()
    landed = decode(
        lake.landed.read(spark), schemas.subset(schemas.TWEET, "tweet_id", "text")
    )
    return landed.select(
        *POSITION_COLUMNS, "folder_date", "folder_hour", "tweet_id", "text", "record_id"
    )


TOPIC_TO_BRONZE_STREAM_SQL = f"""
    SELECT partition_id, msg_offset,
           coalesce({parts.parse_local_timestamp("(doc ->> 'created_at')")}, arrived_at)::DATE AS folder_date,
           hour(arrived_at)::INT AS folder_hour, doc ->> 'tweet_id' AS tweet_id, doc ->> 'text' AS text,
           CASE WHEN list_contains(json_keys(doc), 'tweet_id') THEN doc ->> 'tweet_id'
                ELSE concat_ws('-', 'message', partition_id, msg_offset) END AS record_id
    FROM {parts.MESSAGES} WHERE reason IS NULL
"""


def topic_to_bronze_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = datetime(2024, 1, 12)
) -> DataFrame:
    """Ingest messages before `stop_at`, restart on the full log, and return counts and offsets per run and partition."""
    workspace = Workspace(spark, "restart")
    lake = Lake.under(workspace.root)
    message_log = ParquetMessageLog(workspace.path("log"))
    messages = read_extract(spark, data_dir, "topic_messages")

    def append_and_ingest(new_messages: DataFrame) -> DataFrame:
        new_messages.write.mode("append").parquet(message_log.path)
        land_messages(
            message_log.stream(spark), lake, Progress(workspace.path("progress"))
        ).awaitTermination()
        return _read_stored_messages(spark, lake)

    before_cutoff = F.col("arrived_at") < timestamp_or_now(stop_at)
    # The file listing is fixed when the DataFrame is created, so this excludes the second run's files.
    after_first_run = append_and_ingest(messages.filter(before_cutoff)).select(
        *POSITION_COLUMNS, F.lit(1).alias("run")
    )
    after_second_run = append_and_ingest(messages.filter(~before_cutoff))
    messages_with_run = after_second_run.join(
        after_first_run, POSITION_COLUMNS, "left"
    ).fillna(2, ["run"])
    return messages_with_run.groupBy("run", "partition_id").agg(
        F.count_if("landed").alias("landed"),
        F.count_if(~F.col("landed")).alias("rejected"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


TOPIC_TO_BRONZE_RESTART_SQL = f"""
    SELECT CASE WHEN arrived_at < TIMESTAMP '2024-01-12' THEN 1 ELSE 2 END AS run, partition_id,
           count(*) - count(reason) AS landed, count(reason) AS rejected,
           min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
    FROM {parts.MESSAGES} GROUP BY ALL
"""


def topic_resume_from_commits(
    spark: SparkSession, data_dir: str, group: str = "bronze-loader"
) -> DataFrame:
    """Resume a consumer group from its committed offsets and return counts and offsets per log partition."""
    workspace = Workspace(spark, "resume")
    lake = Lake.under(workspace.root)
    messages = read_extract(spark, data_dir, "topic_messages")
    commits = read_extract(spark, data_dir, "offset_commits")
    offsets = landing.resume_consumer_group(messages, commits, group, lake, workspace)
    by_partition = _read_stored_messages(spark, lake).groupBy("partition_id")
    counts = by_partition.agg(
        F.count_if("landed").alias("landed"),
        F.count_if(~F.col("landed")).alias("rejected"),
    )
    report = offsets.join(counts, "partition_id", "left").fillna(
        0, ["landed", "rejected"]
    )
    return report.select(
        "partition_id", "resumed_from", "landed", "rejected", "next_offset"
    )


TOPIC_RESUME_FROM_COMMITS_SQL = f"""
    WITH log AS (
        SELECT m.*, next_offset AS resumed_from, coalesce(msg_offset >= next_offset, true) AS consumed
        FROM {parts.MESSAGES} m
        LEFT JOIN {parts.LATEST_COMMITS} c ON c.partition_id = m.partition_id AND group_id = 'bronze-loader')
    SELECT partition_id, resumed_from, count(*) FILTER (consumed AND reason IS NULL) AS landed,
           count(reason) FILTER (consumed) AS rejected,
           coalesce(max(msg_offset) FILTER (consumed) + 1, resumed_from) AS next_offset
    FROM log GROUP BY partition_id, resumed_from
"""


def bronze_backfill_by_event_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full log in one batch, partitioned by event hour, and return counts per bronze partition."""
    lake = Lake.under(Workspace(spark, "backfill").root)
    landing.backfill(read_extract(spark, data_dir, "topic_messages"), lake)
    landed = decode(lake.landed.read(spark), ops.ROUTING_FIELDS)
    return landed.groupBy("folder_date", "folder_hour").agg(
        F.count("*").alias("records"),
        F.count_if(parse_timestamp(F.col("created_at")).isNull()).alias("by_arrival"),
        F.count_distinct("tweet_id").alias("tweets"),
    )


BRONZE_BACKFILL_BY_EVENT_HOUR_SQL = f"""
    SELECT coalesce(own_time, arrived_at)::DATE AS folder_date,
           hour(coalesce(own_time, arrived_at))::INT AS folder_hour,
           count(*) AS records, count(*) - count(own_time) AS by_arrival, count(DISTINCT doc ->> 'tweet_id') AS tweets
    FROM (SELECT *, {parts.parse_local_timestamp("(doc ->> 'created_at')")} AS own_time
          FROM {parts.MESSAGES} WHERE reason IS NULL)
    GROUP BY ALL
"""


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid messages and their rejection reasons to the quarantine table and return its rows."""
    table = Lake.under(Workspace(spark, "quarantine").root).rejected_messages
    table.append(
        ops.rejected(
            ops.classify_messages(read_extract(spark, data_dir, "topic_messages"))
        )
    )
    return table.read(spark).select(
        *POSITION_COLUMNS, "arrived_at", "reason", "msg_value"
    )


MESSAGE_QUARANTINE_SQL = f"""
    SELECT partition_id, msg_offset, arrived_at, reason, msg_value FROM {parts.MESSAGES} WHERE reason IS NOT NULL
"""


def publish_keyed_json(
    spark: SparkSession, data_dir: str, partitions: int = 3
) -> DataFrame:
    """Publish nested records as JSON messages keyed by tweet ID and return the messages from the sink."""
    sink = Outbox(Workspace(spark, "publish").path("outbox"))
    sink.publish(ops.encode(read_extract(spark, data_dir, "raw_tweets"), partitions))
    return sink.read(spark).selectExpr(
        "CAST(headers[0].value AS string) AS object_key",
        "CAST(key AS string) AS msg_key",
        "CAST(value AS string) AS msg_value",
    )


def stream_publish_tweets(
    spark: SparkSession, data_dir: str, stop_at: datetime = datetime(2024, 1, 12)
) -> DataFrame:
    """Stream records stored before `stop_at` to the sink, restart on all records, and return the messages."""
    workspace = Workspace(spark, "publish")
    records = read_extract(spark, data_dir, "raw_tweets")
    sink = Outbox(workspace.path("outbox"))
    queue_path = workspace.path("queue")

    def enqueue_and_publish(batch: DataFrame) -> DataFrame:
        stream = stream_parquet(
            spark,
            queue_path,
            schemas.RECORD,
            write_replay_files(batch, ARRIVAL_ORDER, queue_path),
        )
        publish_records(
            stream, sink, Progress(workspace.path("progress"))
        ).awaitTermination()
        return sink.read(spark)

    before_cutoff = F.col("stored_at") < timestamp_or_now(stop_at)
    first_run_count = enqueue_and_publish(records.filter(before_cutoff)).count()
    return enqueue_and_publish(records.filter(~before_cutoff)).selectExpr(
        "CAST(headers[0].value AS string) AS object_key",
        f"IF(offset < {first_run_count}, 1, 2) AS run",
        "CAST(partition AS long) AS partition_id",
        "offset AS msg_offset",
        "CAST(key AS string) AS msg_key",
        "CAST(value AS string) AS msg_value",
    )


def _read_stored_messages(spark: SparkSession, lake: Lake) -> DataFrame:
    landed = lake.landed.read(spark).select(
        *POSITION_COLUMNS, F.lit(True).alias("landed")
    )
    return landed.union(
        lake.rejected_messages.read(spark).select(*POSITION_COLUMNS, F.lit(False))
    )
