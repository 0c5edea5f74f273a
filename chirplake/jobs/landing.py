"""Batch ingestion and compaction jobs for the bronze store."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirplake.actions import run_concurrently
from chirplake.functions.times import timestamp_or_now
from chirplake.operators.cleaning import ARRIVAL_ORDER, flatten
from chirplake.operators.decoding import decode, flag_corrupt
from chirplake.operators.messages import (
    POSITION_COLUMNS,
    HourSource,
    classify_messages,
    rejected,
    route_to_bronze,
)
from chirplake.operators.positions import get_latest_commits, get_unread_messages
from chirplake.sources.bronze import BronzeStore
from chirplake.sources.lake import Lake
from chirplake.workspace import Workspace


def land(
    classified: DataFrame,
    lake: Lake,
    hour_from: HourSource = "arrival",
    may_repeat: bool = True,
) -> None:
    """Append classified messages to bronze, or to the quarantine table if they were rejected.

    With `may_repeat`, messages whose log position already exists in their date partition are skipped, so
    a rerun, even after a partial failure, stores each message exactly once.
    """
    spark = classified.sparkSession

    def land_accepted() -> None:
        documents = route_to_bronze(
            classified, hour_from, lake.landed.date_folders.kept_from(spark)
        )
        if may_repeat and lake.landed.exists(spark):
            # Collects one value per calendar day, regardless of message volume.
            dates = [
                day for (day,) in documents.select("folder_date").distinct().collect()
            ]
            documents = documents.join(
                lake.landed.read(spark, dates), POSITION_COLUMNS, "left_anti"
            )
        lake.landed.write(
            documents, origin=F.struct(*ARRIVAL_ORDER, *POSITION_COLUMNS, "record_id")
        )

    def quarantine_rejected() -> None:
        if may_repeat:
            lake.rejected_messages.append_missing(
                rejected(classified), POSITION_COLUMNS
            )
        else:
            lake.rejected_messages.append(rejected(classified))

    run_concurrently(spark, land_accepted, quarantine_rejected)


def backfill(messages: DataFrame, lake: Lake) -> None:
    """Ingest an entire message log in one batch, partitioned by event date and hour."""
    land(classify_messages(messages), lake, hour_from="event")


def resume_consumer_group(
    messages: DataFrame,
    commits: DataFrame,
    group_id: str,
    lake: Lake,
    workspace: Workspace,
    now: datetime | None = None,
) -> DataFrame:
    """Ingest the unread messages of consumer group `group_id`, then commit its new offsets to the lake.

    `commits` holds the offsets the group committed before this job took over. Returns partition_id,
    resumed_from and next_offset for every partition of the log.
    """
    spark = messages.sparkSession
    commit_history = commits.unionByName(lake.commits.read(spark)).filter(
        F.col("group_id") == group_id
    )
    committed_offsets = get_latest_commits(commit_history).select(
        "partition_id", "commit_id", "next_offset"
    )
    # Snapshot the end offsets first: a live log keeps growing, and commits must not get ahead of the ingested data.
    end_offsets = messages.groupBy("partition_id").agg(
        (F.max("msg_offset") + 1).alias("end")
    )
    offset_ranges = workspace.store(
        end_offsets.join(committed_offsets, "partition_id", "left")
    )

    land(classify_messages(get_unread_messages(messages, offset_ranges)), lake)

    ranges_to_commit = offset_ranges.filter("next_offset IS NULL OR end > next_offset")
    lake.commits.append(
        ranges_to_commit.select(
            (F.zeroifnull("commit_id") + 1).alias("commit_id"),
            F.lit(group_id).alias("group_id"),
            "partition_id",
            F.col("end").alias("next_offset"),
            timestamp_or_now(now).alias("committed_at"),
        )
    )
    return offset_ranges.selectExpr(
        "partition_id",
        "next_offset AS resumed_from",
        "greatest(end, next_offset) AS next_offset",
    )


def quarantine_corrupt(documents: DataFrame, lake: Lake) -> None:
    """Quarantine the raw text of documents that are not a single JSON object, skipping those already stored."""
    lake.corrupt_files.append_missing(
        flag_corrupt(documents).filter("corrupt"), ["object_key"]
    )


def compact(
    spark: SparkSession,
    source: BronzeStore,
    lake: Lake,
    day: date | None = None,
    keep_origin: bool = False,
) -> None:
    """Compact the small files in `source`, optionally for one day, into `lake.compacted`; the source is unchanged.

    Each output line holds one document. With `keep_origin`, it also records the source file's name and timestamp,
    which deduplication needs to find the first copy of a tweet. A rerun overwrites the partitions it wrote.
    """
    documents = source.read(spark, [day] if day else None)
    valid_documents = flag_corrupt(documents).filter("NOT corrupt")
    origin = F.struct(*ARRIVAL_ORDER) if keep_origin else None
    run_concurrently(
        spark,
        partial(lake.compacted.write, valid_documents, origin, mode="overwrite"),
        partial(quarantine_corrupt, documents, lake),
    )


def build_bronze_table(
    spark: SparkSession, source: BronzeStore, lake: Lake, day: date | None = None
) -> None:
    """Flatten raw documents, optionally for one day, into the bronze table used by SQL queries.

    Every well-formed object becomes a row, including incomplete and duplicate tweets. A rerun overwrites its rows.
    """
    records = decode(source.read(spark, [day] if day else None)).filter("NOT corrupt")
    flattened = flatten(
        records, carried=["stored_at AS ingested_at", "folder_date AS partition_date"]
    )
    lake.bronze_tweets.overwrite(flattened, day)
