"""Committed offsets and consumer lag for a message log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirplake.operators.groups import broadcast_if_small, last_per_key
from chirplake.workspace import Workspace

OFFSET_BLOCK_BITS = 16
MAX_CONSUMER_GROUPS = 100_000


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and log partition, even if an earlier commit had a higher offset."""
    return last_per_key(commits, ["group_id", "partition_id"], ["commit_id"])


def get_unread_messages(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the messages at or after their partition's next_offset, or the whole partition if it has no offset."""
    next_offsets = broadcast_if_small(offsets.select("partition_id", "next_offset"))
    joined = messages.join(next_offsets, "partition_id", "left")
    return joined.filter("next_offset IS NULL OR msg_offset >= next_offset").drop(
        "next_offset"
    )


def compute_consumer_lag(
    messages: DataFrame, commits: DataFrame, workspace: Workspace
) -> DataFrame:
    """Count unread messages per consumer group and log partition.

    A log has few partitions, so using the partition as the join key would skew its messages into a few
    tasks, once per group. Messages are pre-aggregated into offset blocks instead; individual messages are
    compared only in the block that contains a group's committed offset.
    """
    log = messages.withColumn("block", F.shiftright("msg_offset", OFFSET_BLOCK_BITS))
    block_stats = log.groupBy("partition_id", "block").agg(
        F.count("*").alias("size"), F.min("arrived_at").alias("oldest")
    )
    offsets = workspace.store(
        get_latest_commits(commits).withColumn(
            "at_block", F.shiftright("next_offset", OFFSET_BLOCK_BITS)
        )
    )

    start_offsets = offsets.select(
        "partition_id", F.col("at_block").alias("block"), "next_offset"
    ).distinct()
    partial_block_lag = (
        log.join(broadcast_if_small(start_offsets), ["partition_id", "block"])
        .filter("msg_offset >= next_offset")
        .groupBy("partition_id", "next_offset")
        .agg(F.count("*").alias("rest"), F.min("arrived_at").alias("oldest_of_rest"))
    )

    # In descending block order, each committed offset sorts right after its partition's fully unread blocks.
    offset_markers = offsets.withColumnRenamed("at_block", "block").drop("commit_id")
    descending_window = Window.partitionBy("partition_id").orderBy(
        F.desc("block"), F.col("group_id").isNull()
    )
    lag_exprs = {
        "later": F.zeroifnull(F.sum("size").over(descending_window)),
        "oldest_of_later": F.min("oldest").over(descending_window),
    }
    committed_lag = (
        block_stats.unionByName(offset_markers, allowMissingColumns=True)
        .withColumns(lag_exprs)
        .drop("size", "oldest")
    )

    # The result has a row for every group and partition. Without a commit, the whole partition is unread.
    partition_stats = block_stats.groupBy("partition_id").agg(
        F.sum("size").alias("size"), F.min("oldest").alias("oldest")
    )
    group_ids = offsets.select("group_id").distinct()
    if group_ids.count() > MAX_CONSUMER_GROUPS:
        raise ValueError(
            f"A report on more than {MAX_CONSUMER_GROUPS} reader groups must be made for some at a time."
        )
    partitions_with_groups = partition_stats.withColumn(
        "group_ids", group_ids.agg(F.collect_list("group_id")).scalar()
    )
    full_block_lag = (
        partitions_with_groups.withColumn("group_id", F.explode("group_ids"))
        .join(committed_lag, ["group_id", "partition_id"], "left")
        .withColumn("later", F.coalesce("later", "size"))
        .withColumn(
            "oldest_of_later",
            F.expr("IF(next_offset IS NULL, oldest, oldest_of_later)"),
        )
    )
    return full_block_lag.join(
        partial_block_lag, ["partition_id", "next_offset"], "left"
    ).select(
        "group_id",
        "partition_id",
        "next_offset",
        "committed_at",
        (F.col("later") + F.zeroifnull("rest")).alias("unread"),
        F.least("oldest_of_later", "oldest_of_rest").alias("oldest_unread_at"),
    )
