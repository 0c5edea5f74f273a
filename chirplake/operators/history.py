"""Version history and time travel for an append-only silver table, where each distinct processed_at is one append."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirplake import schemas
from chirplake.actions import ObservedRowCount
from chirplake.functions.times import to_utc_date, timestamp_or_now
from chirplake.operators.groups import last_per_key
from chirplake.operators.ordering import range_partition, add_running_aggregates
from chirplake.workspace import Workspace, temporary_workspace


def summarize_versions(silver: DataFrame, workspace: Workspace) -> DataFrame:
    """Return one row per version, numbered from 0, with the counts it added and the table's cumulative totals."""
    append_stats = silver.groupBy("processed_at").agg(
        F.count("*").alias("rows_added"), F.max("created_at").alias("newest")
    )
    first_seen = silver.groupBy("tweet_id").agg(
        F.min("processed_at").alias("processed_at")
    )
    new_tweet_counts = first_seen.groupBy("processed_at").agg(
        F.count("*").alias("new_tweets")
    )
    appends = append_stats.join(new_tweet_counts, "processed_at", "left").fillna(
        0, ["new_tweets"]
    )
    running_totals = add_running_aggregates(
        appends.withColumn("one", F.lit(1)),
        "processed_at",
        sums={
            "appends": "one",
            "total_rows": "rows_added",
            "total_tweets": "new_tweets",
        },
        maxima={"newest_created_at": "newest"},
        workspace=workspace,
    )
    return running_totals.selectExpr(
        "appends - 1 AS version",
        "processed_at",
        "rows_added",
        "new_tweets",
        "total_rows",
        "total_tweets",
        "newest_created_at",
    )


def as_of_time(silver: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a snapshot of the table as of `timestamp`. Later partitions are pruned."""
    return silver.filter(
        (F.col("processing_date") <= to_utc_date(timestamp))
        & (F.col("processed_at") <= timestamp_or_now(timestamp))
    )


def as_of_version(
    silver: DataFrame, version: int, or_latest: bool = False
) -> DataFrame:
    """Return a snapshot of the table as of `version`, with a leading version column.

    If the version does not exist, raise ValueError, or fall back to the latest version when `or_latest` is set.
    """
    appends = silver.groupBy("processed_at").agg(
        F.max("processing_date").alias("day"), F.lit(1).alias("one")
    )
    with temporary_workspace(silver.sparkSession, "version") as workspace:
        versions = add_running_aggregates(
            appends, "processed_at", {"appends": "one"}, {"last_day": "day"}, workspace
        )
        candidates = versions.filter(F.col("appends") <= version + 1).orderBy(
            F.desc("appends")
        )
        version_row = candidates.selectExpr(
            "appends - 1", "unix_micros(processed_at)", "last_day"
        ).first()
    resolved_version, cutoff_micros, cutoff_date = version_row or (None, 0, None)
    if resolved_version != version and not or_latest:
        raise ValueError(f"The table has no version {version}.")
    in_snapshot = (F.col("processing_date") <= cutoff_date) & (
        F.col("processed_at") <= F.timestamp_micros(F.lit(cutoff_micros))
    )
    return silver.filter(in_snapshot).select(
        F.lit(resolved_version).cast("long").alias("version"), "*"
    )


def build_revision_history(silver: DataFrame, workspace: Workspace) -> DataFrame:
    """Build an SCD Type 2 history per tweet: revision, valid_from, valid_to, copies, changed_columns and the content.

    Consecutive identical rows collapse into one revision after a single shuffle. Rows per tweet are unbounded, so tweets
    too large for one task are range partitioned evenly. Revisions are computed within each range, then merged for the
    tweets that cross into another range (at most one per range).
    """
    records = silver.select(
        "tweet_id", "processed_at", F.struct(*schemas.FLAT.names[1:]).alias("content")
    )
    is_hot = _is_hot_key(silver)
    regular_records = records.filter(F.col("tweet_id").isNull() | ~is_hot)
    regular_revisions = _collapse_unchanged_rows(
        regular_records.withColumn("earlier", F.lit(None)), ["tweet_id"]
    )

    hot_records = range_partition(
        records.filter(is_hot), ["tweet_id", "processed_at"], workspace
    )
    range_keys = ["tweet_id", "_range"]
    last_per_range = last_per_key(hot_records, ["_range"], ["tweet_id", "processed_at"])
    next_range = F.lead("_range").over(Window.orderBy("_range")).alias("_range")
    boundary_rows = F.broadcast(
        workspace.store(
            last_per_range.select(
                "tweet_id", next_range, F.col("content").alias("earlier")
            )
        )
    )
    partial_revisions = workspace.store(
        _collapse_unchanged_rows(
            hot_records.join(boundary_rows, range_keys, "left"), range_keys
        )
    )
    hot_revisions = partial_revisions.filter("begins").join(
        F.broadcast(_resolve_range_boundaries(partial_revisions, boundary_rows)),
        range_keys,
        "left",
    )

    return hot_revisions.unionByName(
        regular_revisions, allowMissingColumns=True
    ).selectExpr(
        "tweet_id",
        "CAST(number + zeroifnull(begun_before) AS int) AS revision",
        "processed_at AS valid_from",
        "coalesce(next, next_beginning) AS valid_to",
        "copies + IF(next IS NULL, zeroifnull(later_copies), 0) AS copies",
        "changed_columns",
        "content.*",
    )


def _is_hot_key(silver: DataFrame) -> Column:
    """Return a predicate matching tweets with over half the rows of an average task (at most two tweets per task)."""
    max_hot_keys = 2 * int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    observed = ObservedRowCount(silver.select("tweet_id"))
    key_counts = (
        observed.rows.groupBy("tweet_id")
        .count()
        .filter("tweet_id IS NOT NULL AND count > 1")
    )
    top_keys = key_counts.orderBy(F.desc("count")).take(max_hot_keys)
    total_rows = observed.value if top_keys else 0
    return F.col("tweet_id").isin(
        [
            tweet_id
            for tweet_id, row_count in top_keys
            if row_count * max_hot_keys > total_rows
        ]
    )


def _collapse_unchanged_rows(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Keep the first row of each run of equal content per window partition; `earlier` is the content preceding the partition.

    All windows share one ordering, so the rows are sorted once. A run's length is the distance to the start of the next.
    """
    window = Window.partitionBy(partition_cols).orderBy("processed_at")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_time_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    unchanged_conditions = {
        name: f"earlier IS NULL OR earlier.{name} <=> content.{name}"
        for name in schemas.FLAT.names[1:]
    }
    changed_columns_sql = ", ".join(
        f"IF({condition}, NULL, '{name}')"
        for name, condition in unchanged_conditions.items()
    )
    ranked = df.withColumns(
        {
            "earlier": F.coalesce(F.lag("content").over(window), "earlier"),
            "leads": F.row_number().over(window) == 1,
            "place": F.rank().over(window),
            "end": F.count("*").over(unbounded_window) + 1,
        }
    )
    run_starts = (
        ranked.withColumn("begins", ~F.col("content").eqNullSafe(F.col("earlier")))
        .filter("begins OR leads")
        .withColumn(
            "changed_columns", F.expr(f"array_compact(array({changed_columns_sql}))")
        )
    )
    runs = run_starts.withColumns(
        {
            "number": F.count_if("begins").over(window),
            "next": F.lead("processed_at").over(window),
            "copies": F.coalesce(F.lead("place").over(window), "end") - F.col("place"),
        }
    )
    # Runs that start at the same timestamp share a revision number, so their counts are summed.
    return runs.withColumn("copies", F.sum("copies").over(same_time_window)).drop(
        "earlier", "leads", "place", "end"
    )


def _resolve_range_boundaries(
    partial_revisions: DataFrame, boundary_rows: DataFrame
) -> DataFrame:
    """For each range of a multi-range tweet, return the revision offset and its last revision's end time and later copies."""
    range_stats = (
        partial_revisions.join(boundary_rows, "tweet_id", "left_semi")
        .groupBy("tweet_id", "_range")
        .agg(
            F.max("number").alias("begun"),
            F.min(F.when(F.col("begins"), F.col("processed_at"))).alias("beginning"),
            F.sum(F.when(~F.col("begins"), F.col("copies"))).alias("continued"),
        )
    )
    window = Window.partitionBy("tweet_id").orderBy("_range")
    boundary_stats = range_stats.withColumns(
        {
            "last_revision": F.sum("begun").over(window),
            "next_beginning": F.min("beginning").over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
            "continued": F.lead("continued").over(window),
        }
    )
    return boundary_stats.selectExpr(
        "tweet_id",
        "_range",
        "last_revision - begun AS begun_before",
        "next_beginning",
        "sum(continued) OVER (PARTITION BY tweet_id, last_revision) AS later_copies",
    )
