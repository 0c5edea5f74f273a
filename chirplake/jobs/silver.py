"""Batch jobs that load and maintain the silver table."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirplake import schemas
from chirplake.actions import ObservedRowCount
from chirplake.functions.masking import pseudonymise
from chirplake.functions.measures import (
    ENGAGEMENT_COUNTERS,
    total_engagement,
    with_derived_columns,
)
from chirplake.functions.times import timestamp_or_now
from chirplake.operators import cleaning
from chirplake.operators.groups import find_hot_keys, salted_join
from chirplake.sources.tables import Table
from chirplake.workspace import Workspace, temporary_workspace

log = logging.getLogger(__name__)

LoadMode = Literal["merge", "append", "replace"]
# Callback that receives the `schemas.CHANGE` columns of rows before they are modified.
Listener = Callable[[DataFrame], object]

_ROW_KEY = ["tweet_id", "processed_at"]

# Maps each exported pseudonym column to its source id column.
MASKED_ID_COLUMNS = {
    "author": "user_id",
    "original_author": "original_user_id",
    "reply_to_author": "reply_to_user_id",
    "quoted_author": "quoted_user_id",
}


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load. `rows_read` includes records reread after an executor is lost."""

    rows_read: int
    rows_written: int


@dataclass(frozen=True)
class DuplicateRows:
    """Stored rows that duplicate an earlier row of the same tweet, and their partition dates."""

    rows: DataFrame
    dates: list[date]


def load(
    records: DataFrame,
    table: Table,
    mode: LoadMode = "merge",
    run_time: datetime | None = None,
) -> LoadReport:
    """Clean nested records and write each tweet's first valid record to `table`.

    'merge' inserts only tweets that are not in the table yet, so it is idempotent; 'append' inserts all of them;
    'replace' overwrites the whole table.
    """
    if mode not in get_args(LoadMode):
        raise ValueError(f"mode must be one of {get_args(LoadMode)}, not {mode!r}.")
    read_counter = ObservedRowCount(cleaning.flatten(records))
    tweets = cleaning.clean_tweets(read_counter.rows, timestamp_or_now(run_time))
    if mode == "merge":
        tweets = tweets.join(
            table.read(records.sparkSession).select("tweet_id").distinct(),
            "tweet_id",
            "left_anti",
        )
    write_counter = ObservedRowCount(tweets)
    write = table.overwrite if mode == "replace" else table.append
    write(write_counter.rows)
    report = LoadReport(read_counter.value, write_counter.value)
    log.info("Loaded %s: %s", table.path, report)
    return report


def quarantine(records: DataFrame, table: Table, day: date | None = None) -> None:
    """Write the records that `load` drops, with rejection reasons, overwriting any earlier output for `day`."""
    with temporary_workspace(records.sparkSession, "rejects") as workspace:
        table.overwrite(cleaning.find_dropped_records(records, workspace), day)


def upsert_counters(
    records: DataFrame,
    table: Table,
    workspace: Workspace,
    run_time: datetime | None = None,
    before_change: Listener = lambda df: None,
    duplicates: DuplicateRows | None = None,
) -> DataFrame:
    """Update every existing row of a tweet with the counters from its latest valid record, and insert new tweets.

    Only partitions with changed rows are rewritten, once each, even when `duplicates` are also removed. Returns
    tweet_id and action ('inserted' or 'updated') for every changed tweet.
    """
    spark = records.sparkSession
    change_columns = schemas.CHANGE.names
    counters = F.struct(*ENGAGEMENT_COUNTERS)
    # With duplicates excluded, changes can target individual rows, so a tweet's copies stay distributed across tasks.
    match_keys = (
        ["processing_date", "processed_at", "created_at"]
        if duplicates
        else ["processing_date"]
    )
    bounds = _get_counter_bounds(table.read(spark), match_keys, duplicates)
    source = cleaning.add_silver_columns(
        cleaning.deduplicate_keep_last(cleaning.flatten(records)),
        timestamp_or_now(run_time),
    )
    is_unchanged = counters.eqNullSafe(F.col("least")) & counters.eqNullSafe(
        F.col("greatest")
    )
    changes = workspace.store(
        source.join(bounds, "tweet_id", "left").filter(~is_unchanged)
    )

    inserts = changes.filter("least IS NULL")
    keyed_changes = changes.withColumns(
        {
            name: F.expr(f"IF(least IS NULL, {name}, stored_{name})")
            for name in match_keys
        }
    )
    updates = keyed_changes.filter("least IS NOT NULL").select(
        "tweet_id", *match_keys, counters.alias("new")
    )
    dates = table.dates_of(updates)
    rows_to_rewrite = _apply_counter_updates(
        table.read(spark, dates), updates, match_keys, duplicates
    )
    if dates or not changes.isEmpty():
        if duplicates:
            before_change(
                keyed_changes.filter("processing_date IS NOT NULL").select(
                    change_columns
                )
            )
        else:
            before_change(
                rows_to_rewrite.filter("new IS NOT NULL")
                .select(change_columns)
                .union(inserts.select(change_columns))
            )
    merged_counters = {
        name: F.expr(f"IF(new IS NULL, {name}, new.{name})")
        for name in ENGAGEMENT_COUNTERS
    }
    table.after_shuffle(spark).replace_dates(
        with_derived_columns(rows_to_rewrite.withColumns(merged_counters)), dates
    )
    if duplicates:
        _delete_rows(duplicates.rows, table, set(duplicates.dates).difference(dates))
    table.append(inserts)
    return changes.selectExpr(
        "tweet_id", "IF(least IS NULL, 'inserted', 'updated') AS action"
    ).distinct()


def remove_duplicates(
    spark: SparkSession,
    table: Table,
    workspace: Workspace,
    before_change: Listener = lambda df: None,
    rewrite: Callable[[DuplicateRows], object] | None = None,
) -> DataFrame:
    """Keep the earliest processed row of each tweet, rewriting only the partitions that contain duplicates.

    Duplicates are detected on a narrow projection and matched on the unique key (tweet_id, processed_at), so a
    tweet's copies stay distributed across tasks. If given, `rewrite` is a job that already modifies the table and
    deletes the duplicates in the same pass. Returns rows_removed and engagement_removed for every
    affected processing_date.
    """
    silver = table.read(spark).select(
        *_ROW_KEY, "created_at", "processing_date", total_engagement()
    )
    key_counts = silver.groupBy("tweet_id").agg(
        F.min("processed_at").alias("first"), F.count("*").alias("copies")
    )
    duplicate_keys = workspace.store(key_counts.filter("copies > 1"))
    copies = salted_join(
        silver,
        duplicate_keys,
        "tweet_id",
        find_hot_keys(duplicate_keys.select("tweet_id", "copies")),
        "inner",
    )
    duplicates = workspace.store(
        copies.filter("processed_at > first").select(*silver.columns)
    )

    dates = table.dates_of(duplicates)
    if dates:
        before_change(duplicates.select(schemas.CHANGE.names))
    if rewrite:
        rewrite(DuplicateRows(duplicates, dates))
    else:
        _delete_rows(duplicates, table, dates)
    return duplicates.groupBy("processing_date").agg(
        F.count("*").alias("rows_removed"),
        F.zeroifnull(F.sum("total_engagement")).alias("engagement_removed"),
    )


def export_pseudonymised(silver: DataFrame, path: str, secret: str) -> Table:
    """Export a pseudonymised copy of silver to a new folder for analysts.

    User ids are replaced with keyed pseudonyms; names, profiles, mentions and tweet text are excluded.
    """
    pseudonymised = silver.select(
        "tweet_id",
        "processed_at",
        "created_at",
        "region",
        "language",
        "sentiment_score",
        total_engagement(),
        *(
            pseudonymise(F.col(source), secret).alias(name)
            for name, source in MASKED_ID_COLUMNS.items()
        ),
    )
    export_table = Table(path, pseudonymised.schema, "processed_at")
    if export_table.exists(silver.sparkSession):
        raise FileExistsError(path)
    export_table.append(pseudonymised)
    return export_table


def _delete_rows(rows: DataFrame, table: Table, dates: Collection[date]) -> None:
    spark = rows.sparkSession
    table.after_shuffle(spark).replace_dates(
        table.read(spark, dates).join(rows, _ROW_KEY, "left_anti"), dates
    )


def _get_counter_bounds(
    df: DataFrame, match_keys: list[str], duplicates: DuplicateRows | None
) -> DataFrame:
    """Return each tweet's min and max counters per date, keyed by tweet_id and `match_keys`, excluding `duplicates`.

    Each key then appears once in later joins, regardless of its row count. All counters match if min equals max.
    """
    if duplicates:
        df = df.join(duplicates.rows, _ROW_KEY, "left_anti")
    grouped = df.groupBy(
        "tweet_id", *(F.col(name).alias(f"stored_{name}") for name in match_keys)
    )
    bounds = grouped.agg(
        F.min(F.struct(*ENGAGEMENT_COUNTERS)).alias("least"),
        F.max(F.struct(*ENGAGEMENT_COUNTERS)).alias("greatest"),
    )
    if match_keys == ["processing_date"]:
        return bounds
    # Repartition by tweet_id alone so the downstream join can reuse the shuffle.
    date_window = Window.partitionBy("tweet_id", "stored_processing_date")
    return bounds.repartition("tweet_id").withColumns(
        {
            "least": F.min("least").over(date_window),
            "greatest": F.max("greatest").over(date_window),
        }
    )


def _apply_counter_updates(
    df: DataFrame,
    updates: DataFrame,
    match_keys: list[str],
    duplicates: DuplicateRows | None,
) -> DataFrame:
    """Attach the `new` counters to `df` and drop `duplicates`, in a single join on tweet_id and `match_keys`."""
    edits = updates.withColumn("goes", F.lit(False))
    if duplicates:
        deletes = (
            duplicates.rows.select("tweet_id", *match_keys)
            .distinct()
            .withColumn("goes", F.lit(True))
        )
        edits = edits.unionByName(deletes, allowMissingColumns=True)
    join_conditions = [
        "rows.tweet_id = edits.tweet_id",
        *(f"rows.{name} <=> edits.{name}" for name in match_keys),
    ]
    joined = df.alias("rows").join(
        edits.alias("edits"), F.expr(" AND ".join(join_conditions)), "left"
    )
    return joined.filter("goes IS NOT TRUE").select("rows.*", "new")
