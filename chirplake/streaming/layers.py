"""Streams that ingest messages into the bronze, silver and gold layers.

Each batch's writes are idempotent, so it is safe to replay after a failure. Results do not depend on
batch order, since the partitions of a message log are consumed at different rates.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirplake import schemas
from chirplake.actions import cached, ensure_min_partitions, run_concurrently
from chirplake.functions.times import parse_timestamp
from chirplake.jobs import gold, landing
from chirplake.operators import cleaning
from chirplake.operators.cleaning import ARRIVAL_ORDER
from chirplake.operators.messages import HourSource, classify_messages, route_to_bronze
from chirplake.sources.lake import Lake
from chirplake.sources.tables import Table
from chirplake.streaming.progress import Progress
from chirplake.workspace import Workspace, temporary_workspace


def land_messages(
    messages: DataFrame,
    lake: Lake,
    progress: Progress,
    hour_source: HourSource = "arrival",
) -> StreamingQuery:
    """Ingest a stream of messages into bronze and quarantine the rejected ones."""

    def write_batch(batch_df: DataFrame, may_repeat: bool) -> None:
        with cached(
            classify_messages(ensure_min_partitions(batch_df))
        ) as classified_df:
            landing.land(classified_df, lake, hour_source, may_repeat)

    return progress.for_each_batch(messages, write_batch)


def clean_records(
    records: DataFrame,
    lake: Lake,
    progress: Progress,
    aggregates: Sequence[gold.Aggregate] = (),
    sole_writer: bool = True,
) -> StreamingQuery:
    """Stream nested records into silver, keeping the earliest valid record per tweet, and refresh `aggregates`.

    Invalid records are quarantined. The streaming state tracks every ID, so even very late duplicates are
    detected without a full table scan. That slower scan is needed only when the stream is not the
    table's `sole_writer`.
    """
    records = records.selectExpr(*schemas.RECORD.names)
    merge_batch = _make_batch_merger(
        records.sparkSession, lake, progress, aggregates, sole_writer
    )

    def write_batch(batch_df: DataFrame, may_repeat: bool) -> None:
        with cached(batch_df):
            merge_batch(*_split_batch(batch_df), may_repeat)

    return progress.for_each_batch(
        records.unionByName(_track_seen_tweets(records), allowMissingColumns=True),
        write_batch,
    )


def stream_messages_to_gold(
    messages: DataFrame,
    lake: Lake,
    progress: Progress,
    aggregates: Sequence[gold.Aggregate] = gold.FULL_TABLES,
    sole_writer: bool = True,
) -> StreamingQuery:
    """Combine `land_messages` and `clean_records` in one stream, so that all layers share the parsed records."""
    merge_batch = _make_batch_merger(
        messages.sparkSession, lake, progress, aggregates, sole_writer
    )

    def write_batch(batch_df: DataFrame, may_repeat: bool) -> None:
        spark, (classified_df, seen_df) = batch_df.sparkSession, _split_batch(batch_df)
        records = route_to_bronze(
            classified_df, kept_from=lake.landed.date_folders.kept_from(spark)
        )
        write_bronze = partial(landing.land, classified_df, lake, may_repeat=may_repeat)
        with cached(batch_df):
            run_concurrently(
                spark, write_bronze, partial(merge_batch, records, seen_df, may_repeat)
            )

    seen_stream = _track_seen_tweets(
        route_to_bronze(
            classify_messages(
                messages, schemas.subset(schemas.TWEET, *cleaning.REQUIRED_COLUMNS)
            )
        )
    )
    return progress.for_each_batch(
        classify_messages(messages, schemas.TWEET).unionByName(
            seen_stream, allowMissingColumns=True
        ),
        write_batch,
    )


def _make_batch_merger(
    spark: SparkSession,
    lake: Lake,
    progress: Progress,
    aggregates: Sequence[gold.Aggregate],
    sole_writer: bool,
) -> Callable[[DataFrame, DataFrame, bool], None]:
    """Return a function that merges a batch into silver and gold, given its records and previously seen tweets."""
    table = lake.silver_tweets_with_origin
    if sole_writer and table.exists(spark) and not progress.exists(spark):
        raise ValueError(
            f"{table.path} holds rows that this stream did not write, so it is not the sole writer."
        )

    def merge_batch(records: DataFrame, seen_df: DataFrame, may_repeat: bool) -> None:
        def quarantine_invalid_records() -> None:
            invalid_df = cleaning.find_invalid_records(records)
            if may_repeat:
                lake.rejected_records.append_missing(
                    workspace.store(invalid_df), ["object_key"]
                )
            else:
                lake.rejected_records.append(invalid_df)

        def merge_valid_records() -> None:
            cutoff_date = table.date_folders.kept_from(spark) or date.min
            candidates = workspace.store(
                _build_merge_candidates(records, seen_df, cutoff_date)
            )
            dates = (
                {
                    max(day, cutoff_date)
                    for day in _find_conflicting_partitions(candidates, may_repeat)
                }
                if sole_writer
                else None
            )
            change = _SilverChange.of(candidates, table, dates, workspace)
            if aggregates and not table.exists(spark):
                # Index silver while it is empty to avoid a separate scan; the refresh adds this batch's hours.
                gold.index_sources(table.read(records.sparkSession), lake)
            # Refresh gold first: once silver has changed, a replay could not tell which periods need refreshing.
            gold.refresh(change.result, change.touched(), lake, aggregates)
            change.apply()

        with temporary_workspace(records.sparkSession, "silver-batch") as workspace:
            run_concurrently(
                records.sparkSession, quarantine_invalid_records, merge_valid_records
            )

    return merge_batch


def _split_batch(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch into its data rows and the state rows added by `_track_seen_tweets`."""
    return df.filter("seen IS NULL").drop("seen"), df.filter("seen IS NOT NULL").select(
        "tweet_id", "seen"
    )


def _track_seen_tweets(records: DataFrame) -> DataFrame:
    """Return a stream of tweet IDs repeated from earlier batches, with their earliest and latest arrival in `seen`.

    In a streaming query, `current_timestamp` returns the batch timestamp, which stays the same on replay.
    """
    timed_df = records.withColumns(
        {
            "created_at": parse_timestamp(F.col("created_at")),
            "batch": F.current_timestamp(),
        }
    )
    valid_df = cleaning.filter_complete(timed_df)
    tweets = valid_df.groupBy("tweet_id").agg(
        F.struct(
            F.min("stored_at").alias("earliest"), F.max("stored_at").alias("latest")
        ).alias("seen"),
        (F.min("batch") < F.max("batch")).alias("in_several_batches"),
    )
    return tweets.filter("in_several_batches").select("tweet_id", "seen")


def _build_merge_candidates(
    records: DataFrame, seen_df: DataFrame, cutoff_date: date
) -> DataFrame:
    """Build silver rows for the records that have no known earlier duplicate.

    processed_at is set to stored_at or, if that date has expired, to silver's retention cutoff, `cutoff_date`.
    """
    processed_at = F.greatest(
        "stored_at", F.lit(cutoff_date.isoformat()).cast("timestamp")
    )
    deduped_df = cleaning.clean_tweets(cleaning.flatten(records), processed_at)
    return deduped_df.join(seen_df, "tweet_id", "left").filter(
        "seen IS NULL OR stored_at = seen.earliest"
    )


def _find_conflicting_partitions(candidates: DataFrame, may_repeat: bool) -> list[date]:
    """Return the partition dates that may hold a later duplicate of a candidate or, on replay, the candidate itself."""
    date_range = F.sequence(F.to_date("seen.earliest"), F.to_date("seen.latest"))
    dates = F.coalesce(date_range, F.array("processing_date"))
    # This filter is pushed down to Parquet statistics, so files containing only new tweets are skipped.
    conflicting_df = (
        candidates if may_repeat else candidates.filter("seen.earliest IS NOT NULL")
    )
    return [
        day for (day,) in conflicting_df.select(F.explode(dates)).distinct().collect()
    ]


@dataclass(frozen=True)
class _SilverChange:
    """A batch's changes to silver: rows to insert, and existing rows superseded by an earlier duplicate."""

    table: Table
    added: DataFrame
    displaced: DataFrame

    @classmethod
    def of(
        cls,
        candidates: DataFrame,
        table: Table,
        dates: Collection[date] | None,
        workspace: Workspace,
    ) -> "_SilverChange":
        """Compute the changes by comparing `candidates` with the existing rows for `dates`, or all rows if None."""
        arrival_key = F.struct(*ARRIVAL_ORDER)
        # Rows loaded by batch jobs have null arrival columns, which sort first, so they are never replaced.
        matched_df = (
            table.read(workspace.spark, dates)
            .join(
                candidates.select("tweet_id", arrival_key.alias("challenger")),
                "tweet_id",
            )
            .select(
                "tweet_id",
                "created_at",
                "processing_date",
                (F.col("challenger") < arrival_key).alias("loses"),
            )
        )
        if table.exists(workspace.spark):
            matched_df = workspace.store(matched_df)
        inserts_df = candidates.drop("seen").join(
            matched_df.filter("NOT loses"), "tweet_id", "left_anti"
        )
        return cls(table, inserts_df, matched_df.filter("loses"))

    def touched(self) -> DataFrame:
        """Return all rows to be inserted or deleted."""
        return self.added.select(schemas.CHANGE.names).union(
            self.displaced.select(schemas.CHANGE.names)
        )

    def result(self, dates: Collection[date] | None) -> DataFrame:
        """Return the retained rows for `dates` (all dates if None), plus the rows to be inserted."""
        existing_df = self.table.read(self.added.sparkSession, dates)
        return existing_df.join(self.displaced, "tweet_id", "left_anti").unionByName(
            self.added
        )

    def apply(self) -> None:
        """Apply the changes to the table. Usually no rows are superseded, so this is a plain append."""
        spark = self.added.sparkSession
        dates = self.table.dates_of(self.displaced)
        retained_df = self.table.read(spark, dates).join(
            self.displaced, "tweet_id", "left_anti"
        )
        self.table.after_shuffle(spark).replace_dates(retained_df, dates)
        self.table.append(self.added)
