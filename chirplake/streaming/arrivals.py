"""Streaming deduplication and late data handling for the flat bronze table."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirplake import schemas
from chirplake.jobs.gold import Aggregate
from chirplake.operators.cleaning import filter_complete
from chirplake.operators.gold import with_period
from chirplake.sources.lake import Lake
from chirplake.streaming.aggregates import start_aggregate_stream
from chirplake.streaming.progress import AppendOnlyTable, Progress

COPY_SALTS = 64
# Must exceed any backward clock skew, e.g. when a stream restarts on another machine.
THINNING_MEMORY = "1 day"


def deduplicate_stream(
    tweets: DataFrame, state_ttl: timedelta | None = None
) -> DataFrame:
    """Drop incomplete rows and deduplicate the stream by tweet_id.

    IDs stay in state indefinitely or, if set, for `state_ttl` after their ingested_at. Streaming deduplication
    has no map-side combine, so rows are first deduplicated on a salted key to limit skew: a tweet that is
    resent millions of times sends at most `COPY_SALTS` rows per batch to the task that owns its ID.
    Only the final stage keeps state indefinitely; the salted stage evicts it after `THINNING_MEMORY`.
    """
    salted_df = filter_complete(tweets).withColumn(
        "_salt", F.spark_partition_id() % COPY_SALTS
    )
    if state_ttl is None:
        # Every row gets the batch timestamp, so this watermark never drops a row as late.
        timed_df = salted_df.withColumn(
            "_seen_at", F.current_timestamp()
        ).withWatermark("_seen_at", THINNING_MEMORY)
        partially_deduped_df = timed_df.dropDuplicatesWithinWatermark(
            ["tweet_id", "_salt"]
        )
        return partially_deduped_df.drop("_salt", "_seen_at").dropDuplicates(
            ["tweet_id"]
        )
    timed_df = salted_df.withColumn("_seen_at", F.coalesce("ingested_at", "created_at"))
    return (
        timed_df.withWatermark("_seen_at", f"{int(state_ttl.total_seconds())} seconds")
        .dropDuplicatesWithinWatermark(["tweet_id", "_salt"])
        .dropDuplicatesWithinWatermark(["tweet_id"])
        .drop("_salt", "_seen_at")
    )


def _count_per_hour(tweets: DataFrame, lateness: timedelta | None = None) -> DataFrame:
    return (
        with_period(tweets, "hour", lateness)
        .groupBy("hour")
        .agg(F.count("*").alias("on_time"))
    )


_ON_TIME = schemas.struct(hour=schemas.TIMESTAMP, on_time=schemas.LONG)
ON_TIME_COUNTS = Aggregate(
    "on_time_by_hour", _count_per_hour, _ON_TIME, count="on_time", split=False
)


@dataclass(frozen=True)
class LateArrivals:
    """Counts over hourly windows that close `grace` after the hour ends, with a side table for late rows.

    Each row is classified by its own ingested_at rather than by a watermark, which would depend on batch
    boundaries and would drop late rows instead of routing them to the side table.
    """

    lake: Lake
    grace: timedelta = timedelta(hours=1)

    @property
    def set_aside(self) -> AppendOnlyTable:
        """The side table of uncounted rows, by `reason`: 'late', or 'untimed' if created_at or ingested_at is null."""
        return AppendOnlyTable(
            f"{self.lake.bronze}/set_aside",
            schemas.struct(schemas.BRONZE, reason=schemas.STRING),
        )

    def start(self, tweets: DataFrame, progress: Progress) -> list[StreamingQuery]:
        """Start one stream for the on-time counts, which reads only the two timestamps, and one for the side table."""
        closes_at = F.date_trunc("hour", "created_at") + F.lit(
            timedelta(hours=1) + self.grace
        )
        is_late = F.col("ingested_at") >= closes_at
        classified_df = tweets.withColumn(
            "reason", F.when(is_late, "late").when(is_late.isNull(), "untimed")
        )
        return [
            start_aggregate_stream(
                tweets.filter(~is_late),
                self.lake,
                ON_TIME_COUNTS,
                progress.part("on_time"),
            ),
            self.set_aside.fill(
                classified_df.filter("reason IS NOT NULL"),
                progress.part("set_aside"),
                "reason",
            ),
        ]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the on-time count, late count and last late arrival time for each hour."""
        late_by_hour = with_period(
            self.set_aside.read(spark).filter("reason = 'late'")
        ).groupBy("hour")
        late_by_hour = late_by_hour.agg(
            F.count("*").alias("late"), F.max("ingested_at").alias("last_late_at")
        )
        return (
            ON_TIME_COUNTS.table(self.lake)
            .read(spark)
            .join(late_by_hour, "hour", "full")
            .fillna(0, ["on_time", "late"])
        )
