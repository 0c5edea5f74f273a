"""Streaming hourly gold aggregation that bounds its state by closing old windows with a watermark.

Spark's built-in watermark advances only between batches and drops late rows. This module uses a per-row watermark:
the maximum created_at of earlier runs minus the allowed lateness. Results are thus independent of batch boundaries,
and late rows go to a side table. Distinct user counts are exact, based on per-user totals kept for open hours only.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirplake import schemas
from chirplake.actions import run_concurrently
from chirplake.jobs.gold import VOLUME_BY_REGION
from chirplake.operators.gold import with_period
from chirplake.operators.groups import find_hot_keys, salted_join
from chirplake.operators.ordering import add_running_aggregates
from chirplake.schemas import DOUBLE, LONG, STRING
from chirplake.sources.extracts import read_parquet
from chirplake.sources.lake import Lake
from chirplake.sources.tables import Table
from chirplake.streaming.progress import BatchMetadata, Progress
from chirplake.workspace import Workspace, temporary_workspace

GROUP_KEYS = VOLUME_BY_REGION.keys
_STATE_SCHEMA = schemas.struct(
    schemas.subset(VOLUME_BY_REGION.schema, *GROUP_KEYS),
    user_id=STRING,
    tweets=LONG,
    sentiment_sum=DOUBLE,
    scored=LONG,
)


@dataclass(frozen=True)
class WatermarkedHourlyVolume:
    """Volume per hour, region and language, from silver rows that arrive in the order of processed_at.

    Each batch notes, in microseconds, the last `run` that it saw, the `newest` created_at so far and the newest
    `before` that run. The state alternates between two folders, so a replayed batch still finds the earlier one.
    """

    lake: Lake
    progress: Progress
    lateness: timedelta = timedelta(hours=2)

    @property
    def table(self) -> Table:
        """The gold table of metrics for on-time rows."""
        return self.lake.gold_table(
            "on_time_volume_by_region", VOLUME_BY_REGION.schema, "tweet_count"
        )

    @property
    def late_rows(self) -> Table:
        """The side table of rows that arrived after their hourly window closed."""
        path = f"{self.lake.silver}/late_tweets"
        return Table(
            path,
            schemas.SILVER_WITHOUT_DERIVED,
            "processing_date",
            self.lake.format,
            clustered=True,
        )

    def start(self, tweets: DataFrame) -> StreamingQuery:
        """Start the stream. It fails if a batch contains rows from a run older than the last one processed."""
        return self.progress.for_each_batch_with_notes(tweets, self._take_in)

    def open_totals(self, spark: SparkSession, metadata: BatchMetadata) -> DataFrame:
        """Read the state written by the batch with the given metadata."""
        return (
            read_parquet(spark, self._state_path(metadata), _STATE_SCHEMA)
            if metadata
            else schemas.empty_dataframe(spark, _STATE_SCHEMA)
        )

    def report(self, spark: SparkSession) -> DataFrame:
        """Return each group's on-time metrics, its late_count, and whether its hourly window is closed."""
        late_counts = (
            with_period(self.late_rows.read(spark))
            .groupBy(GROUP_KEYS)
            .agg(F.count("*").alias("late_count"))
        )
        union_df = self.table.read(spark).unionByName(
            late_counts, allowMissingColumns=True
        )
        merged_df = union_df.groupBy(GROUP_KEYS).agg(
            *(F.max(c).alias(c) for c in union_df.columns if c not in GROUP_KEYS)
        )
        is_closed = self._is_closed(
            F.lit(self.progress.last_notes(spark).get("newest"))
        )
        return merged_df.fillna(
            0, ["tweet_count", "unique_users", "late_count"]
        ).withColumn("closed", is_closed)

    def _take_in(
        self, batch_df: DataFrame, may_repeat: bool, metadata: BatchMetadata
    ) -> BatchMetadata:
        spark = batch_df.sparkSession
        tweets = with_period(batch_df).withColumn("run", F.unix_micros("processed_at"))
        with temporary_workspace(spark, "closing") as workspace:
            runs, new_metadata = _summarize_runs(tweets, metadata, workspace)
            joined_df = salted_join(
                tweets,
                runs.select("run", "before"),
                "run",
                find_hot_keys(runs.select("run", "tweets")),
            )
            is_late = self._is_closed(F.col("before"))
            totals = workspace.store(
                _update_totals(
                    self.open_totals(spark, metadata), joined_df.filter(~is_late)
                )
            )

            append_missing_late = partial(
                self.late_rows.append_missing, keys=["tweet_id", "processed_at"]
            )
            # The last run may continue in the next batch, so its rows do not advance the watermark yet.
            new_state_df = totals.filter(
                ~self._is_closed(F.lit(new_metadata.get("before")))
            )
            run_concurrently(
                spark,
                partial(
                    self.table.replace_matching,
                    _finalize_totals(totals),
                    totals.select("hour").distinct(),
                ),
                partial(
                    append_missing_late if may_repeat else self.late_rows.append,
                    joined_df.filter(is_late),
                ),
                partial(
                    new_state_df.write.parquet,
                    self._state_path(new_metadata),
                    mode="overwrite",
                ),
            )
        return new_metadata

    def _is_closed(self, max_event_time: Column) -> Column:
        closes_at = F.col("hour") + F.lit(timedelta(hours=1) + self.lateness)
        return F.coalesce(F.unix_micros(closes_at) <= max_event_time, F.lit(False))

    def _state_path(self, metadata: BatchMetadata) -> str:
        return f"{self.progress.folder}/open_hours/{metadata['batches'] % 2}"


def _summarize_runs(
    tweets: DataFrame, metadata: BatchMetadata, workspace: Workspace
) -> tuple[DataFrame, BatchMetadata]:
    """Return each run's row count (`tweets`) and prior maximum created_at (`before`), plus the updated metadata."""
    event_times = tweets.select("run", F.unix_micros("created_at").alias("created"))
    if "run" in metadata:
        if not event_times.filter(F.col("run") < metadata["run"]).isEmpty():
            raise ValueError(
                "The stream's rows must arrive in the order of processed_at."
            )
        # Two seed rows summarize all previous batches, whose last run may continue in this batch.
        seed_values = (
            F.lit(n).cast("long")
            for n in (
                metadata["run"] - 1,
                metadata["before"],
                metadata["run"],
                metadata["newest"],
            )
        )
        event_times = event_times.union(
            workspace.spark.range(1).select(F.stack(F.lit(2), *seed_values))
        )
    run_stats = event_times.groupBy("run").agg(
        F.count("*").alias("tweets"), F.max("created").alias("created")
    )
    runs = workspace.store(
        add_running_aggregates(
            run_stats, "run", {}, {"before": "created"}, workspace, inclusive=False
        )
    )
    last_run = (
        runs.orderBy(F.desc("run"))
        .selectExpr("run", "before", "greatest(before, created) AS newest")
        .first()
    )
    return runs, {
        "batches": metadata.get("batches", 0) + 1,
        **(last_run.asDict() if last_run else {}),
    }


def _update_totals(totals: DataFrame, tweets: DataFrame) -> DataFrame:
    deltas = tweets.selectExpr(
        *GROUP_KEYS,
        "user_id",
        "1L",
        "sentiment_score",
        "bigint(sentiment_score IS NOT NULL)",
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("tweets", "sentiment_sum", "scored")
    )
    return totals.union(deltas).groupBy(*GROUP_KEYS, "user_id").agg(*sum_exprs)


def _finalize_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(GROUP_KEYS).agg(
        F.sum("tweets").alias("tweet_count"),
        F.count("user_id").alias("unique_users"),
        F.try_divide(F.sum("sentiment_sum"), F.sum("scored")).alias("avg_sentiment"),
    )
