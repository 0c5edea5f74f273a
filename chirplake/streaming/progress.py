"""Helpers to start, checkpoint and await streaming queries, and an append-only Parquet sink."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chirplake.session import defaults, is_local
from chirplake.sources import folders

# Use RocksDB to keep state on disk rather than on the executor heap, unless the session overrides it.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A few values, such as a watermark, passed from one micro-batch to the next.
BatchMetadata = dict[str, int | str | None]


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger settings for a streaming query.

    With an `interval` such as '30 seconds', the query runs until stopped. Without one, it processes the
    available data and terminates. In both cases, a restart with the same `folder` resumes from the checkpoint.
    `check` is called before every micro-batch and can raise to stop the query.
    """

    folder: str
    interval: str | None = None
    check: Callable[[], None] | None = None

    def part(self, name: str) -> "Progress":
        """Return a copy with its own checkpoint subdirectory, for one of several concurrent queries."""
        return replace(self, folder=f"{self.folder}/{name}")

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the checkpoint directory exists, meaning the query has been started before."""
        return folders.exists(spark, self.folder)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query with this checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with defaults(
            spark,
            STATE_DEFAULTS
            | {"spark.sql.shuffle.partitions": str(_num_state_partitions(spark))},
        ):
            return (
                writer.option("checkpointLocation", self.folder)
                .trigger(**trigger)
                .start()
            )

    def for_each_batch(
        self, df: DataFrame, write_batch: Callable[[DataFrame, bool], None]
    ) -> StreamingQuery:
        """Start a query that calls `write_batch` with each micro-batch's new or updated rows and a replay flag.

        Spark logs a batch's offsets before running it, so a batch is a replay if a previous run logged its offsets.
        """
        return self._for_each_numbered(
            df, lambda batch_df, is_replay, _: write_batch(batch_df, is_replay)
        )

    def for_each_batch_with_notes(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, bool, BatchMetadata], BatchMetadata],
    ) -> StreamingQuery:
        """Like `for_each_batch`, but also pass in the metadata returned for the previous batch, even on replay."""

        def process_batch(batch_df: DataFrame, is_replay: bool, batch_id: int) -> None:
            metadata = write_batch(
                batch_df, is_replay, self._notes_of(batch_df.sparkSession, batch_id - 1)
            )
            folders.write_text(
                batch_df.sparkSession, self._notes_path(batch_id), json.dumps(metadata)
            )

        return self._for_each_numbered(df, process_batch)

    def last_notes(self, spark: SparkSession) -> BatchMetadata:
        """Return the metadata of the last committed batch."""
        committed_ids = filter(
            str.isdigit, folders.list_entry_names(spark, f"{self.folder}/commits")
        )
        return self._notes_of(spark, max(map(int, committed_ids), default=-1))

    def at_first_start(
        self, spark: SparkSession, metadata: BatchMetadata
    ) -> BatchMetadata:
        """Save `metadata` on the first call for this checkpoint, and return that saved value on every call."""
        path = f"{self.folder}/notes/start"
        if saved_json := folders.read_text(spark, path):
            return json.loads(saved_json)
        folders.write_text(spark, path, json.dumps(metadata))
        return metadata

    def _notes_of(self, spark: SparkSession, batch_id: int) -> BatchMetadata:
        return (
            json.loads(folders.read_text(spark, self._notes_path(batch_id)))
            if batch_id >= 0
            else {}
        )

    def _notes_path(self, batch_id: int) -> str:
        """Return a batch's metadata path. Only the last batch is ever replayed, so two alternating files suffice."""
        return f"{self.folder}/notes/{batch_id % 2}"

    def _for_each_numbered(
        self, df: DataFrame, write_batch: Callable[[DataFrame, bool, int], None]
    ) -> StreamingQuery:
        logged_batch_ids = folders.list_entry_names(
            df.sparkSession, f"{self.folder}/offsets"
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.check:
                self.check()
            with _adaptive_execution(batch_df.sparkSession):
                write_batch(batch_df, str(batch_id) in logged_batch_ids, batch_id)

        return self.start(
            df.sparkSession,
            df.writeStream.outputMode("update").foreachBatch(process_batch),
        )


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table written by a single streaming query. Spark's file sink provides exactly-once semantics."""

    path: str
    schema: StructType

    def fill(
        self, df: DataFrame, progress: Progress, *partition_cols: str
    ) -> StreamingQuery:
        """Start a streaming query that appends `df` to the table, partitioned by `partition_cols`."""
        writer = (
            df.selectExpr(*self.schema.names)
            .writeStream.format("parquet")
            .option("path", self.path)
        )
        return progress.start(df.sparkSession, writer.partitionBy(*partition_cols))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows of all committed batches."""
        return spark.read.schema(self.schema).parquet(self.path)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


@contextmanager
def _adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable AQE. Stateful queries disable it, but foreachBatch jobs need it to split skewed partitions."""
    config_key = "spark.sql.adaptive.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def _num_state_partitions(spark: SparkSession) -> int:
    """Return one partition per core, with headroom on a cluster because the count is fixed at a query's first start."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores if is_local(spark) else max(2 * num_cores, 200)
