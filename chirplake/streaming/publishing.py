"""Streaming query that publishes incoming records as keyed messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirplake.operators.cleaning import ARRIVAL_ORDER
from chirplake.operators.messages import encode
from chirplake.operators.ordering import add_running_aggregates
from chirplake.sources.topics import MessageSink
from chirplake.streaming.progress import BatchMetadata, Progress
from chirplake.workspace import temporary_workspace


def publish_records(
    records: DataFrame, sink: MessageSink, progress: Progress, num_partitions: int = 3
) -> StreamingQuery:
    """Publish every record with an offset that increases across batches and follows arrival order within a batch.

    All partitions share one offset sequence, so each has gaps. Offsets are computed by range, so no task has to
    number a whole partition. They are deterministic on replay, which lets the sink detect duplicates.
    """

    def publish_batch(
        batch_df: DataFrame, is_replay: bool, metadata: BatchMetadata
    ) -> BatchMetadata:
        sent_count = metadata.get("sent", 0)
        arrivals_df = batch_df.withColumns(
            {"arrival": F.struct(*ARRIVAL_ORDER), "one": F.lit(1)}
        )
        with temporary_workspace(batch_df.sparkSession, "publish") as workspace:
            numbered_df = add_running_aggregates(
                arrivals_df, "arrival", {"number": "one"}, {}, workspace
            )
            offset = (F.col("number") + (sent_count - 1)).alias("offset")
            sink.publish_in_order(
                encode(numbered_df, num_partitions, offset),
                sent_count if is_replay else None,
            )
        return {"sent": sent_count + batch_df.count()}

    return progress.for_each_batch_with_notes(records, publish_batch)
