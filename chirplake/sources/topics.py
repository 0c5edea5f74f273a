"""Message sources and sinks, backed by Kafka or by file-based substitutes."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chirplake import schemas
from chirplake.session import configure_session
from chirplake.sources import folders
from chirplake.sources.extracts import read_parquet, stream_parquet


class MessageLog(Protocol):
    """A partitioned message log with the `schemas.MESSAGE` schema."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the log."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the log from the beginning in rate-limited micro-batches."""


class MessageSink(Protocol):
    """A sink for rows with the Kafka columns key, value, partition and headers."""

    def publish(self, messages: DataFrame) -> None:
        """Publish all messages."""

    def publish_in_order(self, messages: DataFrame, replay_offset: int | None) -> None:
        """Publish messages ordered by `offset`. Those at or after `replay_offset` may already have been sent."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic usable as both source and sink. Requires the Spark Kafka connector on the classpath."""

    servers: str
    name: str = "tweets"
    messages_per_batch: int = 5_000_000
    messages_per_task: int = 100_000

    def source_options(self) -> dict[str, str]:
        """Return the reader options. The per-task limit splits a hot Kafka partition across multiple tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(self.messages_per_task),
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return from_kafka(
            configure_session(spark)
            .read.format("kafka")
            .options(**self.source_options())
            .load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from its earliest offsets."""
        reader = (
            configure_session(spark)
            .readStream.format("kafka")
            .options(**self.source_options())
        )
        return from_kafka(
            reader.option("maxOffsetsPerTrigger", self.messages_per_batch).load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish all messages and wait for every in-sync replica to acknowledge them."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
        }
        messages.write.format("kafka").options(**options).save()

    def publish_in_order(self, messages: DataFrame, replay_offset: int | None) -> None:
        """Publish messages in offset order per key, which requires each key to be written by a single task.

        The Spark connector does not support transactions, so a replay produces duplicates. Consumers can
        deduplicate on the `offset` header.
        """
        header = F.struct(
            F.lit("offset").alias("key"),
            F.col("offset").cast("string").cast("binary").alias("value"),
        )
        sorted_df = messages.repartition(
            F.coalesce("key", header["value"])
        ).sortWithinPartitions("offset")
        self.publish(sorted_df.withColumn("headers", F.array_append("headers", header)))


@dataclass(frozen=True)
class ParquetMessageLog:
    """A message log archived as a Parquet file or a growing directory of Parquet files."""

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the archive."""
        return read_parquet(spark, self.path, schemas.MESSAGE)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the files, oldest first."""
        return stream_parquet(spark, self.path, schemas.MESSAGE, self.files_per_batch)


@dataclass(frozen=True)
class Outbox:
    """A file-based message sink with one subdirectory per partition."""

    path: str

    def publish(self, messages: DataFrame) -> None:
        """Append all messages."""
        messages.write.mode("append").partitionBy("partition").parquet(self.path)

    def publish_in_order(self, messages: DataFrame, replay_offset: int | None) -> None:
        """Append messages with their offsets, skipping any already written by an interrupted attempt."""
        if replay_offset is not None:
            existing_df = self.read(messages.sparkSession).filter(
                F.col("offset") >= replay_offset
            )
            messages = messages.join(existing_df, "offset", "left_anti")
        self.publish(messages)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages. Only those written by `publish_in_order` have an offset."""
        headers_ddl = "array<struct<key string, value binary>>"
        schema = StructType.fromDDL(
            f"key binary, value binary, headers {headers_ddl}, offset long, partition int"
        )
        if not folders.exists(spark, self.path):
            return schemas.empty_dataframe(spark, schema)
        return spark.read.schema(schema).parquet(self.path)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the message schema, decoding key and value as UTF-8."""
    return records.selectExpr(
        "CAST(partition AS long) AS partition_id",
        "offset AS msg_offset",
        "timestamp AS arrived_at",
        "CAST(key AS string) AS msg_key",
        "CAST(value AS string) AS msg_value",
    )
