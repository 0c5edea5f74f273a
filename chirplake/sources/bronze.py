"""Bronze stores: raw JSON documents in `date=yyyy-MM-dd/hour=HH` partitions.

All three storage layouts are read into the same five columns (object_key, stored_at, folder_date,
folder_hour, body), so downstream jobs work with any of them. Bodies are left unparsed here;
`operators.decoding` applies the tweet schema.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirplake import schemas
from chirplake.functions.json_text import to_single_line
from chirplake.session import PARALLEL_WRITE_SETTINGS, defaults, configure_session
from chirplake.sources import folders
from chirplake.sources.extracts import rate_limit_options, read_parquet, stream_parquet

LINE_COLUMNS = "value string, date date, hour string"

_ORIGIN_PREFIX = '{"_origin":'
_ORIGIN_SCHEMA = "object_key string, stored_at string, partition_id long, msg_offset long, record_id string"
_ORIGIN_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class BronzeStore(Protocol):
    """Interface for batch and streaming reads of bronze documents."""

    root: str

    def read(
        self, spark: SparkSession, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Read documents, optionally limited to the partitions for `dates`."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and new documents in rate-limited micro-batches."""


@dataclass(frozen=True)
class PackedObjects:
    """A Parquet table with one row per stored file."""

    root: str

    def read(
        self, spark: SparkSession, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Read documents, optionally limited to those whose folder_date is in `dates`."""
        documents = read_parquet(spark, self.root, schemas.DOCUMENT)
        return (
            documents
            if dates is None
            else documents.filter(F.col("folder_date").isin(list(dates)))
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and new documents."""
        return stream_parquet(spark, self.root, schemas.DOCUMENT)


@dataclass(frozen=True)
class _TextFolders:
    root: str
    whole_files: ClassVar[bool]

    @property
    def date_folders(self) -> folders.DatePartitions:
        """The store's date partitions."""
        return folders.DatePartitions(self.root, "date")

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the store's root path exists."""
        return folders.exists(spark, self.root)

    def read(
        self, spark: SparkSession, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Read unexpired documents, optionally limited to the partitions for `dates`."""
        # Pass explicit partition paths so Spark does not list files in the other partitions.
        paths = self.date_folders.existing(configure_session(spark), dates)
        if not paths:
            return self._with_origin(schemas.empty_dataframe(spark, schemas.DOCUMENT))
        reader = spark.read.schema(LINE_COLUMNS).option("basePath", self.root)
        return self._documents(reader.text(paths, wholetext=self.whole_files))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and new documents, excluding expired partitions."""
        reader = (
            configure_session(spark)
            .readStream.schema(LINE_COLUMNS)
            .options(**rate_limit_options(spark))
        )
        raw_df = reader.text(self.root, wholetext=self.whole_files)
        return self._documents(raw_df.filter(self.date_folders.is_kept(spark)))

    def _documents(self, raw_df: DataFrame) -> DataFrame:
        documents = raw_df.selectExpr(
            "substring_index(_metadata.file_path, '/', -3) AS object_key",
            "_metadata.file_modification_time AS stored_at",
            "date AS folder_date",
            "CAST(hour AS int) AS folder_hour",
            "value AS body",
        )
        return self._with_origin(documents)

    def _with_origin(self, documents: DataFrame) -> DataFrame:
        return documents


@dataclass(frozen=True)
class ObjectFiles(_TextFolders):
    """A store with one document, possibly multiline, per file. Spark does not list zero-byte files."""

    whole_files = True


@dataclass(frozen=True)
class JsonLines(_TextFolders):
    """A store of large JSON Lines files, as written by the landing and compaction jobs.

    Reads also return partition_id, msg_offset and record_id when present in a line's origin metadata.
    Lines without origin metadata fall back to the file's path and modification time.
    """

    compression: str = "snappy"
    whole_files = False

    def write(
        self, documents: DataFrame, origin: Column | None = None, mode: str = "append"
    ) -> None:
        """Write documents as JSON Lines, partitioned by folder_date and folder_hour.

        Each body must be a well-formed JSON object. It is not re-serialized, so all fields are preserved.
        If given, the `origin` struct is prepended as an `_origin` field. Each partition is written as
        one file, or as several evenly sized files if it is large.
        """
        line = to_single_line(F.col("body"))
        hour = F.lpad(F.col("folder_hour").cast("string"), 2, "0")
        lines = documents.withColumns(
            {"value": line, "date": F.col("folder_date"), "hour": hour}
        )
        if origin is not None:
            lines = lines.withColumn("members", F.ltrim("value", F.lit("{ \t")))
            separator = F.when(F.col("members").startswith("}"), "").otherwise(",")
            line = F.concat(
                F.lit(_ORIGIN_PREFIX),
                F.to_json(origin, _ORIGIN_OPTIONS),
                separator,
                "members",
            )
            lines = lines.withColumn("value", line)
        writer = (
            lines.select("value", "date", "hour")
            .hint("rebalance", "date", "hour")
            .write.mode(mode)
        )
        writer = writer.partitionBy("date", "hour").option(
            "partitionOverwriteMode", "dynamic"
        )
        with defaults(documents.sparkSession, PARALLEL_WRITE_SETTINGS):
            writer.text(self.root, compression=self.compression)

    def _with_origin(self, documents: DataFrame) -> DataFrame:
        # The JSON parser stops at the end of the origin object. Slicing as binary avoids counting characters.
        after_prefix = F.substr(
            F.col("body").cast("binary"), F.lit(len(_ORIGIN_PREFIX) + 1)
        ).cast("string")
        origin = F.from_json(
            F.when(F.col("body").startswith(_ORIGIN_PREFIX), after_prefix),
            _ORIGIN_SCHEMA,
        )
        return documents.withColumn("origin", origin).selectExpr(
            "coalesce(origin.object_key, object_key) AS object_key",
            "coalesce(try_cast(origin.stored_at AS timestamp), stored_at) AS stored_at",
            "folder_date",
            "folder_hour",
            "body",
            "origin.partition_id",
            "origin.msg_offset",
            "origin.record_id",
        )
