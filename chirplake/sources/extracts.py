"""Parquet extracts: named tables under one data directory, each stored as a file or a subdirectory."""

import math
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from chirplake import schemas
from chirplake.session import configure_session
from chirplake.sources import folders

EXTRACTS = {
    "topic_messages": schemas.MESSAGE,
    "offset_commits": schemas.COMMIT,
    "bronze_objects": schemas.DOCUMENT,
    "raw_tweets": schemas.RECORD,
    "bronze_tweets": schemas.BRONZE,
    "silver_tweets": schemas.SILVER_WITHOUT_DERIVED,
    "tweet_labels": schemas.LABEL,
}
BYTES_PER_CORE_AND_BATCH = 128 * 2**20
REPLAYED_ROWS_PER_CORE_AND_BATCH = 1_000_000
REPLAYED_BYTES_PER_FILE = 64 * 2**20
MIN_REPLAYED_BATCHES = 3


def extract_path(data_dir: str, name: str) -> str:
    """Return the path of the named extract."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named extract as a batch DataFrame."""
    return read_parquet(spark, extract_path(data_dir, name), EXTRACTS[name])


def stream_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named extract as a file stream."""
    return stream_parquet(spark, extract_path(data_dir, name), EXTRACTS[name])


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory, treating timestamps without a time zone as UTC."""
    return configure_session(spark).read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or a directory's existing and new files, in rate-limited micro-batches."""
    reader = (
        configure_session(spark)
        .readStream.schema(schema)
        .options(**rate_limit_options(spark, files_per_batch))
    )
    # The file stream source accepts a single file only if its path is a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(
        f"{parent}{separator}{{{name}}}" if folders.is_file(spark, path) else path
    )


def write_replay_files(rows: DataFrame, order_by: Sequence[str], path: str) -> int:
    """Append `rows` to `path` so that `stream_parquet` replays them ordered by `order_by`.

    Each file is written by one task, so the file count scales with the data size to keep file sizes bounded.
    File streams order files by modification time, so these are set explicitly; the file system must support this.

    Returns the number of files to read per micro-batch.
    """
    spark = rows.sparkSession
    existing_names = set(folders.list_entry_names(rows.sparkSession, path))
    row_count, total_bytes = rows.agg(
        F.count("*"), F.zeroifnull(F.sum(_estimate_row_bytes(rows.schema)))
    ).first()
    rows_per_batch = (
        spark.sparkContext.defaultParallelism * REPLAYED_ROWS_PER_CORE_AND_BATCH
    )
    num_batches = max(math.ceil(row_count / rows_per_batch), MIN_REPLAYED_BATCHES)
    files_per_batch = total_bytes // (num_batches * REPLAYED_BYTES_PER_FILE) + 1
    rows.repartitionByRange(num_batches * files_per_batch, *order_by).write.mode(
        "append"
    ).parquet(path)
    new_files = [
        name
        for name in folders.list_entry_names(spark, path)
        if name.startswith("part-") and name not in existing_names
    ]
    start_mtime = int(time.time()) + len(existing_names)
    for mtime, name in enumerate(
        sorted(new_files, key=lambda name: int(name.split("-")[1])), start_mtime
    ):
        filesystem, hadoop_path = folders.resolve_path(spark, f"{path}/{name}")
        filesystem.setTimes(hadoop_path, 1000 * mtime, -1)
    # Low-cardinality `order_by` columns can produce fewer files than requested.
    return max(len(new_files) // num_batches, 1)


def rate_limit_options(spark: SparkSession, files: int | None = None) -> dict[str, int]:
    """Return the reader option that caps micro-batch size: by file count if given, otherwise by bytes per core."""
    if files:
        return {"maxFilesPerTrigger": files}
    return {
        "maxBytesPerTrigger": spark.sparkContext.defaultParallelism
        * BYTES_PER_CORE_AND_BATCH
    }


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate uncompressed row size: 8 bytes per column plus the size of each variable-length value as a string."""
    var_length_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    string_cols = (
        F.col(field.name).cast("string")
        for field in schema
        if isinstance(field.dataType, var_length_types)
    )
    return sum(
        (F.zeroifnull(F.octet_length(col)) for col in string_cols),
        F.lit(8 * len(schema)).cast("long"),
    )
