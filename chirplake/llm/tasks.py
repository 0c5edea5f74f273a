"""Helpers for running Python code in Spark tasks on size-bounded Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

import chirplake
from chirplake.session import is_local

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
CHUNK_BYTES = 2**20
_UNPACK_BATCH_ROWS = 256


def sanitise_text(column: str | Column = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def chunks(texts: pa.Array) -> list[slice]:
    """Return consecutive slices of `texts` of about `CHUNK_BYTES` each, without splitting any text."""
    starts = np.cumulative_sum(
        pc.binary_length(texts).to_numpy() + 1, include_initial=True
    )[:-1]
    boundaries = np.flatnonzero(np.diff(starts // CHUNK_BYTES)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of about `target_bytes` each."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(b.nbytes for b in pending) >= target_bytes:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)


def apply_text_udf(
    text: str | Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    once: bool = False,
) -> Column:
    """Apply `func` to chunks of sanitised text as an Arrow UDF that returns `return_type`.

    Set `once` to mark the UDF nondeterministic, so Spark cannot inline it into a later filter and evaluate it twice.
    """
    _prepare_workers()

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks(texts)])

    udf = F.arrow_udf(apply_in_chunks, return_type)
    return (udf.asNondeterministic() if once else udf)(sanitise_text(text))


def struct_array(**fields: Iterable) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.record_batch(fields).to_struct_array()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches; it must yield tuples matching the DDL string `schema`."""
    _prepare_workers()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _rows_to_batches(func(batches), arrow_schema), schema
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like `map_batches`, but pass rows to `func` as tuples, with array values as numpy arrays."""
    return map_batches(df, lambda batches: func(_batches_to_rows(batches)), schema)


def _batches_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    def convert_column(column: pa.Array) -> Iterable:
        if pa.types.is_primitive(column.type) or pa.types.is_struct(column.type):
            return column.to_pylist()
        return column.to_numpy(zero_copy_only=False)

    for batch in batches:
        for start in range(0, batch.num_rows, _UNPACK_BATCH_ROWS):
            yield from zip(
                *map(convert_column, batch.slice(start, _UNPACK_BATCH_ROWS).columns),
                strict=True
            )


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for row in rows:
        pending.append(row)
        pending_bytes += sum(map(_estimate_size, row))
        if pending_bytes >= CHUNK_BYTES:
            yield pa.record_batch(list(zip(*pending, strict=True)), schema)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.record_batch(list(zip(*pending, strict=True)), schema)


def _estimate_size(value: object) -> int:
    if isinstance(value, (bytes, str)):
        return 64 + len(value)
    return (
        64 + 64 * len(value)
        if isinstance(value, (list, dict))
        else 32 + getattr(value, "nbytes", 0)
    )


def _prepare_workers() -> None:
    """Limit the Arrow batch size unless already configured, and add this package to local workers' PYTHONPATH.

    The limit stays set because Spark only reads it at query execution. On a cluster, the package must already be
    installed or shipped with the job.
    """
    spark = SparkSession.active()
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, CHUNK_BYTES)
    if is_local(spark):
        environment = spark.sparkContext.environment
        root = str(Path(chirplake.__file__).parents[1])
        paths = [*environment.get("PYTHONPATH", root).split(os.pathsep), root]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))
