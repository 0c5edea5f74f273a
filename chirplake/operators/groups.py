"""Per-key operations that handle data skew, where one key holds a large share of the rows."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirplake.actions import cached

# Limits for `salted_join`: the maximum rows of one key per task, and the maximum number of salted keys.
ROWS_PER_SLICE = 100_000
HOT_KEYS = 10_000
BROADCAST_ROWS = 200_000


def temp_column_name() -> str:
    """Generate a unique column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`.

    Spark rewrites the filter as a window group limit applied before the shuffle, so each task shuffles
    only one row per key regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    row_number_col = temp_column_name()
    return (
        rows.withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`; see `first_per_key`."""
    return first_per_key(rows, keys, [F.desc(name) for name in order_by])


def find_hot_keys(key_counts: DataFrame) -> DataFrame | None:
    """Return the keys that `salted_join` should salt, given (key, row count) pairs, or None if there are none.

    Only the `HOT_KEYS` largest are returned; the rest hold too small a share of the rows to need salting.
    """
    skewed_keys = key_counts.toDF("key", "rows").filter(
        f"key IS NOT NULL AND rows > {ROWS_PER_SLICE}"
    )
    salt_count = F.ceil(F.col("rows") / ROWS_PER_SLICE).alias("slices")
    hot = (
        skewed_keys.orderBy(F.desc("rows"))
        .select("key", salt_count)
        .limit(HOT_KEYS)
        .toArrow()
    )
    return key_counts.sparkSession.createDataFrame(hot) if hot.num_rows else None


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot: DataFrame | None,
    how: str = "left",
) -> DataFrame:
    """Join `rows` to `lookup_df`, which has one row per `key`, salting the `hot` keys from `find_hot_keys`.

    Hot-key rows get a hash-based salt to spread them across tasks, and the lookup row is replicated per salt value.
    """
    if hot is None:
        return rows.join(lookup_df, key, how)
    return (
        _add_salt(rows, key, hot)
        .join(_replicate_per_salt(lookup_df, key, hot), [key, "_slice"], how)
        .drop("_slice")
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str, hot: DataFrame | None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function for repeated inner salted joins against materialized `rows`, which are shuffled and sorted once.

    The rows stay cached on the executors until the context exits; lost partitions are re-read from storage.
    """
    salted, join_keys = (
        (rows, [key]) if hot is None else (_add_salt(rows, key, hot), [key, "_slice"])
    )
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(shuffle_partitions, rows.count() // ROWS_PER_SLICE + 1)
    with cached(
        salted.repartition(num_partitions, *join_keys).sortWithinPartitions(*join_keys)
    ) as partitioned:
        yield lambda lookup_df: partitioned.join(
            lookup_df if hot is None else _replicate_per_salt(lookup_df, key, hot),
            join_keys,
        ).drop("_slice")


def _add_salt(rows: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    salt = F.pmod(F.xxhash64(*rows.columns), "_slices")
    return _with_salt_count(rows, key, hot).withColumn("_slice", salt).drop("_slices")


def _replicate_per_salt(lookup_df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    salt_values = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    return (
        _with_salt_count(lookup_df, key, hot)
        .withColumn("_slice", salt_values)
        .drop("_slices")
    )


def _with_salt_count(rows: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    joined = rows.join(F.broadcast(hot.toDF(key, "_slices")), key, "left")
    return joined.withColumn("_slices", F.coalesce("_slices", F.lit(1)))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count narrow `rows` and add a broadcast hint if there are at most `BROADCAST_ROWS`; otherwise joins shuffle them."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter `rows` with a null-safe semi join on all columns of `keys`; use 'left_anti' for the unmatched rows."""
    join_conditions = [
        F.col(f"rows.{name}").eqNullSafe(F.col(f"keys.{name}")) for name in keys.columns
    ]
    return rows.alias("rows").join(keys.alias("keys"), join_conditions, how)
