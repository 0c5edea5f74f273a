"""DataFrame helpers for joins and prefix sums that handle skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirplake.operators import groups
from chirplake.operators.ordering import range_partition
from chirplake.workspace import Workspace

DOCUMENT_KEY_TYPE = "struct<doc_id long, text_hash long>"


def document_key() -> Column:
    """Return a composite key that identifies a document even if its doc_id is null or shared with another text."""
    # Match the stored key type so that joins need no cast and can reuse the existing partitioning.
    return F.struct("doc_id", F.xxhash64("text")).cast(DOCUMENT_KEY_TYPE)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing any columns with the same names."""
    temp_col = groups.temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    count: str | None = None,
) -> DataFrame:
    """Join `df` to a narrow, materialised `lookup_df` with one row per `key`.

    The lookup table is broadcast if its row count is small enough. Otherwise hot keys are salted. They are detected
    from the lookup column named by `count` if given, or by counting the rows per key in `df`.
    """
    if lookup_df.count() <= groups.BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key, how)
    key_counts = lookup_df.select(key, count) if count else df.groupBy(key).count()
    return groups.salted_join(df, lookup_df, key, groups.find_hot_keys(key_counts), how)


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[str | Column],
    sum_cols: Mapping[str, str],
    workspace: Workspace,
    within: str | None = None,
) -> DataFrame:
    """Add an exclusive prefix sum for each (output name, input column) in `sum_cols`, optionally grouped by `within`.

    Rows are range-partitioned evenly by group and `order_by`, regardless of group size, and summed within each range.
    Only the first group in a range can have started in an earlier one, so the broadcast offsets contain at most
    one row per range.
    """
    partitioned = range_partition(
        df.withColumn("_group", F.struct(within or F.lit(0))),
        ["_group", *order_by],
        workspace,
    )
    partition_cols = ["_group", "_range"]

    preceding_ranges = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = partitioned.groupBy(*partition_cols).agg(
        *(F.sum(col).alias(name) for name, col in sum_cols.items())
    )
    offsets = totals.withColumns(
        {name: F.sum(name).over(preceding_ranges) for name in sum_cols}
    ).dropna()

    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: F.zeroifnull(name) + F.zeroifnull(F.sum(col).over(preceding_rows))
        for name, col in sum_cols.items()
    }
    return (
        partitioned.join(F.broadcast(offsets), partition_cols, "left")
        .withColumns(prefix_sums)
        .drop(*partition_cols)
    )
