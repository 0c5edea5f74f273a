"""Top-k rows, exact quantiles and running totals, computed without sorting a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirplake.operators.groups import broadcast_if_small
from chirplake.workspace import Workspace


def top_per_group(
    df: DataFrame,
    group_col: str,
    metric_col: str,
    tiebreak_col: str,
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows per group by `metric_col` descending, then `tiebreak_col`, ranked from 1 in `rank_col`.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    window = Window.partitionBy(group_col).orderBy(
        F.desc(metric_col), F.asc_nulls_last(tiebreak_col)
    )
    top_k = df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= k
    )
    return top_k.withColumn(rank_col, F.col(rank_col).cast("long"))


def exact_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Mapping[str, int],
    bucket_bits: int,
    workspace: Workspace,
) -> DataFrame:
    """Return each group's integer `value_col` at rank ceil(n * percentile / 100), with one column per percentile.

    A histogram with buckets of width 2^`bucket_bits` locates the bucket containing each rank; only
    the distinct values in those buckets are then sorted.
    """
    bucketed = df.select(
        group_col, value_col, F.shiftright(value_col, bucket_bits).alias("bucket")
    )
    group_window = Window.partitionBy(group_col)
    target_buckets = (
        bucketed.groupBy(group_col, "bucket")
        .count()
        .withColumns(
            {
                "total": F.sum("count").over(group_window),
                "through": F.sum("count").over(group_window.orderBy("bucket")),
            }
        )
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn(
            "position", F.expr("(total * percent + 99) DIV 100 - (through - count)")
        )
        .filter("position BETWEEN 1 AND count")
        .select(group_col, "bucket", "percent", "position")
    )
    candidates = (
        bucketed.join(
            broadcast_if_small(workspace.store(target_buckets)), [group_col, "bucket"]
        )
        .groupBy(group_col, "percent", "position", value_col)
        .count()
        .withColumn(
            "through",
            F.sum("count").over(
                Window.partitionBy(group_col, "percent").orderBy(value_col)
            ),
        )
        .filter("through >= position")
    )
    return candidates.groupBy(group_col).agg(
        *(
            F.min(F.when(F.col("percent") == percentile, F.col(value_col))).alias(name)
            for name, percentile in percentiles.items()
        )
    )


def range_partition(
    df: DataFrame, order_by: Sequence[str | Column], workspace: Workspace
) -> DataFrame:
    """Range partition `df` evenly by `order_by`, one range per task, and materialize it with the partition id in `_range`."""
    return workspace.store(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )


def add_running_aggregates(
    df: DataFrame,
    order_col: str,
    sums: Mapping[str, str],
    maxima: Mapping[str, str],
    workspace: Workspace,
    inclusive: bool = True,
) -> DataFrame:
    """Add running sums and maxima, given as {output column: source column}, ordered by the unique `order_col`.

    Rows are range partitioned evenly. Each range is aggregated independently, then combined with the totals of
    the preceding ranges, which take only one row per task. The current row is excluded unless `inclusive` is set.
    """
    partitioned = range_partition(df, [order_col], workspace)
    agg_exprs = {name: F.sum(source_col) for name, source_col in sums.items()}
    agg_exprs |= {name: F.max(source_col) for name, source_col in maxima.items()}

    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_range = partitioned.groupBy("_range").agg(
        *(agg_expr.alias(name) for name, agg_expr in agg_exprs.items())
    )
    preceding_totals = per_range.select(
        "_range",
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in sums
        ),
        *(F.max(name).over(preceding_window).alias(name) for name in maxima),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, inclusive - 1)
    )
    return partitioned.join(F.broadcast(preceding_totals), "_range").select(
        *df.columns,
        *(
            (F.zeroifnull(agg_exprs[name].over(running_window)) + F.col(name)).alias(
                name
            )
            for name in sums
        ),
        *(
            F.greatest(agg_exprs[name].over(running_window), name).alias(name)
            for name in maxima
        ),
    )
