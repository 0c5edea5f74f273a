"""Helpers for running Spark actions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            future.result()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` and unpersist on exit. Lost partitions are recomputed from lineage."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a freshly read DataFrame if it has so few partitions that most cores would idle during parsing."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 0 < 2 * rows.rdd.getNumPartitions() < parallelism
        else rows
    )


class ObservedRowCount:
    """Counts the rows matching `condition` during an action on `self.rows`, avoiding an extra scan."""

    def __init__(self, rows: DataFrame, condition: str = "true"):
        self._counted = rows.filter(condition)
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation, F.count_if(F.expr(condition)).alias("rows")
        )

    @property
    def value(self) -> int:
        """The row count, available once the action has completed."""
        metrics = self._observation.get
        # Spark drops the observed metrics of a stage whose output is empty, so fall back to a count.
        return metrics["rows"] if metrics else self._counted.count()
