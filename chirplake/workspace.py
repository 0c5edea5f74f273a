"""Scratch directories on storage shared by all executors.

Intermediate results are materialized as tables under `spark.checkpoint.dir`. They survive executor loss,
truncate the lineage of iterative jobs, and give the planner accurate sizes for choosing join strategies.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chirplake.session import is_local
from chirplake.sources import folders

SHARED_FOLDER = "spark.checkpoint.dir"


@functools.cache
def _create_local_root() -> str:
    return "file://" + tempfile.mkdtemp(prefix="chirplake-")


def shared_root(spark: SparkSession) -> str:
    """Return the root directory for intermediate data. A checkpoint directory is required except in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/chirplake"
    if not is_local(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER} to a folder that every executor can reach."
        )
    return _create_local_root()


class Workspace:
    """A uniquely named scratch directory under the shared root."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        """Return the path of `name` inside the workspace."""
        return f"{self.root}/{name}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Eagerly materialize `rows` as Parquet and return a DataFrame that reads it back."""
        path = self.path(uuid.uuid4().hex)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def remove(self, path: str) -> None:
        """Recursively delete a directory inside the workspace. Raise ValueError for paths it does not own."""
        if not folders.qualify_path(self.spark, path).startswith(
            folders.qualify_path(self.spark, self.root) + "/"
        ):
            raise ValueError(f"{path} does not lie in the workspace {self.root}.")
        filesystem, hadoop_path = folders.resolve_path(self.spark, path)
        filesystem.delete(hadoop_path, True)


@contextmanager
def temporary_workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit. Results used after the block must not depend on its data."""
    workspace = Workspace(spark, purpose)
    filesystem, root = folders.resolve_path(spark, workspace.root)
    try:
        yield workspace
    finally:
        filesystem.delete(root, True)
