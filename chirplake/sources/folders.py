"""File system helpers built on the Hadoop FileSystem API, so they work with any path Spark can read."""

import re
from collections.abc import Collection
from contextlib import closing
from dataclasses import dataclass
from datetime import date

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Spark readers ignore names that start with an underscore.
EXPIRY_MARKER_DIR = "_kept_from"


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` qualified with its scheme and authority, so that equivalent paths compare equal."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a small directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)]


def find_any_entry(spark: SparkSession, path: str) -> str | None:
    """Return the path of an arbitrary directory entry, or None if the directory is empty or does not exist."""
    filesystem, hadoop_path = resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    entries = filesystem.listStatusIterator(hadoop_path)
    return entries.next().getPath().toString() if entries.hasNext() else None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = resolve_path(spark, path)
    if not filesystem.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}.")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    filesystem, hadoop_path = resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    with closing(filesystem.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a small file, overwriting any existing contents."""
    filesystem, hadoop_path = resolve_path(spark, path)
    with closing(filesystem.create(hadoop_path)) as file:
        file.write(text.encode())


@dataclass(frozen=True)
class DatePartitions:
    """The `column=yyyy-MM-dd` partitions under `root` and the marker that records their retention cutoff."""

    root: str
    column: str

    def of(self, day: date) -> str:
        """Return the partition path for `day`."""
        return f"{self.root}/{self.column}={day.isoformat()}"

    def dates(self, spark: SparkSession) -> list[date]:
        """Return the dates of unexpired partitions, oldest first."""
        cutoff = self.kept_from(spark) or date.min
        return [
            day
            for day in _list_entry_dates(spark, self.root, f"{self.column}=")
            if day >= cutoff
        ]

    def existing(
        self, spark: SparkSession, dates: Collection[date] | None = None
    ) -> list[str]:
        """Return the paths of existing, unexpired partitions, optionally limited to `dates`."""
        return [
            self.of(day) for day in self.dates(spark) if dates is None or day in dates
        ]

    def expired_dates(self, spark: SparkSession) -> list[date]:
        """Return the dates of expired partitions that have not been deleted, oldest first."""
        cutoff = self.kept_from(spark)
        return (
            [
                day
                for day in _list_entry_dates(spark, self.root, f"{self.column}=")
                if day < cutoff
            ]
            if cutoff
            else []
        )

    def kept_from(self, spark: SparkSession) -> date | None:
        """Return the retention cutoff before which partitions are expired, or None if it is not set."""
        return max(
            _list_entry_dates(spark, f"{self.root}/{EXPIRY_MARKER_DIR}"), default=None
        )

    def keep_from(self, spark: SparkSession, cutoff: date) -> None:
        """Mark partitions before `cutoff` as expired."""
        make_folder(spark, f"{self.root}/{EXPIRY_MARKER_DIR}/{cutoff.isoformat()}")

    def is_kept(self, spark: SparkSession) -> Column:
        """Return a filter that excludes expired partitions. Rows with a null date never expire."""
        cutoff = self.kept_from(spark)
        return (
            F.lit(True)
            if cutoff is None
            else F.col(self.column).isNull() | (F.col(self.column) >= cutoff)
        )


def _list_entry_dates(spark: SparkSession, path: str, prefix: str = "") -> list[date]:
    date_names = filter(
        re.compile(rf"{re.escape(prefix)}\d{{4}}-\d\d-\d\d").fullmatch,
        list_entry_names(spark, path),
    )
    return sorted(date.fromisoformat(name.removeprefix(prefix)) for name in date_names)
