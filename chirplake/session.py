"""SparkSession creation and configuration for the library's jobs."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

TIME_ZONE = "spark.sql.session.timeZone"

# Performance defaults for sessions built by the library. Explicitly set values take precedence.
TUNING_SETTINGS = {
    # The JVM does not JIT-compile larger methods, and decoding a full record would generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Use a shuffled hash join, which avoids sorting, when AQE finds one side's partitions are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # ICU case mappings take seconds to load on each executor; Java's built-in ones suffice for tokenization.
    "spark.sql.icu.caseMappings.enabled": "false",
}

# File creation dominates when writing many small files, so use all cores even for small outputs.
PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"
}

# Without its native library, Hadoop spawns `chmod` for every local file and directory.
# vfork is the JVM's cheapest process launch mechanism.
LOCAL_SETTINGS = {
    "spark.driver.defaultJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork"
}

DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


@dataclass(frozen=True)
class ObjectStore:
    """An S3-compatible store for `s3a://` paths. Falls back to Hadoop's credential chain if no keys are given."""

    endpoint: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)

    def settings(self) -> dict[str, str]:
        """Return the Spark settings that configure Hadoop's S3A connector for this store."""
        options = {
            "endpoint": self.endpoint,
            "path.style.access": "true",
            "connection.ssl.enabled": (
                "false" if self.endpoint.startswith("http://") else "true"
            ),
            "access.key": self.access_key,
            "secret.key": self.secret_key,
        }
        return {
            f"spark.hadoop.fs.s3a.{key}": value
            for key, value in options.items()
            if value
        }


def build_session(
    app_name: str = "chirplake",
    master: str | None = None,
    store: ObjectStore | None = None,
    table_format: str = "parquet",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to `spark-submit` is used."""
    options = {
        TIME_ZONE: "UTC",
        "spark.ui.enabled": "false",
        # Streaming queries reuse the same few hundred generated classes in every micro-batch.
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Capturing the Python call site of every column would take longer than building the query plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(
            LOCAL_SETTINGS
            if sys.platform == "linux" and (master or "").startswith("local")
            else {}
        ),
        **(store.settings() if store else {}),
        **(DELTA_SETTINGS if table_format == "delta" else {}),
        **(settings or {}),
    }
    builder = SparkSession.builder.appName(app_name).config(map=options)
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_config_defaults(spark, TUNING_SETTINGS)
    return configure_session(spark)


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the time zone and timestamp settings that all layers require. Called by every source.

    All hours and dates are in UTC. Timestamps are stored as microseconds because Parquet keeps no
    statistics for Spark's default encoding, which would prevent data skipping on time filters.
    """
    spark.conf.set(TIME_ZONE, "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    applied_keys = _set_config_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _set_config_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
