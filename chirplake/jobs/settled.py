"""Archived totals of expired silver rows, kept for gold's retention period."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirplake.actions import cached, run_concurrently
from chirplake.operators import totals
from chirplake.schemas import DATE, struct
from chirplake.sources.lake import Lake
from chirplake.sources.tables import Table


def table(lake: Lake, grain: str) -> Table:
    """Return the table of archived totals for `grain`, broken down by source silver partition."""
    return lake.gold_table(
        f"settled/{grain}",
        struct(totals.get_totals_schema(grain), processing_date=DATE),
    )


def archive_totals(spark: SparkSession, lake: Lake, dates: Collection[date]) -> None:
    """Archive the totals of the silver partitions for `dates` before they expire. Idempotent."""
    silver = lake.silver_tweets.read(spark, dates)

    def archive_grain(grain: str, keys: tuple[str, ...]) -> None:
        with cached(
            totals.aggregate_totals(silver, grain, "processing_date")
        ) as totals_df:
            table(lake, grain).replace_matching(
                totals_df, totals_df.select(keys[0], "processing_date").distinct()
            )

    if dates:
        run_concurrently(
            spark, *(partial(archive_grain, *item) for item in totals.GRAINS.items())
        )


def days(spark: SparkSession, lake: Lake) -> list[date]:
    """Return the gold dates that have archived totals."""
    return table(lake, "regions").date_folders.dates(spark)


def read(
    spark: SparkSession, lake: Lake, grain: str, dates: Collection[date]
) -> DataFrame:
    """Read archived totals for the given gold dates, excluding partitions still in silver to avoid double counting."""
    cutoff = lake.silver_tweets.date_folders.kept_from(spark)
    return (
        table(lake, grain)
        .read(spark, dates)
        .filter(F.col("processing_date") < cutoff)
        .drop("processing_date")
    )
