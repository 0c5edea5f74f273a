"""Scheduled batch pipeline from bronze through silver to gold."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from chirplake.actions import cached, ensure_min_partitions
from chirplake.jobs import gold, landing, silver
from chirplake.jobs.silver import LoadMode, LoadReport
from chirplake.operators.decoding import decode
from chirplake.operators.messages import classify_messages
from chirplake.sources import folders
from chirplake.sources.bronze import BronzeStore
from chirplake.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunConfig:
    """Run settings: the silver load mode, the processing timestamp set on rows, and the gold tables to maintain.

    By default, gold is fully rebuilt from silver. If `refresh_since` is set to the start of the last completed run,
    only the periods affected by newer rows are recomputed, so a run's cost does not grow with history.
    """

    mode: LoadMode = "merge"
    time: datetime | None = None
    aggregates: Sequence[gold.Aggregate] = gold.CORE_TABLES
    refresh_since: datetime | None = None

    def __post_init__(self) -> None:
        if self.mode == "replace" and self.refresh_since:
            raise ValueError("A run that replaces silver must rebuild all of gold.")


def run_layers(
    spark: SparkSession,
    bronze: BronzeStore,
    lake: Lake,
    day: date | None = None,
    run: RunConfig = RunConfig(),
) -> LoadReport:
    """Load the bronze files for `day` (all dates if None) into silver and refresh gold.

    Corrupt files are skipped like other invalid records. A date with no files is a no-op, but a missing
    bronze store raises an error.
    """
    if day and run.mode == "replace":
        raise ValueError(
            "A run that replaces silver must read all dates, or it would erase the others."
        )
    if not folders.exists(spark, bronze.root):
        raise FileNotFoundError(f"There is no bronze store at {bronze.root}.")
    documents = bronze.read(spark, [day] if day else None)
    if documents.isEmpty():
        log.info("No bronze files for %s; nothing written.", day or "any date")
        return LoadReport(rows_read=0, rows_written=0)
    return run_records(decode(documents), lake, run)


def land_and_run(
    messages: DataFrame, lake: Lake, run: RunConfig = RunConfig()
) -> tuple[int, LoadReport]:
    """Batch-ingest a message log, process all landed files, and return the landed message count and load report."""
    spark = messages.sparkSession
    with cached(classify_messages(ensure_min_partitions(messages))) as classified_df:
        landing.land(classified_df, lake)
        landed_count = classified_df.filter("reason IS NULL").count()
    log.info("Landed %d messages in %s", landed_count, lake.landed.root)
    return landed_count, run_layers(spark, lake.landed, lake, run=run)


def run_records(
    records: DataFrame, lake: Lake, run: RunConfig = RunConfig()
) -> LoadReport:
    """Load decoded records into silver and refresh gold from the stored table.

    Gold is refreshed even if no rows were added, so a retry recovers from a run that failed
    between the two steps.
    """
    report = silver.load(records, lake.silver_tweets, run.mode, run.time)
    gold.update(records.sparkSession, lake, run.aggregates, run.refresh_since)
    return report
