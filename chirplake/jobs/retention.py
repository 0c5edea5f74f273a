"""Retention policies and partition expiry.

Partitions are soft-deleted by writing a cutoff marker to the table's folder, which all readers in this library and the
SQL catalog honour. Files are deleted only if the same run created the store. For a caller-provided store, the folders
are only reported and left to its lifecycle rules; until then, removing the marker reverts an incorrect cutoff.
"""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import SparkSession

from chirplake.jobs import gold, settled
from chirplake.operators.totals import GRAINS
from chirplake.sources.bronze import JsonLines, ObjectFiles
from chirplake.sources.lake import Lake
from chirplake.sources.tables import Table
from chirplake.workspace import Workspace

log = logging.getLogger(__name__)

Store = Table | JsonLines | ObjectFiles


@dataclass(frozen=True)
class RetentionPolicy:
    """The retention period of each layer, in days."""

    bronze: int = 30
    silver: int = 90
    gold: int = 365

    def __post_init__(self) -> None:
        if min(self.bronze, self.silver, self.gold) < 0:
            raise ValueError(f"Periods cannot be negative: {self}.")

    def cutoff(self, layer: str, today: date) -> date:
        """Return the oldest date that `layer` retains."""
        return today - timedelta(days=getattr(self, layer))


@dataclass(frozen=True)
class Expired:
    """The row count and folders of the partitions expired from a store."""

    rows: int
    folders: list[str]


def expire_partitions(
    spark: SparkSession,
    store: Store,
    cutoff: date,
    owning_workspace: Workspace | None = None,
) -> Expired:
    """Expire the partitions of `store` dated before `cutoff`. Other partitions are neither read nor rewritten.

    If the store was created in `owning_workspace`, the expired files are also deleted.
    """
    dates = _list_dates_before(spark, store, cutoff)
    if not dates:
        return Expired(0, [])
    expired = Expired(
        store.read(spark, dates).count(), [store.date_folders.of(day) for day in dates]
    )
    store.date_folders.keep_from(spark, cutoff)
    if isinstance(store, Table):
        store.announce(spark)
    for folder in expired.folders if owning_workspace else []:
        owning_workspace.remove(folder)
    log.info("Expired %d rows in %s", expired.rows, ", ".join(expired.folders))
    return expired


def expire_lake(
    spark: SparkSession,
    lake: Lake,
    today: date,
    retention: RetentionPolicy = RetentionPolicy(),
    owning_workspace: Workspace | None = None,
) -> dict[str, Expired]:
    """Apply each layer's retention period to its stores, and return the results keyed by store path.

    Gold is retained longer than silver, so the totals of expiring silver rows are archived first. This allows gold
    periods to be recomputed for late-arriving tweets.
    """
    settled.archive_totals(
        spark,
        lake,
        _list_dates_before(
            spark, lake.silver_tweets, retention.cutoff("silver", today)
        ),
    )
    stores_by_layer = {
        "bronze": [
            lake.landed,
            lake.compacted,
            lake.bronze_tweets,
            lake.rejected_messages,
            lake.corrupt_files,
        ],
        "silver": [lake.silver_tweets, lake.rejected_records, lake.too_old_for_gold],
        "gold": [
            *(
                aggregate.table(lake)
                for aggregate in (*gold.FULL_TABLES, *gold.CORE_TABLES)
            ),
            *(settled.table(lake, grain) for grain in GRAINS),
            lake.gold_sources,
        ],
    }
    expired = {
        store.date_folders.root: expire_partitions(
            spark, store, retention.cutoff(layer, today), owning_workspace
        )
        for layer in stores_by_layer
        for store in stores_by_layer[layer]
    }
    # Record gold's retention cutoff for later jobs, even if no gold partition has expired yet.
    lake.gold_sources.date_folders.keep_from(spark, retention.cutoff("gold", today))
    return expired


def _list_dates_before(spark: SparkSession, store: Store, cutoff: date) -> list[date]:
    return [day for day in store.date_folders.dates(spark) if day < cutoff]
