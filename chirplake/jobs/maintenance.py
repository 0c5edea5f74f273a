"""Jobs that modify existing silver rows and propagate the changes to gold.

Affected rows are marked as pending before silver is modified. If a job fails midway, the next run uses these markers
to finish refreshing gold, even though the changes can no longer be detected from silver.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from chirplake.functions.times import to_utc_date
from chirplake.jobs import gold, silver
from chirplake.jobs.retention import RetentionPolicy, expire_lake
from chirplake.sources.lake import Lake
from chirplake.workspace import Workspace, temporary_workspace


def deduplicate_lake(
    lake: Lake,
    aggregates: Sequence[gold.Aggregate],
    workspace: Workspace,
    rewrite: Callable[[silver.DuplicateRows], object] | None = None,
) -> DataFrame:
    """Remove duplicate tweets from silver and refresh `aggregates`. Returns removal totals per processing date.

    For `rewrite`, see `silver.remove_duplicates`.
    """
    mark_pending = partial(gold.mark_due, lake)
    removal_totals = silver.remove_duplicates(
        workspace.spark, lake.silver_tweets, workspace, mark_pending, rewrite
    )
    gold.refresh_pending(workspace.spark, lake, aggregates)
    return removal_totals


def upsert(
    records: DataFrame,
    lake: Lake,
    aggregates: Sequence[gold.Aggregate],
    workspace: Workspace,
    now: datetime | None = None,
    repeats: silver.DuplicateRows | None = None,
) -> DataFrame:
    """Upsert counters and new tweets into silver and refresh `aggregates`. Returns each changed tweet's action.

    The duplicates that `deduplicate_lake` passes as `repeats` are removed as part of the upsert.
    """
    actions = silver.upsert_counters(
        records,
        lake.silver_tweets,
        workspace,
        now,
        partial(gold.mark_due, lake),
        repeats,
    )
    gold.refresh_pending(workspace.spark, lake, aggregates)
    return actions


def run_maintenance(
    records: DataFrame,
    lake: Lake,
    aggregates: Sequence[gold.Aggregate] = gold.FULL_TABLES,
    now: datetime | None = None,
    retention: RetentionPolicy = RetentionPolicy(),
    owning_workspace: Workspace | None = None,
) -> None:
    """Expire old partitions, remove duplicates and upsert `records`. Idempotent.

    Tweets outside gold's retention period stay in silver and are recorded in `lake.too_old_for_gold`. For
    `owning_workspace`, see `retention.expire_partitions`.
    """
    expire_lake(
        records.sparkSession, lake, to_utc_date(now), retention, owning_workspace
    )
    with temporary_workspace(records.sparkSession, "maintenance") as workspace:
        # The upsert also deletes the duplicates, so a partition affected by both steps is rewritten only once.
        deduplicate_lake(
            lake,
            (),
            workspace,
            rewrite=partial(upsert, records, lake, aggregates, workspace, now),
        )
