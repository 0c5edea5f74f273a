"""Named health and analytics reports on the lake's layers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chirplake.jobs.gold import (
    ACTIVE_USERS,
    METRICS_BY_LANGUAGE,
    POPULAR_HASHTAGS,
    VOLUME_BY_REGION,
    Aggregate,
)
from chirplake.operators import (
    charts,
    decoding,
    history,
    interactions,
    monitoring,
    sketches,
)
from chirplake.sources.lake import Lake
from chirplake.workspace import Workspace


@dataclass(frozen=True)
class ReportContext:
    """Readers for a lake's tables, and a workspace for multi-pass reports."""

    lake: Lake
    workspace: Workspace

    @property
    def landed(self) -> DataFrame:
        """The raw documents."""
        return self.lake.landed.read(self.workspace.spark)

    @property
    def bronze(self) -> DataFrame:
        """The flat bronze table."""
        return self.lake.bronze_tweets.read(self.workspace.spark)

    @property
    def silver(self) -> DataFrame:
        """The silver table."""
        return self.lake.silver_tweets.read(self.workspace.spark)

    @property
    def arrivals(self) -> dict[str, DataFrame]:
        """Row arrival timestamps by stage: rejected, bronze and silver."""
        return {
            "rejected": self.lake.rejected_messages.read(self.workspace.spark).select(
                "arrived_at"
            ),
            "bronze": self.landed.select("stored_at"),
            "silver": self.silver.select("processed_at"),
        }

    def gold(self, aggregate: Aggregate) -> DataFrame:
        """Read the gold table for `aggregate`."""
        return aggregate.table(self.lake).read(self.workspace.spark)


REPORTS: dict[str, Callable[[ReportContext], DataFrame]] = {
    # Pipeline health.
    "funnel": lambda ctx: monitoring.compute_run_funnel(ctx.landed),
    "growth": lambda ctx: monitoring.compute_storage_growth(ctx.landed),
    "drift": lambda ctx: decoding.profile_json_fields(ctx.landed).filter(
        "field <> '_origin'"
    ),
    "throughput": lambda ctx: monitoring.compute_throughput(ctx.arrivals),
    "latency": lambda ctx: monitoring.compute_latency(ctx.silver, ctx.workspace),
    "versions": lambda ctx: history.summarize_versions(ctx.silver, ctx.workspace),
    "revisions": lambda ctx: history.build_revision_history(ctx.silver, ctx.workspace),
    "too_old": lambda ctx: ctx.lake.too_old_for_gold.read(ctx.workspace.spark),
    "missing": lambda ctx: monitoring.count_missing_values(
        ctx.bronze, "partition_date"
    ),
    "reconciliation": lambda ctx: monitoring.reconcile_layers(ctx.bronze, ctx.silver),
    # All-time metrics from gold.
    "hashtags": lambda ctx: charts.hashtags_by_engagement(ctx.gold(POPULAR_HASHTAGS)),
    "users": lambda ctx: charts.rank_users_by_activity(ctx.gold(ACTIVE_USERS)),
    "regions": lambda ctx: charts.rollup(ctx.gold(VOLUME_BY_REGION), "region"),
    "languages": lambda ctx: charts.rollup(ctx.gold(METRICS_BY_LANGUAGE), "language"),
    # Metrics from tweet-level data.
    "top_tweets": lambda ctx: charts.top_tweets(ctx.silver),
    "totals": lambda ctx: charts.compute_weighted_totals(ctx.silver),
    "rising": lambda ctx: charts.get_rising_hashtags(ctx.silver),
    "heavy_hashtags": lambda ctx: sketches.find_frequent_hashtags(ctx.silver),
    "percentiles": lambda ctx: sketches.estimate_engagement_percentiles(ctx.silver),
    # Graph analytics.
    "threads": lambda ctx: interactions.reply_threads(ctx.silver, ctx.workspace),
    "cascades": lambda ctx: interactions.share_cascades(ctx.silver, ctx.workspace),
    "influence": lambda ctx: interactions.user_influence(ctx.silver, ctx.workspace),
    "groups": lambda ctx: interactions.interaction_groups(ctx.silver, ctx.workspace),
}


def report(name: str, lake: Lake, workspace: Workspace) -> DataFrame:
    """Build the named report from `REPORTS`. The result stays readable as long as `workspace` exists."""
    return REPORTS[name](ReportContext(lake, workspace))
