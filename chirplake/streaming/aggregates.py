"""Streaming aggregations that update gold tables from silver rows.

Running totals are kept in Spark's state store. Each micro-batch upserts the new totals of the groups it
changed, so replays are idempotent. By default, all late data is counted and the state holds one entry
per group; set `lateness` to bound the state by closing old periods.
A batch rewrites only the hour partitions or user buckets it changed, and the data derived from them.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirplake.actions import cached
from chirplake.jobs import settled
from chirplake.jobs.gold import FULL_TABLES, HOURLY_SUMMARY, Aggregate, refresh
from chirplake.operators import gold, trends
from chirplake.operators.groups import filter_by_keys
from chirplake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct
from chirplake.sources.lake import Lake
from chirplake.sources.tables import Table
from chirplake.streaming.progress import Progress

HOURLY_FACETS = Aggregate(
    "counts/hourly_facets",
    gold.hourly_facets,
    struct(
        hour=TIMESTAMP,
        facet=STRING,
        name=STRING,
        uses=LONG,
        engagement=LONG,
        sentiment_sum=DOUBLE,
        scored=LONG,
    ),
    count="uses",
)
_HOURLY_USES = struct(hour=TIMESTAMP, hashtag=STRING, uses=LONG)


def trending_table(lake: Lake) -> Table:
    """Return the gold table of top hashtags per sliding window."""
    schema = struct(
        window_end=TIMESTAMP, hashtag=STRING, total_mentions=LONG, rank_in_window=LONG
    )
    return lake.gold_table("trending_hashtags", schema, "total_mentions")


def alerts_table(lake: Lake) -> Table:
    """Return the gold table of hashtag spike alerts, which reflects all rows processed so far."""
    return lake.gold_table(
        "hashtag_alerts", struct(_HOURLY_USES, prior_uses=LONG), "uses"
    )


def start_aggregate_stream(
    tweets: DataFrame,
    lake: Lake,
    aggregate: Aggregate,
    progress: Progress,
    lateness: timedelta | None = None,
    on_update: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Start a stream that upserts one aggregate table. `on_update` receives the periods changed by each batch."""

    def upsert_batch(updates_df: DataFrame, _: bool) -> None:
        with cached(updates_df):
            aggregate.table(lake).upsert(updates_df, aggregate.keys)
            if on_update:
                on_update(updates_df.select(aggregate.keys[0]).distinct())

    return progress.for_each_batch(aggregate.build(tweets, lateness), upsert_batch)


def start_hourly_summary_stream(
    tweets: DataFrame, lake: Lake, progress: Progress, lateness: timedelta | None = None
) -> StreamingQuery:
    """Start the hourly summary stream. Totals per user, region and hashtag keep user counts and top values exact."""

    def update_summary(hours: DataFrame) -> None:
        facets = HOURLY_FACETS.table(lake).read_matching(hours)
        HOURLY_SUMMARY.table(lake).replace_matching(
            gold.summarize_facets(facets), hours
        )

    return start_aggregate_stream(
        tweets, lake, HOURLY_FACETS, progress, lateness, update_summary
    )


def start_trending_stream(
    tweets: DataFrame,
    lake: Lake,
    progress: Progress,
    k: int = 15,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Start a stream that maintains the top `k` hashtags of each sliding 24-hour window."""
    get_top_k = partial(trends.sliding_top, k=k)
    return _start_sliding_window_stream(
        tweets, lake, progress, lateness, "trending", get_top_k, trending_table(lake)
    )


def start_spike_alert_stream(
    tweets: DataFrame,
    lake: Lake,
    progress: Progress,
    min_uses: int = 5,
    factor: int = 5,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Start a stream that maintains one alert per hour and spiking hashtag, retracting any invalidated by late data."""
    detect_spikes = partial(trends.spikes, min_uses=min_uses, factor=factor)
    return _start_sliding_window_stream(
        tweets, lake, progress, lateness, "alerts", detect_spikes, alerts_table(lake)
    )


def start_all_streams(
    tweets: DataFrame, lake: Lake, progress: Progress, lateness: timedelta | None = None
) -> list[StreamingQuery]:
    """Start one stream for each of the five gold tables, one for the trending hashtags and one for the alerts."""
    aggregates = [agg for agg in FULL_TABLES if agg is not HOURLY_SUMMARY]
    return [
        *(
            start_aggregate_stream(tweets, lake, agg, progress.part(agg.name), lateness)
            for agg in aggregates
        ),
        start_hourly_summary_stream(
            tweets, lake, progress.part(HOURLY_SUMMARY.name), lateness
        ),
        start_trending_stream(
            tweets, lake, progress.part("trending"), lateness=lateness
        ),
        start_spike_alert_stream(
            tweets, lake, progress.part("alerts"), lateness=lateness
        ),
    ]


def follow(
    spark: SparkSession,
    lake: Lake,
    progress: Progress,
    lateness: timedelta | None = None,
) -> list[StreamingQuery]:
    """Run `start_all_streams` on the lake's silver table, which must be append-only.

    A rewritten partition would be reprocessed and double-counted, so the streams fail if they detect a rewrite.
    Dates already affected by retention when the streams first start are excluded from their state; an additional
    stream refreshes the five gold tables for tweets on those dates.
    """
    silver = lake.silver_tweets
    last_settled = max(
        settled.days(spark, lake),
        default=lake.gold_sources.date_folders.kept_from(spark),
    )
    current_metadata = {
        "rewrite": silver.last_rewrite(spark),
        "settled": last_settled and last_settled.isoformat(),
    }
    initial_metadata = progress.at_first_start(spark, current_metadata)

    def check_not_rewritten() -> None:
        if silver.last_rewrite(spark) != initial_metadata["rewrite"]:
            raise RuntimeError(
                f"{silver.path} has been rewritten; follow it afresh, with a new progress folder."
            )

    def refresh_settled_dates(batch_df: DataFrame, _: bool) -> None:
        refresh(
            partial(silver.read, batch_df.sparkSession), batch_df, lake, FULL_TABLES
        )

    check_not_rewritten()
    tweets = silver.stream(spark)
    progress = replace(progress, check=check_not_rewritten)
    if not initial_metadata["settled"]:
        return start_all_streams(tweets, lake, progress, lateness)
    is_settled = F.to_date("created_at") <= date.fromisoformat(
        initial_metadata["settled"]
    )
    refresh_query = progress.part("settled").for_each_batch(
        tweets.filter(is_settled), refresh_settled_dates
    )
    return [
        *start_all_streams(tweets.filter(~is_settled), lake, progress, lateness),
        refresh_query,
    ]


def _start_sliding_window_stream(
    tweets: DataFrame,
    lake: Lake,
    progress: Progress,
    lateness: timedelta | None,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    target: Table,
) -> StreamingQuery:
    """Start a stream that maintains a table derived from the hashtag counts of the preceding 24 hours.

    The state stores each hour once rather than once per window. An updated hour affects itself and the next 24
    hours, each of which needs a 24-hour lookback to recompute.
    """
    counts = Aggregate(f"counts/{name}", trends.hourly_uses, _HOURLY_USES, count="uses")

    def recompute_windows(hours: DataFrame) -> None:
        affected_hours = _expand_hours(hours, trends.WINDOW_HOURS)
        result_df = transform(
            counts.table(lake).read_matching(
                _expand_hours(affected_hours, -trends.WINDOW_HOURS)
            )
        )
        keys_df = affected_hours.toDF(target.dated_by)
        target.replace_matching(filter_by_keys(result_df, keys_df), keys_df)

    return start_aggregate_stream(
        tweets, lake, counts, progress, lateness, recompute_windows
    )


def _expand_hours(hours: DataFrame, span_hours: int) -> DataFrame:
    exploded_df = hours.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.lit(span_hours)))
    )
    shifted_df = exploded_df.selectExpr("timestampadd(HOUR, shift, hour) AS hour")
    return shifted_df.filter("year(hour) BETWEEN 1 AND 9999").distinct()
