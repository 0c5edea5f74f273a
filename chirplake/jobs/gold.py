"""Gold table definitions, full rebuilds and incremental refreshes."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chirplake import schemas
from chirplake.actions import cached, run_concurrently
from chirplake.functions.times import (
    period_range_filter,
    to_utc_date,
    timestamp_or_now,
    date_range_filter,
)
from chirplake.jobs import settled
from chirplake.operators import gold, totals
from chirplake.operators.groups import filter_by_keys
from chirplake.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, struct
from chirplake.sources import folders
from chirplake.sources.lake import Lake
from chirplake.sources.tables import Table

# Reads the silver rows for the given processing dates, or all rows if passed None.
SilverReader = Callable[[Collection[date] | None], DataFrame]

_PERIOD_SECONDS = {"hour": 3600, "day": 86_400}


@dataclass(frozen=True)
class Aggregate:
    """A gold table definition: its name, build function, schema, and the count column its files are sorted by.

    Tables used by SQL queries and streams are `split` by hour or bucket. Tables that are only rebuilt in full, or
    have a few rows per day regardless of volume, work better with one file per date.
    """

    name: str
    build: Callable[..., DataFrame]
    schema: StructType
    count: str = "tweet_count"
    split: bool = True

    @property
    def keys(self) -> list[str]:
        """The key columns: all columns before the count column."""
        return self.schema.names[: self.schema.names.index(self.count)]

    def table(self, lake: Lake) -> Table:
        """Return this aggregate's table in `lake`."""
        return lake.gold_table(self.name, self.schema, self.count, self.split)


_HASHTAG = struct(
    hour=TIMESTAMP, hashtag=STRING, tweet_count=LONG, unique_mentions=LONG
)
_USER = struct(user_id=STRING, username=STRING, tweets_count=LONG, followers_count=LONG)
_REGION = struct(hour=TIMESTAMP, region=STRING, language=STRING, tweet_count=LONG)
_LANGUAGE = struct(
    hour=TIMESTAMP,
    language=STRING,
    tweet_count=LONG,
    avg_tweet_length=DOUBLE,
    avg_sentiment=DOUBLE,
    avg_engagement=DOUBLE,
)

POPULAR_HASHTAGS = Aggregate(
    "popular_hashtags_by_hour",
    gold.popular_hashtags,
    struct(_HASHTAG, avg_sentiment=DOUBLE, total_engagement=LONG),
)
ACTIVE_USERS = Aggregate(
    "active_users_by_day",
    gold.active_users,
    struct(struct(day=DATE), _USER, total_engagement=LONG, avg_sentiment=DOUBLE),
    count="tweets_count",
)
VOLUME_BY_REGION = Aggregate(
    "tweet_volume_by_region",
    gold.volume_by_region,
    struct(_REGION, unique_users=LONG, avg_sentiment=DOUBLE),
)
METRICS_BY_LANGUAGE = Aggregate(
    "tweet_metrics_by_language",
    gold.metrics_by_language,
    struct(_LANGUAGE, unique_users=LONG),
)
HOURLY_SUMMARY = Aggregate(
    "hourly_activity_summary",
    gold.hourly_summary,
    struct(
        hour=TIMESTAMP,
        total_tweets=LONG,
        unique_users=LONG,
        avg_sentiment=DOUBLE,
        total_engagement=LONG,
        top_hashtag=STRING,
        top_region=STRING,
    ),
    count="total_tweets",
    split=False,
)
FULL_TABLES = (
    POPULAR_HASHTAGS,
    ACTIVE_USERS,
    VOLUME_BY_REGION,
    METRICS_BY_LANGUAGE,
    HOURLY_SUMMARY,
)

_core = partial(Aggregate, split=False)
CORE_HASHTAGS = _core(
    "core/popular_hashtags_by_hour", gold.popular_hashtags_core, _HASHTAG
)
CORE_USERS = _core(
    "core/active_users_by_day",
    gold.active_users_core,
    struct(struct(day=TIMESTAMP), _USER),
    count="tweets_count",
)
CORE_REGIONS = _core(
    "core/tweet_volume_by_region",
    gold.volume_by_region_core,
    struct(_REGION, unique_regions=LONG),
)
CORE_LANGUAGES = _core(
    "core/tweet_metrics_by_language", gold.metrics_by_language_core, _LANGUAGE
)
CORE_TABLES = (CORE_HASHTAGS, CORE_USERS, CORE_REGIONS, CORE_LANGUAGES)


def rebuild(
    silver: DataFrame, lake: Lake, aggregates: Sequence[Aggregate] = CORE_TABLES
) -> None:
    """Overwrite gold tables from all of silver and the archived totals of its expired rows.

    Each table reads only the few columns it needs, which is cheaper at any scale than caching silver.
    """
    spark = silver.sparkSession
    archived_days = settled.days(spark, lake)
    tweets = _filter_within_retention(silver, lake)
    writes = [
        partial(
            agg.table(lake).overwrite,
            _build_aggregate(agg, tweets, lake, archived_days),
        )
        for agg in aggregates
    ]
    if _is_indexed(spark, lake):
        writes.append(partial(index_sources, silver, lake))
    run_concurrently(spark, *writes)


def refresh(
    read_silver: SilverReader,
    changed: DataFrame,
    lake: Lake,
    aggregates: Sequence[Aggregate],
) -> None:
    """Recompute the hours (or days, for daily tables) in which the `changed` silver rows were created.

    Only the silver partitions with tweets from these periods are listed, and only the matching gold partitions are
    rewritten. Periods are replaced rather than incremented, so distinct counts stay exact and the refresh is
    idempotent. Creates the source index (see `index_sources`) if it is missing; once it exists,
    every job that adds to silver must call this or `rebuild`, even with no `aggregates`.
    """
    spark = changed.sparkSession
    if not _is_indexed(spark, lake):
        if not aggregates:
            return
        index_sources(read_silver(None), lake)
    archived_days = set(settled.days(spark, lake))

    def refresh_periods(unit: str, changed_partitions: DataFrame) -> None:
        period_start = F.date_trunc(unit, "hour").alias(unit)
        # Collects one value per output partition, regardless of how many rows changed. All steps reuse the result.
        periods = spark.createDataFrame(
            changed_partitions.select(period_start).distinct().toArrow()
        )
        period_dates = dict(
            periods.select(F.unix_seconds(unit), F.to_date(unit)).collect()
        )
        if not period_dates:
            return
        source_index = lake.gold_sources.read(spark, set(period_dates.values())).select(
            period_start, "processing_date"
        )
        tweets = read_silver(
            lake.silver_tweets.dates_of(filter_by_keys(source_index, periods))
        )
        tweets = tweets.filter(
            period_range_filter("created_at", period_dates, _PERIOD_SECONDS[unit])
        )

        def refresh_table(aggregate: Aggregate) -> None:
            period_keys = periods.select(
                F.col(unit).cast(aggregate.schema[unit].dataType)
            )
            rows = _build_aggregate(
                aggregate,
                tweets,
                lake,
                archived_days.intersection(period_dates.values()),
            )
            aggregate.table(lake).replace_matching(
                filter_by_keys(rows, period_keys), period_keys
            )

        run_concurrently(
            spark,
            *(partial(refresh_table, agg) for agg in aggregates if agg.keys[0] == unit),
        )

    with cached(
        _get_source_partitions(_filter_within_retention(changed, lake))
    ) as changed_partitions:
        lake.gold_sources.append_missing(changed_partitions, changed_partitions.columns)
        run_concurrently(
            spark,
            *(
                partial(refresh_periods, unit, changed_partitions)
                for unit in {agg.keys[0] for agg in aggregates}
            ),
        )


def index_sources(silver: DataFrame, lake: Lake) -> None:
    """Index the hours in each partition of the full `silver` table. Append-only; stale entries are harmless."""
    with cached(_get_source_partitions(silver)) as source_partitions:
        lake.gold_sources.append_missing(source_partitions, source_partitions.columns)
    folders.make_folder(silver.sparkSession, lake.gold_sources.note_path("complete"))


def mark_due(lake: Lake, changed: DataFrame) -> None:
    """Mark silver rows that are about to change as pending for the next `refresh_pending`."""
    lake.due_in_gold.append(changed)


def refresh_pending(
    spark: SparkSession,
    lake: Lake,
    aggregates: Sequence[Aggregate],
    since: datetime | None = None,
) -> None:
    """Refresh tables for pending rows and rows processed at or after `since`, then clear the pending markers."""
    silver = lake.silver_tweets
    changed = lake.due_in_gold.read(spark)
    has_pending = not changed.isEmpty()
    if since:
        added = silver.read_since(spark, to_utc_date(since)).filter(
            F.col("processed_at") >= timestamp_or_now(since)
        )
        changed = changed.union(added.select(changed.columns))
    if has_pending or since:
        refresh(partial(silver.read, spark), changed, lake, aggregates)
    if aggregates and has_pending:
        lake.due_in_gold.overwrite(schemas.empty_dataframe(spark, schemas.CHANGE))


def update(
    spark: SparkSession,
    lake: Lake,
    aggregates: Sequence[Aggregate],
    since: datetime | None = None,
) -> None:
    """Sync gold tables with silver: incrementally if `since` is given, otherwise with a full rebuild."""
    if since:
        refresh_pending(spark, lake, aggregates, since)
    else:
        rebuild(lake.silver_tweets.read(spark), lake, aggregates)


def _build_aggregate(
    aggregate: Aggregate, tweets: DataFrame, lake: Lake, archived_days: Collection[date]
) -> DataFrame:
    """Aggregate `tweets`, merging in the archived totals of expired rows for `archived_days`."""
    if not archived_days:
        return aggregate.build(tweets)
    is_archived_day = date_range_filter("created_at", archived_days)

    def combine_totals(grain: str) -> DataFrame:
        archived_totals = settled.read(tweets.sparkSession, lake, grain, archived_days)
        return archived_totals.unionByName(
            totals.aggregate_totals(tweets.filter(is_archived_day), grain)
        )

    measures = totals.CORE_MEASURES if aggregate in CORE_TABLES else totals.MEASURES
    merged = totals.finalize_totals(
        combine_totals, aggregate.keys, aggregate.schema, measures
    )
    return aggregate.build(tweets.filter(~is_archived_day)).unionByName(merged)


def _filter_within_retention(tweets: DataFrame, lake: Lake) -> DataFrame:
    """Return the tweets within gold's retention period, and record the rest in `lake.too_old_for_gold`."""
    cutoff = lake.gold_sources.date_folders.kept_from(tweets.sparkSession)
    if cutoff is None:
        return tweets
    too_old = (
        tweets.filter(F.col("created_at") < cutoff)
        .select(schemas.CHANGE.names)
        .distinct()
    )
    reason = F.lit(f"gold begins on {cutoff}")
    lake.too_old_for_gold.append_missing(
        too_old.withColumn("reason", reason), schemas.CHANGE.names
    )
    return tweets.filter(F.col("created_at") >= cutoff)


def _get_source_partitions(silver: DataFrame) -> DataFrame:
    return gold.with_period(silver).select("hour", "processing_date").distinct()


def _is_indexed(spark: SparkSession, lake: Lake) -> bool:
    return folders.exists(spark, lake.gold_sources.note_path("complete"))
