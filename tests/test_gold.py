"""Tests for gold tables, the daily job that builds them, and the dashboards that read them."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from chirplake import schemas
from chirplake.functions.measures import with_derived_columns
from chirplake.jobs import daily, gold, retention
from chirplake.jobs.dashboards import build_dashboards
from chirplake.plans import dashboards as charts
from chirplake.plans.index import get_reference_sql
from chirplake.sources.bronze import PackedObjects
from chirplake.sources.extracts import read_extract
from chirplake.sources.lake import Lake
from tests.awkward import make_edge_case_tables
from tests.builders import (
    DAY,
    NOON,
    from_noon,
    list_data_files,
    make_document,
    make_dataframe,
    make_message,
    make_nested_tweet,
    record,
    corrupt_data_files,
    make_tweet,
    write_parquet,
)
from tests.compare import (
    assert_gold_is_current,
    assert_matches_sql,
    assert_rows,
    physical_plan,
)


@pytest.fixture
def bronze(tmp_path):
    # The truncated file is synthetic test data.
    documents = [
        make_document("1", make_nested_tweet("a", hashtags=["#x"])),
        make_document("2", '{"tweet_id": "cut'),
        make_document(
            "3", make_nested_tweet("a", hashtags=["#resent"]), from_noon(days=1)
        ),
        make_document("4", make_nested_tweet("b", hashtags=["#x"]), from_noon(days=1)),
    ]
    write_parquet(tmp_path / "objects.parquet", documents, schemas.DOCUMENT)
    return PackedObjects(str(tmp_path / "objects.parquet"))


def test_aggregates_match_hand_computed_values(spark):
    def make_user_tweet(user, region, hashtags, engagement, sentiment):
        fields = {
            "user_id": user,
            "username": user,
            "followers_count": 5,
            "region": region,
            "language": "en",
        }
        metrics = {
            "like_count": engagement - 8,
            "engagement_score": engagement,
            "sentiment_score": sentiment,
        }
        return make_tweet(
            user,
            hashtags=hashtags,
            created_at=from_noon(minutes=30),
            **fields,
            **metrics,
        )

    tweets = [
        make_user_tweet("a", "US", ["y", "x"], 265, 0.8),
        make_user_tweet("b", "CA", ["w"], 33, 0.9),
        make_user_tweet("c", "UK", ["x", "y"], 15, 0.8),
    ]
    expected = [
        [
            (NOON, "x", 2, 2, 0.8, 280),
            (NOON, "y", 2, 2, 0.8, 280),
            (NOON, "w", 1, 1, 0.9, 33),
        ],
        [
            (DAY, "a", "a", 1, 5, 265, 0.8),
            (DAY, "b", "b", 1, 5, 33, 0.9),
            (DAY, "c", "c", 1, 5, 15, 0.8),
        ],
        [
            (NOON, "US", "en", 1, 1, 0.8),
            (NOON, "CA", "en", 1, 1, 0.9),
            (NOON, "UK", "en", 1, 1, 0.8),
        ],
        [(NOON, "en", 3, 5.0, 2.5 / 3, 313 / 3, 3)],
        [(NOON, 3, 3, 2.5 / 3, 313, "x", "US")],
    ]
    for aggregate, expected_rows in zip(gold.FULL_TABLES, expected, strict=True):
        assert_rows(aggregate.build(make_dataframe(spark, tweets)), expected_rows)


@pytest.mark.parametrize(
    "aggregate",
    gold.FULL_TABLES + gold.CORE_TABLES,
    ids=lambda aggregate: aggregate.name,
)
def test_aggregates_match_declared_schemas(spark, aggregate):
    result_df = aggregate.build(schemas.empty_dataframe(spark, schemas.SILVER))
    assert result_df.dtypes == schemas.empty_dataframe(spark, aggregate.schema).dtypes


def test_rebuild_overwrites_previous_output(spark, lake):
    silver_df = make_dataframe(
        spark,
        [
            make_tweet("a", hashtags=["#x"]),
            make_tweet("b", hashtags=["#y"], created_at=from_noon(days=1)),
        ],
    )
    gold.rebuild(silver_df, lake)
    gold.rebuild(silver_df.filter("tweet_id = 'a'"), lake)
    assert_gold_is_current(silver_df.filter("tweet_id = 'a'"), lake, gold.CORE_TABLES)


def test_incremental_refresh_matches_rebuild_and_rewrites_only_affected_partitions(
    spark, lake
):
    existing_tweets = make_edge_case_tables()["silver_tweets"]
    late_tweet = make_tweet(
        "late",
        created_at=from_noon(hours=-24),
        hashtags=["a", "new"],
        processed_at=from_noon(days=9),
    )
    silver_df = make_dataframe(spark, [*existing_tweets, late_tweet])
    gold.rebuild(make_dataframe(spark, existing_tweets), lake, gold.FULL_TABLES)
    lake.silver_tweets.overwrite(with_derived_columns(silver_df))
    files_before = list_data_files(lake.gold)
    for _ in range(2):
        gold.update(spark, lake, gold.FULL_TABLES, since=from_noon(days=9))
    assert_gold_is_current(silver_df, lake, gold.FULL_TABLES)
    changed_files = files_before ^ list_data_files(lake.gold) - list_data_files(
        lake.gold_sources.path
    )
    assert changed_files and all(
        f"={DAY - timedelta(days=1)}/" in str(file) for file in changed_files
    )


def test_refresh_reads_only_silver_partitions_with_affected_hours(spark, lake):
    def append_and_refresh(created_at, processed_at):
        row = make_tweet("t", created_at=created_at, processed_at=processed_at)
        lake.silver_tweets.append(with_derived_columns(make_dataframe(spark, [row])))
        gold.update(spark, lake, [gold.VOLUME_BY_REGION], since=processed_at)

    append_and_refresh(NOON, from_noon(hours=1))
    append_and_refresh(from_noon(hours=1), from_noon(days=1))
    corrupt_data_files(lake.silver_tweets.date_folders.of(DAY + timedelta(days=1)))
    append_and_refresh(NOON, from_noon(days=2))
    counts_df = (
        gold.VOLUME_BY_REGION.table(lake).read(spark).select("hour", "tweet_count")
    )
    assert_rows(counts_df, [(NOON, 2), (from_noon(hours=1), 1)])


def test_replace_mode_rejects_single_date_run(spark, lake, bronze):
    with pytest.raises(ValueError, match="all dates"):
        daily.run_layers(spark, bronze, lake, DAY, daily.RunConfig("replace"))


def test_daily_runs_deduplicate_resent_tweets(spark, lake, bronze):
    first_report = daily.run_layers(
        spark, bronze, lake, DAY, daily.RunConfig(time=from_noon(hours=6))
    )
    second_config = daily.RunConfig(
        time=from_noon(hours=30), refresh_since=from_noon(hours=7)
    )
    second_report = daily.run_layers(
        spark, bronze, lake, DAY + timedelta(days=1), second_config
    )
    assert (
        first_report == second_report == daily.LoadReport(rows_read=2, rows_written=1)
    )
    assert_rows(gold.CORE_HASHTAGS.table(lake).read(spark), [(NOON, "#x", 2, 1)])
    assert_gold_is_current(lake.silver_tweets.read(spark), lake, gold.CORE_TABLES)


def test_run_preserves_aggregates_of_expired_rows_and_adds_late_data(spark, lake):
    old_records = [
        record(tweet_id, tweet_id, created_at="2023-06-01", hashtags=["#old"])
        for tweet_id in "ab"
    ]
    daily.run_records(
        make_dataframe(spark, old_records, schemas.RECORD),
        lake,
        daily.RunConfig(time=datetime(2023, 6, 2)),
    )
    retention.expire_lake(spark, lake, DAY)
    new_records = [
        record("c", "c", hashtags=["#new"]),
        record("d", "very late", created_at="2023-06-01", hashtags=["#old"]),
    ]
    daily.run_records(
        make_dataframe(spark, new_records, schemas.RECORD),
        lake,
        daily.RunConfig(time=NOON),
    )
    expected = [(datetime(2023, 6, 1), "#old", 3, 1), (NOON, "#new", 1, 1)]
    assert_rows(gold.CORE_HASHTAGS.table(lake).read(spark), expected)


def test_lake_supports_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lakes.link./bucket", tmp_path.as_uri()
    )
    lake = Lake.under("viewfs://lakes/bucket/lake")
    for offset in range(2):
        messages_df = make_dataframe(
            spark,
            [make_message(offset, make_nested_tweet(str(offset)))],
            schemas.MESSAGE,
        )
        daily.land_and_run(
            messages_df,
            lake,
            daily.RunConfig(
                time=NOON, aggregates=[gold.VOLUME_BY_REGION], refresh_since=NOON
            ),
        )
    assert_rows(
        gold.VOLUME_BY_REGION.table(lake).read(spark).select("hour", "tweet_count"),
        [(NOON, 2)],
    )


def test_date_without_input_files_writes_nothing(spark, lake, bronze):
    assert daily.run_layers(
        spark, bronze, lake, DAY - timedelta(days=1)
    ) == daily.LoadReport(0, 0)
    assert not Path(lake.silver).exists() and not Path(lake.gold).exists()


def test_missing_bronze_store_raises_error(spark, lake):
    with pytest.raises(FileNotFoundError, match="no bronze store"):
        daily.run_layers(spark, lake.landed, lake, DAY)


def test_dashboards_on_stored_layers_match_reference_sql(spark, lake, supplied):
    silver_df = read_extract(spark, supplied, "silver_tweets")
    lake.silver_tweets.overwrite(with_derived_columns(silver_df))
    gold.rebuild(silver_df, lake, [gold.POPULAR_HASHTAGS, gold.METRICS_BY_LANGUAGE])
    queries = [
        charts.volume_by_hour_today,
        charts.top_hashtags_today,
        charts.regional_activity_today,
        charts.sentiment_today,
        charts.top_users_today,
        charts.engagement_by_influence_today,
        charts.tweet_types_today,
        charts.trending_hashtags_24h,
        charts.language_performance_24h,
        charts.hashtag_heatmap_today,
    ]
    chart_dfs = [
        chart_df
        for dashboard in build_dashboards(spark, lake, NOON).values()
        for chart_df in dashboard.values()
    ]
    for chart_df, query in zip(chart_dfs, queries, strict=True):
        assert_matches_sql(chart_df, supplied, get_reference_sql(query))


@pytest.mark.parametrize(
    ("query", "pushed", "columns"),
    [
        (
            charts.regional_activity_today,
            "EqualTo(processing_date",
            "region:string,processing_date:date",
        ),
        (
            charts.trending_hashtags_24h,
            "GreaterThanOrEqual(created_at",
            "created_at:timestamp,hashtags:array<string>",
        ),
        (
            charts.hashtag_heatmap_today,
            "GreaterThanOrEqual(created_at",
            "created_at:timestamp,hashtags:array<string>",
        ),
    ],
)
def test_charts_use_predicate_pushdown_and_column_pruning(
    spark, supplied, query, pushed, columns
):
    plan = physical_plan(query(spark, supplied))
    assert pushed in plan and f"ReadSchema: struct<{columns}>" in plan
