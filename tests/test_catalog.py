"""Tests for the SQL catalog and for how retention affects table reads and SQL views."""

import re
from datetime import timedelta

import pytest

from chirplake import schemas
from chirplake import workspace as workspaces
from chirplake.functions.measures import with_derived_columns
from chirplake.jobs import catalog, daily, gold, retention
from chirplake.plans import runs
from chirplake.sources.lake import Lake
from tests.builders import (
    DAY,
    from_noon,
    list_data_files,
    make_document,
    make_dataframe,
    make_nested_tweet,
    record,
    make_tweet,
    write_extracts,
)
from tests.compare import assert_rows, physical_plan, rows


def test_views_are_queryable_and_include_new_partitions_without_rerunning_setup(
    spark, lake
):
    tweets = [
        make_tweet("a", hashtags=["#x", "#y"], followers_count=10_000),
        make_tweet("b", hashtags=["#y"]),
    ]
    catalog.load_tables(
        make_dataframe(spark, tweets, schemas.BRONZE),
        make_dataframe(spark, tweets),
        lake,
    )
    catalog.set_up_catalog(spark, lake, "twice_")
    assert spark.table("twice_silver.tweets_view").count() == 2
    lake.silver_tweets.append(
        with_derived_columns(
            make_dataframe(spark, [make_tweet("c", processed_at=from_noon(days=1))])
        )
    )

    assert {"twice_bronze", "twice_silver", "twice_gold"} <= set(
        catalog.list_namespaces(spark)
    )
    level_counts = spark.sql(
        "SELECT influence_level, count(*) FROM twice_silver.tweets_view GROUP BY 1"
    )
    assert_rows(level_counts, [("Medium Influence", 1), ("Low Influence", 2)])
    top_hashtags_sql = """SELECT extract(HOUR FROM hour), hashtag, tweet_count FROM twice_gold.popular_hashtags_view
                 WHERE hour >= DATE '2024-01-15' AND rank_in_hour <= 1"""
    assert rows(spark.sql(top_hashtags_sql)) == [(12, "#y", 2)]

    next_run = daily.RunConfig(
        time=from_noon(days=2),
        aggregates=[gold.POPULAR_HASHTAGS],
        refresh_since=from_noon(days=2),
    )
    new_records = [
        record("1", "d", hashtags=["#x", "#x"]),
        record("2", "e", created_at="2024-01-16", hashtags=["#z"]),
    ]
    daily.run_records(
        make_dataframe(spark, new_records, schemas.RECORD), lake, next_run
    )
    assert_rows(spark.sql(top_hashtags_sql), [(12, "#x", 3), (0, "#z", 1)])


@pytest.mark.parametrize(
    ("view", "period"),
    [("popular_hashtags_view", "hour"), ("active_users_view", "day")],
)
def test_period_filter_prunes_partitions_in_every_scan_of_ranked_view(
    spark, lake, view, period
):
    tweets = make_dataframe(
        spark,
        [
            make_tweet("t", hashtags=["#x"], created_at=from_noon(days=-age))
            for age in range(6)
        ],
    )
    gold.rebuild(tweets, lake, [gold.POPULAR_HASHTAGS, gold.ACTIVE_USERS])
    catalog.set_up_catalog(spark, lake, f"{period}_")
    filtered = spark.sql(
        f"SELECT * FROM {period}_gold.{view} WHERE {period} >= DATE '2024-01-15'"
    )
    scans = [
        scan.partition("ReadSchema")[0]
        for scan in physical_plan(filtered).split(") Scan parquet")[1:]
    ]
    partition_filter_pattern = re.compile(
        r"PartitionFilters.*(>= 2024-01-15| IN \(2024-01-14,2024-01-15,)"
    )
    assert (
        len(scans) >= 3
        and all(map(partition_filter_pattern.search, scans))
        and filtered.count() == 1
    )
    assert "Join" not in physical_plan(filtered.drop(f"rank_in_{period}"))


def test_setup_accepts_empty_lake_but_rejects_names_used_by_another_lake(
    spark, lake, tmp_path
):
    catalog.set_up_catalog(spark, lake, "taken_")
    assert (
        rows(catalog.count_catalog_rows(spark, lake, "taken_").select("row_count"))
        == [(0,)] * 13
    )
    with pytest.raises(ValueError, match="exists"):
        catalog.set_up_catalog(spark, Lake.under(str(tmp_path / "other")), "taken_")


def test_each_layer_uses_its_own_retention_period(spark, lake):
    timestamps = [from_noon(days=-age) for age in (-1, 30, 31, 90, 91, 365, 366)]
    tweets = [
        make_tweet("t", created_at=ts, processed_at=ts, partition_date=ts.date())
        for ts in timestamps
    ]
    lake.landed.write(
        make_dataframe(
            spark,
            [make_document("k", make_nested_tweet("t"), ts) for ts in timestamps],
            schemas.DOCUMENT,
        )
    )
    lake.bronze_tweets.overwrite(
        make_dataframe(
            spark, [*tweets, make_tweet("undated", partition_date=None)], schemas.BRONZE
        )
    )
    lake.silver_tweets.overwrite(with_derived_columns(make_dataframe(spark, tweets)))
    gold.rebuild(make_dataframe(spark, tweets), lake, [gold.CORE_REGIONS])
    files_before = list_data_files(lake.silver)
    catalog.set_up_catalog(spark, lake, "expired_")

    expired = retention.expire_lake(spark, lake, DAY)
    stores = (
        lake.landed,
        lake.bronze_tweets,
        lake.silver_tweets,
        gold.CORE_REGIONS.table(lake),
    )
    assert [expired[store.date_folders.root].rows for store in stores] == [5, 5, 3, 1]
    assert [store.read(spark).count() for store in stores] == [2, 3, 4, 6]
    assert (
        expired[lake.silver_tweets.path]
        .folders[-1]
        .endswith(f"processing_date={DAY - timedelta(days=91)}")
    )
    assert list_data_files(lake.silver) == files_before

    assert [
        spark.table(f"expired_{layer}.tweets_view").count()
        for layer in ("bronze", "silver")
    ] == [3, 4]
    assert not any(
        result.rows or result.folders
        for result in retention.expire_lake(spark, lake, DAY).values()
    )


def test_retention_run_deletes_expired_partitions_from_its_own_copies(
    spark, supplied, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspaces, "shared_root", lambda _: str(tmp_path))
    report = {row.layer: row for row in runs.layer_retention(spark, supplied).collect()}
    for table in ("bronze/objects", "silver/tweets", "gold/tweet_volume_by_region"):
        (table_dir,), row = (
            tmp_path.glob(f"retention-*/{table}"),
            report[table.partition("/")[0]],
        )
        assert (
            row.expired_rows > 0
            and spark.read.parquet(str(table_dir)).count() == row.kept_rows
        )


def test_deleting_expired_partitions_preserves_other_files(spark, workspace):
    table = Lake.under(workspace.root).silver_tweets
    table.overwrite(
        with_derived_columns(
            make_dataframe(
                spark,
                [
                    make_tweet("kept"),
                    make_tweet("old", processed_at=from_noon(days=-1)),
                ],
            )
        )
    )
    retained_files = list_data_files(table.date_folders.of(DAY))
    assert [
        retention.expire_partitions(spark, table, DAY, workspace).rows for _ in range(2)
    ] == [1, 0]
    assert list_data_files(table.path) == retained_files


def test_setup_is_idempotent_across_spark_applications(spark, tmp_path, monkeypatch):
    data_dir = write_extracts(
        tmp_path,
        bronze_tweets=[make_tweet("a")],
        silver_tweets=[make_tweet("a", hashtags=["#x"])],
    )
    for application_id in ("first", "second"):
        monkeypatch.setattr(type(spark.sparkContext), "applicationId", application_id)
        assert (
            rows(
                runs.layer_catalog_setup(spark, data_dir, "restarted_").select(
                    "row_count"
                )
            )
            == [(1,)] * 13
        )


def test_retention_periods_cannot_be_negative():
    with pytest.raises(ValueError, match="negative"):
        retention.RetentionPolicy(silver=-1)
