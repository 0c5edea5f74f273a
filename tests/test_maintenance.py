"""Integration tests for jobs that modify the same lake tables in sequence."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from chirplake import schemas
from chirplake.functions.measures import with_derived_columns
from chirplake.jobs import daily, gold, landing, maintenance, retention, settled
from chirplake.sources.lake import Lake
from chirplake.sources.tables import Table
from chirplake.streaming import aggregates, layers
from chirplake.streaming.progress import Progress, await_all
from tests.awkward import make_edge_case_tables
from tests.builders import (
    DAY,
    NOON,
    from_noon,
    list_data_files,
    make_dataframe,
    make_message,
    make_nested_tweet,
    record,
    make_tweet,
)
from tests.compare import assert_gold_is_current, assert_rows
from tests.test_streams import FileStreamSource

JUNE = datetime(2023, 6, 1)
ALL_TABLES = gold.FULL_TABLES + gold.CORE_TABLES


def records(spark, *rows):
    return make_dataframe(spark, list(rows), schemas.RECORD)


def fill(spark, lake, tweets, gold_tables):
    lake.silver_tweets.overwrite(with_derived_columns(make_dataframe(spark, tweets)))
    gold.update(spark, lake, gold_tables)


def hashtags(spark, lake):
    return gold.POPULAR_HASHTAGS.table(lake).read(spark).drop("avg_sentiment")


def test_all_gold_metrics_are_preserved_after_silver_rows_expire(spark, lake):
    tweets = [
        row
        for row in make_edge_case_tables()["silver_tweets"]
        if row["created_at"] > from_noon(days=-300)
    ]
    fill(spark, lake, tweets, ())
    # A retention run interrupted after archiving totals must not cause double counting.
    settled.archive_totals(spark, lake, lake.silver_tweets.date_folders.dates(spark))
    assert (
        retention.expire_lake(spark, lake, DAY, retention.RetentionPolicy(silver=2))[
            lake.silver_tweets.path
        ].rows
        > 10
    )
    gold.update(spark, lake, ALL_TABLES)
    assert_gold_is_current(make_dataframe(spark, tweets), lake, ALL_TABLES)


def test_late_message_after_expiry_is_stored_once_and_routed_to_gold_or_too_old_table(
    spark, lake
):
    def run_pipeline(*message_rows, **config_kwargs):
        messages_df = make_dataframe(spark, list(message_rows), schemas.MESSAGE)
        return daily.land_and_run(
            messages_df,
            lake,
            daily.RunConfig(aggregates=[gold.POPULAR_HASHTAGS], **config_kwargs),
        )

    def make_june_tweet(tweet_id):
        return make_nested_tweet(
            tweet_id,
            created_at=JUNE.isoformat(),
            hashtags=["#x"],
            user={"user_id": tweet_id},
        )

    assert run_pipeline(
        make_message(0, make_june_tweet("a"), arrived_at=JUNE), time=JUNE
    ) == (1, daily.LoadReport(1, 1))
    retention.expire_lake(spark, lake, DAY)
    late_messages = [
        make_message(1, make_june_tweet("b")),
        make_message(
            2, make_nested_tweet("ancient", created_at="2020-01-01", hashtags=["#x"])
        ),
    ]
    for _ in range(2):
        run_pipeline(*late_messages, time=NOON, refresh_since=NOON)
    assert_rows(
        lake.landed.read(spark).select("msg_offset", "folder_date"),
        [(1, DAY), (2, DAY)],
    )
    assert_rows(
        lake.silver_tweets.read(spark).select("tweet_id"), [("b",), ("ancient",)]
    )
    assert_rows(hashtags(spark, lake), [(JUNE, "#x", 2, 2, 20)])
    too_old_df = lake.too_old_for_gold.read(spark)
    assert_rows(
        too_old_df,
        [("ancient", datetime(2020, 1, 1), DAY, "gold begins on 2023-01-15")],
    )


def test_stream_does_not_write_to_expired_partitions(spark, tmp_path, lake, progress):
    source = FileStreamSource(spark, tmp_path, schemas.RECORD)
    layers.clean_records(
        source.after([record("1", "a", JUNE)]), lake, progress
    ).awaitTermination()
    retention.expire_partitions(spark, lake.silver_tweets, date(2023, 10, 17))
    layers.clean_records(
        source.after([record("2", "b", JUNE)]), lake, progress
    ).awaitTermination()
    assert_rows(
        lake.silver_tweets.read(spark).select("tweet_id", "processing_date"),
        [("b", date(2023, 10, 17))],
    )


def test_maintenance_recovers_from_failure_and_is_idempotent(spark, lake, monkeypatch):
    def make_june_tweet(tweet_id, processed_at):
        return make_tweet(
            tweet_id, created_at=JUNE, hashtags=["#x"], processed_at=processed_at
        )

    def run_maintenance():
        maintenance.run_maintenance(incoming_df, lake, [gold.POPULAR_HASHTAGS], NOON)

    # Both expired 'a' rows still count in gold. 'b' is deduplicated and updated, and 'a' is reinserted.
    existing_tweets = [
        make_june_tweet("a", JUNE),
        make_june_tweet("a", datetime(2023, 6, 2)),
        make_june_tweet("b", from_noon(days=-2)),
        make_june_tweet("b", from_noon(days=-1)),
    ]
    fill(spark, lake, existing_tweets, [gold.POPULAR_HASHTAGS])
    reinserted_record = record(
        "2", "a", created_at="2023-06-01", hashtags=["#x", "#y"], like_count=None
    )
    incoming_df = records(spark, record("1", "b", like_count=92), reinserted_record)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(gold, "refresh", lambda *_: 1 / 0)
        run_maintenance()
    run_maintenance()
    assert_rows(
        hashtags(spark, lake), [(JUNE, "#x", 4, 1, 120), (JUNE, "#y", 1, 0, None)]
    )

    files_before = list_data_files(lake.gold) | list_data_files(lake.silver)
    run_maintenance()
    assert list_data_files(lake.gold) | list_data_files(lake.silver) == files_before


def test_maintenance_rewrites_partitions_once_and_marks_rows_for_refresh_without_rereading_silver(
    spark, lake, monkeypatch
):
    rewritten_dates, mark_due_input_files = [], []
    original_replace_dates = Table.replace_dates
    original_mark_due = gold.mark_due

    def spy_replace_dates(table, rows, dates):
        rewritten_dates.extend(dates)
        original_replace_dates(table, rows, dates)

    def spy_mark_due(lake, changed_df):
        mark_due_input_files.extend(changed_df.inputFiles())
        original_mark_due(lake, changed_df)

    tweet_day_offsets = [("a", -3), ("a", -2), ("b", -2), ("b", -1)]
    fill(
        spark,
        lake,
        [
            make_tweet(tweet_id, processed_at=from_noon(days=days))
            for tweet_id, days in tweet_day_offsets
        ],
        (),
    )
    monkeypatch.setattr(Table, "replace_dates", spy_replace_dates)
    monkeypatch.setattr(gold, "mark_due", spy_mark_due)
    maintenance.run_maintenance(
        records(spark, record("1", "b", like_count=92)), lake, (), NOON
    )
    assert_rows(
        lake.silver_tweets.read(spark).select("tweet_id", "like_count"),
        [("a", 2), ("b", 92)],
    )
    assert sorted(rewritten_dates) == [
        from_noon(days=-2).date(),
        from_noon(days=-1).date(),
    ]
    assert mark_due_input_files and not any(
        "/silver/tweets/" in file for file in mark_due_input_files
    )


def test_maintenance_matches_deduplicate_then_upsert_on_edge_cases(
    spark, tmp_path, lake, workspace
):
    existing_tweets = [
        *[make_tweet("twice"), make_tweet("twice", processed_at=from_noon(hours=2))]
        * 2,
        *(make_tweet(None, processed_at=from_noon(hours=n)) for n in (1, 2)),
        *(
            make_tweet("tied", like_count=n, created_at=from_noon(hours=-n))
            for n in (1, 7)
        ),
        make_tweet("unstamped"),
        make_tweet("unstamped") | {"processed_at": None},
        make_tweet("undated", processing_date=None),
        make_tweet("timeless", created_at=None, text=None, like_count=None),
        make_tweet("ancient", created_at=datetime(2020, 1, 1)),
        make_tweet("current", like_count=7, processed_at=from_noon(days=-2)),
        make_tweet("current", processed_at=from_noon(days=-1)),
    ]
    tweet_ids = {row["tweet_id"] for row in existing_tweets} | {"new"}
    incoming_df = records(
        spark,
        *(record(f"{tweet_id}.json", tweet_id, like_count=7) for tweet_id in tweet_ids),
    )
    reference_lake = Lake.under(str(tmp_path / "apart"))
    for target_lake in (lake, reference_lake):
        fill(spark, target_lake, existing_tweets, ())
    maintenance.run_maintenance(incoming_df, lake, (), NOON)
    maintenance.deduplicate_lake(reference_lake, (), workspace)
    maintenance.upsert(incoming_df, reference_lake, (), workspace, NOON)
    assert_rows(
        lake.silver_tweets.read(spark), reference_lake.silver_tweets.read(spark)
    )
    assert_rows(
        lake.due_in_gold.read(spark).distinct(),
        reference_lake.due_in_gold.read(spark).distinct(),
    )


def test_refresh_includes_rows_from_run_that_skipped_gold(spark, lake, workspace):
    gold_tables = [gold.POPULAR_HASHTAGS]
    maintenance.upsert(
        records(spark, record("1", "a", hashtags=["#x"])),
        lake,
        gold_tables,
        workspace,
        NOON,
    )
    daily.run_records(
        records(spark, record("2", "b", hashtags=["#x"])),
        lake,
        daily.RunConfig("merge", from_noon(days=1), ()),
    )
    maintenance.upsert(
        records(spark, record("3", "a", like_count=3)),
        lake,
        gold_tables,
        workspace,
        from_noon(days=2),
    )
    assert_rows(hashtags(spark, lake), [(NOON, "#x", 2, 0, 21)])


def test_land_load_upsert_deduplicate_expire_and_stream_on_same_lake(
    spark, lake, progress, workspace
):
    def make_user_tweet(user_id, created_at=NOON, **fields):
        return make_nested_tweet(
            user_id,
            created_at=created_at.isoformat(),
            hashtags=["#x"],
            user={"user_id": user_id},
            **fields,
        )

    def run_daily(day, run_time):
        daily.run_layers(
            spark,
            lake.landed,
            lake,
            day,
            daily.RunConfig("append", run_time, gold_tables),
        )

    gold_tables = [gold.POPULAR_HASHTAGS]
    message_rows = [
        make_message(0, make_user_tweet("old", JUNE), arrived_at=JUNE),
        make_message(1, make_user_tweet("a")),
        make_message(2, make_user_tweet("b")),
    ]
    landing.backfill(make_dataframe(spark, message_rows, schemas.MESSAGE), lake)
    run_daily(JUNE.date(), JUNE)
    run_daily(DAY, from_noon(hours=1))
    run_daily(DAY, from_noon(hours=2))
    maintenance.upsert(
        records(spark, record("1", "a", like_count=92)),
        lake,
        gold_tables,
        workspace,
        from_noon(hours=3),
    )
    assert_rows(
        hashtags(spark, lake), [(JUNE, "#x", 1, 1, 10), (NOON, "#x", 4, 2, 220)]
    )
    maintenance.deduplicate_lake(lake, gold_tables, workspace)
    assert_rows(
        hashtags(spark, lake), [(JUNE, "#x", 1, 1, 10), (NOON, "#x", 2, 2, 110)]
    )

    retention.expire_lake(spark, lake, DAY)
    late_df = records(
        spark,
        record("2", **make_user_tweet("late", JUNE)),
        record("3", **make_user_tweet("c")),
    )
    daily.run_records(
        late_df, lake, daily.RunConfig(time=from_noon(hours=4), aggregates=())
    )
    await_all(aggregates.follow(spark, lake, progress))
    assert_rows(
        hashtags(spark, lake), [(JUNE, "#x", 2, 2, 20), (NOON, "#x", 3, 3, 120)]
    )

    maintenance.upsert(
        records(spark, record("4", "b", like_count=3)),
        lake,
        gold_tables,
        workspace,
        from_noon(hours=5),
    )
    with pytest.raises(RuntimeError, match="rewritten"):
        aggregates.follow(spark, lake, progress)
    assert_rows(
        hashtags(spark, lake), [(JUNE, "#x", 2, 2, 20), (NOON, "#x", 3, 3, 121)]
    )


def test_running_gold_streams_fail_before_counting_rewritten_rows(
    spark, lake, progress, monkeypatch
):
    fill(spark, lake, [make_tweet("a")], ())
    rewrite_tokens = iter([None, None])
    monkeypatch.setattr(
        Table,
        "last_rewrite",
        lambda *_: next(rewrite_tokens, "changed after the start"),
    )
    with pytest.raises(StreamingQueryException, match="rewritten"):
        await_all(aggregates.follow(spark, lake, Progress(progress.folder, "1 second")))
    assert not list_data_files(lake.gold)
