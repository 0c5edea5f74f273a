"""Test that streaming results match batch results across multiple micro-batches, restarts and failures."""

from contextlib import nullcontext
from dataclasses import replace
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chirplake import schemas
from chirplake.functions.measures import with_derived_columns
from chirplake.jobs import gold
from chirplake.operators import cleaning, trends
from chirplake.plans import streams
from chirplake.session import defaults
from chirplake.sources.extracts import read_extract, read_parquet, stream_parquet
from chirplake.sources.tables import Table
from chirplake.sources.topics import Outbox
from chirplake.streaming import aggregates, arrivals, layers, publishing
from chirplake.streaming.closing import WatermarkedHourlyVolume
from chirplake.streaming.progress import AppendOnlyTable, await_all
from chirplake.workspace import Workspace
from tests.awkward import make_edge_case_tables
from tests.builders import (
    NOON,
    SILVER,
    write_stream_batches,
    from_noon,
    list_data_files,
    make_dataframe,
    make_message,
    make_nested_tweet,
    record,
    corrupt_data_files,
    make_tweet,
)
from tests.compare import assert_gold_is_current, assert_rows, rows


class FileStreamSource:
    """A Parquet streaming source that tests append to, read one file per micro-batch."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = str(folder / "feed")
        self.schema = schema

    def after(self, *batches):
        """Write `batches` to the source directory and return a new streaming DataFrame over it."""
        return stream_parquet(
            self.spark,
            write_stream_batches(self.folder, self.schema, *batches),
            self.schema,
            files_per_batch=1,
        )

    def everything(self):
        return read_parquet(self.spark, self.folder, self.schema)


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that runs a query and fails it after `method_name` writes to `table`, before the batch commits."""

    def run_with_failure(start_query, method_name, table):
        original_write = getattr(Table, method_name)

        def write_and_fail(self, *args):
            original_write(self, *args)
            if self.path == table.path:
                raise OSError("injected failure")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="injected failure"
        ):
            patch.setattr(Table, method_name, write_and_fail)
            start_query().awaitTermination()

    return run_with_failure


def test_landing_writes_each_message_exactly_once_after_failure(
    spark, tmp_path, lake, progress, crash
):
    source = FileStreamSource(spark, tmp_path, schemas.MESSAGE)
    first_batch = [make_message(0, make_nested_tweet("a")), make_message(1, "[]")]
    crash(
        lambda: layers.land_messages(source.after(first_batch), lake, progress),
        "append",
        lake.rejected_messages,
    )
    layers.land_messages(
        source.after(
            [make_message(2, make_nested_tweet("a"))], [make_message(3, None)]
        ),
        lake,
        progress,
    ).awaitTermination()
    layers.land_messages(source.after(), lake, progress).awaitTermination()
    assert_rows(lake.landed.read(spark).select("msg_offset"), [(0,), (2,)])
    assert_rows(lake.rejected_messages.read(spark).select("msg_offset"), [(1,), (3,)])


@pytest.mark.parametrize("failing", ["replace_dates", "append"])
def test_silver_and_gold_do_not_depend_on_batch_order_or_failures(
    spark, tmp_path, lake, progress, crash, failing
):
    source = FileStreamSource(spark, tmp_path, schemas.RECORD)
    raw_tweets = make_edge_case_tables()["raw_tweets"]
    gold_tables = [gold.POPULAR_HASHTAGS, gold.ACTIVE_USERS]

    def start_query(*batches):
        return layers.clean_records(source.after(*batches), lake, progress, gold_tables)

    start_query(raw_tweets[:80]).awaitTermination()
    crash(lambda: start_query(raw_tweets[80:160]), failing, lake.silver_tweets)
    start_query(raw_tweets[160:]).awaitTermination()

    expected_df = cleaning.clean_tweets(
        cleaning.flatten(source.everything()), F.col("stored_at")
    ).select(schemas.SILVER.names)
    assert_rows(lake.silver_tweets.read(spark), expected_df)
    assert_gold_is_current(expected_df, lake, gold_tables)
    assert_rows(
        lake.rejected_records.read(spark),
        cleaning.find_invalid_records(source.everything()),
    )


def test_stream_preserves_rows_written_by_other_jobs(spark, tmp_path, lake, progress):
    lake.silver_tweets.append(
        with_derived_columns(
            make_dataframe(spark, [make_tweet("old", text="loaded before")])
        )
    )
    records_df = FileStreamSource(spark, tmp_path, schemas.RECORD).after(
        [record("1", "old", from_noon(days=-5)), record("2", "new")]
    )
    with pytest.raises(ValueError, match="sole writer"):
        layers.clean_records(records_df, lake, progress)
    layers.clean_records(
        records_df, lake, progress, sole_writer=False
    ).awaitTermination()
    assert_rows(
        lake.silver_tweets.read(spark).select("tweet_id", "text"),
        [("old", "loaded before"), ("new", "hello")],
    )


def test_all_aggregates_match_batch_results_after_restart(
    spark, tmp_path, lake, progress
):
    source = FileStreamSource(spark, tmp_path, SILVER)
    silver_tweets = make_edge_case_tables()["silver_tweets"]
    await_all(
        aggregates.start_all_streams(source.after(silver_tweets[:-6]), lake, progress)
    )
    await_all(
        aggregates.start_all_streams(source.after(silver_tweets[-6:]), lake, progress)
    )
    assert_gold_is_current(source.everything(), lake, gold.FULL_TABLES)
    hourly_df = trends.hourly_uses(source.everything())
    assert_rows(
        aggregates.trending_table(lake).read(spark), trends.sliding_top(hourly_df)
    )
    assert_rows(aggregates.alerts_table(lake).read(spark), trends.spikes(hourly_df))
    files = list_data_files(lake.gold)
    assert len(files) == len({file.parent for file in files})


def test_late_row_rewrites_only_its_hour_partition_and_bucket(
    spark, tmp_path, lake, progress
):
    source = FileStreamSource(spark, tmp_path, SILVER)
    hour_offsets = (-30, -2, 0, 1, 30)
    first_batch = [
        make_tweet("t", user_id=f"u{n}", hashtags=["#x"], created_at=from_noon(hours=h))
        for h in hour_offsets
        for n in range(20)
    ]
    await_all(aggregates.start_all_streams(source.after(first_batch), lake, progress))
    for unrelated_hour in ("2024-01-14 06", "2024-01-16 18"):
        for folder in Path(lake.gold).rglob(f"hour={unrelated_hour}*"):
            corrupt_data_files(folder)
    files_before = list_data_files(lake.gold)
    await_all(
        aggregates.start_all_streams(
            source.after([make_tweet("late", user_id="u1", hashtags=["#x"])]),
            lake,
            progress,
        )
    )
    rewritten_partitions = {
        file.parent.name for file in files_before - list_data_files(lake.gold)
    }
    assert {name for name in rewritten_partitions if name.startswith("hour=")} == {
        "hour=2024-01-15 12%3A00%3A00"
    }
    assert (
        len({name for name in rewritten_partitions if name.startswith("bucket=")}) == 1
    )


def test_incremental_batch_does_not_read_unrelated_silver_partitions(
    spark, tmp_path, lake, progress
):
    def process_batch(*messages):
        layers.stream_messages_to_gold(
            source.after(list(messages)), lake, progress, [gold.POPULAR_HASHTAGS]
        ).awaitTermination()

    source = FileStreamSource(spark, tmp_path, schemas.MESSAGE)
    old_timestamp = from_noon(days=-3)
    old_message = make_message(
        0,
        make_nested_tweet("old", created_at=old_timestamp.isoformat(), hashtags=["#x"]),
        arrived_at=old_timestamp,
    )
    process_batch(old_message, make_message(1, make_nested_tweet("a", hashtags=["#x"])))
    corrupt_data_files(lake.silver_tweets.date_folders.of(old_timestamp.date()))
    process_batch(
        make_message(
            2, make_nested_tweet("late", hashtags=["#x"]), arrived_at=from_noon(days=2)
        ),
        make_message(3, "[]"),
    )
    counts_df = (
        gold.POPULAR_HASHTAGS.table(lake).read(spark).select("hour", "tweet_count")
    )
    assert_rows(counts_df, [(old_timestamp, 1), (NOON, 2)])
    assert (
        lake.landed.read(spark).count(),
        lake.rejected_messages.read(spark).count(),
    ) == (3, 1)


def test_first_batch_is_materialized_once_and_indexed_without_extra_scan(
    spark, tmp_path, lake, progress, monkeypatch
):
    stored_dfs, indexed_row_counts = [], []
    original_store = Workspace.store
    original_index_sources = gold.index_sources

    def spy_store(workspace, frame):
        stored_dfs.append(frame)
        return original_store(workspace, frame)

    def spy_index_sources(silver, lake):
        indexed_row_counts.append(silver.count())
        original_index_sources(silver, lake)

    monkeypatch.setattr(Workspace, "store", spy_store)
    monkeypatch.setattr(gold, "index_sources", spy_index_sources)
    messages_df = FileStreamSource(spark, tmp_path, schemas.MESSAGE).after(
        [
            make_message(0, make_nested_tweet("a", hashtags=["#x"])),
            make_message(1, make_nested_tweet(None)),
        ]
    )
    layers.stream_messages_to_gold(
        messages_df, lake, progress, [gold.POPULAR_HASHTAGS]
    ).awaitTermination()
    assert (len(stored_dfs), indexed_row_counts) == (1, [0])
    assert_rows(lake.gold_sources.read(spark), [(NOON, NOON.date())])
    assert lake.rejected_records.read(spark).count() == 1


def test_edge_case_messages_are_routed_after_first_batch_without_valid_tweets(
    spark, tmp_path, lake, progress
):
    # These malformed and duplicate messages are synthetic test data.
    invalid_messages = [
        make_message(0, None),
        make_message(1, ""),
        make_message(2, make_nested_tweet(None)),
        make_message(3, make_nested_tweet("a", text=None)),
    ]
    duplicate_messages = [
        make_message(
            4, make_nested_tweet("a", hashtags=["#late"]), arrived_at=from_noon(days=1)
        )
    ] * 2
    future_messages = [
        make_message(
            5, make_nested_tweet("far", created_at="9000-01-01", hashtags=["#far"])
        )
    ]
    earlier_messages = [
        make_message(
            0,
            make_nested_tweet("a", hashtags=[None, "#x", "#x"], like_count=None),
            partition=1,
        )
    ]
    messages_df = FileStreamSource(spark, tmp_path, schemas.MESSAGE).after(
        invalid_messages, duplicate_messages + future_messages, earlier_messages
    )
    layers.stream_messages_to_gold(
        messages_df, lake, progress, [gold.POPULAR_HASHTAGS]
    ).awaitTermination()
    counts_df = (
        gold.POPULAR_HASHTAGS.table(lake)
        .read(spark)
        .select("hashtag", "tweet_count", "total_engagement")
    )
    assert_rows(counts_df, [(None, 1, None), ("#x", 2, None), ("#far", 1, 10)])
    sinks = (
        lake.landed,
        lake.rejected_messages,
        lake.rejected_records,
        lake.silver_tweets,
    )
    assert [sink.read(spark).count() for sink in sinks] == [6, 2, 2, 2]


@pytest.mark.parametrize("cuts", [(0, 3, 4), (1, 2, 6)])
def test_watermarked_hourly_volume_matches_expected_regardless_of_batch_boundaries(
    spark, tmp_path, lake, progress, crash, cuts
):
    def make_row(tweet_id, processed_hour, created_hour, **fields):
        return make_tweet(
            tweet_id,
            processed_at=from_noon(hours=processed_hour),
            created_at=from_noon(hours=created_hour),
            **fields,
        )

    # The third row advances the watermark, closing the noon window for later processing runs but not its own.
    tweets = [
        make_row("a", 1, 0, sentiment_score=0.2),
        make_row("b", 2, 0, user_id="v"),
        make_row("c", 3, 3),
        make_row("d", 3, 0.5),
    ]
    tweets += [
        make_row("e", 4, 0.9, sentiment_score=1.0),
        make_row("f", 4, 1, user_id=None),
        make_row("g", 5, -5),
    ]
    first_batch, second_batch, *remaining_batches = (
        tweets[start:end] for start, end in pairwise([0, *cuts, None])
    )
    source = FileStreamSource(spark, tmp_path, SILVER)
    job = WatermarkedHourlyVolume(lake, progress)
    job.start(source.after(first_batch, second_batch)).awaitTermination()
    crash(lambda: job.start(source.after(*remaining_batches)), "append", job.late_rows)
    job.start(source.after()).awaitTermination()

    expected = [(0, 3, 2, 0.2, 1, True), (1, 1, 0, None, 0, False)]
    expected += [(3, 1, 1, None, 0, False), (-5, 0, 0, None, 1, True)]
    assert_rows(
        job.report(spark),
        [
            (from_noon(hours=hour), None, None, *measures)
            for hour, *measures in expected
        ],
    )
    assert_rows(job.late_rows.read(spark).select("tweet_id"), [("e",), ("g",)])
    assert_rows(
        job.open_totals(spark, progress.last_notes(spark)).select("hour"),
        [(from_noon(hours=1),), (from_noon(hours=3),)],
    )
    with pytest.raises(StreamingQueryException, match="order of processed_at"):
        job.start(source.after([make_row("h", 4, 3)])).awaitTermination()


def test_publishing_preserves_order_without_duplicates_after_failure(
    spark, tmp_path, progress
):
    class FailingOutbox(Outbox):
        def publish(self, messages):
            super().publish(messages.where("offset % 2 = 0"))
            raise OSError("injected failure")

    source = FileStreamSource(spark, tmp_path, schemas.RECORD)
    sink = Outbox(str(tmp_path / "outbox"))
    first_batch = [record("b", "t", from_noon(hours=1)), record("z", "t")]
    publishing.publish_records(
        source.after(first_batch), sink, progress
    ).awaitTermination()
    second_batch = [
        record("d", "t", from_noon(hours=3)),
        record("c", None, from_noon(hours=2)),
    ]
    with pytest.raises(StreamingQueryException, match="injected failure"):
        publishing.publish_records(
            source.after(second_batch), FailingOutbox(sink.path), progress
        ).awaitTermination()
    for _ in range(2):
        publishing.publish_records(source.after(), sink, progress).awaitTermination()
    published_df = sink.read(spark).selectExpr(
        "offset", "string(headers[0].value)", "string(key)"
    )
    assert_rows(
        published_df, [(0, "z", "t"), (1, "b", "t"), (2, "c", None), (3, "d", "t")]
    )


def test_replayed_batch_is_not_double_counted(spark, tmp_path, lake, progress, crash):
    source = FileStreamSource(spark, tmp_path, SILVER)
    table = gold.ACTIVE_USERS.table(lake)

    def start_query(batch):
        return aggregates.start_aggregate_stream(
            source.after(batch), lake, gold.ACTIVE_USERS, progress
        )

    crash(
        lambda: start_query([make_tweet("a"), make_tweet("b", user_id=None)]),
        "upsert",
        table,
    )
    start_query([make_tweet("c")]).awaitTermination()
    assert_rows(
        table.read(spark).select("user_id", "tweets_count"), [("u", 2), (None, 1)]
    )


def test_batch_is_not_double_counted_after_cache_loss(
    spark, tmp_path, lake, progress, monkeypatch
):
    monkeypatch.setattr(aggregates, "cached", nullcontext)
    tweets_df = FileStreamSource(spark, tmp_path, SILVER).after(
        [make_tweet("a")], [make_tweet("b")], [make_tweet("c")]
    )
    aggregates.start_aggregate_stream(
        tweets_df, lake, gold.ACTIVE_USERS, progress
    ).awaitTermination()
    assert rows(gold.ACTIVE_USERS.table(lake).read(spark).select("tweets_count")) == [
        (3,)
    ]


def test_processing_time_query_runs_until_another_query_fails(
    spark, tmp_path, lake, progress
):
    source = FileStreamSource(spark, tmp_path, schemas.MESSAGE)
    long_running_query = layers.land_messages(
        source.after([]), lake, replace(progress, interval="1 second").part("endless")
    )
    failing_query = progress.part("failing").for_each_batch(
        source.after([make_message(0, make_nested_tweet("a"))]), lambda *_: 1 / 0
    )
    long_running_query.processAllAvailable()
    assert long_running_query.isActive and lake.landed.read(spark).count() == 1
    with pytest.raises(StreamingQueryException, match="division by zero"):
        await_all([long_running_query, failing_query])
    assert not long_running_query.isActive


def test_watermark_drops_late_rows_for_closed_windows(spark, tmp_path, lake, progress):
    late_tweet = make_tweet("late", created_at=NOON)
    on_time_tweet = make_tweet("within", created_at=from_noon(hours=3, minutes=59))
    batches = (
        [make_tweet("first"), make_tweet("newest", created_at=from_noon(hours=5))],
        [],
        [late_tweet, on_time_tweet],
    )
    tweets_df = FileStreamSource(spark, tmp_path, SILVER).after(*batches)
    aggregates.start_aggregate_stream(
        tweets_df, lake, gold.VOLUME_BY_REGION, progress, timedelta(hours=2)
    ).awaitTermination()
    counts_df = (
        gold.VOLUME_BY_REGION.table(lake).read(spark).select("hour", "tweet_count")
    )
    assert_rows(
        counts_df, [(NOON, 1), (from_noon(hours=3), 1), (from_noon(hours=5), 1)]
    )


def test_late_rows_from_previous_day_retract_spike_alert(
    spark, tmp_path, lake, progress
):
    source = FileStreamSource(spark, tmp_path, SILVER)
    aggregates.start_spike_alert_stream(
        source.after([make_tweet("burst", hashtags=["#x"] * 5)]), lake, progress
    ).awaitTermination()
    assert rows(aggregates.alerts_table(lake).read(spark)) == [(NOON, "#x", 5, 0)]
    previous_noon = from_noon(hours=-24)
    late_tweet = make_tweet("late", hashtags=["#x"] * 24, created_at=previous_noon)
    aggregates.start_spike_alert_stream(
        source.after([late_tweet]), lake, progress
    ).awaitTermination()
    assert rows(aggregates.alerts_table(lake).read(spark)) == [
        (previous_noon, "#x", 24, 0)
    ]


@pytest.mark.parametrize("horizon", [None, timedelta(days=30)])
def test_deduplication_emits_each_tweet_once_across_restart(
    spark, tmp_path, progress, horizon
):
    source = FileStreamSource(spark, tmp_path, schemas.BRONZE)
    sink = AppendOnlyTable(str(tmp_path / "passed"), schemas.BRONZE)
    first_batch = [
        make_tweet("a"),
        make_tweet("a"),
        make_tweet("b", text=None),
        make_tweet(None),
        make_tweet("", ingested_at=None),
    ]
    resent_tweet = make_tweet("a", text="resent", ingested_at=from_noon(days=9))
    very_late_tweet = make_tweet("A", created_at=from_noon(days=-400))
    second_batch = [resent_tweet, very_late_tweet, make_tweet("b", text="")]
    for batch in (first_batch, second_batch):
        sink.fill(
            arrivals.deduplicate_stream(source.after(batch), horizon), progress
        ).awaitTermination()
    expected = [("a", "hello"), ("", "hello"), ("b", ""), ("A", "hello")]
    assert_rows(sink.read(spark).select("tweet_id", "text"), expected)


def test_deduplication_retains_ids_indefinitely_in_only_one_state_store(
    spark, tmp_path, progress, monkeypatch
):
    monkeypatch.setattr(arrivals, "THINNING_MEMORY", "1 millisecond")
    source = FileStreamSource(spark, tmp_path, schemas.BRONZE)
    sink = AppendOnlyTable(str(tmp_path / "passed"), schemas.BRONZE)
    tweets_df = source.after(
        [make_tweet("a"), make_tweet("b")],
        [make_tweet("c")],
        [make_tweet("d")],
        [make_tweet("a", text="resent")],
    )
    with defaults(
        spark, {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"}
    ):
        query = sink.fill(arrivals.deduplicate_stream(tweets_df), progress)
    query.awaitTermination()
    assert sorted(
        state.numRowsTotal for state in query.lastProgress.stateOperators
    ) == [1, 4]
    assert_rows(
        sink.read(spark).select("tweet_id", "text"),
        [(tweet_id, "hello") for tweet_id in "abcd"],
    )


def test_deduplication_emits_one_unmodified_source_row_per_tweet(spark, supplied):
    deduplicated_df = streams.stream_dedup_tweets(spark, supplied)
    complete_rows = set(
        rows(
            cleaning.filter_complete(
                read_extract(spark, supplied, "bronze_tweets")
            ).select(deduplicated_df.columns)
        )
    )
    assert set(rows(deduplicated_df)) <= complete_rows
    assert_rows(
        deduplicated_df.select("tweet_id"), list({row[:1] for row in complete_rows})
    )


def test_late_and_null_timestamp_rows_are_quarantined(spark, tmp_path, lake, progress):
    source = FileStreamSource(spark, tmp_path, schemas.BRONZE)
    job = arrivals.LateArrivals(lake)
    first_batch = [
        make_tweet("late", ingested_at=from_noon(hours=2)),
        make_tweet("early", ingested_at=from_noon(hours=-1)),
    ]
    second_batch = [
        make_tweet("just in time", ingested_at=from_noon(hours=2, microseconds=-1)),
        make_tweet("untimed", created_at=None),
    ]
    for batch in (first_batch, second_batch):
        await_all(job.start(source.after(batch), progress))
    assert rows(job.report(spark)) == [(NOON, 2, 1, from_noon(hours=2))]
    assert_rows(
        job.set_aside.read(spark).select("tweet_id", "reason"),
        [("late", "late"), ("untimed", "untimed")],
    )


@pytest.mark.parametrize(
    ("query", "aggregate", "users"),
    [
        (streams.stream_popular_hashtags, gold.POPULAR_HASHTAGS, "unique_mentions"),
        (streams.stream_volume_by_region, gold.VOLUME_BY_REGION, "unique_users"),
        (streams.stream_metrics_by_language, gold.METRICS_BY_LANGUAGE, "unique_users"),
    ],
)
def test_streaming_aggregates_match_batch_results_with_approximate_user_counts(
    spark, supplied, query, aggregate, users
):
    streamed_df = query(spark, supplied)
    batch_df = aggregate.build(read_extract(spark, supplied, "silver_tweets"))
    assert_rows(streamed_df.drop(users), batch_df.drop(users))
    approx_counts, exact_counts = (
        list(df.orderBy(aggregate.keys).toPandas()[users])
        for df in (streamed_df, batch_df)
    )
    assert approx_counts == pytest.approx(exact_counts, rel=0.05)
