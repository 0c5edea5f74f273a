"""Publishing, batch landing and tidying of bronze. The broken messages are made up for the tests."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from chirplake import schemas
from chirplake.jobs import landing
from chirplake.operators import messages
from chirplake.plans.bronze import bronze_sample_rows
from chirplake.plans.ingest import publish_keyed_json, stream_publish_tweets
from chirplake.sources.bronze import PackedObjects
from tests.awkward import make_edge_case_tables
from tests.builders import (
    DAY,
    from_noon,
    make_commit,
    make_document,
    make_dataframe,
    make_message,
    make_nested_tweet,
    record,
    make_tweet,
    write_extracts,
    write_parquet,
)
from tests.compare import assert_rows, rows


def create_messages_df(spark, *message_rows):
    return make_dataframe(spark, list(message_rows), schemas.MESSAGE)


@pytest.fixture
def objects(tmp_path):
    documents = [
        make_document(
            "spread", json.dumps(make_nested_tweet("a", poll={"votes": 3}), indent=2)
        ),
        make_document("copy", make_nested_tweet("a"), from_noon(minutes=1)),
        make_document("incomplete", {"like_count": "7"}),
        make_document("cut", '{"tweet_id": "b'),
        make_document("tomorrow", make_nested_tweet("c"), from_noon(days=1)),
    ]
    write_parquet(tmp_path / "objects.parquet", documents, schemas.DOCUMENT)
    return PackedObjects(str(tmp_path / "objects.parquet"))


@pytest.mark.parametrize("awkward", [False, True])
def test_published_messages_round_trip_to_source_records(
    spark, supplied, tmp_path, awkward
):
    bracket_record = record(
        "brackets", "[{", quoted_text='[{"]}]', reply_to_tweet_id="", original_user={}
    )
    data_dir = (
        write_extracts(
            tmp_path,
            raw_tweets=[*make_edge_case_tables()["raw_tweets"], bracket_record],
        )
        if awkward
        else supplied
    )
    expected = []
    for row in pq.read_table(f"{data_dir}/raw_tweets.parquet").to_pylist():
        payload_fields = [
            name
            for name in schemas.TWEET.names
            if row[name] is not None or name not in messages.LINK_FIELDS
        ]
        expected.append(
            (
                row["object_key"],
                row["tweet_id"] or None,
                {name: row[name] for name in payload_fields},
            )
        )
    published = [
        (object_key, key, json.loads(value))
        for object_key, key, value in rows(publish_keyed_json(spark, data_dir))
    ]
    assert len(messages.LINK_FIELDS) == 7 and sorted(published) == sorted(expected)


@pytest.mark.parametrize("size", [0, 240])
def test_stream_publishes_exactly_once_and_in_order_across_runs(spark, tmp_path, size):
    sorted_records = sorted(
        make_edge_case_tables()["raw_tweets"][:size],
        key=lambda row: (row["stored_at"], row["object_key"]),
    )
    data_dir = write_extracts(tmp_path, raw_tweets=sorted_records[::-1])
    published_df = stream_publish_tweets(spark, data_dir)
    assert_rows(
        published_df.select("object_key", "msg_key", "msg_value"),
        publish_keyed_json(spark, data_dir),
    )
    expected = [
        (offset, row["object_key"], 1 + (row["folder_date"] >= date(2024, 1, 12)))
        for offset, row in enumerate(sorted_records)
    ]
    assert_rows(published_df.select("msg_offset", "object_key", "run"), expected)


def test_equal_keys_share_partition_and_null_keys_are_distributed(spark):
    records_df = make_dataframe(
        spark,
        [record(f"k{n}", f"t{n % 20}" if n % 3 else None) for n in range(120)],
        schemas.RECORD,
    )
    assignments = rows(
        messages.encode(records_df).select("key", "partition").distinct()
    )
    assert sorted(partition for key, partition in assignments if key is None) == [
        0,
        1,
        2,
    ]
    assert len([key for key, _ in assignments if key]) == 20


def test_messages_are_partitioned_by_local_event_date(spark):
    message_rows = [
        make_message(0, make_nested_tweet("t", created_at="2024-01-13T23:30:00-05:00")),
        make_message(1, make_nested_tweet(None, created_at=1705312800)),
        make_message(
            2, {"created_at": "2024-01-14", "user": {"tweet_id": "nested"}}, partition=4
        ),
    ]
    classified_df = messages.classify_messages(create_messages_df(spark, *message_rows))
    assert rows(
        messages.route_to_bronze(classified_df).select(
            "folder_date", "folder_hour", "record_id"
        )
    ) == [
        (date(2024, 1, 13), 12, "t"),
        (DAY, 12, None),
        (date(2024, 1, 14), 12, "message-4-2"),
    ]
    assert rows(
        messages.route_to_bronze(classified_df, "event").select("folder_hour")
    ) == [(23,), (12,), (0,)]


def test_backfill_rerun_appends_only_new_messages(spark, lake):
    first_batch = [
        make_message(0, make_nested_tweet("a")),
        make_message(1, make_nested_tweet("a")),
        make_message(2, "oops"),
    ]
    landing.backfill(create_messages_df(spark, *first_batch), lake)
    landing.backfill(
        create_messages_df(
            spark,
            *first_batch,
            make_message(3, make_nested_tweet("a")),
            make_message(4, "oops"),
        ),
        lake,
    )
    assert_rows(lake.landed.read(spark).select("msg_offset"), [(0,), (1,), (3,)])
    assert_rows(
        lake.rejected_messages.read(spark).select("msg_offset", "reason"),
        [(2, "malformed"), (4, "malformed")],
    )


def test_consumer_group_resumes_from_committed_offsets(spark, lake, workspace):
    commits_df = make_dataframe(
        spark,
        [
            make_commit(1, "g", 0, 9),
            make_commit(2, "g", 0, 1),
            make_commit(3, "other", 1, 9),
        ],
        schemas.COMMIT,
    )
    message_rows = [
        make_message(0, make_nested_tweet("read")),
        make_message(1, make_nested_tweet("a")),
        make_message(5, make_nested_tweet("b"), partition=1),
    ]
    assert_rows(
        landing.resume_consumer_group(
            create_messages_df(spark, *message_rows), commits_df, "g", lake, workspace
        ),
        [(0, 1, 2), (1, None, 6)],
    )
    extended_log_df = create_messages_df(
        spark, *message_rows, make_message(7, make_nested_tweet("c"))
    )
    assert_rows(
        landing.resume_consumer_group(
            extended_log_df, commits_df, "g", lake, workspace
        ),
        [(0, 2, 8), (1, 6, 6)],
    )
    assert_rows(lake.landed.read(spark).select("record_id"), [("a",), ("b",), ("c",)])


def test_compaction_is_idempotent(spark, lake, objects):
    landing.compact(spark, objects, lake, keep_origin=True)
    landing.compact(spark, objects, lake, DAY, keep_origin=True)
    metadata_columns = schemas.DOCUMENT.names[:4]
    valid_df = objects.read(spark).filter("object_key <> 'cut'")
    assert_rows(
        lake.compacted.read(spark).select(metadata_columns),
        valid_df.select(metadata_columns),
    )
    assert_rows(
        lake.corrupt_files.read(spark), objects.read(spark).filter("object_key = 'cut'")
    )


def test_bronze_table_keeps_incomplete_and_duplicate_tweets(spark, lake, objects):
    landing.build_bronze_table(spark, objects, lake)
    landing.build_bronze_table(spark, objects, lake, DAY)
    expected = [
        ("a", 2, from_noon()),
        ("a", 2, from_noon(minutes=1)),
        (None, 7, from_noon()),
        ("c", 2, from_noon(days=1)),
    ]
    assert_rows(
        lake.bronze_tweets.read(spark).select("tweet_id", "like_count", "ingested_at"),
        expected,
    )


@pytest.mark.parametrize("size", [0, 3, 9])
def test_bronze_sample_returns_up_to_five_distinct_rows(spark, tmp_path, size):
    tweets = [make_tweet(f"t{n}", text=None, hashtags=[str(n)]) for n in range(size)]
    data_dir = write_extracts(tmp_path, bronze_tweets=tweets)
    sample = rows(bronze_sample_rows(spark, data_dir))
    assert len({row[0] for row in sample}) == len(sample) == min(size, 5)
    assert all(row == (row[0], None, from_noon(), [row[0][1:]]) for row in sample)
