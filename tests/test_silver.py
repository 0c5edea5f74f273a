from datetime import timedelta

import pytest

from chirplake import schemas
from chirplake.functions.measures import with_derived_columns
from chirplake.jobs import silver
from chirplake.operators import cleaning, history
from chirplake.plans import sql_parts
from chirplake.plans.silver import SECRET_SETTING, silver_pseudonymised_export
from chirplake.sources.extracts import read_extract
from chirplake.workspace import Workspace
from tests.awkward import make_edge_case_tables
from tests.builders import (
    DAY,
    NOON,
    from_noon,
    list_data_files,
    make_dataframe,
    record,
    corrupt_data_files,
    make_tweet,
    write_extracts,
)
from tests.compare import (
    assert_rows,
    assert_same_rows,
    physical_plan,
    rows,
    fetch_sql_rows,
)

LATER = from_noon(days=2)


def records(spark, *raw_records):
    return make_dataframe(spark, list(raw_records), schemas.RECORD)


def write_silver_tweets(spark, lake, *tweets):
    lake.silver_tweets.overwrite(
        with_derived_columns(make_dataframe(spark, list(tweets)))
    )
    return lake.silver_tweets


def test_load_keeps_first_valid_record_per_tweet(spark, lake):
    raw_df = records(
        spark,
        record("broken", "t", from_noon(hours=-1), created_at="soon"),
        record("z", "t", text="same time, later key"),
        record(
            "m",
            "t",
            text="",
            user={"user_id": "u", "location": "here"},
            quoted_user={"user_id": "q"},
        ),
        record("a", "t", from_noon(seconds=1), text="later"),
        record("anonymous", None),
    )
    assert silver.load(
        raw_df, lake.silver_tweets, "replace", LATER
    ) == silver.LoadReport(rows_read=5, rows_written=1)
    loaded_df = lake.silver_tweets.read(spark)
    assert loaded_df.schema == schemas.SILVER
    result = loaded_df.select(
        "text", "user_location", "quoted_user_id", "total_engagement", "processing_date"
    )
    assert rows(result) == [("", "here", "q", 10, LATER.date())]


def test_partial_deduplication_runs_before_shuffle(spark, supplied):
    plan = physical_plan(
        cleaning.deduplicate_keep_first(
            cleaning.flatten(read_extract(spark, supplied, "raw_tweets"))
        )
    )
    assert plan.count(") Exchange") == 1 and plan.index("1, Partial") < plan.index(
        ") Exchange"
    )


@pytest.mark.parametrize(
    ("mode", "expected"), [("merge", "abc"), ("append", "abbbcc"), ("replace", "bc")]
)
def test_load_modes_when_run_twice(spark, lake, mode, expected):
    table = write_silver_tweets(
        spark, lake, make_tweet("a", processed_at=LATER), make_tweet("b")
    )
    for _ in range(2):
        silver.load(
            records(spark, record("1", "b"), record("2", "c")), table, mode, LATER
        )
    assert_rows(table.read(spark).select("tweet_id"), list(zip(expected)))


def test_load_rejects_unknown_mode(spark, lake):
    with pytest.raises(ValueError, match="mode"):
        silver.load(records(spark), lake.silver_tweets, "upsert")


def test_upsert_updates_only_counters_and_is_idempotent(spark, lake, workspace):
    table = write_silver_tweets(
        spark,
        lake,
        make_tweet("changed"),
        make_tweet("nulled"),
        make_tweet("same", processed_at=from_noon(days=1)),
    )
    unchanged_files = list_data_files(table.date_folders.of(DAY + timedelta(days=1)))
    source_df = records(
        spark,
        record("1", "changed", like_count=99),
        record("2", "changed", like_count=0, text="edited"),
        record("3", "nulled", like_count=None),
        record("4", "same"),
        record("5", "new", text="first"),
    )
    actions = silver.upsert_counters(source_df, table, workspace, LATER)
    assert_rows(
        actions, [("changed", "updated"), ("nulled", "updated"), ("new", "inserted")]
    )
    expected = [
        ("changed", "hello", 8),
        ("nulled", "hello", None),
        ("same", "hello", 10),
        ("new", "first", 10),
    ]
    assert_rows(
        table.read(spark).select("tweet_id", "text", "total_engagement"), expected
    )

    files_before_rerun = list_data_files(table.path)
    assert silver.upsert_counters(source_df, table, workspace, LATER).isEmpty()
    assert unchanged_files < files_before_rerun == list_data_files(table.path)


def test_upsert_adds_no_rows_when_target_has_duplicates(spark, lake, workspace):
    table = write_silver_tweets(
        spark,
        lake,
        *(
            make_tweet("t", processed_at=from_noon(hours=hour), like_count=hour)
            for hour in (1, 2, 30)
        ),
    )
    actions = silver.upsert_counters(
        records(spark, record("1", "t", like_count=1)), table, workspace, LATER
    )
    assert_rows(actions, [("t", "updated")])
    assert_rows(table.read(spark).select("like_count"), [(1,)] * 3)


def test_remove_duplicates_keeps_earliest_row_for_hot_key(
    spark, lake, workspace, as_if_large
):
    duplicates = [
        make_tweet(
            "hot",
            processed_at=from_noon(days=1, minutes=n),
            like_count=None if n else 92,
        )
        for n in range(30)
    ]
    table = write_silver_tweets(
        spark, lake, make_tweet("hot", text="first"), make_tweet("single"), *duplicates
    )
    assert rows(silver.remove_duplicates(spark, table, workspace)) == [
        (DAY + timedelta(days=1), 30, 100)
    ]
    assert_rows(
        table.read(spark).select("tweet_id", "text"),
        [("hot", "first"), ("single", "hello")],
    )
    assert silver.remove_duplicates(spark, table, workspace).isEmpty()


def test_dropped_and_retained_records_reconcile_with_input(
    spark, workspace, as_if_large
):
    raw_df = records(spark, *make_edge_case_tables()["raw_tweets"])
    deduplicated_df = cleaning.deduplicate_keep_first(cleaning.flatten(raw_df)).select(
        "object_key"
    )
    assert_rows(
        cleaning.find_dropped_records(raw_df, workspace)
        .select("object_key")
        .union(deduplicated_df),
        raw_df.select("object_key"),
    )


def test_time_travel_by_version_or_timestamp(spark):
    df = make_dataframe(
        spark,
        [
            make_tweet(tweet_id, processed_at=from_noon(microseconds=n))
            for n, tweet_id in enumerate("aba")
        ],
    )
    assert_rows(history.as_of_version(df, 1).select("tweet_id"), [("a",), ("b",)])
    assert_rows(history.as_of_time(df, NOON).select("tweet_id"), [("a",)])
    with pytest.raises(ValueError, match="no version 3"):
        history.as_of_version(df, 3)


def test_time_travel_prunes_later_partitions(spark, lake):
    df = write_silver_tweets(
        spark, lake, make_tweet("a"), make_tweet("b", processed_at=LATER)
    ).read(spark)
    assert_rows(
        history.as_of_version(df, 9, or_latest=True).select("version", "tweet_id"),
        [(1, "a"), (1, "b")],
    )
    snapshots = [
        history.as_of_time(df, from_noon(days=1)),
        history.as_of_version(df, 0),
    ]
    corrupt_data_files(lake.silver_tweets.date_folders.of(LATER.date()))
    assert [rows(snapshot.select("tweet_id")) for snapshot in snapshots] == [
        [("a",)]
    ] * 2


@pytest.mark.parametrize("ranges", [1, 3, 12])
def test_revision_history_is_correct_for_any_partition_count(spark, ranges):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", ranges)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    states = (
        [{}] * 7
        + [{"like_count": None, "hashtags": []}]
        + [{}] * 9
        + [{"text": "Hello"}] * 4
    )
    tweets = [
        make_tweet("hot", processed_at=from_noon(minutes=n), **state)
        for n, state in enumerate(states)
    ]
    result = history.build_revision_history(
        make_dataframe(session, [make_tweet("a"), *tweets, make_tweet("z")]),
        Workspace(session, "test"),
    )
    assert_rows(
        result.select(result.columns[:7]),
        [
            *(
                (tweet_id, 1, from_noon(hours=1), None, 1, [], "hello")
                for tweet_id in "az"
            ),
            ("hot", 1, NOON, from_noon(minutes=7), 7, [], "hello"),
            (
                "hot",
                2,
                from_noon(minutes=7),
                from_noon(minutes=8),
                1,
                ["hashtags", "like_count"],
                "hello",
            ),
            (
                "hot",
                3,
                from_noon(minutes=8),
                from_noon(minutes=17),
                9,
                ["hashtags", "like_count"],
                "hello",
            ),
            ("hot", 4, from_noon(minutes=17), None, 4, ["text"], "Hello"),
        ],
    )


def test_revision_history_materialises_only_hot_keys(spark, workspace):
    tweets = [
        make_tweet(f"t{n}", processed_at=from_noon(hours=hour), like_count=hour)
        for n in range(30)
        for hour in (1, 2)
    ]
    tweets += [make_tweet("hot", processed_at=from_noon(minutes=n)) for n in range(15)]
    result = history.build_revision_history(make_dataframe(spark, tweets), workspace)
    materialised_df = spark.read.schema("tweet_id string").parquet(workspace.path("*"))
    assert_rows(materialised_df.distinct(), [("hot",)])
    assert_rows(
        result.groupBy("revision", "copies").count(),
        [(1, 1, 30), (2, 1, 30), (1, 15, 1)],
    )


def test_revision_history_handles_null_ids_exact_duplicates_and_empty_input(
    spark, workspace
):
    tweets = [make_tweet(None), make_tweet(None, processed_at=LATER, text=None)]
    tweets += [
        make_tweet("twice"),
        make_tweet("twice", processed_at=LATER, like_count=None),
    ] * 2
    result = history.build_revision_history(make_dataframe(spark, tweets), workspace)
    assert_rows(
        result.select(result.columns[:6]),
        [
            (None, 1, from_noon(hours=1), LATER, 1, []),
            (None, 2, LATER, None, 1, ["text"]),
            ("twice", 1, from_noon(hours=1), LATER, 2, []),
            ("twice", 2, LATER, None, 2, ["like_count"]),
        ],
    )
    assert history.build_revision_history(
        make_dataframe(spark, []), workspace
    ).isEmpty()


def test_export_reads_secret_from_session_config_and_warns_if_missing(
    spark, tmp_path, caplog
):
    session = spark.newSession()
    data_dir = write_extracts(tmp_path, silver_tweets=[make_tweet("t")])
    session.conf.set(SECRET_SETTING, "made up for the test")
    row_with_secret = silver_pseudonymised_export(session, data_dir).first()
    assert (
        row_with_secret
        == silver_pseudonymised_export(spark, data_dir, "made up for the test").first()
    )
    assert SECRET_SETTING not in caplog.text
    assert (
        silver_pseudonymised_export(spark, data_dir).first() != row_with_secret
        and SECRET_SETTING in caplog.text
    )


def test_export_pseudonyms_are_one_to_one_and_depend_on_secret(spark, tmp_path):
    data_dir = write_extracts(
        tmp_path, silver_tweets=make_edge_case_tables()["silver_tweets"]
    )
    source_sql = f"""SELECT tweet_id, processed_at, created_at, region, language, sentiment_score, {sql_parts.ENGAGEMENT},
                       user_id, original_user_id, reply_to_user_id, quoted_user_id FROM silver_tweets"""
    source_rows = sorted(fetch_sql_rows(data_dir, source_sql))

    def export_and_check_pseudonyms(secret):
        exported_rows = sorted(
            rows(silver_pseudonymised_export(spark, data_dir, secret))
        )
        assert_same_rows(
            [row[:7] for row in exported_rows], [row[:7] for row in source_rows]
        )
        pairs = {
            pair
            for source_row, exported_row in zip(source_rows, exported_rows)
            for pair in zip(source_row[7:], exported_row[7:], strict=True)
        }
        ids, pseudonyms = map(set, zip(*pairs))
        assert (
            (None, None) in pairs
            and len(pairs) == len(ids) == len(pseudonyms)
            and ids & pseudonyms == {None}
        )
        return pseudonyms

    assert export_and_check_pseudonyms(
        "made up for the test"
    ) & export_and_check_pseudonyms("also made up") == {None}


def test_export_fails_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        silver.export_pseudonymised(
            make_dataframe(spark, [make_tweet("t")]),
            str(tmp_path),
            "made up for the test",
        )
