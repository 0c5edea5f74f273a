"""End-to-end tests for CLI commands, chained in typical workflows."""

import pytest

from chirplake.cli import main
from chirplake.jobs import gold, reports
from chirplake.sources.lake import Lake
from chirplake.sources.topics import Outbox
from chirplake.streaming.scoring import scored_table
from tests.builders import (
    DAY,
    NOON,
    make_commit,
    make_message,
    make_nested_tweet,
    record,
    make_tweet,
    write_extracts,
)
from tests.compare import assert_gold_is_current, assert_rows

REPLY_TO_ANN = {"reply_to_tweet_id": "a", "reply_to_user": {"user_id": "ann"}}


@pytest.fixture(scope="module")
def extracts(tmp_path_factory):
    # The non-JSON message is synthetic test data.
    payloads = [
        make_nested_tweet(
            "a",
            hashtags=["#x"],
            user={"user_id": "ann"},
            text="happy",
            sentiment_score=0.9,
        ),
        make_nested_tweet("a"),
        make_nested_tweet(
            "b",
            hashtags=["#x"],
            user={"user_id": "bo"},
            text="awful",
            sentiment_score=-0.9,
            **REPLY_TO_ANN,
        ),
        make_nested_tweet("c", text=None),
        "oops",
    ]
    return write_extracts(
        tmp_path_factory.mktemp("extracts"),
        topic_messages=[
            make_message(offset, payload) for offset, payload in enumerate(payloads)
        ],
        offset_commits=[make_commit(1, "g", 0, 2)],
        raw_tweets=[record("k", "a")],
        silver_tweets=[make_tweet("a")],
    )


@pytest.fixture(scope="module")
def loaded(spark, extracts, tmp_path_factory):
    """Return the root path of a lake populated from the message log."""
    root = tmp_path_factory.mktemp("lake")
    run(
        f"land --lake {root} --log-files {extracts}/topic_messages.parquet --progress {root}/progress"
    )
    run(f"run --lake {root} --date {DAY}")
    run(f"tabulate --lake {root}")
    return str(root)


def run(command_line):
    main(command_line.split())


def read_hashtag_counts(spark, lake):
    return (
        gold.POPULAR_HASHTAGS.table(lake)
        .read(spark)
        .select("hour", "hashtag", "tweet_count")
    )


def test_landing_and_daily_run_populate_gold(spark, loaded):
    assert_rows(read_hashtag_counts(spark, Lake.under(loaded)), [(NOON, "#x", 2)])


def test_stream_command_matches_batch_gold(spark, extracts, loaded, tmp_path):
    run(
        f"stream --lake {tmp_path} --log-files {extracts}/topic_messages.parquet --progress {tmp_path}/progress"
    )
    assert_gold_is_current(
        Lake.under(loaded).silver_tweets.read(spark),
        Lake.under(str(tmp_path)),
        gold.FULL_TABLES,
    )


def test_clean_command_matches_batch_gold(spark, loaded, tmp_path):
    run(
        f"clean --lake {tmp_path} --bronze {loaded}/bronze --progress {tmp_path}/progress --tables core"
    )
    assert_gold_is_current(
        Lake.under(loaded).silver_tweets.read(spark),
        Lake.under(str(tmp_path)),
        gold.CORE_TABLES,
    )


def test_upsert_and_rebuild_count_latest_versions(spark, loaded, tmp_path):
    run(f"upsert --lake {tmp_path} --bronze {loaded}/bronze")
    run(f"aggregate --lake {tmp_path}")
    assert_rows(
        read_hashtag_counts(spark, Lake.under(str(tmp_path))), [(NOON, "#x", 1)]
    )


def test_load_version_and_maintain_run_on_same_lake(spark, extracts, tmp_path):
    run(
        f"load --lake {tmp_path} --log-files {extracts}/topic_messages.parquet --tables none"
    )
    run(f"version 0 --lake {tmp_path} --output {tmp_path}/first")
    run(f"maintain --lake {tmp_path} --tables none")
    lake = Lake.under(str(tmp_path))
    assert_rows(
        spark.read.parquet(f"{tmp_path}/first").drop("version"),
        lake.silver_tweets.read(spark),
    )
    assert (
        lake.silver_tweets.read(spark).count() == 2
        and lake.landed.read(spark).isEmpty()
    )


def test_relayed_records_are_published_once(spark, extracts, tmp_path):
    for _ in range(2):
        run(
            f"relay {extracts}/raw_tweets.parquet --outbox {tmp_path}/outbox --progress {tmp_path}/progress"
        )
    assert_rows(
        Outbox(f"{tmp_path}/outbox").read(spark).select("key", "offset"), [(b"a", 0)]
    )


def test_rejects_command_is_idempotent(spark, loaded):
    for _ in range(2):
        run(f"rejects --lake {loaded} --date {DAY}")
    rejected_df = (
        Lake.under(loaded).rejected_records.read(spark).select("tweet_id", "reason")
    )
    assert_rows(rejected_df, [("a", "duplicate"), ("c", "missing_text")])


def test_follow_command_matches_batch_gold(spark, loaded, tmp_path):
    run(
        f"follow --lake {tmp_path} --silver {loaded}/silver --progress {tmp_path}/progress --lateness 48"
    )
    assert_gold_is_current(
        Lake.under(loaded).silver_tweets.read(spark),
        Lake.under(str(tmp_path)),
        gold.FULL_TABLES,
    )


@pytest.mark.parametrize(
    ("command", "landed"),
    [("backfill", 4), ("resume --group g --commits {}/offset_commits.parquet", 2)],
)
def test_batch_landing(spark, extracts, tmp_path, command, landed):
    run(
        f"{command.format(extracts)} --lake {tmp_path} --log-files {extracts}/topic_messages.parquet"
    )
    assert Lake.under(str(tmp_path)).landed.read(spark).count() == landed


def test_maintenance_commands_preserve_valid_data(spark, loaded, capsys):
    for command in ("compact", "repair", f"expire --today {DAY}"):
        run(f"{command} --lake {loaded}")
    lake = Lake.under(loaded)
    assert_rows(lake.compacted.read(spark), lake.landed.read(spark))
    assert (
        lake.silver_tweets.read(spark).count() == 2
        and loaded not in capsys.readouterr().out
    )


@pytest.mark.parametrize("report", reports.REPORTS)
def test_reports_read_stored_layers(spark, loaded, tmp_path, report):
    run(f"report {report} --lake {loaded} --output {tmp_path}/report")
    expected = {
        "drift": 13,
        "throughput": 72,
        "missing": 36,
        "reconciliation": 3,
        "totals": 4,
        "cascades": 0,
    }
    expected |= dict.fromkeys(
        ["users", "top_tweets", "influence", "groups", "revisions"], 2
    ) | {"too_old": 0}
    assert spark.read.parquet(f"{tmp_path}/report").count() == expected.get(report, 1)


def test_charts_and_sql_commands_print_results(loaded, capsys):
    run(f"charts --lake {loaded} --now {NOON.isoformat()}")
    assert "|#x     |2 " in capsys.readouterr().out
    main(
        [
            "sql",
            "--lake",
            loaded,
            "--prefix",
            "cli_",
            "SELECT sum(text_length) AS n FROM cli_bronze.tweets_view",
        ]
    )
    assert "| 15|" in capsys.readouterr().out


def test_publish_export_and_query_write_their_output(spark, extracts, loaded, tmp_path):
    (tmp_path / "secret").write_text("made up for the test\n")
    run(f"publish {extracts}/raw_tweets.parquet --outbox {tmp_path}/outbox")
    run(f"export {tmp_path}/export --lake {loaded} --secret-file {tmp_path}/secret")
    run(f"query sentiment_distribution {extracts} --output {tmp_path}/result")
    assert Outbox(f"{tmp_path}/outbox").read(spark).first().key == b"a"
    assert spark.read.parquet(f"{tmp_path}/export").count() == 2
    assert_rows(spark.read.parquet(f"{tmp_path}/result"), [("neutral", 1)])


def test_trained_model_scores_message_log(spark, extracts, loaded, tmp_path):
    run(f"learn sentiment {tmp_path}/learned --lake {loaded}")
    stream_args = (
        f"--log-files {extracts}/topic_messages.parquet --progress {tmp_path}/progress"
    )
    for _ in range(2):
        run(f"score {tmp_path}/learned --lake {tmp_path} {stream_args}")
    scored_df = scored_table(Lake.under(str(tmp_path))).read(spark).drop("created_at")
    assert_rows(
        scored_df,
        [
            ("a", "positive", "positive"),
            ("a", None, "neutral"),
            ("b", "negative", "negative"),
        ],
    )


def test_unknown_query_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        run("query no_such_query somewhere")
    assert "invalid choice" in capsys.readouterr().err
