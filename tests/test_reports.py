"""Reports against rows that were worked out by hand. The broken files are made up for the tests."""

from datetime import timedelta

from chirplake import schemas
from chirplake.operators import charts, monitoring
from chirplake.operators.positions import OFFSET_BLOCK_BITS, compute_consumer_lag
from tests.builders import (
    DAY,
    NOON,
    from_noon,
    make_commit,
    make_document,
    make_dataframe,
    make_message,
    make_nested_tweet,
    make_tweet,
)
from tests.compare import assert_rows

NEXT_DAY = DAY + timedelta(days=1)
OFFSET_BLOCK_SIZE = 2**OFFSET_BLOCK_BITS


def test_consumer_group_lag(spark, workspace):
    offsets = [5, 9, OFFSET_BLOCK_SIZE, OFFSET_BLOCK_SIZE + 7, 3 * OFFSET_BLOCK_SIZE]
    messages = [
        make_message(offset, "{}", 0, from_noon(minutes=minute))
        for offset, minute in zip(offsets, [0, 4, 1, 3, 2])
    ]
    messages.append(make_message(0, "{}", 1, from_noon(minutes=9)))
    commits = [
        make_commit(1, "back", 0, 4 * OFFSET_BLOCK_SIZE),
        make_commit(2, "back", 0, 6),
        make_commit(3, "back", 1, 1),
    ]
    commits += [
        make_commit(4, "gap", 0, 2 * OFFSET_BLOCK_SIZE),
        make_commit(5, "edge", 0, OFFSET_BLOCK_SIZE + 7),
        make_commit(6, "elsewhere", 7, 0),
    ]
    lag = compute_consumer_lag(
        make_dataframe(spark, messages, schemas.MESSAGE),
        make_dataframe(spark, commits, schemas.COMMIT),
        workspace,
    )
    assert_rows(
        lag,
        [
            ("back", 0, 6, from_noon(seconds=2), 4, from_noon(minutes=1)),
            ("back", 1, 1, from_noon(seconds=3), 0, None),
            (
                "gap",
                0,
                2 * OFFSET_BLOCK_SIZE,
                from_noon(seconds=4),
                1,
                from_noon(minutes=2),
            ),
            (
                "edge",
                0,
                OFFSET_BLOCK_SIZE + 7,
                from_noon(seconds=5),
                2,
                from_noon(minutes=2),
            ),
            ("elsewhere", 0, None, None, 5, NOON),
            *(
                (group, 1, None, None, 1, from_noon(minutes=9))
                for group in ("gap", "edge", "elsewhere")
            ),
        ],
    )


def test_throughput_reports_peaks_and_zero_fills_empty_hours(spark):
    tweets = [
        make_tweet("t", created_at=timestamp)
        for timestamp in (
            NOON,
            from_noon(seconds=59),
            from_noon(minutes=1),
            from_noon(hours=2),
        )
    ]
    result = monitoring.compute_throughput(
        {"log": make_dataframe(spark, tweets).select("created_at")}
    )
    expected_by_hour = {0: (3, 3 / 3600, 2), 2: (1, 1 / 3600, 1)}
    assert_rows(
        result,
        [
            ("log", from_noon(hours=hour), *expected_by_hour.get(hour, (0, 0.0, 0)))
            for hour in range(-12, 12)
        ],
    )


def test_reconciliation_assigns_status_per_tweet(spark):
    bronze = [
        make_tweet("both"),
        make_tweet("both", ingested_at=from_noon(hours=-1)),
        make_tweet("waiting", text=None),
        make_tweet("waiting"),
    ]
    bronze += [make_tweet("broken", created_at=None), make_tweet(None)]
    result = monitoring.reconcile_layers(
        make_dataframe(spark, bronze, schemas.BRONZE),
        make_dataframe(spark, [make_tweet("both"), make_tweet("orphan")]),
    )
    assert_rows(
        result,
        [
            ("both", "loaded", 2, 1, from_noon(hours=-1), from_noon(hours=1)),
            ("waiting", "pending", 2, 0, NOON, None),
            ("broken", "invalid", 1, 0, NOON, None),
            ("orphan", "no_source", 0, 1, None, from_noon(hours=1)),
        ],
    )


def test_funnel_accounts_for_every_file(spark):
    bodies = [
        make_nested_tweet("a"),
        make_nested_tweet("a"),
        make_nested_tweet("b"),
        make_nested_tweet("b", text=None),
        make_nested_tweet("c", created_at="soon"),
        "{",
        "[]",
        make_nested_tweet("a"),
    ]
    files = [
        *(make_document(str(n), body) for n, body in enumerate(bodies)),
        make_document("next", make_nested_tweet("a"), from_noon(days=1)),
    ]
    result = monitoring.compute_run_funnel(
        make_dataframe(spark, files, schemas.DOCUMENT)
    )
    assert_rows(result, [(DAY, 8, 2, 2, 2, 2, 0.5), (NEXT_DAY, 1, 0, 0, 0, 1, 0.0)])


def test_storage_growth_counts_bytes(spark):
    files = [
        make_document("1", "éé"),
        make_document("2", "abcdef"),
        make_document("3", "12345", from_noon(days=1)),
    ]
    result = monitoring.compute_storage_growth(
        make_dataframe(spark, files, schemas.DOCUMENT)
    )
    assert_rows(result, [(DAY, 2, 10, 6, 10, None), (NEXT_DAY, 1, 5, 5, 15, 0.5)])


def test_missing_value_counts_distinguish_null_from_empty(spark):
    bronze = [
        make_tweet("a", text="", hashtags=[]),
        make_tweet("b", text=None, hashtags=[None]),
    ]
    bronze += [make_tweet("c", text=" "), make_tweet("d")]
    bronze_df = make_dataframe(spark, bronze, schemas.BRONZE).select(
        "partition_date", "text", "hashtags", "like_count"
    )
    expected = [
        (DAY, "text", 4, 1, 1, 0.5),
        (DAY, "hashtags", 4, 2, 1, 0.75),
        (DAY, "like_count", 4, 0, 0, 0.0),
    ]
    assert_rows(monitoring.count_missing_values(bronze_df, "partition_date"), expected)


def test_rising_hashtags_compare_against_previous_calendar_day(spark):
    hashtags_by_day = {
        0: ["#a", "#a", "#b", None],
        1: ["#a"] * 3 + ["#b"] + ["#c"] * 2,
        3: ["#a"],
    }
    tweets = make_dataframe(
        spark,
        [
            make_tweet("t", created_at=from_noon(days=day), hashtags=tags)
            for day, tags in hashtags_by_day.items()
        ],
    )
    assert_rows(
        charts.get_rising_hashtags(tweets),
        [
            (DAY, "#a", 2, 0, 2, None, 1),
            (DAY, "#b", 1, 0, 1, None, 2),
            (NEXT_DAY, "#c", 2, 0, 2, None, 1),
            (NEXT_DAY, "#a", 3, 2, 1, 0.5, 2),
            (DAY + timedelta(days=3), "#a", 1, 0, 1, None, 1),
        ],
    )


def test_totals_weight_tweets_equally(spark):
    data = [
        ("US", "ann", 0.9),
        ("US", "ann", 0.3),
        ("US", "bo", None),
        (None, "ann", -0.6),
    ]
    tweets = [
        make_tweet(
            "t", region=region, language="en", user_id=user_id, sentiment_score=score
        )
        for region, user_id, score in data
    ]
    assert_rows(
        charts.compute_weighted_totals(make_dataframe(spark, tweets)),
        [
            ("region_language", "US", "en", 3, 0.75, 2, 0.6),
            ("region_language", None, "en", 1, 0.25, 1, -0.6),
            ("region", "US", None, 3, 0.75, 2, 0.6),
            ("region", None, None, 1, 0.25, 1, -0.6),
            ("language", None, "en", 4, 1.0, 2, 0.2),
            ("all", None, None, 4, 1.0, 2, 0.2),
        ],
    )


def test_dashboard_extracts_contain_five_charts_per_processing_date(spark):
    tweets = [
        make_tweet(
            "a",
            region="US",
            hashtags=["#b", "#b", "#c"],
            sentiment_score=0.5,
            created_at=from_noon(hours=-3),
        ),
        make_tweet("b", region="US", hashtags=["#a"], tweet_type="reply"),
    ]
    counts = [
        ("hour", "09", 1),
        ("hour", "12", 1),
        ("region", "US", 2),
        ("type", None, 1),
        ("type", "reply", 1),
    ]
    counts += [
        ("sentiment", "positive", 1),
        ("sentiment", "neutral", 1),
        ("hashtag", "#b", 2),
        ("hashtag", "#a", 1),
    ]
    assert_rows(
        charts.build_dashboard_extracts(make_dataframe(spark, tweets), hashtags=2),
        [(DAY, *count) for count in counts],
    )
