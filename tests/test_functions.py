import hashlib
import hmac
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from chirplake.functions import measures, text, times
from chirplake.functions.masking import pseudonymise
from chirplake.operators import views
from tests.builders import make_dataframe, make_tweet
from tests.compare import rows


def evaluate(spark, column, texts):
    """Evaluate `column` for each of `texts` and return a mapping from input to result."""
    return dict(
        rows(
            make_dataframe(spark, [{"text": value} for value in texts]).select(
                "text", column
            )
        )
    )


def test_parse_timestamp_accepts_only_valid_complete_iso_values(spark):
    expected = {
        "2024-01-15": datetime(2024, 1, 15),
        "2024-02-29 10:15:00": datetime(2024, 2, 29, 10, 15),
        "2024-01-15T10:15:00.5Z": datetime(2024, 1, 15, 10, 15, 0, 500_000),
        "2024-01-14T23:30:00-05:00": datetime(2024, 1, 15, 4, 30),
        "2024-01-15T00:10:00+05:30": datetime(2024, 1, 14, 18, 40),
    }
    invalid = [
        None,
        "",
        "soon",
        "2024",
        "2024-01",
        "2024-1-5",
        " 2024-01-15",
        "2024-01-15\n",
        "14/01/2024 18:05",
    ]
    invalid += [
        "2023-02-29",
        "2024-01-15T24:00:00",
        "2024-01-15T10:15",
        "0000-01-01",
        "9999-12-31T23:00:00-05:00",
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate(spark, times.parse_timestamp(F.col("text")), expected) == expected


def test_parse_local_timestamp_ignores_utc_offset(spark):
    expected = {
        "2024-01-14T23:30:00-05:00": datetime(2024, 1, 14, 23, 30),
        "2024": None,
    }
    assert (
        evaluate(spark, times.parse_local_timestamp(F.col("text")), expected)
        == expected
    )


def test_date_range_filter_includes_full_days_and_excludes_gaps(spark):
    day_bounds = (datetime.min.time(), datetime.max.time())
    timestamps = [
        datetime.combine(date(2024, 1, day), bound)
        for day in range(1, 8)
        for bound in day_bounds
    ]
    tweets_df = make_dataframe(
        spark, [make_tweet("t", created_at=ts) for ts in timestamps]
    ).select("created_at")
    dates = {date(2024, 1, 2), date(2024, 1, 3), date(2024, 1, 6)}
    assert rows(tweets_df.filter(times.date_range_filter("created_at", dates))) == [
        (ts,) for ts in timestamps if ts.date() in dates
    ]
    assert tweets_df.filter(times.date_range_filter("created_at", [])).isEmpty()


@pytest.mark.parametrize(
    ("max_ranges", "passed"),
    [(9, [1, 2, 4, 8]), (2, [1, 2, 3, 4, 8]), (1, range(1, 9))],
)
def test_period_range_filter_excludes_only_largest_gaps(spark, max_ranges, passed):
    timestamps_df = spark.range(10).selectExpr(
        "id", "timestamp_seconds(id * 3600 + 3599) AS at"
    )
    predicate = times.period_range_filter(
        "at", [3600 * hour for hour in (8, 1, 2, 4)], 3600, max_ranges
    )
    assert rows(timestamps_df.filter(predicate).select("id")) == list(zip(passed))


@pytest.mark.parametrize(
    ("field", "label", "expected"),
    [
        (
            "sentiment_score",
            "sentiment_category",
            {
                None: "neutral",
                -0.1001: "negative",
                -0.1: "neutral",
                0.1: "neutral",
                0.1001: "positive",
            },
        ),
        (
            "followers_count",
            "influence_level",
            {
                None: "Low Influence",
                9_999: "Low Influence",
                10_000: "Medium Influence",
                100_000: "High Influence",
            },
        ),
        (
            "like_count",
            "engagement_level",
            {
                None: "Regular",
                100: "Regular",
                101: "Popular",
                1000: "Popular",
                1001: "Viral",
            },
        ),
        ("text", "text_length", {None: None, "": 0, " a ": 3, "\U0001f600e\u0301": 3}),
    ],
)
def test_derived_columns_at_boundary_values(spark, field, label, expected):
    zero_counts = {"retweet_count": 0, "reply_count": 0, "quote_count": 0}
    tweets_df = measures.with_derived_columns(
        make_dataframe(
            spark,
            [make_tweet("t", **zero_counts, **{field: value}) for value in expected],
        )
    )
    assert (
        dict(rows(views.SILVER_TWEETS.register(tweets_df).select(field, label)))
        == expected
    )


@pytest.mark.parametrize(
    "secret", ["made up for the test", "longer than one block, and made up \u00e9" * 3]
)
def test_pseudonymise_matches_hmac_sha256(spark, secret):
    ids = ["", "a", "A", "\u00e9", "e\u0301"]
    expected = {
        value: hmac.new(secret.encode(), value.encode(), hashlib.sha256).hexdigest()
        for value in ids
    }
    assert evaluate(spark, pseudonymise(F.col("text"), secret), [None, *ids]) == {
        None: None,
        **expected,
    }


def test_pseudonymise_requires_secret(spark):
    with pytest.raises(ValueError, match="secret"):
        pseudonymise(F.col("text"), "")


def test_tokenisation_handles_unicode_and_long_text(spark):
    expected = {
        None: [],
        "RT @bo_1: Good\nDAY #tag https://example.org/x \U0001f600": [
            "good",
            "day",
            "\U0001f600",
        ],
        "Мир, 世界": ["мир", "世界"],
        "a " * 20_000 + "end": ["a"] * 20_000 + ["end"],
    }
    assert evaluate(spark, text.words(), expected) == expected
