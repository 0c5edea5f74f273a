"""Test sketch-based estimates against exact results."""

import random
from bisect import bisect_left, bisect_right

import pytest

from chirplake.operators import sketches
from chirplake.plans import estimates, sql_parts
from tests.awkward import make_edge_case_tables
from tests.builders import from_noon, make_tweet, write_extracts
from tests.compare import rows, fetch_sql_rows


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    """Write the edge-case rows plus enough distinct users, values and hashtags to force every sketch to approximate."""
    rng = random.Random(5)
    random_tweets = [
        make_tweet(
            f"m{n}",
            user_id=f"u{rng.randrange(40_000)}",
            created_at=from_noon(days=rng.choice([0, 1, 6, 7, 8])),
            like_count=int(rng.paretovariate(0.7) * 100),
            hashtags=[f"#rare{n}", f"#zipf{int(rng.paretovariate(0.4))}"],
        )
        for n in range(60_000)
    ]
    null_user_tweets = [make_tweet("nobody", user_id=None, region="empty")]
    silver = make_edge_case_tables()["silver_tweets"] + random_tweets + null_user_tweets
    return write_extracts(tmp_path_factory.mktemp("crowd"), silver_tweets=silver)


def test_daily_and_weekly_user_estimates_are_within_five_percent(spark, crowd):
    exact = fetch_sql_rows(
        crowd,
        """WITH days AS (SELECT DISTINCT created_at::DATE AS day, region FROM silver_tweets)
           SELECT day, d.region, count(*) FILTER (created_at::DATE = day),
                  count(DISTINCT user_id) FILTER (created_at::DATE = day), count(DISTINCT user_id)
           FROM days d JOIN silver_tweets t
             ON t.region IS NOT DISTINCT FROM d.region AND created_at::DATE BETWEEN day - 6 AND day
           GROUP BY ALL""",
    )
    result = {
        row[:2]: row[2:]
        for row in rows(estimates.approx_unique_users_rollup(spark, crowd))
    }
    assert result.keys() == {row[:2] for row in exact}
    for day, region, tweet_count, *user_counts in exact:
        assert result[day, region][0] == tweet_count
        assert result[day, region][1:] == pytest.approx(user_counts, rel=0.05)


def test_user_sketch_size_is_capped_at_one_byte_per_register(spark):
    def get_sketch_size(user_count):
        return len(
            spark.range(user_count)
            .selectExpr("string(id) AS user_id")
            .agg(sketches.user_sketch())
            .first()[0]
        )

    assert (
        get_sketch_size(50_000)
        == get_sketch_size(500_000)
        < 2**sketches.USER_SKETCH_BITS + 100
    )


def test_percentiles_are_input_values_within_rank_tolerance(spark, crowd):
    exact = fetch_sql_rows(
        crowd,
        f"""SELECT language, {sql_parts.INFLUENCE}, list_sort(list({sql_parts.ENGAGEMENT}))
            FROM silver_tweets WHERE {sql_parts.ENGAGEMENT} IS NOT NULL GROUP BY ALL""",
    )
    result = {
        row[:2]: row[2:]
        for row in rows(estimates.approx_engagement_percentiles(spark, crowd))
    }
    assert result.keys() == {row[:2] for row in exact}
    for language, influence_level, values in exact:
        row_count, *quantiles = result[language, influence_level]
        assert row_count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = row_count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * row_count
                <= max_rank + tolerance
            )


def test_finds_all_heavy_hitter_hashtags_within_error_bound(spark, crowd):
    exact_counts = dict(
        fetch_sql_rows(
            crowd,
            f"SELECT hashtag, count(*) FROM {sql_parts.explode_hashtags()} WHERE hashtag NOT NULL GROUP BY 1",
        )
    )
    total = sum(exact_counts.values())
    result = rows(estimates.approx_heavy_hashtags(spark, crowd))
    assert (
        {tag for tag, _, _ in result}
        >= {tag for tag in exact_counts if exact_counts[tag] >= 0.005 * total}
        != set()
    )
    for tag, estimate, reported_total in result:
        assert (
            reported_total == total
            and exact_counts[tag] >= 0.004 * total
            and abs(estimate - exact_counts[tag]) <= 0.001 * total
        )


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_unique_users_rollup,
        estimates.approx_engagement_percentiles,
        estimates.approx_heavy_hashtags,
    ],
)
def test_empty_input_returns_no_estimates(spark, tmp_path, query):
    assert query(spark, write_extracts(tmp_path)).isEmpty()


def test_low_frequency_threshold_returns_all_matching_hashtags_or_raises(spark):
    tweets = spark.range(10_000).selectExpr("array(string(id % 5000)) AS hashtags")
    assert sketches.find_frequent_hashtags(tweets, share=0.0001).count() == 5_000
    with pytest.raises(ValueError, match="exactly"):
        sketches.find_frequent_hashtags(tweets, share=1e-6)
