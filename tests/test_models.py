"""Test model accuracy on held-out tweets and model behaviour on edge cases."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from chirplake.jobs import learning
from chirplake.models import content, segments, sentiment, topics, virality, volume
from chirplake.operators.cleaning import get_first_processed
from chirplake.plans import predictions, sql_parts
from chirplake.schemas import STRING, struct
from chirplake.sources.extracts import read_extract
from tests.builders import SILVER, from_noon, make_dataframe, make_tweet, write_extracts
from tests.compare import assert_rows, rows, fetch_sql_rows

TRAINING_ROWS = f"(FROM {sql_parts.FIRST_ROWS} WHERE created_at < '2024-01-13')"


@pytest.fixture(scope="module")
def largest(data_root):
    return str(data_root / "sf0.1")


def compute_roc_auc(labels, scores):
    positive_scores = scores[labels][:, None]
    negative_scores = scores[~labels]
    return np.mean(
        (positive_scores > negative_scores) + (positive_scores == negative_scores) / 2
    )


def test_sentiment_rmse_beats_mean_baseline(spark, largest):
    scored = predictions.sentiment_model(spark, largest).toPandas()
    [(train_mean,)] = fetch_sql_rows(
        largest, f"SELECT avg(sentiment_score) FROM {TRAINING_ROWS}"
    )
    holdout_ids = fetch_sql_rows(
        largest,
        f"SELECT tweet_id FROM silver_tweets EXCEPT SELECT tweet_id FROM {TRAINING_ROWS}",
    )
    assert (
        sorted(zip(scored.tweet_id)) == sorted(holdout_ids)
        and scored.predicted_score.between(-1, 1).all()
    )
    rmse, baseline_rmse = (
        np.sqrt(((prediction - scored.sentiment_score) ** 2).mean())
        for prediction in (scored.predicted_score, train_mean)
    )
    assert rmse <= 0.6 * baseline_rmse


def test_streaming_sentiment_beats_majority_class_baseline(spark, largest):
    scored = predictions.stream_sentiment_scoring(spark, largest)
    expected_sql = f"""SELECT tweet_id, created_at, CASE WHEN sentiment_score NOT NULL THEN {sql_parts.SENTIMENT} END
                   FROM bronze_tweets WHERE text NOT NULL AND created_at >= '2024-01-13'"""
    assert_rows(
        scored.drop("predicted_category"), fetch_sql_rows(largest, expected_sql)
    )
    labelled = scored.where("actual_category IS NOT NULL").toPandas()
    baseline_accuracy = labelled.actual_category.value_counts(normalize=True).max()
    assert (
        labelled.actual_category == labelled.predicted_category
    ).mean() >= baseline_accuracy + 0.15


def test_sentiment_handles_edge_case_texts(spark, workspace):
    def tokenize(tweets):
        return make_dataframe(spark, tweets).select(
            "sentiment_score", sentiment.terms()
        )

    scores = {
        "good day": 0.9,
        "bad day": -0.9,
        "fine": 0.9,
        "day": 0.0,
        "unscored": None,
    }
    train_df = tokenize(
        [
            make_tweet("t", text=text, sentiment_score=score)
            for text, score in scores.items()
        ]
        * 20
    )
    sentiment.train(train_df, workspace.path("model"))
    texts = ["", None, "unseen", "good fine", "day " * 5_000 + "bad"]
    scored = sentiment.score(
        tokenize([make_tweet("t", text=text) for text in texts]),
        workspace.path("model"),
    )
    assert [row.predicted_score for row in scored.collect()] == pytest.approx(
        [0.4, 0.4, 0.4, 1, -0.8], abs=0.2
    )
    [(tweet_count, rmse, baseline_rmse)] = rows(
        sentiment.quality(sentiment.score(train_df, workspace.path("model")), train_df)
    )
    assert (
        tweet_count == 80
        and rmse < 0.1
        and baseline_rmse == pytest.approx(np.std([0.9, -0.9, 0.9, 0]))
    )


def test_training_without_examples_raises(spark, workspace):
    with pytest.raises(ValueError, match="no examples"):
        learning.train_and_score_sentiment(
            make_dataframe(spark, [make_tweet("t", sentiment_score=None)]),
            workspace.root,
            from_noon(days=1),
        )


def test_content_classifier_meets_accuracy_threshold(spark, largest):
    classified = predictions.content_classifier(spark, largest).toPandas()
    labelled = classified.dropna(subset="topic")
    assert classified.tweet_id.is_unique and set(classified.predicted_topic) <= set(
        labelled.topic
    )
    assert (labelled.topic == labelled.predicted_topic).mean() >= 0.55


def test_every_tweet_gets_a_known_content_class(spark, workspace):
    def tokenize(tweets):
        return make_dataframe(spark, tweets, struct(SILVER, topic=STRING)).select(
            "topic", content.terms()
        )

    train_tweets = [make_tweet("t", text="goal", topic="sport")] * 3 + [
        make_tweet("t", text="", hashtags=["#Vote", None], topic="news")
    ]
    content.train(tokenize(train_tweets), workspace.path("model"))
    holdout_tweets = [
        make_tweet("a", text="GOAL!", topic="sport"),
        make_tweet("b", text=None, language="xx", topic="news"),
        make_tweet("c"),
    ]
    classified = content.classify(tokenize(holdout_tweets), workspace.path("model"))
    assert rows(classified.select("predicted_topic")) == [("sport",)] * 3
    assert rows(content.evaluate(classified)) == [(2, 0.5)]


def test_virality_model_meets_auc_threshold(spark, largest):
    predicted = predictions.viral_prediction(spark, largest)
    assert (
        predicted.where("viral_probability BETWEEN 0 AND 1").count()
        == predicted.count()
    )
    labelled = predicted.dropna().toPandas()
    auc = compute_roc_auc(
        labelled.viral.to_numpy(bool), labelled.viral_probability.to_numpy()
    )
    assert auc >= 0.8 and virality.quality(predicted).first().auc == pytest.approx(
        auc, abs=0.005
    )


def test_virality_features_have_no_target_leakage_or_nulls(spark):
    outcomes = {
        "like_count": 9_999,
        "retweet_count": None,
        "engagement_score": 100,
        "reach_estimate": 10**9,
    }
    [(baseline_features,), (viral_features,)] = rows(
        make_dataframe(spark, [{}, make_tweet("t", **outcomes)]).select(
            virality.feature_array()
        )
    )
    assert baseline_features == viral_features and None not in baseline_features


def test_forecast_beats_mean_baseline(spark, largest):
    predicted = predictions.hourly_volume_forecast(spark, largest).toPandas()
    baseline_sql = f"""SELECT region, count(*) / 360 FROM {sql_parts.FIRST_ROWS}
                WHERE region NOT NULL AND created_at::DATE BETWEEN '2024-01-01' AND '2024-01-15' GROUP BY 1"""
    baseline_by_region = dict(fetch_sql_rows(largest, baseline_sql))
    assert (
        Counter(predicted.region) == dict.fromkeys(baseline_by_region, 24)
        and (predicted.predicted_tweets >= 0).all()
    )
    absolute_error = (predicted.predicted_tweets - predicted.actual_tweets).abs().sum()
    assert (
        absolute_error
        <= 0.8
        * (predicted.region.map(baseline_by_region) - predicted.actual_tweets)
        .abs()
        .sum()
    )


def test_forecast_extrapolates_constant_volume_regardless_of_actuals(spark):
    start = datetime(2024, 1, 1)
    train_tweets = [
        make_tweet("t", region="", created_at=start + timedelta(hours=hour))
        for hour in range(72)
    ] * 2
    holdout_tweets = [
        make_tweet("t", region=region, created_at=datetime(2024, 1, 4, 5))
        for region in ("", "", "", "new", None)
    ]
    result = volume.forecast(
        make_dataframe(spark, train_tweets + holdout_tweets),
        start.date(),
        date(2024, 1, 4),
    )
    assert_rows(
        result,
        [
            ("", datetime(2024, 1, 4, hour), 3 * (hour == 5), 2.0, 2.0)
            for hour in range(24)
        ],
    )


def test_segments_have_low_within_cluster_variance(spark, largest):
    result = predictions.user_segments(spark, largest)
    profiles_sql = f"""SELECT user_id, count(*), coalesce(max(followers_count), 0),
                          coalesce(avg({sql_parts.ENGAGEMENT}), 0), coalesce(avg(sentiment_score), 0)
                   FROM {sql_parts.FIRST_ROWS} WHERE user_id NOT NULL GROUP BY 1"""
    assert_rows(result.drop("segment"), fetch_sql_rows(largest, profiles_sql))
    users = result.toPandas()
    features = np.column_stack(
        [
            np.log1p(users[["tweets", "followers_count", "avg_engagement"]]),
            users.avg_sentiment,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(users.segment) == set(range(5))
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.9
    assert ((features - centroids[users.segment]) ** 2).sum() <= 0.5 * (
        features**2
    ).sum()


@pytest.mark.parametrize("users", [0, 1, 3])
def test_fewer_distinct_users_than_segments(spark, tmp_path, users):
    tweets = [
        make_tweet(f"t{n}", user_id=f"u{n}", like_count=None) for n in range(users)
    ] + [make_tweet("x", user_id=None)]
    result = predictions.user_segments(
        spark, write_extracts(tmp_path, silver_tweets=tweets)
    )
    assert_rows(result, [(f"u{n}", 1, 0, 0.0, 0.0, 0) for n in range(users)])
    assert not set(segments.FEATURE_SQL) & set(result.columns)


def test_topic_purity_beats_majority_class_baseline(spark, workspace, largest):
    silver = read_extract(spark, largest, "silver_tweets")
    tweets = get_first_processed(silver, "created_at", "text", "hashtags", "language")
    assignments, _ = topics.discover(tweets, 6, workspace)
    labels = dict(fetch_sql_rows(largest, "FROM tweet_labels"))
    label_counts_by_topic = defaultdict(Counter)
    for tweet_id, _, topic in rows(assignments):
        if tweet_id in labels:
            label_counts_by_topic[topic][labels[tweet_id]] += 1
    purity = sum(
        max(counts.values()) for counts in label_counts_by_topic.values()
    ) / len(labels)
    assert purity >= max(Counter(labels.values()).values()) / len(labels) + 0.2


@pytest.mark.parametrize("tagged", [True, False])
def test_topic_shares_match_synthetic_distribution(spark, tmp_path, tagged):
    rng = random.Random(2)

    def generate_tweets(topic, days, count):
        for n in range(count):
            text, tag = (
                " ".join(f"{topic}{rng.randrange(30)}" for _ in range(5)),
                f"#{topic}{rng.randrange(3)}",
            )
            hashtags = rng.choice([[tag, None], None]) if tagged else None
            yield make_tweet(
                f"{topic}{days}-{n}",
                text=text,
                hashtags=hashtags,
                created_at=from_noon(days=days),
            )

    empty_tweet = make_tweet("x", text="", created_at=from_noon(days=1))
    silver = [
        *generate_tweets("ball", 0, 150),
        *generate_tweets("vote", 0, 50),
        *generate_tweets("vote", 1, 99),
        empty_tweet,
    ]
    result = rows(
        predictions.topic_discovery(
            spark, write_extracts(tmp_path, silver_tweets=silver), count=2
        )
    )
    shares = {
        (day.day, terms and terms[0].strip("#0123456789")): share
        for day, _, terms, _, share in result
    }
    assert shares == {
        (15, "ball"): 0.75,
        (15, "vote"): 0.25,
        (16, "vote"): 0.99,
        (16, None): 0.01,
    }


def test_topic_discovery_separates_topics_when_hashtags_are_sparse(spark, workspace):
    rng = random.Random(3)
    texts = [
        " ".join(f"{prefix}{rng.randrange(30)}" for _ in range(5))
        for prefix in "bv" * 150
    ]
    tweets = [make_tweet(f"{text[0]}{n}", text=text) for n, text in enumerate(texts)]
    tweets += [
        make_tweet("x", text="one", hashtags=["#x"]),
        make_tweet("y", text="other", hashtags=["#y"]),
    ]
    assignments, _ = topics.discover(make_dataframe(spark, tweets), 2, workspace)
    result = {
        (tweet_id[0], topic)
        for tweet_id, _, topic in rows(assignments)
        if tweet_id[0] in "bv"
    }
    assert result in ({("b", 0), ("v", 1)}, {("b", 1), ("v", 0)})


def test_sentiment_learns_rare_term_in_large_training_set(spark, workspace):
    term_sql = "CASE WHEN id = 0 THEN 'rare' WHEN id % 2 = 0 THEN 'good' ELSE 'bad' END"
    train_df = spark.range(600_000).selectExpr(
        f"array({term_sql}) AS terms", "1D - 2 * (id % 2) AS sentiment_score"
    )
    sentiment.train(train_df, workspace.path("model"), width=64)
    test_df = spark.sql(
        "SELECT array(explode) AS terms FROM explode(array('rare', 'unseen')) AS probes(explode)"
    )
    (rare_score,), (unseen_score,) = rows(
        sentiment.score(test_df, workspace.path("model")).select("predicted_score")
    )
    assert rare_score > unseen_score + 0.2
