"""Edge-case extracts with ties, nulls, boundary values, duplicates and malformed JSON. All data is synthetic."""

import json
import random

from tests.builders import (
    from_noon,
    make_commit,
    make_document,
    make_message,
    make_nested_tweet,
    record,
    make_tweet,
)

NAMES = [None, "", "a", "A", "a ", "\u00e9", "e\u0301", "\uff5e", "\U0001f600"]
TIMES = [
    "2024-01-15T11:59:59.999999",
    "2024-01-15 12:00:00",
    "2024-01-14T23:30:00-05:00",
    "2024-01-15T00:10:00+05:30",
    "2024-01-12T08:00:00.5Z",
    "2024-01-13",
    "2024-02-30T10:15:00",
    "2024",
    "soon",
    "",
    None,
]
EMPTY_OR_INVALID_BODIES = [
    "",
    " ",
    "null",
    "0",
    "false",
    '""',
    "[ ]",
    "{ }",
    "true",
    "17",
    '"x"',
    '[{"a":1}]',
    '{"a":',
    "{} x",
]


def make_edge_case_tables(seed=7, size=240):
    """Generate rows for every extract, skewed so that one tweet_id accounts for a third of each tweet table."""
    rng = random.Random(seed)

    def random_tweet_id():
        return "hot" if rng.random() < 1 / 3 else f"t{rng.randrange(size // 2)}"

    def random_time():
        hours = rng.choice([-9000, -2500, -800, -96, -25, -24, -13, -12, -1, 0, 1, 12])
        return from_noon(hours=hours, seconds=rng.choice([0, 1]))

    def to_offset(index):
        return 3_000_000_000 + 5_000 * index

    def random_content():
        return {
            "text": rng.choice(["", " x ", 'line\nbreak "\\', "\U0001f600\u0301"]),
            "hashtags": rng.choice(
                [None, [], *(rng.choices(NAMES, k=k) for k in (1, 3, 12))]
            ),
            "retweet_count": rng.choice([None, 0, 91, 92, 991, 992]),
            "sentiment_score": rng.choice([None, -1.0, -0.1001, -0.1, 0.1, 0.1001]),
            "engagement_score": rng.choice([None, 0, 100]),
            **{
                name: rng.choice(NAMES) for name in ("region", "language", "tweet_type")
            },
        }

    def random_author():
        followers = rng.choice([None, 9_999, 10_000, 99_999, 100_000])
        return {
            "user_id": rng.choice(NAMES),
            "username": rng.choice(NAMES[:3]),
            "followers_count": followers,
        }

    def random_references():
        ids = {
            name: rng.choice([None, random_tweet_id()])
            for name in ("reply_to", "original", "quoted")
        }
        return {f"{name}_tweet_id": target for name, target in ids.items()} | {
            "quoted_user_id": rng.choice(NAMES)
        }

    def random_nested_tweet():
        fields = make_nested_tweet(
            rng.choice([None, "", *[random_tweet_id()] * 8]),
            **random_content(),
            created_at=rng.choice(TIMES),
        )
        return (
            fields
            | {"user": rng.choice([None, random_author()])}
            | rng.choice([{"text": None}, *[{}] * 8])
        )

    def random_payload():
        fields = {
            name: value
            for name, value in random_nested_tweet().items()
            if rng.random() > 0.05
        }
        fields |= rng.choice(
            [
                {},
                {"like_count": "12"},
                {"reply_count": "many"},
                {"hashtags": "#a"},
                {"user": "bo"},
            ]
        )
        return (
            rng.choice(EMPTY_OR_INVALID_BODIES)
            if rng.random() < 0.2
            else json.dumps(fields, indent=rng.choice([None, 1]))
        )

    def random_bronze_tweet():
        ingested_at = rng.choice(
            [
                None,
                random_time(),
                from_noon(hours=2),
                from_noon(hours=2, microseconds=-1),
            ]
        )
        timestamps = {
            "created_at": rng.choice([None, random_time(), from_noon()]),
            "ingested_at": ingested_at,
        }
        return make_tweet(
            rng.choice([None, random_tweet_id()]),
            **random_content(),
            **timestamps,
            partition_date=ingested_at and ingested_at.date(),
        )

    silver_rows = [
        make_tweet(
            random_tweet_id(),
            **random_content(),
            **random_author(),
            **random_references(),
            created_at=random_time(),
            processed_at=processed_at,
        )
        for processed_at in (
            rng.choice([random_time(), from_noon(hours=42), from_noon(minutes=index)])
            for index in range(size)
        )
    ]
    consumer_groups = ["bronze-loader", "Bronze-Loader", "other"]
    return {
        "silver_tweets": list(
            {
                (row["tweet_id"], row["processed_at"]): row for row in silver_rows
            }.values()
        ),
        "bronze_tweets": [random_bronze_tweet() for _ in range(size // 2)] * 2,
        "raw_tweets": [
            record(f"k{index}", stored_at=random_time(), **random_nested_tweet())
            for index in range(size)
        ],
        "bronze_objects": [
            make_document(f"k{index}", random_payload(), random_time())
            for index in range(size)
        ],
        "topic_messages": [
            make_message(
                to_offset(index),
                rng.choice([None, *[random_payload()] * 20]),
                rng.randrange(4),
                random_time(),
            )
            for index in range(size)
        ],
        "offset_commits": [
            make_commit(
                index,
                rng.choice(consumer_groups),
                rng.choice([0, 1, 2, 9]),
                to_offset(rng.randrange(size + 40)),
            )
            for index in range(24)
        ],
    }
