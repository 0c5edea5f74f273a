"""Test that skew-handling operators give the same results as a plain per-group sort or join."""

import math
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from chirplake.operators import groups, ordering
from chirplake.operators.ranks import Rank
from chirplake.schemas import LONG, STRING, struct
from tests.builders import make_dataframe
from tests.compare import assert_rows, physical_plan, rows

SCHEMA = struct(id=LONG, key=STRING, name=STRING, value=LONG)


@pytest.fixture(scope="module")
def skewed():
    """Return rows with many ties and some nulls, about half of which share one hot key."""
    rng = random.Random(1)
    keys = ["hot"] * 4 + ["a", "b", "", None]
    return [
        dict(
            id=n,
            key=rng.choice(keys),
            name=f"n{n}" if n else None,
            value=rng.choice([1, rng.randint(-99, 99)]),
        )
        for n in range(1500)
    ]


@pytest.mark.parametrize("typical", ["true", "id < 9", "false"])
def test_split_ranks_match_plain_ranks_for_any_range_boundaries(spark, skewed, typical):
    make_dataframe(spark, skewed, SCHEMA).createOrReplaceTempView("to_rank")
    split_rank, plain_rank = (
        Rank("place", "key", "value", ["name"], split) for split in (True, False)
    )
    assert_rows(
        spark.sql(split_rank.sql("to_rank", SCHEMA.names, typical)),
        spark.sql(plain_rank.sql("to_rank", SCHEMA.names)),
    )


@pytest.mark.parametrize("bucket_bits", [0, 4, 30])
def test_quantiles_are_exact_for_any_bucket_width(
    spark, workspace, skewed, bucket_bits
):
    keyed_rows = [row for row in skewed if row["key"] is not None] + [
        {"key": "single", "value": -7}
    ]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    result = ordering.exact_quantiles(
        make_dataframe(spark, keyed_rows, SCHEMA),
        "key",
        "value",
        percentiles,
        bucket_bits,
        workspace,
    )
    expected = []
    for key in {row["key"] for row in keyed_rows}:
        values = sorted(row["value"] for row in keyed_rows if row["key"] == key)
        expected.append(
            (
                key,
                *(
                    values[math.ceil(len(values) * p / 100) - 1]
                    for p in percentiles.values()
                ),
            )
        )
    assert_rows(result, expected)


def test_running_aggregates_carry_over_between_range_partitions(
    spark, workspace, skewed
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = ordering.add_running_aggregates(
        make_dataframe(session, skewed, SCHEMA),
        "id",
        {"total": "value"},
        {"peak": "value"},
        workspace,
    )
    values = [row["value"] for row in skewed]
    expected = zip(range(len(values)), accumulate(values), accumulate(values, max))
    assert_rows(result.select("id", "total", "peak"), list(expected))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_large, how):
    skewed_df = make_dataframe(spark, skewed, SCHEMA)
    lookup_df = (
        skewed_df.filter("key <> 'b'").groupBy("key").agg(F.min("id").alias("least"))
    )
    hot_keys = groups.find_hot_keys(
        skewed_df.filter("key <> 'a'").groupBy("key").count()
    )
    assert dict(rows(hot_keys))["hot"] > 100
    assert_rows(
        groups.salted_join(skewed_df, lookup_df, "key", hot_keys, how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("spread", [False, True])
def test_repeated_lookup_shuffles_only_lookup_tables(
    spark, skewed, as_if_large, spread
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = make_dataframe(session, skewed, SCHEMA)
    hot_keys = (
        groups.find_hot_keys(skewed_df.groupBy("key").count()) if spread else None
    )
    with groups.repeated_lookup(skewed_df, "key", hot_keys) as join_lookup:
        for values in ([("hot", 1), ("a", 2)], [("hot", 3), ("absent", 4)]):
            lookup_df = session.createDataFrame(values, "key string, found long")
            assert_rows(join_lookup(lookup_df), skewed_df.join(lookup_df, "key"))
            assert (
                physical_plan(join_lookup(lookup_df)).count("ENSURE_REQUIREMENTS") == 1
            )


def test_find_hot_keys_returns_none_below_threshold(spark, skewed):
    assert (
        groups.find_hot_keys(
            make_dataframe(spark, skewed, SCHEMA).groupBy("key").count()
        )
        is None
    )


def test_broadcast_if_small_respects_row_threshold(spark, as_if_large):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def get_join_plan(row_count):
        return physical_plan(
            session.range(100).join(
                groups.broadcast_if_small(session.range(row_count)), "id"
            )
        )

    assert "Broadcast" in get_join_plan(
        groups.BROADCAST_ROWS
    ) and "Broadcast" not in get_join_plan(groups.BROADCAST_ROWS + 1)
