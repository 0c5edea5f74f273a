"""Mergeable partial aggregates that allow gold tables to be maintained after their silver rows expire.

Merged counts, sums, maxima and means are exact. Distinct user counts come from merged sketches, which are nearly
exact up to a few hundred users and within about 1% above that.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chirplake.functions.measures import TOTAL_ENGAGEMENT_SQL
from chirplake.operators.gold import explode_hashtags, summarize_facets, with_period
from chirplake.operators.sketches import user_sketch
from chirplake.schemas import BINARY, DOUBLE, LONG, STRING, TIMESTAMP, struct

# Every gold table can be rolled up from one of these grains.
GRAINS = {
    "regions": ("hour", "region", "language"),
    "hashtags": ("hour", "hashtag"),
    "users": ("day", "user_id", "username"),
}

_PARTIAL_AGGREGATES = {
    "uses": ("count(*)", LONG),
    "followers": ("max(followers_count)", LONG),
    "engagement": (f"sum({TOTAL_ENGAGEMENT_SQL})", LONG),
    "sentiment_sum": ("sum(sentiment_score)", DOUBLE),
    "scored": ("count(sentiment_score)", LONG),
    "length_sum": ("sum(length(text))", LONG),
    "rating_sum": ("sum(engagement_score)", LONG),
    "rated": ("count(engagement_score)", LONG),
}

MEASURES = {
    **dict.fromkeys(["tweet_count", "tweets_count", "total_tweets"], "sum(uses)"),
    **dict.fromkeys(
        ["unique_users", "unique_mentions"], "hll_sketch_estimate(hll_union_agg(users))"
    ),
    "followers_count": "max(followers)",
    "total_engagement": "sum(engagement)",
    "avg_sentiment": "try_divide(sum(sentiment_sum), sum(scored))",
    "avg_tweet_length": "sum(length_sum) / sum(uses)",
    "avg_engagement": "try_divide(sum(rating_sum), sum(rated))",
}
CORE_MEASURES = MEASURES | {
    "unique_mentions": "hashtag IS NOT NULL",
    "unique_regions": "region IS NOT NULL",
}


def get_totals_schema(grain: str) -> StructType:
    """Return the output schema of `aggregate_totals` for `grain`."""
    period, *dimensions = GRAINS[grain]
    agg_types = {
        name: data_type for name, (_, data_type) in _PARTIAL_AGGREGATES.items()
    }
    return struct(
        **{period: TIMESTAMP},
        **dict.fromkeys(dimensions, STRING),
        **agg_types,
        users=BINARY,
    )


def aggregate_totals(tweets: DataFrame, grain: str, *extra_keys: str) -> DataFrame:
    """Compute partial aggregates of silver rows at one of the `GRAINS`."""
    keys = GRAINS[grain]
    df = with_period(explode_hashtags(tweets) if "hashtag" in keys else tweets, keys[0])
    agg_exprs = (
        F.expr(sql).alias(name) for name, (sql, _) in _PARTIAL_AGGREGATES.items()
    )
    return df.groupBy(*keys, *extra_keys).agg(*agg_exprs, user_sketch().alias("users"))


def finalize_totals(
    get_totals: Callable[[str], DataFrame],
    keys: Sequence[str],
    schema: StructType,
    measures: Mapping[str, str],
) -> DataFrame:
    """Merge partial aggregates into a gold table with the given `keys` and `schema`.

    `get_totals` returns the partial aggregates for a grain, with any number of rows per group.
    """
    grain = next(name for name, columns in GRAINS.items() if set(keys) <= set(columns))
    agg_exprs = (
        F.expr(measures[name]).alias(name) for name in schema.names if name in measures
    )
    df = get_totals(grain).groupBy(*keys).agg(*agg_exprs)
    if "top_hashtag" in schema.names:
        facets = _aggregate_by_facet(get_totals("hashtags"), "hashtag").union(
            _aggregate_by_facet(get_totals("regions"), "region")
        )
        df = df.join(
            summarize_facets(facets).select("hour", "top_hashtag", "top_region"),
            "hour",
            "left",
        )
    return df.select([F.col(field.name).cast(field.dataType) for field in schema])


def _aggregate_by_facet(totals: DataFrame, facet: str) -> DataFrame:
    grouped = totals.groupBy(
        "hour", F.lit(facet).alias("facet"), F.col(facet).alias("name")
    )
    return grouped.agg(
        *(
            F.sum(name).alias(name)
            for name in ("uses", "engagement", "sentiment_sum", "scored")
        )
    )
