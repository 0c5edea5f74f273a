"""Derived columns for flattened tweets.

They are defined as SQL expressions so that DataFrame jobs and catalog views share one definition.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENGAGEMENT_COUNTERS = ("retweet_count", "like_count", "reply_count", "quote_count")

# Category thresholds for sentiment score (symmetric around zero), author follower count and total engagement.
NEUTRAL_SENTIMENT_THRESHOLD = 0.1
MEDIUM_INFLUENCE_THRESHOLD = 10_000
HIGH_INFLUENCE_THRESHOLD = 100_000
POPULAR_ENGAGEMENT_THRESHOLD = 100
VIRAL_ENGAGEMENT_THRESHOLD = 1_000


def _case_when_sql(column: str, conditions: Mapping[str, str], otherwise: str) -> str:
    branches = " ".join(
        f"WHEN {column} {condition} THEN '{label}'"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE '{otherwise}' END"


def _sentiment_category_sql(score_column: str) -> str:
    conditions = {
        "positive": f"> {NEUTRAL_SENTIMENT_THRESHOLD}D",
        "negative": f"< -{NEUTRAL_SENTIMENT_THRESHOLD}D",
    }
    return _case_when_sql(score_column, conditions, otherwise="neutral")


TOTAL_ENGAGEMENT_SQL = " + ".join(ENGAGEMENT_COUNTERS)

DERIVED_COLUMN_SQL = {
    "text_length": "length(text)",
    "sentiment_category": _sentiment_category_sql("sentiment_score"),
    "total_engagement": TOTAL_ENGAGEMENT_SQL,
}

LEVEL_COLUMN_SQL = {
    "influence_level": _case_when_sql(
        "followers_count",
        {
            "High Influence": f">= {HIGH_INFLUENCE_THRESHOLD}",
            "Medium Influence": f">= {MEDIUM_INFLUENCE_THRESHOLD}",
        },
        otherwise="Low Influence",
    ),
    "engagement_level": _case_when_sql(
        "total_engagement",
        {
            "Viral": f"> {VIRAL_ENGAGEMENT_THRESHOLD}",
            "Popular": f"> {POPULAR_ENGAGEMENT_THRESHOLD}",
        },
        otherwise="Regular",
    ),
}


def total_engagement() -> Column:
    """Return the sum of the four engagement counters, or null if any of them is null."""
    return F.expr(TOTAL_ENGAGEMENT_SQL).alias("total_engagement")


def sentiment_category(score_column: str = "sentiment_score") -> Column:
    """Classify a sentiment score as 'positive', 'negative' or 'neutral' (near zero or null)."""
    return F.expr(_sentiment_category_sql(score_column)).alias("sentiment_category")


def influence_level() -> Column:
    """Classify the author by follower count. A null count maps to the lowest level."""
    return F.expr(LEVEL_COLUMN_SQL["influence_level"]).alias("influence_level")


def with_derived_columns(tweets: DataFrame) -> DataFrame:
    """Add or recompute text_length, sentiment_category and total_engagement."""
    return tweets.withColumns(
        {name: F.expr(sql) for name, sql in DERIVED_COLUMN_SQL.items()}
    )
