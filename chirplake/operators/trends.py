"""Sliding-window rankings and spike detection, computed from hourly hashtag counts rather than individual tweets."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirplake.operators.gold import explode_hashtags, with_period
from chirplake.operators.ordering import top_per_group

WINDOW_HOURS = 24


def hourly_uses(tweets: DataFrame, lateness: timedelta | None = None) -> DataFrame:
    """Count the uses of each hashtag per hour."""
    exploded = explode_hashtags(with_period(tweets, "hour", lateness))
    return exploded.groupBy("hour", "hashtag").agg(F.count("*").alias("uses"))


def sliding_top(hourly: DataFrame, k: int = 15) -> DataFrame:
    """Return the `k` most used hashtags in each 24-hour window, sliding hourly."""
    window_ends = F.expr(
        f"sequence(hour + INTERVAL 1 HOUR, hour + INTERVAL {WINDOW_HOURS} HOURS, INTERVAL 1 HOUR)"
    )
    # Repartition by hashtag before exploding so that each hourly row is shuffled once, not once per window.
    windows = hourly.repartition("hashtag").withColumn(
        "window_end", F.explode(window_ends)
    )
    totals = windows.groupBy("window_end", "hashtag").agg(
        F.sum("uses").alias("total_mentions")
    )
    return top_per_group(
        totals, "window_end", "total_mentions", "hashtag", k, "rank_in_window"
    )


def spikes(hourly: DataFrame, min_uses: int = 5, factor: int = 5) -> DataFrame:
    """Return the hours in which a hashtag reaches `min_uses` and exceeds `factor` times its prior 24-hour mean."""
    lookback = (
        Window.partitionBy("hashtag")
        .orderBy(F.unix_seconds("hour"))
        .rangeBetween(-WINDOW_HOURS * 3600, -1)
    )
    return (
        hourly.filter(F.col("hashtag").isNotNull())
        .withColumn("prior_uses", F.zeroifnull(F.sum("uses").over(lookback)))
        .filter(
            (F.col("uses") >= min_uses)
            & (F.col("uses") * WINDOW_HOURS > F.col("prior_uses") * factor)
        )
    )
