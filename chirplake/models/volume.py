"""Hourly tweet volume forecast per region: exponentially weighted daily level times hour-of-day seasonality.

Both factors are sums over hourly counts, so all regions are fitted in a single aggregation.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirplake.operators.gold import with_period

# Half-life of the exponential decay that weights past days in the daily level.
HALF_LIFE_DAYS = 3


def forecast(tweets: DataFrame, start_date: date, forecast_date: date) -> DataFrame:
    """Forecast the 24 hours of `forecast_date` for every region with tweets from `start_date` to the previous day.

    Returns region, hour, actual_tweets, predicted_tweets and flat_tweets, the hourly mean used as a baseline.
    """
    history_days = (forecast_date - start_date).days
    if history_days < 1:
        raise ValueError("The forecast needs at least one earlier day to learn from.")
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    in_date_range = (F.col("created_at") >= start_date) & (
        F.col("created_at") < forecast_date + timedelta(days=1)
    )
    hourly_counts = (
        with_period(tweets.filter(in_date_range & F.col("region").isNotNull()))
        .groupBy("region", "hour")
        .count()
    )

    def build_hourly_totals_sql(condition: str) -> str:
        return f"array({', '.join(f'sum(IF({condition} AND clock = {hour}, count, 0))' for hour in range(24))})"

    region_totals = (
        hourly_counts.withColumns(
            {"age": F.datediff(F.lit(forecast_date), "hour"), "clock": F.hour("hour")}
        )
        .groupBy("region")
        .agg(
            F.expr("sum(IF(age > 0, count, 0))").alias("total"),
            F.expr(f"sum(IF(age > 0, count * pow({decay}D, age - 1), 0))").alias(
                "weighted"
            ),
            F.expr(build_hourly_totals_sql("age > 0")).alias("past"),
            F.expr(build_hourly_totals_sql("age = 0")).alias("actual"),
        )
        .filter("total > 0")
    )
    daily_level = F.col("weighted") / sum(decay**age for age in range(history_days))
    # Smooth over adjacent hours to reduce noise and isolated spikes.
    hourly_share = F.expr(
        "(past[(clock + 23) % 24] + 2 * past[clock] + past[(clock + 1) % 24]) / (4 * total)"
    )
    return region_totals.select(
        "*", F.posexplode("actual").alias("clock", "actual_tweets")
    ).select(
        "region",
        F.timestamp_add("HOUR", "clock", F.lit(forecast_date).cast("timestamp")).alias(
            "hour"
        ),
        "actual_tweets",
        (daily_level * hourly_share).alias("predicted_tweets"),
        (F.col("total") / (24 * history_days)).alias("flat_tweets"),
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Compute the total absolute error of a `forecast` result and of its flat baseline."""
    return predictions.selectExpr(
        "sum(abs(predicted_tweets - actual_tweets)) AS error",
        "sum(abs(flat_tweets - actual_tweets)) AS flat_error",
    )
