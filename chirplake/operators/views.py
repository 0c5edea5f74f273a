"""SQL definitions of the six bronze, silver and gold views, usable as temporary views or catalog views."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chirplake.functions import measures
from chirplake.operators.ranks import Rank


@dataclass(frozen=True)
class View:
    """A view called `name` over `table` in the same `layer`.

    `adds` defines the derived columns: either a rank or a mapping of column names to SQL expressions.
    """

    layer: str
    name: str
    table: str
    adds: Rank | Mapping[str, str]

    def sql(self, source: str, columns: Sequence[str], typical: str = "true") -> str:
        """Return the view's query over the table `source`; see `Rank.sql` for `typical`."""
        if isinstance(self.adds, Rank):
            return self.adds.sql(source, columns, typical)
        derived_columns = [
            f"{expression} AS {name}" for name, expression in self.adds.items()
        ]
        return f"SELECT {', '.join([*columns, *derived_columns])} FROM {source}"

    def register(self, df: DataFrame) -> DataFrame:
        """Register this view over `df` as the temporary view `<layer>_<name>`, and return it."""
        spark = df.sparkSession
        source = f"{self.layer}_{self.table}_rows"
        name = f"{self.layer}_{self.name}"
        df.createOrReplaceTempView(source)
        spark.sql(self.sql(source, df.columns)).createOrReplaceTempView(name)
        return spark.table(name)


BRONZE_TWEETS = View("bronze", "tweets_view", "tweets", measures.DERIVED_COLUMN_SQL)
SILVER_TWEETS = View("silver", "tweets_view", "tweets", measures.LEVEL_COLUMN_SQL)

# Hashtags per hour and users per day grow with traffic, so these rankings are split across tasks.
POPULAR_HASHTAGS = View(
    "gold",
    "popular_hashtags_view",
    "popular_hashtags_by_hour",
    Rank(
        "rank_in_hour",
        group="hour",
        measure="tweet_count",
        ties=["hashtag"],
        split=True,
    ),
)
ACTIVE_USERS = View(
    "gold",
    "active_users_view",
    "active_users_by_day",
    Rank(
        "rank_in_day",
        group="day",
        measure="tweets_count",
        ties=["user_id", "username"],
        split=True,
    ),
)

# Region and language have low cardinality, so the row count per hour stays small regardless of traffic.
REGIONAL_ACTIVITY = View(
    "gold",
    "regional_activity_view",
    "tweet_volume_by_region",
    Rank(
        "rank_in_hour", group="hour", measure="tweet_count", ties=["region", "language"]
    ),
)
LANGUAGE_METRICS = View(
    "gold",
    "language_metrics_view",
    "tweet_metrics_by_language",
    Rank("rank_in_hour", group="hour", measure="tweet_count", ties=["language"]),
)

ALL_VIEWS = (
    BRONZE_TWEETS,
    SILVER_TWEETS,
    POPULAR_HASHTAGS,
    ACTIVE_USERS,
    REGIONAL_ACTIVITY,
    LANGUAGE_METRICS,
)
