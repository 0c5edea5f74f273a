"""Graph analysis of reply threads, share cascades and user interactions."""

from pyspark.sql import DataFrame, SparkSession

from chirplake.operators import interactions
from chirplake.plans import sql_parts as parts
from chirplake.sources.extracts import read_extract
from chirplake.workspace import Workspace


def _tree_traversal_sql(parent: str) -> str:
    """Build the CTEs `links` (tweets with a `parent`) and `rooted` (those reachable from a root)."""
    return f"""
        WITH RECURSIVE links AS (SELECT *, {parent} AS parent FROM {parts.FIRST_ROWS} WHERE parent IS NOT NULL),
        rooted AS (
            SELECT tweet_id, parent AS root_id, 1 AS depth FROM links WHERE parent NOT IN (SELECT tweet_id FROM links)
            UNION ALL
            SELECT links.tweet_id, root_id, depth + 1 FROM links JOIN rooted ON parent = rooted.tweet_id)"""


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thread root and depth of each reply."""
    return interactions.reply_threads(
        read_extract(spark, data_dir, "silver_tweets"), Workspace(spark, "threads")
    )


REPLY_THREADS_SQL = f"""
    {_tree_traversal_sql("reply_to_tweet_id")}
    SELECT tweet_id, root_id, depth, root_id IN (SELECT tweet_id FROM silver_tweets) AS root_present,
           nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_replies
    FROM links LEFT JOIN rooted USING (tweet_id)
"""


def share_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cascade size, depth and reach per root tweet over direct and indirect retweets and quotes."""
    return interactions.share_cascades(
        read_extract(spark, data_dir, "silver_tweets"), Workspace(spark, "cascades")
    )


SHARE_CASCADES_SQL = f"""
    {_tree_traversal_sql("coalesce(original_tweet_id, quoted_tweet_id)")}
    SELECT root_id, count(*) AS shares, max(depth) AS max_depth, count(DISTINCT user_id) AS sharers,
           sum(reach_estimate)::BIGINT AS total_reach, max(created_at) AS last_shared_at
    FROM links JOIN rooted USING (tweet_id) GROUP BY ALL
"""


def user_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score user influence with PageRank over the graph of retweets, replies and quotes."""
    return interactions.user_influence(
        read_extract(spark, data_dir, "silver_tweets"), Workspace(spark, "influence")
    )


def interaction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of users linked by retweets, replies and quotes."""
    return interactions.interaction_groups(
        read_extract(spark, data_dir, "silver_tweets"), Workspace(spark, "groups")
    )
