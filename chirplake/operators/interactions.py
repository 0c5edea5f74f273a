"""Threads, cascades and user networks built from replies, retweets and quotes."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirplake.operators import graphs
from chirplake.operators.cleaning import get_first_processed
from chirplake.operators.groups import find_hot_keys, salted_join
from chirplake.workspace import Workspace, temporary_workspace

LINKED_USER_COLUMNS = ("original_user_id", "reply_to_user_id", "quoted_user_id")


def _with_temp_workspace(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap `job` to store intermediate results in a temporary workspace and its final result in the caller's."""

    @wraps(job)
    def wrapper(
        silver: DataFrame, workspace: Workspace, **options: object
    ) -> DataFrame:
        with temporary_workspace(workspace.spark, "passes") as temp_workspace:
            return workspace.store(job(silver, temp_workspace, **options))

    return wrapper


@_with_temp_workspace
def reply_threads(silver: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each reply's thread root, depth and thread size; all are null for a reply that leads into a cycle."""
    tweets = get_first_processed(silver, "reply_to_tweet_id")
    replies = workspace.store(
        tweets.selectExpr("tweet_id AS node", "reply_to_tweet_id AS parent").dropna()
    )
    reply_roots = graphs.find_roots(replies, workspace)
    existing_tweets = (
        silver.select(F.col("tweet_id").alias("root"))
        .distinct()
        .withColumn("root_present", F.lit(True))
    )
    thread_sizes = reply_roots.groupBy("root").agg(F.count("*").alias("thread_replies"))
    threads = workspace.store(
        thread_sizes.join(existing_tweets, "root", "left").fillna(
            False, ["root_present"]
        )
    )
    enriched_replies = salted_join(
        reply_roots,
        threads,
        "root",
        find_hot_keys(threads.select("root", "thread_replies")),
    )
    return replies.join(enriched_replies, "node", "left").selectExpr(
        "node AS tweet_id", "root AS root_id", "depth", "root_present", "thread_replies"
    )


@_with_temp_workspace
def share_cascades(silver: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute cascade metrics for each root tweet over its direct and indirect retweets and quotes."""
    parent_id = F.coalesce("original_tweet_id", "quoted_tweet_id").alias("parent")
    tweets = get_first_processed(
        silver, parent_id, "user_id", "reach_estimate", "created_at"
    ).drop("processed_at")
    shares = workspace.store(
        tweets.filter("parent IS NOT NULL").withColumnRenamed("tweet_id", "node")
    )
    return (
        graphs.find_roots(shares, workspace)
        .join(shares, "node")
        .groupBy(F.col("root").alias("root_id"))
        .agg(
            F.count("*").alias("shares"),
            F.max("depth").alias("max_depth"),
            F.count_distinct("user_id").alias("sharers"),
            F.sum("reach_estimate").alias("total_reach"),
            F.max("created_at").alias("last_shared_at"),
        )
    )


def build_user_edges(tweets: DataFrame) -> DataFrame:
    """Build a (source, target) edge from a tweet's author to each other user it retweets, replies to or quotes."""
    edges = tweets.select(
        F.col("user_id").alias("source"),
        F.explode(F.array(*LINKED_USER_COLUMNS)).alias("target"),
    )
    return edges.filter("source <> target")


@_with_temp_workspace
def user_influence(
    silver: DataFrame, workspace: Workspace, *, iterations: int = 20
) -> DataFrame:
    """Compute PageRank for every user with an incoming or outgoing edge, after deduplicating tweets."""
    edges = build_user_edges(
        get_first_processed(silver, "user_id", *LINKED_USER_COLUMNS)
    )
    return graphs.page_rank(edges, workspace, iterations).toDF(
        "user_id", "links_in", "influence"
    )


@_with_temp_workspace
def interaction_groups(silver: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each user's connected component, identified by its minimum user_id, and the component's size."""
    authored_tweets = silver.filter(F.col("user_id").isNotNull())
    users = (
        authored_tweets.select(
            F.explode(F.array("user_id", *LINKED_USER_COLUMNS)).alias("node")
        )
        .dropna()
        .distinct()
    )
    members = graphs.connected_components(users, build_user_edges(silver), workspace)
    components = workspace.store(
        members.groupBy("component").agg(
            F.min("node").alias("group_id"), F.count("*").alias("group_size")
        )
    )
    enriched_members = salted_join(
        members,
        components,
        "component",
        find_hot_keys(components.select("component", "group_size")),
    )
    return enriched_members.selectExpr("node AS user_id", "group_id", "group_size")
