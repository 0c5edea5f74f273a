"""Transform nested records into silver rows: flatten, validate, deduplicate and add derived columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirplake import schemas
from chirplake.functions.measures import with_derived_columns
from chirplake.functions.times import parse_timestamp
from chirplake.operators.groups import (
    first_per_key,
    find_hot_keys,
    last_per_key,
    salted_join,
)
from chirplake.workspace import Workspace

# Sort keys that order a tweet's duplicate records by arrival.
ARRIVAL_ORDER = ("stored_at", "object_key")
REQUIRED_COLUMNS = ("tweet_id", "text", "created_at")

# Maps flattened column names to their nested source fields; all other columns keep their name.
NESTED_FIELD_PATHS = {
    "user_id": "user.user_id",
    "username": "user.username",
    "display_name": "user.display_name",
    "followers_count": "user.followers_count",
    "following_count": "user.following_count",
    "verified": "user.verified",
    "user_location": "user.location",
    "user_description": "user.description",
    "original_user_id": "original_user.user_id",
    "reply_to_user_id": "reply_to_user.user_id",
    "quoted_user_id": "quoted_user.user_id",
}


def flatten(records: DataFrame, carried: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Flatten nested records into typed columns, followed by the `carried` passthrough columns. Keeps all rows."""
    flattened = records.selectExpr(
        *(
            f"{NESTED_FIELD_PATHS.get(name, name)} AS {name}"
            for name in schemas.FLAT.names
        ),
        *carried,
    )
    return flattened.withColumn("created_at", parse_timestamp(F.col("created_at")))


def filter_complete(tweets: DataFrame) -> DataFrame:
    """Keep flattened tweets with non-null tweet_id, text and created_at. Empty strings count as present."""
    return tweets.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)
    )


def deduplicate_keep_first(tweets: DataFrame) -> DataFrame:
    """Deduplicate flattened records by tweet_id, keeping the first complete record to arrive."""
    return first_per_key(filter_complete(tweets), ["tweet_id"], ARRIVAL_ORDER)


def deduplicate_keep_last(tweets: DataFrame) -> DataFrame:
    """Deduplicate flattened records by tweet_id, keeping the last complete record to arrive."""
    return last_per_key(filter_complete(tweets), ["tweet_id"], ARRIVAL_ORDER)


def add_silver_columns(tweets: DataFrame, processed_at: Column) -> DataFrame:
    """Add the silver layer's derived columns, processed_at and processing_date."""
    return with_derived_columns(tweets).withColumns(
        {"processed_at": processed_at, "processing_date": F.to_date(processed_at)}
    )


def clean_tweets(tweets: DataFrame, processed_at: Column) -> DataFrame:
    """Build silver rows from flattened records, keeping the first valid record per tweet."""
    return add_silver_columns(deduplicate_keep_first(tweets), processed_at)


def get_first_processed(silver: DataFrame, *columns: str | Column) -> DataFrame:
    """Return tweet_id, processed_at and `columns` from each tweet's earliest row, for tables with duplicates."""
    return first_per_key(
        silver.select("tweet_id", "processed_at", *columns),
        ["tweet_id"],
        ["processed_at"],
    )


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return the full records that fail validation, with the first failed check as `reason`."""
    validated = records.withColumns(
        {"reason": _invalid_reason(), "kept_object_key": F.lit(None).cast("string")}
    )
    return validated.filter(F.col("reason").isNotNull())


def find_duplicate_records(records: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the full valid records that duplicate an earlier one, with the object_key of the retained record.

    Duplicates are detected using three narrow columns, and only duplicated tweet ids take part in the join.
    """
    valid_records = records.filter(_invalid_reason().isNull())
    key_counts = valid_records.groupBy("tweet_id").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(*ARRIVAL_ORDER))["object_key"].alias("kept_object_key"),
    )
    duplicate_keys = workspace.store(key_counts.filter("copies > 1"))
    duplicates = salted_join(
        valid_records,
        duplicate_keys.drop("copies"),
        "tweet_id",
        find_hot_keys(duplicate_keys.select("tweet_id", "copies")),
        "inner",
    )
    return duplicates.filter("object_key <> kept_object_key").withColumn(
        "reason", F.lit("duplicate")
    )


def find_dropped_records(records: DataFrame, workspace: Workspace) -> DataFrame:
    """Return every record that `clean_tweets` drops, with the reason."""
    return find_invalid_records(records).unionByName(
        find_duplicate_records(records, workspace)
    )


def _invalid_reason() -> Column:
    return (
        F.when(F.col("tweet_id").isNull(), "missing_id")
        .when(F.col("text").isNull(), "missing_text")
        .when(F.col("created_at").isNull(), "missing_time")
        .when(parse_timestamp(F.col("created_at")).isNull(), "bad_time")
    )
