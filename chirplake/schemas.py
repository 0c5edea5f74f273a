"""Explicit schemas for the records and tables in every layer.

Schema inference is not used: it costs an extra pass over the data, and a batch without replies or
quotes would lose the columns that reference other tweets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `fields` as nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def subset(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields of `schema`."""
    return StructType([schema[name] for name in names])


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def _post_schema(created_at: DataType) -> StructType:
    return struct(
        tweet_id=STRING,
        text=STRING,
        created_at=created_at,
        tweet_type=STRING,
        language=STRING,
        region=STRING,
        hashtags=STRING_ARRAY,
        mentions=STRING_ARRAY,
        retweet_count=LONG,
        like_count=LONG,
        reply_count=LONG,
        quote_count=LONG,
        is_retweet=BOOLEAN,
        is_reply=BOOLEAN,
        is_quote=BOOLEAN,
        has_media=BOOLEAN,
        has_url=BOOLEAN,
        sentiment_score=DOUBLE,
        engagement_score=INT,
        reach_estimate=LONG,
    )


# The message log and the offsets committed by its consumers.
MESSAGE = struct(
    partition_id=LONG,
    msg_offset=LONG,
    arrived_at=TIMESTAMP,
    msg_key=STRING,
    msg_value=STRING,
)
COMMIT = struct(
    commit_id=LONG,
    group_id=STRING,
    partition_id=LONG,
    next_offset=LONG,
    committed_at=TIMESTAMP,
)

# The nested source record.
USER = struct(
    user_id=STRING,
    username=STRING,
    display_name=STRING,
    followers_count=LONG,
    following_count=LONG,
    verified=BOOLEAN,
    created_at=STRING,
    location=STRING,
    description=STRING,
)
TWEET = struct(
    _post_schema(created_at=STRING),
    user=USER,
    original_tweet_id=STRING,
    original_user=USER,
    reply_to_tweet_id=STRING,
    reply_to_user=USER,
    quoted_tweet_id=STRING,
    quoted_user=USER,
    quoted_text=STRING,
)

# A bronze document with its storage metadata, as raw text (DOCUMENT) and decoded (RECORD).
_STORAGE_METADATA = struct(
    object_key=STRING, stored_at=TIMESTAMP, folder_date=DATE, folder_hour=INT
)
DOCUMENT = struct(_STORAGE_METADATA, body=STRING)
RECORD = struct(_STORAGE_METADATA, TWEET)

# Flattened schemas for the bronze and silver tables.
POST_AND_AUTHOR = struct(
    _post_schema(created_at=TIMESTAMP),
    user_id=STRING,
    username=STRING,
    display_name=STRING,
    followers_count=LONG,
    following_count=LONG,
    verified=BOOLEAN,
    user_location=STRING,
    user_description=STRING,
)
FLAT = struct(
    POST_AND_AUTHOR,
    original_tweet_id=STRING,
    original_user_id=STRING,
    reply_to_tweet_id=STRING,
    reply_to_user_id=STRING,
    quoted_tweet_id=STRING,
    quoted_user_id=STRING,
    quoted_text=STRING,
)
BRONZE = struct(FLAT, ingested_at=TIMESTAMP, partition_date=DATE)
SILVER_WITHOUT_DERIVED = struct(FLAT, processed_at=TIMESTAMP, processing_date=DATE)
SILVER = struct(
    FLAT,
    text_length=INT,
    sentiment_category=STRING,
    total_engagement=LONG,
    processed_at=TIMESTAMP,
    processing_date=DATE,
)
# Columns needed to refresh gold when a silver row is inserted, updated or deleted.
CHANGE = subset(SILVER, "tweet_id", "created_at", "processing_date")

# Manually assigned topic labels for a subset of tweets.
LABEL = struct(tweet_id=STRING, topic=STRING)
