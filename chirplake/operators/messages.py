"""Validation, routing and encoding of log messages."""

from datetime import date
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chirplake import schemas
from chirplake.functions import json_text
from chirplake.functions.times import parse_local_timestamp
from chirplake.operators.decoding import decode

HourSource = Literal["arrival", "event"]

POSITION_COLUMNS = ["partition_id", "msg_offset"]
ROUTING_FIELDS = schemas.subset(schemas.TWEET, "tweet_id", "created_at")
LINK_FIELDS = [
    name
    for name in schemas.TWEET.names
    if name.startswith(("original_", "reply_to_", "quoted_"))
]


def classify_messages(
    messages: DataFrame, schema: StructType = ROUTING_FIELDS
) -> DataFrame:
    """Parse the tweet fields in `schema` and add a rejection `reason`, which is null for valid messages."""
    reason = json_text.rejection_reason(F.col("msg_value"), is_object=~F.col("corrupt"))
    return (
        decode(messages, schema, "msg_value")
        .withColumn("reason", reason)
        .drop("corrupt")
    )


def rejected(classified: DataFrame) -> DataFrame:
    """Return the classified messages that failed validation."""
    return classified.filter(F.col("reason").isNotNull())


def route_to_bronze(
    classified: DataFrame,
    hour_source: HourSource = "arrival",
    kept_from: date | None = None,
) -> DataFrame:
    """Convert valid classified messages to bronze documents, each with a partition folder and a record_id.

    The partition date is the event date in the tweet's own time zone. The hour comes from arrival time, or from
    event time if `hour_source` is "event". An unusable created_at falls back to arrival time. The object_key
    sorts by log partition and offset. That position is stable across replays, so it also identifies records
    with no tweet_id field. Partitions before `kept_from` are past retention, so older tweets are routed by
    arrival date instead or, if that has also expired, to the oldest retained partition.
    """
    if hour_source not in get_args(HourSource):
        raise ValueError(
            f"hour_from must be one of {get_args(HourSource)}, not {hour_source!r}."
        )
    event_time = F.coalesce(parse_local_timestamp(F.col("created_at")), "arrived_at")
    partition_date = F.to_date(event_time)
    if kept_from:
        partition_date = F.when(partition_date >= kept_from, partition_date).otherwise(
            F.greatest(F.to_date("arrived_at"), F.lit(kept_from))
        )
    has_tweet_id = F.array_contains(F.json_object_keys("msg_value"), "tweet_id")
    routed = classified.filter(F.col("reason").isNull()).withColumns(
        {
            "object_key": F.concat_ws(
                "-",
                *(
                    F.lpad(F.col(name).cast("string"), 19, "0")
                    for name in POSITION_COLUMNS
                ),
            ),
            "folder_date": partition_date,
            "folder_hour": F.hour(
                event_time if hour_source == "event" else "arrived_at"
            ),
            "record_id": F.coalesce(
                "tweet_id",
                F.when(
                    ~has_tweet_id, F.concat_ws("-", F.lit("message"), *POSITION_COLUMNS)
                ),
            ),
        }
    )
    return routed.withColumnsRenamed(
        {"arrived_at": "stored_at", "msg_value": "body"}
    ).drop("msg_key", "reason")


def encode(
    records: DataFrame, num_partitions: int = 3, *passthrough_cols: Column
) -> DataFrame:
    """Serialize nested records as UTF-8 JSON messages keyed by tweet id, with their object_key as a header.

    Equal keys go to the same partition; records without a key are distributed across all partitions.
    `passthrough_cols` are appended to the output columns.
    """
    key = F.nullif(F.col("tweet_id"), F.lit(""))
    base_fields = [name for name in schemas.TWEET.names if name not in LINK_FIELDS]
    header = F.struct(
        F.lit("object_key").alias("key"), F.encode("object_key", "UTF-8").alias("value")
    )
    return records.select(
        F.encode(key, "UTF-8").alias("key"),
        F.encode(json_text.to_json_object(base_fields, LINK_FIELDS), "UTF-8").alias(
            "value"
        ),
        F.array(header).alias("headers"),
        F.pmod(F.hash(F.coalesce(key, "object_key")), F.lit(num_partitions)).alias(
            "partition"
        ),
        *passthrough_cols,
    )
