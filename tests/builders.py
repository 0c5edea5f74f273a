"""Builders for small test inputs. All tweets, users and malformed messages are synthetic."""

import json
import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chirplake import schemas
from chirplake.sources.extracts import EXTRACTS

NOON = datetime(2024, 1, 15, 12)
DAY = NOON.date()
SILVER = schemas.SILVER_WITHOUT_DERIVED
_COUNTERS = {"retweet_count": 1, "like_count": 2, "reply_count": 3, "quote_count": 4}


def from_noon(**offset):
    """Return a timestamp relative to noon on the test date."""
    return NOON + timedelta(**offset)


def make_tweet(tweet_id, **overrides):
    """Build a flattened tweet row compatible with both the bronze and silver schemas."""
    row = {
        "tweet_id": tweet_id,
        "text": "hello",
        "created_at": NOON,
        "user_id": "u",
        **_COUNTERS,
    }
    row |= {
        "processed_at": from_noon(hours=1),
        "ingested_at": NOON,
        "partition_date": DAY,
        **overrides,
    }
    return {"processing_date": row["processed_at"].date(), **row}


def make_nested_tweet(tweet_id, **overrides):
    """Build a tweet in the nested source format."""
    return {
        "tweet_id": tweet_id,
        "text": "hello",
        "created_at": NOON.isoformat(),
        **_COUNTERS,
        **overrides,
    }


def _storage_metadata(key, stored_at):
    return {
        "object_key": key,
        "stored_at": stored_at,
        "folder_date": stored_at.date(),
        "folder_hour": stored_at.hour,
    }


def record(key, tweet_id, stored_at=NOON, **overrides):
    """Build a decoded bronze record with its storage metadata."""
    return _storage_metadata(key, stored_at) | make_nested_tweet(tweet_id, **overrides)


def make_document(key, body, stored_at=NOON):
    """Build a row for a raw bronze object. A dict `body` is serialized as JSON."""
    return _storage_metadata(key, stored_at) | {
        "body": json.dumps(body) if isinstance(body, dict) else body
    }


def make_message(offset, value, partition=0, arrived_at=NOON):
    """Build a topic message. A dict `value` is serialized as JSON."""
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "arrived_at": arrived_at,
        "msg_value": payload,
    }


def make_commit(commit_id, consumer_group, partition, next_offset):
    """Build an offset commit for a consumer group."""
    columns = schemas.COMMIT.names
    return dict(
        zip(
            columns,
            (
                commit_id,
                consumer_group,
                partition,
                next_offset,
                from_noon(seconds=commit_id),
            ),
            strict=True,
        )
    )


def make_dataframe(spark, rows, schema=SILVER):
    """Create a DataFrame from dict rows, treating naive timestamps as UTC."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_parquet(path, rows, schema):
    """Write dict rows to a single Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schema, timestamp_utc=False)), path
    )


def write_stream_batches(folder, schema, *batches):
    """Add one Parquet file per batch to a streaming source directory, with increasing modification times."""
    for rows in batches:
        file_index = len(list(Path(folder).glob("*.parquet")))
        temp_path = Path(folder) / "_incomplete"
        write_parquet(temp_path, rows, schema)
        os.utime(temp_path, (time.time() + file_index,) * 2)
        temp_path.rename(temp_path.with_name(f"{file_index:04}.parquet"))
    return str(folder)


def write_extracts(folder, **tables):
    """Write all seven extracts to `folder`, using empty tables for those not provided."""
    for name, schema in EXTRACTS.items():
        write_parquet(Path(folder) / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def list_data_files(path):
    """Return the data files under `path`, for detecting which ones a job rewrote."""
    return set(Path(path).rglob("part-*"))


def corrupt_data_files(path):
    """Overwrite the data files under `path` with invalid bytes, so that any job that reads one fails."""
    assert list_data_files(path)
    for file in list_data_files(path):
        file.write_bytes(b"spoiled for the test")
