"""Test that tables are replayed in order as file streams, with file sizes bounded regardless of table size."""

import pyarrow.parquet as pq
import pytest

from chirplake.plans import streams
from chirplake.sources import extracts
from chirplake.sources.extracts import write_replay_files, stream_parquet
from tests.builders import from_noon, list_data_files, make_tweet, write_extracts
from tests.compare import assert_matches_sql


def collect_replayed_ids(df, replay_dir, progress):
    """Replay `df` as a file stream and return the sorted ids of each micro-batch."""
    batches = []
    files_per_batch = write_replay_files(df, ["id"], str(replay_dir))
    stream = stream_parquet(
        df.sparkSession, str(replay_dir), df.schema, files_per_batch
    ).select("id")
    progress.for_each_batch(
        stream, lambda batch, _: batches.append(batch.collect())
    ).awaitTermination()
    return [sorted(row.id for row in batch) for batch in batches]


@pytest.mark.parametrize("holder", ["{}", "array({})", "named_struct('text', {})"])
def test_file_size_is_bounded_for_wide_rows(spark, tmp_path, progress, holder):
    row_count = 15_000
    row_bytes = 15_000
    replay_dir = tmp_path / "queue"
    content_sql = holder.format(f"rpad(string(id), {row_bytes}, 'x')")
    wide_df = spark.range(row_count).selectExpr(
        "id", f"{content_sql} AS content", "string(NULL) AS absent"
    )
    batches = collect_replayed_ids(wide_df, replay_dir, progress)
    assert (
        row_bytes
        * max(pq.read_metadata(file).num_rows for file in list_data_files(replay_dir))
        <= 64 * 2**20
    )
    assert len(batches) == 3 and sum(batches, []) == list(range(row_count))


@pytest.mark.parametrize("count", [0, 1, 2])
def test_replay_handles_fewer_rows_than_batches(spark, tmp_path, progress, count):
    assert sum(
        collect_replayed_ids(spark.range(count), tmp_path / "queue", progress), []
    ) == list(range(count))


def test_large_table_is_split_into_more_batches(spark, tmp_path, progress, monkeypatch):
    monkeypatch.setattr(extracts, "REPLAYED_ROWS_PER_CORE_AND_BATCH", 10)
    row_count = 5 * 10 * spark.sparkContext.defaultParallelism
    batches = collect_replayed_ids(spark.range(row_count), tmp_path / "queue", progress)
    assert len(batches) == 5 and sum(batches, []) == list(range(row_count))


def test_late_data_handling_matches_reference_sql_when_runs_span_many_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(extracts, "REPLAYED_BYTES_PER_FILE", 2_000)
    tweets = [
        make_tweet(
            f"t{n}",
            user_id=f"u{n % 4}",
            processed_at=from_noon(hours=n // 20),
            created_at=from_noon(hours=n // 20 - n % 6),
        )
        for n in range(80)
    ]
    data_dir = write_extracts(tmp_path, silver_tweets=tweets)
    assert_matches_sql(
        streams.stream_gold_with_lateness(spark, data_dir),
        data_dir,
        streams.STREAM_GOLD_WITH_LATENESS_SQL,
    )
