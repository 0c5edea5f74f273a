import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chirplake import schemas
from chirplake.schemas import LONG, STRING, TIMESTAMP, struct
from chirplake.sources.bronze import JsonLines, ObjectFiles
from chirplake.sources.tables import Table
from chirplake.sources.topics import KafkaTopic, from_kafka
from tests.builders import (
    DAY,
    NOON,
    from_noon,
    list_data_files,
    make_document,
    make_dataframe,
)
from tests.compare import assert_rows, rows

SCHEMA = struct(hour=TIMESTAMP, name=STRING, value=LONG)
NEXT_DAY = DAY + timedelta(days=1)


def values(spark, *records):
    return make_dataframe(
        spark, [dict(zip(SCHEMA.names, record)) for record in records], SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path):
    table = Table(str(tmp_path / "table"), SCHEMA, "hour")
    table.append(
        values(spark, (NOON, "a", 1), (NOON, None, 2), (from_noon(days=1), "a", 3))
    )
    return table


def test_reading_missing_table_returns_empty_dataframe(spark, tmp_path):
    result_df = Table(str(tmp_path / "absent"), SCHEMA, "hour").read(spark)
    assert result_df.schema == SCHEMA and result_df.isEmpty()


def test_reads_prune_date_partitions(spark, table):
    assert_rows(table.read(spark, [NEXT_DAY]), [(from_noon(days=1), "a", 3)])
    assert_rows(table.read_since(spark, NEXT_DAY), [(from_noon(days=1), "a", 3)])
    assert table.read(spark, []).isEmpty()
    assert all(
        str(NEXT_DAY) in file for file in table.read(spark, [NEXT_DAY]).inputFiles()
    )


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(spark, table):
    next_day_files = list_data_files(table.date_folders.of(NEXT_DAY))
    table.upsert(values(spark, (NOON, None, 20), (NOON, "b", 40)), ["hour", "name"])
    assert_rows(
        table.read(spark),
        [
            (NOON, "a", 1),
            (NOON, None, 20),
            (NOON, "b", 40),
            (from_noon(days=1), "a", 3),
        ],
    )
    assert list_data_files(table.date_folders.of(NEXT_DAY)) == next_day_files


def test_replace_dates_clears_partitions_without_new_rows(spark, table):
    table.replace_dates(table.read(spark).filter("value = 3"), [DAY, NEXT_DAY])
    assert_rows(table.read(spark), [(from_noon(days=1), "a", 3)])


@pytest.mark.parametrize("layout", [{}, {"by_hour": True}, {"bucketed_by": "name"}])
def test_replace_matching_overwrites_or_clears_only_selected_hours(
    spark, tmp_path, layout
):
    table = Table(str(tmp_path / "split"), SCHEMA, "hour", **layout)
    table.append(
        values(
            spark,
            (NOON, "a", 1),
            (NOON, None, 2),
            (from_noon(hours=1), "a", 3),
            (from_noon(hours=2), "b", 4),
        )
    )
    hours_df = values(spark, (NOON,), (from_noon(hours=2),)).select("hour")
    assert table.read_matching(hours_df).count() == 3
    table.replace_matching(values(spark, (NOON, "c", 5)), hours_df)
    assert_rows(table.read(spark), [(NOON, "c", 5), (from_noon(hours=1), "a", 3)])


def test_added_column_reads_as_null_from_existing_files(spark, table):
    files_before = list_data_files(table.path)
    evolved_table = replace(table, schema=struct(SCHEMA, note=STRING))
    evolved_table.append(values(spark, (NOON, "c", 5)).withColumn("note", F.lit("new")))
    assert_rows(
        evolved_table.read(spark).select("value", "note"),
        [(1, None), (2, None), (3, None), (5, "new")],
    )
    assert files_before < list_data_files(table.path)


@pytest.mark.parametrize(("tasks", "files"), [(8, 8), (1000, 2)])
def test_write_repartitions_by_date_when_shuffle_partition_count_is_high(
    spark, table, tasks, files
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", tasks)
    shuffled_df = values(
        session, *((from_noon(days=n % 2), "a", n) for n in range(100))
    ).repartition(4, "value")
    table.after_shuffle(session).overwrite(shuffled_df)
    assert len(list_data_files(table.path)) == files
    assert_rows(table.read(spark), shuffled_df)


def test_table_supports_orc_format(spark, table, tmp_path):
    orc_table = replace(table, path=str(tmp_path / "orc"), format="orc")
    orc_table.overwrite(table.read(spark))
    orc_table.upsert(values(spark, (NOON, "a", 1)), ["hour", "name"])
    assert_rows(orc_table.read(spark), table.read(spark))


def test_object_files_reads_whole_files_and_filters_by_date(spark, tmp_path):
    bodies = {
        f"date={DAY}/hour=09/tweet_a.json": '{\n "text": "a"\n}',
        f"date={NEXT_DAY}/hour=23/tweet_b.json": "{",
    }
    for key, body in bodies.items():
        (tmp_path / key).parent.mkdir(parents=True)
        (tmp_path / key).write_text(body)
    store = ObjectFiles(str(tmp_path))
    assert dict(rows(store.read(spark).select("object_key", "body"))) == bodies
    assert rows(store.read(spark, [DAY]).select("folder_date", "folder_hour")) == [
        (DAY, 9)
    ]
    assert store.read(spark, [DAY - timedelta(days=1)]).isEmpty()


def test_json_lines_preserves_all_fields_and_origin_metadata(spark, tmp_path):
    multiline_json = '\n\t{\r\n "text": "a\\nb \\u00e9",\t"new": {"x": [1.50]}\n}\n'
    bodies = {"spread": multiline_json, "bare": " {\t} ", 'q"': '{"a":{}}'}
    stored_at = from_noon(hours=-3, microseconds=7)
    store = JsonLines(str(tmp_path / "lines"), compression="none")
    documents_df = make_dataframe(
        spark,
        [make_document(key, body, stored_at) for key, body in bodies.items()],
        schemas.DOCUMENT,
    )
    store.write(documents_df, origin=F.struct("object_key", "stored_at"))

    [file] = list_data_files(store.root)
    assert file.parent == Path(store.root, f"date={DAY}", "hour=09")
    lines = [json.loads(line) for line in file.read_text().splitlines()]
    assert {line.pop("_origin")["object_key"]: line for line in lines} == {
        k: json.loads(v) for k, v in bodies.items()
    }
    assert_rows(
        store.read(spark).select(*schemas.DOCUMENT.names[:4]), documents_df.drop("body")
    )


def test_from_kafka_converts_records_to_message_schema(spark):
    kafka_df = spark.sql(
        """SELECT binary('k') AS key, binary('é') AS value, 'tweets' AS topic, 2 AS partition, 3000000000 AS offset,
                  TIMESTAMP '2024-01-15 12:00:00' AS timestamp"""
    )
    assert (
        from_kafka(kafka_df).dtypes
        == schemas.empty_dataframe(spark, schemas.MESSAGE).dtypes
    )
    assert rows(from_kafka(kafka_df)) == [(2, 3_000_000_000, NOON, "k", "é")]
    assert (
        KafkaTopic("broker.example:9092").source_options()["startingOffsets"]
        == "earliest"
    )
