"""Named queries that load, compact and inspect the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirplake import schemas
from chirplake.jobs import catalog, landing
from chirplake.operators import charts, decoding, views
from chirplake.operators.cleaning import flatten
from chirplake.plans import sql_parts as parts
from chirplake.sources.bronze import PackedObjects
from chirplake.sources.extracts import extract_path, read_extract
from chirplake.sources.lake import Lake
from chirplake.workspace import Workspace


def bronze_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every bronze file into flat, typed columns. Corrupt files yield nulls and their text is quarantined."""
    documents = read_extract(spark, data_dir, "bronze_objects")
    landing.quarantine_corrupt(documents, Lake.under(Workspace(spark, "scan").root))
    metadata_columns = ["object_key", "folder_date", "corrupt"]
    return flatten(decoding.decode(documents), metadata_columns).selectExpr(
        *metadata_columns, *schemas.FLAT.names
    )


BRONZE_JSON_SCAN_SQL = f"SELECT * EXCLUDE (stored_at) FROM {parts.FLAT_FILES}"


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the bronze files, and when each first appeared."""
    return decoding.profile_json_fields(read_extract(spark, data_dir, "bronze_objects"))


BRONZE_SCHEMA_DRIFT_SQL = f"""
    SELECT member.key AS field,
           CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
                            WHEN 'DOUBLE' THEN 'number' ELSE lower(member.type) END AS json_type,
           count(*) AS files, min(stored_at) AS first_stored_at, max(stored_at) AS last_stored_at,
           member.key IN {tuple(schemas.TWEET.names)} AS expected
    FROM {parts.FILES}, json_each(doc) member GROUP BY ALL
"""


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact single-tweet files into JSON Lines and return input and output counts per partition."""
    lake = Lake.under(Workspace(spark, "compaction").root)
    source = PackedObjects(extract_path(data_dir, "bronze_objects"))
    landing.compact(spark, source, lake)

    keys = ["folder_date", "folder_hour"]
    parsed_body = F.from_json("body", "tweet_id string, text variant")
    compacted = decoding.with_column_evaluated_once(
        lake.compacted.read(spark), "member", parsed_body
    )
    text_length = F.expr(
        "IF(schema_of_variant(member.text) = 'STRING', length(CAST(member.text AS string)), 0)"
    )
    output_counts = compacted.groupBy(*keys).agg(
        F.count("*").alias("records"),
        F.count_distinct("member.tweet_id").alias("tweets"),
        F.sum(text_length).alias("text_chars"),
    )
    source_counts = (
        source.read(spark).groupBy(*keys).agg(F.count("*").alias("source_files"))
    )
    corrupt_counts = (
        lake.corrupt_files.read(spark).groupBy(*keys).agg(F.count("*").alias("corrupt"))
    )
    return (
        source_counts.join(corrupt_counts, keys, "left")
        .join(output_counts, keys, "left")
        .fillna(0)
    )


BRONZE_COMPACTION_SQL = f"""
    SELECT folder_date, folder_hour, count(*) AS source_files, count(*) - count(doc) AS corrupt, count(doc) AS records,
           count(DISTINCT doc ->> 'tweet_id') AS tweets,
           coalesce(sum(length(doc ->> 'text')) FILTER (json_type(doc, '$.text') = 'VARCHAR'), 0)::BIGINT AS text_chars
    FROM {parts.FILES} GROUP BY ALL
"""


def bronze_flat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze files into the flat bronze table without validation, and return the table."""
    lake = Lake.under(Workspace(spark, "flat").root)
    landing.build_bronze_table(
        spark, PackedObjects(extract_path(data_dir, "bronze_objects")), lake
    )
    return lake.bronze_tweets.read(spark)


BRONZE_FLAT_TABLE_SQL = f"""
    SELECT {parts.FLAT_JSON_FIELDS}, stored_at AS ingested_at, folder_date AS partition_date
    FROM {parts.FILES} WHERE doc IS NOT NULL
"""


def bronze_insert_column_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only the post and author columns of raw records into a copy of the bronze table, and return it."""
    table = Lake.under(Workspace(spark, "insert").root).bronze_tweets
    table.overwrite(read_extract(spark, data_dir, "bronze_tweets"))
    records = flatten(read_extract(spark, data_dir, "raw_tweets"))
    catalog.insert_by_name(records.selectExpr(*schemas.POST_AND_AUTHOR.names), table)
    return table.read(spark)


BRONZE_INSERT_COLUMN_SUBSET_SQL = f"""
    SELECT * FROM bronze_tweets
    UNION ALL BY NAME SELECT {", ".join(schemas.POST_AND_AUTHOR.names)} FROM {parts.flatten_records()}
"""


def bronze_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return `bronze_tweets_view`, which adds derived columns to the bronze table."""
    return views.BRONZE_TWEETS.register(read_extract(spark, data_dir, "bronze_tweets"))


BRONZE_VIEW_SQL = f"SELECT *, {parts.DERIVED} FROM bronze_tweets"


def bronze_count_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows per date partition, newest first."""
    return charts.count_by_date(read_extract(spark, data_dir, "bronze_tweets"))


BRONZE_COUNT_BY_DATE_SQL = """
    SELECT partition_date, count(*) AS tweet_count FROM bronze_tweets GROUP BY ALL ORDER BY 1 DESC NULLS LAST
"""


def bronze_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five sample rows from the bronze table."""
    return charts.sample_rows(read_extract(spark, data_dir, "bronze_tweets"))
