"""Cross-layer jobs: scheduled runs, SQL catalog setup and retention."""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirplake import schemas
from chirplake.actions import run_concurrently
from chirplake.functions.measures import with_derived_columns
from chirplake.functions.times import timestamp_or_now
from chirplake.jobs import catalog, daily, gold, maintenance, silver
from chirplake.jobs.retention import RetentionPolicy, expire_partitions
from chirplake.plans import gold as gold_plans
from chirplake.plans import sql_parts as parts
from chirplake.plans.defaults import NOW, RUN_TIME, TODAY
from chirplake.sources.bronze import PackedObjects
from chirplake.sources.extracts import extract_path, read_extract
from chirplake.sources.lake import Lake
from chirplake.sources.tables import Table
from chirplake.workspace import Workspace


def daily_layers_run(
    spark: SparkSession, data_dir: str, day: date = TODAY, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Append one day of bronze to a copy of silver, rebuild gold, and return the core tables' unioned tweet counts."""
    lake = Lake.under(Workspace(spark, "daily").root)
    lake.silver_tweets.overwrite(
        with_derived_columns(read_extract(spark, data_dir, "silver_tweets"))
    )
    bronze = PackedObjects(extract_path(data_dir, "bronze_objects"))
    daily.run_layers(spark, bronze, lake, day, daily.RunConfig("append", run_time))
    return gold_plans.union_core_tables(spark, lake).select(
        "gold_table", "period", "key_1", "key_2", "tweet_count"
    )


DAILY_LAYERS_RUN_SQL = f"""
    WITH files AS (SELECT * FROM {parts.FLAT_FILES} WHERE folder_date = DATE '2024-01-15'),
         appended AS (SELECT * FROM silver_tweets UNION ALL BY NAME SELECT * FROM {parts.deduplicate_valid("files")})
    SELECT gold_table, period, key_1, key_2, tweet_count
    FROM (WITH silver_tweets AS (FROM appended) {gold_plans.GOLD_REBUILD_ALL_SQL})
    WHERE EXISTS (FROM files)
"""


def full_history_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild silver and gold from all bronze files and return the gold user table."""
    lake = Lake.under(Workspace(spark, "history").root)
    bronze = PackedObjects(extract_path(data_dir, "bronze_objects"))
    daily.run_layers(spark, bronze, lake, run=daily.RunConfig("replace", run_time))
    return gold.CORE_USERS.table(lake).read(spark)


FULL_HISTORY_RUN_SQL = f"""
    WITH silver_tweets AS {parts.deduplicate_valid(parts.FLAT_FILES)} {gold_plans.GOLD_ACTIVE_USERS_CORE_SQL}
"""


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = NOW,
    last_run: datetime = RUN_TIME,
) -> DataFrame:
    """Restart a run interrupted between silver and gold, rerun on all records, and return the language table."""
    lake = Lake.under(Workspace(spark, "rerun").root)
    records = read_extract(spark, data_dir, "raw_tweets")
    first_batch = records.filter(F.col("stored_at") < timestamp_or_now(first_run))
    silver.load(first_batch, lake.silver_tweets, "merge", first_run)
    daily.run_records(first_batch, lake, daily.RunConfig("merge", first_run))
    daily.run_records(records, lake, daily.RunConfig("merge", last_run))
    return gold.CORE_LANGUAGES.table(lake).read(spark)


DAILY_RUN_RESTART_SQL = f"WITH silver_tweets AS {parts.CLEAN_RECORDS} {gold_plans.GOLD_METRICS_BY_LANGUAGE_CORE_SQL}"


def landed_folders_to_gold(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Land the message log as JSON files, build silver and gold, and return the core tables' unioned tweet counts."""
    lake = Lake.under(Workspace(spark, "landed").root)
    daily.land_and_run(
        read_extract(spark, data_dir, "topic_messages"),
        lake,
        daily.RunConfig(time=run_time),
    )
    return gold_plans.union_core_tables(spark, lake).select(
        "gold_table", "period", "key_1", "key_2", "tweet_count"
    )


LANDED_FOLDERS_TO_GOLD_SQL = f"""
    WITH decoded AS (SELECT arrived_at, partition_id, msg_offset, {parts.FLAT_JSON_FIELDS} FROM {parts.MESSAGES}),
         silver_tweets AS {parts.deduplicate_valid("decoded", "arrived_at, partition_id, msg_offset")}
    SELECT gold_table, period, key_1, key_2, tweet_count FROM ({gold_plans.GOLD_REBUILD_ALL_SQL})
"""


def lake_maintenance_run(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    retention: RetentionPolicy = RetentionPolicy(),
) -> DataFrame:
    """Apply retention to a lake, deduplicate it, upsert the raw records, and return the hourly hashtag table."""
    workspace = Workspace(spark, "maintenance")
    hashtags = gold.POPULAR_HASHTAGS
    lake = Lake.under(workspace.root)
    lake.silver_tweets.overwrite(
        with_derived_columns(read_extract(spark, data_dir, "silver_tweets"))
    )
    gold.update(spark, lake, [hashtags])
    maintenance.run_maintenance(
        read_extract(spark, data_dir, "raw_tweets"),
        lake,
        [hashtags],
        now,
        retention,
        workspace,
    )
    return (
        hashtags.table(lake)
        .read(spark)
        .select("hour", "hashtag", "tweet_count", "total_engagement")
    )


LAKE_MAINTENANCE_RUN_SQL = f"""
    WITH kept AS (
        FROM silver_tweets WHERE processing_date >= DATE '2024-01-15' - 90
        QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY processed_at) = 1
    ), incoming AS (
        SELECT tweet_id, created_at, hashtags, {parts.ENGAGEMENT} AS engagement
        FROM {parts.deduplicate_valid(parts.flatten_records(), "stored_at DESC, object_key DESC")}
    ), counted AS (
        SELECT created_at, hashtags, {parts.ENGAGEMENT} AS engagement
        FROM silver_tweets WHERE processing_date < DATE '2024-01-15' - 90
        UNION ALL
        SELECT k.created_at, k.hashtags, if(i.tweet_id IS NULL, {parts.ENGAGEMENT}, i.engagement)
        FROM kept k LEFT JOIN incoming i ON i.tweet_id = k.tweet_id
        UNION ALL
        SELECT created_at, hashtags, engagement FROM incoming ANTI JOIN kept USING (tweet_id))
    SELECT {parts.HOUR} AS hour, hashtag, count(*) AS tweet_count, sum(engagement)::BIGINT AS total_engagement
    FROM {parts.explode_hashtags("counted")} WHERE created_at >= DATE '2024-01-15' - 365 GROUP BY ALL
"""


def layer_catalog_setup(
    spark: SparkSession, data_dir: str, prefix: str = "", lake: Lake | None = None
) -> DataFrame:
    """Load the seven tables, create their namespaces and views, and return the row count of each catalog object.

    Catalog entries can outlive the application, so the tables use a fixed `lake`, by default in the warehouse.
    """
    lake = lake or catalog.get_default_lake(spark, prefix)
    bronze_rows, silver_rows = (
        read_extract(spark, data_dir, name)
        for name in ("bronze_tweets", "silver_tweets")
    )
    catalog.load_tables(bronze_rows, silver_rows, lake)
    catalog.set_up_catalog(spark, lake, prefix)
    return Workspace(spark, "counts").store(
        catalog.count_catalog_rows(spark, lake, prefix)
    )


LAYER_CATALOG_SETUP_SQL = " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{name}' AS object_name, '{kind}' AS kind, count(*) AS row_count FROM ({query})"
    for layer, query, *names in [
        ("bronze", "FROM bronze_tweets", "tweets", "tweets_view"),
        ("silver", "FROM silver_tweets", "tweets", "tweets_view"),
        (
            "gold",
            gold_plans.GOLD_POPULAR_HASHTAGS_SQL,
            "popular_hashtags_by_hour",
            "popular_hashtags_view",
        ),
        (
            "gold",
            gold_plans.GOLD_ACTIVE_USERS_SQL,
            "active_users_by_day",
            "active_users_view",
        ),
        (
            "gold",
            gold_plans.GOLD_VOLUME_BY_REGION_SQL,
            "tweet_volume_by_region",
            "regional_activity_view",
        ),
        (
            "gold",
            gold_plans.GOLD_METRICS_BY_LANGUAGE_SQL,
            "tweet_metrics_by_language",
            "language_metrics_view",
        ),
        ("gold", gold_plans.GOLD_HOURLY_SUMMARY_SQL, "hourly_activity_summary"),
    ]
    for name, kind in zip(names, ("table", "view"), strict=False)
)


def layer_retention(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    retention: RetentionPolicy = RetentionPolicy(),
) -> DataFrame:
    """Expire old partitions from copies of the three layers and return the expired and retained row counts."""
    workspace = Workspace(spark, "retention")
    lake = Lake.under(workspace.root)
    tweets = read_extract(spark, data_dir, "silver_tweets")
    bronze_table = Table(f"{lake.bronze}/objects", schemas.DOCUMENT, "folder_date")
    layers = {
        "bronze": (bronze_table, read_extract(spark, data_dir, "bronze_objects")),
        "silver": (lake.silver_tweets, with_derived_columns(tweets)),
        "gold": (
            gold.VOLUME_BY_REGION.table(lake),
            gold.VOLUME_BY_REGION.build(tweets),
        ),
    }
    run_concurrently(
        spark, *(partial(table.overwrite, df) for table, df in layers.values())
    )

    def expire_layer(layer: str, table: Table) -> DataFrame:
        cutoff = retention.cutoff(layer, today)
        expired = expire_partitions(spark, table, cutoff, workspace)
        return table.read(spark).agg(
            F.lit(layer).alias("layer"),
            F.lit(cutoff).alias("cutoff_date"),
            F.lit(expired.rows).cast("long").alias("expired_rows"),
            F.count("*").alias("kept_rows"),
            F.min(F.to_date(table.dated_by)).alias("oldest_kept"),
        )

    return reduce(
        DataFrame.union,
        [expire_layer(layer, table) for layer, (table, _) in layers.items()],
    )


LAYER_RETENTION_SQL = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, DATE '2024-01-15' - {retention_days} AS cutoff_date,
               count(*) FILTER (day < DATE '2024-01-15' - {retention_days}) AS expired_rows,
               count(*) FILTER (day >= DATE '2024-01-15' - {retention_days}) AS kept_rows,
               min(day) FILTER (day >= DATE '2024-01-15' - {retention_days}) AS oldest_kept
        FROM (SELECT {date_expr} AS day FROM {source})"""
    for layer, retention_days, date_expr, source in [
        ("bronze", 30, "folder_date", "bronze_objects"),
        ("silver", 90, "processing_date", "silver_tweets"),
        ("gold", 365, "hour::DATE", f"({gold_plans.GOLD_VOLUME_BY_REGION_SQL})"),
    ]
)
