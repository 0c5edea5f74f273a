"""Build, maintain and export the silver table."""

import logging
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirplake import schemas
from chirplake.functions.measures import (
    ENGAGEMENT_COUNTERS,
    DERIVED_COLUMN_SQL,
    with_derived_columns,
)
from chirplake.functions.times import timestamp_or_now
from chirplake.jobs import silver as jobs
from chirplake.operators import history, views
from chirplake.operators.groups import broadcast_if_small, last_per_key
from chirplake.plans import sql_parts as parts
from chirplake.plans.defaults import NOW, RUN_TIME, TODAY
from chirplake.sources.extracts import read_extract
from chirplake.sources.lake import Lake
from chirplake.sources.tables import Table
from chirplake.workspace import Workspace, temporary_workspace

log = logging.getLogger(__name__)

SECRET_SETTING = "spark.chirplake.export.secret"
# This key is public and therefore insecure. Use it only for trial runs; production exports need their own secret.
TRIAL_SECRET = "for-trial-exports-only"


def silver_clean(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Clean the raw records into a new silver table, keeping the first valid record per tweet, and return it."""
    table = Lake.under(Workspace(spark, "clean").root).silver_tweets
    jobs.load(read_extract(spark, data_dir, "raw_tweets"), table, "replace", run_time)
    return table.read(spark)


SILVER_CLEAN_SQL = f"""
    SELECT * EXCLUDE (stored_at, object_key), {parts.DERIVED},
           TIMESTAMP '2024-01-17 06:00:00' AS processed_at, DATE '2024-01-17' AS processing_date
    FROM {parts.CLEAN_RECORDS}
"""


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid and duplicate raw records and return them with their rejection reasons."""
    table = Lake.under(Workspace(spark, "rejects").root).rejected_records
    jobs.quarantine(read_extract(spark, data_dir, "raw_tweets"), table)
    return table.read(spark).select(
        "object_key", "tweet_id", "created_at", "reason", "kept_object_key"
    )


SILVER_REJECTS_SQL = f"""
    WITH judged AS (
        SELECT *, CASE WHEN tweet_id IS NULL THEN 'missing_id' WHEN text IS NULL THEN 'missing_text'
                       WHEN created_at IS NULL THEN 'missing_time'
                       WHEN {parts.parse_utc_timestamp("created_at")} IS NULL THEN 'bad_time' ELSE 'duplicate' END AS reason
        FROM raw_tweets)
    SELECT object_key, tweet_id, created_at, reason,
           CASE WHEN reason = 'duplicate' THEN first(object_key)
               OVER (PARTITION BY tweet_id, reason ORDER BY stored_at, object_key) END AS kept_object_key
    FROM judged QUALIFY kept_object_key IS DISTINCT FROM object_key
"""


def silver_merge_new(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge the raw records into a copy of silver and return all rows with an `inserted` flag."""
    table = Lake.under(Workspace(spark, "merge").root).silver_tweets
    table.overwrite(
        with_derived_columns(read_extract(spark, data_dir, "silver_tweets"))
    )
    at_run_time = F.col("processed_at") == timestamp_or_now(run_time)
    # Existing rows with the same processing timestamp must not be flagged as inserted by this run.
    existing = (
        table.read(spark)
        .filter(at_run_time)
        .select("tweet_id", "processed_at", F.lit(True).alias("earlier"))
    )
    jobs.load(read_extract(spark, data_dir, "raw_tweets"), table, "merge", run_time)
    merged = table.read(spark).join(
        broadcast_if_small(existing), ["tweet_id", "processed_at"], "left"
    )
    is_inserted = (at_run_time & F.col("earlier").isNull()).alias("inserted")
    return merged.select(
        "tweet_id",
        "processed_at",
        "processing_date",
        "created_at",
        "user_id",
        "total_engagement",
        is_inserted,
    )


SILVER_MERGE_NEW_SQL = f"""
    SELECT tweet_id, processed_at, processing_date, created_at, user_id, {parts.ENGAGEMENT} AS total_engagement,
           false AS inserted
    FROM silver_tweets
    UNION ALL
    SELECT tweet_id, TIMESTAMP '2024-01-17 06:00:00', DATE '2024-01-17', created_at, user_id, {parts.ENGAGEMENT}, true
    FROM {parts.CLEAN_RECORDS} WHERE tweet_id NOT IN (SELECT tweet_id FROM silver_tweets)
"""


def silver_upsert_counters(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write each tweet's latest row, upsert the latest raw counters, and return each tweet with its merge action."""
    workspace = Workspace(spark, "upsert")
    table = Lake.under(workspace.root).silver_tweets
    latest = last_per_key(
        read_extract(spark, data_dir, "silver_tweets"), ["tweet_id"], ["processed_at"]
    )
    table.after_shuffle(spark).overwrite(with_derived_columns(latest))
    actions = jobs.upsert_counters(
        read_extract(spark, data_dir, "raw_tweets"), table, workspace, run_time
    )
    merged = table.read(spark).select("tweet_id", "created_at", *ENGAGEMENT_COUNTERS)
    return merged.join(actions, "tweet_id", "left").fillna("unchanged", ["action"])


SILVER_UPSERT_COUNTERS_SQL = f"""
    WITH target AS (
        SELECT tweet_id, created_at, [retweet_count, like_count, reply_count, quote_count] AS counters
        FROM silver_tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY processed_at DESC) = 1
    ), source AS (
        SELECT tweet_id, created_at, [retweet_count, like_count, reply_count, quote_count] AS counters
        FROM {parts.deduplicate_valid(parts.flatten_records(), "stored_at DESC, object_key DESC")}
    ), merged AS (
        SELECT tweet_id, coalesce(t.created_at, s.created_at) AS created_at, coalesce(s.counters, t.counters) AS c,
               CASE WHEN t.counters IS NULL THEN 'inserted'
                    WHEN s.counters IS NULL OR s.counters IS NOT DISTINCT FROM t.counters THEN 'unchanged'
                    ELSE 'updated' END AS action
        FROM target t FULL JOIN source s USING (tweet_id))
    SELECT tweet_id, created_at, c[1] AS retweet_count, c[2] AS like_count, c[3] AS reply_count, c[4] AS quote_count,
           action
    FROM merged
"""


def silver_schema_evolution(
    spark: SparkSession, data_dir: str, widened_on: date = TODAY
) -> DataFrame:
    """Write older rows without the derived columns, append newer rows with them, and read both as one table."""
    table = Lake.under(Workspace(spark, "growth").root).silver_tweets
    silver = read_extract(spark, data_dir, "silver_tweets")
    before_schema_change = F.col("processing_date") < widened_on
    replace(table, schema=schemas.SILVER_WITHOUT_DERIVED).overwrite(
        silver.filter(before_schema_change)
    )
    table.append(with_derived_columns(silver.filter(~before_schema_change)))
    return table.read(spark).select(
        "tweet_id", "processed_at", "processing_date", *DERIVED_COLUMN_SQL
    )


SILVER_SCHEMA_GROWTH_SQL = f"""
    SELECT tweet_id, processed_at, processing_date, {parts.DERIVED}
    FROM silver_tweets WHERE processing_date >= DATE '2024-01-15'
    UNION ALL BY NAME
    SELECT tweet_id, processed_at, processing_date FROM silver_tweets WHERE processing_date < DATE '2024-01-15'
"""


def silver_repair_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of silver and report the rows and engagement removed per processing date."""
    workspace = Workspace(spark, "repair")
    table = Lake.under(workspace.root).silver_tweets
    silver = read_extract(spark, data_dir, "silver_tweets")
    table.overwrite(with_derived_columns(silver))
    removed = jobs.remove_duplicates(spark, table, workspace)
    before = silver.groupBy("processing_date").agg(F.count("*").alias("rows_before"))
    after = (
        table.read(spark)
        .groupBy("processing_date")
        .agg(F.count("*").alias("rows_after"))
    )
    return (
        before.join(after, "processing_date", "left")
        .join(removed, "processing_date", "left")
        .fillna(0)
    )


SILVER_REPAIR_REPEATS_SQL = f"""
    SELECT processing_date, count(*) AS rows_before, count(*) FILTER (copy = 1) AS rows_after,
           count(*) FILTER (copy > 1) AS rows_removed,
           coalesce(sum({parts.ENGAGEMENT}) FILTER (copy > 1), 0)::BIGINT AS engagement_removed
    FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY processed_at) AS copy FROM silver_tweets)
    GROUP BY ALL
"""


def silver_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the silver table versions, one per append, with summary statistics for each snapshot."""
    return history.summarize_versions(
        read_extract(spark, data_dir, "silver_tweets"), Workspace(spark, "versions")
    )


SILVER_TIME_TRAVEL_SQL = """
    SELECT row_number() OVER so_far - 1 AS version, processed_at, count(*) AS rows_added,
           count(*) FILTER (copy = 1) AS new_tweets, (sum(rows_added) OVER so_far)::BIGINT AS total_rows,
           (sum(new_tweets) OVER so_far)::BIGINT AS total_tweets, max(max(created_at)) OVER so_far AS newest_created_at
    FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY processed_at) AS copy FROM silver_tweets)
    GROUP BY processed_at WINDOW so_far AS (ORDER BY processed_at)
"""


def silver_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = NOW
) -> DataFrame:
    """Return the full silver snapshot as of `moment`, for reproducing point-in-time reports."""
    return history.as_of_time(read_extract(spark, data_dir, "silver_tweets"), moment)


SILVER_AS_OF_SQL = (
    "SELECT * FROM silver_tweets WHERE processed_at <= TIMESTAMP '2024-01-15 12:00:00'"
)


def silver_read_version(
    spark: SparkSession, data_dir: str, version: int = 100
) -> DataFrame:
    """Write a copy of silver and return its snapshot at `version`, capped at the latest available version."""
    table = Lake.under(Workspace(spark, "version").root).silver_tweets
    table.overwrite(
        with_derived_columns(read_extract(spark, data_dir, "silver_tweets"))
    )
    return history.as_of_version(table.read(spark), version, or_latest=True).drop(
        *DERIVED_COLUMN_SQL
    )


SILVER_READ_VERSION_SQL = """
    SELECT max(number) OVER () AS version, * EXCLUDE (number)
    FROM (SELECT *, dense_rank() OVER (ORDER BY processed_at) - 1 AS number FROM silver_tweets) WHERE number <= 100
"""


def tweet_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 tweet history and return each revision's validity period, changed columns and counters."""
    with temporary_workspace(spark, "revisions") as temp_workspace:
        revisions = history.build_revision_history(
            read_extract(spark, data_dir, "silver_tweets"), temp_workspace
        )
        table = Table(
            Workspace(spark, "history").path("revisions"),
            revisions.schema,
            "valid_from",
            clustered=True,
        )
        table.overwrite(revisions)
    revision_columns = [
        "tweet_id",
        "revision",
        "valid_from",
        "valid_to",
        "copies",
        "changed_columns",
    ]
    return table.read(spark).select(*revision_columns, *ENGAGEMENT_COUNTERS)


_CHANGED = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER own, '{name}', NULL)"
    for name in schemas.FLAT.names
)
TWEET_CHANGE_HISTORY_SQL = f"""
    WITH compared AS (
        SELECT *, row_number() OVER own AS place, count(*) OVER (PARTITION BY tweet_id) AS total,
               [name FOR name IN [{_CHANGED}] IF name IS NOT NULL] AS changed
        FROM silver_tweets WINDOW own AS (PARTITION BY tweet_id ORDER BY processed_at))
    SELECT tweet_id, (row_number() OVER own)::INT AS revision, processed_at AS valid_from,
           lead(processed_at) OVER own AS valid_to, coalesce(lead(place) OVER own, total + 1) - place AS copies,
           if(place = 1, [], changed) AS changed_columns, retweet_count, like_count, reply_count, quote_count
    FROM compared WHERE place = 1 OR len(changed) > 0 WINDOW own AS (PARTITION BY tweet_id ORDER BY processed_at)
"""


def silver_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return `silver_tweets_view`: silver with derived columns and influence and engagement levels."""
    silver = with_derived_columns(read_extract(spark, data_dir, "silver_tweets"))
    return views.SILVER_TWEETS.register(silver.selectExpr(*schemas.SILVER.names))


SILVER_VIEW_SQL = f"""
    SELECT * EXCLUDE (processed_at, processing_date), {parts.DERIVED}, processed_at, processing_date,
           {parts.INFLUENCE} AS influence_level,
           CASE WHEN total_engagement > 1000 THEN 'Viral' WHEN total_engagement > 100 THEN 'Popular'
                ELSE 'Regular' END AS engagement_level
    FROM silver_tweets
"""


def silver_pseudonymised_export(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Export silver with user identifiers replaced by keyed pseudonyms and return the exported rows.

    If `secret` is None, read `SECRET_SETTING` from the Spark config, falling back to `TRIAL_SECRET` with a warning.
    """
    secret = spark.conf.get(SECRET_SETTING, TRIAL_SECRET) if secret is None else secret
    if secret == TRIAL_SECRET:
        log.warning(
            "Anyone can recompute these pseudonyms. Set %s for a real export.",
            SECRET_SETTING,
        )
    path = Workspace(spark, "export").path("tweets")
    return jobs.export_pseudonymised(
        read_extract(spark, data_dir, "silver_tweets"), path, secret
    ).read(spark)
