"""Health metrics for the pipeline layers: throughput, errors, latency, growth and completeness."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from chirplake import schemas
from chirplake.functions.times import parse_timestamp
from chirplake.operators.cleaning import REQUIRED_COLUMNS, get_first_processed
from chirplake.operators.decoding import decode
from chirplake.operators.messages import classify_messages
from chirplake.operators.ordering import exact_quantiles
from chirplake.workspace import Workspace

LATENCY_PERCENTILES = {"p50_seconds": 50, "p95_seconds": 95, "p99_seconds": 99}
# Buckets span about four seconds, keeping both microseconds per bucket and buckets per year under 8 million.
LATENCY_BUCKET_BITS = 22


def compute_error_rates(messages: DataFrame) -> DataFrame:
    """Count accepted and rejected messages per arrival date and log partition, broken down by rejection reason."""
    reasons = ("empty", "malformed", "not_object")
    return (
        classify_messages(messages)
        .groupBy(F.to_date("arrived_at").alias("day"), "partition_id")
        .agg(
            F.count("*").alias("messages"),
            *(
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in reasons
            ),
            F.count_if(F.col("reason").isNull()).alias("accepted"),
            (F.count("reason") / F.count("*")).alias("error_rate"),
        )
    )


def compute_run_funnel(documents: DataFrame) -> DataFrame:
    """Count the files in each daily run by outcome: corrupt, invalid, duplicate or written."""
    records = decode(documents, schemas.subset(schemas.TWEET, *REQUIRED_COLUMNS))
    is_valid = (
        F.col("text").isNotNull() & parse_timestamp(F.col("created_at")).isNotNull()
    )
    per_tweet = records.groupBy(
        "folder_date", F.when(is_valid, F.col("tweet_id")).alias("valid_id")
    ).agg(F.count("*").alias("files"), F.count_if("corrupt").alias("corrupt"))
    per_run = per_tweet.groupBy("folder_date").agg(
        F.sum("files").alias("files"),
        F.sum("corrupt").alias("corrupt"),
        F.sum(F.when(F.col("valid_id").isNull(), F.col("files")).otherwise(0)).alias(
            "failed"
        ),
        F.count("valid_id").alias("written"),
    )
    return per_run.selectExpr(
        "folder_date",
        "files",
        "corrupt",
        "failed - corrupt AS invalid",
        "files - failed - written AS duplicates",
        "written",
        "failed / files AS error_rate",
    )


def compute_throughput(arrivals_by_layer: Mapping[str, DataFrame]) -> DataFrame:
    """Compute hourly and peak-minute row counts, given a single-column DataFrame of arrival times per layer.

    Every day on which a layer received data is filled out to 24 hours, so outages show as zeros.
    """
    layer_dfs = [
        df.toDF("at").withColumn("layer", F.lit(layer))
        for layer, df in arrivals_by_layer.items()
    ]
    per_minute = (
        reduce(DataFrame.union, layer_dfs)
        .groupBy("layer", F.date_trunc("minute", "at").alias("minute"))
        .count()
    )
    per_hour = per_minute.groupBy(
        "layer", F.date_trunc("hour", "minute").alias("hour")
    ).agg(
        F.struct(F.sum("count").alias("records"), F.max("count").alias("peak")).alias(
            "load"
        )
    )
    per_day = per_hour.groupBy("layer", F.date_trunc("day", "hour").alias("day")).agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "load"))).alias("loads")
    )
    all_hours = per_day.withColumn(
        "hour",
        F.explode(F.expr("sequence(day, day + INTERVAL 23 HOURS, INTERVAL 1 HOUR)")),
    )
    hourly_load = F.try_element_at("loads", "hour")
    return all_hours.select(
        "layer",
        "hour",
        F.zeroifnull(hourly_load["records"]).alias("records"),
        (F.zeroifnull(hourly_load["records"]) / 3600).alias("per_second"),
        F.zeroifnull(hourly_load["peak"]).alias("peak_minute_records"),
    )


def compute_latency(silver: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute exact quantiles of the latency from tweet creation to first appearance in silver, per processing date."""
    first_processed = get_first_processed(
        silver,
        "processing_date",
        (F.unix_micros("processed_at") - F.unix_micros("created_at")).alias("micros"),
        (F.to_date("created_at") < F.col("processing_date")).alias("earlier_day"),
    )
    latencies = workspace.store(first_processed.drop("tweet_id", "processed_at"))
    totals = latencies.groupBy("processing_date").agg(
        F.count("*").alias("tweets"),
        F.count_if("earlier_day").alias("from_earlier_days"),
        F.max("micros").alias("max_seconds"),
    )
    quantiles = exact_quantiles(
        latencies,
        "processing_date",
        "micros",
        LATENCY_PERCENTILES,
        LATENCY_BUCKET_BITS,
        workspace,
    )
    seconds_cols = [
        (F.col(name) / 1e6).alias(name)
        for name in (*LATENCY_PERCENTILES, "max_seconds")
    ]
    return totals.join(quantiles, "processing_date").select(
        "processing_date", "tweets", "from_earlier_days", *seconds_cols
    )


def compute_storage_growth(documents: DataFrame) -> DataFrame:
    """Compute files and bytes stored per day, the running total, and the growth rate relative to the previous total."""
    size_bytes = F.octet_length("body").cast("long")
    per_day = documents.groupBy(F.to_date("stored_at").alias("day")).agg(
        F.count("*").alias("files"),
        F.sum(size_bytes).alias("bytes"),
        F.max(size_bytes).alias("largest_file"),
    )
    # An unpartitioned window is safe here because there is only one row per calendar day to sort.
    running_totals = per_day.withColumn(
        "total_bytes", F.sum("bytes").over(Window.orderBy("day"))
    )
    return running_totals.withColumn(
        "growth_rate", F.try_divide("bytes", F.col("total_bytes") - F.col("bytes"))
    )


def reconcile_layers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return each tweet's row counts in both layers and its status: loaded, no_source, pending or invalid.

    The layers are unioned and aggregated once rather than joined, so duplicates are combined before the shuffle.
    """
    is_loadable = F.col("text").isNotNull() & F.col("created_at").isNotNull()
    combined = bronze.select(
        "tweet_id", "ingested_at", is_loadable.alias("loadable")
    ).unionByName(silver.select("tweet_id", "processed_at"), allowMissingColumns=True)
    per_tweet = (
        combined.filter(F.col("tweet_id").isNotNull())
        .groupBy("tweet_id")
        .agg(
            F.count("loadable").alias("bronze_rows"),
            F.count_if(F.col("loadable").isNull()).alias("silver_rows"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.min("processed_at").alias("first_processed_at"),
            F.bool_or("loadable").alias("loadable"),
        )
    )
    status = (
        F.when(F.col("bronze_rows") == 0, "no_source")
        .when(F.col("silver_rows") > 0, "loaded")
        .when(F.col("loadable"), "pending")
        .otherwise("invalid")
    )
    return per_tweet.select(
        "tweet_id",
        status.alias("status"),
        "bronze_rows",
        "silver_rows",
        "first_ingested_at",
        "first_processed_at",
    )


def count_missing_values(df: DataFrame, group_col: str) -> DataFrame:
    """Group by `group_col` and count the null and empty values in all other columns in a single pass."""

    def build_profile_sql(field: StructField) -> str:
        empty_conditions = {
            StringType: f"`{field.name}` = ''",
            ArrayType: f"size(`{field.name}`) = 0",
        }
        empty_condition = empty_conditions.get(type(field.dataType))
        return (
            f"struct('{field.name}' AS column_name, count(*) - count(`{field.name}`) AS null_rows, "
            f"{f'count_if({empty_condition})' if empty_condition else '0L'} AS empty_rows)"
        )

    profiles_sql = ", ".join(
        build_profile_sql(field) for field in df.schema if field.name != group_col
    )
    per_group = df.groupBy(group_col).agg(
        F.count("*").alias("total_rows"),
        F.expr(f"array({profiles_sql})").alias("profiles"),
    )
    missing_rate_sql = "(null_rows + empty_rows) / total_rows AS missing_rate"
    per_column = per_group.select(group_col, "total_rows", F.inline("profiles"))
    return per_column.selectExpr(
        group_col,
        "column_name",
        "total_rows",
        "null_rows",
        "empty_rows",
        missing_rate_sql,
    )
