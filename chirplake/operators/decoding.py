"""Parse JSON text into typed, nested records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chirplake import schemas
from chirplake.functions import json_text


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate `expr` once per row however often it is referenced.

    Predicate pushdown inlines a projected expression into every filter on it, which for a JSON parse
    multiplies the cost of the job. Wrapping the expression in a generator (`explode`) prevents this.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def decode(
    documents: DataFrame, schema: StructType = schemas.TWEET, column: str = "body"
) -> DataFrame:
    """Parse the JSON in `column`, adding a `corrupt` flag and the fields of `schema`. Keeps all rows.

    A document is corrupt, and all its fields are null, unless it is exactly one well-formed object. Missing
    fields and failed casts yield null without affecting other fields; unknown fields are ignored.
    """
    parsed = with_column_evaluated_once(
        documents, "_members", json_text.parse_json_object(F.col(column), schema)
    )
    field_exprs = [
        f"{json_text.cast_field_sql(column, '_members', f.name, f.dataType)} AS `{f.name}`"
        for f in schema
    ]
    return parsed.selectExpr(
        *documents.columns, "_members IS NULL AS corrupt", *field_exprs
    )


def flag_corrupt(documents: DataFrame) -> DataFrame:
    """Add a `corrupt` flag without decoding: true unless `body` is exactly one well-formed JSON object."""
    return with_column_evaluated_once(
        documents, "corrupt", ~json_text.is_json_object(F.col("body"))
    )


def profile_json_fields(documents: DataFrame) -> DataFrame:
    """Count documents per top-level field and JSON type, with first-seen and last-seen timestamps.

    A duplicate key within an object is counted once, using its last value.
    """
    parsed = with_column_evaluated_once(
        flag_corrupt(documents).filter(~F.col("corrupt")),
        "members",
        json_text.parse_tagged_members(F.col("body")),
    )
    keys = F.col("members.key")
    last_occurrences = F.filter(
        F.reverse("members"),
        lambda member, i: F.array_position(F.reverse(keys), member["key"]) == i + 1,
    )
    unique_members = F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), F.col("members")
    ).otherwise(last_occurrences)
    member = F.col("member")
    return (
        parsed.select("stored_at", F.explode(unique_members).alias("member"))
        .groupBy(
            json_text.get_member_name(member).alias("field"),
            json_text.get_member_type(member).alias("json_type"),
        )
        .agg(
            F.count("*").alias("files"),
            F.min("stored_at").alias("first_stored_at"),
            F.max("stored_at").alias("last_stored_at"),
        )
        .withColumn("expected", F.col("field").isin(schemas.TWEET.names))
    )
