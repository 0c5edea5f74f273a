"""Register the lake layers as SQL namespaces, tables and views.

Tables are external: the catalog only references lake paths, so it can be recreated after a restart
and dropping an entry never deletes data files. Jobs register the partitions that they write.
"""

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chirplake.actions import run_concurrently
from chirplake.functions.measures import with_derived_columns
from chirplake.jobs import gold
from chirplake.operators import views
from chirplake.sources import folders
from chirplake.sources.lake import Lake
from chirplake.sources.tables import Table

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")


def tables(lake: Lake) -> dict[tuple[str, str], Table]:
    """Return the seven catalog tables, keyed by (layer, name)."""
    return {
        ("bronze", "tweets"): lake.bronze_tweets,
        ("silver", "tweets"): lake.silver_tweets,
        **{
            ("gold", aggregate.name): aggregate.table(lake)
            for aggregate in gold.FULL_TABLES
        },
    }


def load_tables(bronze_df: DataFrame, silver_df: DataFrame, lake: Lake) -> None:
    """Overwrite all seven tables from flattened bronze and silver DataFrames."""
    run_concurrently(
        bronze_df.sparkSession,
        partial(lake.bronze_tweets.overwrite, bronze_df),
        partial(lake.silver_tweets.overwrite, with_derived_columns(silver_df)),
        partial(gold.rebuild, silver_df, lake, gold.FULL_TABLES),
    )


def set_up_catalog(spark: SparkSession, lake: Lake, prefix: str = "") -> None:
    """Create any missing namespaces and tables, recover their partitions, and replace the views.

    `prefix` is prepended to namespace names so that multiple lakes can share one catalog.
    """
    for layer in LAYERS:
        create_namespace(spark, prefix + layer, getattr(lake, layer))
    for (layer, name), table in tables(lake).items():
        register_table(spark, f"{prefix}{layer}.{name}", table)
    for view in views.ALL_VIEWS:
        namespace = prefix + view.layer
        table = tables(lake)[view.layer, view.table]
        query = view.sql(
            f"{namespace}.{view.table}",
            table.schema.names,
            typical=_recent_partitions_predicate(spark, table),
        )
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{view.name} AS {query}")
    log.info("Namespaces: %s", ", ".join(list_namespaces(spark)))


def list_namespaces(spark: SparkSession) -> list[str]:
    """Return the names of all namespaces in the catalog."""
    return [name for (name,) in spark.sql("SHOW NAMESPACES").collect()]


def count_catalog_rows(spark: SparkSession, lake: Lake, prefix: str = "") -> DataFrame:
    """Count the rows in every table and view, querying each by its catalog name."""
    objects = [(layer, name, "table") for layer, name in tables(lake)]
    objects += [(view.layer, view.name, "view") for view in views.ALL_VIEWS]
    count_queries = [
        f"SELECT '{layer}' AS layer, '{name}' AS object_name, '{kind}' AS kind, count(*) AS row_count "
        f"FROM {prefix}{layer}.{name}"
        for layer, name, kind in objects
    ]
    return spark.sql(" UNION ALL ".join(count_queries))


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {_location_literal(spark, location)}"
    )


def register_table(spark: SparkSession, name: str, table: Table) -> None:
    """Register `table` in the catalog as `name`. Later writes and expiries keep its partition metadata in sync."""
    _create_table(spark, name, table)
    folders.make_folder(spark, table.note_path(f"names/{name}"))
    table.announce(spark)


def insert_by_name(df: DataFrame, table: Table) -> None:
    """Insert `df` into `table` via SQL, matching columns by name and filling missing columns with null."""
    spark = df.sparkSession
    temp_table_name = f"insert_{uuid.uuid4().hex}"
    columns = ", ".join(df.columns)
    _create_table(spark, temp_table_name, table)
    try:
        spark.sql(
            f"INSERT INTO {temp_table_name} ({columns}) SELECT {columns} FROM {{rows}}",
            rows=df,
        )
    finally:
        spark.sql(f"DROP TABLE {temp_table_name}")
    table.announce(spark)


def get_default_lake(spark: SparkSession, prefix: str = "") -> Lake:
    """Return a lake under the warehouse directory, which has the same lifetime as the catalog entries."""
    return Lake.under(
        f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{prefix}lake"
    )


def _create_table(spark: SparkSession, name: str, table: Table) -> None:
    if spark.catalog.tableExists(name) and not table.is_known_as(spark, name):
        raise ValueError(f"{name} exists and is not an external table at {table.path}.")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.stored_schema.toDDL()}) USING {table.format} "
        f"PARTITIONED BY ({', '.join(table.partitioning)}) LOCATION {_location_literal(spark, table.path)}"
    )


def _recent_partitions_predicate(spark: SparkSession, table: Table) -> str:
    """Build a predicate for the two latest existing date partitions, plus yesterday and today at query time."""
    date_literals = [
        f"DATE '{day.isoformat()}'" for day in table.date_folders.dates(spark)[-2:]
    ]
    return f"{table.partition} IN ({', '.join([*date_literals, 'current_date() - 1', 'current_date()'])})"


def _location_literal(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path` as a SQL literal; a relative path would resolve against the warehouse."""
    return (
        "'"
        + folders.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )
