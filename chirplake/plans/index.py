"""Look up the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chirplake.plans import (
    bronze,
    dashboards,
    estimates,
    gold,
    ingest,
    monitoring,
    networks,
    predictions,
    runs,
    silver,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingest,
    runs,
    bronze,
    silver,
    gold,
    dashboards,
    monitoring,
    streams,
    networks,
    estimates,
    predictions,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function in this package that takes (spark, data_dir), keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for `query`, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
