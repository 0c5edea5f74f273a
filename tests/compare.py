"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from datetime import datetime
from pathlib import Path

import duckdb

from chirplake.sources.extracts import EXTRACTS

DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "array<string>": "VARCHAR[]"}


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with the extracts in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in EXTRACTS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def fetch_sql_rows(data_dir, sql):
    """Run `sql` in DuckDB against the extracts in `data_dir` and return all rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def physical_plan(df):
    """Return the output of `explain("formatted")` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def rows(df):
    """Collect a DataFrame as tuples, with naive UTC timestamps regardless of the system time zone."""

    def strip_tz(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return [
        tuple(map(strip_tz, row))
        for row in zip(*(column.to_pylist() for column in df.toArrow().columns))
    ]


def assert_same_rows(actual, expected, ordered=False):
    """Assert that two lists of rows are equal, with a tolerance of 1e-9 for floats."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
        return left == right

    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_rows(df, expected):
    """Assert that `df` matches `expected` (a list of tuples or a DataFrame), ignoring row order."""
    assert_same_rows(
        rows(df), expected if isinstance(expected, list) else rows(expected)
    )


def assert_matches_sql(df, data_dir, sql, ordered=False):
    """Assert that `df` has the same column names, types and rows as `sql` run against the extracts in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        actual_schema = [
            (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
        ]
        assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
        assert_same_rows(rows(df), expected.fetchall(), ordered)


def assert_gold_is_current(silver_df, lake, aggregates):
    """Assert that the stored `aggregates` match a full rebuild from `silver_df`."""
    for aggregate in aggregates:
        assert_rows(
            aggregate.table(lake).read(silver_df.sparkSession),
            aggregate.build(silver_df),
        )
