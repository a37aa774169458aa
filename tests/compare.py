"""Helpers for querying Parquet tables with DuckDB and comparing results regardless of row order."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(data_dir: str | Path, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(query).fetchall()


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value:.10g}"
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def to_multiset(rows: DataFrame | list) -> Counter:
    """Return the rows as a multiset, with floats rounded to ten significant digits."""
    return Counter(
        map(
            _normalize_value,
            rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else rows,
        )
    )


def assert_matches_sql(actual_df: DataFrame, data_dir: str | Path, query: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert actual_df.columns == expected.columns
        assert to_multiset(actual_df) == to_multiset(expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
