"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "bar_feed",
    "stored_bars",
    "cache_files",
    "sh_listing",
    "sz_listing",
    "watch_rules",
    "trading_days",
    "provider_answers",
)
DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(str(Path(folder, f"{table}.parquet"))).create_view(
            table
        )
    return connection


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.sql(sql).fetchall()


def collect_spark_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> int:
    """Assert that columns, types and rows match the query result, and return the row count."""
    with connect(folder) as connection:
        expected = connection.sql(sql)
        expected_types = [
            DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        expected_rows = expected.fetchall()
    assert_same_rows(df, expected_rows)
    return len(expected_rows)


def assert_same_rows(
    actual: DataFrame | list[tuple],
    expected: DataFrame | list[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows are equal, ignoring order and comparing doubles within ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(
            collect_spark_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(
            actual, expected, rel_tol=min(tolerance, 1e-9), abs_tol=tolerance
        )
    return actual == expected


def _row_sort_key(row: tuple) -> tuple[str, list[float]]:
    """Return a sort key with exact values first, so floating-point error cannot reorder rows."""
    exact_values = [value for value in row if not isinstance(value, float | None)]
    return repr(exact_values), [value for value in row if isinstance(value, float)]
