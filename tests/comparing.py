"""Compare Spark results with DuckDB results or with one another."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from gatewatch.schemas import TABLE_TYPES
from tests.tables import arrow_table

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with a view per table; tables not in ``data_dir`` are empty."""
    connection = duckdb.connect()
    for name, column_types in TABLE_TYPES.items():
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        else:
            connection.register(name, arrow_table(column_types, []))
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir) -> None:
    """Assert that the schema and rows match the DuckDB query, with a tolerance for doubles."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        value_pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _is_close(a, b, tolerance) for a, b in value_pairs
        ), f"{actual_row} != {expected_row}"


def _normalize_row(row) -> tuple:
    return tuple("<NaN>" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _sort_key(row: tuple):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
