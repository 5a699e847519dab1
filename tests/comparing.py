"""Assertion helpers that compare Spark results with expected rows and DuckDB reference queries."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = (
    "crime_archive",
    "crime_recent",
    "crime_updates",
    "crime_csv_lines",
    "census_blocks",
    "census_files",
    "zip_income",
    "police_stations",
)
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw table in ``folder``."""
    connection = duckdb.connect()
    for name in RAW_TABLES:
        path = Path(folder, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"unmatched: {(actual[len(expected):] + expected[len(actual):])[:5]}"


def assert_matches_sql(df: DataFrame, query: str, folder: str | Path) -> None:
    """Assert that ``df`` has the same schema and rows as ``query`` run in DuckDB on the tables in ``folder``."""
    with connect_duckdb(folder) as connection:
        relation = connection.sql(query)
        types = [
            SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
            for duckdb_type in relation.types
        ]
        expected_schema = list(zip(relation.columns, types, strict=True))
        assert df.dtypes == expected_schema, f"{df.dtypes} != {expected_schema}"
        assert_rows_equal(df, relation.fetchall())


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]
