"""Helpers for comparing Spark results with DuckDB results or with each other, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Allow for differences in summation order and for 32-bit float precision.
TOLERANCE = 1e-6


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, order and types, and the same rows including duplicates."""
    left, right = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert _get_column_types(left) == _get_column_types(right)
    assert left.num_rows == right.num_rows
    for actual_row, expected_row in zip(_sorted_rows(left), _sorted_rows(right)):
        differences = {
            name: (a, b)
            for name, a, b in zip(left.column_names, actual_row, expected_row)
            if not _close(a, b)
        }
        assert not differences, f"{differences} in {actual_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort by non-float columns first, so that floating-point error cannot reorder rows that have a key."""
    dtypes = [field.type for field in table.schema]
    exact_indices = [
        i
        for i, dtype in enumerate(dtypes)
        if not pa.types.is_floating(dtype) and not pa.types.is_list(dtype)
    ]
    float_indices = [i for i, dtype in enumerate(dtypes) if pa.types.is_floating(dtype)]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [_sort_key(row[i]) for i in (*exact_indices, *float_indices)],
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (2,) if value != value else (1, value)


def _close(a: object, b: object) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=TOLERANCE, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
