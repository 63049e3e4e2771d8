"""Helpers for comparing Spark results with DuckDB query results, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def count_parquet_rows(folder: str | Path) -> int:
    """Count the rows in all Parquet files under a directory, including hidden subdirectories."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples in a deterministic order, with timestamps as naive UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = [
        column.cast(_normalize_type(column.type)).to_pylist()
        for column in table.columns
    ]
    return _sorted(zip(*columns))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for float summation order."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = _sorted(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of the SQL query."""
    expected = run_sql(sql, data_dir)
    schemas = [
        [(f.name, _normalize_type(f.type)) for f in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_rows_equal(actual, to_sorted_rows(expected))


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sorted(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error cannot change the order."""

    def sort_key(row: tuple):
        exact_values = [str(v) for v in row if not isinstance(v, float)]
        rounded_floats = [float(f"{v:.9g}") for v in row if isinstance(v, float)]
        return [v is None for v in row], exact_values, rounded_floats

    return sorted(map(tuple, rows), key=sort_key)
