"""Helpers for order-insensitive row comparison and for running reference SQL on Parquet tables."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect a result into a list of plain tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    exact_key = ["real" if isinstance(value, float) else repr(value) for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return (
        exact_key,
        [
            (math.isnan(value), 0.0 if math.isnan(value) else round(value, 7))
            for value in floats
        ],
    )


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows_equal(
    actual: DataFrame | pa.Table | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that rows match in any order, with a float tolerance to allow for summation order."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(collect_rows(expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the SQL output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert_rows_equal(actual, expected)
