"""Helpers for comparing query results against DuckDB, ignoring row order and floating-point error."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stintlake.sources.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
                )
        return pa.table(connection.sql(sql))


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[name], right[name]) for name in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return type(left) is type(right) and left == right


def _sort_rows(table: pa.Table) -> list[dict]:
    """Sort rows by the non-float columns first, so that floating-point error cannot reorder them."""
    exact_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    float_columns = [name for name in table.column_names if name not in exact_columns]

    def sort_key(row: dict) -> tuple:
        float_values = (row[name] for name in float_columns)
        return repr([row[name] for name in exact_columns]), [
            str(value and round(value, 6) + 0.0) for value in float_values
        ]

    return sorted(table.to_pylist(), key=sort_key)


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, column order, values and value types match, ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.num_rows == expected_table.num_rows
    for row, expected_row in zip(_sort_rows(actual_table), _sort_rows(expected_table)):
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_close(row[name], expected_row[name])
        }
        assert not mismatches, f"(got, expected) {mismatches} in {row}"
