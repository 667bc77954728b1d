"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from touchmark.sources.schemas import SCHEMAS


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Register the input tables in ``source_dir`` as DuckDB views and run ``sql`` against them."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            files = path / "**" / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        exact = [
            (value is not None, value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]
        rounded = [
            (value is not None, round(value or 0, 6))
            for value, is_float in zip(row, float_mask)
            if is_float
        ]
        return exact + rounded

    float_mask = [pa.types.is_floating(data_type) for data_type in table.schema.types]
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-12)
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, source_dir: str, sql: str) -> int:
    """Assert that ``result_df`` matches the output of ``sql`` on ``source_dir``, and return the row count."""
    expected = run_sql(source_dir, sql)
    assert_same_table(result_df.toArrow(), expected)
    return expected.num_rows
