"""Helpers to query the input tables with DuckDB and compare results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-10


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.sql(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def assert_results_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | list[dict],
    absolute=ABSOLUTE_TOLERANCE,
):
    """Assert that columns match in order and rows match in any order, comparing floats within a tolerance."""
    actual_rows = to_records(actual)
    expected_rows = expected if isinstance(expected, list) else to_records(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    if not actual_rows:
        return
    assert list(actual_rows[0]) == list(expected_rows[0])
    float_columns = {
        name
        for row in actual_rows + expected_rows
        for name, value in row.items()
        if isinstance(value, float)
    }
    sort_columns = sorted(actual_rows[0], key=lambda name: name in float_columns)

    def sort_key(row):
        return [
            (
                row[name] is None,
                _is_nan(row[name]),
                0 if row[name] is None or _is_nan(row[name]) else row[name],
            )
            for name in sort_columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual_rows, key=sort_key), sorted(expected_rows, key=sort_key)
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name], absolute)
            for name in sort_columns
        ), f"{actual_row} instead of {expected_row}"


def _is_nan(value) -> bool:
    return isinstance(value, float) and math.isnan(value)


def _values_match(actual, expected, absolute: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = _is_nan(actual) and _is_nan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=absolute
        )
    return actual == expected
