"""Helpers for comparing Spark results with DuckDB results, other DataFrames and expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Sort on non-float values first, so floating-point error cannot reorder distinct rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    floats = [round(value, 6) for value in row if isinstance(value, float)]
    null_mask = [value is None for value in row]
    return (
        null_mask,
        exact_values,
        [(1, 0) if math.isnan(value) else (0, value) for value in floats],
    )


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]
    expected_rows = [
        tuple(
            float(value) if is_float and value is not None else value
            for value, is_float in zip(row, float_mask, strict=True)
        )
        for row in expected
    ]
    actual_rows = to_sorted_rows(table)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}: {actual_rows[:10]}"
    for row, expected_row in zip(actual_rows, sorted(expected_rows, key=_sort_key)):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{table.column_names}\n{row}\nexpected\n{expected_row}"


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(f.name, str(f.type)) for f in r.schema] for r in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema}\nexpected\n{expected_schema}"
    assert_rows_equal(actual, to_sorted_rows(expected))
