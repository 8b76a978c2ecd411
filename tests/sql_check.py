"""Helpers for comparing a query's result with its reference SQL, executed in DuckDB."""

import importlib
import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

import paymart

SQL_FILES = sorted(Path(paymart.__file__).parent.glob("*/sql/*.sql"))


def get_query_for_sql_file(sql_file: Path) -> Callable:
    queries = importlib.import_module(f"paymart.{sql_file.parent.parent.name}.queries")
    return getattr(queries, sql_file.stem)


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a relative tolerance. All other values must match exactly.
    """
    actual = actual_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in non_float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        for row_index, (actual_value, expected_value) in enumerate(pairs):
            use_tolerance = name not in non_float_columns and None not in (
                actual_value,
                expected_value,
            )
            is_close = use_tolerance and math.isclose(
                actual_value, expected_value, rel_tol=1e-9
            )
            assert actual_value == expected_value or is_close, (
                name,
                expected_value,
                actual.slice(row_index, 1).to_pylist(),
            )
