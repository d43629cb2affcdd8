"""Helpers for comparing results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in ``source_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(source_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    schema = [(field.name, _type_name(field.type)) for field in actual.schema]
    assert schema == [(field.name, _type_name(field.type)) for field in expected.schema]
    assert actual.num_rows == expected.num_rows

    exact_columns = [
        name
        for name, dtype in schema
        if dtype != "double" and not dtype.startswith("list")
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert actual_row == expected_row or _is_close(
            list(actual_row.values()), list(expected_row.values())
        ), (actual_row, expected_row)


def column(df: DataFrame, name: str, order_by: str = "id") -> list:
    """Collect the values of column ``name``, sorted by ``order_by``."""
    return df.toArrow().sort_by(order_by)[name].to_pylist()


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
