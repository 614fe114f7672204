"""Helpers for comparing Spark results with DuckDB results or plain Python rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gantryflow import plain_sql
from gantryflow.sources.schemas import TABLES


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``. The query may reference the library's ``.sql`` files."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE TABLE {name} AS SELECT * FROM '{files}'")
        return conn.sql(plain_sql.resolve_dependencies(sql)).to_arrow_table()


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run one of the library's ``.sql`` files in DuckDB and return the result."""
    return query(data_dir, plain_sql.text(query_name))


def to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to row tuples, with timestamps as naive UTC."""
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table = actual.toArrow()
    assert _schema_signature(actual_table) == _schema_signature(expected)
    assert_same_rows(to_tuples(actual_table), to_tuples(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match within floating-point tolerance, ignoring order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}; {len(actual)} rows against {len(expected)}"
    assert len(actual) == len(
        expected
    ), f"unmatched: {(actual[len(expected):] + expected[len(actual):])[:3]}"


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"array<{format_type(data_type.value_type)}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _row_sort_key(row: tuple) -> tuple[str, str]:
    floats = [f"{value:.6e}" for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), repr(floats)


def _is_close(a: object, b: object) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=1e-9, abs_tol=1e-12
        )
    return (
        isinstance(a, (list, tuple))
        and isinstance(b, (list, tuple))
        and len(a) == len(b)
        and all(map(_is_close, a, b))
    )
