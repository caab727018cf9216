"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from blocktally.sources.schemas import SCHEMAS


def run_sql(query: str, data_dir: str, also: Sequence[str] = ()) -> pa.Table:
    """Run a DuckDB query over the input tables in `data_dir`, plus any tables named in `also`."""
    with duckdb.connect() as connection:
        for table in (*SCHEMAS, *also):
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in result order, with timestamps as naive UTC datetimes."""
    table = _to_normalised_arrow(result)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(rows, key=_sort_key) for rows in (collect_rows(result), expected)
    )
    for row, expected_row in zip(actual, expected):
        if row != expected_row:
            assert row == tuple(
                pytest.approx(v, 1e-9) if type(v) is float else v for v in expected_row
            )
    assert len(actual) == len(expected)


def assert_same_table(result: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual = _to_normalised_arrow(result)
    expected = _to_normalised_arrow(expected)
    assert actual.schema == expected.schema
    assert_rows(actual, collect_rows(expected))


def _to_normalised_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    data_types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, data_types)))


def _sort_key(row: tuple) -> tuple:
    return tuple((value is None, value) for value in row if type(value) is not float)
