"""Helpers for order-independent row comparison with floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from stakelens.sources.register import COLUMNS


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each register table in ``folder``."""
    connection = duckdb.connect()
    for name in COLUMNS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(
        zip(*(column.to_pylist(maps_as_pydicts="strict") for column in table.columns))
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if isinstance(value, int | str)]
    float_values = [value if isinstance(value, float) else -math.inf for value in row]
    return exact_values, [value is None for value in row], float_values


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return _is_close(sorted(actual.items()), sorted(expected.items()))
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that ``actual`` has the schema and rows of ``sql`` run on the tables in ``folder``."""
    with connect(folder) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows_equal(to_tuples(actual.toArrow()), to_tuples(expected))
