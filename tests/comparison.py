"""Helpers for comparing Spark results with reference SQL or expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shelfshift.definitions import definition
from shelfshift.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with views over the warehouse tables and documents in ``data_dir``."""
    connection = duckdb.connect()
    for name in (*TABLE_SCHEMAS, "documents"):
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def fetch_sql_rows(
    data_dir: str | Path, name: str, query: str = "SELECT * FROM result"
) -> list[tuple]:
    """Run ``query`` with the named SQL definition available as the ``result`` CTE and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(f"WITH result AS ({definition(name)}) {query}").fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_float_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_float_key, tuple(value for value in row if isinstance(value, float))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-11)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order and float rounding error."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row!r}, expected {expected_row!r}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> int:
    """Assert that ``result`` matches the query's column names, types and rows. Return the row count."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert result.dtypes == list(zip(relation.columns, expected_types))
        expected = relation.fetchall()
    assert_same_rows(result, expected)
    return len(expected)
