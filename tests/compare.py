"""Assertion helpers for comparing results with each other and with their reference SQL."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from strongroom.plans.definitions import load_job_sql

_SPARK_TYPE = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def _to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(f"{v:.9g}" if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    extra_rows = sorted(actual_counts - expected_counts, key=repr)
    missing_rows = sorted(expected_counts - actual_counts, key=repr)
    if extra_rows or missing_rows:
        raise AssertionError(
            f"{len(extra_rows)} surplus rows, such as {extra_rows[:3]}\n"
            f"{len(missing_rows)} missing rows, such as {missing_rows[:3]}"
        )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result's schema and rows match the output of ``sql`` run on ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPE.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_rows_equal(result, expected.fetchall())


def assert_matches_definition(result: DataFrame, job_name: str, data_dir: str) -> None:
    assert_matches_sql(result, load_job_sql(job_name), data_dir)
