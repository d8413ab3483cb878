"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from filmsieve.sources.tables import TABLE_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in order, converting timestamps to naive UTC."""

    def normalize(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(normalize, row)) for row in df.collect()]


def _sort_key(row: Sequence) -> tuple[str, list[float]]:
    non_floats = [None if isinstance(value, float) else value for value in row]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that ``df`` has exactly the expected rows, within floating-point tolerance."""
    actual_rows = collect_rows(df)
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for index, (left, right) in enumerate(
        zip(actual_rows, expected_rows, strict=False)
    ):
        equal = len(left) == len(right) and all(map(_values_match, left, right))
        assert equal, f"row {index}: found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        table_path = Path(data_dir, f"{name}.parquet")
        if table_path.exists():
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that ``df`` has the same columns, types and rows as DuckDB's result for ``sql``."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        schema = list(zip(result.columns, types, strict=True))
        assert df.dtypes == schema, f"found columns {df.dtypes}, expected {schema}"
        assert_rows(df, result.fetchall(), ordered)
