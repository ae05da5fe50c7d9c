"""Helpers for comparing DataFrames with DuckDB results and plain Python rows."""

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.plans.inputs import TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def collect_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows in a deterministic order, with timestamps converted to naive UTC."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return sort_rows(
        zip(*(map(_to_naive_utc, column.to_pylist()) for column in table.columns))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: list(map(_sort_key, row)))


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-12."""
    actual_rows = collect_rows(actual)
    expected_rows = sort_rows(expected)
    count_message = f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} != {want}; {count_message}"
    assert len(actual_rows) == len(expected_rows), count_message


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, ignore_other_columns: bool = False
) -> None:
    """Assert that ``actual`` has the same columns and rows as the DuckDB result for ``sql``."""
    with connect(data_dir) as connection:
        expected = pa.table(connection.sql(sql))
    if ignore_other_columns:
        actual = actual.select(*expected.column_names)
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, collect_rows(expected))


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return collect_rows(pa.table(connection.sql(sql)))


def values(df: DataFrame, column: str) -> list:
    """Return the values of one column, sorted by their string representation."""
    return [value for (value,) in collect_rows(df.select(column))]


def _sort_key(value) -> str:
    return f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)


def _to_naive_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return type(a) is type(b) and a == b
