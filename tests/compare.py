"""Helpers for comparing a job's output with expected rows or with its DuckDB reference query."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.crosscheck import get_duckdb_sql, with_shared_ctes
from blotter.schemas import SCHEMAS

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in order, with timestamps converted to naive UTC."""
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in df.toArrow().columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point error."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    count_message = f"{len(actual)} rows against {len(expected)} expected"
    for row, expected_row in zip(actual, expected):
        is_equal = len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        )
        assert is_equal, f"{row} != {expected_row}; {count_message}"
    assert len(actual) == len(expected), count_message


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB statement against the tables in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection.sql(sql).fetchall()


def run_reference_query(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query that can use the CTEs shared by the jobs' reference queries."""
    return duckdb_rows(data_dir, with_shared_ctes(query))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(result: DataFrame, job: Callable, data_dir: str) -> None:
    """Assert that the column names, types and rows match the job's DuckDB reference query."""
    sql = get_duckdb_sql(job)
    expected_schema = [
        column[:2] for column in duckdb_rows(data_dir, f"DESCRIBE {sql}")
    ]
    assert [
        (n, _DUCKDB_TYPES.get(t, t.upper())) for n, t in result.dtypes
    ] == expected_schema
    assert_same_rows(result, duckdb_rows(data_dir, sql))
