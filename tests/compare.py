"""Helpers for comparing results regardless of row order and running reference SQL in DuckDB."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from statcube.plans.statements import build_statement
from statcube.sources.tables import SCHEMAS


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def run_reference_sql(name: str, folder: str) -> list[dict]:
    """Run the named reference SQL statement on the folder's tables and return its rows."""
    with connect(folder) as connection:
        return collect_rows(connection.sql(build_statement(name)).to_arrow_table())


def collect_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Collect a result as a list of dictionaries."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else result


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    if Counter(map(repr, actual)) == Counter(map(repr, expected)):
        return
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert _values_match(
            got, wanted
        ), f"{len(actual)} rows, first difference:\n{got}\n{wanted}"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if isinstance(value, str | int)
    ]
    return exact_values, [
        str(value) for value in row.values() if not isinstance(value, str | int)
    ]


def _values_match(got, wanted) -> bool:
    if type(got) is not type(wanted):
        return False
    if isinstance(got, dict):
        return list(got) == list(wanted) and _values_match(
            list(got.values()), list(wanted.values())
        )
    if isinstance(got, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
