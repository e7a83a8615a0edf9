"""Helpers for comparing results, ignoring row order and allowing for floating-point error."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa

TABLES = (
    "listings",
    "listing_feed",
    "rent_requests",
    "request_log",
    "past_estimates",
    "saved_models",
    "saved_scaling",
    "saved_categories",
)


def load_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Load the tables in `data_dir` into an in-memory DuckDB database and return the connection."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE TABLE {name} AS FROM read_parquet(?)",
            [str(Path(data_dir, f"{name}.parquet"))],
        )
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_same(
            list(actual_row), list(expected_row)
        ), f"{actual_row} differs from {expected_row}"


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [round(value, 4) for value in row if isinstance(value, float)]


def _is_same(found, wanted) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_same, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return type(found) is type(wanted) and found == wanted
