"""Compare results ignoring row order, with a tolerance for differences caused by floating-point summation order."""

from __future__ import annotations

import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gridclime.sources.tables import SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns), strict=True)
    ]


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | pa.Table | list[tuple]
) -> None:
    actual, expected = (
        sorted(
            (
                (tuple(map(_normalize_value, row)) for row in result)
                if isinstance(result, list)
                else collect_rows(result)
            ),
            key=_sort_key,
        )
        for result in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    expected = connection.sql(query).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float columns first, so that floating-point error does not change the order.

    Floats are offset by an arbitrary constant before rounding to six decimals to keep common values off boundaries.
    """
    exact_key = tuple(
        "" if value is None or isinstance(value, float) else repr(value)
        for value in row
    )
    return exact_key, tuple(
        f"{value + 0.00012345678:.6f}" if isinstance(value, float) else ""
        for value in row
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
