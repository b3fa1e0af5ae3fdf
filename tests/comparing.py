"""Compare Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from starmart.plain_sql import load_sql_statement
from starmart.sources.schemas import SOURCE_COLUMNS


def run_sql(statement: str, source_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the extracts in ``source_dir``."""
    with duckdb.connect() as connection:
        for table in SOURCE_COLUMNS:
            path = Path(source_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(name: str, source_dir: str | Path) -> pa.Table:
    """Run one of the library's reference SQL statements by name."""
    return run_sql(load_sql_statement(name), source_dir)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples, with nulls first and floats excluded from the sort key."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_results_equal(
    actual_df: DataFrame, expected: pa.Table, ignoring: Collection[str] = ()
) -> None:
    """Assert that column names, types and rows match, with a rounding tolerance for floats."""
    actual = actual_df.drop(*ignoring).toArrow()
    expected = expected.select(
        [name for name in expected.column_names if name not in ignoring]
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending") for f in actual.schema if not pa.types.is_floating(f.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name].to_pylist()
        expected_col = expected[field.name].to_pylist()
        is_float = pa.types.is_floating(field.type)
        for index, (value, expected_value) in enumerate(zip(actual_col, expected_col)):
            if value != expected_value and not (
                is_float and value == pytest.approx(expected_value, rel=1e-9)
            ):
                rows = [
                    table.slice(index, 1).to_pylist()[0] for table in (actual, expected)
                ]
                pytest.fail(f"{field.name} differs: got {rows[0]}, expected {rows[1]}")
