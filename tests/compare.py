"""Helpers for comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rxsieve.statements import load_statement
from tests.made_up import SCHEMAS


def sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    if isinstance(table, DataFrame):
        table = (table.select(*columns) if columns else table).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def column_values(df: DataFrame, column: str) -> list:
    """Collect the values of one column, preserving row order."""
    return [row[column] for row in df.collect()]


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the SQL statement ``name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(table)
        return conn.sql(load_statement(name)).to_arrow_table()


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``result`` matches the reference SQL ``name`` in columns, types and rows."""
    actual = result.toArrow()
    expected = run_reference_sql(name, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected
