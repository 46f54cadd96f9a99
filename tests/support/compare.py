"""Helpers for comparing DataFrames with expected rows, ignoring row order."""

from collections.abc import Iterable, Sequence

import duckdb
import pytest
from pyspark.sql import DataFrame

from starforge import plain_sql
from starforge.sources.tables import SOURCE_TABLES
from tests.support.shop import Shop


class DuckDbReference:
    """Run the library's plain SQL statements in DuckDB against a shop's source tables."""

    def __init__(self, shop: Shop):
        self._connection = duckdb.connect()
        for table in SOURCE_TABLES:
            self._connection.from_arrow(shop.arrow(table)).create(table.name)

    def result(self, statement_name: str) -> tuple[list[str], list[tuple]]:
        cursor = self._connection.execute(plain_sql.build_statement(statement_name))
        return [column[0] for column in cursor.description], cursor.fetchall()

    def records(self, statement_name: str) -> list[dict]:
        columns, rows = self.result(statement_name)
        return [dict(zip(columns, row)) for row in rows]


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as a sorted list of tuples."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, with a small tolerance for floats."""
    approx_rows = [
        tuple(
            pytest.approx(value, 1e-9, 1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in _sort_rows(expected)
    ]
    actual = rows_of(df)
    mismatch = next(
        ((got, want) for got, want in zip(actual, approx_rows) if got != want), None
    )
    assert mismatch is None, f"got {mismatch[0]}, expected {mismatch[1]}"
    assert len(actual) == len(
        approx_rows
    ), f"got {len(actual)} rows, expected {len(approx_rows)}"


def assert_matches_sql(
    df: DataFrame, reference: DuckDbReference, statement_name: str
) -> None:
    """Assert that the DataFrame matches the SQL result in all columns except surrogate keys."""
    columns, expected = reference.result(statement_name)
    extra_columns = [column for column in df.columns if column not in columns]
    assert all(column.endswith("_key") for column in extra_columns), extra_columns
    assert [column for column in df.columns if column in columns] == columns
    assert_rows_equal(df.select(*columns), expected)
    for column in extra_columns:
        keys = [key for (key,) in rows_of(df, column) if key is not None]
        assert len(set(keys)) == len(keys) and all(key > 0 for key in keys), column


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def nulls_first_key(row: tuple) -> list:
        return [(0, 0) if value is None else (1, value) for value in row]

    return sorted(map(tuple, rows), key=nulls_first_key)
