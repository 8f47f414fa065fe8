"""Helpers for comparing Spark results with expected rows."""

import math
from collections import defaultdict

import duckdb
from pyspark.sql import DataFrame

from tests.market import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str):
    """Run a DuckDB query on the market tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, an Arrow table or an iterable of rows to a list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if hasattr(rows, "column_names"):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def by_stock(data_dir: str, sql: str) -> dict[str, list[dict]]:
    """Return a query's rows as dictionaries, grouped by stock and sorted by trade date."""
    grouped = defaultdict(list)
    for row in run_sql(data_dir, f"FROM ({sql}) ORDER BY trade_date").to_pylist():
        grouped[row["stock"]].append(row)
    return dict(grouped)


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 100)
    return left == right


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats with a relative ``tolerance``."""
    actual = sorted(to_tuples(actual), key=_sort_key)
    expected = sorted(to_tuples(expected), key=_sort_key)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if actual_row != expected_row
        and not all(
            _values_match(left, right, tolerance)
            for left, right in zip(actual_row, expected_row, strict=True)
        )
    ]
    summary = f"{len(actual)} rows against {len(expected)} expected, {len(mismatches)} differ, first: {mismatches[:2]}"
    assert not mismatches and len(actual) == len(expected), summary
