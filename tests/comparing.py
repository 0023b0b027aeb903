"""Helpers for comparing DataFrames with expected rows and with DuckDB query results over the same folder."""

from collections import Counter

import duckdb

from tests.shops import INPUT_TABLES


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def collect_rows(df, *columns):
    """Collect the rows as normalized tuples, preserving the DataFrame's order."""
    return [
        _normalize_value(row)
        for row in (df.selectExpr(*columns) if columns else df).collect()
    ]


def assert_rows_equal(df, expected, *columns):
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual_counts = Counter(collect_rows(df, *columns))
    expected_counts = Counter(map(_normalize_value, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:4]}\n{len(missing)} missing: {missing[:4]}"


def run_sql(folder, sql):
    """Run `sql` in DuckDB over the folder's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, folder, sql, ignored_columns=()):
    """Assert that the DataFrame, excluding `ignored_columns`, has the same columns and rows as the result of `sql`."""
    columns, expected = run_sql(folder, sql)
    assert [column for column in df.columns if column not in ignored_columns] == columns
    assert_rows_equal(df, expected, *columns)
