"""Helpers for reading Parquet with an explicit schema and conforming DataFrames to a table's schema."""

from __future__ import annotations

from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.spec import Table

# An incremental reader's position in a table. Readers persist it as JSON and treat it as opaque.
Bookmark = dict[str, Any]


class Tables(Protocol):
    """Provides DataFrames by table name, e.g. a snapshot, a store or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class OperationalTables(Tables, Protocol):
    """Provides the shop's operational tables from any source, plus "customers" (users with their addresses)."""

    def bookmark(self, name: str) -> Bookmark | None:
        """Return a table's current bookmark for `Database.changed_since`, or None if the source lacks change tracking."""


def table_path(folder: str, table: Table) -> str:
    """Return a table's path in an input folder, which may be a single Parquet file or a directory."""
    return f"{folder.rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(table_path(folder, table))


def conform_to_schema(rows: DataFrame, table: Table, *extra_exprs: str) -> DataFrame:
    """Reorder and cast columns to the table's schema, fill missing ones with defaults, and append `extra_exprs`."""
    input_columns = set(rows.columns)
    cast_exprs = (
        f"CAST({field.name if field.name in input_columns else field.default} AS {field.type}) AS {field.name}"
        for field in table.fields
    )
    return rows.selectExpr(*cast_exprs, *extra_exprs)


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's schema that the optimizer can prune from joins and unions."""
    return conform_to_schema(create_single_row_df(spark), table).limit(0)
