"""Declarative table specs. A single spec drives reading, validation, key generation and audits."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Any

TIMESTAMP = "timestamp_ntz"
PRICE = "decimal(10,2)"
PERCENT = "decimal(5,2)"
AMOUNT = "decimal(28,2)"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    `rule` is a SQL check constraint; nulls pass it. `refers_to` names the table that a foreign key references.
    `default` is the SQL expression used when the input lacks the column; explicit nulls are preserved.
    """

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    rule: str | None = None
    refers_to: str | None = None
    default: str = "NULL"


@dataclass(frozen=True)
class Table:
    """A table definition: its name, fields, keys and storage layout.

    `id` is the primary key and `key` the business key, compared with null-safe equality. If `generates_ids`
    is set, the table generates monotonically increasing surrogate ids. Files are sorted by `sorted_by`, so that
    filters on those columns can skip data using Parquet statistics. In an SCD Type 2 table, each value of the
    `history_of` column has exactly one active row. `section` is the integer SQL expression by which files are
    partitioned, so that a load can read and overwrite only the affected partitions.
    """

    name: str
    fields: tuple[Field, ...]
    id: str | None = None
    key: tuple[str, ...] = ()
    generates_ids: bool = False
    sorted_by: tuple[str, ...] = ()
    history_of: str | None = None
    section: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def entity_table(name: str, id_column: str, *fields: Field, **options: Any) -> Table:
    """Define a table whose first column, `id_column`, is a generated surrogate key."""
    return Table(
        name,
        (required(id_column, "bigint"), *fields),
        id_column,
        generates_ids=True,
        **options,
    )


def plain_table(name: str, /, **column_types: str) -> Table:
    """Define a table with typed columns and no constraints."""
    return Table(
        name,
        tuple(Field(column, data_type) for column, data_type in column_types.items()),
    )


def required(name: str, data_type: str = "string", rule: str | None = None) -> Field:
    return Field(name, data_type, required=True, rule=rule)


def text(name: str, max_length: int, required: bool = True) -> Field:
    return Field(name, required=required, max_length=max_length)


def link(name: str, referenced_table: str, required: bool = True) -> Field:
    return Field(name, "bigint", required=required, refers_to=referenced_table)


def with_partitioning(table: Table, partition_sql: str) -> Table:
    return replace(table, section=partition_sql)


def year_month_sql(date_sql: str) -> str:
    """Return SQL for the monthly partition value of a date or timestamp: 202506 for June 2025, and 0 for null."""
    return f"coalesce(100 * year({date_sql}) + month({date_sql}), 0)"


def index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}
