"""Read a live relational database over JDBC for warehouse refreshes and reports."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.feeds import ADDRESS_COLUMNS
from tillhouse.model.operational import LOAD_COLUMNS, TABLES
from tillhouse.model.spec import TIMESTAMP, Field, Table
from tillhouse.operators.lookup import lookup
from tillhouse.session import checkpoint
from tillhouse.sources.jdbc import Connection, even_slices, remote_scan, time_as_text


class RemoteDatabase:
    """A JDBC source whose tables or views match the schemas in `model.operational`, excluding `LOAD_COLUMNS`.

    Each table is read once, over up to `slices` connections, and checkpointed so that later steps and retried tasks
    see the same rows even if the source changes. Orders and their lines are read in a single query, so order totals
    are never stale relative to the lines. They are read before any other table so that their foreign keys resolve.
    """

    def __init__(self, spark: SparkSession, connection: Connection, slices: int = 8):
        self.spark = spark
        self.connection = connection
        self.slices = slices
        self._pulled: dict[str, DataFrame] = {}
        self._one_pull_at_a_time = threading.Lock()

    def __getitem__(self, name: str) -> DataFrame:
        if name == "customers":
            return lookup(
                self["users"], self["addresses"], ["address_id"], *ADDRESS_COLUMNS
            )
        with self._one_pull_at_a_time:
            if not self._pulled:
                self._pull_orders_with_lines()
            for table_name in ("users", name) if name == "addresses" else (name,):
                if table_name not in self._pulled:
                    fields = _get_source_fields(table_name)
                    query = f"SELECT {_build_select_list(table_name, fields)} FROM {table_name}"
                    self._pulled[table_name] = self._pull(table_name, query, fields)
            return self._pulled[name]

    def bookmark(self, name: str) -> None:
        """Return None, since this source does not support change tracking."""

    def _pull_orders_with_lines(self) -> None:
        order_id_field, *order_fields = _get_source_fields("orders")
        line_fields = [
            field
            for field in _get_source_fields("order_details")
            if field.name != "order_id"
        ]
        select_list = f"{_build_select_list('orders', order_fields)}, {_build_select_list('order_details', line_fields)}"
        join_condition = "ON order_details.order_id = orders.order_id"
        query = f"""
            SELECT orders.order_id, 1 AS has_order, {select_list} FROM orders LEFT JOIN order_details {join_condition}
            UNION ALL
            SELECT order_details.order_id, 0 AS has_order, {select_list} FROM order_details LEFT JOIN orders {join_condition}
            WHERE orders.order_id IS NULL
        """
        joined_df = self._pull(
            "orders",
            query,
            [order_id_field, Field("has_order", "int"), *order_fields, *line_fields],
        )
        orders = joined_df.filter("has_order = 1").select(
            "order_id", *(field.name for field in order_fields)
        )
        order_lines = joined_df.filter("order_detail_id IS NOT NULL").select(
            "order_id", *(field.name for field in line_fields)
        )
        self._pulled = {
            "orders": checkpoint(orders.distinct()),
            "order_details": order_lines,
        }

    def _pull(self, table_name: str, query: str, fields: list[Field]) -> DataFrame:
        partition_ranges = even_slices(
            self.spark, self.connection, table_name, TABLES[table_name].id, self.slices
        )
        return checkpoint(
            remote_scan(
                self.spark,
                self.connection,
                query,
                Table(table_name, tuple(fields)),
                partition_ranges,
            )
        )


def _get_source_fields(name: str) -> list[Field]:
    return [field for field in TABLES[name].fields if field.name not in LOAD_COLUMNS]


def _build_select_list(table_name: str, fields: list[Field]) -> str:
    columns = ((f"{table_name}.{field.name}", field.type) for field in fields)
    return ", ".join(
        time_as_text(column) if data_type == TIMESTAMP else column
        for column, data_type in columns
    )
