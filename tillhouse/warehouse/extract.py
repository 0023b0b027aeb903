"""Shared inputs for warehouse loaders: the target warehouse, the source extract and its incremental changes."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import timestamp_literal
from tillhouse.model.warehouse import TABLES
from tillhouse.operators.lookup import Keys, prefilter_by_keys
from tillhouse.session import compute_aggregates
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import Bookmark, OperationalTables, Tables


class Warehouse(TableStore):
    """The dimension and fact tables stored under `root`."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root, TABLES)

    def last_load(self, name: str) -> datetime | None:
        load_timestamps = self.version(name).progress.get(name)
        return datetime.fromisoformat(load_timestamps[-1]) if load_timestamps else None


@dataclass(frozen=True)
class Extract:
    """The operational tables `db` as of the load timestamp `load_ts`.

    `follows_delivery` indicates that `db` is a `Database` that has just ingested the delivery for `load_ts`, so
    the invariants enforced by its loaders hold.
    """

    db: OperationalTables
    load_ts: datetime
    follows_delivery: bool = False

    def __getitem__(self, name: str) -> DataFrame:
        return self.db[name]

    def describe(self, names: Collection[str]) -> dict[str, Bookmark | None]:
        return {name: self.db.bookmark(name) for name in names}


class IncrementalChanges:
    """Changes in the operational table `source` that have not been loaded into the warehouse table `target`.

    `rows` may also include rows that were already loaded. Progress is tracked by the source's bookmarks, never by
    load timestamp. Without a bookmark, the source is read in full. Otherwise the read is incremental, and large
    related tables can be prefiltered to the changed rows.
    """

    def __init__(self, wh: Warehouse, target: str, extract: Extract, source: str):
        self._extract = extract
        self._source = source
        self._seen = wh.inputs(target, target).get(source)
        self.is_increment = (
            self._seen is not None and extract.db.bookmark(source) is not None
        )

    @cached_property
    def rows(self) -> DataFrame:
        db = self._extract.db
        load_ts = timestamp_literal(self._extract.load_ts)
        changed = (
            db.changed_since(self._source, self._seen)
            if self.is_increment
            else db[self._source]
        )
        return changed.withColumn("load_ts", load_ts)

    def narrow(
        self, df: DataFrame, rows: DataFrame, on: Keys, nulls_equal: bool = False
    ) -> DataFrame:
        """Prefilter `df` to the join keys in `rows` where possible. `rows` must be no larger than `self.rows`."""
        return (
            prefilter_by_keys(df, rows, on, self._extent["rows"], nulls_equal)
            if self.is_increment
            else df
        )

    def in_same_months(self, tables: Tables, name: str) -> DataFrame:
        """Read a table partitioned by order month, pruning to the months of the new order lines where possible."""
        return (
            tables.read(name, self._extent["months"])
            if self.is_increment
            else tables[name]
        )

    @cached_property
    def _extent(self) -> dict[str, Any]:
        months_sql = (
            "collect_set(order_month)" if "order_month" in self.rows.columns else "NULL"
        )
        return compute_aggregates(self.rows, rows="count(*)", months=months_sql)
