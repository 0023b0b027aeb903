"""Versioned storage and change tracking for the operational tables."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_sql
from tillhouse.model.feeds import ADDRESS_COLUMNS
from tillhouse.model.operational import CONTROL_TABLES, ORDER_MONTH, TABLES
from tillhouse.operators.lookup import lookup
from tillhouse.operators.merge import union_by_name
from tillhouse.session import run_concurrently
from tillhouse.sources.snapshot import EXPORTED_TABLES, Snapshot
from tillhouse.sources.store import TableStore, Version, overwrite
from tillhouse.sources.tables import Bookmark

log = logging.getLogger(__name__)

# Progress key that marks a table as initialized from a snapshot.
IMPORTED = "imported"
# Key in a table's inputs that holds its quarantine retry count.
RETRIES = "retries"

# Tables whose snapshot files already have the operational schema and can be read in place.
LINKABLE_TABLES = ("promotions", "products", "orders", "order_details")


class Database(TableStore):
    """Store for the operational tables under `root`. Pass `as_of` to read their state after that delivery."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        as_of: datetime | None = None,
    ):
        super().__init__(spark, root, TABLES | CONTROL_TABLES)
        self.as_of = as_of

    def __getitem__(self, name: str) -> DataFrame:
        if name == "customers":
            return lookup(
                self["users"], self["addresses"], ["address_id"], *ADDRESS_COLUMNS
            )
        return super().__getitem__(name)

    def bookmark(self, name: str) -> Bookmark:
        """Return a bookmark with the table's latest part, latest applied delivery and retry count.

        Besides table names, `name` can be "prices" or "order_totals" to track product prices or order totals.
        """
        table, step, _ = _get_change_tracking_spec(name)
        version = self.version(table)
        return {
            "part": version.parts[-1] if version.parts else None,
            "delivery": max(version.progress.get(step, []), default=None),
            "retries": version.inputs.get(RETRIES, 0),
        }

    def has_changed(self, name: str, bookmark: Bookmark) -> bool:
        return self.bookmark(name)["part"] != bookmark["part"]

    def changed_since(self, name: str, bookmark: Bookmark) -> DataFrame:
        """Return a superset of the rows inserted or updated since `bookmark`, without scanning older parts."""
        table, _, change_ts_column = _get_change_tracking_spec(name)
        # Rows recovered from quarantine keep their original delivery timestamps.
        watermark = (
            get_latest_delivery(bookmark)
            if self.bookmark(name)["retries"] == bookmark["retries"]
            else datetime.min
        )
        return self.read(table, after=bookmark["part"]).filter(
            f"{change_ts_column} > {timestamp_sql(watermark)}"
        )

    def compact(self, name: str) -> DataFrame:
        if name == "order_details" and self.version(name).linked:
            order_lines = _with_order_month(self[name], self["orders"])
            return self.apply(
                name, overwrite(order_lines, audit=False), load="compaction"
            )
        return super().compact(name)

    def started_from_snapshot(self, *names: str) -> bool:
        """Return whether any of the named tables (all tables by default) was initialized from a snapshot."""
        return any(IMPORTED in self.version(name).progress for name in names or TABLES)

    def version(self, name: str) -> Version:
        version = super().version(name)
        if self.as_of is None:
            return version
        expected_loads = {
            (step, load_ts)
            for step, load_ts in _get_applied_loads(version)
            if load_ts <= self.as_of
        }
        while not _get_applied_loads(version) <= expected_loads:
            version = self.numbered_version(name, version.number - 1)
        if _get_applied_loads(version) != expected_loads:
            raise LookupError(
                f"{name} took the delivery of {self.as_of} together with later ones"
            )
        return version


def get_latest_delivery(bookmark: Bookmark | None) -> datetime:
    """Return the latest delivery timestamp covered by `bookmark`, or `datetime.min` if there is none."""
    return (
        datetime.fromisoformat(bookmark["delivery"])
        if bookmark and bookmark["delivery"]
        else datetime.min
    )


def _get_change_tracking_spec(name: str) -> tuple[str, str, str]:
    """Return the table, the step that updates it, and the column where that step records the delivery timestamp."""
    specs = {
        "order_totals": ("orders", "order_totals", "priced_at"),
        "prices": ("products", "products", "priced_at"),
    }
    return specs.get(name, (name, name, "load_ts"))


def _get_applied_loads(version: Version) -> set[tuple[str, datetime]]:
    return {
        (step, datetime.fromisoformat(load_ts))
        for step, loads in version.progress.items()
        for load_ts in loads
    }


def create_tables(
    db: Database, snapshot: Snapshot | None, names: Collection[str], copy: bool = True
) -> None:
    """Create any of the named tables missing from `db`, populating them from the snapshot where available.

    With `copy=False`, the large tables link to the snapshot's files instead of copying them.
    """
    missing_tables = [
        name for name in db.tables if name in names and not db.exists(name)
    ]
    if not missing_tables:
        return
    snapshot_tables = [name for name in TABLES if snapshot and snapshot.has(name)]
    if snapshot_tables and (
        not_in_snapshot := [
            name
            for name in missing_tables
            if name in EXPORTED_TABLES and name not in snapshot_tables
        ]
    ):
        log.warning(
            "the snapshot in %s lacks %s, which start empty",
            snapshot.folder,
            ", ".join(not_in_snapshot),
        )
    max_ids = _get_max_ids(snapshot, snapshot_tables, missing_tables)

    def create_in_order(*table_names: str) -> None:
        for name in table_names:
            if name not in snapshot_tables:
                db.publish(name, highest_id=max_ids.get(name, 0))
            elif name in LINKABLE_TABLES and not copy:
                db.link(name, snapshot.path(name), {IMPORTED: []}, max_ids.get(name, 0))
            else:
                part = db.write(
                    name,
                    overwrite(
                        _normalize_snapshot_table(db, snapshot, name), audit=False
                    ),
                )
                db.publish(name, part, {IMPORTED: []}, highest_id=max_ids.get(name, 0))

    customer_tables = [
        name for name in ("addresses", "users") if name in missing_tables
    ]
    independent_actions = [
        partial(create_in_order, name)
        for name in missing_tables
        if name not in customer_tables
    ]
    run_concurrently(
        db.spark, partial(create_in_order, *customer_tables), *independent_actions
    )


def _normalize_snapshot_table(db: Database, snapshot: Snapshot, name: str) -> DataFrame:
    if name == "addresses":
        return db.with_ids(name, snapshot[name])
    if name == "users":
        return lookup(
            snapshot[name],
            db["addresses"],
            ADDRESS_COLUMNS,
            "address_id",
            nulls_equal=True,
        )
    if name == "order_details" and snapshot.has("orders"):
        return _with_order_month(snapshot[name], snapshot["orders"])
    return snapshot[name]


def _with_order_month(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    return lookup(
        order_lines.drop("order_month"),
        orders,
        ["order_id"],
        f"{ORDER_MONTH} AS order_month",
    )


def _get_max_ids(
    snapshot: Snapshot | None,
    snapshot_tables: Sequence[str],
    target_tables: Collection[str],
) -> dict[str, int]:
    """Return each target table's maximum ID in the snapshot, across both primary and foreign keys.

    Foreign keys are included because some are orphaned: a new row assigned such an ID would match unrelated rows.
    """
    max_id_dfs = []
    for name in snapshot_tables:
        table, columns = TABLES[name], snapshot[name].columns
        owner_by_column = {table.id: name} | {
            field.name: field.refers_to for field in table.fields
        }
        pairs = [
            f"'{owner}', max({column})"
            for column, owner in owner_by_column.items()
            if owner in target_tables and column in columns
        ]
        if pairs:
            max_id_dfs.append(
                snapshot[name].selectExpr(
                    f"stack({len(pairs)}, {', '.join(pairs)}) AS (owner, id)"
                )
            )
    if not max_id_dfs:
        return {}
    return dict(
        union_by_name(max_id_dfs)
        .filter("id > 0")
        .groupBy("owner")
        .agg(F.max("id"))
        .collect()
    )
