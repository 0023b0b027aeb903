"""Load deliveries into the operational tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_array_literal
from tillhouse.model.operational import CATALOG_KINDS, LOOKUPS, NAME_LIST_KINDS, TABLES
from tillhouse.operational import catalog, customers, lookups, orders
from tillhouse.plans.steps import (
    Load,
    PublishHook,
    Step,
    get_finished_loads,
    require_unchanged,
    run_steps,
    select_steps,
)
from tillhouse.reports.control import compute_control_totals
from tillhouse.session import run_concurrently
from tillhouse.sources.database import Database, create_tables
from tillhouse.sources.feeds import Batch, Feeds
from tillhouse.sources.store import Change, append
from tillhouse.sources.tables import create_single_row_df

NAME_LISTS = tuple(LOOKUPS[kind].name for kind in NAME_LIST_KINDS)
INFERRED_MEMBERS = tuple(f"inferred_{LOOKUPS[kind].name}" for kind in CATALOG_KINDS)

CONTROL_AMOUNTS = {"orders": "total_amount", "products": "price"}

_CATALOG_FEEDS = ("products",)
_LOADERS = (
    *(
        Step(table, table, partial(lookups.add_names, table), feeds=(table,))
        for table in NAME_LISTS
    ),
    Step(
        "catalog_offers", "catalog_offers", catalog.stage_offers, feeds=_CATALOG_FEEDS
    ),
    Step(
        "categories",
        "categories",
        lookups.merge_categories,
        feeds=("categories",),
        follows=("catalog_offers",),
    ),
    Step("brands", "brands", lookups.upsert_brands, feeds=("brands",)),
    Step("promotions", "promotions", lookups.upsert_promotions, feeds=("promotions",)),
    Step("addresses", "addresses", customers.add_addresses, feeds=("users",)),
    Step(
        "users", "users", customers.upsert_users, needs=("addresses",), feeds=("users",)
    ),
    *(
        Step(
            name,
            LOOKUPS[kind].name,
            partial(catalog.infer_members, kind),
            needs=("catalog_offers",),
            feeds=_CATALOG_FEEDS,
        )
        for name, kind in zip(INFERRED_MEMBERS, CATALOG_KINDS)
    ),
    # Prices must not change until the previous delivery's order totals have been computed.
    Step(
        "products",
        "products",
        catalog.upsert_products,
        INFERRED_MEMBERS,
        feeds=_CATALOG_FEEDS,
        follows=("order_totals",),
    ),
    Step(
        "product_properties",
        "product_properties",
        catalog.upsert_properties,
        needs=("products",),
        feeds=("product_properties",),
    ),
    Step(
        "reviews",
        "reviews",
        orders.append_reviews,
        needs=("users", "products"),
        feeds=("reviews",),
    ),
    Step(
        "orders",
        "orders",
        orders.append_orders,
        needs=("users", "payment_methods", "order_statuses", "promotions"),
        feeds=("orders",),
    ),
    Step(
        "order_details",
        "order_details",
        orders.append_lines,
        needs=("orders", "products"),
        feeds=("order_details",),
    ),
    Step(
        "named_skus",
        "named_skus",
        catalog.record_referenced_skus,
        feeds=catalog.SKU_REFERENCING_FEEDS,
    ),
    Step(
        "product_removals",
        "product_removals",
        catalog.find_removals,
        ("products", "named_skus"),
        feeds=_CATALOG_FEEDS,
    ),
    Step(
        "product_deletes",
        "products",
        catalog.delete_products,
        needs=("product_removals",),
        feeds=_CATALOG_FEEDS,
    ),
    Step("order_totals", "orders", orders.reprice_orders, needs=("order_details",)),
)


def _record_deliveries(db: Database, batch: Batch) -> Change:
    return append(
        create_single_row_df(db.spark).select(
            F.explode(timestamp_array_literal(batch.deliveries)).alias("load_ts")
        ),
        audit=False,
    )


# A step without feeds runs for every delivery.
STEPS = (
    *_LOADERS,
    Step(
        "finished_deliveries",
        "finished_deliveries",
        _record_deliveries,
        tuple(step.name for step in _LOADERS),
    ),
)


class OperationalLoad:
    """Applies the deliveries in `source` to the database in `target`.

    Tables missing from `target` are initialized from the snapshot in `source`, or created empty if there is none.
    `goals` limits the run to the named `STEPS` and their dependencies. If `copy` is false, large tables reference
    the snapshot's files instead of copying them. `fallbacks` may set the default "payment_method" and
    "order_status" for orders with an unknown value.

    Each delivery is loaded once. If a feed, file or row is added to it afterwards, the next run raises ValueError.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Feeds,
        target: str | None = None,
        goals: Collection[str] | None = None,
        copy: bool = True,
        fallbacks: Mapping[str, str | None] | None = None,
    ):
        self.steps = select_steps(STEPS, goals)
        self.fallbacks = fallbacks or {}
        self.feeds = source if isinstance(source, Feeds) else Feeds(spark, source)
        self.db, snapshot = Database(spark, target), self.feeds.snapshot
        if not (snapshot and any(map(snapshot.has, TABLES)) or self.feeds.deliveries()):
            raise FileNotFoundError(
                f"{self.feeds.folder} holds neither a snapshot nor a delivery"
            )
        tables = {step.table for step in self.steps}
        if "product_removals" in tables:
            tables.add("order_details")
        _, self.deliveries = run_concurrently(
            spark,
            partial(create_tables, self.db, snapshot, tables, copy),
            partial(
                self.feeds.deliveries,
                {feed for step in self.steps for feed in step.feeds},
            ),
        )

    def run(
        self, catch_up: bool = False, before_publish: PublishHook | None = None
    ) -> Database:
        """Apply all pending deliveries, one at a time.

        With `catch_up`, the backlog is applied in a single pass instead. The final state is the same, but tables
        are read and written only once, and intermediate states are never published.
        """
        run_steps(
            self.db,
            *self._pending(self.deliveries, catch_up),
            before_publish=before_publish,
        )
        return self.db

    def run_delivery(self, delivery: datetime) -> None:
        """Run the pending steps for a single delivery."""
        run_steps(self.db, *self._pending([delivery], catch_up=False))

    def _pending(self, deliveries: Sequence[datetime], catch_up: bool) -> list[Load]:
        """Group deliveries into batches, each paired with the steps still pending for the whole batch."""
        watermarks = {
            step.name: max(get_finished_loads(self.db, step), default=datetime.min)
            for step in self.steps
        }
        for step in self.steps:
            processed = [
                delivery for delivery in deliveries if delivery <= watermarks[step.name]
            ]
            require_unchanged(self.db, step, Batch(self.feeds, processed))

        def get_pending_steps(delivery: datetime) -> list[Step]:
            return [step for step in self.steps if delivery > watermarks[step.name]]

        def build_load(steps: list[Step], batch: list[datetime]) -> Load:
            planned_steps = [
                step if self._calls_for(step, batch) else step.idle() for step in steps
            ]
            return Load(planned_steps, Batch(self.feeds, batch, self.fallbacks), batch)

        return [
            build_load(steps, batch)
            for steps, group in groupby(deliveries, key=get_pending_steps)
            for batch in (
                [list(group)] if catch_up else [[delivery] for delivery in group]
            )
        ]

    def _calls_for(self, step: Step, deliveries: Sequence[datetime]) -> bool:
        return not step.feeds or not set(deliveries).isdisjoint(
            self.feeds.deliveries(step.feeds)
        )


def operational_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    catch_up: bool = False,
    fallback_method: str | None = None,
    fallback_status: str | None = None,
) -> DataFrame:
    """Load all pending deliveries of all twelve feeds into the thirteen operational tables in `target`.

    Returns each table's row count, with the sums of order totals and product prices as control totals.
    The load is incremental: a rerun processes only new deliveries. With `catch_up`, a backlog takes one pass
    instead of one per delivery. Orders with an unknown payment method or status use the given fallback, which
    defaults to the lookup value with the lowest id.
    """
    fallbacks = {"payment_method": fallback_method, "order_status": fallback_status}
    db = OperationalLoad(spark, source, target, fallbacks=fallbacks).run(catch_up)
    return compute_control_totals(db, TABLES, CONTROL_AMOUNTS)
