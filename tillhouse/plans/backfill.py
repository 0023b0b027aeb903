"""Backfill the warehouse from a backlog of deliveries.

Refreshing after every delivery scans the large tables and rewrites the dimensions once per delivery. Since each row
carries its delivery timestamp, these plans can process any number of deliveries in one pass. They produce the same
dimension versions and sales as `plans.end_to_end`, but with different surrogate keys.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.feeds import ADDRESS_COLUMNS
from tillhouse.model.warehouse import OPEN
from tillhouse.operational.customers import get_customer_states
from tillhouse.operators.dedupe import first_by, last_by
from tillhouse.operators.history import value_as_of
from tillhouse.operators.lookup import absent_from, lookup, prefilter_by_keys
from tillhouse.operators.merge import union_by_name
from tillhouse.operators.rejects import accepted_rows
from tillhouse.plans.operational import OperationalLoad
from tillhouse.plans.steps import (
    Load,
    Step,
    get_finished_loads,
    require_unchanged,
    run_steps,
)
from tillhouse.plans.warehouse import get_last_consumed_delivery, refresh
from tillhouse.reports.warehouse import republish_views
from tillhouse.session import resolve_output_dir, run_concurrently
from tillhouse.sources.database import Database
from tillhouse.sources.feeds import Batch, Feeds, build_quarantine_records
from tillhouse.sources.snapshot import SNAPSHOT_TIME, Snapshot
from tillhouse.sources.store import Change, append
from tillhouse.warehouse import dimensions, facts
from tillhouse.warehouse.extract import Extract, Warehouse


class Backfill:
    """Loads selected tables of `<target>/warehouse` from the snapshot in `source`, then from all pending deliveries.

    The operational tables that the backfill depends on are stored in `<target>/operational`.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str | None = None,
        snapshot_time: datetime = SNAPSHOT_TIME,
    ):
        root = resolve_output_dir(spark, target)
        self.spark = spark
        self.source = source
        self.snapshot_time = snapshot_time
        self.feeds = Feeds(spark, source)
        self.db = Database(spark, f"{root}/operational")
        self.wh = Warehouse(spark, f"{root}/warehouse")

    def customers(self) -> Warehouse:
        """Backfill the address and customer dimensions."""
        self._first_load("dim_customer")
        self._merge_customers()
        return self.wh

    def products(self) -> Warehouse:
        """Backfill the product dimension and the category, brand and availability dimensions it references."""
        run_concurrently(
            self.spark,
            partial(self._first_load, "dim_product"),
            partial(self._catch_up, "products"),
        )
        deliveries = self.feeds.deliveries(["products"])
        self._refresh_to_newest(
            deliveries, "dim_category", "dim_brand", "dim_availability_status"
        )
        self._run_pending(
            deliveries, Step("dim_product", "dim_product", self._product_history)
        )
        return self.wh

    def promotions(self) -> Warehouse:
        """Backfill the promotion dimension."""
        run_concurrently(
            self.spark,
            partial(self._first_load, "dim_promotion"),
            partial(self._catch_up, "promotions"),
        )
        self._merge_promotions()
        return self.wh

    def sales(self) -> Warehouse:
        """Backfill the sales fact table and its dimensions."""

        def load_snapshot_and_customers() -> None:
            self._first_load("fact_sales")
            self._merge_customers()

        _, deliveries = run_concurrently(
            self.spark,
            load_snapshot_and_customers,
            partial(self._catch_up, "order_details"),
        )
        refresh_dims = partial(
            self._refresh_to_newest,
            deliveries,
            "dim_time",
            "dim_payment_method",
            "dim_order_status",
        )
        run_concurrently(self.spark, self._merge_promotions, refresh_dims)
        self._run_pending(deliveries, Step("fact_sales", "fact_sales", self._new_sales))
        return self.wh

    def _first_load(self, table: str) -> None:
        refresh(
            self.wh,
            Extract(Snapshot(self.spark, self.source), self.snapshot_time),
            [table],
            resume=True,
        )

    def _catch_up(self, *goals: str) -> list[datetime]:
        load = OperationalLoad(self.spark, self.source, self.db.root, goals, copy=False)
        load.run(catch_up=True)
        return load.deliveries

    def _refresh_to_newest(self, deliveries: Sequence[datetime], *tables: str) -> None:
        """Refresh dimensions that do not track history and so only need the latest state."""
        if deliveries:
            refresh(
                self.wh,
                Extract(self.db, deliveries[-1], follows_delivery=True),
                tables,
                resume=True,
            )

    def _run_pending(self, deliveries: Collection[datetime], *steps: Step) -> None:
        """Run `steps` once over the last step's pending deliveries, which must be newer than its latest load."""
        last_step = steps[-1]
        loads = get_finished_loads(self.wh, last_step)
        watermark = get_last_consumed_delivery(self.wh, last_step.table)
        unconsumed = [delivery for delivery in deliveries if delivery > watermark]
        require_unchanged(
            self.wh,
            last_step,
            Batch(
                self.feeds, [delivery for delivery in unconsumed if delivery in loads]
            ),
        )
        if pending := [delivery for delivery in unconsumed if delivery not in loads]:
            if pending[0] < loads[-1]:
                raise ValueError(
                    f"{last_step.table} cannot take the delivery of {pending[0]} after its load of {loads[-1]}"
                )
            run_steps(self.wh, Load(steps, Batch(self.feeds, pending), pending))
            republish_views(self.wh)

    def _merge_customers(self) -> None:
        def prefilter_addresses(wh: Warehouse, batch: Batch) -> DataFrame:
            users_df = accepted_rows(batch["users"])
            return prefilter_by_keys(
                wh["dim_address"],
                users_df,
                ADDRESS_COLUMNS,
                batch.size("users"),
                nulls_equal=True,
            )

        def append_new_addresses(wh: Warehouse, batch: Batch) -> Change:
            addresses_df = (
                accepted_rows(batch["users"]).select(*ADDRESS_COLUMNS).distinct()
            )
            return dimensions.append_addresses(
                wh, addresses_df, prefilter_addresses(wh, batch)
            )

        def merge_history(wh: Warehouse, batch: Batch) -> Change:
            users_df = batch["users"]
            current_df = prefilter_by_keys(
                wh.read("dim_customer", [OPEN]),
                accepted_rows(users_df),
                ["email"],
                batch.size("users"),
            )
            change = dimensions.merge_customer_history(
                wh,
                get_customer_states(users_df),
                prefilter_addresses(wh, batch),
                current_df,
            )
            rejects_df = build_quarantine_records(users_df, "users")
            return (
                replace(change, rows=union_by_name([change.rows, rejects_df]))
                if change
                else append(rejects_df)
            )

        self._run_pending(
            self.feeds.deliveries(["users"]),
            Step("dim_address", "dim_address", append_new_addresses),
            Step(
                "dim_customer",
                "dim_customer",
                merge_history,
                needs=("dim_address",),
                feeds=("users",),
            ),
        )

    def _merge_promotions(self) -> None:
        def append_promotions(wh: Warehouse, batch: Batch) -> Change:
            first_seen_df = first_by(
                self._promotion_states(batch), ["code"], ["load_ts"]
            )
            with_ids_df = lookup(
                first_seen_df, self.db["promotions"], ["code"], "promotion_id"
            )
            promotions_df = dimensions.build_promotion_dimension(with_ids_df, "load_ts")
            return append(
                absent_from(promotions_df, wh["dim_promotion"], ["promotion_key"])
            )

        self._run_pending(
            self.feeds.deliveries(["promotions"]),
            Step("dim_promotion", "dim_promotion", append_promotions),
        )

    def _product_history(self, wh: Warehouse, batch: Batch) -> Change | None:
        offers_df = lookup(
            self.db["catalog_offers"].filter(batch.condition),
            self.db["products"],
            ["sku"],
            "product_id",
        )
        offers_df = lookup(
            offers_df, wh["dim_category"], ["category_name"], "category_key"
        )
        return dimensions.merge_product_history(
            wh, lookup(offers_df, wh["dim_brand"], ["brand_name"], "brand_key")
        )

    def _new_sales(self, wh: Warehouse, batch: Batch) -> Change:
        """Append new sales with prices, discount and customer version as of the delivery of each order's first lines."""
        previous_db = Database(
            self.spark, self.db.root, as_of=wh.last_load("fact_sales")
        )
        offers_df = self.db["catalog_offers"].filter(batch.condition)
        prices_df = self._changes(previous_db, "products", offers_df, "price")
        discounts_df = self._changes(
            previous_db, "promotions", self._promotion_states(batch), "discount_percent"
        )

        lines_df = self.db["order_details"].filter(batch.condition)
        prefilter_by_order = partial(
            prefilter_by_keys, rows=lines_df, on=["order_id"], count=lines_df.count()
        )
        lines_df = value_as_of(lines_df, prices_df, "product_id", "load_ts", "price")
        totals_df = lines_df.groupBy("order_id", "load_ts").agg(
            F.sum("quantity").alias("total_quantity"),
            F.expr("sum(quantity * price) AS total_amount"),
        )
        totals_df = first_by(totals_df, ["order_id"], ["load_ts"])
        totals_df = absent_from(
            totals_df, prefilter_by_order(wh["fact_sales"]), ["order_id"]
        )
        orders_df = (
            prefilter_by_order(self.db["orders"])
            .drop("total_amount", "load_ts")
            .join(totals_df, "order_id")
        )

        sales_df = facts.with_sale_columns(orders_df, self.db, self.db["users"]).drop(
            "discount_percent"
        )
        sales_df = value_as_of(
            sales_df, discounts_df, "promotion_id", "load_ts", "discount_percent"
        )
        return facts.append_point_in_time_sales(wh, sales_df, wh["dim_customer"])

    def _changes(
        self, previous_db: Database, name: str, updates_df: DataFrame, value_column: str
    ) -> DataFrame:
        """Return the history of `value_column` per id: its pre-backlog value and the value valid from each delivery."""
        table = self.db.tables[name]
        baseline_df = previous_db[name].select(table.id, value_column)
        changes_df = updates_df.selectExpr(
            *table.key, value_column, "load_ts AS valid_from"
        )
        return union_by_name(
            [
                baseline_df,
                changes_df.join(
                    self.db[name].select(table.id, *table.key), list(table.key)
                ),
            ]
        )

    @staticmethod
    def _promotion_states(batch: Batch) -> DataFrame:
        return last_by(
            accepted_rows(batch["promotions"]), ["code", "load_ts"], ["row_id"]
        )
