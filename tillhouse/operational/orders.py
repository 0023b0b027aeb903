"""Loaders for orders, order lines, order totals and reviews.

These tables only grow, so a load appends just its new rows and reads stored orders and lines only for the months it
references. Lookups use the records known as of each row's delivery; unmatched rows are quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.dates import timestamp_literal
from tillhouse.model.feeds import ARRIVAL_ORDER
from tillhouse.model.operational import LOOKUPS, ORDER_MONTH
from tillhouse.operators.dedupe import first_by
from tillhouse.operators.keys import assign_ids_to_copies
from tillhouse.operators.lookup import (
    absent_from,
    split_by_keys,
    lookup,
    prefilter_by_keys,
    semi_join,
)
from tillhouse.operators.merge import keep_earliest_load
from tillhouse.operators.rejects import accepted_rows, reject_when
from tillhouse.session import (
    checkpoint,
    compute_aggregates,
    checkpoint_with_aggregates,
    run_concurrently,
)
from tillhouse.sources.database import Database
from tillhouse.sources.feeds import Batch, build_quarantine_records
from tillhouse.sources.store import Change, append, overwrite
from tillhouse.sources.tables import Tables


def append_orders(db: Database, batch: Batch) -> Change:
    """Append the first row for each new (`user_id`, `created_at`) key, with a total of 0.

    An unknown payment method or status falls back to a default, and an unknown promotion to null.
    """
    row_count = batch.size("orders")
    key_cols = ["user_id", "created_at"]
    rows, months = run_concurrently(
        db.spark,
        lambda: checkpoint(_with_user(batch["orders"], db, row_count)),
        lambda: _collect_order_months(batch["orders"]),
    )
    existing_orders = prefilter_by_keys(
        db.read("orders", months), rows, key_cols, row_count
    )
    new_orders = absent_from(
        first_by(accepted_rows(rows).drop("email"), key_cols, ARRIVAL_ORDER),
        existing_orders,
        key_cols,
    )
    new_orders = lookup(
        new_orders,
        db["promotions"],
        {"promotion_code": "code"},
        "promotion_id",
        known_since="first_load_ts",
    )
    for kind in ("payment_method", "order_status"):
        table = LOOKUPS[kind]
        new_orders = lookup(
            new_orders,
            db[table.name],
            {f"{kind}_name": "name"},
            table.id,
            known_since="load_ts",
        )
        new_orders = new_orders.withColumn(
            table.id, F.coalesce(table.id, _get_fallback_id(db, batch, kind))
        )
    return append(
        db.with_ids("orders", new_orders), build_quarantine_records(rows, "orders")
    )


def append_lines(db: Database, batch: Batch) -> Change:
    """Append the lines for each new (order, product) pair. Later deliveries never update them."""
    feed_df = batch["order_details"]
    row_count = batch.size("order_details")
    order_key = ["user_id", "created_at"]
    months = _collect_order_months(feed_df)
    orders = prefilter_by_keys(
        db.read("orders", months), accepted_rows(feed_df), ["created_at"], row_count
    )
    rows = lookup(
        _with_user(feed_df, db, row_count),
        orders,
        order_key,
        "order_id",
        known_since="load_ts",
    )
    rows = _with_product(
        reject_when(rows, unknown_order="order_id IS NULL"), feed_df, db, row_count
    )
    rows = checkpoint(rows.withColumn("order_month", F.expr(ORDER_MONTH)))

    existing_keys = prefilter_by_keys(
        db.read("order_details", months), rows, ["order_id"], row_count
    ).select("order_id", "product_id")
    return _append_new_rows(
        "order_details",
        db,
        batch,
        rows,
        existing_keys,
        values=["quantity", "order_month"],
    )


def append_reviews(db: Database, batch: Batch) -> Change:
    """Append new reviews. A different rating or an edited comment counts as a new review."""
    feed_df = batch["reviews"]
    row_count = batch.size("reviews")
    join_keys = ["user_id", "product_id"]
    rows = checkpoint(
        _with_product(_with_user(feed_df, db, row_count), feed_df, db, row_count)
    )
    existing_keys = prefilter_by_keys(db["reviews"], rows, join_keys, row_count).select(
        *join_keys, "rating", "comment"
    )
    return _append_new_rows("reviews", db, batch, rows, existing_keys, nulls_equal=True)


def repriced_orders(db: Tables, order_ids: DataFrame | None = None) -> DataFrame:
    """Return the orders with `total_amount` at current prices, plus `old_total_amount` and `priced_lines`.

    Orders with no line for an existing product keep their total. If `order_ids` is given, so do orders not in it.
    """
    lines = db["order_details"].join(
        db["products"].select("product_id", "price"), "product_id"
    )
    totals = lines.groupBy("order_id").agg(
        F.expr("sum(quantity * price) AS priced"), F.count("*").alias("lines")
    )
    if order_ids is not None:
        totals = semi_join(totals, order_ids, ["order_id"])
    return (
        lookup(db["orders"], totals, ["order_id"], "priced", "lines")
        .withColumns(
            {
                "old_total_amount": F.col("total_amount"),
                "total_amount": money.round_to_cents("coalesce(priced, total_amount)"),
                "priced_lines": F.expr("coalesce(lines, 0)"),
            }
        )
        .drop("priced", "lines")
    )


def reprice_orders(db: Database, batch: Batch) -> Change | None:
    """Recompute totals at current prices: all orders on the first run, then only those with a new line or price change.

    The audit is skipped because no rows are added or removed and no unique or foreign keys change.
    """
    priced_at = batch.deliveries[-1]
    previous_bookmarks = db.inputs("orders", "order_totals")
    bookmarks = {name: db.bookmark(name) for name in ("order_details", "prices")}
    if not previous_bookmarks:
        change = overwrite(
            repriced_orders(db).withColumn("priced_at", timestamp_literal(priced_at)),
            audit=False,
        )
    else:
        new_lines, new_prices = (
            db.changed_since(name, previous_bookmarks[name]) for name in bookmarks
        )
        affected_lines = new_lines.unionByName(
            semi_join(db["order_details"], new_prices, ["product_id"])
        )
        change = reprice_orders_of(affected_lines, db, priced_at)
    return change and replace(change, bookmarks=bookmarks)


def reprice_orders_of(
    lines: DataFrame, db: Database, priced_at: datetime
) -> Change | None:
    """Reprice the orders that contain the given stored `lines`, reading and rewriting only the affected months.

    Lines are pre-aggregated before the shuffle by order. Other orders in those months are copied unchanged.
    """
    affected_keys, stats = checkpoint_with_aggregates(
        lines.select("order_id", "order_month").distinct(),
        orders="count(*)",
        months="IF(count(order_month) = count(*), collect_set(order_month), NULL)",
    )
    if not stats["orders"]:
        return None
    # Lines linked from a snapshot have no order month, and a linked orders table can only be overwritten in full.
    linked = db.version("orders").linked
    months = None if linked else stats["months"]
    order_lines = prefilter_by_keys(
        db.read("order_details", months), affected_keys, ["order_id"], stats["orders"]
    )
    orders, unaffected_orders = split_by_keys(
        db.read("orders", months), affected_keys, ["order_id"], stats["orders"]
    )
    orders = repriced_orders(
        {"orders": orders, "order_details": order_lines, "products": db["products"]},
        affected_keys,
    )
    priced_at_expr = F.when(
        F.col("priced_lines") > 0, timestamp_literal(priced_at)
    ).otherwise(F.col("priced_at"))
    orders = orders.withColumn("priced_at", priced_at_expr)
    if linked:
        return overwrite(orders, unaffected_orders, audit=False)
    return overwrite(
        db.by_section("orders", orders),
        unaffected_orders,
        audit=False,
        sections=months,
        arranged=True,
    )


def _append_new_rows(
    table: str,
    db: Database,
    batch: Batch,
    rows: DataFrame,
    existing_keys: DataFrame,
    values: Sequence[str] = (),
    nulls_equal: bool = False,
) -> Change:
    """For each new key, append all rows from the earliest delivery that contains it, including duplicates."""
    key_cols = existing_keys.columns
    row_counts = (
        accepted_rows(rows)
        .groupBy(*key_cols, *values, "load_ts")
        .agg(F.count("*").alias("copies"))
    )
    if len(batch.deliveries) > 1:
        row_counts = keep_earliest_load(row_counts, key_cols, nulls_equal)
    new_rows = absent_from(row_counts, existing_keys.distinct(), key_cols, nulls_equal)
    rows_with_ids = assign_ids_to_copies(
        new_rows, db.tables[table].id, db.last_id(table)
    )
    return append(rows_with_ids, build_quarantine_records(rows, table))


def _collect_order_months(rows: DataFrame) -> list[int]:
    return compute_aggregates(
        accepted_rows(rows), months=f"collect_set({ORDER_MONTH})"
    )["months"]


def _with_user(rows: DataFrame, db: Database, row_count: int) -> DataFrame:
    users = prefilter_by_keys(db["users"], accepted_rows(rows), ["email"], row_count)
    joined = lookup(rows, users, ["email"], "user_id", known_since="first_load_ts")
    return reject_when(joined, unknown_user="user_id IS NULL")


def _with_product(
    rows: DataFrame, feed_df: DataFrame, db: Database, row_count: int
) -> DataFrame:
    products = prefilter_by_keys(
        db["products"], accepted_rows(feed_df), ["sku"], row_count
    )
    joined = lookup(rows, products, ["sku"], "product_id", known_since="first_load_ts")
    return reject_when(joined, unknown_product="product_id IS NULL")


def _get_fallback_id(db: Database, batch: Batch, kind: str) -> Column:
    """Return the configured fallback's id, or else the lowest snapshot id (the lowest overall without a snapshot)."""
    table = LOOKUPS[kind]
    fallback_name = batch.fallbacks.get(kind)
    members = db[table.name].filter(
        F.col("load_ts").isNull()
        | (F.col("load_ts") <= timestamp_literal(batch.deliveries[-1]))
    )
    if fallback_name is not None:
        members = members.filter(F.col("name") == fallback_name)
        if members.isEmpty():
            raise ValueError(
                f"the fallback {fallback_name!r} is not among the {table.name}"
            )
    elif db.started_from_snapshot(table.name):
        members = members.filter("load_ts IS NULL")
    return members.agg(F.min(table.id)).scalar()
