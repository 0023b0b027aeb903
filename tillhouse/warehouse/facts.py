"""Loaders for the three fact tables.

Sales and their lines are immutable once loaded, so each load appends only new rows. The promotion
fact is an aggregate that is kept in sync with the operational tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.dates import to_date, timestamp_literal
from tillhouse.model.operational import LOAD_COLUMNS, ORDERS
from tillhouse.model.warehouse import OPEN
from tillhouse.operators.dedupe import first_by
from tillhouse.operators.history import version_as_of
from tillhouse.operators.lookup import (
    absent_from,
    lookup,
    prefilter_by_keys,
    semi_join,
    prepare_for_skew_join,
)
from tillhouse.operators.merge import union_by_name, upsert_if_changed
from tillhouse.operators.rejects import reject_when, with_rejection
from tillhouse.session import checkpoint, checkpoint_with_aggregates
from tillhouse.sources.store import Change, append, overwrite
from tillhouse.sources.tables import Tables
from tillhouse.warehouse.extract import Extract, IncrementalChanges, Warehouse

PROMOTION_FACT = "fact_promotion_effectiveness"
PROMOTION_SOURCES = ("order_details", "order_totals", "promotions")
PROMOTION_MEASURES = (
    "total_customers",
    "total_orders",
    "total_revenue",
    "total_discount",
    "total_quantity",
)

# Maps each rejection reason for an order with lines to the column that triggers it when null.
_SALE_REQUIRED_COLUMNS = {
    "missing:created_at": "created_at",
    "unknown_user": "has_email",
    "unknown_payment_method": "payment_method_key",
    "unknown_order_status": "order_status_key",
}


def with_sale_columns(orders: DataFrame, db: Tables, users: DataFrame) -> DataFrame:
    """Add dimension keys, sale amounts and the user's email to orders. Unmatched lookups yield null."""
    return lookup(_with_keys_and_amounts(orders, db), users, ["user_id"], "email")


def sales(db: Tables) -> DataFrame:
    """Return sales fact rows with the source order columns and without surrogate keys.

    A sale is an order with a timestamp, at least one line, and an existing user, payment method and status.
    """
    return semi_join(get_sales_without_user_check(db), db["users"], ["user_id"])


def get_sales_without_user_check(db: Tables) -> DataFrame:
    """Return `sales` without checking that the user exists, for jobs that first reduce sales to a few rows per user."""
    orders = _with_keys_and_amounts(
        db["orders"].join(_aggregate_by_order(db["order_details"]), "order_id"), db
    )
    return orders.filter(
        "created_at IS NOT NULL AND payment_method_key IS NOT NULL AND order_status_key IS NOT NULL"
    )


def compute_promotion_totals(db: Tables) -> DataFrame:
    """Aggregate orders that have lines into one promotion fact row per existing promotion.

    Lines are aggregated per order first to avoid double-counting order amounts. The discount is rounded only once.
    """
    promo_orders = db["orders"].filter("promotion_id IS NOT NULL")
    lines = prefilter_by_keys(
        db["order_details"], promo_orders, ["order_id"], promo_orders.count()
    )
    orders = promo_orders.join(_aggregate_by_order(lines), "order_id")
    totals = orders.groupBy("promotion_id").agg(
        F.min(to_date("created_at")).alias("start_date_key"),
        F.max(to_date("created_at")).alias("end_date_key"),
        F.count_distinct("user_id").alias("total_customers"),
        F.count("*").alias("total_orders"),
        money.sum_or_zero("total_amount").alias("total_revenue"),
        F.sum("total_quantity").alias("total_quantity"),
    )
    return (
        totals.join(
            db["promotions"].select("promotion_id", "discount_percent"), "promotion_id"
        )
        .withColumn(
            "total_discount", money.discount("total_revenue", "discount_percent")
        )
        .selectExpr(
            "promotion_id AS promotion_key",
            "start_date_key",
            "end_date_key",
            *PROMOTION_MEASURES,
        )
    )


def append_sales(wh: Warehouse, extract: Extract) -> Change:
    """Append the orders that newly qualify as sales.

    An order can only become a sale when its first lines arrive, so reading unprocessed lines is enough. A delivery
    reprices such orders, so after one, totals are computed from the lines to avoid waiting for that rewrite.
    """
    changes = IncrementalChanges(wh, "fact_sales", extract, "order_details")
    if extract.follows_delivery:
        products = changes.narrow(extract["products"], changes.rows, ["product_id"])
        totals = _aggregate_by_order(
            lookup(changes.rows, products, ["product_id"], "price"),
            "sum(quantity * price) AS priced",
        )
    else:
        totals = _aggregate_by_order(changes.rows, "NULL AS priced")
    new_totals = absent_from(
        totals, _prune_to_affected_orders(changes, wh, "fact_sales"), ["order_id"]
    )
    overrides = {
        "total_amount": F.coalesce("priced", "total_amount"),
        "load_ts": timestamp_literal(extract.load_ts),
    }
    orders = new_totals.join(
        _prune_to_affected_orders(changes, extract.db, "orders"), "order_id"
    ).withColumns(overrides)
    if changes.is_increment:
        orders = checkpoint(orders)
    # Resolve the customer version per user first to avoid shuffling the much larger set of orders by email.
    users = changes.narrow(extract["users"], orders, ["user_id"]).withColumn(
        "load_ts", timestamp_literal(extract.load_ts)
    )
    customers = _with_customer(
        users, changes.narrow(wh["dim_customer"], users, ["email"])
    )
    orders = lookup(orders, customers, ["user_id"], "has_email", "customer_key")
    return _append_valid_sales(wh, _with_keys_and_amounts(orders, extract))


def append_point_in_time_sales(
    wh: Warehouse, new_sales: DataFrame, customers: DataFrame
) -> Change:
    """Append rows from `with_sale_columns`, permanently linking each to the customer version as of its `load_ts`.

    Orders with a null in a required sale column are quarantined.
    """
    return _append_valid_sales(wh, _with_customer(new_sales, customers))


def append_sale_lines(wh: Warehouse, extract: Extract) -> Change:
    """Append one row per new (sale, product) pair, using the price and product version as of this load.

    Pairs are deduplicated on their operational IDs, so a new product version does not create a duplicate. Each
    pair is keyed by its lowest line ID, which avoids shuffling the largest table to generate surrogate keys. Lines
    with no matching sale or product are quarantined individually.
    """
    changes = IncrementalChanges(wh, "fact_order_details", extract, "order_details")
    products = changes.narrow(extract["products"], changes.rows, ["product_id"])
    versions = changes.narrow(
        wh.read("dim_product", [OPEN]), changes.rows, ["product_id"]
    )
    versions = prepare_for_skew_join(semi_join(versions, products, ["product_id"]))

    lines = lookup(
        changes.rows,
        versions,
        ["product_id"],
        "product_key",
        "current_price AS unit_price",
    )
    lines = lookup(
        lines,
        _prune_to_affected_orders(changes, wh, "fact_sales"),
        ["order_id"],
        "sales_key",
        "order_date_key",
    )
    group_keys = [
        "order_id",
        "product_id",
        "sales_key",
        "order_date_key",
        "product_key",
        "unit_price",
    ]
    unmatched_id_sql = "IF(sales_key IS NULL OR product_key IS NULL, order_detail_id, NULL) AS order_detail_id"
    lines = lines.selectExpr(
        *group_keys, unmatched_id_sql, "order_detail_id AS order_detail_key", "quantity"
    )
    # Most groups have a single line. `first_by` needs one sort, whereas `min` would build two large hash tables.
    order_by = ["order_detail_key IS NULL", "order_detail_key"]
    new_lines = first_by(
        lines, [*group_keys, "order_detail_id"], order_by, quantity="sum(quantity)"
    )
    new_lines = new_lines.withColumn("load_ts", timestamp_literal(extract.load_ts))
    new_lines = absent_from(
        new_lines,
        _prune_to_affected_orders(changes, wh, "fact_order_details"),
        ["order_id", "product_id"],
    )
    new_lines = reject_when(
        new_lines, no_sale="sales_key IS NULL", unknown_product="product_key IS NULL"
    )
    new_lines = with_rejection(
        new_lines,
        "order_details",
        ["order_detail_id", "order_id", "product_id", "quantity"],
    )
    # Add derived columns after the last shuffle.
    derived = {
        "line_total": money.line_amount("quantity", "unit_price"),
        "load_ts": timestamp_literal(extract.load_ts),
    }
    return append(
        wh.by_section("fact_order_details", new_lines).withColumns(derived),
        arranged=True,
    )


def refresh_promotion_totals(wh: Warehouse, extract: Extract) -> Change | None:
    """Recompute totals for promotions that have changed or have an order with a new line or total."""
    lines, totals, promotions = changes = [
        IncrementalChanges(wh, PROMOTION_FACT, extract, source)
        for source in PROMOTION_SOURCES
    ]
    if not all(source_changes.is_increment for source_changes in changes):
        return merge_promotion_totals(wh, extract)
    changed_orders = semi_join(
        _prune_to_affected_orders(lines, extract.db, "orders"), lines.rows, ["order_id"]
    )
    affected_ids = union_by_name(
        rows.select("promotion_id")
        for rows in (changed_orders, totals.rows, promotions.rows)
    )
    affected_ids, stats = checkpoint_with_aggregates(
        affected_ids.dropna().distinct(), promotions="count(*)"
    )
    if not stats["promotions"]:
        return None
    tables = {name: extract[name] for name in ("order_details", "promotions")}
    return merge_promotion_totals(
        wh,
        {
            **tables,
            "orders": semi_join(extract["orders"], affected_ids, ["promotion_id"]),
        },
    )


def merge_promotion_totals(wh: Warehouse, db: Tables) -> Change:
    """Upsert promotion totals, updating a row only if one of its five measures changed, not just its dates."""
    return overwrite(
        upsert_if_changed(
            wh[PROMOTION_FACT],
            compute_promotion_totals(db),
            ["promotion_key"],
            PROMOTION_MEASURES,
        )
    )


def _with_customer(rows: DataFrame, customers: DataFrame) -> DataFrame:
    joined = version_as_of(rows, customers, "email", "load_ts", "customer_key")
    return joined.withColumn("has_email", F.expr("IF(email IS NULL, NULL, true)"))


def _append_valid_sales(wh: Warehouse, new_sales: DataFrame) -> Change:
    """Append valid sales and quarantine the rest. The two wide amount columns are computed after the last shuffle."""
    new_sales = reject_when(
        new_sales,
        **{
            reason: f"{column} IS NULL"
            for reason, column in _SALE_REQUIRED_COLUMNS.items()
        },
    )
    record_columns = [column for column in ORDERS.columns if column not in LOAD_COLUMNS]
    keyed_sales = wh.with_ids(
        "fact_sales", with_rejection(new_sales, "orders", record_columns)
    )
    return append(
        _with_amounts(wh.by_section("fact_sales", keyed_sales)), arranged=True
    )


def _prune_to_affected_orders(
    line_changes: IncrementalChanges, tables: Tables, name: str
) -> DataFrame:
    """Read a table prefiltered to the orders with new lines. The result may also include other orders."""
    return line_changes.narrow(
        line_changes.in_same_months(tables, name), line_changes.rows, ["order_id"]
    )


def _aggregate_by_order(lines: DataFrame, *extra_measures: str) -> DataFrame:
    measures = [
        "sum(quantity) AS total_quantity",
        "count(*) AS line_count",
        *extra_measures,
    ]
    return lines.groupBy("order_id").agg(*map(F.expr, measures))


def _with_keys_and_amounts(orders: DataFrame, db: Tables) -> DataFrame:
    orders = lookup(
        orders,
        db["payment_methods"],
        ["payment_method_id"],
        "payment_method_id AS payment_method_key",
    )
    orders = lookup(
        orders,
        db["order_statuses"],
        ["order_status_id"],
        "order_status_id AS order_status_key",
    )
    orders = lookup(
        orders,
        db["promotions"],
        ["promotion_id"],
        "promotion_id AS promotion_key",
        "discount_percent",
    )
    return _with_amounts(orders.withColumn("order_date_key", to_date("created_at")))


def _with_amounts(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            "total_revenue": money.round_to_cents("total_amount"),
            "total_discount": money.discount("total_amount", "discount_percent"),
        }
    )
