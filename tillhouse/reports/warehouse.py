"""The four business reports, computed from the warehouse, and a denormalized view for BI tools.

The fact tables only contain orders that have order lines, so these figures can be lower than the operational ones;
`reports.control.reconcile_revenue` explains the difference.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.dates import month_start
from tillhouse.operators.lookup import lookup
from tillhouse.reports.operational import PROMOTION_STATUS
from tillhouse.sources.tables import Tables
from tillhouse.sources.views import register_views
from tillhouse.warehouse.extract import Warehouse

PERFORMANCE_VIEW = "combined_performance"
# Records which warehouse backs the session's temporary view.
_VIEW_WAREHOUSE_CONF_KEY = "spark.tillhouse.shownWarehouse"

# Written in SQL because the catalog can only persist views as SQL text. Order lines are aggregated per sale, and
# promotions are joined to their totals, before either is joined to the sales fact table.
_PERFORMANCE_QUERY = """
SELECT sales_key, order_id, time_key AS order_date,
       year AS order_year, quarter AS order_quarter, month AS order_month, week AS order_week,
       total_quantity AS total_quantity_sold, total_revenue, total_discount, payment_method_name, order_status_name,
       total_items_sold_per_order, revenue_per_order,
       promotion_name, discount_percent, start_date AS promotion_start_date, end_date AS promotion_end_date,
       IF(is_active, 'Active', 'Inactive') AS promotion_status, totals.*
FROM {fact_sales}
LEFT JOIN (
    SELECT sales_key, sum(quantity) AS total_items_sold_per_order, sum(line_total)::decimal(28,2) AS revenue_per_order
    FROM {fact_order_details} GROUP BY ALL
) USING (sales_key)
LEFT JOIN (
    SELECT promotion_key, promotion_name, discount_percent, start_date, end_date, is_active,
           struct(total_customers AS promotion_total_customers, total_orders AS promotion_total_orders,
                  total_revenue AS promotion_total_revenue, total_discount AS promotion_total_discount,
                  total_quantity AS promotion_total_quantity) AS totals
    FROM {dim_promotion} LEFT JOIN {fact_promotion_effectiveness} USING (promotion_key)
) USING (promotion_key)
JOIN {dim_payment_method} USING (payment_method_key)
JOIN {dim_order_status} USING (order_status_key)
JOIN {dim_time} ON time_key = order_date_key
"""
_PERFORMANCE_TABLES = re.findall(r"\{(\w+)\}", _PERFORMANCE_QUERY)


def promotion_effectiveness(wh: Tables) -> DataFrame:
    """Return customer count, order count, revenue and discount for each promotion in the promotion fact table."""
    return _get_promotion_metrics(wh).selectExpr(
        "promotion_code",
        "total_customers",
        "total_orders",
        "total_revenue",
        "total_discount",
        PROMOTION_STATUS,
    )


def revenue_by_payment_method(wh: Tables) -> DataFrame:
    """Return revenue for each payment method with sales, sorted descending."""
    totals = (
        wh["fact_sales"]
        .groupBy("payment_method_key")
        .agg(money.sum_or_zero("total_revenue").alias("total_revenue"))
    )
    return (
        totals.join(wh["dim_payment_method"], "payment_method_key")
        .select("payment_method_name", "total_revenue")
        .orderBy(F.desc("total_revenue"), "payment_method_name")
    )


def customer_revenue(wh: Tables) -> DataFrame:
    """Return order count and revenue per email and name. A customer who bought under two names has two rows."""
    version_totals = (
        wh["fact_sales"]
        .groupBy("customer_key")
        .agg(F.count("*").alias("orders"), F.sum("total_revenue").alias("revenue"))
    )
    return (
        version_totals.join(wh["dim_customer"], "customer_key")
        .groupBy(
            F.col("email").alias("user_email"),
            F.col("customer_full_name").alias("customer_name"),
        )
        .agg(
            F.sum("orders").alias("total_orders"),
            money.sum_or_zero("revenue").alias("total_revenue"),
        )
    )


def average_discount(wh: Tables) -> DataFrame:
    """Return each promotion's average discount per order, sorted descending with nulls (no orders) first."""
    avg_discount = money.mean_in_cents("total_discount", "total_orders").alias(
        "avg_discount"
    )
    report = _get_promotion_metrics(wh).select("promotion_code", avg_discount)
    return report.orderBy(F.desc_nulls_first("avg_discount"), "promotion_code")


def restated_sales(wh: Tables) -> DataFrame:
    """Return monthly units and revenue by both as-loaded and current brand and category.

    Order lines are aggregated by month and product version before the dimension joins. They are not repriced.
    """
    classification = "struct(brand_key, category_key)"
    sales = _aggregate_order_lines(
        wh, month_start("order_date_key").alias("order_month")
    )
    sales = lookup(
        sales, wh["dim_product"], ["product_key"], "sku", f"{classification} AS loaded"
    )
    sales = lookup(
        sales,
        wh["dim_product"].filter("is_active"),
        ["sku"],
        f"{classification} AS restated",
    )
    unpivoted = sales.unpivot(
        ["order_month", "quantity", "revenue"], ["loaded", "restated"], "way", "classes"
    )
    measures = [
        measure
        for basis in ("loaded", "restated")
        for measure in (
            F.expr(f"sum(IF(way = '{basis}', quantity, 0)) AS {basis}_quantity"),
            money.sum_or_zero(f"IF(way = '{basis}', revenue, 0)").alias(
                f"{basis}_revenue"
            ),
        )
    ]
    enriched = _with_brand_and_category_names(unpivoted.select("*", "classes.*"), wh)
    return enriched.groupBy("order_month", "brand_name", "category_name").agg(*measures)


def sales_by_product_version(wh: Tables) -> DataFrame:
    """Return units sold and revenue for every product version, with the current names of its brand and category."""
    versions = lookup(
        wh["dim_product"],
        _aggregate_order_lines(wh),
        ["product_key"],
        "quantity",
        "revenue",
    )
    return _with_brand_and_category_names(versions, wh).select(
        *(
            "product_id",
            "record_start_date",
            "record_end_date",
            "brand_name",
            "category_name",
            "current_price",
        ),
        F.expr("coalesce(quantity, 0) AS quantity"),
        money.round_to_cents("coalesce(revenue, 0)").alias("revenue"),
    )


def performance_rows(wh: Tables) -> DataFrame:
    """Return one row per sale with its date attributes, payment method, status, line totals and promotion.

    The five promotion totals repeat on every sale of the promotion and must not be summed.
    """
    tables = {name: wh[name] for name in _PERFORMANCE_TABLES}
    return tables["fact_sales"].sparkSession.sql(_PERFORMANCE_QUERY, **tables)


def publish_performance_view(wh: Warehouse, database: str | None = None) -> DataFrame:
    """Create or replace the `performance_rows` view over the published tables, and return its rows.

    If `database` is given, create a persistent catalog view, along with a view for each warehouse table. Otherwise,
    create a session-scoped temporary view.
    """
    if database is None:
        df = performance_rows(wh)
        df.createOrReplaceTempView(PERFORMANCE_VIEW)
        wh.spark.conf.set(_VIEW_WAREHOUSE_CONF_KEY, wh.files.absolute(wh.root))
        return df
    register_views(wh, database)
    wh.files.make_folder(f"{wh.root}/_databases/{database}")
    query = _PERFORMANCE_QUERY.format(
        **{name: f"{database}.{name}" for name in _PERFORMANCE_TABLES}
    )
    wh.spark.sql(f"CREATE OR REPLACE VIEW {database}.{PERFORMANCE_VIEW} AS {query}")
    return wh.spark.table(f"{database}.{PERFORMANCE_VIEW}")


def republish_views(wh: Warehouse) -> None:
    """Refresh this warehouse's published catalog and temporary views so they read its latest files."""
    if wh.spark.conf.get(_VIEW_WAREHOUSE_CONF_KEY, None) == wh.files.absolute(wh.root):
        publish_performance_view(wh)
    for database in wh.files.entries(f"{wh.root}/_databases"):
        publish_performance_view(wh, database.name)


def _aggregate_order_lines(wh: Tables, *group_columns: Column) -> DataFrame:
    measures = F.sum("quantity").alias("quantity"), money.sum_or_zero(
        "line_total"
    ).alias("revenue")
    return (
        wh["fact_order_details"].groupBy("product_key", *group_columns).agg(*measures)
    )


def _with_brand_and_category_names(rows: DataFrame, wh: Tables) -> DataFrame:
    rows = lookup(rows, wh["dim_brand"], ["brand_key"], "brand_name")
    return lookup(rows, wh["dim_category"], ["category_key"], "category_name")


def _get_promotion_metrics(wh: Tables) -> DataFrame:
    promotions = wh["dim_promotion"].selectExpr(
        "promotion_key", "promotion_name AS promotion_code", "is_active"
    )
    return wh["fact_promotion_effectiveness"].join(promotions, "promotion_key")


REPORTS = {
    "promotion_effectiveness": promotion_effectiveness,
    "revenue_by_payment_method": revenue_by_payment_method,
    "customer_revenue": customer_revenue,
    "average_discount": average_discount,
}
