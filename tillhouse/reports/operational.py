"""The four business reports, computed from the operational tables.

All orders are included, regardless of status or whether they have order lines. Revenue is before discount. Orders
are aggregated before joining, so a hot customer, payment method or promotion key cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.sources.tables import Tables

PROMOTION_STATUS = "IF(is_active, 'Active', 'Inactive') AS promotion_status"


def promotion_effectiveness(db: Tables) -> DataFrame:
    """Return customer count, order count, revenue and unrounded discount for each promotion with orders."""
    totals = _aggregate_orders(
        db, "promotion_id", F.count_distinct("user_id").alias("total_customers")
    )
    return totals.join(db["promotions"], "promotion_id").select(
        F.col("code").alias("promotion_code"),
        "total_customers",
        "total_orders",
        "total_revenue",
        money.exact_percent_of("total_revenue", "discount_percent").alias(
            "total_discount"
        ),
        F.expr(PROMOTION_STATUS),
    )


def revenue_by_payment_method(db: Tables) -> DataFrame:
    """Return revenue for each payment method with orders, sorted descending."""
    totals = _aggregate_orders(db, "payment_method_id").join(
        db["payment_methods"], "payment_method_id"
    )
    report = totals.selectExpr("name AS payment_method_name", "total_revenue")
    return report.orderBy(F.desc("total_revenue"), "payment_method_name")


def customer_revenue(db: Tables) -> DataFrame:
    """Return order count and revenue for each customer with orders."""
    return (
        _aggregate_orders(db, "user_id")
        .join(db["users"], "user_id")
        .selectExpr(
            "email AS user_email",
            "concat_ws('', first_name, ' ', last_name) AS customer_name",
            "total_orders",
            "total_revenue",
        )
    )


def average_discount(db: Tables) -> DataFrame:
    """Return the average discount per order for each promotion with orders, sorted descending."""
    return (
        _aggregate_orders(db, "promotion_id")
        .join(db["promotions"], "promotion_id")
        .withColumn(
            "discount", money.exact_percent_of("total_revenue", "discount_percent")
        )
        .withColumn("avg_discount", money.mean_in_cents("discount", "total_orders"))
        .selectExpr("code AS promotion_code", "avg_discount")
        .orderBy(F.desc("avg_discount"), "promotion_code")
    )


def _aggregate_orders(db: Tables, group_key: str, *extra_measures: Column) -> DataFrame:
    measures = [
        F.count("*").alias("total_orders"),
        money.sum_or_zero("total_amount").alias("total_revenue"),
        *extra_measures,
    ]
    return db["orders"].groupBy(group_key).agg(*measures)


REPORTS = {
    "promotion_effectiveness": promotion_effectiveness,
    "revenue_by_payment_method": revenue_by_payment_method,
    "customer_revenue": customer_revenue,
    "average_discount": average_discount,
}
