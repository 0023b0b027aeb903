"""Control totals for validating loads and reconciling the operational and warehouse models."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.dates import month_start
from tillhouse.operators.lookup import lookup
from tillhouse.operators.merge import union_by_name
from tillhouse.sources.tables import Tables


def compute_control_totals(
    tables: Tables, table_names: Collection[str], amount_columns: Mapping[str, str]
) -> DataFrame:
    """Return each table's `row_count` and the sum of its column in `amount_columns`, if it has one."""
    return union_by_name(
        tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            (
                money.sum_or_zero(amount_columns[name])
                if name in amount_columns
                else money.round_to_cents("NULL")
            ).alias("amount"),
        )
        for name in table_names
    )


def sales_by_load(wh: Tables) -> DataFrame:
    """Aggregate the sales fact table by load and payment method."""
    totals = (
        wh["fact_sales"]
        .groupBy("load_ts", "payment_method_key")
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("total_quantity").alias("total_quantity"),
            money.sum_or_zero("total_revenue").alias("total_revenue"),
            money.sum_or_zero("total_discount").alias("total_discount"),
        )
    )
    return totals.join(wh["dim_payment_method"], "payment_method_key").select(
        "load_ts",
        "payment_method_name",
        "total_orders",
        "total_quantity",
        "total_revenue",
        "total_discount",
    )


def reconcile_revenue(db: Tables, wh: Tables) -> DataFrame:
    """Reconcile operational and warehouse revenue by month and payment method.

    Operational revenue equals warehouse revenue, plus revenue from orders never loaded into the sales fact table,
    plus the drift from orders that were repriced after they were loaded.
    """
    orders = lookup(
        db["orders"], wh["fact_sales"], ["order_id"], "total_revenue AS frozen"
    )
    orders = lookup(
        orders,
        db["payment_methods"],
        ["payment_method_id"],
        "name AS payment_method_name",
    )
    return orders.groupBy(
        month_start("created_at").alias("order_month"), "payment_method_name"
    ).agg(
        F.count("*").alias("oltp_orders"),
        F.count("frozen").alias("olap_orders"),
        money.sum_or_zero("total_amount").alias("oltp_revenue"),
        money.sum_or_zero("frozen").alias("olap_revenue"),
        money.sum_or_zero("IF(frozen IS NULL, total_amount, NULL)").alias(
            "unloaded_revenue"
        ),
        money.sum_or_zero("total_amount - frozen").alias("repricing_drift"),
    )
