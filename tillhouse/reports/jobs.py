"""Report jobs that run on a source directory containing the snapshot and feeds.

Warehouse reports load only the data missing from the warehouse at `target`, then query its stored fact tables.
To query an already loaded `Database` or `Warehouse`, pass it to `reports.operational` or `reports.warehouse` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operational.jobs import catch_up
from tillhouse.plans.backfill import Backfill
from tillhouse.plans.end_to_end import run_deliveries
from tillhouse.plans.warehouse import load_snapshot
from tillhouse.reports import control, operational, warehouse
from tillhouse.sources.snapshot import Snapshot
from tillhouse.warehouse.facts import PROMOTION_FACT


def promotion_effectiveness_oltp(spark: SparkSession, source: str) -> DataFrame:
    """Report customers, orders, revenue and discount per promotion from the operational tables."""
    return operational.promotion_effectiveness(Snapshot(spark, source))


def promotion_effectiveness_olap(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report customers, orders, revenue and discount per promotion from the promotion fact table."""
    return warehouse.promotion_effectiveness(
        load_snapshot(spark, source, target, PROMOTION_FACT, resume=True)
    )


def revenue_by_payment_method_oltp(spark: SparkSession, source: str) -> DataFrame:
    """Report revenue per payment method from the operational tables."""
    return operational.revenue_by_payment_method(Snapshot(spark, source))


def revenue_by_payment_method_olap(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report revenue per payment method from the sales fact table."""
    return warehouse.revenue_by_payment_method(
        load_snapshot(spark, source, target, "fact_sales", resume=True)
    )


def customer_revenue_oltp(spark: SparkSession, source: str) -> DataFrame:
    """Report orders and revenue per customer from the operational tables."""
    return operational.customer_revenue(Snapshot(spark, source))


def customer_revenue_olap(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report sales and revenue per customer email and name from the warehouse after all deliveries."""
    return warehouse.customer_revenue(Backfill(spark, source, target).sales())


def average_discount_oltp(spark: SparkSession, source: str) -> DataFrame:
    """Report each promotion's average discount per order from the operational tables."""
    return operational.average_discount(Snapshot(spark, source))


def average_discount_olap(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report each promotion's average discount per order from the promotion fact table."""
    return warehouse.average_discount(
        load_snapshot(spark, source, target, PROMOTION_FACT, resume=True)
    )


def combined_performance(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the warehouse from the snapshot, publish the denormalized BI view, and return its rows.

    The view is created in the catalog under `database` if given, or as a temporary view otherwise.
    """
    return warehouse.publish_performance_view(
        load_snapshot(spark, source, target), database
    )


def reconcile_models(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reconcile operational and warehouse revenue after all deliveries."""
    backfill = Backfill(spark, source, target)
    wh = backfill.sales()
    return control.reconcile_revenue(
        catch_up(spark, source, backfill.db.root, "order_totals"), wh
    )


def brand_sales_restated(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report monthly sales by both as-loaded and current brand and category after all deliveries."""
    _, wh = run_deliveries(
        spark,
        source,
        target,
        operational_goals=["order_details"],
        warehouse_goals=["fact_order_details"],
    )
    return warehouse.restated_sales(wh)
