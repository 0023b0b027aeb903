"""Approximate aggregations using mergeable sketches, for metrics that are expensive to compute exactly."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import explode_date_range, month_start
from tillhouse.operators.lookup import lookup
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.store import save_table

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Number of counters in the frequent-items sketch; the count error is at most 0.04% of all order lines.
MAX_TRACKED_PRODUCTS = 10_000

# Sketches from this many adjacent partitions are merged first, so that no single task has to merge them all.
MERGE_FAN_IN = 1_000


def approx_promotion_reach(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct customers per promotion and month. Rows with a null `order_month` cover all months.

    Writes one sketch per promotion and month to `promotion_reach_sketches` and derives all results from them.
    """
    snapshot = Snapshot(spark, source)
    monthly = _sketch_customers(
        snapshot.dated_orders(),
        "promotion_id",
        month_start("created_at").alias("order_month"),
    )
    codes = snapshot["promotions"].selectExpr("promotion_id", "code AS promotion_code")
    sketches = save_table(
        monthly.join(codes, "promotion_id"), "promotion_reach_sketches", target
    )
    grouping_sets = [["promotion_code", "order_month"], ["promotion_code"]]
    return sketches.groupingSets(grouping_sets, "promotion_code", "order_month").agg(
        F.sum("orders").alias("total_orders"),
        _merged_estimate().alias("approx_customers"),
    )


def approx_active_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the order count and approximate distinct customers for the 30-day window ending on each day.

    Writes one sketch per day to `daily_customer_sketches` and merges them for each window.
    """
    daily = _sketch_customers(Snapshot(spark, source).dated_orders(), "order_date")
    sketches = save_table(daily, "daily_customer_sketches", target)
    rolling_totals = (
        sketches.withColumn(
            "order_date", explode_date_range("order_date", F.date_add("order_date", 29))
        )
        .groupBy("order_date")
        .agg(F.sum("orders").alias("orders"), _merged_estimate().alias("customers"))
    )
    date_spine = sketches.select(
        explode_date_range(F.min("order_date"), F.max("order_date")).alias("order_date")
    )
    return lookup(
        date_spine, rolling_totals, ["order_date"], "orders", "customers"
    ).selectExpr(
        "order_date",
        "coalesce(orders, 0) AS orders_30_days",
        "coalesce(customers, 0) AS approx_customers_30_days",
    )


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order totals per month and payment method."""
    snapshot = Snapshot(spark, source)
    return (
        snapshot.dated_orders()
        .groupBy(month_start("created_at").alias("order_month"), "payment_method_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.percentile_approx(
                "total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
            ).alias("at"),
        )
        .join(snapshot["payment_methods"], "payment_method_id")
        .selectExpr(
            "order_month",
            "name AS payment_method_name",
            "total_orders",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )


def approx_best_sellers(
    spark: SparkSession, source: str, min_share: float = 0.004
) -> DataFrame:
    """Return the products estimated to account for at least `min_share` of all order lines.

    Scans a single column once. Each task keeps a fixed number of counters regardless of catalog size.
    """
    max_candidates = math.ceil(1 / min_share)
    lines = Snapshot(spark, source)["order_details"]
    partial_sketches = lines.groupBy(
        F.expr(f"spark_partition_id() DIV {MERGE_FAN_IN}")
    ).agg(
        F.expr(
            f"approx_top_k_accumulate(product_id, {MAX_TRACKED_PRODUCTS}) AS counters"
        ),
        F.count("*").alias("lines"),
    )
    estimates = partial_sketches.groupBy(F.lit("shop")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(counters), {max_candidates}) AS leaders"
        ),
        F.sum("lines").alias("total_lines"),
    )
    top_products = estimates.selectExpr(
        "inline(leaders) AS (product_id, approx_lines)", "total_lines"
    )
    return top_products.filter(
        F.col("approx_lines") >= F.col("total_lines") * min_share
    )


def _sketch_customers(orders: DataFrame, *keys: Column | str) -> DataFrame:
    sketch = F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K)
    return orders.groupBy(*keys).agg(
        F.count("*").alias("orders"), sketch.alias("sketch")
    )


def _merged_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))
