"""Revenue aggregations by time period, payment method, order status and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.dates import date, explode_date_range, month_start
from tillhouse.model.spec import AMOUNT, PRICE
from tillhouse.operators.lookup import lookup, semi_join
from tillhouse.session import checkpoint_with_aggregates
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.store import save_table
from tillhouse.warehouse.facts import get_sales_without_user_check

TIME_PARTS = ("year", "quarter", "month")
CUBE_DIMENSIONS = ("payment_method_id", "order_status_id")


def sales_cube(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write dashboard totals at every time grain, cubed by payment method and order status.

    Distinct customer counts are not additive over time, but first purchases are: each customer is counted in the
    month of their first sale in a period. This allows rolling up monthly totals without expanding each sale 16 times.
    """
    snapshot = Snapshot(spark, source)
    time_cols = [f"order_{part}" for part in TIME_PARTS]
    case_template = (
        "CASE grouping_id() WHEN 0 THEN {} WHEN 1 THEN {} WHEN 3 THEN {} ELSE {} END"
    )
    levels = ("month", "quarter", "year", "all")
    monthly_df = _monthly_aggregates(snapshot).selectExpr(
        "*", *(f"{part}(month) AS order_{part}" for part in TIME_PARTS)
    )
    cube_df = monthly_df.groupingSets(
        [[*CUBE_DIMENSIONS, *time_cols[:depth]] for depth in range(4)],
        *CUBE_DIMENSIONS,
        *time_cols,
    ).agg(
        F.expr(case_template.format(*(f"'{level}'" for level in levels))).alias(
            "time_level"
        ),
        F.sum("orders").alias("total_orders"),
        F.expr(
            case_template.format(*(f"sum(first_in_{level})" for level in levels))
        ).alias("total_customers"),
        money.sum_or_zero("revenue").alias("total_revenue"),
        money.sum_or_zero("discount").alias("total_discount"),
    )
    cube_df = lookup(
        cube_df,
        snapshot["payment_methods"],
        ["payment_method_id"],
        "name AS payment_method_name",
    )
    cube_df = lookup(
        cube_df,
        snapshot["order_statuses"],
        ["order_status_id"],
        "name AS order_status_name",
    )
    measures = ["total_orders", "total_customers", "total_revenue", "total_discount"]
    result_df = cube_df.select(
        "time_level", *time_cols, "payment_method_name", "order_status_name", *measures
    )
    return save_table(result_df, "sales_cube", target)


def revenue_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Return customer, order and revenue totals by city, state and country, plus a grand total.

    Each customer has one address, so customer counts are additive across regions and need no distinct count.
    """
    snapshot = Snapshot(spark, source)
    region_cols = ["country", "state", "city"]
    user_totals_df = (
        snapshot["orders"]
        .groupBy("user_id")
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
    )
    city_totals_df = (
        user_totals_df.join(snapshot["customers"], "user_id")
        .groupBy(*region_cols)
        .agg(
            F.count("*").alias("customers"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    level_sql = "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all' END"
    return (
        city_totals_df.rollup(*region_cols)
        .agg(
            F.expr(level_sql).alias("region_level"),
            F.sum("customers").alias("total_customers"),
            F.sum("orders").alias("total_orders"),
            money.sum_or_zero("revenue").alias("total_revenue"),
        )
        .select(
            "region_level",
            *region_cols,
            "total_customers",
            "total_orders",
            "total_revenue",
        )
    )


def daily_revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return gap-filled daily revenue per payment method, with rolling 7-day, year-to-date and 52-week lag values."""
    snapshot = Snapshot(spark, source)
    daily_df, date_bounds = checkpoint_with_aggregates(
        snapshot.dated_orders()
        .groupBy("payment_method_id", "order_date")
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"))
        .join(
            snapshot["payment_methods"].select("payment_method_id", "name"),
            "payment_method_id",
        ),
        first="min(order_date)",
        last="max(order_date)",
    )
    date_spine_df = (
        daily_df.select("name")
        .distinct()
        .withColumn(
            "order_date",
            explode_date_range(date(date_bounds["first"]), date(date_bounds["last"])),
        )
    )
    series_df = lookup(
        date_spine_df, daily_df, ["name", "order_date"], "orders", "revenue"
    ).select(
        F.col("name").alias("payment_method_name"),
        "order_date",
        F.expr("coalesce(orders, 0) AS total_orders"),
        money.round_to_cents("coalesce(revenue, 0)").alias("total_revenue"),
    )
    daily_window = Window.partitionBy("payment_method_name").orderBy("order_date")
    ytd_window = Window.partitionBy(
        "payment_method_name", F.year("order_date")
    ).orderBy("order_date")
    return series_df.withColumns(
        {
            "revenue_7_days": F.sum("total_revenue")
            .over(daily_window.rowsBetween(-6, 0))
            .cast(AMOUNT),
            "revenue_year_to_date": F.sum("total_revenue")
            .over(ytd_window)
            .cast(AMOUNT),
            "revenue_52_weeks_ago": F.lag("total_revenue", 52 * 7).over(daily_window),
        }
    )


def _monthly_aggregates(snapshot: Snapshot) -> DataFrame:
    """Aggregate sales and per-period first-purchase counts by month and `CUBE_DIMENSIONS` (null means all values).

    Sales are pre-aggregated to the finest grain and repartitioned by customer before being exploded into the four
    grouping sets, so neither the exploded rows nor a high-volume customer inflate a shuffle.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("orders", "revenue", "discount")]
    measure_exprs = [
        "1 AS orders",
        "total_amount AS revenue",
        f"CAST(total_discount AS {PRICE}) AS discount",
    ]
    exploded_dimensions = {
        name: F.explode(F.array(name, F.lit(None))) for name in CUBE_DIMENSIONS
    }
    sales_df = (
        get_sales_without_user_check(snapshot)
        .selectExpr("*", *measure_exprs)
        .withColumn("month", month_start("created_at"))
    )
    user_monthly_df = sales_df.groupBy("user_id", "month", *CUBE_DIMENSIONS).agg(
        *sum_exprs
    )
    previous_sale_month = F.lag("month").over(
        Window.partitionBy("user_id", *CUBE_DIMENSIONS).orderBy("month")
    )
    first_purchase_exprs = [
        f"count_if(NOT trunc(previous, '{part}') <=> trunc(month, '{part}')) AS first_in_{part}"
        for part in TIME_PARTS
    ]
    return (
        semi_join(
            user_monthly_df.repartition("user_id"), snapshot["users"], ["user_id"]
        )
        .withColumns(exploded_dimensions)
        .withColumn("previous", previous_sale_month)
        .groupBy("month", *CUBE_DIMENSIONS)
        .agg(
            *sum_exprs,
            *map(F.expr, first_purchase_exprs),
            F.expr("count_if(previous IS NULL) AS first_in_all"),
        )
    )
