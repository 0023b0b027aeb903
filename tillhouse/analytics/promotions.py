"""Promotion analytics: misuse detection and sales lift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.operators.merge import union_by_name
from tillhouse.operators.ranking import running_totals
from tillhouse.sources.snapshot import Snapshot

# Bucket width used to turn the range join between days and promotion periods into an equi-join.
DAYS_PER_BUCKET = 32


def promotion_misuse_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return orders where a customer reused a code or used it outside its validity period, with the discount."""
    snapshot = Snapshot(spark, source)
    redemptions = (
        snapshot.dated_orders()
        .filter("promotion_id IS NOT NULL")
        .drop("payment_method_id", "order_status_id")
    )
    timing = "CASE WHEN order_date < start_date THEN 'early' WHEN order_date > end_date THEN 'late' ELSE 'within' END"
    return (
        running_totals(
            redemptions,
            ["created_at", "order_id"],
            within=["user_id", "promotion_id"],
            use_number="1",
        )
        .join(snapshot["promotions"], "promotion_id")
        .withColumn("discount", money.discount("total_amount", "discount_percent"))
        .selectExpr(
            "order_id",
            "user_id",
            "code AS promotion_code",
            f"{timing} AS timing",
            "use_number",
            "discount",
        )
        .filter("timing <> 'within' OR use_number > 1")
    )


def promotion_lift(spark: SparkSession, source: str) -> DataFrame:
    """Compare shop-wide sales during each promotion with the immediately preceding period of equal length.

    Orders are pre-aggregated by day before joining to promotions, so overlapping periods do not fan out order rows.
    This also works for distinct customers: each is counted only on their first order day in the period, that is,
    the day whose previous order day is null or before the period starts.
    """
    snapshot = Snapshot(spark, source)
    orders = snapshot.dated_orders().withColumn("day", F.unix_date("order_date"))
    daily_sales = orders.groupBy("day", F.col("promotion_id").alias("code_used")).agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("revenue")
    )
    daily_customers = (
        orders.select("user_id", "day")
        .distinct()
        .withColumn(
            "previous_day",
            F.lag("day").over(Window.partitionBy("user_id").orderBy("day")),
        )
        .groupBy("day", "previous_day")
        .agg(F.count("*").alias("customers"))
    )
    daily_metrics = union_by_name([daily_sales, daily_customers]).withColumn(
        "span", F.expr(_day_bucket("day"))
    )

    periods = (
        snapshot["promotions"]
        .filter("end_date >= start_date")
        .selectExpr(
            "promotion_id",
            "code",
            "unix_date(start_date) AS first_day",
            "unix_date(end_date) AS last_day",
        )
        .withColumn("period_days", F.expr("last_day - first_day + 1"))
        .withColumn(
            "span",
            F.expr(
                f"explode(sequence({_day_bucket('first_day - period_days')}, {_day_bucket('last_day')}))"
            ),
        )
    )
    in_promotion = "day BETWEEN first_day AND last_day"
    in_baseline = "day BETWEEN first_day - period_days AND first_day - 1"
    is_first_order_day = "(previous_day IS NULL OR previous_day < first_day)"
    return (
        periods.join(daily_metrics, "span", "left")
        .groupBy(F.col("code").alias("promotion_code"), "period_days")
        .agg(
            _sum_if("orders", in_promotion).alias("orders_during"),
            _sum_if("customers", f"{in_promotion} AND {is_first_order_day}").alias(
                "customers_during"
            ),
            _sum_if("orders", f"{in_promotion} AND code_used = promotion_id").alias(
                "orders_with_code"
            ),
            money.sum_or_zero(f"IF({in_promotion}, revenue, NULL)").alias(
                "revenue_during"
            ),
            money.sum_or_zero(f"IF({in_baseline}, revenue, NULL)").alias(
                "revenue_before"
            ),
        )
        .withColumn(
            "revenue_ratio",
            F.expr("try_divide(double(revenue_during), double(revenue_before))"),
        )
    )


def _sum_if(column: str, condition: str) -> Column:
    return F.expr(f"coalesce(sum({column}) FILTER (WHERE {condition}), 0)")


def _day_bucket(day: str) -> str:
    return f"floor(({day}) / {DAYS_PER_BUCKET})"
