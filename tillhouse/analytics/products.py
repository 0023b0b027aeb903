"""Product analytics: sales, point-in-time pricing, attributes and ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.dates import month_start, quarter_start
from tillhouse.model.feeds import ARRIVAL_ORDER, ORDER_DETAILS
from tillhouse.operational.catalog import select_best_offers
from tillhouse.operators.dedupe import last_by
from tillhouse.operators.history import value_as_of
from tillhouse.operators.lookup import lookup
from tillhouse.operators.merge import union_by_name
from tillhouse.operators.ranking import running_totals
from tillhouse.operators.rejects import accepted_rows
from tillhouse.session import checkpoint, checkpoint_with_aggregates
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.store import save_table

# Properties that are pivoted into dedicated columns.
ATTRIBUTE_COLUMNS = {
    "Volume": "volume",
    "Scent Family": "scent_family",
    "Finish": "finish",
    "Container": "container",
}

# A product qualifies for a class if higher-ranked products account for less than this percentage of total revenue.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def monthly_product_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write orders, units and revenue per product and month, along with the previous month's units."""
    snapshot = Snapshot(spark, source)
    monthly_sales = (
        snapshot["order_details"]
        .groupBy("order_id", "product_id")
        .agg(F.sum("quantity").alias("quantity"))
        .join(snapshot.dated_orders(), "order_id")
        .groupBy("product_id", month_start("created_at").alias("order_month"))
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("quantity").alias("total_quantity"),
        )
    )
    product_window = Window.partitionBy("product_id").orderBy("order_month")
    is_consecutive = F.lag("order_month").over(product_window) == F.add_months(
        "order_month", -1
    )
    summary = monthly_sales.join(snapshot["products"], "product_id").select(
        "product_id",
        "order_month",
        "sku",
        "total_orders",
        "total_quantity",
        money.line_amount("total_quantity", "price").alias("total_revenue"),
        F.when(is_consecutive, F.lag("total_quantity").over(product_window))
        .otherwise(0)
        .alias("previous_quantity"),
    )
    return save_table(
        summary, "monthly_product_sales", target, sorted_by=("order_month",)
    )


def top_products_per_category(
    spark: SparkSession, source: str, places: int = 10
) -> DataFrame:
    """Return the top `places` products by revenue per category and quarter, with the category's total revenue.

    Spark applies the rank limit in each task before the shuffle, so very large categories do not cause skew.
    """
    snapshot = Snapshot(spark, source)
    group_keys = ["category_id", "quarter_start"]
    quarterly_sales = checkpoint(
        snapshot.dated_lines()
        .groupBy("product_id", quarter_start("created_at").alias("quarter_start"))
        .agg(F.sum("quantity").alias("total_quantity"))
        .join(
            snapshot["products"].select("product_id", "sku", "category_id", "price"),
            "product_id",
        )
        .withColumn("total_revenue", money.line_amount("total_quantity", "price"))
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("total_revenue"), "product_id"
    )
    top_products = quarterly_sales.withColumn(
        "sales_rank", F.row_number().over(rank_window)
    ).filter(F.col("sales_rank") <= places)
    category_totals = quarterly_sales.groupBy(*group_keys).agg(
        money.sum_or_zero("total_revenue").alias("category_revenue")
    )
    return (
        top_products.join(category_totals, group_keys)
        .join(snapshot["categories"], "category_id")
        .selectExpr(
            "name AS category_name",
            "quarter_start",
            "sales_rank",
            "product_id",
            "sku",
            "total_quantity",
            "total_revenue",
            "category_revenue",
        )
    )


def product_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Rank the whole catalog by revenue and split it into classes A, B and C by cumulative share."""
    snapshot = Snapshot(spark, source)
    units = (
        snapshot["order_details"]
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    revenues = lookup(snapshot["products"], units, ["product_id"], "units").select(
        "product_id",
        money.line_amount("coalesce(units, 0)", "price").alias("total_revenue"),
    )
    revenues, aggregates = checkpoint_with_aggregates(
        revenues, revenue="coalesce(sum(total_revenue), 0)"
    )
    ranked = running_totals(
        revenues,
        [F.desc("total_revenue"), "product_id"],
        revenue_rank="1",
        cumulative_revenue="total_revenue",
    ).withColumn("cumulative_revenue", money.round_to_cents("cumulative_revenue"))

    scaled_prior_revenue = F.expr("(cumulative_revenue - total_revenue) * 100")
    grand_total = F.lit(aggregates["revenue"])
    abc_class = F.when(scaled_prior_revenue < grand_total * CLASS_A_PERCENT, "A").when(
        scaled_prior_revenue < grand_total * CLASS_B_PERCENT, "B"
    )
    return ranked.withColumn("abc_class", abc_class.otherwise("C"))


def lines_at_order_time_price(spark: SparkSession, source: str) -> DataFrame:
    """Price each order line in the feed using the catalog price as of the order's creation time."""
    feeds = Feeds(spark, source)
    offers = accepted_rows(feeds["products"]).select(
        "load_ts", "sku", "availability_status_name", "price", "row_id"
    )
    price_history = union_by_name(
        [
            Snapshot(spark, source)["products"].select("sku", "price"),
            select_best_offers(offers).selectExpr(
                "sku", "price", "load_ts AS valid_from"
            ),
        ]
    ).withColumnRenamed("price", "unit_price")
    lines = feeds.unchecked("order_details").select(*ORDER_DETAILS.columns, "load_ts")
    priced_lines = value_as_of(
        lines.dropna(subset=["sku", "created_at"]),
        price_history,
        "sku",
        "created_at",
        "unit_price",
    )
    return priced_lines.withColumn(
        "line_total", money.line_amount("quantity", "unit_price")
    )


def product_attribute_table(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per snapshot product, with four known properties as columns and the rest as sorted arrays."""
    latest_properties = last_by(
        accepted_rows(Feeds(spark, source)["product_properties"]),
        ["sku", "property_name"],
        ARRIVAL_ORDER,
    )
    name = F.col("property_name")
    value = F.col("property_value")
    products = (
        Snapshot(spark, source)["products"]
        .select("sku")
        .join(latest_properties, "sku", "left")
    )
    pivoted = products.groupBy("sku").agg(
        *(
            F.max(F.when(name == attribute, value)).alias(column)
            for attribute, column in ATTRIBUTE_COLUMNS.items()
        ),
        F.sort_array(
            F.collect_list(
                F.when(~name.isin(*ATTRIBUTE_COLUMNS), F.struct(name, value))
            )
        ).alias("others"),
    )
    return pivoted.selectExpr(
        "sku",
        *ATTRIBUTE_COLUMNS.values(),
        "others.property_name AS other_names",
        "others.property_value AS other_values",
    )


def product_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Compute overall and verified-purchase ratings for each snapshot product from customers' latest reviews.

    Reviews are deduplicated per customer and product, keeping the highest rating from their latest delivery.
    """
    snapshot = Snapshot(spark, source)
    products = snapshot["products"].select("product_id", "sku")
    latest_ratings = (
        Feeds(spark, source)
        .unchecked("reviews")
        .filter("rating BETWEEN 1 AND 5")
        .groupBy("email", "sku")
        .agg(F.expr("max(struct(load_ts, rating)).rating AS rating"))
        .join(snapshot["users"], "email")
        .join(products, "sku")
    )
    purchases = (
        snapshot["order_details"]
        .join(snapshot["orders"], "order_id")
        .select("user_id", "product_id")
        .distinct()
    )
    rating_counts = (
        lookup(latest_ratings, purchases, ["user_id", "product_id"], "true AS verified")
        .groupBy("product_id", "rating")
        .agg(F.count("*").alias("given"), F.count("verified").alias("by_buyers"))
    )
    star_counts_sql = ", ".join(
        f"sum(IF(rating = {star}, given, 0))" for star in range(1, 6)
    )
    return (
        products.join(rating_counts, "product_id", "left")
        .groupBy("product_id", "sku")
        .agg(
            F.expr("coalesce(sum(given), 0) AS votes"),
            F.expr(f"array({star_counts_sql}) AS star_counts"),
            _mean_rating("given").alias("avg_rating"),
            F.expr("coalesce(sum(by_buyers), 0) AS verified_votes"),
            _mean_rating("by_buyers").alias("verified_avg_rating"),
        )
        .drop("product_id")
    )


def _mean_rating(count_column: str) -> Column:
    return money.mean_in_cents(
        f"sum(rating * {count_column})", f"sum({count_column})"
    ).cast("decimal(3,2)")
