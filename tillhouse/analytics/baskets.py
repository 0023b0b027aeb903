"""Market basket analysis. A basket is the set of distinct products in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.lookup import lookup
from tillhouse.operators.merge import union_by_name
from tillhouse.session import checkpoint
from tillhouse.sources.snapshot import Snapshot


def basket_pairs(spark: SparkSession, source: str, min_orders: int = 5) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` baskets, with confidence and lift."""
    items = _basket_items(spark, source)
    frequent_items, pairs = frequent_itemsets(items, min_orders, max_size=2)
    pairs = pairs.selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "baskets AS pair_orders"
    )
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            frequent_items,
            {f"product_{side}": "items[0]"},
            f"baskets AS orders_{side}",
        )
    basket_count = items.agg(F.count_distinct("basket")).scalar()
    pair_orders = F.col("pair_orders").cast("double")
    orders_a = F.col("orders_a").cast("double")
    return pairs.withColumns(
        {
            "confidence": pair_orders / orders_a,
            "lift": pair_orders * basket_count / (orders_a * F.col("orders_b")),
        }
    )


def frequent_product_sets(
    spark: SparkSession, source: str, min_orders: int = 10, max_size: int = 5
) -> DataFrame:
    """Return itemsets of three to `max_size` products that occur in at least `min_orders` baskets."""
    _, _, *itemsets = frequent_itemsets(
        _basket_items(spark, source), min_orders, max_size
    )
    return union_by_name(itemsets).selectExpr(
        "items AS product_ids", "size(items) AS set_size", "baskets AS order_count"
    )


def _basket_items(spark: SparkSession, source: str) -> DataFrame:
    lines = Snapshot(spark, source)["order_details"]
    return checkpoint(
        lines.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )
