"""Category hierarchy flattening and revenue rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.operators.hierarchy import resolve_ancestors
from tillhouse.operators.merge import union_by_name
from tillhouse.sources.snapshot import Snapshot


def category_paths(spark: SparkSession, source: str) -> DataFrame:
    """Return each category's root, depth and name path. All three are null for 'broken' or 'cyclic' categories."""
    return (
        _category_lineage(Snapshot(spark, source))
        .withColumn("from_root", F.expr("IF(state = 'rooted', lineage, NULL)"))
        .selectExpr(
            "category_id",
            "name",
            "state",
            "from_root[0].id AS root_id",
            "array_size(from_root) - 1 AS depth",
            "from_root.label AS path",
        )
    )


def category_revenue_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up revenue, units and distinct orders over each category and its descendants.

    Amounts are additive, so they are pre-aggregated per category before exploding its ancestors. Distinct order
    counts are not: each order is reduced to one row of distinct lineages, whose ancestors are then counted
    without materializing or shuffling the exploded rows.
    """
    snapshot = Snapshot(spark, source)
    ancestors = _category_lineage(snapshot).selectExpr(
        "category_id", "lineage.id AS ancestors"
    )
    lines = snapshot["order_details"].join(snapshot["products"], "product_id")
    amounts = (
        lines.groupBy("category_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.expr("sum(quantity * price) AS revenue"),
        )
        .join(ancestors, "category_id")
        .selectExpr(
            "category_id", "quantity", "revenue", "explode(ancestors) AS ancestor"
        )
    )
    orders = (
        lines.join(ancestors, "category_id")
        .groupBy("order_id")
        .agg(F.collect_set("ancestors").alias("lineages"))
        .selectExpr(
            "explode(array_distinct(flatten(lineages))) AS ancestor", "1 AS orders"
        )
    )
    totals = (
        union_by_name([amounts, orders])
        .groupBy("ancestor")
        .agg(
            F.expr("max(IF(ancestor = category_id, revenue, NULL)) AS own"),
            F.sum("revenue").alias("revenue"),
            F.sum("quantity").alias("quantity"),
            F.sum("orders").alias("orders"),
        )
    )
    return (
        snapshot["categories"]
        .join(
            totals.withColumnRenamed("ancestor", "category_id"), "category_id", "left"
        )
        .select(
            "category_id",
            "name",
            money.round_to_cents("coalesce(own, 0)").alias("own_revenue"),
            money.round_to_cents("coalesce(revenue, 0)").alias("subtree_revenue"),
            F.expr("coalesce(quantity, 0) AS subtree_quantity"),
            F.expr("coalesce(orders, 0) AS subtree_orders"),
        )
    )


def _category_lineage(snapshot: Snapshot) -> DataFrame:
    return resolve_ancestors(snapshot["categories"], "category_id", "parent_id", "name")
