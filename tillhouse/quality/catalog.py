"""Preview how catalog deliveries would change the products table before loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_array_literal
from tillhouse.model.feeds import PRODUCTS
from tillhouse.operational.catalog import select_best_offers, products_with_names
from tillhouse.operators.lookup import lookup
from tillhouse.operators.merge import diff_snapshots, union_by_name
from tillhouse.operators.rejects import accepted_rows
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.store import save_table

PRODUCT_VALUES = [column for column in PRODUCTS.columns if column != "sku"]


def dedupe_by_priority(spark: SparkSession, source: str) -> DataFrame:
    """Return the top-ranked unvalidated catalog row per delivery and SKU, with the number of candidates.

    In-stock rows rank first, then null prices (so that they get noticed), then the highest price.
    """
    best_offers = select_best_offers(
        Feeds(spark, source).unchecked("products"), candidates="count(*)"
    )
    return best_offers.select("load_ts", "sku", "row_id", *PRODUCT_VALUES, "candidates")


def product_snapshot_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the inserts, updates and deletes between consecutive catalog snapshots to `product_changes`.

    The stored products are the baseline snapshot. A single join compares every delivered catalog with the
    previous one.
    """
    feeds = Feeds(spark, source)
    deliveries = timestamp_array_literal(feeds.deliveries(["products"]))
    catalogs = select_best_offers(accepted_rows(feeds["products"]))
    next_load_ts = F.get(
        deliveries,
        F.coalesce(F.array_position(deliveries, F.col("load_ts")), F.lit(0)).cast(
            "int"
        ),
    )
    prev_catalogs = union_by_name(
        [products_with_names(Snapshot(spark, source)), catalogs]
    ).withColumn("load_ts", next_load_ts)

    changes = diff_snapshots(
        prev_catalogs, catalogs, ["load_ts", "sku"], PRODUCT_VALUES
    ).filter("load_ts IS NOT NULL")
    output_df = changes.selectExpr(
        "load_ts",
        "sku",
        "action",
        "changed_columns",
        "old.price AS old_price",
        "new.price AS new_price",
    )
    return save_table(output_df, "product_changes", target, sorted_by=("load_ts",))


def product_delete_preview(spark: SparkSession, source: str) -> DataFrame:
    """Return the stored products missing from each catalog delivery, and whether each can safely be deleted.

    A row with a null SKU could be any product, so a delivery that has one cannot confirm that a product is absent.
    """
    snapshot = Snapshot(spark, source)
    feed_df = Feeds(spark, source).unchecked("products")
    # Safe to collect: one row per delivery, regardless of catalog size.
    deliveries = dict(
        feed_df.groupBy("load_ts").agg(F.expr("every(sku IS NOT NULL)")).collect()
    )
    complete_deliveries = timestamp_array_literal(
        load_ts for load_ts, no_null_skus in deliveries.items() if no_null_skus
    )

    deliveries_by_sku = feed_df.groupBy("sku").agg(
        F.collect_set("load_ts").alias("listed_in")
    )
    line_counts = (
        snapshot["order_details"].groupBy("product_id").agg(F.count("*").alias("lines"))
    )
    omitted_from = F.array_except(
        timestamp_array_literal(deliveries),
        F.coalesce("listed_in", timestamp_array_literal([])),
    )
    missing_products = lookup(
        snapshot["products"], deliveries_by_sku, ["sku"], "listed_in"
    ).select(F.explode(omitted_from).alias("load_ts"), "product_id", "sku")
    return (
        lookup(missing_products, line_counts, ["product_id"], "lines")
        .withColumn(
            "surely_absent", F.array_contains(complete_deliveries, F.col("load_ts"))
        )
        .withColumn("referring_lines", F.expr("coalesce(lines, 0)"))
        .withColumn("deletable", F.expr("surely_absent AND referring_lines = 0"))
        .drop("lines")
    )
