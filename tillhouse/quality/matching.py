"""Check referential integrity and profile late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_date
from tillhouse.model.feeds import ORDER_DETAILS, ORDERS
from tillhouse.model.operational import LOOKUPS, TABLES
from tillhouse.operators.constraints import find_orphan_rows
from tillhouse.operators.lookup import absent_from, lookup, prepare_for_skew_join
from tillhouse.operators.merge import union_by_name
from tillhouse.operators.rejects import reject_when
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.snapshot import EXPORTED_TABLES, Snapshot
from tillhouse.sources.store import save_table


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per foreign key value in the snapshot that has no parent row. Null keys are allowed."""
    snapshot = Snapshot(spark, source)
    foreign_keys = [("lookups", "lookup_id", "parent_id", "categories")] + [
        (name, TABLES[name].id, field.name, field.refers_to)
        for name in ("products", "orders", "order_details")
        for field in TABLES[name].fields
        if field.refers_to
    ]
    return union_by_name(
        find_orphan_rows(
            snapshot[name], column, snapshot[parent], TABLES[parent].id
        ).selectExpr(
            f"'{EXPORTED_TABLES[name].name}' AS table_name",
            f"'{column}' AS column_name",
            f"{id_column} AS row_key",
            f"{column} AS missing_id",
        )
        for name, id_column, column, parent in foreign_keys
    )


def unmatched_order_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine, with a reason, order lines whose user, order or product is in neither the snapshot nor any delivery.

    Unlike a load, this matches against all deliveries, including invalid rows, so a retry will not resolve these lines.
    """
    snapshot = Snapshot(spark, source)
    feeds = Feeds(spark, source)
    stored_orders = snapshot["orders"].join(snapshot["users"], "user_id")
    order_lines = feeds.unchecked("order_details").select(
        *ORDER_DETAILS.columns, "load_ts"
    )
    flagged_df = order_lines
    for name, stored_df, join_key in (
        ("users", snapshot["users"], ["email"]),
        ("orders", stored_orders, ["email", "created_at"]),
        ("products", snapshot["products"], ["sku"]),
    ):
        known_keys = (
            stored_df.select(join_key)
            .unionByName(feeds.unchecked(name).select(join_key))
            .distinct()
        )
        flagged_df = lookup(
            flagged_df,
            prepare_for_skew_join(known_keys),
            join_key,
            f"true AS in_{name}",
        )
    flagged_df = reject_when(
        flagged_df,
        missing_key="email IS NULL OR created_at IS NULL OR sku IS NULL",
        unknown_user="in_users IS NULL",
        unknown_order="in_orders IS NULL",
        unknown_product="in_products IS NULL",
    )
    unmatched_df = flagged_df.filter("reason IS NOT NULL").select(
        *order_lines.columns, "reason"
    )
    return save_table(unmatched_df, "unmatched_order_lines", target)


def order_fallback_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count order feed payment methods, statuses and promotion codes not in the snapshot, and report their fallback."""
    snapshot = Snapshot(spark, source)
    lookup_members = union_by_name(
        snapshot[LOOKUPS[kind].name].selectExpr(
            f"'{kind}_name' AS column_name", "name", f"{kind}_id AS id"
        )
        for kind in ("payment_method", "order_status")
    )
    promo_codes = snapshot["promotions"].selectExpr(
        "'promotion_code' AS column_name", "code AS name"
    )
    fallbacks = lookup_members.groupBy("column_name").agg(
        F.min_by("name", "id").alias("fallback_name")
    )
    value_counts = (
        Feeds(spark, source)
        .unchecked("orders")
        .unpivot(
            "load_ts",
            ["payment_method_name", "order_status_name", "promotion_code"],
            "column_name",
            "sent_value",
        )
        .filter("sent_value IS NOT NULL OR column_name <> 'promotion_code'")
        .groupBy("column_name", "sent_value")
        .agg(F.count("*").alias("row_count"), F.min("load_ts").alias("first_load_ts"))
    )
    unmatched_df = absent_from(
        value_counts,
        union_by_name([lookup_members, promo_codes]),
        {"column_name": "column_name", "sent_value": "name"},
    )
    return lookup(unmatched_df, fallbacks, ["column_name"], "fallback_name").select(
        "column_name", "sent_value", "fallback_name", "row_count", "first_load_ts"
    )


def late_arrival_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count orders and order lines by days from creation to first delivery, and how many were redelivered."""
    feeds = Feeds(spark, source)
    arrivals_by_key = union_by_name(
        feeds.unchecked(feed.name)
        .dropna(subset=list(feed.key))
        .groupBy(*feed.key)
        .agg(
            F.min("load_ts").alias("first_load_ts"),
            F.max("load_ts").alias("last_load_ts"),
        )
        .withColumn("table_name", F.lit(f"feed_{feed.name}"))
        for feed in (ORDERS, ORDER_DETAILS)
    )
    delay_days = F.datediff(to_date("first_load_ts"), to_date("created_at"))
    return arrivals_by_key.groupBy(
        "table_name", "first_load_ts", delay_days.alias("delay_days")
    ).agg(
        F.count("*").alias("key_count"),
        F.expr("count_if(last_load_ts > first_load_ts) AS resent_keys"),
    )
