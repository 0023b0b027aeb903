"""Reproduce the legacy scripts' values where this warehouse intentionally differs from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.dates import timestamp_literal
from tillhouse.model.feeds import ADDRESS_COLUMNS
from tillhouse.operational.customers import get_customer_states
from tillhouse.operators.history import detect_new_versions
from tillhouse.operators.lookup import lookup
from tillhouse.operators.merge import union_by_name
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.snapshot import SNAPSHOT_TIME, Snapshot
from tillhouse.warehouse.dimensions import FULL_NAME
from tillhouse.warehouse.facts import sales


def dim_customer_compat(spark: SparkSession, source: str) -> DataFrame:
    """Build the legacy SCD Type 2 customer history, where a phone change to or from null creates no new version."""
    snapshot_df = Snapshot(spark, source)["customers"].withColumn(
        "load_ts", timestamp_literal(SNAPSHOT_TIME)
    )
    states_df = union_by_name(
        [snapshot_df, get_customer_states(Feeds(spark, source)["users"])]
    )
    states_df = _with_legacy_phone(
        states_df.withColumn("customer_full_name", F.expr(FULL_NAME))
    )
    return detect_new_versions(
        states_df, ["email"], ["customer_full_name", "phone_number", "stretch"]
    ).select(
        "email",
        "record_start_date",
        "customer_full_name",
        "phone_number",
        "record_end_date",
        "is_active",
    )


def combined_performance_compat(spark: SparkSession, source: str) -> DataFrame:
    """Compare each sale's legacy discount and promotion with the corrected values.

    The legacy sales fact counts an order's discount once per order line. The legacy view incorrectly joins
    promotions on `order_id = promotion_id`.
    """
    snapshot = Snapshot(spark, source)
    sales_df = lookup(
        sales(snapshot),
        snapshot["promotions"],
        ["promotion_id"],
        "code AS promotion_name",
    )
    sales_df = lookup(
        sales_df,
        snapshot["promotions"],
        {"order_id": "promotion_id"},
        "code AS legacy_promotion_name",
    )
    differs = F.expr(
        "total_discount <> legacy_total_discount OR NOT promotion_name <=> legacy_promotion_name"
    )
    return sales_df.select(
        "order_id",
        "line_count",
        "total_discount",
        money.discount("total_amount * line_count", "discount_percent").alias(
            "legacy_total_discount"
        ),
        "promotion_name",
        "legacy_promotion_name",
    ).withColumn("differs", differs)


def _with_legacy_phone(states_df: DataFrame) -> DataFrame:
    """Replace each state's phone number with that of the active legacy version after the state is applied.

    A `stretch` is a run of consecutive states with the same name and address. If a run starts with a null phone
    number, it stays null throughout; otherwise the last non-null value is forward-filled.
    """
    customer_window = Window.partitionBy("email").orderBy("load_ts")
    name_and_address = F.struct("customer_full_name", *ADDRESS_COLUMNS)
    runs_df = states_df.withColumn(
        "starts",
        ~F.lag(name_and_address).over(customer_window).eqNullSafe(name_and_address),
    ).withColumn("stretch", F.count_if("starts").over(customer_window))
    run_window = Window.partitionBy("email", "stretch").orderBy("load_ts")
    has_initial_phone = F.first("phone_number").over(run_window).isNotNull()
    return runs_df.withColumn(
        "phone_number",
        F.when(has_initial_phone, F.last("phone_number", True).over(run_window)),
    )
