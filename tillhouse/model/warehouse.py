"""Snowflake schema of the warehouse: ten dimension tables and three fact tables.

String columns have no length limits. Those are enforced on feed ingestion; the warehouse accepts whatever the
operational tables contain.
"""

from __future__ import annotations

from tillhouse.model import feeds
from tillhouse.model.spec import (
    AMOUNT,
    PRICE,
    TIMESTAMP,
    Field,
    Table,
    index_by_name,
    entity_table,
    link,
    year_month_sql,
    required,
)

LOAD_TS = required("load_ts", TIMESTAMP)

# SCD Type 2 validity interval: the start is inclusive and the end is exclusive.
VALIDITY_FIELDS = (
    required("record_start_date", TIMESTAMP),
    Field("record_end_date", TIMESTAMP, rule="record_end_date > record_start_date"),
    required("is_active", "boolean", "is_active = (record_end_date IS NULL)"),
)
# The two partitions of an SCD Type 2 table. The partition of closed versions is append-only.
CLOSED, OPEN = 0, 1
VALIDITY_PARTITION = f"IF(is_active, {OPEN}, {CLOSED})"

DIM_TIME = Table(
    "dim_time",
    (
        required("time_key", "date"),
        *(
            required(part, "int")
            for part in ("year", "quarter", "month", "day", "week")
        ),
    ),
    id="time_key",
)
DIM_ADDRESS = entity_table(
    "dim_address",
    "address_key",
    *(Field(field.name, required=field.required) for field in feeds.ADDRESS),
    # The first source id seen for this address, if the source assigns address ids.
    Field("address_id", "bigint"),
    key=feeds.ADDRESS_COLUMNS,
)
DIM_CUSTOMER = entity_table(
    "dim_customer",
    "customer_key",
    required("email"),
    required("customer_full_name"),
    Field("phone_number"),
    link("address_key", "dim_address"),
    *VALIDITY_FIELDS,
    key=("email", "record_start_date"),
    history_of="email",
    section=VALIDITY_PARTITION,
)
DIM_CATEGORY = entity_table(
    "dim_category",
    "category_key",
    required("category_id", "bigint"),
    Field("category_name"),
    link("parent_category_key", "dim_category", required=False),
    key=("category_id",),
)
DIM_BRAND = entity_table(
    "dim_brand",
    "brand_key",
    required("brand_id", "bigint"),
    Field("brand_name"),
    Field("brand_description"),
    key=("brand_id",),
)
DIM_AVAILABILITY_STATUS = entity_table(
    "dim_availability_status",
    "availability_status_key",
    required("availability_status_name"),
    key=("availability_status_name",),
)
DIM_PRODUCT = entity_table(
    "dim_product",
    "product_key",
    required("sku"),
    Field("product_id", "bigint"),
    Field("product_name"),
    link("category_key", "dim_category", required=False),
    link("brand_key", "dim_brand", required=False),
    required("current_price", PRICE),
    link("availability_status_key", "dim_availability_status", required=False),
    *VALIDITY_FIELDS,
    key=("sku", "record_start_date"),
    history_of="sku",
    section=VALIDITY_PARTITION,
)

# The next three dimensions use the operational id as their key.
DIM_PROMOTION = Table(
    "dim_promotion",
    (
        required("promotion_key", "bigint"),
        Field("promotion_name"),
        *feeds.PROMOTION_TERMS,
        LOAD_TS,
    ),
    id="promotion_key",
)
DIM_PAYMENT_METHOD = Table(
    "dim_payment_method",
    (required("payment_method_key", "bigint"), required("payment_method_name")),
    id="payment_method_key",
    key=("payment_method_name",),
)
DIM_ORDER_STATUS = Table(
    "dim_order_status",
    (required("order_status_key", "bigint"), required("order_status_name")),
    id="order_status_key",
    key=("order_status_name",),
)

FACT_SALES = entity_table(
    "fact_sales",
    "sales_key",
    required("order_id", "bigint"),
    Field("order_date_key", "date", required=True, refers_to="dim_time"),
    link("customer_key", "dim_customer"),
    link("payment_method_key", "dim_payment_method"),
    link("order_status_key", "dim_order_status"),
    link("promotion_key", "dim_promotion", required=False),
    required("total_quantity", "bigint"),
    required("total_revenue", AMOUNT),
    required("total_discount", AMOUNT),
    LOAD_TS,
    key=("order_id",),
    sorted_by=("order_date_key",),
    section=year_month_sql("order_date_key"),
)
FACT_ORDER_DETAILS = Table(
    "fact_order_details",
    (
        required("order_detail_key", "bigint"),
        link("sales_key", "fact_sales"),
        link("product_key", "dim_product"),
        required("order_date_key", "date"),
        required("order_id", "bigint"),
        required("product_id", "bigint"),
        required("quantity", "bigint"),
        required("unit_price", PRICE),
        required("line_total", AMOUNT),
        LOAD_TS,
    ),
    id="order_detail_key",
    key=("order_id", "product_id"),
    section=year_month_sql("order_date_key"),
)
FACT_PROMOTION_EFFECTIVENESS = Table(
    "fact_promotion_effectiveness",
    (
        link("promotion_key", "dim_promotion"),
        Field("start_date_key", "date", refers_to="dim_time"),
        Field("end_date_key", "date", refers_to="dim_time"),
        required("total_customers", "bigint"),
        required("total_orders", "bigint"),
        required("total_revenue", AMOUNT),
        required("total_discount", AMOUNT),
        required("total_quantity", "bigint"),
        # The row's outcome in the latest merge: 'inserted', 'updated' or 'unchanged'.
        Field("action"),
    ),
    id="promotion_key",
)

TABLES = index_by_name(
    DIM_TIME,
    DIM_ADDRESS,
    DIM_CUSTOMER,
    DIM_CATEGORY,
    DIM_BRAND,
    DIM_AVAILABILITY_STATUS,
    DIM_PRODUCT,
    DIM_PROMOTION,
    DIM_PAYMENT_METHOD,
    DIM_ORDER_STATUS,
    FACT_SALES,
    FACT_ORDER_DETAILS,
    FACT_PROMOTION_EFFECTIVENESS,
)
