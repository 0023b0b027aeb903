"""Schemas of the thirteen normalized operational tables and the four control tables that track their loads.

`load_ts` identifies the delivery that set a row's current values. Tables whose rows can be updated also have
`first_load_ts`, the delivery that inserted the row. Both are null for rows imported from a snapshot.
`priced_at` is the delivery that last changed a product's price or computed an order's total.
"""

from __future__ import annotations

from tillhouse.model import feeds
from tillhouse.model.spec import (
    AMOUNT,
    TIMESTAMP,
    Field,
    Table,
    index_by_name,
    entity_table,
    link,
    year_month_sql,
    plain_table,
    text,
)

LOAD_TS = Field("load_ts", TIMESTAMP)
FIRST_LOAD_TS = Field("first_load_ts", TIMESTAMP)
PRICED_AT = Field("priced_at", TIMESTAMP)

# Orders and order lines are partitioned by order month.
ORDER_MONTH = year_month_sql("created_at")

# Columns that hold load metadata rather than business data.
LOAD_COLUMNS = (
    "load_ts",
    "first_load_ts",
    "priced_at",
    "order_month",
    "is_inferred",
    "delete_blocked",
)

ADDRESSES = entity_table(
    "addresses", "address_id", *feeds.ADDRESS, LOAD_TS, key=feeds.ADDRESS_COLUMNS
)
USERS = entity_table(
    "users",
    "user_id",
    feeds.EMAIL,
    *feeds.PERSON,
    link("address_id", "addresses"),
    FIRST_LOAD_TS,
    LOAD_TS,
    key=("email",),
)
PAYMENT_METHODS = entity_table(
    "payment_methods", "payment_method_id", text("name", 50), LOAD_TS, key=("name",)
)
ORDER_STATUSES = entity_table(
    "order_statuses", "order_status_id", text("name", 50), LOAD_TS, key=("name",)
)
AVAILABILITY_STATUSES = entity_table(
    "availability_statuses",
    "availability_status_id",
    text("name", 50),
    LOAD_TS,
    key=("name",),
)
CATEGORIES = entity_table(
    "categories",
    "category_id",
    text("name", 100),
    Field(
        "parent_id", "bigint", rule="parent_id <> category_id", refers_to="categories"
    ),
    # True for a category inferred from the catalog, until a category file places it in the hierarchy.
    Field("is_inferred", "boolean", default="false"),
    LOAD_TS,
    key=("name",),
)
BRANDS = entity_table(
    "brands",
    "brand_id",
    text("name", 100),
    Field("description"),
    LOAD_TS,
    key=("name",),
)
PRODUCTS = entity_table(
    "products",
    "product_id",
    feeds.SKU,
    text("name", 100),
    link("category_id", "categories"),
    link("brand_id", "brands"),
    Field("description"),
    feeds.PRODUCT_PRICE,
    link("availability_status_id", "availability_statuses"),
    # True if the product is missing from the latest catalog but other rows still reference it.
    Field("delete_blocked", "boolean", default="false"),
    PRICED_AT,
    FIRST_LOAD_TS,
    LOAD_TS,
    key=("sku",),
)
PRODUCT_PROPERTIES = entity_table(
    "product_properties",
    "property_id",
    link("product_id", "products"),
    *feeds.PROPERTY,
    LOAD_TS,
    key=("product_id", "property_name"),
)
PROMOTIONS = entity_table(
    "promotions",
    "promotion_id",
    text("code", 50),
    *feeds.PROMOTION_TERMS,
    FIRST_LOAD_TS,
    LOAD_TS,
    key=("code",),
)
ORDERS = entity_table(
    "orders",
    "order_id",
    link("user_id", "users"),
    Field("created_at", TIMESTAMP, default="localtimestamp()"),
    link("payment_method_id", "payment_methods", required=False),
    link("order_status_id", "order_statuses", required=False),
    link("promotion_id", "promotions", required=False),
    Field("total_amount", AMOUNT, required=True, default="0"),
    PRICED_AT,
    LOAD_TS,
    key=("user_id", "created_at"),
    section=ORDER_MONTH,
)
ORDER_DETAILS = entity_table(
    "order_details",
    "order_detail_id",
    link("order_id", "orders"),
    link("product_id", "products"),
    feeds.QUANTITY,
    Field("order_month", "int"),
    LOAD_TS,
    section="coalesce(order_month, 0)",
)
REVIEWS = entity_table(
    "reviews",
    "review_id",
    link("user_id", "users"),
    link("product_id", "products"),
    feeds.RATING,
    Field("comment"),
    LOAD_TS,
)

TABLES = index_by_name(
    ADDRESSES,
    USERS,
    PAYMENT_METHODS,
    ORDER_STATUSES,
    AVAILABILITY_STATUSES,
    CATEGORIES,
    BRANDS,
    PRODUCTS,
    PRODUCT_PROPERTIES,
    PROMOTIONS,
    ORDERS,
    ORDER_DETAILS,
    REVIEWS,
)

# Lookup tables by kind. The kind is also the prefix of the table's id column and of the name column in feeds.
LOOKUPS = {
    "payment_method": PAYMENT_METHODS,
    "order_status": ORDER_STATUSES,
    "availability_status": AVAILABILITY_STATUSES,
    "category": CATEGORIES,
    "brand": BRANDS,
}
NAME_LIST_KINDS = ("payment_method", "order_status", "availability_status")
CATALOG_KINDS = ("category", "brand", "availability_status")

CATALOG_OFFERS = Table(
    "catalog_offers", (*feeds.PRODUCTS.fields, LOAD_TS), key=("load_ts", "sku")
)
PRODUCT_REMOVALS = plain_table(
    "product_removals",
    product_id="bigint",
    sku="string",
    blocked="boolean",
    load_ts=TIMESTAMP,
)
REFERENCED_SKUS = plain_table("named_skus", sku="string")
FINISHED_DELIVERIES = plain_table("finished_deliveries", load_ts=TIMESTAMP)

CONTROL_TABLES = index_by_name(
    CATALOG_OFFERS, PRODUCT_REMOVALS, REFERENCED_SKUS, FINISHED_DELIVERIES
)
