"""Feed schemas: fields in file order, and the validation rules a row must pass to be loaded."""

from __future__ import annotations

from tillhouse.model.spec import (
    PERCENT,
    PRICE,
    TIMESTAMP,
    Field,
    Table,
    index_by_name,
    plain_table,
    required,
    text,
)

# Offers with this availability status take priority when a product's offers are deduplicated.
IN_STOCK = "In Stock"

# A delivery consists of all rows, across feeds, with the same `load_ts`; `row_id` orders the rows within it.
ARRIVAL_ORDER = ("load_ts", "row_id")

EMAIL = text("email", 100)
SKU = text("sku", 50)
CREATED_AT = required("created_at", TIMESTAMP)
QUANTITY = required("quantity", "int", "quantity > 0")
RATING = required("rating", "int", "rating BETWEEN 1 AND 5")
PRODUCT_PRICE = required("price", PRICE, "price > 0")

PERSON = (
    text("first_name", 50),
    text("last_name", 50),
    text("phone_number", 15, required=False),
)
ADDRESS = (
    text("address_line", 255),
    text("city", 50),
    text("state", 50, required=False),
    text("country", 50),
    text("postal_code", 20),
)
PROPERTY = (text("property_name", 100), text("property_value", 100))
PROMOTION_TERMS = (
    required("discount_percent", PERCENT, "discount_percent BETWEEN 0 AND 100"),
    required("start_date", "date"),
    required("end_date", "date"),
    Field("is_active", "boolean", default="true"),
)

PERSON_COLUMNS = tuple(field.name for field in PERSON)
ADDRESS_COLUMNS = tuple(field.name for field in ADDRESS)
PROMOTION_TERM_COLUMNS = tuple(field.name for field in PROMOTION_TERMS)

USERS = Table("users", (EMAIL, *PERSON, *ADDRESS), key=("email",))
PRODUCTS = Table(
    "products",
    (
        SKU,
        text("name", 100),
        text("category_name", 100),
        text("brand_name", 100),
        Field("description"),
        PRODUCT_PRICE,
        text("availability_status_name", 50),
    ),
    key=("sku",),
)
ORDERS = Table(
    "orders",
    (
        EMAIL,
        CREATED_AT,
        text("payment_method_name", 50, required=False),
        text("order_status_name", 50, required=False),
        text("promotion_code", 50, required=False),
    ),
    key=("email", "created_at"),
)
ORDER_DETAILS = Table(
    "order_details",
    (EMAIL, CREATED_AT, SKU, QUANTITY),
    key=("email", "created_at", "sku"),
)
REVIEWS = Table("reviews", (EMAIL, SKU, RATING, Field("comment")))
PRODUCT_PROPERTIES = Table(
    "product_properties", (SKU, *PROPERTY), key=("sku", "property_name")
)
ORDER_DETAILS_ARCHIVE = Table("order_details_archive", ORDER_DETAILS.fields)

# Feeds that arrive as typed rows. Only the first three have a `row_id` column.
TYPED_FEEDS = index_by_name(USERS, PRODUCTS, ORDERS, ORDER_DETAILS, REVIEWS)
FEEDS_WITH_ROW_ID = ("users", "products", "orders")

# Feeds that arrive as CSV text, one record per line.
TEXT_FEEDS = index_by_name(
    Table("payment_methods", (text("name", 50),)),
    Table("order_statuses", (text("name", 50),)),
    Table("availability_statuses", (text("name", 50),)),
    Table(
        "categories",
        (
            text("name", 100),
            Field("parent_name", max_length=100, rule="parent_name <> name"),
        ),
    ),
    Table("brands", (text("name", 100), Field("description"))),
    Table("promotions", (text("code", 50), *PROMOTION_TERMS)),
    PRODUCT_PROPERTIES,
    ORDER_DETAILS_ARCHIVE,
)

FEEDS = TYPED_FEEDS | TEXT_FEEDS

RAW_LINES = plain_table(
    "feed_csv",
    row_id="bigint",
    feed="string",
    file_name="string",
    line_no="int",
    raw_line="string",
    load_ts=TIMESTAMP,
)
# Raw lines from a flat directory of CSV files, treated as a single delivery with no load timestamp.
INITIAL_LOAD_LINES = Table("opening_csv", RAW_LINES.fields[:-1])


def delivery_table(feed: str) -> Table:
    """Return the landing table of a typed feed: `row_id` if it has one, then its fields, then `load_ts`."""
    row_id_fields = (Field("row_id", "bigint"),) if feed in FEEDS_WITH_ROW_ID else ()
    return Table(
        f"feed_{feed}",
        (*row_id_fields, *TYPED_FEEDS[feed].fields, Field("load_ts", TIMESTAMP)),
    )
