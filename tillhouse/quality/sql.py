"""DuckDB SQL for the results of the data-quality jobs. See `tillhouse.sources.sql`."""

from tillhouse.sources.sql import FIRST_LOAD, WITH_INPUTS

_REQUIRED_COLUMNS = {
    "feed_users": "email first_name last_name address_line city country postal_code",
    "feed_products": "sku name category_name brand_name price availability_status_name",
    "feed_orders": "email created_at",
    "feed_order_details": "email created_at sku quantity",
    "feed_reviews": "email sku rating",
}
_LENGTH_LIMITS = {
    "feed_users": {
        15: "phone_number",
        20: "postal_code",
        50: "first_name last_name city state country",
        100: "email",
        255: "address_line",
    },
    "feed_products": {
        50: "sku availability_status_name",
        100: "name category_name brand_name",
    },
    "feed_orders": {
        50: "payment_method_name order_status_name promotion_code",
        100: "email",
    },
    "feed_order_details": {50: "sku", 100: "email"},
    "feed_reviews": {50: "sku", 100: "email"},
}
_BUSINESS_KEYS = {
    "users": "email",
    "products": "sku",
    "orders": "email, created_at",
    "order_details": "email, created_at, sku",
}
_PRODUCT_VALUES = (
    "name",
    "category_name",
    "brand_name",
    "description",
    "price",
    "availability_status_name",
)
_UNION_BY_NAME = " UNION ALL BY NAME "

_NULL_VALUES_SQL = _UNION_BY_NAME.join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, * FROM {table} WHERE {column} IS NULL"
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns.split()
)
CHECK_NOT_NULL_SQL = f"SELECT table_name, column_name, load_ts, row_id, email, sku FROM ({_NULL_VALUES_SQL})"

CHECK_RULES_SQL = """
SELECT 'feed_products' AS table_name, 'price' AS column_name, price::DECIMAL(12,2) AS bad_value, load_ts, row_id,
       NULL AS email, sku
FROM feed_products WHERE price <= 0
UNION ALL
SELECT 'feed_order_details', 'quantity', quantity, load_ts, NULL, email, sku FROM feed_order_details WHERE quantity <= 0
UNION ALL
SELECT 'feed_reviews', 'rating', rating, load_ts, NULL, email, sku FROM feed_reviews WHERE rating < 1 OR rating > 5
"""

_TEXT_VALUES_SQL = _UNION_BY_NAME.join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {max_length} AS max_length, "
    f"{column} AS bad_value, * FROM {table}"
    for table, limits in _LENGTH_LIMITS.items()
    for max_length, columns in limits.items()
    for column in columns.split()
)
CHECK_TYPE_BOUNDS_SQL = f"""
SELECT table_name, column_name, max_length, length(bad_value)::INT AS actual_length, bad_value, load_ts, row_id
FROM ({_TEXT_VALUES_SQL}) WHERE length(bad_value) > max_length
"""

_DUPLICATE_KEYS_SQL = _UNION_BY_NAME.join(f"""
    SELECT 'feed_{feed}' AS table_name, load_ts, {key}, count(*) AS row_count, count(DISTINCT r) AS variants
    FROM (SELECT COLUMNS(lambda name: name <> 'row_id') FROM feed_{feed}) r
    WHERE {key.replace(",", " IS NOT NULL AND")} IS NOT NULL
    GROUP BY load_ts, {key} HAVING count(*) > 1
    """ for feed, key in _BUSINESS_KEYS.items())
CHECK_UNIQUE_SQL = f"SELECT table_name, load_ts, email, created_at, sku, row_count, variants FROM ({_DUPLICATE_KEYS_SQL})"


def _build_gate_sql(feed: str, require_unique_keys: bool) -> str:
    key = _BUSINESS_KEYS.get(feed)
    duplicates_sql = f"SELECT 1 FROM valid_{feed} v WHERE v.load_ts = r.load_ts GROUP BY {key} HAVING count(*) > 1"
    return f"""
    SELECT 'feed_{feed}' AS table_name, load_ts, count(*) AS row_count, count(*) FILTER (filled IS NULL) AS blank_rows,
           count(*) - (SELECT count(*) FROM valid_{feed} v WHERE v.load_ts = r.load_ts) AS invalid_rows,
           {f"(SELECT count(*) FROM ({duplicates_sql}))" if require_unique_keys else "0"} AS repeated_keys
    FROM (SELECT load_ts, coalesce(UNPACK(COLUMNS(lambda name: name NOT IN ('row_id', 'load_ts'))::VARCHAR)) AS filled
          FROM feed_{feed}) r
    GROUP BY load_ts
    """


DELIVERY_GATE_SQL = f"""{WITH_INPUTS}
SELECT *, invalid_rows = 0 AND repeated_keys = 0 AS passes
FROM ({_build_gate_sql("users", True)} UNION ALL {_build_gate_sql("orders", True)} UNION ALL {_build_gate_sql("products", False)}
      UNION ALL {_build_gate_sql("order_details", False)} UNION ALL {_build_gate_sql("reviews", False)})
"""

_ORPHAN_ROWS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {id_column} AS row_key, {column} AS missing_id
    FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT #1 FROM {parent})
    """
    for table, id_column, column, parent in (
        ("oltp_lookups", "lookup_id", "parent_id", "categories"),
        ("oltp_products", "product_id", "category_id", "categories"),
        ("oltp_products", "product_id", "brand_id", "brands"),
        ("oltp_products", "product_id", "availability_status_id", "availabilities"),
        ("oltp_orders", "order_id", "user_id", "oltp_users"),
        ("oltp_orders", "order_id", "payment_method_id", "methods"),
        ("oltp_orders", "order_id", "order_status_id", "statuses"),
        ("oltp_orders", "order_id", "promotion_id", "oltp_promotions"),
        ("oltp_order_details", "order_detail_id", "order_id", "oltp_orders"),
        ("oltp_order_details", "order_detail_id", "product_id", "oltp_products"),
    )
)
CHECK_FOREIGN_KEYS_SQL = f"{WITH_INPUTS} {_ORPHAN_ROWS_SQL}"

UNMATCHED_ORDER_LINES_SQL = """
FROM (
    SELECT *, CASE
        WHEN email IS NULL OR created_at IS NULL OR sku IS NULL THEN 'missing_key'
        WHEN NOT EXISTS (FROM oltp_users u WHERE u.email = l.email)
         AND NOT EXISTS (FROM feed_users u WHERE u.email = l.email) THEN 'unknown_user'
        WHEN NOT EXISTS (FROM feed_orders o WHERE o.email = l.email AND o.created_at = l.created_at)
         AND NOT EXISTS (FROM oltp_orders o JOIN oltp_users u USING (user_id)
                         WHERE u.email = l.email AND o.created_at = l.created_at) THEN 'unknown_order'
        WHEN NOT EXISTS (FROM oltp_products p WHERE p.sku = l.sku)
         AND NOT EXISTS (FROM feed_products p WHERE p.sku = l.sku) THEN 'unknown_product'
    END AS reason
    FROM feed_order_details l)
WHERE reason IS NOT NULL
"""

ORDER_FALLBACK_AUDIT_SQL = f"""{WITH_INPUTS}
SELECT column_name, sent_value, fallback_name, count(*) AS row_count, min(load_ts) AS first_load_ts
FROM (
    SELECT 'payment_method_name' AS column_name, payment_method_name AS sent_value,
           (SELECT arg_min(name, lookup_id) FROM methods) AS fallback_name, load_ts
    FROM feed_orders ANTI JOIN methods ON name = payment_method_name
    UNION ALL
    SELECT 'order_status_name', order_status_name, (SELECT arg_min(name, lookup_id) FROM statuses), load_ts
    FROM feed_orders ANTI JOIN statuses ON name = order_status_name
    UNION ALL
    SELECT 'promotion_code', promotion_code, NULL, load_ts
    FROM feed_orders ANTI JOIN oltp_promotions ON code = promotion_code WHERE promotion_code IS NOT NULL)
GROUP BY ALL
"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT table_name, first_load_ts, (first_load_ts::DATE - created_at::DATE)::INT AS delay_days,
       count(*) AS key_count, count(*) FILTER (deliveries > 1) AS resent_keys
FROM (
    SELECT table_name, created_at, min(load_ts) AS first_load_ts, count(DISTINCT load_ts) AS deliveries
    FROM (SELECT 'feed_orders' AS table_name, email, created_at, '' AS sku, load_ts FROM feed_orders
          UNION ALL SELECT 'feed_order_details', email, created_at, sku, load_ts FROM feed_order_details)
    WHERE email IS NOT NULL AND created_at IS NOT NULL AND sku IS NOT NULL
    GROUP BY table_name, email, created_at, sku)
GROUP BY ALL
"""

DEDUPE_BY_PRIORITY_SQL = f"""
SELECT load_ts, sku, row_id, {", ".join(_PRODUCT_VALUES)}, count(*) OVER (PARTITION BY load_ts, sku) AS candidates
FROM feed_products
QUALIFY row_number() OVER (
    PARTITION BY load_ts, sku
    ORDER BY availability_status_name IS DISTINCT FROM 'In Stock', price DESC NULLS FIRST, row_id) = 1
"""

_DIFFERING = ", ".join(
    f"IF(a.{column} IS DISTINCT FROM b.{column}, '{column}', NULL)"
    for column in _PRODUCT_VALUES
)
PRODUCT_SNAPSHOT_CHANGES_SQL = f"""{WITH_INPUTS},
steps AS (
    SELECT load_ts AS next_ts, lag(load_ts, 1, {FIRST_LOAD}) OVER (ORDER BY load_ts) AS previous_ts
    FROM (SELECT DISTINCT load_ts FROM feed_products)
),
earlier AS (
    FROM (FROM stored_products UNION ALL BY NAME FROM offers) p
    JOIN steps ON previous_ts = coalesce(load_ts, {FIRST_LOAD})
)
FROM (
    SELECT coalesce(b.load_ts, a.next_ts) AS load_ts, coalesce(a.sku, b.sku) AS sku,
           CASE WHEN a.sku IS NULL THEN 'insert' WHEN b.sku IS NULL THEN 'delete' ELSE 'update' END AS action,
           IF(a.sku = b.sku, [changed FOR changed IN [{_DIFFERING}] IF changed IS NOT NULL], []) AS changed_columns,
           a.price AS old_price, b.price AS new_price
    FROM earlier a FULL JOIN offers b ON b.sku = a.sku AND b.load_ts = a.next_ts)
WHERE action <> 'update' OR len(changed_columns) > 0
"""

PRODUCT_DELETE_PREVIEW_SQL = """
SELECT d.load_ts, p.product_id, p.sku, d.surely_absent,
       (SELECT count(*) FROM oltp_order_details l WHERE l.product_id = p.product_id) AS referring_lines,
       d.surely_absent AND p.product_id NOT IN (SELECT product_id FROM oltp_order_details) AS deletable
FROM (SELECT load_ts, count(sku) = count(*) AS surely_absent, list(sku) AS listed FROM feed_products GROUP BY load_ts) d
JOIN oltp_products p ON NOT list_contains(d.listed, p.sku)
"""
