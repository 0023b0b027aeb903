"""DuckDB SQL equivalents of the operational loaders. See `tillhouse.sources.sql`."""

from tillhouse.sources.sql import (
    ADDRESS_COLUMNS_SQL,
    FIRST_LOAD,
    ORDER_BY_LATEST,
    WITH_INPUTS,
)

# The operational tables after all deliveries, with business keys in place of ids.
LOADED_TABLES = f"""
loaded_names AS (
    SELECT kind, name, load_ts FROM (
        SELECT kind, name FROM oltp_lookups WHERE kind NOT IN ('category', 'brand') UNION ALL BY NAME FROM valid_names)
    QUALIFY row_number() OVER (PARTITION BY kind, name ORDER BY load_ts NULLS FIRST) = 1
),
loaded_addresses AS (
    SELECT {ADDRESS_COLUMNS_SQL}, load_ts FROM (FROM oltp_users UNION ALL BY NAME FROM valid_users)
    QUALIFY row_number() OVER (PARTITION BY {ADDRESS_COLUMNS_SQL} ORDER BY load_ts NULLS FIRST) = 1
),
loaded_users AS (
    SELECT * EXCLUDE (user_id, row_id) FROM (FROM oltp_users UNION ALL BY NAME FROM valid_users)
    QUALIFY row_number() OVER (PARTITION BY email {ORDER_BY_LATEST}) = 1
),
loaded_brands AS (
    SELECT name, description, load_ts FROM (FROM brands UNION ALL BY NAME FROM valid_brands)
    QUALIFY row_number() OVER (PARTITION BY name {ORDER_BY_LATEST}) = 1
),
loaded_promotions AS (
    SELECT * EXCLUDE (promotion_id, row_id) FROM (FROM oltp_promotions UNION ALL BY NAME FROM valid_promotions)
    QUALIFY row_number() OVER (PARTITION BY code {ORDER_BY_LATEST}) = 1
),
placed(name, since) AS (
    SELECT name, {FIRST_LOAD} FROM categories
    UNION ALL SELECT name, load_ts FROM valid_categories WHERE parent_name IS NULL
),
in_tree(name, since) AS (
    FROM placed
    UNION
    SELECT r.name, r.load_ts FROM valid_categories r JOIN in_tree t ON t.name = r.parent_name AND t.since <= r.load_ts
),
loaded_categories AS (
    SELECT name, parent_name FROM (
        SELECT name, 3 AS precedence FROM in_tree
        UNION ALL BY NAME
        SELECT c.name, p.name AS parent_name, 2 AS precedence
        FROM categories c LEFT JOIN categories p ON p.lookup_id = c.parent_id
        UNION ALL BY NAME
        SELECT r.*, 1 AS precedence
        FROM valid_categories r SEMI JOIN in_tree t ON t.name = r.parent_name AND t.since <= r.load_ts)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY precedence, load_ts DESC, row_id DESC) = 1
),
inferred_members AS (
    SELECT kind, name, min(load_ts) AS first_load_ts, count(DISTINCT sku) AS product_count
    FROM (
        SELECT 'category' AS kind, category_name AS name, sku, load_ts FROM offers
        UNION ALL SELECT 'brand', brand_name, sku, load_ts FROM offers
        UNION ALL SELECT 'availability_status', availability_status_name, sku, load_ts FROM offers) named
    ANTI JOIN oltp_lookups USING (kind, name)
    GROUP BY ALL
),
latest_products AS (
    SELECT sku, name, category_name, brand_name, description, price, availability_status_name,
           EXISTS (FROM feed_products) AND NOT EXISTS (
               FROM feed_products f WHERE f.sku = p.sku AND f.load_ts = (SELECT max(load_ts) FROM feed_products)
           ) AS delete_blocked
    FROM (FROM stored_products UNION ALL BY NAME FROM offers) p
    QUALIFY row_number() OVER (PARTITION BY sku {ORDER_BY_LATEST}) = 1
),
loaded_products AS (
    FROM latest_products
    WHERE NOT delete_blocked OR sku IN (
        SELECT sku FROM oltp_products SEMI JOIN oltp_order_details USING (product_id)
        UNION SELECT sku FROM feed_order_details UNION SELECT sku FROM feed_reviews
        UNION SELECT sku FROM valid_properties)
),
known_users AS (
    SELECT email, min(coalesce(load_ts, {FIRST_LOAD})) AS since
    FROM (FROM oltp_users UNION ALL BY NAME FROM valid_users) GROUP BY email
),
known_skus AS (
    SELECT sku, min(coalesce(load_ts, {FIRST_LOAD})) AS since
    FROM (FROM oltp_products UNION ALL BY NAME FROM valid_products) GROUP BY sku
),
loaded_properties AS (
    SELECT r.sku, property_name, property_value, load_ts
    FROM valid_properties r JOIN known_skus k ON k.sku = r.sku AND k.since <= r.load_ts
    QUALIFY row_number() OVER (PARTITION BY r.sku, property_name {ORDER_BY_LATEST}) = 1
),
loaded_reviews AS (
    SELECT r.* FROM valid_reviews r
    JOIN known_users u ON u.email = r.email AND u.since <= r.load_ts
    JOIN known_skus k ON k.sku = r.sku AND k.since <= r.load_ts
    QUALIFY rank() OVER (PARTITION BY r.email, r.sku, rating, comment ORDER BY load_ts) = 1
),
stored_orders AS (
    SELECT o.order_id, u.email, o.created_at, m.name AS payment_method_name, s.name AS order_status_name,
           p.code AS promotion_code, o.total_amount, {FIRST_LOAD} AS load_ts
    FROM oltp_orders o
    LEFT JOIN oltp_users u ON u.user_id = o.user_id
    LEFT JOIN methods m ON m.lookup_id = o.payment_method_id
    LEFT JOIN statuses s ON s.lookup_id = o.order_status_id
    LEFT JOIN oltp_promotions p ON p.promotion_id = o.promotion_id
),
first_order_rows AS (
    SELECT r.* FROM valid_orders r
    JOIN known_users u ON u.email = r.email AND u.since <= r.load_ts
    ANTI JOIN stored_orders o ON o.email = r.email AND o.created_at = r.created_at
    QUALIFY row_number() OVER (PARTITION BY r.email, r.created_at ORDER BY r.load_ts, r.row_id) = 1
),
added_orders AS (
    SELECT r.email, r.created_at,
           coalesce(m.name, (SELECT arg_min(name, lookup_id) FROM methods)) AS payment_method_name,
           coalesce(s.name, (SELECT arg_min(name, lookup_id) FROM statuses)) AS order_status_name,
           CASE WHEN r.promotion_code IN (SELECT code FROM oltp_promotions)
                  OR EXISTS (FROM valid_promotions p WHERE p.code = r.promotion_code AND p.load_ts <= r.load_ts)
                THEN r.promotion_code END AS promotion_code,
           0::DECIMAL(10,2) AS total_amount, r.load_ts
    FROM first_order_rows r
    LEFT JOIN loaded_names m
      ON m.kind = 'payment_method' AND m.name = r.payment_method_name AND coalesce(m.load_ts, {FIRST_LOAD}) <= r.load_ts
    LEFT JOIN loaded_names s
      ON s.kind = 'order_status' AND s.name = r.order_status_name AND coalesce(s.load_ts, {FIRST_LOAD}) <= r.load_ts
),
loaded_orders AS (
    SELECT coalesce(order_id::VARCHAR, created_at::VARCHAR || ' by ' || email) AS handle, *
    FROM (FROM stored_orders UNION ALL BY NAME FROM added_orders)
),
stored_lines AS (
    SELECT order_id::VARCHAR AS handle, sku, quantity, {FIRST_LOAD} AS load_ts
    FROM oltp_order_details LEFT JOIN oltp_products USING (product_id)
),
added_lines AS (
    SELECT o.handle, r.* FROM valid_order_details r
    JOIN loaded_orders o ON o.email = r.email AND o.created_at = r.created_at AND o.load_ts <= r.load_ts
    JOIN known_skus k ON k.sku = r.sku AND k.since <= r.load_ts
    ANTI JOIN stored_lines l ON l.handle = o.handle AND l.sku = r.sku
    QUALIFY rank() OVER (PARTITION BY o.handle, r.sku ORDER BY r.load_ts) = 1
),
loaded_lines AS (FROM stored_lines UNION ALL SELECT handle, sku, quantity, load_ts FROM added_lines),
deliveries AS (
    SELECT load_ts FROM feed_users UNION SELECT load_ts FROM feed_products UNION SELECT load_ts FROM feed_orders
    UNION SELECT load_ts FROM feed_order_details UNION SELECT load_ts FROM feed_reviews
    UNION SELECT load_ts FROM feed_csv
),
repriced_orders AS (
    SELECT o.*, coalesce(t.total, o.total_amount) AS final_total
    FROM loaded_orders o LEFT JOIN (
        SELECT handle, sum(quantity * price::DECIMAL(28,2)) AS total
        FROM loaded_lines JOIN loaded_products USING (sku) WHERE EXISTS (FROM deliveries) GROUP BY handle
    ) t USING (handle)
)
"""

WITH_LOADED = f"{WITH_INPUTS}, {LOADED_TABLES}"

LOAD_LOOKUP_NAMES_SQL = f"{WITH_LOADED} FROM loaded_names"
LOAD_ADDRESSES_SQL = f"{WITH_LOADED} FROM loaded_addresses"
LOAD_USERS_SQL = f"{WITH_LOADED} FROM loaded_users"
LOAD_CATEGORIES_SQL = f"{WITH_LOADED} FROM loaded_categories"
LOAD_BRANDS_SQL = f"{WITH_LOADED} FROM loaded_brands"
LOAD_PROMOTIONS_SQL = f"{WITH_LOADED} FROM loaded_promotions"
INFER_LOOKUP_MEMBERS_SQL = f"{WITH_LOADED} FROM inferred_members"
LOAD_PRODUCTS_SQL = f"{WITH_LOADED} FROM loaded_products"
LOAD_PRODUCT_PROPERTIES_SQL = f"{WITH_LOADED} FROM loaded_properties"
LOAD_ORDERS_SQL = f"{WITH_LOADED} FROM added_orders"
LOAD_ORDER_DETAILS_SQL = f"{WITH_LOADED} SELECT * EXCLUDE (handle) FROM added_lines"
LOAD_REVIEWS_SQL = f"{WITH_LOADED} FROM loaded_reviews"

REFRESH_ORDER_TOTALS_SQL = """
SELECT o.order_id, o.total_amount AS old_total_amount,
       coalesce(sum(d.quantity * p.price::DECIMAL(28,2)), o.total_amount)::DECIMAL(28,2) AS total_amount,
       count(p.price) AS priced_lines,
       coalesce(sum(d.quantity * p.price::DECIMAL(28,2)) <> o.total_amount, false) AS changed
FROM oltp_orders o
LEFT JOIN oltp_order_details d ON d.order_id = o.order_id
LEFT JOIN oltp_products p ON p.product_id = d.product_id
GROUP BY o.order_id, o.total_amount
"""

ASSIGN_USER_KEYS_SQL = """
SELECT email, user_id, false AS is_new FROM oltp_users
UNION ALL
SELECT email,
       (SELECT coalesce(max(user_id), 0) FROM oltp_users) + row_number() OVER (ORDER BY min(load_ts), encode(email)),
       true
FROM feed_users ANTI JOIN oltp_users USING (email)
WHERE email IS NOT NULL
GROUP BY email
"""
