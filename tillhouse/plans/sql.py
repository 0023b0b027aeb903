"""DuckDB SQL for the control totals returned by end-to-end runs. See `tillhouse.sources.sql`."""

from tillhouse.sources.sql import (
    ADDRESS_COLUMNS_SQL,
    CSV_RECORDS,
    FIRST_LOAD,
    VALID_CSV_RECORDS,
    VALID_TYPED_ROWS,
    parse_timestamp_sql,
)
from tillhouse.warehouse.sql import WITH_WAREHOUSE

# The category tree after a full load. Categories inferred from the catalog can be parents from the next delivery on.
_CATEGORY_TREE_CTE = """
grown_tree(name, since) AS (
    SELECT * FROM (
        FROM placed
        UNION ALL SELECT name, first_load_ts + INTERVAL 1 MICROSECOND FROM inferred_members WHERE kind = 'category')
    UNION
    SELECT r.name, load_ts FROM valid_categories r JOIN grown_tree t ON t.name = r.parent_name AND t.since <= load_ts
)
"""

OPERATIONAL_LOAD_SQL = f"""{WITH_WAREHOUSE}, {_CATEGORY_TREE_CTE},
members AS (
    SELECT kind, name FROM (
        SELECT kind, name FROM loaded_names UNION SELECT kind, name FROM inferred_members
        UNION SELECT 'category', name FROM grown_tree UNION SELECT 'brand', name FROM loaded_brands)
)
SELECT 'orders' AS table_name, count(*) AS row_count, coalesce(sum(final_total), 0)::DECIMAL(28,2) AS amount
FROM repriced_orders
UNION ALL SELECT 'products', count(*), coalesce(sum(price), 0)::DECIMAL(28,2) FROM loaded_products
UNION ALL SELECT 'addresses', count(*), NULL FROM loaded_addresses
UNION ALL SELECT 'users', count(*), NULL FROM loaded_users
UNION ALL SELECT 'promotions', count(*), NULL FROM loaded_promotions
UNION ALL SELECT 'product_properties', count(*), NULL FROM loaded_properties
UNION ALL SELECT 'order_details', count(*), NULL FROM loaded_lines
UNION ALL SELECT 'reviews', count(*), NULL FROM loaded_reviews
UNION ALL SELECT 'categories', count(*), NULL FROM members WHERE kind = 'category'
UNION ALL SELECT 'brands', count(*), NULL FROM members WHERE kind = 'brand'
UNION ALL SELECT 'payment_methods', count(*), NULL FROM members WHERE kind = 'payment_method'
UNION ALL SELECT 'order_statuses', count(*), NULL FROM members WHERE kind = 'order_status'
UNION ALL SELECT 'availability_statuses', count(*), NULL FROM members WHERE kind = 'availability_status'
"""

WAREHOUSE_REFRESH_SQL = f"""{WITH_WAREHOUSE}
SELECT 'fact_sales' AS table_name, count(*) AS row_count, coalesce(sum(total_amount), 0)::DECIMAL(28,2) AS amount
FROM sales
UNION ALL SELECT 'fact_order_details', count(*), coalesce(sum(line_total), 0)::DECIMAL(28,2) FROM sale_lines
UNION ALL
SELECT 'fact_promotion_effectiveness', count(*), coalesce(sum(total_revenue), 0)::DECIMAL(28,2) FROM promotion_fact
UNION ALL SELECT 'dim_time', count(*), NULL FROM calendar
UNION ALL SELECT 'dim_address', count(*), NULL FROM (SELECT DISTINCT {ADDRESS_COLUMNS_SQL} FROM oltp_users)
UNION ALL SELECT 'dim_customer', count(*), NULL FROM oltp_users
UNION ALL SELECT 'dim_product', count(*), NULL FROM oltp_products
UNION ALL SELECT 'dim_promotion', count(*), NULL FROM oltp_promotions
UNION ALL SELECT 'dim_category', count(*), NULL FROM categories
UNION ALL SELECT 'dim_brand', count(*), NULL FROM brands
UNION ALL SELECT 'dim_availability_status', count(*), NULL FROM availabilities
UNION ALL SELECT 'dim_payment_method', count(*), NULL FROM methods
UNION ALL SELECT 'dim_order_status', count(*), NULL FROM statuses
"""

FEEDS_TO_REPORTS_RUN_SQL = f"""{WITH_WAREHOUSE}
SELECT load_ts, payment_method_name, count(*) AS total_orders, sum(total_quantity)::BIGINT AS total_quantity,
       sum(total_revenue)::DECIMAL(28,2) AS total_revenue, sum(total_discount)::DECIMAL(28,2) AS total_discount
FROM frozen_sales GROUP BY load_ts, payment_method_name
"""

RESUME_AFTER_STOP_SQL = f"""{WITH_WAREHOUSE}
SELECT 'order_details' AS table_name, count(*) AS row_count, count(*) AS distinct_ids,
       (SELECT count(*) FROM added_lines) AS added_rows, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM loaded_lines
UNION ALL SELECT 'orders', count(*), count(*), (SELECT count(*) FROM added_orders), NULL FROM loaded_orders
UNION ALL SELECT 'users', count(*), count(*), count(*) - (SELECT count(*) FROM oltp_users), NULL FROM loaded_users
"""

RETRY_QUARANTINED_ROWS_SQL = f"""{WITH_WAREHOUSE}, {_CATEGORY_TREE_CTE},
late_tree(name) AS (
    SELECT name FROM grown_tree UNION SELECT r.name FROM valid_categories r JOIN late_tree t ON t.name = r.parent_name
),
late_orders AS (
    SELECT created_at::VARCHAR || ' by ' || email AS handle, email, created_at, min(load_ts) AS load_ts
    FROM valid_orders SEMI JOIN loaded_users USING (email) ANTI JOIN loaded_orders USING (email, created_at)
    GROUP BY ALL
),
late_lines AS (
    SELECT o.handle, r.*, quantity * price::DECIMAL(28,2) AS amount
    FROM valid_order_details r
    JOIN (FROM loaded_orders UNION ALL BY NAME FROM late_orders) o USING (email, created_at)
    JOIN loaded_products USING (sku) ANTI JOIN loaded_lines USING (handle, sku)
    QUALIFY rank() OVER (PARTITION BY o.handle, r.sku ORDER BY r.load_ts) = 1
)
SELECT feed, load_ts, email, created_at, sku, name, quantity, rating, amount::DECIMAL(28,2) AS amount FROM (
    SELECT 'categories' AS feed, name, arg_max(load_ts, row_id) AS load_ts
    FROM valid_categories ANTI JOIN grown_tree USING (name) WHERE parent_name IN (FROM late_tree) GROUP BY name
    UNION ALL BY NAME
    SELECT 'product_properties' AS feed, sku, property_name AS name, max(load_ts) AS load_ts
    FROM valid_properties SEMI JOIN loaded_products USING (sku) ANTI JOIN loaded_properties USING (sku, property_name)
    GROUP BY sku, property_name
    UNION ALL BY NAME
    SELECT 'orders' AS feed, *, (SELECT coalesce(sum(amount), 0) FROM late_lines l WHERE l.handle = o.handle) AS amount
    FROM late_orders o
    UNION ALL BY NAME SELECT 'order_details' AS feed, * FROM late_lines
    UNION ALL BY NAME
    SELECT 'reviews' AS feed, * FROM valid_reviews r
    SEMI JOIN loaded_users USING (email) SEMI JOIN loaded_products USING (sku)
    ANTI JOIN loaded_reviews l
      ON l.email = r.email AND l.sku = r.sku AND l.rating = r.rating AND l.comment IS NOT DISTINCT FROM r.comment
    QUALIFY rank() OVER (PARTITION BY r.email, r.sku, r.rating, r.comment ORDER BY r.load_ts) = 1
)
"""

# Parses each CSV file sequentially, then exposes its records as the feed tables of a single delivery.
FIRST_LOAD_FROM_CSV_FILES_SQL = rf"""
WITH RECURSIVE odd_lines AS (
    SELECT file_name, line_no AS first, lead(line_no) OVER in_file AS last, row_number() OVER in_file AS place
    FROM opening_csv WHERE line_no > 1 AND len(string_split(raw_line, '"')) % 2 = 0
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
),
attempts AS MATERIALIZED (
    SELECT *, regexp_extract_all(body, ',("([^"]|"")*"|[^,"]*)') AS tokens,
           array_to_string(tokens, '') = body AND len(tokens) = CASE
               WHEN feed = 'users' THEN 9 WHEN feed = 'products' THEN 7 WHEN feed IN ('orders', 'promotions') THEN 5
               WHEN feed IN ('order_details', 'reviews') THEN 4 WHEN feed = 'product_properties' THEN 3
               WHEN feed IN ('categories', 'brands') THEN 2 ELSE 1 END AS is_record
    FROM (
        SELECT o.*, feed, regexp_replace(',' || string_agg(raw_line, chr(10) ORDER BY line_no), '\r$', '') AS body
        FROM odd_lines o JOIN opening_csv l ON l.file_name = o.file_name AND line_no BETWEEN first AND last
        GROUP BY ALL)
),
reached(file_name, place) AS (
    SELECT file_name, place FROM attempts WHERE place = 1
    UNION ALL SELECT file_name, place + IF(is_record, 2, 1) FROM reached JOIN attempts USING (file_name, place)
),
feed_csv AS (
    SELECT min(row_id) AS row_id, l.feed, coalesce(first, l.line_no) AS line_no, l.file_name, {FIRST_LOAD} AS load_ts,
           string_agg(raw_line, chr(10) ORDER BY l.line_no) AS raw_line
    FROM opening_csv l LEFT JOIN (FROM attempts SEMI JOIN reached USING (file_name, place) WHERE is_record) r
      ON r.file_name = l.file_name AND l.line_no BETWEEN first AND last
    GROUP BY ALL
),
{CSV_RECORDS},
feed_users AS (
    SELECT row_id, f[1] AS email, f[2] AS first_name, f[3] AS last_name, f[4] AS phone_number, f[5] AS address_line,
           f[6] AS city, f[7] AS state, f[8] AS country, f[9] AS postal_code
    FROM csv_records WHERE feed = 'users' AND len(f) = 9
),
feed_products AS (
    SELECT row_id, load_ts, f[1] AS sku, f[2] AS name, f[3] AS category_name, f[4] AS brand_name,
           TRY_CAST(round(TRY_CAST(regexp_extract(f[6], '^-?\d+(\.\d\d?\d?)?') AS DECIMAL(38,3)), 2) AS DECIMAL(10,2))
               AS price,
           f[7] AS availability_status_name
    FROM csv_records WHERE feed = 'products' AND len(f) = 7 AND regexp_full_match(f[6], '-?\d+(\.\d+)?')
),
feed_orders AS (
    SELECT row_id, f[1] AS email, {parse_timestamp_sql("f[2]")} AS created_at, f[3] AS payment_method_name,
           f[4] AS order_status_name, f[5] AS promotion_code
    FROM csv_records WHERE feed = 'orders' AND len(f) = 5
),
feed_order_details AS (
    SELECT f[1] AS email, {parse_timestamp_sql("f[2]")} AS created_at, f[3] AS sku,
           CASE WHEN regexp_full_match(f[4], '-?\d+') THEN TRY_CAST(f[4] AS INTEGER) END AS quantity
    FROM csv_records WHERE feed = 'order_details' AND len(f) = 4
),
{VALID_TYPED_ROWS}, {VALID_CSV_RECORDS},
methods AS (FROM valid_names WHERE kind = 'payment_method'),
totals AS (
    SELECT email, created_at, sum(quantity) AS quantity, sum(quantity * price::DECIMAL(28,2))::DECIMAL(28,2) AS revenue
    FROM valid_order_details JOIN offers USING (sku) SEMI JOIN valid_users USING (email) GROUP BY ALL
)
SELECT {FIRST_LOAD} AS load_ts,
       IF(o.payment_method_name IN (SELECT name FROM methods), o.payment_method_name,
          (SELECT arg_min(name, row_id) FROM methods)) AS payment_method_name,
       count(*) AS total_orders, sum(quantity)::BIGINT AS total_quantity, sum(revenue)::DECIMAL(28,2) AS total_revenue,
       coalesce(sum(round(revenue * discount * 0.01, 2)), 0)::DECIMAL(28,2) AS total_discount
FROM (FROM valid_orders QUALIFY row_number() OVER (PARTITION BY email, created_at ORDER BY row_id) = 1) o
JOIN totals USING (email, created_at)
LEFT JOIN (SELECT code, arg_max(discount_percent, row_id) AS discount FROM valid_promotions GROUP BY code)
  ON code = promotion_code
WHERE EXISTS (FROM methods) AND EXISTS (FROM valid_names WHERE kind = 'order_status')
GROUP BY 2
"""
