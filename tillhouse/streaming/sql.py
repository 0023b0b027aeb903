"""DuckDB reference queries for the final output of the streaming jobs. See `tillhouse.sources.sql`."""

from tillhouse.sources.sql import ADDRESS_COLUMNS_SQL, ORDER_BY_LATEST, WITH_INPUTS

STREAM_ORDER_INTAKE_SQL = """
SELECT r.email, r.created_at, u.user_id, payment_method_name, order_status_name, promotion_code, load_ts
FROM feed_orders r
LEFT JOIN oltp_users u ON u.email = r.email
ANTI JOIN oltp_orders o ON o.user_id = u.user_id AND o.created_at = r.created_at
WHERE r.email IS NOT NULL AND r.created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.email, r.created_at ORDER BY load_ts, row_id) = 1
"""

STREAM_CUSTOMER_UPSERT_SQL = f"""{WITH_INPUTS}
SELECT email, first_name, last_name, phone_number, {ADDRESS_COLUMNS_SQL}, load_ts,
       count(row_id) OVER (PARTITION BY email) AS rows_seen
FROM (FROM oltp_users UNION ALL BY NAME FROM valid_users)
QUALIFY row_number() OVER (PARTITION BY email {ORDER_BY_LATEST}) = 1
"""

STREAM_PROPERTY_FILES_SQL = f"""{WITH_INPUTS}
SELECT sku, property_name, property_value, load_ts, count(*) OVER (PARTITION BY sku, property_name) AS records_seen
FROM valid_properties
QUALIFY row_number() OVER (PARTITION BY sku, property_name {ORDER_BY_LATEST}) = 1
"""

STREAM_DAILY_REVENUE_SQL = """
SELECT created_at::DATE AS order_date, category_id, count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * price::DECIMAL(28,2))::DECIMAL(28,2) AS total_revenue
FROM (SELECT DISTINCT email, created_at, sku, quantity FROM feed_order_details) l JOIN oltp_products USING (sku)
WHERE email IS NOT NULL AND created_at IS NOT NULL AND quantity > 0
GROUP BY ALL
"""

STREAM_ORDER_LINE_MATCH_SQL = """
SELECT l.email, l.created_at, sku, quantity, l.load_ts AS line_load_ts, row_id AS order_row_id,
       o.load_ts AS order_load_ts
FROM feed_order_details l
LEFT JOIN feed_orders o
  ON o.email = l.email AND o.created_at = l.created_at
 AND o.load_ts BETWEEN l.load_ts - INTERVAL 35 DAY AND l.load_ts + INTERVAL 35 DAY
WHERE l.email IS NOT NULL AND l.created_at IS NOT NULL
"""

STREAM_PRICE_CHANGES_SQL = """
WITH prices AS (
    SELECT sku, load_ts, coalesce(max(price) FILTER (availability_status_name = 'In Stock'), max(price)) AS new_price
    FROM feed_products WHERE sku IS NOT NULL AND price > 0 GROUP BY ALL
    UNION ALL SELECT sku, NULL, price FROM oltp_products
)
SELECT *, row_number() OVER (PARTITION BY sku ORDER BY load_ts)::INT AS change_number
FROM (SELECT sku, load_ts, lag(new_price) OVER (PARTITION BY sku ORDER BY load_ts NULLS FIRST) AS old_price, new_price
      FROM prices)
WHERE old_price <> new_price
"""

STREAM_PROMOTION_USAGE_SQL = """
SELECT promotion_code, window_start, count(*) AS total_orders, count(DISTINCT email) AS total_customers
FROM (SELECT *, created_at::DATE - unnest(range(7))::INT AS window_start
      FROM (SELECT DISTINCT email, created_at, promotion_code FROM feed_orders))
WHERE email IS NOT NULL AND created_at IS NOT NULL AND promotion_code IN (SELECT code FROM oltp_promotions)
GROUP BY ALL
"""
