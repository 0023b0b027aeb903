"""DuckDB reference queries for the output of the warehouse jobs. See `tillhouse.sources.sql`."""

from tillhouse.operational.sql import WITH_LOADED
from tillhouse.sources.sql import ADDRESS_COLUMNS_SQL, FIRST_LOAD

_PRODUCT_TRACKED_COLUMNS = (
    "product_name, category_name, brand_name, current_price, availability_status_name"
)


def _scd2_versions_sql(snapshots: str, key: str, tracked: str) -> str:
    return f"""
    SELECT {key}, load_ts AS record_start_date, {tracked},
           lead(load_ts) OVER (PARTITION BY {key} ORDER BY load_ts) AS record_end_date,
           record_end_date IS NULL AS is_active
    FROM (
        FROM {snapshots}
        QUALIFY lag(row({tracked})) OVER (PARTITION BY {key} ORDER BY load_ts) IS DISTINCT FROM row({tracked}))
    """


def _promotion_totals_sql(orders: str) -> str:
    return f"""
    SELECT promotion_id AS promotion_key,
           min(created_at)::DATE AS start_date_key, max(created_at)::DATE AS end_date_key,
           count(DISTINCT user_id) AS total_customers, count(*) AS total_orders,
           sum(total_amount)::DECIMAL(28,2) AS total_revenue,
           round(sum(total_amount::DECIMAL(28,2) * discount_percent * 0.01), 2)::DECIMAL(28,2) AS total_discount,
           sum(line_sums.total_quantity)::BIGINT AS total_quantity
    FROM {orders} JOIN oltp_promotions USING (promotion_id) JOIN line_sums USING (order_id)
    GROUP BY promotion_id
    """


# CTEs for the warehouse tables, using business keys instead of surrogate keys.
WAREHOUSE_TABLES = f"""
calendar AS (
    SELECT unnest(generate_series(
        make_date(least(year(min(created_at)), 2024), 1, 1),
        make_date(greatest(year(max(created_at)), 2025), 12, 31), INTERVAL 1 DAY))::DATE AS time_key
    FROM oltp_orders
),
customer_states AS (
    SELECT email, first_name || ' ' || last_name AS customer_full_name, phone_number, {ADDRESS_COLUMNS_SQL},
           coalesce(u.load_ts, {FIRST_LOAD}) AS load_ts
    FROM (FROM oltp_users UNION ALL BY NAME FROM valid_users) u
    QUALIFY row_number() OVER (PARTITION BY email, u.load_ts ORDER BY row_id DESC) = 1
),
customer_versions AS ({_scd2_versions_sql("customer_states", "email", f"customer_full_name, phone_number, {ADDRESS_COLUMNS_SQL}")}),
product_states AS (
    SELECT sku, name AS product_name, category_name, brand_name, price AS current_price, availability_status_name,
           coalesce(p.load_ts, {FIRST_LOAD}) AS load_ts
    FROM (FROM stored_products UNION ALL BY NAME FROM offers) p
),
product_versions AS ({_scd2_versions_sql("product_states", "sku", _PRODUCT_TRACKED_COLUMNS)}),
percents AS (
    SELECT code, discount_percent, coalesce(p.load_ts, {FIRST_LOAD}) AS since
    FROM (FROM oltp_promotions UNION ALL BY NAME FROM valid_promotions) p
    QUALIFY row_number() OVER (PARTITION BY code, p.load_ts ORDER BY row_id DESC) = 1
),
promotion_fact AS ({_promotion_totals_sql("oltp_orders")}),
sale_lines AS (
    SELECT order_id, product_id, sum(d.quantity)::BIGINT AS quantity, price AS unit_price,
           sum(d.quantity * price::DECIMAL(28,2))::DECIMAL(28,2) AS line_total
    FROM oltp_order_details d JOIN oltp_products USING (product_id) SEMI JOIN sales USING (order_id)
    GROUP BY order_id, product_id, price
),
complete_orders AS (
    FROM loaded_orders
    WHERE email IS NOT NULL AND created_at IS NOT NULL AND payment_method_name IS NOT NULL
      AND order_status_name IS NOT NULL
),
priced_lines AS (
    SELECT l.*, v.record_start_date AS product_start, v.current_price AS price
    FROM loaded_lines l ASOF LEFT JOIN product_versions v ON v.sku = l.sku AND v.record_start_date <= l.load_ts
),
first_lines AS (
    SELECT handle, load_ts, sum(quantity)::BIGINT AS total_quantity, sum(quantity * price::DECIMAL(28,2)) AS priced
    FROM priced_lines GROUP BY handle, load_ts
    QUALIFY row_number() OVER (PARTITION BY handle ORDER BY load_ts) = 1
),
frozen_sales AS (
    SELECT o.handle, o.email, o.created_at, l.load_ts, c.record_start_date AS customer_start, c.customer_full_name,
           o.payment_method_name, o.order_status_name, o.promotion_code, l.total_quantity,
           (CASE WHEN l.load_ts = {FIRST_LOAD} THEN o.total_amount ELSE l.priced END)::DECIMAL(28,2) AS total_revenue,
           coalesce(round(total_revenue * p.discount_percent * 0.01, 2), 0)::DECIMAL(28,2) AS total_discount
    FROM complete_orders o
    JOIN first_lines l ON l.handle = o.handle
    ASOF JOIN customer_versions c ON c.email = o.email AND c.record_start_date <= l.load_ts
    ASOF LEFT JOIN percents p ON p.code = o.promotion_code AND p.since <= l.load_ts
)
"""

WITH_WAREHOUSE = f"{WITH_LOADED}, {WAREHOUSE_TABLES}"

DIM_TIME_SQL = f"""{WITH_WAREHOUSE}
SELECT time_key, year(time_key)::INT AS year, quarter(time_key)::INT AS quarter, month(time_key)::INT AS month,
       day(time_key)::INT AS day, week(time_key)::INT AS week
FROM calendar
"""

DIM_ADDRESS_SQL = f"SELECT DISTINCT {ADDRESS_COLUMNS_SQL} FROM oltp_users"
DIM_CUSTOMER_SQL = f"{WITH_WAREHOUSE} FROM customer_versions"
DIM_PRODUCT_SQL = f"{WITH_WAREHOUSE} FROM product_versions"

DIM_CATEGORY_SQL = f"""{WITH_WAREHOUSE}
SELECT c.lookup_id AS category_id, c.name AS category_name, p.name AS parent_category_name
FROM categories c LEFT JOIN categories p ON p.lookup_id = c.parent_id
"""

DIM_LOOKUPS_SQL = """
SELECT 'dim_' || kind AS dimension, name, CASE WHEN kind <> 'availability_status' THEN lookup_id END AS source_id,
       CASE WHEN kind = 'brand' THEN description END AS description
FROM oltp_lookups WHERE kind <> 'category'
"""

DIM_PROMOTION_SQL = f"""{WITH_WAREHOUSE}
SELECT code AS promotion_name, discount_percent, start_date, end_date, is_active,
       coalesce(p.load_ts, {FIRST_LOAD}) AS load_ts
FROM (FROM oltp_promotions UNION ALL BY NAME FROM valid_promotions) p
QUALIFY row_number() OVER (PARTITION BY code ORDER BY p.load_ts NULLS FIRST, row_id DESC) = 1
"""

FACT_SALES_SQL = f"""{WITH_WAREHOUSE}
SELECT order_id, created_at::DATE AS order_date_key, email, payment_method_id AS payment_method_key,
       order_status_id AS order_status_key, promotion_key, total_quantity,
       total_amount::DECIMAL(28,2) AS total_revenue, discount AS total_discount
FROM sales
"""

FACT_ORDER_DETAILS_SQL = f"{WITH_WAREHOUSE} FROM sale_lines"
FACT_PROMOTION_EFFECTIVENESS_SQL = f"{WITH_WAREHOUSE} FROM promotion_fact"

FACT_PROMOTION_MERGE_SQL = f"""{WITH_WAREHOUSE},
first_run AS ({_promotion_totals_sql("(FROM oltp_orders WHERE created_at < DATE '2025-07-01') early")}),
untouched AS (
    FROM first_run SEMI JOIN promotion_fact
    USING (promotion_key, total_customers, total_orders, total_revenue, total_discount, total_quantity)
)
SELECT promotion_key, 'unchanged' AS action, * EXCLUDE (promotion_key) FROM untouched
UNION ALL
SELECT promotion_key, IF(promotion_key IN (SELECT promotion_key FROM first_run), 'updated', 'inserted'),
       * EXCLUDE (promotion_key)
FROM promotion_fact ANTI JOIN untouched USING (promotion_key)
"""

FACT_SALES_INCREMENTAL_SQL = (
    f"{WITH_WAREHOUSE} SELECT * EXCLUDE (handle, customer_full_name) FROM frozen_sales"
)

FACT_ORDER_DETAILS_INCREMENTAL_SQL = f"""{WITH_WAREHOUSE}
SELECT o.email, o.created_at, l.sku, l.load_ts, l.product_start, sum(l.quantity)::BIGINT AS quantity,
       l.price AS unit_price, sum(l.quantity * l.price::DECIMAL(28,2))::DECIMAL(28,2) AS line_total
FROM complete_orders o JOIN priced_lines l ON l.handle = o.handle
WHERE l.sku IS NOT NULL
GROUP BY ALL
"""
