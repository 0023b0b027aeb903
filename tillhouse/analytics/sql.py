"""DuckDB reference queries for the analytics jobs. See `tillhouse.sources.sql`."""

from tillhouse.reports.sql import exact_mean_sql
from tillhouse.sources.sql import ORDER_BY_LATEST, WITH_INPUTS

_ANCESTRY_CTE = """
ancestry(category_id, ancestor) AS (
    SELECT lookup_id, lookup_id FROM categories
    UNION
    SELECT category_id, parent_id FROM ancestry JOIN categories ON lookup_id = ancestor WHERE parent_id IS NOT NULL
)
"""

CATEGORY_PATHS_SQL = f"""{WITH_INPUTS}, {_ANCESTRY_CTE},
downward(category_id, root_id, path) AS (
    SELECT lookup_id, lookup_id, [name] FROM categories WHERE parent_id IS NULL
    UNION ALL
    SELECT lookup_id, root_id, list_append(path, name) FROM downward JOIN categories ON parent_id = category_id
)
SELECT lookup_id AS category_id, name,
       CASE WHEN root_id IS NOT NULL THEN 'rooted'
            WHEN lookup_id IN (SELECT category_id FROM ancestry ANTI JOIN categories c ON c.lookup_id = ancestor)
            THEN 'broken' ELSE 'cyclic' END AS state,
       root_id, (len(path) - 1)::INT AS depth, path
FROM categories LEFT JOIN downward ON downward.category_id = lookup_id
"""

CATEGORY_REVENUE_ROLLUP_SQL = f"""{WITH_INPUTS}, {_ANCESTRY_CTE}
SELECT c.lookup_id AS category_id, c.name,
       coalesce(sum(quantity * price::DECIMAL(28,2)) FILTER (a.category_id = c.lookup_id), 0)::DECIMAL(28,2)
           AS own_revenue,
       coalesce(sum(quantity * price::DECIMAL(28,2)), 0)::DECIMAL(28,2) AS subtree_revenue,
       coalesce(sum(quantity), 0)::BIGINT AS subtree_quantity, count(DISTINCT order_id) AS subtree_orders
FROM categories c
JOIN ancestry a ON a.ancestor = c.lookup_id
LEFT JOIN oltp_products p ON p.category_id = a.category_id
LEFT JOIN oltp_order_details d ON d.product_id = p.product_id
GROUP BY c.lookup_id, c.name
"""

MONTHLY_PRODUCT_SALES_SQL = """
WITH months AS (
    SELECT product_id, date_trunc('month', created_at)::DATE AS order_month, sku,
           count(DISTINCT order_id) AS total_orders, sum(quantity)::BIGINT AS total_quantity,
           sum(quantity * price::DECIMAL(28,2))::DECIMAL(28,2) AS total_revenue
    FROM oltp_order_details JOIN oltp_orders USING (order_id) JOIN oltp_products USING (product_id)
    WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT m.*, coalesce(p.total_quantity, 0) AS previous_quantity
FROM months m LEFT JOIN months p ON p.product_id = m.product_id AND p.order_month + INTERVAL 1 MONTH = m.order_month
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""{WITH_INPUTS},
sold AS (
    SELECT category_name, date_trunc('quarter', created_at)::DATE AS quarter_start, product_id, sku,
           sum(quantity)::BIGINT AS total_quantity, sum(quantity * price::DECIMAL(28,2))::DECIMAL(28,2) AS total_revenue
    FROM oltp_order_details JOIN oltp_orders USING (order_id) JOIN stored_products USING (product_id)
    WHERE created_at IS NOT NULL AND category_name IS NOT NULL GROUP BY ALL
)
SELECT category_name, quarter_start,
       row_number() OVER (PARTITION BY category_name, quarter_start ORDER BY total_revenue DESC, product_id)::INT
           AS sales_rank,
       product_id, sku, total_quantity, total_revenue,
       sum(total_revenue) OVER (PARTITION BY category_name, quarter_start)::DECIMAL(28,2) AS category_revenue
FROM sold QUALIFY sales_rank <= 10
"""

PRODUCT_ABC_CLASSES_SQL = """
WITH revenues AS (
    SELECT product_id, coalesce(sum(quantity * price::DECIMAL(28,2)), 0)::DECIMAL(28,2) AS total_revenue
    FROM oltp_products LEFT JOIN oltp_order_details USING (product_id) GROUP BY product_id
)
SELECT *, row_number() OVER best_first AS revenue_rank,
       (sum(total_revenue) OVER best_first)::DECIMAL(28,2) AS cumulative_revenue,
       CASE WHEN 100 * (cumulative_revenue - total_revenue) < 80 * sum(total_revenue) OVER () THEN 'A'
            WHEN 100 * (cumulative_revenue - total_revenue) < 95 * sum(total_revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM revenues WINDOW best_first AS (ORDER BY total_revenue DESC, product_id)
"""

LINES_AT_ORDER_TIME_PRICE_SQL = f"""{WITH_INPUTS}
SELECT l.*, coalesce(o.price, p.price) AS unit_price,
       (quantity * unit_price::DECIMAL(28,2))::DECIMAL(28,2) AS line_total
FROM feed_order_details l
ASOF LEFT JOIN offers o ON o.sku = l.sku AND o.load_ts <= l.created_at
LEFT JOIN oltp_products p ON p.sku = l.sku
WHERE l.sku IS NOT NULL AND l.created_at IS NOT NULL
"""

PRODUCT_ATTRIBUTE_TABLE_SQL = f"""{WITH_INPUTS},
latest AS (
    SELECT sku, property_name AS label, property_value AS value,
           property_name NOT IN ('Volume', 'Scent Family', 'Finish', 'Container') AS is_other
    FROM valid_properties QUALIFY row_number() OVER (PARTITION BY sku, property_name {ORDER_BY_LATEST}) = 1
)
SELECT sku, max(value) FILTER (label = 'Volume') AS volume, max(value) FILTER (label = 'Scent Family') AS scent_family,
       max(value) FILTER (label = 'Finish') AS finish, max(value) FILTER (label = 'Container') AS container,
       coalesce(list(label ORDER BY encode(label)) FILTER (is_other), []) AS other_names,
       coalesce(list(value ORDER BY encode(label)) FILTER (is_other), []) AS other_values
FROM oltp_products LEFT JOIN latest USING (sku) GROUP BY sku
"""

PRODUCT_RATINGS_SQL = f"""
WITH votes AS (
    SELECT sku, rating,
           EXISTS (FROM oltp_orders o JOIN oltp_order_details d USING (order_id)
                   WHERE o.user_id = u.user_id AND d.product_id = p.product_id) AS verified
    FROM feed_reviews JOIN oltp_users u USING (email) JOIN oltp_products p USING (sku)
    WHERE rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY email, sku ORDER BY load_ts DESC, rating DESC) = 1
)
SELECT sku, count(rating) AS votes,
       [{", ".join(f"count(*) FILTER (rating = {star})" for star in range(1, 6))}] AS star_counts,
       {exact_mean_sql("sum(rating)", "count(rating)")}::DECIMAL(3,2) AS avg_rating,
       count(*) FILTER (verified) AS verified_votes,
       {exact_mean_sql("sum(rating) FILTER (verified)", "verified_votes")}::DECIMAL(3,2) AS verified_avg_rating
FROM oltp_products LEFT JOIN votes USING (sku) GROUP BY sku
"""

SALES_CUBE_SQL = f"""{WITH_INPUTS}
SELECT ['month', 'quarter', 'year', 'all'][1 + grouping(y) + grouping(q) + grouping(m)] AS time_level,
       y AS order_year, q AS order_quarter, m AS order_month, payment_method_name, order_status_name,
       count(*) AS total_orders, count(DISTINCT user_id) AS total_customers,
       sum(total_amount)::DECIMAL(28,2) AS total_revenue, sum(discount)::DECIMAL(28,2) AS total_discount
FROM (SELECT *, year(created_at)::INT AS y, quarter(created_at)::INT AS q, month(created_at)::INT AS m FROM sales)
GROUP BY ROLLUP (y, q, m), CUBE (payment_method_name, order_status_name)
HAVING count(*) > 0
"""

REVENUE_BY_REGION_SQL = """
SELECT ['city', 'state', 'country', 'all'][1 + grouping(country) + grouping(state) + grouping(city)] AS region_level,
       country, state, city, count(DISTINCT user_id) AS total_customers, count(*) AS total_orders,
       sum(total_amount)::DECIMAL(28,2) AS total_revenue
FROM oltp_orders JOIN oltp_users USING (user_id)
GROUP BY ROLLUP (country, state, city)
HAVING count(*) > 0
"""

DAILY_REVENUE_TREND_SQL = f"""{WITH_INPUTS},
paid AS (
    SELECT name, created_at::DATE AS day, count(*) AS orders, sum(total_amount) AS revenue
    FROM oltp_orders JOIN methods ON lookup_id = payment_method_id WHERE created_at IS NOT NULL GROUP BY ALL
),
series AS (
    SELECT name, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM paid))::DATE AS today
    FROM (SELECT DISTINCT name FROM paid)
)
SELECT name AS payment_method_name, today AS order_date,
       sum(IF(day = today, orders, 0))::BIGINT AS total_orders,
       sum(IF(day = today, revenue, 0))::DECIMAL(28,2) AS total_revenue,
       sum(IF(today - day BETWEEN 0 AND 6, revenue, 0))::DECIMAL(28,2) AS revenue_7_days,
       sum(IF(day <= today AND year(day) = year(today), revenue, 0))::DECIMAL(28,2) AS revenue_year_to_date,
       CASE WHEN today - 364 >= (SELECT min(day) FROM paid) THEN sum(IF(today - day = 364, revenue, 0))::DECIMAL(28,2)
       END AS revenue_52_weeks_ago
FROM series JOIN paid USING (name) GROUP BY name, today
"""

CUSTOMER_RFM_SCORES_SQL = """
WITH customers AS (
    SELECT user_id, min(created_at)::DATE AS first_order_date, max(created_at)::DATE AS last_order_date,
           (max(last_order_date) OVER () - last_order_date)::INT AS recency_days, count(*) AS total_orders,
           sum(total_amount)::DECIMAL(28,2) AS total_revenue
    FROM oltp_orders JOIN oltp_users USING (user_id) WHERE created_at IS NOT NULL GROUP BY user_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM customers
"""

COHORT_RETENTION_SQL = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month, won_by_promotion) AS cohort_size
    FROM (SELECT user_id, date_trunc('month', created_at)::DATE AS cohort_month,
                 promotion_id IS NOT NULL AS won_by_promotion
          FROM oltp_orders WHERE created_at IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, order_id) = 1)
)
SELECT cohort_month, won_by_promotion, date_diff('month', cohort_month, created_at)::INT AS months_since, cohort_size,
       count(DISTINCT user_id) AS active_customers, sum(total_amount)::DECIMAL(28,2) AS total_revenue,
       active_customers / cohort_size AS retention
FROM members JOIN oltp_orders USING (user_id) WHERE created_at IS NOT NULL GROUP BY 1, 2, 3, 4
"""

PROMOTION_MISUSE_AUDIT_SQL = """
SELECT order_id, user_id, code AS promotion_code,
       IF(created_at::DATE < start_date, 'early', IF(created_at::DATE > end_date, 'late', 'within')) AS timing,
       row_number() OVER (PARTITION BY user_id, promotion_id ORDER BY created_at, order_id) AS use_number,
       round(total_amount::DECIMAL(28,2) * discount_percent * 0.01, 2)::DECIMAL(28,2) AS discount
FROM oltp_orders JOIN oltp_promotions USING (promotion_id) WHERE created_at IS NOT NULL
QUALIFY timing <> 'within' OR use_number > 1
"""

PROMOTION_LIFT_SQL = """
SELECT code AS promotion_code, days AS period_days,
       count(*) FILTER (day >= start_date) AS orders_during,
       count(DISTINCT user_id) FILTER (day >= start_date) AS customers_during,
       count(*) FILTER (day >= start_date AND o.promotion_id = p.promotion_id) AS orders_with_code,
       sum(IF(day >= start_date, total_amount, 0))::DECIMAL(28,2) AS revenue_during,
       sum(IF(day < start_date, total_amount, 0))::DECIMAL(28,2) AS revenue_before,
       revenue_during::DOUBLE / nullif(revenue_before, 0)::DOUBLE AS revenue_ratio
FROM (SELECT *, (end_date - start_date + 1)::INT AS days FROM oltp_promotions WHERE end_date >= start_date) p
LEFT JOIN (SELECT *, created_at::DATE AS day FROM oltp_orders) o ON day BETWEEN start_date - days AND end_date
GROUP BY code, days
"""

_BASKET_ITEMS_CTE = (
    "items AS (SELECT DISTINCT order_id, product_id FROM oltp_order_details)"
)

BASKET_PAIRS_SQL = f"""
WITH {_BASKET_ITEMS_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b, pair_orders / a.orders AS confidence,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / (a.orders::DOUBLE * b.orders) AS lift
FROM counted a JOIN counted b ON b.order_id = a.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 5
"""

FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE {_BASKET_ITEMS_CTE},
grown(order_id, product_ids) AS (
    SELECT order_id, [product_id] FROM items
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id) FROM grown JOIN items USING (order_id)
    WHERE product_id > product_ids[-1] AND len(product_ids) < 5
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= 10
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS order_count
FROM grown WHERE len(product_ids) >= 3 GROUP BY product_ids
"""
