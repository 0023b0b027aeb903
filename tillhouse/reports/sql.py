"""DuckDB reference queries for the reports. See `tillhouse.sources.sql`."""

from tillhouse.sources.sql import WITH_INPUTS
from tillhouse.warehouse.sql import WITH_WAREHOUSE


def exact_mean_sql(total: str, count: str) -> str:
    """Build SQL for `total / count` rounded to cents, half away from zero, using integer arithmetic on millionths."""
    cents = f"(2 * abs(({total}) * 1000000)::HUGEINT + 10000 * {count}) // (20000 * nullif({count}, 0))"
    return f"((sign({total}) * ({cents}))::DECIMAL(28,0) * 0.01)::DECIMAL(28,2)"


PROMOTION_EFFECTIVENESS_OLTP_SQL = """
SELECT code AS promotion_code, count(DISTINCT user_id) AS total_customers, count(*) AS total_orders,
       sum(total_amount)::DECIMAL(28,2) AS total_revenue,
       sum(total_amount::DECIMAL(28,2) * discount_percent * 0.01)::DECIMAL(32,6) AS total_discount,
       IF(bool_or(is_active), 'Active', 'Inactive') AS promotion_status
FROM oltp_promotions JOIN oltp_orders USING (promotion_id)
GROUP BY code
"""

PROMOTION_EFFECTIVENESS_OLAP_SQL = f"""{WITH_WAREHOUSE}
SELECT code AS promotion_code, total_customers, total_orders, total_revenue, total_discount,
       IF(is_active, 'Active', 'Inactive') AS promotion_status
FROM oltp_promotions JOIN promotion_fact ON promotion_key = promotion_id
"""

REVENUE_BY_PAYMENT_METHOD_OLTP_SQL = f"""{WITH_INPUTS}
SELECT name AS payment_method_name, sum(total_amount)::DECIMAL(28,2) AS total_revenue
FROM methods JOIN oltp_orders ON payment_method_id = lookup_id
GROUP BY ALL ORDER BY 2 DESC, 1
"""

REVENUE_BY_PAYMENT_METHOD_OLAP_SQL = f"""{WITH_INPUTS}
SELECT payment_method_name, sum(total_amount)::DECIMAL(28,2) AS total_revenue FROM sales GROUP BY ALL ORDER BY 2 DESC, 1
"""

CUSTOMER_REVENUE_OLTP_SQL = """
SELECT email AS user_email, first_name || ' ' || last_name AS customer_name, count(*) AS total_orders,
       sum(total_amount)::DECIMAL(28,2) AS total_revenue
FROM oltp_users JOIN oltp_orders USING (user_id)
GROUP BY ALL
"""

CUSTOMER_REVENUE_OLAP_SQL = f"""{WITH_WAREHOUSE}
SELECT email AS user_email, customer_full_name AS customer_name, count(*) AS total_orders,
       sum(total_revenue)::DECIMAL(28,2) AS total_revenue
FROM frozen_sales GROUP BY ALL
"""

AVERAGE_DISCOUNT_OLTP_SQL = f"""
SELECT promotion_code, {exact_mean_sql("total_discount", "total_orders")} AS avg_discount
FROM ({PROMOTION_EFFECTIVENESS_OLTP_SQL}) ORDER BY 2 DESC, 1
"""

AVERAGE_DISCOUNT_OLAP_SQL = f"""
SELECT promotion_code, {exact_mean_sql("total_discount", "total_orders")} AS avg_discount
FROM ({PROMOTION_EFFECTIVENESS_OLAP_SQL}) ORDER BY 2 DESC, 1
"""

COMBINED_PERFORMANCE_SQL = f"""{WITH_WAREHOUSE}
SELECT s.order_id, created_at::DATE AS order_date, year(created_at)::INT AS order_year,
       quarter(created_at)::INT AS order_quarter, month(created_at)::INT AS order_month,
       week(created_at)::INT AS order_week, s.total_quantity AS total_quantity_sold,
       total_amount::DECIMAL(28,2) AS total_revenue, discount AS total_discount, payment_method_name, order_status_name,
       (SELECT sum(quantity)::BIGINT FROM sale_lines l WHERE l.order_id = s.order_id) AS total_items_sold_per_order,
       (SELECT sum(line_total)::DECIMAL(28,2) FROM sale_lines l WHERE l.order_id = s.order_id) AS revenue_per_order,
       s.code AS promotion_name, s.discount_percent, start_date AS promotion_start_date, end_date AS promotion_end_date,
       IF(is_active, 'Active', 'Inactive') AS promotion_status,
       f.total_customers AS promotion_total_customers, f.total_orders AS promotion_total_orders,
       f.total_revenue AS promotion_total_revenue, f.total_discount AS promotion_total_discount,
       f.total_quantity AS promotion_total_quantity
FROM sales s LEFT JOIN oltp_promotions USING (promotion_id) LEFT JOIN promotion_fact f USING (promotion_key)
"""

RECONCILE_MODELS_SQL = f"""{WITH_WAREHOUSE}
SELECT date_trunc('month', o.created_at)::DATE AS order_month, o.payment_method_name,
       count(*) AS oltp_orders, count(s.handle) AS olap_orders,
       sum(final_total)::DECIMAL(28,2) AS oltp_revenue,
       coalesce(sum(total_revenue), 0)::DECIMAL(28,2) AS olap_revenue,
       coalesce(sum(final_total) FILTER (s.handle IS NULL), 0)::DECIMAL(28,2) AS unloaded_revenue,
       (oltp_revenue - olap_revenue - unloaded_revenue)::DECIMAL(28,2) AS repricing_drift
FROM repriced_orders o LEFT JOIN frozen_sales s ON s.handle = o.handle
GROUP BY 1, 2
"""

BRAND_SALES_RESTATED_SQL = f"""{WITH_WAREHOUSE}
SELECT date_trunc('month', created_at)::DATE AS order_month, brand_name, category_name,
       sum(IF(is_loaded, quantity, 0))::BIGINT AS loaded_quantity,
       sum(IF(is_loaded, amount, 0))::DECIMAL(28,2) AS loaded_revenue,
       sum(IF(is_active, quantity, 0))::BIGINT AS restated_quantity,
       sum(IF(is_active, amount, 0))::DECIMAL(28,2) AS restated_revenue
FROM (
    SELECT *, record_start_date = product_start AS is_loaded, quantity * price::DECIMAL(28,2) AS amount
    FROM complete_orders JOIN priced_lines USING (handle) JOIN product_versions USING (sku))
WHERE is_loaded OR is_active
GROUP BY ALL
"""
