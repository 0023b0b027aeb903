"""DuckDB SQL equivalents of the migration jobs. See `tillhouse.sources.sql`."""

from tillhouse.sources.sql import ADDRESS_COLUMNS_SQL, WITH_INPUTS
from tillhouse.warehouse.sql import WITH_WAREHOUSE

DIM_CUSTOMER_COMPAT_SQL = f"""{WITH_WAREHOUSE},
numbered AS (
    SELECT email, row_number() OVER (PARTITION BY email ORDER BY load_ts) AS n,
           struct_pack(start := load_ts, name := customer_full_name, phone := phone_number,
                       address := [{ADDRESS_COLUMNS_SQL}]) AS seen
    FROM customer_states
),
walk(email, n, version) AS (
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT s.email, s.n,
           IF(seen.name <> version.name OR seen.address IS DISTINCT FROM version.address OR seen.phone <> version.phone,
              seen, version)
    FROM walk w JOIN numbered s ON s.email = w.email AND s.n = w.n + 1
)
SELECT email, version.start AS record_start_date, version.name AS customer_full_name, version.phone AS phone_number,
       lead(version.start) OVER (PARTITION BY email ORDER BY version.start) AS record_end_date,
       record_end_date IS NULL AS is_active
FROM (SELECT DISTINCT email, version FROM walk)
"""

COMBINED_PERFORMANCE_COMPAT_SQL = f"""{WITH_INPUTS}
SELECT order_id, line_count, discount AS total_discount,
       coalesce(round((total_amount * line_count)::DECIMAL(28,2) * s.discount_percent * 0.01, 2), 0)::DECIMAL(28,2)
           AS legacy_total_discount,
       s.code AS promotion_name, p.code AS legacy_promotion_name,
       discount <> legacy_total_discount OR s.code IS DISTINCT FROM p.code AS differs
FROM sales s LEFT JOIN oltp_promotions p ON p.promotion_id = s.order_id
"""
