"""DuckDB common table expressions (CTEs) that define how the input tables are read.

Each package has a `sql` module with reference queries for its jobs. The queries share no code with the jobs, and
the tests compare their results. The queries omit columns with unspecified values, such as generated IDs.
"""

LOOKUPS_BY_KIND = """
methods AS (FROM oltp_lookups WHERE kind = 'payment_method'),
statuses AS (FROM oltp_lookups WHERE kind = 'order_status'),
availabilities AS (FROM oltp_lookups WHERE kind = 'availability_status'),
categories AS (FROM oltp_lookups WHERE kind = 'category'),
brands AS (FROM oltp_lookups WHERE kind = 'brand'),
stored_products AS (
    SELECT p.*, c.name AS category_name, b.name AS brand_name, a.name AS availability_status_name
    FROM oltp_products p
    LEFT JOIN categories c ON c.lookup_id = p.category_id
    LEFT JOIN brands b ON b.lookup_id = p.brand_id
    LEFT JOIN availabilities a ON a.lookup_id = p.availability_status_id
)
"""

VALID_TYPED_ROWS = """
valid_users AS (
    FROM feed_users
    WHERE length(email) <= 100 AND length(first_name) <= 50 AND length(last_name) <= 50
      AND coalesce(length(phone_number), 0) <= 15 AND length(address_line) <= 255 AND length(city) <= 50
      AND coalesce(length(state), 0) <= 50 AND length(country) <= 50 AND length(postal_code) <= 20
),
valid_products AS (
    FROM feed_products
    WHERE length(sku) <= 50 AND length(name) <= 100 AND length(category_name) <= 100
      AND length(brand_name) <= 100 AND price > 0 AND length(availability_status_name) <= 50
),
valid_orders AS (
    FROM feed_orders
    WHERE length(email) <= 100 AND created_at IS NOT NULL AND coalesce(length(payment_method_name), 0) <= 50
      AND coalesce(length(order_status_name), 0) <= 50 AND coalesce(length(promotion_code), 0) <= 50
),
valid_order_details AS (
    FROM feed_order_details WHERE length(email) <= 100 AND created_at IS NOT NULL AND length(sku) <= 50 AND quantity > 0
),
valid_reviews AS (FROM feed_reviews WHERE length(email) <= 100 AND length(sku) <= 50 AND rating BETWEEN 1 AND 5),
offers AS (
    FROM valid_products
    QUALIFY row_number() OVER (
        PARTITION BY load_ts, sku ORDER BY availability_status_name = 'In Stock' DESC, price DESC, row_id) = 1
)
"""

# A line has valid quoting if concatenating its tokens reproduces the original line.
CSV_RECORDS = """
csv_tokens AS (
    SELECT row_id, feed, load_ts,
           ',' || CASE WHEN ends_with(raw_line, chr(13)) THEN left(raw_line, -1) ELSE raw_line END AS body,
           regexp_extract_all(body, ',("([^"]|"")*"|[^,"]*)') AS tokens
    FROM feed_csv WHERE line_no <> 1
),
csv_records AS (
    SELECT row_id, feed, load_ts,
           CASE WHEN array_to_string(tokens, '') = body THEN [
               CASE WHEN starts_with(token, ',"') THEN replace(substr(token, 3, length(token) - 3), '""', '"')
                    ELSE nullif(substr(token, 2), '') END
               FOR token IN tokens] END AS f
    FROM csv_tokens
)
"""


def parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d\d?/\d\d?/\d{4}( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?"
    formats = "['%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']"
    is_well_formed = (
        f"regexp_full_match({expr}, '{pattern}') AND NOT contains({expr}, '/0000')"
    )
    return f"CASE WHEN {is_well_formed} THEN try_strptime({expr}, {formats}) END"


VALID_CSV_RECORDS = rf"""
valid_names AS (
    SELECT row_id, load_ts, f[1] AS name,
           CASE feed WHEN 'payment_methods' THEN 'payment_method' WHEN 'order_statuses' THEN 'order_status'
                     WHEN 'availability_statuses' THEN 'availability_status' END AS kind
    FROM csv_records WHERE kind IS NOT NULL AND len(f) = 1 AND length(f[1]) <= 50
),
valid_brands AS (
    SELECT row_id, load_ts, f[1] AS name, f[2] AS description
    FROM csv_records WHERE feed = 'brands' AND len(f) = 2 AND length(f[1]) <= 100
),
valid_categories AS (
    SELECT row_id, load_ts, f[1] AS name, f[2] AS parent_name
    FROM csv_records
    WHERE feed = 'categories' AND len(f) = 2 AND length(f[1]) <= 100
      AND (f[2] IS NULL OR length(f[2]) <= 100 AND f[2] <> f[1])
),
valid_properties AS (
    SELECT row_id, load_ts, f[1] AS sku, f[2] AS property_name, f[3] AS property_value
    FROM csv_records
    WHERE feed = 'product_properties' AND len(f) = 3
      AND length(f[1]) <= 50 AND length(f[2]) <= 100 AND length(f[3]) <= 100
),
valid_promotions AS (
    SELECT row_id, load_ts, f[1] AS code,
           TRY_CAST(round(TRY_CAST(regexp_extract(f[2], '^-?\d+(\.\d\d?\d?)?') AS DECIMAL(38,3)), 2) AS DECIMAL(5,2))
               AS discount_percent,
           ({parse_timestamp_sql("f[3]")})::DATE AS start_date,
           ({parse_timestamp_sql("f[4]")})::DATE AS end_date,
           lower(f[5]) IN ('1', 't', 'true') AS is_active
    FROM csv_records
    WHERE feed = 'promotions' AND len(f) = 5 AND length(f[1]) <= 50
      AND regexp_full_match(f[2], '-?\d+(\.\d+)?') AND discount_percent BETWEEN 0 AND 100
      AND start_date IS NOT NULL AND end_date IS NOT NULL
      AND (f[5] IS NULL OR lower(f[5]) IN ('1', 't', 'true', '0', 'f', 'false'))
),
readable_archive_lines AS (
    SELECT row_id, f[1] AS email, {parse_timestamp_sql("f[2]")} AS created_at, f[3] AS sku,
           CASE WHEN regexp_full_match(f[4], '-?\d+') THEN TRY_CAST(f[4] AS INTEGER) END AS quantity, load_ts
    FROM csv_records
    WHERE feed = 'order_details_archive' AND len(f) = 4
      AND (f[2] IS NULL OR created_at IS NOT NULL) AND (f[4] IS NULL OR quantity IS NOT NULL)
)
"""

SNAPSHOT_SALES = """
line_sums AS (
    SELECT order_id, sum(quantity)::BIGINT AS total_quantity, count(*) AS line_count FROM oltp_order_details
    GROUP BY ALL
),
sales AS (
    SELECT o.*, l.total_quantity, l.line_count, u.email, m.name AS payment_method_name, s.name AS order_status_name,
           p.promotion_id AS promotion_key, p.code, p.discount_percent,
           coalesce(round(o.total_amount::DECIMAL(28,2) * p.discount_percent * 0.01, 2), 0)::DECIMAL(28,2) AS discount
    FROM oltp_orders o
    JOIN line_sums l ON l.order_id = o.order_id
    JOIN oltp_users u ON u.user_id = o.user_id
    JOIN methods m ON m.lookup_id = o.payment_method_id
    JOIN statuses s ON s.lookup_id = o.order_status_id
    LEFT JOIN oltp_promotions p ON p.promotion_id = o.promotion_id
    WHERE o.created_at IS NOT NULL
)
"""

# WITH clause that makes all of the CTEs above available to a query.
WITH_INPUTS = f"""
WITH RECURSIVE {LOOKUPS_BY_KIND}, {VALID_TYPED_ROWS}, {CSV_RECORDS}, {VALID_CSV_RECORDS}, {SNAPSHOT_SALES}
"""

FIRST_LOAD = "TIMESTAMP '2025-10-01'"
ADDRESS_COLUMNS_SQL = "address_line, city, state, country, postal_code"
ORDER_BY_LATEST = "ORDER BY load_ts DESC NULLS LAST, row_id DESC"
