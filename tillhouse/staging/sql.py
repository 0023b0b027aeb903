"""DuckDB reference queries for the output of the staging jobs. See `tillhouse.sources.sql`."""

from tillhouse.sources.sql import WITH_INPUTS

STAGE_CSV_FEEDS_SQL = f"""{WITH_INPUTS},
widths(feed, width) AS (
    VALUES ('payment_methods', 1), ('order_statuses', 1), ('availability_statuses', 1), ('categories', 2),
           ('brands', 2), ('product_properties', 3), ('order_details_archive', 4), ('promotions', 5)
)
SELECT row_id, feed, f AS fields,
       CASE WHEN f IS NULL THEN 'quoting' WHEN width IS NULL THEN 'unknown_feed' WHEN len(f) <> width THEN 'field_count'
       END AS problem
FROM csv_records LEFT JOIN widths USING (feed)
"""

STAGE_ORDER_LINE_FILES_SQL = f"{WITH_INPUTS} FROM readable_archive_lines"

REVIEW_CSV_ROUND_TRIP_SQL = (
    "SELECT email, sku, rating, comment, load_ts FROM feed_reviews"
)
