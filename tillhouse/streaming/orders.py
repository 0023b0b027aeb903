"""Streaming order ingestion and incremental aggregates for revenue and promotion usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import to_date, explode_date_range
from tillhouse.model.feeds import ARRIVAL_ORDER, ORDER_DETAILS, ORDERS
from tillhouse.model.operational import ORDER_MONTH
from tillhouse.model.spec import (
    AMOUNT,
    PRICE,
    TIMESTAMP,
    index_by_name,
    with_partitioning,
    year_month_sql,
    plain_table,
)
from tillhouse.operators.dedupe import first_by
from tillhouse.operators.lookup import (
    absent_from,
    lookup,
    semi_join,
    prepare_for_skew_join,
)
from tillhouse.operators.rejects import accepted_rows, reject_when
from tillhouse.session import compute_aggregates
from tillhouse.sources.feeds import build_quarantine_records
from tillhouse.sources.store import Change, TableStore, append
from tillhouse.sources.tables import Tables
from tillhouse.streaming.batches import (
    AVAILABLE_NOW,
    MicroBatch,
    Trigger,
    increment_totals,
    read_appended_rows,
    start_foreach_batch,
)

WINDOW_DAYS = 7

_NEW_ORDERS = plain_table(
    "new_orders",
    email="string",
    created_at=TIMESTAMP,
    user_id="bigint",
    payment_method_name="string",
    order_status_name="string",
    promotion_code="string",
    load_ts=TIMESTAMP,
)
_COUNTED_LINES = plain_table(
    "counted_lines",
    email="string",
    created_at=TIMESTAMP,
    sku="string",
    quantity="int",
    category_id="bigint",
    price=PRICE,
    batch_id="bigint",
)
_DAILY_REVENUE = plain_table(
    "daily_revenue",
    order_date="date",
    category_id="bigint",
    line_count="bigint",
    total_quantity="bigint",
    total_revenue=AMOUNT,
)
_COUNTED_USES = plain_table(
    "counted_uses",
    email="string",
    created_at=TIMESTAMP,
    promotion_code="string",
    batch_id="bigint",
)
_PROMOTION_USAGE = plain_table(
    "promotion_usage",
    promotion_code="string",
    window_start="date",
    total_orders="bigint",
    total_customers="bigint",
)

INTAKE_TABLES = index_by_name(with_partitioning(_NEW_ORDERS, ORDER_MONTH))
REVENUE_TABLES = index_by_name(
    with_partitioning(_COUNTED_LINES, ORDER_MONTH),
    with_partitioning(_DAILY_REVENUE, year_month_sql("order_date")),
)
USAGE_TABLES = index_by_name(
    with_partitioning(_COUNTED_USES, ORDER_MONTH),
    with_partitioning(_PROMOTION_USAGE, year_month_sql("window_start")),
)


def start_order_intake(
    orders: DataFrame, db: Tables, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append the first row of each order to `new_orders`, unless the order already exists in `db`.

    Rows with a null `email` or `created_at` are quarantined. There is no time limit on late data or deduplication.
    """

    def append_new_orders(batch: DataFrame, batch_id: int) -> Change:
        validated = reject_when(
            batch, missing_key="email IS NULL OR created_at IS NULL"
        )
        return append(
            find_new_orders(accepted_rows(validated), db, store),
            build_quarantine_records(validated, "orders"),
            audit=False,
        )

    return start_foreach_batch(orders, store, trigger, new_orders=append_new_orders)


def find_new_orders(rows: DataFrame, db: Tables, store: TableStore) -> DataFrame:
    """Return the first row of each order not yet in `db` or the store's `new_orders`, enriched with `user_id`."""
    deduplicated_batch = MicroBatch(first_by(rows, ORDERS.key, ARRIVAL_ORDER))
    users = deduplicated_batch.narrow(db["users"], ["email"])
    unseen_orders = lookup(
        deduplicated_batch.unseen(store, "new_orders", ORDERS.key),
        users,
        ["email"],
        "user_id",
    )
    return absent_from(
        unseen_orders,
        deduplicated_batch.at_same_times(db["orders"]),
        ["user_id", "created_at"],
    )


def start_daily_revenue(
    lines: DataFrame, db: Tables, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain line count, quantity and revenue per day and category in `daily_revenue`.

    Identical lines are deduplicated across all batches. A late line updates its order date's totals, however old.
    """
    dedupe_keys = ORDER_DETAILS.columns

    def append_counted_lines(batch: DataFrame, batch_id: int) -> Change:
        valid_lines = batch.filter(
            "email IS NOT NULL AND created_at IS NOT NULL AND quantity > 0"
        )
        new_lines = MicroBatch(valid_lines.select(dedupe_keys).distinct()).unseen(
            store, "counted_lines", dedupe_keys
        )
        products = db["products"].select("sku", "category_id", "price")
        return append(
            new_lines.join(products, "sku").withColumn("batch_id", F.lit(batch_id)),
            audit=False,
        )

    def update_daily_revenue(batch: DataFrame, batch_id: int) -> Change:
        increments = read_appended_rows(store, "counted_lines", batch_id).select(
            to_date("created_at").alias("order_date"),
            "category_id",
            F.lit(1).alias("line_count"),
            F.col("quantity").alias("total_quantity"),
            F.expr("quantity * price AS total_revenue"),
        )
        return increment_totals(
            store, "daily_revenue", increments, ["order_date", "category_id"]
        )

    return start_foreach_batch(
        lines,
        store,
        trigger,
        counted_lines=append_counted_lines,
        daily_revenue=update_daily_revenue,
    )


def start_promotion_usage(
    orders: DataFrame, db: Tables, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain order and exact distinct customer counts per promotion and 7-day sliding window in `promotion_usage`.

    A new use adds one order to each of its seven windows, and one customer to those with no prior use by that customer.
    """
    dedupe_keys = ["email", "created_at", "promotion_code"]
    window_keys = ["promotion_code", "window_start"]

    def append_counted_uses(batch: DataFrame, batch_id: int) -> Change:
        valid_uses = semi_join(
            batch.select(dedupe_keys).dropna().distinct(),
            db["promotions"],
            {"promotion_code": "code"},
        )
        new_uses = MicroBatch(valid_uses).unseen(store, "counted_uses", dedupe_keys)
        return append(new_uses.withColumn("batch_id", F.lit(batch_id)), audit=False)

    def update_promotion_usage(batch: DataFrame, batch_id: int) -> Change:
        new_uses = read_appended_rows(store, "counted_uses", batch_id)
        customer_promotions = prepare_for_skew_join(
            new_uses.select("email", "promotion_code").distinct()
        )
        window_interval = f"INTERVAL {WINDOW_DAYS} DAYS"
        time_bounds = new_uses.selectExpr(
            f"explode(array(created_at - {window_interval}, created_at + {window_interval})) AS created_at"
        )
        candidate_uses = store.read(
            "counted_uses",
            compute_aggregates(time_bounds, months=f"collect_set({ORDER_MONTH})")[
                "months"
            ],
        )
        prior_uses = semi_join(
            candidate_uses.filter(F.col("batch_id") < batch_id),
            customer_promotions,
            customer_promotions.columns,
        )
        new_window_customers = absent_from(
            _explode_sliding_windows(new_uses).distinct(),
            _explode_sliding_windows(prior_uses).distinct(),
            [*window_keys, "email"],
        )
        increments = (
            _explode_sliding_windows(new_uses)
            .selectExpr(*window_keys, "1 AS total_orders", "0 AS total_customers")
            .unionByName(
                new_window_customers.selectExpr(
                    *window_keys, "0 AS total_orders", "1 AS total_customers"
                )
            )
        )
        return increment_totals(store, "promotion_usage", increments, window_keys)

    return start_foreach_batch(
        orders,
        store,
        trigger,
        counted_uses=append_counted_uses,
        promotion_usage=update_promotion_usage,
    )


def _explode_sliding_windows(uses: DataFrame) -> DataFrame:
    order_date = to_date("created_at")
    return uses.select(
        "promotion_code",
        explode_date_range(F.date_sub(order_date, WINDOW_DAYS - 1), order_date).alias(
            "window_start"
        ),
        "email",
    )
