"""Streaming jobs that maintain the latest value per key for customers, product properties and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.feeds import ARRIVAL_ORDER, PRODUCT_PROPERTIES, USERS
from tillhouse.model.spec import (
    PRICE,
    TIMESTAMP,
    Field,
    Table,
    index_by_name,
    plain_table,
)
from tillhouse.operational.catalog import select_best_offers
from tillhouse.operators.dedupe import last_by
from tillhouse.operators.lookup import absent_from, semi_join
from tillhouse.operators.merge import union_by_name
from tillhouse.operators.rejects import accepted_rows
from tillhouse.session import checkpoint_with_aggregates
from tillhouse.sources.csv_files import add_line_numbers
from tillhouse.sources.feeds import parse_records, build_quarantine_records, validate
from tillhouse.sources.store import Change, TableStore, append, overwrite
from tillhouse.sources.tables import Tables
from tillhouse.streaming.batches import AVAILABLE_NOW, Trigger, start_foreach_batch

_ARRIVAL_FIELDS = (Field("load_ts", TIMESTAMP), Field("row_id", "bigint"))

# Latest-value tables are hash-partitioned by key into this many buckets.
NUM_BUCKETS = 32


def _define_latest_table(name: str, feed: Table, *extra_fields: Field) -> Table:
    bucket_expr = f"pmod(xxhash64({', '.join(feed.key)}), {NUM_BUCKETS})"
    return Table(
        name, (*feed.fields, *_ARRIVAL_FIELDS, *extra_fields), section=bucket_expr
    )


CUSTOMER_TABLES = index_by_name(
    _define_latest_table("customers", USERS, Field("rows_seen", "bigint", default="0"))
)
_FILE_POSITION_FIELD = Field("place", "struct<file_name: string, line_no: int>")
PROPERTY_TABLES = index_by_name(
    _define_latest_table(
        "properties",
        PRODUCT_PROPERTIES,
        _FILE_POSITION_FIELD,
        Field("records_seen", "bigint"),
    )
)
PRICE_TABLES = index_by_name(
    plain_table(
        "price_changes",
        sku="string",
        load_ts=TIMESTAMP,
        old_price=PRICE,
        new_price=PRICE,
        change_number="int",
    ),
    plain_table("last_prices", sku="string", price=PRICE, change_number="int"),
)


def start_customer_upsert(
    rows: DataFrame, db: Tables, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert each customer's latest valid row into `customers`, which is seeded from `db`.

    Rows may arrive out of order: they are compared by feed position, so an older row never overwrites a newer one.
    """
    if not store.exists("customers"):
        store.apply(
            "customers", overwrite(db["customers"].select(USERS.columns), audit=False)
        )

    def upsert_customers(batch: DataFrame, batch_id: int) -> Change:
        return _upsert_latest(store, "customers", batch, USERS, "rows_seen")

    return start_foreach_batch(rows, store, trigger, customers=upsert_customers)


def start_property_files(
    lines: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the latest value of each product property into `properties`. Files may arrive in any order.

    `lines` comes from `sources.csv_files.read_raw_line_stream`, or is a stream of `model.feeds.RAW_LINES` rows.
    Within a delivery, the former is ordered by file name and line number, the latter by `row_id`.
    """

    def upsert_properties(batch: DataFrame, batch_id: int) -> Change:
        if "line_no" not in batch.columns:
            batch = add_line_numbers(batch).withColumn(
                "row_id", F.lit(None).cast("bigint")
            )
        records = parse_records(batch, PRODUCT_PROPERTIES).withColumn(
            "place", F.struct("file_name", "line_no")
        )
        return _upsert_latest(
            store, "properties", records, PRODUCT_PROPERTIES, "records_seen", "place"
        )

    return start_foreach_batch(lines, store, trigger, properties=upsert_properties)


def start_price_changes(
    catalog: DataFrame, db: Tables, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append an event to `price_changes` whenever a delivery changes a SKU's price.

    Deliveries must arrive complete and in order; a batch may contain several. Prices are seeded from `db`.
    """
    if not store.exists("last_prices"):
        initial_prices = db["products"].selectExpr("sku", "price", "0 AS change_number")
        store.apply("last_prices", overwrite(initial_prices, audit=False))

    def append_price_changes(batch: DataFrame, batch_id: int) -> Change:
        price_history = _build_price_history(store["last_prices"], batch)
        return append(
            price_history.filter("price <> old_price").withColumnRenamed(
                "price", "new_price"
            ),
            audit=False,
        )

    def update_last_prices(batch: DataFrame, batch_id: int) -> Change:
        return overwrite(
            last_by(
                _build_price_history(store["last_prices"], batch), ["sku"], ["load_ts"]
            ),
            audit=False,
        )

    return start_foreach_batch(
        catalog,
        store,
        trigger,
        price_changes=append_price_changes,
        last_prices=update_last_prices,
    )


def _upsert_latest(
    store: TableStore,
    name: str,
    batch: DataFrame,
    feed: Table,
    count_col: str,
    *tiebreak_cols: str,
) -> Change:
    """Upsert a batch's valid rows into the named table, count them in `count_col`, and quarantine invalid rows.

    Only the buckets containing the batch's keys are read and rewritten, and only those keys are deduplicated.
    """

    def get_latest_rows(rows: DataFrame) -> DataFrame:
        return last_by(
            rows,
            feed.key,
            [*ARRIVAL_ORDER, *tiebreak_cols],
            **{count_col: f"sum({count_col})"},
        )

    validated = validate(batch, feed)
    updates, batch_stats = checkpoint_with_aggregates(
        get_latest_rows(accepted_rows(validated).withColumn(count_col, F.lit(1))),
        buckets=f"collect_set({store.tables[name].section})",
    )
    existing = store.read(name, batch_stats["buckets"])
    unchanged = absent_from(existing, updates, feed.key)
    matched = semi_join(existing, updates, feed.key)
    merged = get_latest_rows(union_by_name([matched, updates]))
    return overwrite(
        unchanged,
        merged,
        build_quarantine_records(validated, feed.name),
        audit=False,
        sections=batch_stats["buckets"],
    )


def _build_price_history(last_prices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each SKU's stored price plus one row per delivery, with `old_price` and a running count of changes."""
    valid_offers = catalog.filter("sku IS NOT NULL AND price > 0").select(
        "load_ts", "sku", "availability_status_name", "price", "row_id"
    )
    sku_window = Window.partitionBy("sku").orderBy(F.asc_nulls_first("load_ts"))
    price_history = union_by_name(
        [last_prices, select_best_offers(valid_offers)]
    ).withColumn("old_price", F.lag("price").over(sku_window))
    change_increment = F.expr("coalesce(change_number, IF(price <> old_price, 1, 0))")
    return price_history.withColumn(
        "change_number", F.sum(change_increment).over(sku_window)
    )
