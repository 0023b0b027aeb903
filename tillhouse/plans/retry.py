"""Reprocess rows that were quarantined only because the records they reference arrived late."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.dates import timestamp_literal
from tillhouse.model.feeds import FEEDS
from tillhouse.model.spec import AMOUNT, TIMESTAMP, plain_table
from tillhouse.operational import catalog, lookups, orders
from tillhouse.operators.dedupe import last_by
from tillhouse.operators.lookup import absent_from, lookup, prefilter_by_keys
from tillhouse.operators.merge import union_by_name
from tillhouse.operators.rejects import accepted_rows, parse_record
from tillhouse.plans.operational import STEPS, OperationalLoad
from tillhouse.plans.steps import get_finished_loads
from tillhouse.session import checkpoint, checkpoint_with_aggregates, run_concurrently
from tillhouse.sources.database import RETRIES, Database
from tillhouse.sources.feeds import Batch, parse_records, build_quarantine_records
from tillhouse.sources.store import Change, overwrite
from tillhouse.sources.tables import conform_to_schema

RECOVERED = plain_table(
    "recovered_rows",
    feed="string",
    load_ts=TIMESTAMP,
    email="string",
    created_at=TIMESTAMP,
    sku="string",
    name="string",
    quantity="int",
    rating="int",
    amount=AMOUNT,
)
_UNMATCHED_PREDICATE = "startswith(reason, 'unknown_')"


def retry_quarantined_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load all pending deliveries, then retry the rows that referenced an unknown parent, user, order or product.

    Returns the recovered rows, with the order total or line amount as `amount`. Rows that are still unmatched
    remain in quarantine, and a second retry adds no rows.
    """
    load = OperationalLoad(spark, source, target)
    db = load.run(catch_up=True)
    backdated_db = _BackdatedDatabase(spark, db.root)
    deliveries = get_finished_loads(db, STEPS[-1])
    new_row_filters = {
        name: f"{db.tables[name].id} > {db.last_id(name)}" for name in _LOADERS
    }

    def retry_feeds(*feeds: str) -> None:
        for feed in feeds:
            retry_df, stats = checkpoint_with_aggregates(
                _read_unmatched_rows(db, feed), rows="count(*)"
            )
            if stats["rows"]:
                change = _LOADERS[feed](
                    backdated_db,
                    _RetryBatch(
                        load.feeds, deliveries, load.fallbacks, retry_df, stats["rows"]
                    ),
                )
                invalid_df = (
                    db.quarantine(feed)
                    .filter(f"NOT {_UNMATCHED_PREDICATE}")
                    .selectExpr("struct(*) AS rejection")
                )
                _publish(
                    db,
                    feed,
                    replace(change, rows=union_by_name([change.rows, invalid_df])),
                    load=None,
                )

    dependency_chains = (
        ["categories"],
        ["product_properties"],
        ["orders", "order_details"],
        ["reviews"],
    )
    run_concurrently(
        db.spark, *(partial(retry_feeds, *feeds) for feeds in dependency_chains)
    )
    if deliveries and (
        totals_change := orders.reprice_orders(db, Batch(load.feeds, deliveries))
    ):
        _publish(
            db,
            "orders",
            totals_change,
            load="retry",
            order_totals=totals_change.bookmarks,
        )
    return _describe_recovered_rows(
        db,
        {
            name: db[name].filter(condition)
            for name, condition in new_row_filters.items()
        },
    )


class _BackdatedDatabase(Database):
    """A database view that nulls first-load timestamps, so point-in-time lookups also match late-arriving rows."""

    def read(
        self,
        name: str,
        sections: Collection[int] | None = None,
        after: str | None = None,
    ) -> DataFrame:
        ts_column = (
            "load_ts"
            if name in ("orders", "payment_methods", "order_statuses")
            else "first_load_ts"
        )
        df = super().read(name, sections, after)
        return (
            df.withColumn(ts_column, F.lit(None).cast(TIMESTAMP))
            if ts_column in df.columns
            else df
        )


@dataclass(frozen=True)
class _RetryBatch(Batch):
    """A batch that serves quarantined `rows` in place of their feed. `count` is the number of rows."""

    rows: DataFrame | None = None
    count: int = 0

    def __getitem__(self, name: str) -> DataFrame:
        return self.rows

    def size(self, name: str) -> int:
        return self.count


def _read_unmatched_rows(db: Database, name: str) -> DataFrame:
    """Read a feed's unmatched rows from quarantine and parse their stored CSV or JSON into typed columns."""
    feed = FEEDS[name]
    columns = ("load_ts", "row_id", "file_name", "line_no", "raw_line")
    entries_df = (
        db.quarantine(name)
        .filter(_UNMATCHED_PREDICATE)
        .withColumnRenamed("record", "raw_line")
        .select(*columns)
    )
    json_df = entries_df.filter("file_name IS NULL").withColumn(
        "row", parse_record("raw_line", feed.schema)
    )
    return union_by_name(
        [
            parse_records(entries_df.filter("file_name IS NOT NULL"), feed),
            json_df.select(*columns, "row.*"),
        ]
    )


def _add_categories(db: Database, batch: _RetryBatch) -> Change:
    """Retry quarantined categories as a single delivery, so that a parent can resolve to any record in the batch."""
    records_df = absent_from(batch.rows, db["categories"], ["name"])
    records_df = records_df.withColumns(
        {
            "delivered": F.col("load_ts"),
            "load_ts": timestamp_literal(batch.deliveries[-1]),
        }
    )
    parents_df = db["categories"].selectExpr(
        "name", f"CAST(NULL AS {TIMESTAMP}) AS since"
    )
    records_df = lookups.check_parents(records_df, parents_df).withColumn(
        "load_ts", F.col("delivered")
    )
    tree_df = lookups.build_category_tree(
        db,
        checkpoint(last_by(accepted_rows(records_df), ["name"], ["row_id", "load_ts"])),
    )
    return overwrite(
        tree_df,
        build_quarantine_records(records_df, "categories"),
        audit=batch.condition,
    )


def _add_properties(db: Database, batch: _RetryBatch) -> Change:
    """Retry quarantined properties, skipping any that already exist because the stored value is newer."""
    existing_df = lookup(
        db["product_properties"], db["products"], ["product_id"], "sku"
    )
    return catalog.upsert_properties(
        db,
        replace(
            batch, rows=absent_from(batch.rows, existing_df, ["sku", "property_name"])
        ),
    )


_LOADERS: dict[str, Callable[[Database, _RetryBatch], Change]] = {
    "categories": _add_categories,
    "product_properties": _add_properties,
    "orders": orders.append_orders,
    "order_details": orders.append_lines,
    "reviews": orders.append_reviews,
}


def _publish(
    db: Database, table: str, change: Change, load: str | None, **inputs: object
) -> None:
    retry_count = db.version(table).inputs.get(RETRIES, 0) + 1
    db.publish(
        table,
        db.write(table, change),
        load=load,
        inputs={RETRIES: retry_count, **inputs},
    )


def _describe_recovered_rows(
    db: Database, recovered: dict[str, DataFrame]
) -> DataFrame:
    recovered["product_properties"] = recovered["product_properties"].withColumnRenamed(
        "property_name", "name"
    )
    recovered["orders"] = recovered["orders"].withColumnRenamed(
        "total_amount", "amount"
    )
    lines_df = recovered["order_details"]
    orders_df = prefilter_by_keys(
        db["orders"], lines_df, ["order_id"], lines_df.count()
    )
    recovered["order_details"] = lookup(
        lines_df, orders_df, ["order_id"], "user_id", "created_at"
    )
    for feed, df in recovered.items():
        if "user_id" in df.columns:
            df = lookup(df, db["users"], ["user_id"], "email")
        if "product_id" in df.columns:
            df = lookup(df, db["products"], ["product_id"], "sku", "price")
        if feed == "order_details":
            df = df.withColumn("amount", money.line_amount("quantity", "price"))
        recovered[feed] = conform_to_schema(
            df.withColumn("feed", F.lit(feed)), RECOVERED
        )
    return union_by_name(recovered.values())
