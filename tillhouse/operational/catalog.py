"""Loaders for the product catalog and product properties. Each catalog delivery is a full snapshot of all products."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal, timestamp_sql
from tillhouse.model.feeds import ARRIVAL_ORDER, IN_STOCK
from tillhouse.model.operational import CATALOG_KINDS, LOOKUPS
from tillhouse.operators.dedupe import first_by, last_by
from tillhouse.operators.lookup import absent_from, lookup, prefilter_by_keys
from tillhouse.operators.merge import union_by_name, upsert
from tillhouse.operators.rejects import accepted_rows, reject_when
from tillhouse.session import checkpoint
from tillhouse.sources.database import Database
from tillhouse.sources.feeds import Batch, build_quarantine_records
from tillhouse.sources.store import Change, append, overwrite
from tillhouse.sources.tables import Tables

# Sort order for deduplicating a SKU's offers: in stock first, then highest price, then earliest row.
OFFER_PRIORITY = (f"NOT availability_status_name <=> '{IN_STOCK}'", "-price", "row_id")

# A product missing from the catalog is retained if any row of these feeds has ever referenced its SKU.
SKU_REFERENCING_FEEDS = ("order_details", "reviews", "product_properties")


def select_best_offers(rows: DataFrame, **aggregates: str) -> DataFrame:
    """Return the highest-priority catalog row for each delivery and SKU."""
    return first_by(rows, ["load_ts", "sku"], OFFER_PRIORITY, **aggregates)


def products_with_names(db: Tables) -> DataFrame:
    """Return products with their category, brand and availability status names; unmatched ids yield nulls."""
    products_df = db["products"]
    for kind in CATALOG_KINDS:
        products_df = lookup(
            products_df, db[LOOKUPS[kind].name], [f"{kind}_id"], f"name AS {kind}_name"
        )
    return products_df


def stage_offers(db: Database, batch: Batch) -> Change:
    """Stage the best valid offers for the four downstream loaders, and quarantine invalid rows."""
    feed_df = batch["products"]
    return append(
        select_best_offers(accepted_rows(feed_df)),
        build_quarantine_records(feed_df, "products"),
        audit=False,
    )


def infer_members(kind: str, db: Database, batch: Batch) -> Change:
    """Insert inferred members: categories (as roots), brands or availability statuses found only in the catalog."""
    table = LOOKUPS[kind].name
    offers_df = db["catalog_offers"].filter(batch.condition)
    referenced_df = offers_df.groupBy(F.col(f"{kind}_name").alias("name")).agg(
        F.min("load_ts").alias("load_ts")
    )
    inferred_df = absent_from(referenced_df, db[table], ["name"]).withColumn(
        "is_inferred", F.lit(True)
    )
    return append(db.with_ids(table, inferred_df))


def upsert_products(db: Database, batch: Batch) -> Change:
    """Upsert products from the latest staged offer for each SKU, overwriting all attributes."""
    offers_df = last_by(
        db["catalog_offers"].filter(batch.condition),
        ["sku"],
        ["load_ts"],
        first_load_ts="min(load_ts)",
    )
    for kind in CATALOG_KINDS:
        offers_df = lookup(
            offers_df, db[LOOKUPS[kind].name], {f"{kind}_name": "name"}, f"{kind}_id"
        )
    offers_df = lookup(
        offers_df, db["products"], ["sku", "price"], "struct(priced_at) AS same_price"
    )
    offers_df = offers_df.withColumn(
        "priced_at", F.expr("IF(same_price IS NULL, load_ts, same_price.priced_at)")
    )
    update_columns = [
        "name",
        "description",
        "price",
        *(f"{kind}_id" for kind in CATALOG_KINDS),
        "priced_at",
        "load_ts",
    ]
    products_df = upsert(
        db["products"],
        offers_df,
        ["sku"],
        update_columns,
        partial(db.with_ids, "products"),
    )
    return overwrite(products_df, audit=batch.condition)


def record_referenced_skus(db: Database, batch: Batch) -> Change:
    """Record the SKUs referenced by SKU_REFERENCING_FEEDS, so that past deliveries never need to be rescanned."""
    referenced_df = _get_referenced_skus(batch).distinct()
    existing_df = prefilter_by_keys(
        db["named_skus"],
        referenced_df,
        ["sku"],
        sum(map(batch.size, SKU_REFERENCING_FEEDS)),
    )
    return append(absent_from(referenced_df, existing_df, ["sku"]), audit=False)


def find_removals(db: Database, batch: Batch) -> Change | None:
    """Record the products missing from the latest catalog, and whether their deletion is blocked.

    Only the latest catalog is checked, so a product that disappears and reappears within a backlog keeps its id.
    Even an invalid catalog row counts as present. A foreign key or feed row referencing the product blocks deletion.
    So does any catalog record with malformed quoting, because it may be the record for that product.
    """
    latest_ts = _get_latest_catalog_ts(batch)
    if latest_ts is None:
        return None
    catalog_df = batch["products"].filter(f"load_ts = {timestamp_sql(latest_ts)}")
    id_refs_df = union_by_name(
        db[table].select("product_id") for table in SKU_REFERENCING_FEEDS
    )
    sku_refs_df = db["named_skus"]
    if pending_deliveries := [
        load_ts
        for load_ts in batch.feeds.deliveries(SKU_REFERENCING_FEEDS)
        if load_ts > batch.deliveries[-1]
    ]:
        sku_refs_df = sku_refs_df.unionByName(
            _get_referenced_skus(Batch(batch.feeds, pending_deliveries))
        )
    has_quoting_errors = catalog_df.agg(F.expr("any(reason <=> 'quoting')")).scalar()

    missing_df = absent_from(
        db["products"].select("product_id", "sku"),
        catalog_df.select("sku").distinct(),
        ["sku"],
    )
    missing_df = lookup(missing_df, sku_refs_df.distinct(), ["sku"], "true AS is_named")
    missing_df = lookup(
        missing_df, id_refs_df.distinct(), ["product_id"], "true AS is_linked"
    )
    removal_columns = {
        "blocked": F.coalesce(
            "is_named", "is_linked", has_quoting_errors, F.lit(False)
        ),
        "load_ts": timestamp_literal(latest_ts),
    }
    return append(missing_df.withColumns(removal_columns), audit=False)


def delete_products(db: Database, batch: Batch) -> Change | None:
    """Delete the products recorded for removal, or flag them if their deletion is blocked."""
    latest_ts = _get_latest_catalog_ts(batch)
    if latest_ts is None:
        return None
    removals_df = db["product_removals"].filter(f"load_ts = {timestamp_sql(latest_ts)}")
    retained_df = lookup(db["products"], removals_df, ["product_id"], "blocked").filter(
        "blocked IS NOT FALSE"
    )
    return overwrite(
        retained_df.withColumn("delete_blocked", F.expr("blocked IS TRUE")), audit=False
    )


def upsert_properties(db: Database, batch: Batch) -> Change:
    """Upsert the latest record for each product and property name, rejecting SKUs unknown as of their delivery."""
    joined_df = lookup(
        batch["product_properties"],
        db["products"],
        ["sku"],
        "product_id",
        known_since="first_load_ts",
    )
    validated_df = checkpoint(
        reject_when(joined_df, unknown_product="product_id IS NULL")
    )
    key_columns = ["product_id", "property_name"]
    properties_df = upsert(
        db["product_properties"],
        last_by(accepted_rows(validated_df), key_columns, ARRIVAL_ORDER),
        key_columns,
        ["property_value", "load_ts"],
        partial(db.with_ids, "product_properties"),
    )
    return overwrite(
        properties_df,
        build_quarantine_records(validated_df, "product_properties"),
        audit=batch.condition,
    )


def _get_referenced_skus(batch: Batch) -> DataFrame:
    feed_dfs = [
        batch["order_details"],
        batch["reviews"],
        accepted_rows(batch["product_properties"]),
    ]
    return union_by_name(feed_df.select("sku") for feed_df in feed_dfs).filter(
        "sku IS NOT NULL"
    )


def _get_latest_catalog_ts(batch: Batch) -> datetime | None:
    """Return the timestamp of the latest catalog delivery, or None if it is not in this batch."""
    latest_ts = max(batch.feeds.deliveries(["products"]), default=None)
    return latest_ts if latest_ts in batch.deliveries else None
