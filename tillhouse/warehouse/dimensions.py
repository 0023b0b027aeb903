"""Loaders for the ten dimension tables. Keys are immutable once assigned."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_parts, explode_date_range, timestamp_sql
from tillhouse.model.feeds import ADDRESS_COLUMNS, PROMOTION_TERM_COLUMNS
from tillhouse.model.operational import LOOKUPS
from tillhouse.model.warehouse import OPEN
from tillhouse.operators.dedupe import first_by
from tillhouse.operators.history import (
    build_initial_versions,
    merge_history,
    detect_new_versions,
)
from tillhouse.operators.lookup import absent_from, split_by_keys, lookup
from tillhouse.operators.merge import update_from, upsert
from tillhouse.session import checkpoint_with_aggregates
from tillhouse.sources.store import Change, append, overwrite
from tillhouse.sources.tables import Tables
from tillhouse.warehouse.extract import Extract, IncrementalChanges, Warehouse

# The date dimension always covers these years and is extended by whole years to cover every order.
FIRST_YEAR, LAST_YEAR = 2024, 2025

FULL_NAME = "concat(first_name, ' ', last_name)"

CUSTOMER_TRACKED_COLUMNS = ("customer_full_name", "phone_number", "address_key")
PRODUCT_TRACKED_COLUMNS = (
    "product_name",
    "category_key",
    "brand_key",
    "current_price",
    "availability_status_key",
)


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per day for every year the warehouse must cover."""
    start_year = f"least(year(min(created_at)), {FIRST_YEAR})"
    end_year = f"greatest(year(max(created_at)), {LAST_YEAR})"
    years = orders.selectExpr(f"explode(sequence({start_year}, {end_year})) AS year")
    days = years.select(
        explode_date_range(
            F.expr("make_date(year, 1, 1)"), F.expr("make_date(year, 12, 31)")
        ).alias("time_key")
    )
    return days.withColumns(calendar_parts("time_key"))


def build_lookup_dimension(kind: str, db: Tables) -> DataFrame:
    """Map payment methods or order statuses to their dimension schema."""
    return db[LOOKUPS[kind].name].selectExpr(
        f"{kind}_id AS {kind}_key", f"name AS {kind}_name"
    )


def build_promotion_dimension(promotions: DataFrame, *extra_columns: str) -> DataFrame:
    """Map promotions to the promotion dimension schema."""
    return promotions.selectExpr(
        "promotion_id AS promotion_key",
        "code AS promotion_name",
        *PROMOTION_TERM_COLUMNS,
        *extra_columns,
    )


def add_dates(wh: Warehouse, extract: Extract) -> Change:
    days = build_date_dimension(
        IncrementalChanges(wh, "dim_time", extract, "orders").rows
    )
    return append(absent_from(days, wh["dim_time"], ["time_key"]))


def add_lookup_members(kind: str, wh: Warehouse, extract: Extract) -> Change:
    return append(
        absent_from(
            build_lookup_dimension(kind, extract), wh[f"dim_{kind}"], [f"{kind}_key"]
        )
    )


def add_promotions(wh: Warehouse, extract: Extract) -> Change:
    """Append new promotions. Existing rows are never updated (SCD Type 0)."""
    promotions = build_promotion_dimension(
        IncrementalChanges(wh, "dim_promotion", extract, "promotions").rows, "load_ts"
    )
    return append(absent_from(promotions, wh["dim_promotion"], ["promotion_key"]))


def add_availability_statuses(wh: Warehouse, extract: Extract) -> Change:
    """Append new availability statuses, using the name as the business key."""
    names = extract["availability_statuses"].selectExpr(
        "name AS availability_status_name"
    )
    new_statuses = absent_from(
        names, wh["dim_availability_status"], ["availability_status_name"]
    )
    return append(wh.with_ids("dim_availability_status", new_statuses))


def add_addresses(wh: Warehouse, extract: Extract) -> Change:
    """Append new addresses, deduplicating on the five address columns and keeping the lowest source ID."""
    changes = IncrementalChanges(wh, "dim_address", extract, "addresses")
    addresses = changes.rows
    if "address_id" in addresses.columns:
        addresses = addresses.groupBy(*ADDRESS_COLUMNS).agg(
            F.min("address_id").alias("address_id")
        )
    return append_addresses(
        wh,
        addresses,
        changes.narrow(
            wh["dim_address"], changes.rows, ADDRESS_COLUMNS, nulls_equal=True
        ),
    )


def append_addresses(
    wh: Warehouse, addresses: DataFrame, existing: DataFrame
) -> Change:
    """Append the `addresses` that are not in `existing`. The input must already be deduplicated."""
    return append(
        wh.with_ids(
            "dim_address",
            absent_from(addresses, existing, ADDRESS_COLUMNS, nulls_equal=True),
        )
    )


def upsert_brands(wh: Warehouse, extract: Extract) -> Change:
    brands = extract["brands"].selectExpr(
        "brand_id", "name AS brand_name", "description AS brand_description"
    )
    columns = ["brand_name", "brand_description"]
    return overwrite(
        upsert(
            wh["dim_brand"],
            brands,
            ["brand_id"],
            columns,
            partial(wh.with_ids, "dim_brand"),
        )
    )


def upsert_categories(wh: Warehouse, extract: Extract) -> Change:
    """Upsert categories, assigning surrogate keys first so that one run resolves every parent, even with cycles."""
    categories = extract["categories"].selectExpr(
        "category_id", "name AS category_name", "parent_id"
    )
    upserted = upsert(
        wh["dim_category"],
        categories,
        ["category_id"],
        ["category_name"],
        partial(wh.with_ids, "dim_category"),
    )
    parents = lookup(
        categories,
        upserted,
        {"parent_id": "category_id"},
        "category_key AS parent_category_key",
    )
    return overwrite(
        update_from(upserted, parents, ["category_id"], ["parent_category_key"])
    )


def update_customer_dimension(wh: Warehouse, extract: Extract) -> Change | None:
    changes = IncrementalChanges(wh, "dim_customer", extract, "users")
    customers = changes.rows
    if "address_id" in customers.columns:
        source_addresses = changes.narrow(
            extract["addresses"], customers, ["address_id"]
        )
        customers = lookup(
            customers, source_addresses, ["address_id"], *ADDRESS_COLUMNS
        )
    addresses = changes.narrow(
        wh["dim_address"], customers, ADDRESS_COLUMNS, nulls_equal=True
    )
    baseline = changes.narrow(wh.read("dim_customer", [OPEN]), changes.rows, ["email"])
    return merge_customer_history(wh, customers, addresses, baseline)


def merge_customer_history(
    wh: Warehouse,
    customers: DataFrame,
    addresses: DataFrame,
    baseline: DataFrame | None = None,
) -> Change | None:
    """Return the SCD Type 2 change for `customers`, which holds names, phone and address per email and `load_ts`."""
    snapshots = lookup(
        customers, addresses, ADDRESS_COLUMNS, "address_key", nulls_equal=True
    )
    snapshots = snapshots.withColumn("customer_full_name", F.expr(FULL_NAME))
    return _merge_scd2(
        wh, "dim_customer", snapshots, CUSTOMER_TRACKED_COLUMNS, baseline
    )


def reconcile_product_ids(wh: Warehouse, extract: Extract) -> Change | None:
    """Preserve a product's history when its SKU or ID changes in the source, without creating a new version.

    A SKU corrected under the same ID is overwritten in all versions. If a product is deleted and recreated
    under a new ID, only its active version gets that ID.
    """
    if not wh.version("dim_product").parts:
        return None
    changes = IncrementalChanges(wh, "dim_product", extract, "products")
    active = wh.read("dim_product", [OPEN])
    products = changes.rows.select("product_id", "sku")
    products = lookup(
        products,
        changes.narrow(active, products, ["product_id"]),
        ["product_id"],
        "sku AS by_id",
    )
    products = lookup(
        products,
        changes.narrow(active, changes.rows, ["sku"]),
        ["sku"],
        "sku AS by_sku",
    )
    rekeyed = products.selectExpr("*", "coalesce(by_id, by_sku) AS old_sku").filter(
        "NOT by_id <=> sku"
    )
    rekeyed = first_by(
        rekeyed.filter("old_sku IS NOT NULL"), ["old_sku"], ["by_id IS NULL"]
    )
    rekeyed, stats = checkpoint_with_aggregates(rekeyed, products="count(*)")
    if not stats["products"]:
        return None
    versions = lookup(
        wh["dim_product"], rekeyed, {"sku": "old_sku"}, "struct(product_id, sku) AS now"
    )
    product_id_sql = "IF(is_active AND now IS NOT NULL, now.product_id, product_id)"
    return overwrite(
        versions.withColumns(
            {"sku": F.coalesce("now.sku", "sku"), "product_id": F.expr(product_id_sql)}
        )
    )


def update_product_dimension(wh: Warehouse, extract: Extract) -> Change | None:
    changes = IncrementalChanges(wh, "dim_product", extract, "products")
    products = lookup(changes.rows, wh["dim_category"], ["category_id"], "category_key")
    products = lookup(products, wh["dim_brand"], ["brand_id"], "brand_key")
    statuses = extract["availability_statuses"]
    products = lookup(
        products,
        statuses,
        ["availability_status_id"],
        "name AS availability_status_name",
    )
    return merge_product_history(
        wh,
        products,
        changes.narrow(wh.read("dim_product", [OPEN]), changes.rows, ["sku"]),
    )


def merge_product_history(
    wh: Warehouse, products: DataFrame, baseline: DataFrame | None = None
) -> Change | None:
    """Return the SCD Type 2 change for `products`, which must already have category and brand keys."""
    snapshots = lookup(
        products,
        wh["dim_availability_status"],
        ["availability_status_name"],
        "availability_status_key",
    )
    snapshots = snapshots.withColumnsRenamed(
        {"name": "product_name", "price": "current_price"}
    )
    return _merge_scd2(
        wh, "dim_product", snapshots, PRODUCT_TRACKED_COLUMNS, baseline, "product_id"
    )


def _merge_scd2(
    wh: Warehouse,
    name: str,
    snapshots: DataFrame,
    tracked: tuple[str, ...],
    baseline: DataFrame | None,
    *passthrough: str,
) -> Change | None:
    """Merge `snapshots` into an SCD Type 2 dimension, rewriting only the active versions and only if one changes.

    On the initial load, `snapshots` must come from a single load. `baseline` optionally supplies the active
    versions to compare against, prefiltered to the keys in `snapshots`.
    """
    if wh.last_load(name) is None:
        return append(wh.with_ids(name, build_initial_versions(snapshots)))
    key = [wh.tables[name].history_of]
    active = wh.read(name, [OPEN])
    new_versions = detect_new_versions(
        snapshots,
        key,
        tracked,
        active if baseline is None else baseline,
        carried=passthrough,
    )
    new_versions, stats = checkpoint_with_aggregates(
        new_versions, start="min(record_start_date)", versions="count(*)"
    )
    if stats["start"] is None:
        return None
    audit_filter = (
        f"NOT is_active OR record_start_date >= {timestamp_sql(stats['start'])}"
    )
    expiring, unchanged = split_by_keys(active, new_versions, key, stats["versions"])
    merged = wh.by_section(
        name, merge_history(expiring, wh.with_ids(name, new_versions), key)
    )
    return overwrite(
        merged, unchanged, audit=audit_filter, sections=[OPEN], arranged=True
    )
