"""Loaders for the lookup tables and promotions.

Like all operational loaders, each takes the database and a batch of deliveries, and produces the same result
whether the deliveries are processed one at a time or in a single batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.feeds import ARRIVAL_ORDER, PROMOTION_TERM_COLUMNS
from tillhouse.operators.dedupe import first_by, last_by
from tillhouse.operators.hierarchy import compute_attach_times
from tillhouse.operators.keys import assign_consecutive_ids
from tillhouse.operators.lookup import absent_from, lookup
from tillhouse.operators.merge import update_from, upsert
from tillhouse.operators.rejects import accepted_rows, reject_when
from tillhouse.session import checkpoint
from tillhouse.sources.database import Database
from tillhouse.sources.feeds import Batch, build_quarantine_records
from tillhouse.sources.store import Change, append, overwrite


def add_names(table: str, db: Database, batch: Batch) -> Change:
    """Insert new names into a name-only lookup table, assigning consecutive ids in order of first arrival."""
    feed_df = batch[table]
    new_df = absent_from(
        first_by(accepted_rows(feed_df), ["name"], ARRIVAL_ORDER), db[table], ["name"]
    )
    inserts_df = assign_consecutive_ids(
        new_df, db.tables[table].id, db.last_id(table), ARRIVAL_ORDER
    )
    return append(inserts_df, build_quarantine_records(feed_df, table))


def upsert_brands(db: Database, batch: Batch) -> Change:
    """Upsert brands from the latest record for each name, updating the description."""
    feed_df = batch["brands"]
    latest_df = last_by(accepted_rows(feed_df), ["name"], ARRIVAL_ORDER)
    brands_df = upsert(
        db["brands"],
        latest_df,
        ["name"],
        ["description", "load_ts"],
        partial(db.with_ids, "brands"),
    )
    return overwrite(
        brands_df, build_quarantine_records(feed_df, "brands"), audit=batch.condition
    )


def upsert_promotions(db: Database, batch: Batch) -> Change:
    """Upsert promotions from the latest record for each code, updating the discount, dates and active flag."""
    feed_df = batch["promotions"]
    latest_df = last_by(
        accepted_rows(feed_df), ["code"], ARRIVAL_ORDER, first_load_ts="min(load_ts)"
    )
    update_columns = [*PROMOTION_TERM_COLUMNS, "load_ts"]
    promotions_df = upsert(
        db["promotions"],
        latest_df,
        ["code"],
        update_columns,
        partial(db.with_ids, "promotions"),
    )
    return overwrite(
        promotions_df,
        build_quarantine_records(feed_df, "promotions"),
        audit=batch.condition,
    )


def merge_categories(db: Database, batch: Batch) -> Change:
    """Merge category records into the hierarchy, regardless of depth or record order.

    A record with a parent inserts or reparents the category, and the latest such record takes precedence. A record
    without a parent inserts a root, but never clears the parent of an existing category.
    """
    validated_df = check_parents(batch["categories"], _get_known_parents(db, batch))
    latest_df = checkpoint(
        last_by(
            accepted_rows(validated_df),
            ["name"],
            ["parent_name IS NOT NULL", *ARRIVAL_ORDER],
        )
    )
    return overwrite(
        build_category_tree(db, latest_df),
        build_quarantine_records(validated_df, "categories"),
        audit=batch.condition,
    )


def build_category_tree(db: Database, records_df: DataFrame) -> DataFrame:
    """Return the categories after applying `records_df`.

    Expects one record per name, and every parent to either exist already or appear in `records_df`.
    """
    incoming_df = records_df.selectExpr("name", "false AS is_inferred", "load_ts")
    tree_df = upsert(
        db["categories"],
        incoming_df,
        ["name"],
        ["is_inferred"],
        partial(db.with_ids, "categories"),
    )
    parent_updates_df = lookup(
        records_df.filter("parent_name IS NOT NULL"),
        tree_df,
        {"parent_name": "name"},
        "category_id AS parent_id",
    )
    return update_from(tree_df, parent_updates_df, ["name"], ["parent_id", "load_ts"])


def _get_known_parents(db: Database, batch: Batch) -> DataFrame:
    """Return each category `name` with `since`, the time from which it is a valid parent.

    A category inferred from the catalog is only valid from the next delivery onward.
    """
    next_delivery_sql = "load_ts + INTERVAL 1 MICROSECOND"
    existing_df = db["categories"].selectExpr(
        "name", f"IF(is_inferred, {next_delivery_sql}, NULL) AS since"
    )
    if len(batch.deliveries) == 1:
        return existing_df
    offers_df = db["catalog_offers"].filter(batch.condition)
    referenced_df = offers_df.groupBy(F.col("category_name").alias("name")).agg(
        F.expr(f"min({next_delivery_sql}) AS since")
    )
    return existing_df.unionByName(absent_from(referenced_df, existing_df, ["name"]))


def check_parents(records_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Reject records whose parent neither exists as of their delivery nor is added to the hierarchy by it."""
    records_df = lookup(
        records_df,
        parents_df,
        {"parent_name": "name"},
        "true AS parent_is_placed",
        known_since="since",
    )
    records_df = checkpoint(records_df).withColumn(
        "awaited", F.expr("IF(parent_is_placed, NULL, parent_name)")
    )
    attach_times_df = compute_attach_times(
        accepted_rows(records_df).selectExpr(
            "name AS node", "awaited AS parent", "load_ts AS time"
        )
    )
    joined_df = lookup(
        records_df,
        attach_times_df,
        {"awaited": "node"},
        "true AS has_come",
        known_since="attached_at",
    )
    return reject_when(
        joined_df, unknown_parent="awaited IS NOT NULL AND has_come IS NULL"
    )
