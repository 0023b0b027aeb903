"""Loaders for the customer feed, which populates the `addresses` and `users` tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.feeds import ADDRESS_COLUMNS, ARRIVAL_ORDER, PERSON_COLUMNS
from tillhouse.operators.dedupe import last_by
from tillhouse.operators.lookup import (
    absent_from,
    split_by_keys,
    lookup,
    prefilter_by_keys,
)
from tillhouse.operators.merge import upsert
from tillhouse.operators.rejects import accepted_rows
from tillhouse.sources.database import Database
from tillhouse.sources.feeds import Batch, build_quarantine_records
from tillhouse.sources.store import Change, append, overwrite


def get_customer_states(rows: DataFrame) -> DataFrame:
    """Return the last valid customer feed row for each delivery and email."""
    return last_by(accepted_rows(rows), ["email", "load_ts"], ["row_id"])


def add_addresses(db: Database, batch: Batch) -> Change:
    """Insert new addresses from all valid feed rows, and quarantine invalid rows."""
    feed_df = batch["users"]
    incoming_df = (
        accepted_rows(feed_df)
        .groupBy(*ADDRESS_COLUMNS)
        .agg(F.min("load_ts").alias("load_ts"))
    )
    new_df = absent_from(
        incoming_df,
        _get_referenced_addresses(db, batch),
        ADDRESS_COLUMNS,
        nulls_equal=True,
    )
    return append(
        db.with_ids("addresses", new_df), build_quarantine_records(feed_df, "users")
    )


def upsert_users(db: Database, batch: Batch) -> Change:
    """Upsert users from the latest valid row for each email, updating name, phone number and address."""
    latest_df = last_by(
        accepted_rows(batch["users"]),
        ["email"],
        ARRIVAL_ORDER,
        first_load_ts="min(load_ts)",
    )
    updates_df = lookup(
        latest_df,
        _get_referenced_addresses(db, batch),
        ADDRESS_COLUMNS,
        "address_id",
        nulls_equal=True,
    )
    update_columns = [*PERSON_COLUMNS, "address_id", "load_ts"]
    affected_df, unaffected_df = split_by_keys(
        db["users"], accepted_rows(batch["users"]), ["email"], batch.size("users")
    )
    users_df = upsert(
        affected_df,
        updates_df,
        ["email"],
        update_columns,
        partial(db.with_ids, "users"),
    )
    return overwrite(users_df, unaffected_df, audit=batch.condition)


def _get_referenced_addresses(db: Database, batch: Batch) -> DataFrame:
    return prefilter_by_keys(
        db["addresses"],
        accepted_rows(batch["users"]),
        ADDRESS_COLUMNS,
        batch.size("users"),
        nulls_equal=True,
    )
