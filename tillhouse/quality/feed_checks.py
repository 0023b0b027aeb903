"""Validate the five typed feeds against their declared constraints, across all deliveries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.feeds import TYPED_FEEDS, delivery_table
from tillhouse.model.spec import Table
from tillhouse.operators.constraints import (
    failed_checks,
    find_invalid_values,
    find_duplicate_keys,
    row_checks,
)
from tillhouse.operators.lookup import semi_join
from tillhouse.operators.merge import union_by_name
from tillhouse.operators.rejects import accepted_rows
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import Feeds, build_quarantine_records
from tillhouse.sources.store import TableStore, overwrite, save_table

# Feeds whose keys must be unique within a delivery for a strict load. Other feeds may contain duplicates.
STRICT_KEY_FEEDS = ("users", "orders")


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per null value in a required feed column."""
    return _find_feed_violations(spark, source, "missing").select(
        "table_name", "column_name", "load_ts", "row_id", "email", "sku"
    )


def check_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per feed row whose price, quantity or rating is out of range."""
    return _find_feed_violations(spark, source, "not_allowed").selectExpr(
        "table_name",
        "column_name",
        "CAST(bad_value AS decimal(12,2)) AS bad_value",
        "load_ts",
        "row_id",
        "email",
        "sku",
    )


def check_type_bounds(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per string value that exceeds its column's maximum length, measured in code points."""
    return _find_feed_violations(spark, source, "too_long").selectExpr(
        "table_name",
        "column_name",
        "max_length",
        "length(bad_value) AS actual_length",
        "bad_value",
        "load_ts",
        "row_id",
    )


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate business keys per delivery. One variant means exact duplicates; more means conflicting rows."""
    feeds = Feeds(spark, source)
    duplicate_keys = union_by_name(
        find_duplicate_keys(
            feeds.unchecked(name),
            ["load_ts", *feed.key],
            [column for column in feed.columns if column not in feed.key],
        ).withColumn("table_name", F.lit(f"feed_{name}"))
        for name, feed in TYPED_FEEDS.items()
        if feed.key
    )
    return duplicate_keys.select(
        "table_name", "load_ts", "email", "created_at", "sku", "row_count", "variants"
    )


def delivery_gate(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Decide per feed and delivery whether an all-or-nothing load can proceed.

    A delivery passes if it has no invalid rows and, for `STRICT_KEY_FEEDS`, no duplicate keys. Passing deliveries
    are written to a staging table named after the feed. The offending rows of failing deliveries go to that
    table's quarantine, with every violated rule listed in the reason.
    """
    feeds = Feeds(spark, source)
    store = TableStore(
        spark, target, {name: delivery_table(name) for name in TYPED_FEEDS}
    )
    gate_results = save_table(
        union_by_name(
            _evaluate_deliveries(feeds, feed) for feed in TYPED_FEEDS.values()
        ),
        "verdicts",
        store.root,
    )

    def stage_feed(feed: Table) -> None:
        passing_deliveries = gate_results.filter(
            f"passes AND table_name = 'feed_{feed.name}'"
        )
        staged_df = semi_join(
            feeds.unchecked(feed.name), passing_deliveries, ["load_ts"]
        )
        quarantine_df = build_quarantine_records(
            _with_all_reasons(feeds, feed), feed.name
        )
        store.apply(feed.name, overwrite(staged_df, quarantine_df, audit=False))

    run_concurrently(
        spark, *(partial(stage_feed, feed) for feed in TYPED_FEEDS.values())
    )
    return gate_results


def _find_feed_violations(spark: SparkSession, source: str, kind: str) -> DataFrame:
    feeds = Feeds(spark, source)
    return union_by_name(
        find_invalid_values(feeds.unchecked(name), feed.fields, kind).withColumn(
            "table_name", F.lit(f"feed_{name}")
        )
        for name, feed in TYPED_FEEDS.items()
    )


def _repeats(feeds: Feeds, feed: Table) -> DataFrame:
    return find_duplicate_keys(accepted_rows(feeds[feed.name]), ["load_ts", *feed.key])


def _evaluate_deliveries(feeds: Feeds, feed: Table) -> DataFrame:
    all_null = " AND ".join(f"{column} IS NULL" for column in feed.columns)
    flag_dfs = [
        feeds[feed.name].selectExpr(
            "load_ts", "true AS is_row", f"{all_null} AS is_blank", "reason"
        )
    ]
    if feed.name in STRICT_KEY_FEEDS:
        flag_dfs.append(_repeats(feeds, feed).selectExpr("load_ts", "false AS is_row"))
    counts = (
        union_by_name(flag_dfs)
        .groupBy(F.lit(f"feed_{feed.name}").alias("table_name"), "load_ts")
        .agg(
            F.expr("count_if(is_row) AS row_count"),
            F.expr("count_if(is_blank) AS blank_rows"),
            F.expr("count(reason) AS invalid_rows"),
            F.expr("count_if(NOT is_row) AS repeated_keys"),
        )
    )
    return counts.withColumn("passes", F.expr("invalid_rows = 0 AND repeated_keys = 0"))


def _with_all_reasons(feeds: Feeds, feed: Table) -> DataFrame:
    """Return the feed's rejected rows, with `reason` listing every violated rule instead of only the first."""
    feed_df = feeds[feed.name]
    all_reasons = F.array_join(
        F.array_union(F.array("reason"), failed_checks(row_checks(feed.fields))), ","
    )
    rejected_dfs = [
        feed_df.filter("reason IS NOT NULL").withColumn("reason", all_reasons)
    ]
    if feed.name in STRICT_KEY_FEEDS:
        duplicates_df = semi_join(
            accepted_rows(feed_df), _repeats(feeds, feed), ["load_ts", *feed.key]
        )
        rejected_dfs.append(duplicates_df.withColumn("reason", F.lit("repeated_key")))
    return union_by_name(rejected_dfs)
