"""Replay stored deliveries through the streaming jobs to backfill a new target or validate a release.

Deliveries that are new to the target are replayed in two halves. For each half, the job restarts from its checkpoint
and stops once it has drained the landing directory in batches of bounded size. See `streaming.landing`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.spec import Table
from tillhouse.session import resolve_output_dir, run_concurrently
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.store import TableStore
from tillhouse.streaming import latest, line_match, orders
from tillhouse.streaming.landing import LandingZone


def stream_order_intake(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest each order in the feed exactly once, skipping orders already in the snapshot."""
    job = partial(orders.start_order_intake, db=Snapshot(spark, source))
    return _replay_feed(spark, source, target, "orders", orders.INTAKE_TABLES, job)[
        "new_orders"
    ]


def stream_daily_revenue(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Aggregate the order-line stream into daily line count, quantity and revenue per category."""
    job = partial(orders.start_daily_revenue, db=Snapshot(spark, source))
    return _replay_feed(
        spark,
        source,
        target,
        "order_details",
        orders.REVENUE_TABLES,
        job,
        any_order=True,
    )["daily_revenue"]


def stream_promotion_usage(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count orders and customers per promotion over seven-day sliding windows that start each midnight."""
    job = partial(orders.start_promotion_usage, db=Snapshot(spark, source))
    return _replay_feed(
        spark, source, target, "orders", orders.USAGE_TABLES, job, any_order=True
    )["promotion_usage"]


def stream_customer_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the customer stream into a table of current customer records."""
    job = partial(latest.start_customer_upsert, db=Snapshot(spark, source))
    store = _replay_feed(
        spark, source, target, "users", latest.CUSTOMER_TABLES, job, any_order=True
    )
    return store["customers"].drop("row_id")


def stream_property_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest value of each product property as property files arrive."""
    job = latest.start_property_files
    store = _replay_feed(
        spark,
        source,
        target,
        "product_properties",
        latest.PROPERTY_TABLES,
        job,
        any_order=True,
    )
    return store["properties"].drop("row_id", "place")


def stream_price_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Emit an event whenever a catalog delivery changes the price of a product."""
    job = partial(latest.start_price_changes, db=Snapshot(spark, source))
    return _replay_feed(
        spark, source, target, "products", latest.PRICE_TABLES, job, whole=True
    )["price_changes"]


def stream_order_line_match(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    salts: int = line_match.NUM_SALT_BUCKETS,
) -> DataFrame:
    """Join the line and order streams, and return the output plus the lines still pending when the input ends.

    A later run with more deliveries resumes from the checkpoint. Each order's lines are spread over up to `salts` tasks.
    """
    feeds = Feeds(spark, source)
    root = resolve_output_dir(spark, target)
    line_landing, order_landing = run_concurrently(
        spark,
        *(
            partial(LandingZone, feeds, name, root)
            for name in ("order_details", "orders")
        ),
    )
    for line_chunks, order_chunks in zip(line_landing.halves(), order_landing.halves()):
        query = line_match.start_line_match(
            line_landing.land(line_chunks),
            order_landing.land(order_chunks),
            root,
            salts=salts,
        )
        query.awaitTermination()
    pending_lines = line_match.save_pending_lines(
        line_landing.landed_rows(), query, root
    )
    return line_match.read_matches(spark, root).unionByName(pending_lines)


def _replay_feed(
    spark: SparkSession,
    source: str,
    target: str | None,
    feed: str,
    tables: Mapping[str, Table],
    start: Callable[..., StreamingQuery],
    **how: bool,
) -> TableStore:
    root = resolve_output_dir(spark, target)
    landing = LandingZone(Feeds(spark, source), feed, root, **how)
    for chunks in landing.halves():
        start(
            landing.land(chunks), store=TableStore(spark, root, tables)
        ).awaitTermination()
    return TableStore(spark, root, tables)
