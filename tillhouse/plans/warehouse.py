"""Refresh the warehouse from the operational tables."""

from __future__ import annotations

from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.warehouse import TABLES
from tillhouse.plans.steps import (
    Load,
    Step,
    get_finished_loads,
    run_steps,
    select_steps,
)
from tillhouse.reports.control import compute_control_totals
from tillhouse.reports.warehouse import republish_views
from tillhouse.session import scale_shuffle_partitions
from tillhouse.sources.database import get_latest_delivery
from tillhouse.sources.snapshot import SNAPSHOT_TIME, Snapshot
from tillhouse.sources.store import Change
from tillhouse.warehouse import dimensions, facts
from tillhouse.warehouse.extract import Extract, IncrementalChanges, Warehouse


def _make_load_step(
    table: str, build: Callable[[Warehouse, Extract], Change | None], *sources: str
) -> Step:
    """Create the step that loads `table` from its operational `sources`, depending on the tables it references."""
    referenced_tables = tuple(
        field.refers_to
        for field in TABLES[table].fields
        if field.refers_to not in (None, table)
    )
    return Step(table, table, build, referenced_tables, sources)


_PRODUCT_STEP = _make_load_step(
    "dim_product", dimensions.update_product_dimension, "products"
)
STEPS = (
    _make_load_step("dim_time", dimensions.add_dates, "orders"),
    _make_load_step("dim_address", dimensions.add_addresses, "addresses"),
    _make_load_step("dim_customer", dimensions.update_customer_dimension, "users"),
    _make_load_step("dim_category", dimensions.upsert_categories, "categories"),
    _make_load_step("dim_brand", dimensions.upsert_brands, "brands"),
    _make_load_step(
        "dim_availability_status",
        dimensions.add_availability_statuses,
        "availability_statuses",
    ),
    Step(
        "product_ids",
        "dim_product",
        dimensions.reconcile_product_ids,
        feeds=("products",),
    ),
    replace(_PRODUCT_STEP, needs=(*_PRODUCT_STEP.needs, "product_ids")),
    _make_load_step("dim_promotion", dimensions.add_promotions, "promotions"),
    _make_load_step(
        "dim_payment_method",
        partial(dimensions.add_lookup_members, "payment_method"),
        "payment_methods",
    ),
    _make_load_step(
        "dim_order_status",
        partial(dimensions.add_lookup_members, "order_status"),
        "order_statuses",
    ),
    _make_load_step("fact_sales", facts.append_sales, "order_details"),
    _make_load_step("fact_order_details", facts.append_sale_lines, "order_details"),
    _make_load_step(
        facts.PROMOTION_FACT, facts.refresh_promotion_totals, *facts.PROMOTION_SOURCES
    ),
)

GROWING_SOURCES = ("addresses", "users", "products", "orders", "order_details")

CONTROL_AMOUNTS = {
    "fact_sales": "total_revenue",
    "fact_order_details": "line_total",
    "fact_promotion_effectiveness": "total_revenue",
}


def refresh(
    wh: Warehouse,
    extract: Extract,
    goals: Collection[str] | None = None,
    resume: bool = False,
) -> Warehouse:
    """Load `extract` into the tables in `goals` and the tables they reference, or into all tables by default.

    The load is idempotent: rerunning an extract changes no rows or keys. Tables with unchanged sources are not read.
    A changed customer or product requires a load timestamp later than that of its current version. With `resume`,
    tables that already consumed this load are skipped, and a load at or before the latest finished load is
    timestamped just after it. Published views over the warehouse are republished. The number of shuffle partitions
    scales with the input size, so the partitions themselves do not grow.
    """
    steps, load_times = select_steps(STEPS, goals), {extract.load_ts}
    if resume:
        steps = [step for step in steps if not _has_consumed(wh, step, extract)]
        high_watermark = max(
            (ts for step in steps for ts in get_finished_loads(wh, step)),
            default=datetime.min,
        )
        extract = replace(
            extract, load_ts=max(extract.load_ts, high_watermark + timedelta.resolution)
        )
    if steps:
        stale_steps = [step for step in steps if not _is_current(wh, step, extract)]
        steps = [step if step in stale_steps else step.idle() for step in steps]
        with scale_shuffle_partitions(
            wh.spark, _unprocessed_bytes(wh, stale_steps, extract)
        ):
            run_steps(wh, Load(steps, extract, sorted({*load_times, extract.load_ts})))
        republish_views(wh)
    return wh


def _has_consumed(wh: Warehouse, step: Step, extract: Extract) -> bool:
    """Check whether the step consumed the extract: by source progress for a delivery, otherwise by load timestamp."""
    finished_loads = get_finished_loads(wh, step)
    if not extract.follows_delivery:
        return bool(finished_loads) and finished_loads[-1] >= extract.load_ts
    return (
        extract.load_ts in finished_loads
        or extract.load_ts <= get_last_consumed_delivery(wh, step.table)
    )


def _is_current(wh: Warehouse, step: Step, extract: Extract) -> bool:
    recorded = wh.inputs(step.table, step.name)
    current = extract.describe(step.feeds)
    return all(
        recorded.get(name)
        and current[name]
        and not extract.db.has_changed(name, recorded[name])
        for name in current
    )


def _unprocessed_bytes(wh: Warehouse, steps: Collection[Step], extract: Extract) -> int:
    """Return the total size of the files holding these steps' incremental changes from `GROWING_SOURCES`."""
    files = set()
    for step in steps:
        if step.name == step.table and step.feeds[0] in GROWING_SOURCES:
            # A missing table should fail only the steps that read it.
            with suppress(AnalysisException):
                files.update(
                    IncrementalChanges(
                        wh, step.table, extract, step.feeds[0]
                    ).rows.inputFiles()
                )
    return wh.files.total_size(files)


def get_last_consumed_delivery(wh: Warehouse, table: str) -> datetime:
    """Return the timestamp of the latest delivery that `table` has consumed from a `Database`."""
    source = next(step for step in STEPS if step.name == table).feeds[0]
    return get_latest_delivery(wh.inputs(table, table).get(source))


def load_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None,
    *goals: str,
    load_ts: datetime = SNAPSHOT_TIME,
    resume: bool = False,
) -> Warehouse:
    """Refresh the warehouse in `target` from the snapshot in `source`, optionally limited to `goals`. See `refresh`."""
    return refresh(
        Warehouse(spark, target),
        Extract(Snapshot(spark, source), load_ts),
        goals or None,
        resume,
    )


def warehouse_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_ts: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Build or refresh all ten dimensions and three facts in `target` from the snapshot in `source`.

    Returns each table's row count and each fact table's revenue as control totals.
    """
    return compute_control_totals(
        load_snapshot(spark, source, target, load_ts=load_ts), TABLES, CONTROL_AMOUNTS
    )
