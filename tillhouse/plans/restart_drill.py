"""Fault injection drill that verifies, on real data and storage, that a load recovers from a worst-case failure."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.merge import union_by_name
from tillhouse.plans.operational import OperationalLoad
from tillhouse.plans.steps import Step
from tillhouse.session import resolve_output_dir
from tillhouse.sources.database import Database
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.store import Version


class SimulatedFailure(Exception):
    """Raised to abort a run after a table is written but before it is published."""


def resume_after_stop(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load users, orders and order lines in three runs that share only the `target` directory.

    The first run fails during the last delivery, with its orders published and its lines written but unpublished.
    The second completes the load and must preserve every part published before the failure, and therefore every id.
    The third must publish nothing. Returns control totals for the three tables, which match an uninterrupted run.
    """
    root = resolve_output_dir(spark, target)

    def create_load() -> OperationalLoad:
        return OperationalLoad(spark, source, root, goals=["order_details"])

    first_load = create_load()

    def inject_failure(step: Step, deliveries: Sequence[datetime]) -> None:
        if step.name == "order_details" and deliveries[-1] == first_load.deliveries[-1]:
            raise SimulatedFailure

    with suppress(SimulatedFailure):
        first_load.run(before_publish=inject_failure)
    versions_at_failure = _get_table_versions(first_load.db)
    final_versions = _get_table_versions(create_load().run())
    if any(
        not set(versions_at_failure[name].parts) <= set(final_versions[name].parts)
        for name in versions_at_failure
    ):
        raise RuntimeError("the restart replaced rows that had been published")
    db = create_load().run()
    if _get_table_versions(db) != final_versions:
        raise RuntimeError("a start with nothing to do published a table")
    return union_by_name(
        _compute_control_totals(db, Snapshot(spark, source), name)
        for name in ("users", "orders", "order_details")
    )


def _get_table_versions(db: Database) -> dict[str, Version]:
    return {name: db.version(name) for name in db.tables}


def _compute_control_totals(db: Database, snapshot: Snapshot, name: str) -> DataFrame:
    quantity_expr = (
        "coalesce(sum(quantity), 0)"
        if name == "order_details"
        else "CAST(NULL AS bigint)"
    )
    totals_df = db[name].selectExpr(
        "count(*) AS row_count",
        f"count(DISTINCT {db.tables[name].id}) AS distinct_ids",
        f"{quantity_expr} AS total_quantity",
    )
    added_count = F.col("row_count") - snapshot[name].agg(F.count("*")).scalar()
    return totals_df.select(
        F.lit(name).alias("table_name"),
        "row_count",
        "distinct_ids",
        added_count.alias("added_rows"),
        "total_quantity",
    )
