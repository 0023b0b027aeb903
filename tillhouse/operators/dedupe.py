"""Deduplicate to one row per key.

These operators use aggregates rather than windows: each task pre-aggregates before the shuffle, so even a
heavily skewed key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the first row per key, sorted by the SQL expressions in `order_by` with nulls first.

    `order_by` should leave no ties. Each of `aggregates` adds a column computed over all rows for the key.
    """
    return _pick_row_per_key("min_by", rows, keys, order_by, aggregates)


def last_by(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Like `first_by`, but return the last row per key."""
    return _pick_row_per_key("max_by", rows, keys, order_by, aggregates)


def _pick_row_per_key(
    agg_function: str,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, str],
) -> DataFrame:
    value_cols = [
        column
        for column in rows.columns
        if column not in keys and column not in aggregates
    ]
    row_expr = f"{agg_function}(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS _picked"
    extra_aggs = [
        F.expr(aggregate).alias(name) for name, aggregate in aggregates.items()
    ]
    return (
        rows.groupBy(*keys)
        .agg(F.expr(row_expr), *extra_aggs)
        .selectExpr(*keys, "_picked.*", *aggregates)
    )
