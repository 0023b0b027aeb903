"""Distributed row numbers and running totals for windows too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import last_by
from tillhouse.operators.lookup import lookup
from tillhouse.session import checkpoint


def running_totals(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    **exprs: str,
) -> DataFrame:
    """Add a cumulative sum column for each SQL expression in `exprs`, up to and including the current row.

    The expression "1" produces row numbers. `order_by` should have no ties inside a `within` group, and the
    expressions must not evaluate to null.

    Equivalent to a window partitioned by `within`, but a group does not have to fit in one task. The rows are
    range-partitioned evenly and each partition is summed independently. A group that continues from the
    previous partition is offset by its running total at the end of that partition.
    """
    partitioned_df = checkpoint(
        rows.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offsets_df = _compute_partition_offsets(
        partitioned_df,
        within,
        {f"_before_{name}": expr for name, expr in exprs.items()},
    )
    offset_columns = [f"_before_{name}" for name in exprs]
    window = (
        Window.partitionBy("_range", *within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(F.expr(expr)).over(window) + F.expr(f"coalesce(_before_{name}, 0)")
        for name, expr in exprs.items()
    }
    return (
        lookup(
            partitioned_df,
            F.broadcast(offsets_df),
            ["_range", *within],
            *offset_columns,
            nulls_equal=True,
        )
        .withColumns(totals)
        .drop("_range", *offset_columns)
    )


def _compute_partition_offsets(
    df: DataFrame, within: Sequence[str], exprs: dict[str, str]
) -> DataFrame:
    """For each range partition, return the previous partition's last group and that group's running totals.

    Only a partition's last group can continue into the next, so there is at most one row per shuffle partition.
    """
    sums_df = df.groupBy("_range", *within).agg(
        *(F.sum(F.expr(expr)).alias(name) for name, expr in exprs.items())
    )
    last_groups_df = last_by(sums_df, ["_range"], within) if within else sums_df
    arrow_table = last_groups_df.toArrow().sort_by("_range")
    last_groups = arrow_table.to_pylist()
    next_partition = {
        row["_range"]: next_row["_range"]
        for row, next_row in zip(last_groups, last_groups[1:])
    }

    offsets = []
    for _, group_rows in groupby(
        last_groups[:-1], key=lambda row: [row[column] for column in within]
    ):
        totals = dict.fromkeys(exprs, 0)
        for row in group_rows:
            totals = {name: totals[name] + row[name] for name in exprs}
            offsets.append({**row, **totals, "_range": next_partition[row["_range"]]})
    return df.sparkSession.createDataFrame(
        pa.Table.from_pylist(offsets, arrow_table.schema), last_groups_df.schema
    )
