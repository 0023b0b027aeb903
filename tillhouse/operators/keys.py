"""Deterministic surrogate key generation.

Ids depend only on the rows and on `last_id`, the highest id assigned so far, never on partitioning or row
order. A task that is retried after executor loss therefore assigns the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ranking import running_totals

# Rows are hashed into buckets, and bucket n assigns the ids n, n + NUM_ID_BUCKETS, n + 2 * NUM_ID_BUCKETS and so on.
# Changing this value changes the ids assigned to future rows, but cannot cause collisions.
NUM_ID_BUCKETS = 65_536

# Copies of a row are numbered in runs of at most this size, and each run is hashed to a bucket independently.
COPIES_PER_RUN = 10_000


def assign_ids(
    rows: DataFrame, id_col: str, last_id: int, key_cols: Sequence[str]
) -> DataFrame:
    """Assign unique ids above `last_id`, with gaps, in one shuffle. Rows must be unique on `key_cols`."""
    columns_sql = ", ".join(key_cols)
    offset_sql = f"row_number() OVER (PARTITION BY _lane ORDER BY {columns_sql}) - 1"
    return (
        _with_id_bucket(rows, columns_sql)
        .withColumn(id_col, F.expr(_id_sql(last_id, offset_sql)))
        .drop("_lane")
    )


def assign_ids_to_copies(
    rows: DataFrame, id_col: str, last_id: int, copies_per_run: int = COPIES_PER_RUN
) -> DataFrame:
    """Explode each row into the number of rows in its `copies` column, with unique ids above `last_id`.

    Used for tables without a natural key. The caller counts identical rows first, so even a row with a billion
    duplicates passes through each shuffle once and is then expanded across many tasks.
    """
    value_cols = [column for column in rows.columns if column != "copies"]
    columns_sql = ", ".join([*value_cols, "_skipped"])
    runs = rows.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {copies_per_run})) AS _skipped"
    ).selectExpr(
        *value_cols,
        "_skipped",
        f"least(copies - _skipped, {copies_per_run}) AS _length",
    )
    return (
        _with_id_bucket(runs, columns_sql)
        .selectExpr(
            "*",
            f"sum(_length) OVER (PARTITION BY _lane ORDER BY {columns_sql} ROWS UNBOUNDED PRECEDING) AS _end",
        )
        .selectExpr(
            *value_cols, "_lane", "explode(sequence(_end - _length, _end - 1)) AS _turn"
        )
        .selectExpr(*value_cols, f"{_id_sql(last_id, '_turn')} AS {id_col}")
    )


def assign_consecutive_ids(
    rows: DataFrame, id_col: str, last_id: int, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive ids from `last_id` + 1, sorted by `order_by`. More expensive than `assign_ids`."""
    return running_totals(rows, order_by, **{id_col: "1"}).withColumn(
        id_col, F.col(id_col) + last_id
    )


def _with_id_bucket(rows: DataFrame, columns_sql: str) -> DataFrame:
    return rows.selectExpr(
        "*", f"pmod(xxhash64({columns_sql}), {NUM_ID_BUCKETS}) AS _lane"
    )


def _id_sql(last_id: int, offset_sql: str) -> str:
    return f"{last_id}L + 1 + _lane + {NUM_ID_BUCKETS}L * ({offset_sql})"
