"""Sharding by Hilbert curve clustering on multiple metadata columns.

Rows that are close in all of the columns end up close on the curve, so each file covers a narrow range of every
column and a filter on any of them can skip most files. Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import prepare_join_side, wrap_rows_in_struct
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import running_totals
from tillhouse.session import checkpoint, checkpoint_with_aggregates, run_concurrently

MAX_DIMENSIONS = 5


def hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    weight: str = "1",
    bits: int = 10,
) -> DataFrame:
    """Add `curve_index`, a zero-based `shard`, and `slot`, the gapless zero-based row number within the shard.

    `dimensions` are SQL expressions of any sortable type. Each is quantised into 2 ** `bits` equal-frequency cells,
    with nulls sorted first. The curve is split into ranges of equal total `weight`, a positive integer SQL
    expression. By default, shard row counts differ by at most one; when weighted by size in bytes, each shard is
    within one document of the mean. A weight that is null or below 1 counts as 1.

    Rows in the same cell are ordered by `doc_id`, nulls first, and may span shards, so frequent values cause no
    skew. Duplicate rows each get their own slot. Existing columns are preserved unless they share a name with one of
    the three new columns. Empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    dim_exprs = {f"value{axis}": dimension for axis, dimension in enumerate(dimensions)}
    rows = wrap_rows_in_struct(
        docs,
        "doc_id",
        "monotonically_increasing_id() AS tie",
        f"greatest(CAST({weight} AS bigint), 1) AS weight",
        *(f"{dimension} AS {name}" for name, dimension in dim_exprs.items()),
    )
    rows, totals = checkpoint_with_aggregates(
        rows, rows="count(*)", weight="coalesce(sum(weight), 1)"
    )

    cell_dfs = run_concurrently(
        docs.sparkSession,
        *(partial(_cells, rows, name, totals["rows"], bits) for name in dim_exprs),
    )
    for name, cell_df in zip(dim_exprs, cell_dfs):
        rows = lookup(rows, cell_df, [name], f"cell AS {name}_cell", nulls_equal=True)
    curve_index = hilbert_index([f"{name}_cell" for name in dim_exprs], bits).alias(
        "curve_index"
    )
    rows = rows.select("row", "doc_id", "tie", "weight", curve_index)

    ranked_df = running_totals(
        rows, ["curve_index", "doc_id", "tie"], place="1", reached="weight"
    )
    shard_expr = f"CAST(CAST(reached - weight AS decimal(38, 0)) * {shards} DIV {totals['weight']} AS int) AS shard"
    sharded_df = checkpoint(
        ranked_df.selectExpr("row", "curve_index", "place", shard_expr)
    )
    shard_starts_df = prepare_join_side(
        sharded_df.groupBy("shard").agg(F.min("place").alias("first_place"))
    )
    row = (
        F.col("row")
        .withField("curve_index", F.col("curve_index"))
        .withField("shard", F.col("shard"))
        .withField("slot", F.expr("place - first_place"))
    )
    return (
        lookup(sharded_df, shard_starts_df, ["shard"], "first_place")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(
    sharded_df: DataFrame, output_path: str, rows_per_file: int = 100_000
) -> None:
    """Write `hilbert_shards` output as Parquet to the new directory `output_path`, one curve range per file."""
    file_index = F.expr(f"slot DIV {rows_per_file}")
    sorted_df = sharded_df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(output_path)


def hilbert_index(cell_cols: Sequence[str], bits: int) -> Column:
    """Return the Hilbert index of the point whose coordinates are the columns `cell_cols`, each `bits` bits wide."""
    n_dims = len(cell_cols)
    if not (1 <= n_dims <= MAX_DIMENSIONS and 1 <= bits <= min(62 // n_dims, 30)):
        raise ValueError(
            f"a curve takes 1 to {MAX_DIMENSIONS} dimensions of 1 to 30 bits, and 62 bits in all"
        )
    n_corners = 1 << n_dims
    transitions = f"array({', '.join(map(str, _build_transition_table(n_dims)))})"
    corner = " + ".join(
        f"CAST(bit_get({cell}, level) AS int) * {1 << axis}"
        for axis, cell in enumerate(cell_cols)
    )
    transition = f"{transitions}[walk.state * {n_corners} + {corner}]"
    merge_expr = f"named_struct('state', shiftright({transition}, {n_dims}), 'index', walk.index * {n_corners} + {transition} % {n_corners})"
    init_expr = "named_struct('state', 0, 'index', 0L)"
    return F.expr(
        f"aggregate(sequence({bits - 1}, 0, -1), {init_expr}, (walk, level) -> {merge_expr}, walk -> walk.index)"
    )


def _build_transition_table(n_dims: int) -> list[int]:
    """Build the Hilbert curve's state transition table (Hamilton, Compact Hilbert Indices, 2006).

    A state encodes the corner at which the curve enters a cube and the axis along which it crosses it. The value for
    a (state, sub-cube) pair is the next state times 2 ** n_dims, plus the sub-cube's rank in traversal order.
    """
    n_corners = 1 << n_dims

    def to_gray_code(number: int) -> int:
        return number ^ number >> 1

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> n_dims - shift) % n_corners

    transitions = [0] * (n_corners * n_dims * n_corners)
    for state in range(n_corners * n_dims):
        entry, axis = divmod(state, n_dims)
        for rank in range(n_corners):
            odd_rank = (rank - 1) | 1
            sub_entry, sub_axis = (
                (to_gray_code(odd_rank - 1), (odd_rank ^ odd_rank + 1).bit_length() - 1)
                if rank
                else (0, 0)
            )
            next_state = (entry ^ rotate_left(sub_entry, axis + 1)) * n_dims + (
                axis + sub_axis + 1
            ) % n_dims
            transitions[
                state * n_corners + (entry ^ rotate_left(to_gray_code(rank), axis + 1))
            ] = (next_state * n_corners + rank)
    return transitions


def _cells(rows: DataFrame, value: str, count: int, bits: int) -> DataFrame:
    """Map each distinct value to its quantile bucket, `cell`, using the midpoint rank of its rows."""
    ranked_df = running_totals(
        rows.groupBy(value).agg(F.count("*").alias("uses")), [value], up_to="uses"
    )
    cell_expr = f"CAST(2 * up_to - uses AS decimal(38, 0)) * {1 << bits} DIV {2 * max(count, 1)} AS cell"
    return prepare_join_side(
        ranked_df.selectExpr(value, cell_expr),
        f"64 + coalesce(octet_length(CAST({value} AS string)), 0)",
    )
