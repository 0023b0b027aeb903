"""Lookup, semi and anti joins for resolving business keys to ids and filtering rows by key.

Only `prefilter_by_keys` and `split_by_keys` force a broadcast. Elsewhere Spark broadcasts a side whose runtime size
is small, and otherwise shuffles and splits the skewed partitions of `rows`. It cannot split skewed partitions of
`table`, which should therefore be unique on the join key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Join keys: column names shared by both sides, or a mapping from left to right column names.
Keys = Sequence[str] | Mapping[str, str]

MAX_BROADCAST_KEYS = 2_000_000
# Prefiltering with broadcast keys is worthwhile if the table has at least this many bytes per key.
TABLE_BYTES_PER_KEY = 256

# Larger key sets are broadcast as a Bloom filter, which breaks even sooner but needs a small shuffle to build.
MAX_FILTERED_KEYS = 50_000_000
TABLE_BYTES_PER_FILTERED_KEY = 16
MIN_FILTERED_BYTES = 2**21
# Each key sets one bit in each 64-bit word of its block. This takes one byte per key, with about 3% false positives.
WORDS_PER_BLOCK, KEYS_PER_BLOCK = 4, 32


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    *value_exprs: str,
    nulls_equal: bool = False,
    known_since: str | None = None,
) -> DataFrame:
    """Left join `table` and add `value_exprs`, SQL expressions over the matching row. Unmatched rows get nulls.

    With `known_since`, a table row matches only rows whose `load_ts` is at or after the timestamp in that
    column. A null timestamp matches any `load_ts`.
    """
    return _join(rows, table, on, "left", nulls_equal, value_exprs, known_since)


def semi_join(
    rows: DataFrame, table: DataFrame, on: Keys, nulls_equal: bool = False
) -> DataFrame:
    """Return the rows whose join key exists in `table`."""
    return _join(rows, table, on, "left_semi", nulls_equal)


def absent_from(
    rows: DataFrame, table: DataFrame, on: Keys, nulls_equal: bool = False
) -> DataFrame:
    """Return the rows whose join key does not exist in `table`."""
    return _join(rows, table, on, "left_anti", nulls_equal)


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, on: Keys, count: int, nulls_equal: bool = False
) -> DataFrame:
    """Filter a large `table` to a superset of the records whose join key exists in `rows`.

    `count` is an upper bound on the row count of `rows`.

    Spark cannot broadcast the left side of a left or anti join, so it shuffles the whole table even to match a
    single row. To avoid that, small key sets are broadcast directly and larger ones as a Bloom filter, so the table
    is only scanned. The table is returned unfiltered if `rows` is of similar size or too large for a Bloom filter.
    """
    return _apply_key_filter(table, rows, on, count, nulls_equal, "left_semi")


def split_by_keys(
    table: DataFrame, rows: DataFrame, on: Keys, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `table` into the `prefilter_by_keys` result and the rest, which a merge can pass through unshuffled."""
    return prefilter_by_keys(table, rows, on, count), _apply_key_filter(
        table, rows, on, count, False, "left_anti"
    )


def prepare_for_skew_join(table: DataFrame) -> DataFrame:
    """Rebalance a table that was just grouped by the join key so that skew join optimization can apply.

    Spark would otherwise reuse the aggregation's partitioning, and it only splits skewed partitions when both
    sides come directly from a shuffle.
    """
    return table.hint("rebalance")


def _apply_key_filter(
    table: DataFrame, rows: DataFrame, on: Keys, count: int, nulls_equal: bool, how: str
) -> DataFrame:
    table_bytes = int(str(table._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    if count <= min(MAX_BROADCAST_KEYS, table_bytes // TABLE_BYTES_PER_KEY):
        return _join(table, F.broadcast(rows), on, how, nulls_equal)
    key_map = _to_key_mapping(on)
    use_bloom = count <= MAX_FILTERED_KEYS and table_bytes >= max(
        MIN_FILTERED_BYTES, count * TABLE_BYTES_PER_FILTERED_KEY
    )
    # Key types must match, because equal values of different types hash differently.
    if not use_bloom or any(
        table.schema[left].dataType != rows.schema[right].dataType
        for left, right in key_map.items()
    ):
        return table if how == "left_semi" else table.limit(0)

    num_blocks = count // KEYS_PER_BLOCK + 1
    block_expr, masks = _bloom_filter_bits(list(key_map.values()), num_blocks)
    word_aggs = (F.expr(f"bit_or({mask}) AS _word_{n}") for n, mask in enumerate(masks))
    bloom_df = rows.groupBy(F.expr(block_expr).alias("_block")).agg(*word_aggs)
    block_expr, masks = _bloom_filter_bits(list(key_map), num_blocks)
    all_bits_set = " AND ".join(
        f"(_word_{n} & {mask}) <> 0" for n, mask in enumerate(masks)
    )
    return table.join(
        F.broadcast(bloom_df), F.expr(f"{block_expr} = _block AND {all_bits_set}"), how
    )


def _bloom_filter_bits(
    key_columns: Sequence[str], num_blocks: int
) -> tuple[str, list[str]]:
    """Return SQL expressions for a key's Bloom filter block index and its bit mask in each word of that block."""
    hash_expr = f"xxhash64({', '.join(key_columns)})"
    masks = [
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * n}) & 63))"
        for n in range(WORDS_PER_BLOCK)
    ]
    return f"pmod(shiftright({hash_expr}, {6 * WORDS_PER_BLOCK}), {num_blocks})", masks


def _to_key_mapping(on: Keys) -> Mapping[str, str]:
    return on if isinstance(on, Mapping) else {column: column for column in on}


def _join(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str,
    nulls_equal: bool,
    value_exprs: Sequence[str] = (),
    known_since: str | None = None,
) -> DataFrame:
    key_map = _to_key_mapping(on)
    temp_columns = {f"_key_{left}": right for left, right in key_map.items()}
    conditions = [
        f"{left} {'<=>' if nulls_equal else '='} _key_{left}" for left in key_map
    ]
    if known_since:
        temp_columns["_since"] = known_since
        conditions.append("(_since IS NULL OR _since <= load_ts)")
    right_df = table.selectExpr(
        *(f"{column} AS {alias}" for alias, column in temp_columns.items()),
        *value_exprs,
    )
    return rows.join(right_df, F.expr(" AND ".join(conditions)), how).drop(
        *temp_columns
    )
