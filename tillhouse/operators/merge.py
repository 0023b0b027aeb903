"""Operators for merging a batch into a table. Each returns a new DataFrame; nothing is modified in place.

`source` must be unique on the merge keys, except in `keep_earliest_load`. Use `operators.dedupe` to deduplicate it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import absent_from, lookup, semi_join


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def update_from(
    target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `target` with `columns` overwritten by the values of matching `source` rows, including nulls."""
    joined_df = lookup(target, source, keys, f"struct({', '.join(columns)}) AS _new")
    return joined_df.selectExpr(
        *(
            (
                f"IF(_new IS NULL, {name}, _new.{name}) AS {name}"
                if name in columns
                else name
            )
            for name in target.columns
        )
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    on_insert: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Update `columns` of matched rows and insert unmatched source rows. Unmatched target rows are kept.

    `on_insert` transforms the inserted rows, usually to assign their ids.
    """
    inserts_df = on_insert(absent_from(source, target, keys))
    return union_by_name(
        [update_from(target, source, keys, columns), inserts_df]
    ).selectExpr(*target.columns)


def upsert_if_changed(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Upsert whole source rows, updating an existing row only if one of `compare_columns` differs.

    Adds an `action` column: 'inserted', 'updated' or 'unchanged'.
    """
    value_columns = [column for column in source.columns if column not in keys]
    all_equal = " AND ".join(
        f"old.{column} <=> new.{column}" for column in compare_columns
    )
    action = f"CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL OR ({all_equal}) THEN 'unchanged' ELSE 'updated' END"
    return (
        _join_old_and_new(target, source, keys, value_columns)
        .withColumn("action", F.expr(action))
        .withColumn("kept", F.expr("IF(action = 'unchanged', old, new)"))
        .select(*keys, "action", "kept.*")
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, keys: Sequence[str], compare_columns: Sequence[str]
) -> DataFrame:
    """Return the changes from snapshot `old` to snapshot `new`, one row per changed key.

    `action` is 'insert', 'update' or 'delete', `changed_columns` lists the columns an update changes, and the
    structs `old` and `new` hold each side's compared columns, or null if that side lacks the key.
    """
    diff_exprs = ", ".join(
        f"IF(old.{column} <=> new.{column}, NULL, '{column}')"
        for column in compare_columns
    )
    return (
        _join_old_and_new(old, new, keys, compare_columns)
        .filter("NOT old <=> new")
        .withColumn(
            "action",
            F.expr("IF(old IS NULL, 'insert', IF(new IS NULL, 'delete', 'update'))"),
        )
        .withColumn(
            "changed_columns",
            F.expr(
                f"IF(action = 'update', array_compact(array({diff_exprs})), array())"
            ),
        )
    )


def keep_earliest_load(
    source: DataFrame, keys: Sequence[str], nulls_equal: bool = False
) -> DataFrame:
    """Return all rows with the earliest `load_ts` for each key, including duplicates."""
    earliest_df = source.groupBy(*keys).agg(F.min("load_ts").alias("load_ts"))
    return semi_join(source, earliest_df, [*keys, "load_ts"], nulls_equal)


def _join_old_and_new(
    old: DataFrame, new: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    struct_expr = f"struct({', '.join(value_columns)})"
    return old.selectExpr(*keys, f"{struct_expr} AS old").join(
        new.selectExpr(*keys, f"{struct_expr} AS new"), list(keys), "full"
    )
