"""Validate rows against their table spec. Parquet does not enforce constraints, so each is checked with a query."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model.spec import Field, Table
from tillhouse.operators.lookup import absent_from
from tillhouse.operators.merge import union_by_name


@dataclass(frozen=True)
class RowCheck:
    """A row-level check on one field, such as 'missing', 'too_long' or 'not_allowed'."""

    kind: str
    field: Field
    fails: str

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.field.name}"


def row_checks(fields: Sequence[Field]) -> list[RowCheck]:
    checks = []
    for field in fields:
        if field.required:
            checks.append(RowCheck("missing", field, f"{field.name} IS NULL"))
        if field.max_length is not None:
            checks.append(
                RowCheck(
                    "too_long", field, f"length({field.name}) > {field.max_length}"
                )
            )
        if field.rule:
            checks.append(RowCheck("not_allowed", field, f"NOT ({field.rule})"))
    return checks


def failed_checks(checks: Sequence[RowCheck]) -> Column:
    """Return an array column with the names of all checks that the row fails."""
    name_exprs = ", ".join(
        f"IF({check.fails}, '{check.name}', NULL)" for check in checks
    )
    return F.expr(f"array_compact(CAST(array({name_exprs}) AS array<string>))")


def filter_invalid_rows(rows: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return the rows that fail any check. Null and range predicates are pushed down to the Parquet scan."""
    return rows.filter(" OR ".join(f"({check.fails})" for check in checks) or "false")


def find_invalid_values(
    rows: DataFrame, fields: Sequence[Field], kind: str
) -> DataFrame:
    """Return one row for each input row and field that fails a check of the given `kind`.

    Adds `column_name`, the field's `max_length` and the `bad_value` as a string.
    """
    checks = [check for check in row_checks(fields) if check.kind == kind]
    result_structs = ", ".join(
        f"named_struct('fails', {check.fails}, 'column', '{check.field.name}', "
        f"'limit', {check.field.max_length or 'NULL'}, 'value', CAST({check.field.name} AS string))"
        for check in checks
    )
    result_type = "array<struct<_fails: boolean, column_name: string, max_length: int, bad_value: string>>"
    results = filter_invalid_rows(rows, checks).selectExpr(
        "*", f"inline(CAST(array({result_structs}) AS {result_type}))"
    )
    return results.filter("_fails").drop("_fails")


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate keys with their `row_count` and `variants`, the number of distinct `value_cols` combinations.

    Keys containing a null are never considered duplicates.
    """
    variants = (
        rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .groupBy(*keys, *value_cols)
        .count()
    )
    key_counts = variants.groupBy(*keys).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("variants")
    )
    return key_counts.filter("row_count > 1")


def find_orphan_rows(
    rows: DataFrame, foreign_key: str, parent_df: DataFrame, id_col: str
) -> DataFrame:
    """Return the rows whose `foreign_key` has no matching `id_col` in `parent_df`. Null foreign keys are ignored."""
    return absent_from(
        rows.filter(f"{foreign_key} IS NOT NULL"), parent_df, {foreign_key: id_col}
    )


def find_violations(
    table: Table,
    written: DataFrame,
    changed: DataFrame,
    parent_ids: Mapping[str, DataFrame],
    max_existing_id: int | None = None,
) -> DataFrame:
    """Return all constraint violations that block publishing `written`, as `check` and offending `value`.

    Keys must be unique across all of `written`. Values and foreign keys are checked only in `changed`, its
    inserted and updated rows, because older rows may have been imported with violations. `parent_ids` maps each
    foreign key column to its valid ids. When `written` is appended to existing rows, its ids must exceed
    `max_existing_id`, which guarantees uniqueness without reading those rows.

    Uniqueness and foreign key checks share one pre-aggregated shuffle: a value is in violation when its
    occurrence count (`claims`) exceeds its allowed count (`grants`).
    """
    row_violations = _find_row_violations(table, changed, max_existing_id)
    key_checks = _build_key_checks(table, written, changed, parent_ids)
    return (
        row_violations.unionByName(_find_key_violations(key_checks))
        if key_checks
        else row_violations
    )


def may_have_violations(
    table: Table,
    written: DataFrame,
    changed: DataFrame,
    parent_ids: Mapping[str, DataFrame],
    max_existing_id: int | None = None,
) -> bool:
    """Return True if there are violations. False positives occur only on a 64-bit hash collision between keys.

    Runs the same checks on the same rows as `find_violations`, but shuffles far less by not reporting the values.
    """
    row_violations = _find_row_violations(table, changed, max_existing_id)
    key_checks = _build_key_checks(table, written, changed, parent_ids)
    return (
        union_by_name([row_violations, _find_bitmap_violations(key_checks)])
        if key_checks
        else row_violations
    ).count() > 0


def _find_row_violations(
    table: Table, changed: DataFrame, max_existing_id: int | None
) -> DataFrame:
    checks = row_checks(table.fields)
    if max_existing_id is not None:
        checks.append(
            RowCheck("used_before", Field(table.id), f"{table.id} <= {max_existing_id}")
        )
    return filter_invalid_rows(changed, checks).select(
        F.explode(failed_checks(checks)).alias("check"),
        F.expr("to_json(struct(*)) AS value"),
    )


def _build_key_checks(
    table: Table,
    written: DataFrame,
    changed: DataFrame,
    parent_ids: Mapping[str, DataFrame],
) -> dict[str, list[_KeyCheckInput]]:
    key_checks = {}
    for key in filter(None, [[table.id] if table.id else [], table.key]):
        key_checks[f"repeated:{','.join(key)}"] = _uniqueness_check(
            written.selectExpr(*key)
        )
    for field in table.fields:
        if field.refers_to:
            foreign_keys = changed.filter(f"{field.name} IS NOT NULL").selectExpr(
                field.name
            )
            key_checks[f"dangling:{field.name}"] = _foreign_key_check(
                foreign_keys, parent_ids[field.name]
            )
    if table.history_of:
        active_keys = written.filter("is_active").selectExpr(table.history_of)
        key_checks["several_open_versions"] = _uniqueness_check(active_keys)
        key_checks["no_open_version"] = _foreign_key_check(
            written.filter("NOT is_active").selectExpr(table.history_of), active_keys
        )
    return key_checks


# (key values, occurrences counted per row, occurrences allowed for the row's value)
_KeyCheckInput = tuple[DataFrame, int, int]


def _uniqueness_check(keys_df: DataFrame) -> list[_KeyCheckInput]:
    return [(keys_df, 1, 1)]


def _foreign_key_check(
    foreign_keys: DataFrame, parent_keys: DataFrame
) -> list[_KeyCheckInput]:
    return [(foreign_keys, 1, 0), (parent_keys, 0, 2**63 - 1)]


def _find_key_violations(key_checks: Mapping[str, list[_KeyCheckInput]]) -> DataFrame:
    check_rows = union_by_name(
        keys_df.selectExpr(
            f"{check_index} AS ledger",
            *_normalize_key_columns(keys_df),
            f"{occurrences} AS claims",
            f"{max_allowed}L AS grants",
        )
        for check_index, check_inputs in enumerate(key_checks.values())
        for keys_df, occurrences, max_allowed in check_inputs
    )
    results = check_rows.groupBy("ledger", "id", "other_id", "text").agg(
        F.expr("sum(claims) > max(grants) AS overdrawn")
    )
    check_names = ", ".join(f"'{name}'" for name in key_checks)
    return results.filter("overdrawn").selectExpr(
        f"array({check_names})[ledger] AS check",
        "concat_ws(' ', id, other_id, text) AS value",
    )


def _find_bitmap_violations(
    key_checks: Mapping[str, list[_KeyCheckInput]],
) -> DataFrame:
    """Like `_find_key_violations`, but pack 64 consecutive ids into one bitmap word per row."""
    check_rows = union_by_name(
        _encode_as_bitmap(check_index, *check_input)
        for check_index, check_inputs in enumerate(key_checks.values())
        for check_input in check_inputs
    )
    violation_expr = "sum(once) > bit_count(bit_or(granted)) OR (bit_or(claimed) & ~bit_or(granted)) <> 0 AS suspect"
    return (
        check_rows.groupBy("ledger", "word", "other_id", "text")
        .agg(F.expr(violation_expr))
        .filter("suspect")
    )


def _encode_as_bitmap(
    check_index: int, keys_df: DataFrame, occurrences: int, max_allowed: int
) -> DataFrame:
    normalized_keys = keys_df.selectExpr(*_normalize_key_columns(keys_df))
    is_uniqueness_check = occurrences == max_allowed
    if is_uniqueness_check and any(dtype != "bigint" for _, dtype in keys_df.dtypes):
        # Equal keys hash equally, so no duplicate is missed. For foreign keys, a collision could mask an orphan.
        hash_expr = "xxhash64(id, other_id, text) AS other_id"
        normalized_keys = normalized_keys.selectExpr(
            "bigint(NULL) AS id", hash_expr, "string(NULL) AS text"
        )
    bit_mask = "shiftleft(1L, int(coalesce(id, 0) & 63))"
    return normalized_keys.selectExpr(
        *(
            f"{check_index} AS ledger",
            "shiftright(id, 6) AS word",
            "other_id",
            "text",
            f"{int(is_uniqueness_check)} AS once",
        ),
        f"{'0L' if max_allowed else bit_mask} AS claimed",
        f"{bit_mask if max_allowed else '0L'} AS granted",
    )


def _normalize_key_columns(keys_df: DataFrame) -> list[str]:
    """Return expressions that map any key to two bigint id columns (the common case) and one string for the rest."""
    id_cols = [name for name, dtype in keys_df.dtypes if dtype == "bigint"][:2]
    string_exprs = [
        f"CAST({name} AS string)" for name in keys_df.columns if name not in id_cols
    ]
    if len(string_exprs) > 1:
        # Length prefixes keep keys distinct even when their values contain the separator.
        string_exprs = [
            f"coalesce(concat(length({text_expr}), ':', {text_expr}), 'null')"
            for text_expr in string_exprs
        ]
    id_expr, other_id_expr, *_ = *id_cols, "bigint(NULL)", "bigint(NULL)"
    text_expr = (
        f"concat_ws(' ', {', '.join(string_exprs)})" if string_exprs else "string(NULL)"
    )
    return [f"{id_expr} AS id", f"{other_id_expr} AS other_id", f"{text_expr} AS text"]
