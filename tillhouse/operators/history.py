"""SCD Type 2 history: one row per version of a key, valid from `record_start_date` to `record_end_date`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import prepare_for_skew_join
from tillhouse.operators.merge import union_by_name, update_from


def build_initial_versions(source_df: DataFrame) -> DataFrame:
    """Build the history for an initial load, where each key has one row and no previous version to compare with."""
    return source_df.selectExpr(
        "*",
        "load_ts AS record_start_date",
        "CAST(NULL AS timestamp_ntz) AS record_end_date",
        "true AS is_active",
    )


def detect_new_versions(
    source_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    *active_versions: DataFrame,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the new versions in `source_df`, which must have at most one row per key and `load_ts`.

    A row starts a new version if any of `tracked_cols` differs (null-safe) from the key's previous row or, for its
    first row, from its row in `active_versions`. `carried` columns are passed through without being compared. Any
    number of loads is processed in one shuffle, with one row per key and load.
    """
    incoming = source_df.selectExpr(
        *keys, *tracked_cols, *carried, "load_ts AS record_start_date"
    )
    timeline = union_by_name(
        [
            incoming,
            *(
                versions.selectExpr(*keys, *tracked_cols)
                for versions in active_versions
            ),
        ]
    )
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("record_start_date"))
    tracked_values = F.struct(*tracked_cols)
    return (
        timeline.withColumn(
            "_repeats", F.lag(tracked_values).over(window).eqNullSafe(tracked_values)
        )
        .filter("record_start_date IS NOT NULL AND NOT _repeats")
        .withColumn("record_end_date", F.lead("record_start_date").over(window))
        .withColumn("is_active", F.expr("record_end_date IS NULL"))
        .drop("_repeats")
    )


def merge_history(
    history: DataFrame, new_versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge the output of `detect_new_versions` into `history`. A key's first new version closes its active one.

    Other keys' versions stay active, and closed versions pass through without a shuffle.
    """
    end_dates = new_versions.groupBy(*keys).agg(
        F.expr("min(record_start_date) AS record_end_date"),
        F.expr("false AS is_active"),
    )
    updated_versions = update_from(
        history.filter("is_active"), end_dates, keys, ["record_end_date", "is_active"]
    )
    return union_by_name(
        [history.filter("NOT is_active"), updated_versions, new_versions]
    ).selectExpr(*history.columns)


def version_as_of(
    rows: DataFrame, history: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Add `value_col` from the version of each row's key that was valid at `time_col`, or null if there was none."""
    versions = history.selectExpr(
        f"{key_col} AS _key",
        "record_start_date AS _from",
        "record_end_date AS _until",
        value_col,
    )
    join_condition = f"{key_col} = _key AND (_from IS NULL OR _from <= {time_col}) AND (_until IS NULL OR {time_col} < _until)"
    return rows.join(versions, F.expr(join_condition), "left").drop(
        "_key", "_from", "_until"
    )


def value_as_of(
    rows: DataFrame, changes: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Add `value_col` for each row's key as of `time_col`, or null if the key had no value yet.

    `changes` has at most one row per key and `valid_from`, where null means no lower bound. Consecutive
    duplicate values are dropped, so each row is compared only with its key's actual changes.
    """
    window = Window.partitionBy(key_col).orderBy(F.asc_nulls_first("valid_from"))
    periods = (
        changes.withColumn(
            "_repeats", F.lag(value_col).over(window).eqNullSafe(F.col(value_col))
        )
        .filter("NOT _repeats")
        .withColumn("record_end_date", F.lead("valid_from").over(window))
        .withColumnRenamed("valid_from", "record_start_date")
    )
    return version_as_of(
        rows, prepare_for_skew_join(periods), key_col, time_col, value_col
    )
