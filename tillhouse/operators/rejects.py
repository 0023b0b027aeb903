"""Flag and quarantine invalid rows instead of dropping them.

Rows being validated carry a `reason` column, which is null until a check fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECTION_TYPE = (
    "struct<source: string, load_ts: timestamp_ntz, reason: string, "
    "row_id: bigint, file_name: string, line_no: int, record: string>"
)
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def reject_when(rows: DataFrame, **conditions: str) -> DataFrame:
    """Set `reason` to the name of the first matching SQL condition, unless the row is already rejected."""
    existing_reason = "reason" if "reason" in rows.columns else "NULL"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in conditions.items()
    )
    return rows.withColumn(
        "reason", F.expr(f"coalesce({existing_reason}, CASE {when_clauses} END)")
    )


def accepted_rows(rows: DataFrame) -> DataFrame:
    """Return the valid rows, dropping the metadata columns used only to trace rejected rows."""
    return rows.filter("reason IS NULL").drop(
        "reason", "file_name", "line_no", "raw_line"
    )


def with_rejection(
    rows: DataFrame, source: Column | str, record_columns: Sequence[str] = ()
) -> DataFrame:
    """Add a `rejection` column holding the quarantine entry for rejected rows and null for valid ones.

    `source` names the feed or table that the rows came from. The entry stores `raw_line` if that column
    exists, and otherwise `record_columns` serialized as JSON.
    """
    columns = rows.columns
    metadata = [
        name if name in columns else "NULL"
        for name in ("load_ts", "reason", "row_id", "file_name", "line_no")
    ]
    payload = (
        F.col("raw_line")
        if "raw_line" in columns
        else F.to_json(F.struct(*record_columns), _JSON_OPTIONS)
    )
    entry = F.struct(F.lit(source), *map(F.expr, metadata), payload).cast(
        REJECTION_TYPE
    )
    return rows.withColumn("rejection", F.when(F.expr("reason IS NOT NULL"), entry))


def quarantine_entries(
    rows: DataFrame, source: str, record_columns: Sequence[str]
) -> DataFrame:
    """Return a quarantine entry for each rejected row."""
    return with_rejection(
        rows.filter("reason IS NOT NULL"), source, record_columns
    ).select("rejection")


def parse_record(json_column: str, schema: str) -> Column:
    """Parse the JSON record of a quarantine entry into a struct."""
    return F.from_json(json_column, schema, _JSON_OPTIONS)
