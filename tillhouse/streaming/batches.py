"""Apply micro-batches to published tables with exactly-once semantics.

Most of these jobs must retain every key indefinitely, since a duplicate can arrive at any time. That state lives in
Parquet tables, which scale with the cluster's storage, and each batch reads only the partitions it touches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.operational import ORDER_MONTH
from tillhouse.model.spec import TIMESTAMP, Table
from tillhouse.operators.lookup import absent_from, prefilter_by_keys
from tillhouse.operators.merge import union_by_name
from tillhouse.session import checkpoint_with_aggregates
from tillhouse.sources.store import Change, TableStore, overwrite

# Keyword arguments for `DataStreamWriter.trigger`. The default processes all available data and then stops; pass
# something like {"processingTime": "1 minute"} to keep a job running.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Compact a table once batches have appended more than this many parts.
MAX_PARTS = 100
MAX_BATCH_BYTES = 16 << 30


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    max_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Recursively read the Parquet files under `folder` as a stream with the table's schema.

    Each batch reads the oldest files up to `max_bytes`, and always at least one. None reads all available files.
    """
    rate_limit_options = {} if max_bytes is None else {"maxBytesPerTrigger": max_bytes}
    return (
        spark.readStream.schema(table.schema)
        .options(**rate_limit_options)
        .parquet(folder, recursiveFileLookup=True)
    )


def start_foreach_batch(
    stream: DataFrame,
    store: TableStore,
    trigger: Trigger,
    **change_builders: Callable[[DataFrame, int], Change],
) -> StreamingQuery:
    """Start a query that applies each named table's `build_change(batch, batch_id)`, in order, for every batch.

    The batch ID is committed together with each table, so when Spark retries a batch after a failure, tables
    that already committed it are skipped. The query's checkpoint is stored alongside the tables.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        for table, build_change in change_builders.items():
            if store.version(table).progress.get("batch", -1) < batch_id:
                store.apply(
                    table,
                    build_change(batch, batch_id),
                    {"batch": batch_id},
                    load=f"batch {batch_id}",
                )
            if len(store.version(table).parts) > MAX_PARTS:
                store.compact(table)

    writer = stream.writeStream.foreachBatch(apply_batch).trigger(**trigger)
    return writer.start(checkpointLocation=f"{store.root}/_progress")


class MicroBatch:
    """A batch's deduplicated `rows`, each with a `created_at`, prepared for joins against much larger tables."""

    def __init__(self, rows: DataFrame):
        self.rows, self._extent = checkpoint_with_aggregates(
            rows,
            rows="count(*)",
            months=f"collect_set({ORDER_MONTH})",
            period="CAST(array(min(created_at), max(created_at)) AS array<string>)",
        )

    def at_same_times(self, table: DataFrame) -> DataFrame:
        """Return a superset of the `table` rows that match the batch on `created_at`, scanning only its time range."""
        min_ts, max_ts = (F.lit(ts).cast(TIMESTAMP) for ts in self._extent["period"])
        return self.narrow(
            table.filter(F.col("created_at").between(min_ts, max_ts)), ["created_at"]
        )

    def narrow(self, table: DataFrame, keys: Sequence[str]) -> DataFrame:
        return prefilter_by_keys(table, self.rows, keys, self._extent["rows"])

    def unseen(
        self, store: TableStore, state_table: str, keys: Sequence[str]
    ) -> DataFrame:
        """Return the rows whose key is not in `state_table`, reading only the batch's ORDER_MONTH partitions."""
        return absent_from(
            self.rows,
            self.narrow(store.read(state_table, self._extent["months"]), keys),
            keys,
        )


def read_appended_rows(store: TableStore, name: str, batch_id: int) -> DataFrame:
    """Return the rows appended by the latest batch. They are all in the table's newest part, so only that is read."""
    parts = store.version(name).parts
    return store.read(name, after=parts[-2] if len(parts) > 1 else None).filter(
        F.col("batch_id") == batch_id
    )


def increment_totals(
    store: TableStore, name: str, increments: DataFrame, keys: Sequence[str]
) -> Change:
    """Add `increments` to every table column not in `keys`. A missing increment counts as 0.

    Only the affected partitions are read and rewritten.
    """
    table = store.tables[name]
    sum_exprs = [
        F.expr(f"coalesce(sum({column}), 0) AS {column}")
        for column in table.columns
        if column not in keys
    ]
    batch_totals, batch_stats = checkpoint_with_aggregates(
        increments.groupBy(*keys).agg(*sum_exprs),
        sections=f"collect_set({table.section})",
    )
    totals = (
        union_by_name([store.read(name, batch_stats["sections"]), batch_totals])
        .groupBy(*keys)
        .agg(*sum_exprs)
    )
    return overwrite(totals, audit=False, sections=batch_stats["sections"])
