"""Read input feeds from Parquet tables or CSV files as typed, validated DataFrames."""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import parse_as, split_fields, unquote
from tillhouse.functions.dates import timestamp_literal, timestamp_sql
from tillhouse.model.feeds import (
    FEEDS,
    INITIAL_LOAD_LINES,
    RAW_LINES,
    TEXT_FEEDS,
    delivery_table,
)
from tillhouse.model.spec import Table
from tillhouse.operators.constraints import row_checks
from tillhouse.operators.merge import union_by_name
from tillhouse.operators.rejects import reject_when, quarantine_entries
from tillhouse.session import checkpoint
from tillhouse.sources.csv_files import (
    list_files_by_delivery,
    list_files_by_feed,
    read_lines,
)
from tillhouse.sources.csv_records import merge_multiline_records
from tillhouse.sources.files import Entry, FileSystem
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.tables import create_empty_df, read_table, table_path


def split_records(lines: DataFrame) -> DataFrame:
    """Drop headers and split each line into `fields`, keeping quotes. `fields` is null if the quoting is invalid."""
    return _with_columns_no_pushdown(
        lines.filter("line_no <> 1"), fields=split_fields(F.col("raw_line"))
    )


def map_fields_to_columns(lines: DataFrame, feed: Table) -> DataFrame:
    """Map CSV fields to the feed's columns by position, as strings. Malformed lines get a rejection `reason`."""
    records = reject_when(
        split_records(lines),
        quoting="fields IS NULL",
        field_count=f"size(fields) <> {len(feed.fields)}",
    )
    string_columns = {
        name: unquote(F.get("fields", position))
        for position, name in enumerate(feed.columns)
    }
    return records.withColumns(string_columns).drop("fields")


def parse_records(lines: DataFrame, feed: Table) -> DataFrame:
    """Parse a feed's raw lines into typed records, setting `reason` on lines that fail to parse."""
    return _cast_columns(map_fields_to_columns(lines, feed).drop("feed"), feed)


def validate(rows: DataFrame, feed: Table) -> DataFrame:
    """Validate rows against the feed's constraints, setting `reason` to the first failed check."""
    return reject_when(
        rows, **{check.name: check.fails for check in row_checks(feed.fields)}
    )


def build_quarantine_records(rows: DataFrame, feed_name: str) -> DataFrame:
    """Build quarantine records for the feed's rows that have a rejection reason."""
    return quarantine_entries(rows, feed_name, FEEDS[feed_name].columns)


def _cast_columns(records: DataFrame, feed: Table) -> DataFrame:
    """Cast string columns to the feed's declared types, setting `reason` if a value cannot be parsed."""
    typed_columns = {
        field.name: parse_as(F.col(field.name), field.type) for field in feed.fields
    }
    parse_errors = [
        F.when(
            F.col(field.name).isNotNull() & typed_columns[field.name].isNull(),
            f"unreadable:{field.name}",
        )
        for field in feed.fields
        if field.type != "string"
    ]
    return _with_columns_no_pushdown(
        records, **typed_columns, reason=F.coalesce("reason", *parse_errors)
    )


def _with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, using a single-row generator to block predicate pushdown.

    The optimizer would otherwise inline the regular expressions into every filter that uses their result.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(
        *passthrough_columns,
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


class Feeds:
    """Reader for the feeds and the `snapshot` in `folder`.

    A typed feed is read from `feed_<name>.parquet` and a text feed from `feed_csv.parquet`. If that table is
    missing, the reader falls back to CSV files (see `sources.csv_files`). A feed with neither is empty. File
    listings are cached, and only files for the requested deliveries are opened.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.snapshot: Snapshot | None = Snapshot(spark, folder)
        self._files = FileSystem(spark)
        if not self._files.exists(folder):
            raise FileNotFoundError(folder)
        self._known: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, threading.Lock] = {}
        self._sizes: dict[str, dict[datetime, int]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.checked(name)

    def checked(
        self, name: str, deliveries: Sequence[datetime] | None = None
    ) -> DataFrame:
        """Return a feed's rows with `load_ts`, covering at least `deliveries`. Invalid rows have a `reason`."""
        cache_key = ("checked", name, deliveries and tuple(deliveries))
        return self._once(
            cache_key, lambda: validate(self.unchecked(name, deliveries), FEEDS[name])
        )

    def unchecked(
        self, name: str, deliveries: Sequence[datetime] | None = None
    ) -> DataFrame:
        """Like `checked`, but without constraint validation. Only CSV parse failures have a `reason`."""
        if self._table(name) is None:
            return self._file_records(name, deliveries)
        return (
            parse_records(self.raw_lines(name), FEEDS[name])
            if name in TEXT_FEEDS
            else self._table(name)
        )

    def raw_lines(
        self, name: str | None = None, deliveries: Sequence[datetime] | None = None
    ) -> DataFrame:
        """Return the raw records, including headers, for one text feed or for all of them."""
        if (lines := self._stored(RAW_LINES)) is not None:
            return lines.filter(F.col("feed") == name) if name else lines
        return self._file_lines([name] if name else TEXT_FEEDS, deliveries)

    def deliveries(self, names: Collection[str] = FEEDS) -> list[datetime]:
        """Return the distinct delivery timestamps of the named feeds, oldest first."""
        if uncached_names := [name for name in names if name not in self._sizes]:
            self._sizes |= self._measure(uncached_names)
        return sorted({load_ts for name in names for load_ts in self._sizes[name]})

    def sizes(self, name: str) -> dict[datetime, int]:
        """Return a feed's size per delivery: row count for a table, or bytes (an upper bound on rows) for files."""
        self.deliveries([name])
        return self._sizes[name]

    def _measure(self, names: Sequence[str]) -> dict[str, dict[datetime, int]]:
        """Compute delivery sizes, collecting one row per feed and delivery to the driver."""
        sizes: dict[str, dict[datetime, int]] = {name: {} for name in names}
        delivery_dfs, text_feeds = [], []
        for name in names:
            if (table_df := self._table(name)) is None:
                bytes_by_delivery = {
                    load_ts: sum(file.size for file in files)
                    for load_ts, files in self._listed(name).items()
                }
                sizes[name] = {
                    load_ts: size for load_ts, size in bytes_by_delivery.items() if size
                }
            elif name in TEXT_FEEDS:
                text_feeds.append(name)
            else:
                delivery_dfs.append(table_df.selectExpr(f"'{name}' AS feed", "load_ts"))
        if text_feeds:
            delivery_dfs.append(
                self.raw_lines()
                .filter(F.col("feed").isin(text_feeds))
                .select("feed", "load_ts")
            )
        for name, load_ts, row_count in (
            union_by_name(delivery_dfs).groupBy("feed", "load_ts").count().collect()
            if delivery_dfs
            else []
        ):
            sizes[name][load_ts] = row_count
        return sizes

    def _file_records(
        self, name: str, deliveries: Sequence[datetime] | None
    ) -> DataFrame:
        records = parse_records(self._file_lines([name], deliveries), FEEDS[name])
        return (
            checkpoint(records)
            if any(
                _is_selected_delivery(load_ts, deliveries)
                for load_ts in self.sizes(name)
            )
            else records
        )

    def _file_lines(
        self, names: Collection[str], deliveries: Sequence[datetime] | None
    ) -> DataFrame:
        files_by_feed: dict[str, list[Entry]] = {}
        for name in names:
            for load_ts, files in self._listed(name).items():
                if files and _is_selected_delivery(load_ts, deliveries):
                    files_by_feed.setdefault(name, []).extend(files)
        return (
            merge_multiline_records(read_lines(self.spark, files_by_feed), FEEDS)
            if files_by_feed
            else create_empty_df(self.spark, RAW_LINES)
        )

    def _listed(self, name: str) -> dict[datetime, list[Entry]]:
        return self._once(
            ("files", name),
            lambda: list_files_by_delivery(self._files, self.folder, name),
        )

    def _table(self, name: str) -> DataFrame | None:
        return self._stored(RAW_LINES if name in TEXT_FEEDS else delivery_table(name))

    def _stored(self, table: Table) -> DataFrame | None:
        def read_if_exists() -> DataFrame | None:
            exists = self._files.exists(table_path(self.folder, table))
            return read_table(self.spark, self.folder, table) if exists else None

        return self._once(table.name, read_if_exists)

    def _once[T](self, key: Hashable, factory: Callable[[], T]) -> T:
        """Memoize `factory()` by key. Steps run concurrently, so a per-key lock prevents duplicate work."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._known:
                self._known[key] = factory()
            return self._known[key]


class FlatDelivery(Feeds):
    """Reader for a single delivery at `load_ts`, with no snapshot.

    Reads the top-level CSV files in `folder`, named after their feeds, or their raw lines from `opening_csv.parquet`.
    """

    def __init__(self, spark: SparkSession, folder: str, load_ts: datetime):
        super().__init__(spark, folder)
        self.snapshot, self._load_ts = None, load_ts
        self._flat = list_files_by_feed(self._files, self.folder, FEEDS)

    def _measure(self, names: Sequence[str]) -> dict[str, dict[datetime, int]]:
        if (lines := self._stored(INITIAL_LOAD_LINES)) is None:
            sizes = {
                name: sum(file.size for file in files)
                for name, files in self._flat.items()
            }
        else:
            sizes = dict(
                lines.filter(F.col("feed").isin(*names))
                .groupBy("feed")
                .count()
                .collect()
            )
        return {
            name: {self._load_ts: sizes[name]} if sizes.get(name) else {}
            for name in names
        }

    def _file_lines(
        self, names: Collection[str], deliveries: Sequence[datetime] | None
    ) -> DataFrame:
        return self._once("lines", self._all_lines).filter(F.col("feed").isin(*names))

    def _all_lines(self) -> DataFrame:
        if (lines := self._stored(INITIAL_LOAD_LINES)) is not None:
            return merge_multiline_records(
                lines.withColumn("load_ts", timestamp_literal(self._load_ts)), FEEDS
            )
        if self._flat:
            return merge_multiline_records(
                read_lines(self.spark, self._flat, self._load_ts), FEEDS
            )
        return create_empty_df(self.spark, RAW_LINES)

    def _stored(self, table: Table) -> DataFrame | None:
        return super()._stored(table) if table is INITIAL_LOAD_LINES else None


@dataclass(frozen=True)
class Batch:
    """Consecutive `deliveries` that are loaded together.

    `fallbacks` maps each lookup kind to the default member for orders with an unknown payment method or status.
    """

    feeds: Feeds
    deliveries: Sequence[datetime]
    fallbacks: Mapping[str, str | None] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.feeds.checked(name, self.deliveries).filter(self.condition)

    @property
    def condition(self) -> str:
        """SQL predicate that selects the rows in this batch."""
        return f"load_ts BETWEEN {timestamp_sql(self.deliveries[0])} AND {timestamp_sql(self.deliveries[-1])}"

    def size(self, name: str) -> int:
        """Return an upper bound on a feed's row count in this batch."""
        return sum(self.describe([name]).values())

    def describe(self, names: Collection[str]) -> dict[str, int]:
        """Return each named feed's size per delivery, used to detect later changes to the input."""
        return {
            f"{name} of {load_ts}": size
            for name in names
            for load_ts, size in self.feeds.sizes(name).items()
            if load_ts in self.deliveries
        }


def _is_selected_delivery(
    load_ts: datetime, deliveries: Sequence[datetime] | None
) -> bool:
    return deliveries is None or load_ts in deliveries
