"""Replay stored deliveries into a streaming source directory, one chunk at a time.

<root>/staged/<feed>/<delivery>/    pending chunks and the size of the delivery
<root>/landing/<feed>/<delivery>/   chunks visible to the stream
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_array_literal
from tillhouse.model.feeds import RAW_LINES, TYPED_FEEDS, delivery_table
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.files import FileSystem
from tillhouse.sources.tables import conform_to_schema
from tillhouse.streaming.batches import MAX_BATCH_BYTES, read_parquet_stream

ROWS_PER_FILE = 2_000_000


class LandingZone:
    """Incrementally stages a feed's deliveries under `root`. Previously staged deliveries are not read again.

    For a text feed, a chunk is one file. For a typed feed, it is a range of consecutive rows, or an entire delivery
    if `whole` is set. Raises ValueError if a delivery has changed since it was staged or, unless `any_order` is set,
    if a new delivery is older than a staged one.
    """

    def __init__(
        self,
        feeds: Feeds,
        feed: str,
        root: str,
        whole: bool = False,
        any_order: bool = False,
    ):
        self._feeds = feeds
        self._feed = feed
        self._whole = whole
        self._files = FileSystem(feeds.spark)
        self._table = delivery_table(feed) if feed in TYPED_FEEDS else RAW_LINES
        self._staged = f"{root}/staged/{feed}"
        self._landed = f"{root}/landing/{feed}"
        self._files.make_folder(self._landed)

        staged_names = [entry.name for entry in self._files.entries(self._staged)]
        new_deliveries = []
        for delivery, size in sorted(feeds.sizes(feed).items()):
            if _format_delivery_name(delivery) not in staged_names:
                new_deliveries.append(delivery)
            elif self._files.read_text(
                f"{self._staged}/{_format_delivery_name(delivery)}/_size"
            ) != str(size):
                raise ValueError(f"{feed} of {delivery} has changed since it was taken")
        if (
            new_deliveries
            and staged_names
            and not any_order
            and _format_delivery_name(new_deliveries[0]) < staged_names[-1]
        ):
            raise ValueError(
                f"{feed} of {new_deliveries[0]} is older than a delivery that has been taken"
            )
        if new_deliveries:
            self._stage(new_deliveries)

    def halves(self) -> tuple[list[str], list[str]]:
        """Return the pending chunks in order, split into two halves."""
        chunks = []
        for delivery in self._files.entries(self._staged):
            chunks += [
                f"{delivery.name}/{chunk.name}"
                for chunk in self._files.entries(delivery.path)
            ]
        return chunks[: (len(chunks) + 1) // 2], chunks[(len(chunks) + 1) // 2 :]

    def land(self, chunks: Sequence[str]) -> DataFrame:
        """Move `chunks` to the landing directory and return it as a stream. Spark orders files by modification time."""
        mtime_ms = 0
        for chunk in chunks:
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
            self._files.touch(f"{self._staged}/{chunk}", mtime_ms)
            self._files.make_folder(f"{self._landed}/{chunk.partition('/')[0]}")
            self._files.move(f"{self._staged}/{chunk}", f"{self._landed}/{chunk}")
        return read_parquet_stream(
            self._feeds.spark,
            self._landed,
            self._table,
            None if self._whole else MAX_BATCH_BYTES,
        )

    def landed_rows(self) -> DataFrame:
        return self._feeds.spark.read.schema(self._table.schema).parquet(
            self._landed, recursiveFileLookup=True
        )

    def _stage(self, deliveries: Sequence[datetime]) -> None:
        is_text = self._table is RAW_LINES
        rows = (self._feeds.raw_lines if is_text else self._feeds.unchecked)(
            self._feed, deliveries
        )
        delivery_index = F.array_position(
            timestamp_array_literal(deliveries), F.col("load_ts")
        )
        rows = (
            conform_to_schema(rows, self._table)
            .withColumn("delivery", delivery_index)
            .filter("delivery > 0")
        )
        if is_text or self._whole:
            chunk_id = F.xxhash64("file_name") if is_text else F.lit(0)
            writer = rows.withColumn("piece", chunk_id).write.partitionBy(
                "delivery", "piece"
            )
        else:
            sorted_rows = (
                rows.orderBy("delivery", "row_id") if "row_id" in rows.columns else rows
            )
            max_records_per_file = min(ROWS_PER_FILE, (rows.count() + 1) // 2)
            writer = sorted_rows.write.option(
                "maxRecordsPerFile", max_records_per_file
            ).partitionBy("delivery")
        temp_dir = f"{self._staged}/_draft-{uuid.uuid4().hex}"
        writer.parquet(temp_dir)
        for index, delivery in enumerate(deliveries, start=1):
            self._files.create_text(
                f"{temp_dir}/delivery={index}/_size",
                str(self._feeds.sizes(self._feed)[delivery]),
            )
            self._files.move(
                f"{temp_dir}/delivery={index}",
                f"{self._staged}/{_format_delivery_name(delivery)}",
            )


def _format_delivery_name(delivery: datetime) -> str:
    return delivery.isoformat(timespec="microseconds").replace(":", "")
