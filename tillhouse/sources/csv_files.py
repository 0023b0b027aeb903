"""CSV readers and writers for incoming deliveries and outgoing exports.

Delivered files are stored at `<directory>/<feed>/<delivery>/<name>.csv`, where `<delivery>` is the
arrival timestamp, e.g. `2025-11-01T020000`.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.model.spec import Table
from tillhouse.operators.lookup import lookup
from tillhouse.operators.merge import union_by_name
from tillhouse.operators.ranking import running_totals
from tillhouse.session import checkpoint
from tillhouse.sources.files import Entry, FileSystem

DELIVERY_FOLDER_FORMAT = "yyyy-MM-dd'T'HHmmss"

# Escape quotes by doubling instead of with backslashes, and preserve whitespace. Setting LF as the only line separator
# keeps carriage returns inside quoted fields from being rewritten.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(rows: DataFrame, directory: str) -> None:
    """Write one CSV file per partition to a new directory. Nulls become empty fields; empty strings are quoted."""
    rows.write.options(**CSV_OPTIONS).csv(directory)


def read_csv(spark: SparkSession, directory: str, table: Table) -> DataFrame:
    """Read `write_csv` output by column position, failing fast on a malformed value or wrong field count."""
    # Use a null marker that appears in no file, so only unquoted empty fields are read as null.
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine="true", nullValue=uuid.uuid4().hex
    )
    return checkpoint(reader.schema(table.schema).csv(directory, mode="FAILFAST"))


def list_files_by_delivery(
    fs: FileSystem, directory: str, feed: str
) -> dict[datetime, list[Entry]]:
    """List a feed's files by delivery timestamp. Raise ValueError for any unexpected entry in the feed directory."""
    files_by_delivery = {}
    for delivery in fs.entries(f"{directory}/{feed}"):
        entries = fs.entries(delivery.path) if delivery.is_folder else []
        if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d{6}", delivery.name) or any(
            entry.is_folder for entry in entries
        ):
            raise ValueError(
                f"{delivery.path} is not a folder of files with a name like 2025-11-01T020000"
            )
        files_by_delivery[datetime.strptime(delivery.name, "%Y-%m-%dT%H%M%S")] = entries
    return files_by_delivery


def list_files_by_feed(
    fs: FileSystem, directory: str, feeds: Collection[str]
) -> dict[str, list[Entry]]:
    """Group the CSV files directly in `directory` by feed, ignoring case and non-letters in file names.

    `OrderDetails.csv` and `order_details_02.csv` both match order_details. An unmatched CSV file raises ValueError.
    """
    feeds_by_normalized_name = {feed.replace("_", ""): feed for feed in feeds}
    files_by_feed = {}
    for entry in fs.entries(directory):
        stem, _, suffix = entry.name.lower().rpartition(".")
        if suffix == "csv":
            if (
                normalized_name := re.sub("[^a-z]", "", stem)
            ) not in feeds_by_normalized_name:
                raise ValueError(f"{entry.path} is not named after a feed")
            files_by_feed.setdefault(
                feeds_by_normalized_name[normalized_name], []
            ).append(entry)
    return files_by_feed


def read_lines(
    spark: SparkSession,
    files_by_feed: Mapping[str, Sequence[Entry]],
    load_ts: datetime | None = None,
) -> DataFrame:
    """Read each feed's files as `model.feeds.RAW_LINES` rows. Large files are split across tasks.

    If `load_ts` is omitted, it is parsed from each file's parent directory name.
    """
    dfs = []
    for feed, entries in files_by_feed.items():
        paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", entry.path) for entry in entries]
        dfs.append(
            _with_source_metadata(spark.read.text(paths, lineSep="\n"), feed, load_ts)
        )
    return add_line_numbers(union_by_name(dfs))


def read_raw_line_stream(spark: SparkSession, directory: str, feed: str) -> DataFrame:
    """Stream the lines of a feed's files as they arrive. Call `add_line_numbers` on each micro-batch."""
    return _with_source_metadata(
        spark.readStream.text(
            f"{directory}/{feed}", lineSep="\n", recursiveFileLookup=True
        ),
        feed,
    )


def add_line_numbers(rows: DataFrame) -> DataFrame:
    """Add `line_no` and a `row_id` ordered by delivery, file and line to rows read directly from files.

    Each file split is read in order, so only the splits need sorting, not the rows. Row positions
    are checkpointed before anything depends on them.
    """
    lines = checkpoint(rows.withColumn("_position", F.monotonically_increasing_id()))
    splits = lines.groupBy("file_name", "_piece").agg(
        F.min("_position").alias("_start"), F.count("*").alias("_size")
    )
    splits = running_totals(
        splits, ["file_name", "_piece"], _through="_size"
    ).selectExpr(
        "*",
        "sum(_size) OVER (PARTITION BY file_name ORDER BY _piece) AS _through_in_file",
    )
    offsets = [
        "_through - _size - _start + 1 AS _to_row_id",
        "_through_in_file - _size - _start + 1 AS _to_line_no",
    ]
    return lookup(lines, splits, ["file_name", "_piece"], *offsets).selectExpr(
        "_position + _to_row_id AS row_id",
        "CAST(_position + _to_line_no AS int) AS line_no",
        *rows.drop("_piece").columns,
    )


def _with_source_metadata(
    lines: DataFrame, feed: str, load_ts: datetime | None = None
) -> DataFrame:
    """Add the feed, file name, split offset and load timestamp. A malformed delivery directory name fails the job."""
    delivery_dir = F.element_at(F.split("_metadata.file_path", "/"), -2)
    delivery_ts = F.to_timestamp_ntz(delivery_dir, F.lit(DELIVERY_FOLDER_FORMAT))
    return lines.select(
        F.lit(feed).alias("feed"),
        F.substring_index("_metadata.file_path", "/", -1 if load_ts else -3).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("_piece"),
        F.col("value").alias("raw_line"),
        (timestamp_literal(load_ts) if load_ts else delivery_ts).alias("load_ts"),
    )
