"""CSV staging and export jobs. Each run overwrites the staging tables and their quarantined records."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import split_fields, unquote
from tillhouse.model.feeds import ORDER_DETAILS_ARCHIVE, TEXT_FEEDS, delivery_table
from tillhouse.model.spec import TIMESTAMP, Field, Table, index_by_name
from tillhouse.operators.merge import union_by_name
from tillhouse.operators.rejects import reject_when, with_rejection
from tillhouse.session import resolve_output_dir, run_concurrently
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.feeds import Feeds, map_fields_to_columns, split_records
from tillhouse.sources.store import TableStore, overwrite

# Empty placeholder table used to quarantine lines from undeclared feeds.
UNKNOWN_FEEDS = "unknown_feeds"


def stage_csv_feeds(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse all text feeds into one staging table per feed, and quarantine malformed lines.

    `source` contains the raw lines as a table or as CSV files. Returns every record with its `fields` and its
    `problem`: 'quoting', 'unknown_feed', 'field_count' or null.
    """
    tables = [
        _define_staging_table(name, *map(Field, feed.columns))
        for name, feed in TEXT_FEEDS.items()
    ]
    store = TableStore(
        spark, target, index_by_name(*tables, _define_staging_table(UNKNOWN_FEEDS))
    )
    raw_lines = Feeds(spark, source).raw_lines()

    def stage_feed(name: str) -> None:
        if name in TEXT_FEEDS:
            records = map_fields_to_columns(
                raw_lines.filter(F.col("feed") == name), TEXT_FEEDS[name]
            )
        else:
            unknown_feed_records = split_records(
                raw_lines.filter(~F.col("feed").isin(*TEXT_FEEDS))
            )
            records = reject_when(
                unknown_feed_records, quoting="fields IS NULL", unknown_feed="true"
            )
        store.apply(
            name, overwrite(with_rejection(records, F.col("feed")), audit=False)
        )

    run_concurrently(spark, *(partial(stage_feed, name) for name in store.tables))
    staged = [
        store[name].selectExpr(
            "row_id", f"'{name}' AS feed", f"array({', '.join(feed.columns)}) AS fields"
        )
        for name, feed in TEXT_FEEDS.items()
    ]
    malformed = store.quarantine().select(
        "row_id",
        F.col("source").alias("feed"),
        F.transform(split_fields(F.col("record")), unquote).alias("fields"),
        F.col("reason").alias("problem"),
    )
    return union_by_name([*staged, malformed])


def stage_order_line_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the archived order-line files into a typed staging table.

    Records only need to be parseable; nulls, overlong strings and duplicates are kept. A single pass routes each
    record to either the table or the quarantine, so their row counts add up to the input count.
    """
    name = ORDER_DETAILS_ARCHIVE.name
    store = TableStore(
        spark,
        target,
        index_by_name(_define_staging_table(name, *ORDER_DETAILS_ARCHIVE.fields)),
    )
    return store.apply(
        name,
        overwrite(
            with_rejection(Feeds(spark, source).unchecked(name), name), audit=False
        ),
    )


def review_csv_round_trip(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the review feed to a new directory of CSV files and read it back.

    Multiline CSV files are not splittable, so at least one file per core is written to keep the read parallel.
    """
    table = delivery_table("reviews")
    reviews = Feeds(spark, source).unchecked("reviews").select(table.columns)
    min_partitions = max(spark.sparkContext.defaultParallelism, 2)
    export_dir = f"{resolve_output_dir(spark, target)}/reviews-{uuid.uuid4().hex}"
    write_csv(
        (
            reviews
            if reviews.rdd.getNumPartitions() > min_partitions
            else reviews.repartition(min_partitions)
        ),
        export_dir,
    )
    return read_csv(spark, export_dir, table)


def _define_staging_table(name: str, *fields: Field) -> Table:
    return Table(
        name, (Field("row_id", "bigint"), *fields, Field("load_ts", TIMESTAMP))
    )
