"""Corpus tables, size-limited training samples and size-checked broadcast joins."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import checkpoint, checkpoint_with_aggregates

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}
BROADCAST_CONFIG_KEY = "spark.tillhouse.llm.broadcastBytes"

# The text hash distinguishes rows with null or duplicate IDs without carrying the full text through a join.
TEXT_HASH_EXPR = "xxhash64(text) AS text_hash"
DOCUMENT_KEY = ("doc_id", "text_hash")


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{corpus_dir.rstrip('/')}/{table_name}.parquet"
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of bytes an operator may broadcast."""
    return int(spark.conf.get(BROADCAST_CONFIG_KEY, str(64 << 20)))


def prepare_join_side(rows: DataFrame, row_bytes_expr: str = "64") -> DataFrame:
    """Checkpoint `rows` and add a broadcast hint if the SQL `row_bytes_expr` sums to at most the broadcast limit.

    Larger tables fall back to a shuffle join, with the same result.
    """
    checkpointed_df, size_stats = checkpoint_with_aggregates(
        rows, total=f"coalesce(sum({row_bytes_expr}), 0)"
    )
    return (
        F.broadcast(checkpointed_df)
        if size_stats["total"] <= broadcast_limit(rows.sparkSession)
        else checkpointed_df
    )


def wrap_rows_in_struct(rows: DataFrame, *expressions: str) -> DataFrame:
    """Nest all columns in a `row` struct to avoid name collisions, and add the SQL `expressions` as helper columns."""
    return rows.selectExpr("struct(*) AS row", *expressions)


def sample_by_hash(ids_df: DataFrame, count: int, seed: int = 0) -> DataFrame:
    """Sample up to `count` rows by a hash of `doc_id`, so the result does not depend on partitioning."""
    non_null_df = ids_df.filter("doc_id IS NOT NULL")
    return non_null_df.orderBy(
        F.xxhash64("doc_id", F.lit(seed)), *ids_df.columns
    ).limit(count)


def collect_sample(
    docs: DataFrame, ids_df: DataFrame, max_bytes: int, max_text_bytes: int
) -> pa.Table:
    """Collect the rows from `sample_by_hash`, joined to their full document `text`, in a deterministic order.

    Texts larger than `max_text_bytes` are excluded, and the sample is truncated to at most `max_bytes` of text.
    """
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text").filter(
        F.octet_length("text") <= max_text_bytes
    )
    joined_df = (
        texts.join(F.broadcast(ids_df), "doc_id")
        .groupBy(*ids_df.columns)
        .agg(F.min("text").alias("text"))
    )
    sample = checkpoint(
        joined_df.withColumn("turn", F.xxhash64(F.lit("turn"), *ids_df.columns))
    )
    sizes = (
        sample.select("turn", F.octet_length("text").alias("bytes"))
        .toArrow()
        .sort_by("turn")
    )
    cutoff = int(
        np.searchsorted(np.cumsum(sizes["bytes"].to_numpy()), max_bytes, side="right")
    )
    if cutoff < len(sizes):
        sample = sample.filter(F.col("turn") < sizes["turn"][cutoff].as_py())
    return sample.toArrow().sort_by("turn").drop_columns("turn")
