"""Summarize the rows that a load rejected, by reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.feeds import FEEDS
from tillhouse.operators.merge import union_by_name
from tillhouse.plans.operational import STEPS, OperationalLoad


def quarantine_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count rejected rows per feed, delivery and reason, with the delivered row count and one example record.

    This report is intended for the feed's provider. Pending deliveries are loaded into `target` first.
    """
    load = OperationalLoad(
        spark,
        source,
        target,
        [step.name for step in STEPS if step.name in FEEDS],
        copy=False,
    )
    feed_names = sorted({feed for step in load.steps for feed in step.feeds})
    delivered_df = union_by_name(
        load.feeds[name].selectExpr(f"'{name}' AS feed", "load_ts")
        for name in feed_names
    )
    delivered_counts = delivered_df.groupBy("feed", "load_ts").agg(
        F.count("*").alias("delivered_rows")
    )
    return (
        load.run(catch_up=True)
        .quarantine()
        .groupBy(F.col("source").alias("feed"), "load_ts", "reason")
        .agg(F.count("*").alias("rejected_rows"), F.min("record").alias("example"))
        .join(delivered_counts, ["feed", "load_ts"], "left")
        .select(
            "feed", "load_ts", "reason", "rejected_rows", "delivered_rows", "example"
        )
    )
