"""Stream-stream join of order lines with orders, where either side may arrive first.

Event time is the delivery time. Spark evicts a buffered row from state once the watermark has advanced too far
for a match, and emits unmatched lines at that point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.spec import TIMESTAMP, plain_table
from tillhouse.operators.lookup import absent_from, prepare_for_skew_join
from tillhouse.session import apply_default_settings
from tillhouse.sources.files import FileSystem
from tillhouse.sources.store import save_table
from tillhouse.sources.tables import conform_to_schema
from tillhouse.streaming.batches import AVAILABLE_NOW, Trigger

MATCH_WINDOW_DAYS = 35
NUM_SALT_BUCKETS = 4

MATCHES = plain_table(
    "line_matches",
    email="string",
    created_at=TIMESTAMP,
    sku="string",
    quantity="int",
    line_load_ts=TIMESTAMP,
    order_row_id="bigint",
    order_load_ts=TIMESTAMP,
)


def start_line_match(
    lines: DataFrame,
    orders: DataFrame,
    target: str,
    trigger: Trigger = AVAILABLE_NOW,
    salts: int = NUM_SALT_BUCKETS,
) -> StreamingQuery:
    """Left join each line to every matching order row delivered within `MATCH_WINDOW_DAYS`, and append the results.

    Both inputs are file streams in delivery order. Spark cannot split a skewed key in a streaming join, so each line
    is salted into one of `salts` buckets by its file position, and each order row is replicated to all of them.
    `salts` must not change for the lifetime of the query's state.
    """
    _validate_salt_count(
        FileSystem(apply_default_settings(lines.sparkSession)), target, salts
    )
    salted_lines = lines.withColumn(
        "salt",
        F.expr(f"pmod(xxhash64(_metadata.file_name, _metadata.row_index), {salts})"),
    )
    replicated_orders = _with_delivery_watermark(orders, "order_time").selectExpr(
        "email AS order_email",
        "created_at AS order_created_at",
        "row_id AS order_row_id",
        "load_ts AS order_load_ts",
        "order_time",
        f"explode(sequence(0L, {salts - 1})) AS order_salt",
    )
    # The inequalities bound the state, with padding for daylight saving. The exact limit is written as an equality,
    # because Spark tries to derive a state watermark from every inequality and logs an error when it cannot.
    match_interval = f"INTERVAL {MATCH_WINDOW_DAYS} DAYS"
    state_interval = f"INTERVAL {MATCH_WINDOW_DAYS + 1} DAYS"
    join_condition = f"""
        email = order_email AND created_at = order_created_at AND salt = order_salt
        AND order_time >= line_time - {state_interval} AND order_time <= line_time + {state_interval}
        AND greatest(abs(order_load_ts - load_ts), {match_interval}) = {match_interval}
    """
    joined = _with_delivery_watermark(salted_lines, "line_time").join(
        replicated_orders, F.expr(join_condition), "left"
    )
    writer = conform_to_schema(
        joined.withColumnRenamed("load_ts", "line_load_ts"), MATCHES
    ).writeStream.trigger(**trigger)
    return writer.start(
        f"{target}/{MATCHES.name}", "parquet", checkpointLocation=f"{target}/_progress"
    )


def read_matches(spark: SparkSession, target: str) -> DataFrame:
    """Read the join output of all committed batches."""
    return spark.read.schema(MATCHES.schema).parquet(f"{target}/{MATCHES.name}")


def save_pending_lines(
    lines: DataFrame, stopped_query: StreamingQuery, target: str
) -> DataFrame:
    """Overwrite the `waiting_lines` table with the input `lines` that `stopped_query` has buffered but not emitted.

    They also remain in the query's state, so they can still match an order after a restart. Lines evicted by the
    watermark have all been emitted and are skipped.
    """
    candidate_lines = conform_to_schema(
        _drop_null_join_keys(lines).withColumnRenamed("load_ts", "line_load_ts"),
        MATCHES,
    )
    if (
        watermark := stopped_query.lastProgress
        and stopped_query.lastProgress.eventTime.get("watermark")
    ):
        cutoff_expr = f"TIMESTAMP_NTZ '{watermark.removesuffix('Z')}' - INTERVAL {MATCH_WINDOW_DAYS + 2} DAYS"
        candidate_lines = candidate_lines.filter(f"line_load_ts >= {cutoff_expr}")
    emitted_keys = (
        read_matches(lines.sparkSession, target)
        .select("email", "created_at", "line_load_ts")
        .distinct()
    )
    return save_table(
        absent_from(
            candidate_lines, prepare_for_skew_join(emitted_keys), emitted_keys.columns
        ),
        "waiting_lines",
        target,
    )


def _validate_salt_count(fs: FileSystem, target: str, salts: int) -> None:
    if not fs.exists(path := f"{target}/_salts"):
        fs.create_text(path, str(salts))
    if (stored_salt_count := fs.read_text(path)) != str(salts):
        raise ValueError(
            f"the join in {target} was started with {stored_salt_count} salts"
        )


def _drop_null_join_keys(rows: DataFrame) -> DataFrame:
    return rows.filter("email IS NOT NULL AND created_at IS NOT NULL")


def _with_delivery_watermark(rows: DataFrame, event_time_col: str) -> DataFrame:
    """Drop rows with null join keys and set a watermark on a new `event_time_col` derived from `load_ts`."""
    # The watermark delay allows one delivery to span several batches.
    return (
        _drop_null_join_keys(rows)
        .withColumn(event_time_col, _as_utc("load_ts"))
        .withWatermark(event_time_col, "1 second")
    )


def _as_utc(ntz_col: str) -> Column:
    since_epoch = f"{ntz_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return F.expr(f"timestamp_micros(({since_epoch}) DIV INTERVAL 1 MICROSECOND)")
