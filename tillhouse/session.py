"""Spark session configuration, shared scratch storage, and helpers for running Spark actions concurrently."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. `apply_default_settings` adds them to an existing session.
SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streaming join buffers weeks of order lines awaiting their orders, far more state than fits on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every load writes its tables and intermediate results as Parquet, and Snappy compresses IDs and amounts poorly.
    "spark.sql.parquet.compression.codec": "zstd",
    # Listing a few years of monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}
# Also set by `apply_default_settings`. Spark sizes partitions by compressed bytes, but a row of IDs is ten times larger
# in a sort or a hash table.
PARTITION_SIZE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "32m",
}
SETTINGS = {
    **SQL_SETTINGS,
    **PARTITION_SIZE_SETTINGS,
    "spark.ui.enabled": "false",
    # Every delivery runs the same few hundred stages, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Parquet input bytes per shuffle partition: roughly 300,000 order lines with their orders and users.
INPUT_BYTES_PER_PARTITION = 3 * 2**20
# Higher partition counts strain the scheduler, so the caller must configure them explicitly.
MAX_CHOSEN_PARTITIONS = 20_000

_folder_lock = threading.Lock()
_RUN_ID = f"run-{datetime.now():%Y-%m-%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default job settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply `SQL_SETTINGS` and `PARTITION_SIZE_SETTINGS` to an existing session, keeping any values already set."""
    for key, value in (SQL_SETTINGS | PARTITION_SIZE_SETTINGS).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session's SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def scale_shuffle_partitions(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Temporarily scale the shuffle partition count to the input size, never going below the session's setting.

    Adaptive execution coalesces small partitions but does not split uniformly large ones, so with a fixed count each
    task's sorts and hash tables grow with the input. Adaptive settings configured by the caller take precedence.
    """
    # By default a skewed partition is only split above 256 MB, which is tens of millions of narrow rows.
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m"}
    num_partitions = min(
        input_bytes // INPUT_BYTES_PER_PARTITION, MAX_CHOSEN_PARTITIONS
    )
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            num_partitions
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder all executors can reach, named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        return configured_dir
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, target: str | None = None) -> str:
    """Return `target` if given, otherwise a unique path in the shared scratch directory.

    All scratch data for a process is stored under one `run-` directory, which can be deleted after the process exits.
    """
    return (
        target
        or f"{get_shared_dir(spark).rstrip('/')}/{_RUN_ID}/job-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared directory so they survive executor loss.

    Writing Parquet gives downstream steps accurate size statistics and column pruning.
    `DataFrame.checkpoint` keeps the size estimate instead, which grows without bound across iterative joins.
    """
    path = resolve_output_dir(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def compute_aggregates(rows: DataFrame, /, **aggregates: str) -> dict[str, Any]:
    """Evaluate the named SQL aggregates over all rows."""
    return (
        rows.selectExpr(
            *(f"{aggregate} AS {name}" for name, aggregate in aggregates.items())
        )
        .first()
        .asDict()
    )


def checkpoint_with_aggregates(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and return the result along with the aggregates computed over it."""
    checkpointed = checkpoint(rows)
    return checkpointed, compute_aggregates(checkpointed, **aggregates)


def submit(
    pool: ThreadPoolExecutor,
    spark: SparkSession,
    action: Callable[..., Any],
    *args: Any,
) -> Future:
    """Run `action` in `pool` under the caller's job group and tags, so it can be cancelled with them."""
    return pool.submit(inheritable_thread_target(spark)(action), *args)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [submit(pool, spark, action) for action in actions]
    return [future.result() for future in futures]
