from unittest.mock import Mock

import pytest

from tillhouse.session import (
    checkpoint,
    resolve_output_dir,
    get_shared_dir,
    run_concurrently,
)


def cluster_session(checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_temporary_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert resolve_output_dir(spark).startswith(checkpoint_dir)
    assert resolve_output_dir(spark) != resolve_output_dir(spark)
    checkpointed_df = checkpoint(spark.range(3))
    assert checkpointed_df.count() == 3 and all(
        checkpoint_dir in file for file in checkpointed_df.inputFiles()
    )


def test_checkpoint_bounds_size_estimates_in_iterative_joins(spark):
    df = spark.range(100)
    for _ in range(5):
        df = checkpoint(df.join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**20


def test_cluster_session_requires_checkpoint_dir():
    assert get_shared_dir(cluster_session("hdfs:///scratch")) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session(None))


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    assert run_concurrently(
        spark, lambda: sc.getLocalProperty("owner"), spark.range(4).count
    ) == ["nightly", 4]
    sc.setLocalProperty("owner", None)
