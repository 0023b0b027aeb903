import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, random_text
from tillhouse.llm import jobs
from tillhouse.llm.sharding import hilbert_index, hilbert_shards, write_shards


def shard_sizes(sharded_df):
    """Return row counts per shard, asserting that slots are contiguous and rows follow Hilbert curve order."""
    positions = sorted(collect_rows(sharded_df, "shard", "slot", "curve_index"))
    sizes = Counter(shard for shard, _, _ in positions)
    assert [pos[:2] for pos in positions] == [
        (shard, slot) for shard, size in sizes.items() for slot in range(size)
    ]
    assert [pos[2] for pos in positions] == sorted(pos[2] for pos in positions)
    return sizes


@pytest.mark.parametrize(("axes", "bits"), [(1, 5), (2, 5), (3, 4), (4, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    coord_columns = [f"x{axis}" for axis in range(axes)]
    grid_df = spark.range(1 << axes * bits).selectExpr(
        *(f"(id >> {n * bits}) % {1 << bits} AS x{n}" for n in range(axes))
    )
    points = sorted(
        collect_rows(grid_df.select(hilbert_index(coord_columns, bits), *coord_columns))
    )
    assert [point[0] for point in points] == list(range(len(points)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1
        for prev, curr in zip(points, points[1:])
    )


def test_shards_are_balanced_with_skew_and_edge_cases(
    spark, either_join, many_partitions
):
    rows = [
        (i, random_text(i, 5) if i % 2 else "the same") for i in range(300)
    ] + EDGE_CASE_ROWS
    docs_df = make_documents_df(spark, rows).withColumnRenamed("label", "slot")
    sharded_df = hilbert_shards(docs_df, ["left(text, 1)", "length(text)", "weight"], 7)
    assert sharded_df.columns == [*docs_df.columns, "curve_index", "shard"]
    assert_rows_equal(sharded_df, rows, "doc_id", "text")
    sizes = shard_sizes(sharded_df)
    assert (
        list(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) == 1
    )


def test_shard_weights_are_balanced_regardless_of_partitioning(spark, many_partitions):
    docs_df = make_documents_df(spark, [(i, "x" * (1 + i % 100)) for i in range(1000)])
    sharded_df, repartitioned_df = (
        hilbert_shards(df, ["text"], 5, weight="length(text)")
        for df in (docs_df, docs_df.repartition(3))
    )
    assert_rows_equal(sharded_df, collect_rows(repartitioned_df))
    totals = collect_rows(
        sharded_df.selectExpr("shard", "length(text) AS size")
        .groupBy("shard")
        .sum("size")
    )
    assert all(abs(total - 50_500 / 5) <= 100 for _, total in totals)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    sizes = shard_sizes(
        hilbert_shards(
            make_documents_df(spark, [(i, "x") for i in range(count)]), ["text"], 8
        )
    )
    assert list(sizes.values()) == [1] * count


def test_filter_on_either_dimension_skips_most_files(spark, target):
    rng = random.Random(0)
    points = [(i, rng.random(), rng.random() ** 8) for i in range(6400)]
    write_shards(
        hilbert_shards(
            spark.createDataFrame(points, ["doc_id", "x", "y"]), ["x", "y"], 4
        ),
        target,
        100,
    )
    row_groups = [
        pq.read_metadata(path).row_group(0) for path in Path(target).rglob("*.parquet")
    ]
    assert [row_group.num_rows for row_group in row_groups] == [100] * 64
    for column_index, value in [(1, 0.3), (2, 0.3**8)]:
        column_stats = [
            row_group.column(column_index).statistics for row_group in row_groups
        ]
        assert sum(stats.min <= value <= stats.max for stats in column_stats) <= 16


def test_job_produces_eight_balanced_shards(spark, sample_shop):
    sizes = shard_sizes(jobs.shard_layout(spark, sample_shop))
    assert (
        list(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    )
