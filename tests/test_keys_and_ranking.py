import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, collect_rows
from tillhouse.operators.keys import (
    NUM_ID_BUCKETS,
    assign_consecutive_ids,
    assign_ids,
    assign_ids_to_copies,
)
from tillhouse.operators.ranking import running_totals

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_ids_are_unique_above_high_water_mark_and_nearly_dense(spark):
    row_count = 4 * NUM_ID_BUCKETS
    result_df = assign_ids(spark.range(row_count), "key", 2**40, ["id"])
    [(distinct_count, min_id, max_id)] = collect_rows(
        result_df, "count(DISTINCT key)", "min(key)", "max(key)"
    )
    assert distinct_count == row_count
    assert 2**40 < min_id and max_id < 2**40 + 6 * row_count


def test_ids_do_not_depend_on_partitioning_or_row_order(spark):
    df = spark.range(3000).selectExpr("nullif(id % 3, 0) AS a", "string(id) AS b")
    shuffled_df = df.repartition(5).sortWithinPartitions(F.desc("b"))
    assert_rows_equal(
        assign_ids(shuffled_df, "key", 0, ["a", "b"]),
        collect_rows(assign_ids(df, "key", 0, ["a", "b"])),
    )


def test_id_assignment_spreads_copies_of_one_row_across_tasks(spark):
    counts_df = spark.createDataFrame(
        [("hot", 100_001), (None, 1), ("even", 200)], "v string, copies bigint"
    )
    result_df = assign_ids_to_copies(counts_df, "id", 7, copies_per_run=100).withColumn(
        "task", F.spark_partition_id()
    )
    assert_rows_equal(
        result_df.groupBy("v").count(), [("hot", 100_001), (None, 1), ("even", 200)]
    )
    assert_rows_equal(result_df, [(100_202, True)], "count(DISTINCT id)", "min(id) > 7")
    assert (
        max(size for _, size in collect_rows(result_df.groupBy("task").count()))
        < 20_000
    )


def test_consecutive_ids_follow_utf8_order(spark):
    names = ["b", "B", "", "é", "～", "😀", "a b", "a"]
    result_df = assign_consecutive_ids(
        spark.createDataFrame([(name,) for name in names], "name string"),
        "id",
        10,
        ["name"],
    )
    assert_rows_equal(result_df, zip(sorted(names, key=str.encode), range(11, 19)))


@pytest.mark.parametrize("within", [[], ["g"], ["g", "h"]])
def test_running_totals_match_window_function_when_group_spans_range_partitions(
    spark, within
):
    df = spark.range(2000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN NULL WHEN id % 3 = 0 THEN 7 ELSE id % 40 END AS g",
        "IF(id % 7 = 0, 'x', 'y') AS h",
        "CAST(hash(id) % 50 / 4 AS decimal(10,2)) AS amount",
    )
    window = (
        f"OVER (PARTITION BY {', '.join(within) or 'true'} ORDER BY amount DESC, id)"
    )
    expected = collect_rows(df, "id", f"row_number() {window}", f"sum(amount) {window}")
    result_df = running_totals(
        df, [F.desc("amount"), "id"], within, place="1", so_far="amount"
    )
    assert_rows_equal(result_df, expected, "id", "place", "so_far")


def test_running_totals_handle_empty_input(spark):
    assert_rows_equal(running_totals(spark.range(0), ["id"], place="1"), [])
