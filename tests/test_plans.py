"""Tests for the physical plan properties that let jobs scale to large tables."""

import re

import pytest

from tillhouse.cli import JOBS
from tillhouse.operators.dedupe import last_by
from tillhouse.operators.history import value_as_of
from tillhouse.operators.lookup import absent_from, lookup, prepare_for_skew_join
from tillhouse.session import SQL_SETTINGS
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.store import TableStore
from tillhouse.streaming.orders import INTAKE_TABLES, find_new_orders
from tillhouse.warehouse.facts import sales

# Jobs whose entire computation appears in the query plan of the returned DataFrame.
SINGLE_PLAN_JOBS = [
    *(
        name
        for name in JOBS
        if name.endswith(("_oltp", "_compat")) or name.startswith("check_")
    ),
    *(
        "promotion_effectiveness_olap",
        "revenue_by_payment_method_olap",
        "average_discount_olap",
    ),
    *(
        "order_fallback_audit",
        "late_arrival_profile",
        "dedupe_by_priority",
        "lines_at_order_time_price",
    ),
    *(
        "product_attribute_table",
        "product_ratings",
        "revenue_by_region",
        "cohort_retention",
        "promotion_lift",
    ),
]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "24",
        }
    )


@pytest.mark.parametrize("name", SINGLE_PLAN_JOBS)
def test_plan_has_no_python_udf_cross_join_broadcast_or_single_partition(
    spark, sample_shop, nothing_is_small, name
):
    plan = get_executed_plan(JOBS[name](spark, sample_shop))
    assert not re.search(
        "Python|Pandas|CartesianProduct|Broadcast|SinglePartition", plan
    )


def test_sales_prunes_order_details_scan_to_order_id(spark, sample_shop):
    plan = get_executed_plan(
        sales(Snapshot(spark, sample_shop)).select(
            "payment_method_key", "total_revenue"
        )
    )
    assert (
        "ReadSchema: struct<order_id:bigint>" in plan
        and "IsNotNull(created_at)" in plan
    )


def test_csv_feed_filter_is_pushed_down_and_lines_are_parsed_once(spark, sample_shop):
    plan = get_executed_plan(
        Feeds(spark, sample_shop)["promotions"].where("reason IS NULL")
    )
    assert "EqualTo(feed,promotions)" in plan and plan.count("regexp_extract_all") == 1


def test_deduplication_and_ranking_reduce_rows_before_shuffle(spark, sample_shop):
    assert "partial_max_by" in get_executed_plan(
        last_by(spark.range(9).selectExpr("1 + id DIV 9 AS k", "id"), ["k"], ["id"])
    )
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(JOBS["top_products_per_category"](spark, sample_shop)),
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df, lookup_df: lookup(df, lookup_df, ["k"], "v"),
        lambda df, lookup_df: absent_from(df, lookup_df, ["k"]),
        lambda df, lookup_df: lookup(
            df, prepare_for_skew_join(lookup_df.groupBy("k").count()), ["k"], "count"
        ),
        lambda df, lookup_df: value_as_of(
            df, lookup_df.selectExpr("*", "v AS valid_from"), "k", "at", "v"
        ),
    ],
    ids=["lookup", "absent_from", "grouped table", "value_as_of"],
)
def test_skewed_join_partition_is_split(spark, nothing_is_small, join):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS at"
    )
    joined_df = join(
        skewed_df, spark.range(30_000).selectExpr("id * 2 AS k", "id AS v")
    )
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


def test_order_intake_handles_email_skew_in_unconfigured_session(
    spark, nothing_is_small, many_partitions
):
    for name in SQL_SETTINGS:
        spark.conf.unset(name)
    store = TableStore(spark, None, INTAKE_TABLES)
    created_at_expr = "timestamp_seconds(id)::timestamp_ntz AS created_at"
    assert {name: spark.conf.get(name) for name in SQL_SETTINGS} == SQL_SETTINGS
    db = {
        "users": spark.range(30_000).selectExpr("string(id) AS email", "id AS user_id"),
        "orders": spark.range(30_000).selectExpr("id + 1 AS user_id", created_at_expr),
    }
    email_expr = "string(IF(id % 3 = 0, 0, id)) AS email"
    skewed_df = spark.range(30_000).selectExpr(
        email_expr, created_at_expr, "id AS row_id", "0 AS load_ts"
    )
    new_orders_df = find_new_orders(skewed_df, db, store)
    new_orders_df.collect()
    assert re.search(r"skew=true\) \[email", get_executed_plan(new_orders_df))
