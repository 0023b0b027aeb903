"""Tests for broadcast, shuffle and memory usage, based on Spark's event log. All datasets are synthetic."""

import json
import random
import re
from datetime import datetime
from types import SimpleNamespace

import pytest

from tests import shops
from tests.comparing import assert_rows_equal
from tillhouse.analytics.categories import category_revenue_rollup
from tillhouse.learning.recommender import RANKS_PER_BLOCK, recommend_products
from tillhouse.model.spec import index_by_name, entity_table, link
from tillhouse.operational.orders import reprice_orders_of
from tillhouse.operators.lookup import split_by_keys, prefilter_by_keys
from tillhouse.plans.operational import OperationalLoad
from tillhouse.plans.retry import retry_quarantined_rows
from tillhouse.sources.database import Database, create_tables
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.store import (
    ConstraintViolation,
    TableStore,
    overwrite,
    save_table,
)

MAY = datetime(2025, 5, 5)


def iter_plan_nodes(plan):
    yield plan
    for child in plan["children"]:
        yield from iter_plan_nodes(child)


@pytest.fixture
def cost_of(spark, tmp_path_factory):
    """Return a profiler that runs an action and reports its result, plan nodes, shuffles and hash aggregate keys."""

    def profile(action):
        log_dir = tmp_path_factory.mktemp("events")
        jvm = spark._jvm
        sc = spark._jsc.sc()
        conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            result = action()
            sc.listenerBus().waitUntilEmpty(60_000)
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line) for line in (log_dir / "log").read_text().splitlines()
        ]
        shuffle_writes = [
            event["Task Metrics"]["Shuffle Write Metrics"]
            for event in events
            if "Task Metrics" in event
        ]
        shuffle_reads = [
            event["Task Metrics"]["Shuffle Read Metrics"]
            for event in events
            if "Task Metrics" in event
        ]
        plan_text = "".join(
            event.get("physicalPlanDescription", "") for event in events
        )

        def extract_columns(pattern):
            return [
                set(re.findall(r"(\w+)#", column_list))
                for column_list in re.findall(pattern, plan_text)
            ]

        return SimpleNamespace(
            result=result,
            nodes=[
                node
                for event in events
                if "sparkPlanInfo" in event
                for node in iter_plan_nodes(event["sparkPlanInfo"])
            ],
            shuffled_rows=sum(
                write["Shuffle Records Written"] for write in shuffle_writes
            ),
            most_bytes_in_a_task=max(
                (read["Local Bytes Read"] for read in shuffle_reads), default=0
            ),
            shuffled_columns=extract_columns(r"\) Exchange\nInput (.*)"),
            hashed_keys=extract_columns(r"\) HashAggregate.*\nInput .*\nKeys (.*)"),
        )

    return profile


def test_recommendation_candidates_are_never_broadcast(spark, source, cost_of):
    num_purchased = RANKS_PER_BLOCK - 5
    purchases = [(1 + product // 5, product, 1) for product in range(1500)] + [
        (0, product, 1) for product in range(num_purchased)
    ]
    orders = [shops.order(n, n, MAY) for n in range(301)]
    source_dir = shops.write_shop(
        source, oltp_orders=orders, oltp_order_details=shops.lines(*purchases)
    )
    cost = cost_of(lambda: recommend_products(spark, source_dir))
    broadcasts = [
        node for node in cost.nodes if node["nodeName"] == "BroadcastExchange"
    ]
    assert broadcasts and not any(
        node["nodeName"] == "Generate"
        for exchange in broadcasts
        for node in iter_plan_nodes(exchange)
    )
    assert cost.result.count() == 3010
    assert_rows_equal(
        cost.result.filter("user_id = 0"),
        [(num_purchased + n,) for n in range(10)],
        "product_id",
    )


@pytest.mark.parametrize(
    "key", [["id"], ["text", "sometimes_null"]], ids=["id", "text and nulls"]
)
def test_prefilter_keeps_all_matches_with_few_false_positives(spark, key):
    df = spark.range(-100_000, 100_000).selectExpr(
        "id", "hex(id) AS text", "nullif(id % 3, 0) AS sometimes_null"
    )
    filtered_df = prefilter_by_keys(
        df, df.filter("id % 10 = 0"), key, 20_000, nulls_equal=True
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 <> 0)"
    ).first()
    assert true_positives == 20_000 and false_positives < 9_000


@pytest.mark.parametrize(
    "count, type",
    [(10, "bigint"), (30_000, "bigint"), (30_000, "int"), (400_000, "bigint")],
)
def test_split_by_keys_puts_each_row_in_exactly_one_output(spark, count, type):
    df = spark.range(-1, 300_000).selectExpr("nullif(id, -1) AS id")
    candidates_df, unmatched_df = split_by_keys(
        df, spark.range(count).selectExpr(f"{type}(id) AS id"), ["id"], count
    )
    assert unmatched_df.filter(f"id < {count}").isEmpty()
    assert_rows_equal(
        candidates_df.union(unmatched_df),
        [(300_001, 300_000)],
        "count(*)",
        "count(DISTINCT id)",
    )


def tree_store(spark):
    return TableStore(
        spark, None, index_by_name(entity_table("nodes", "id", link("parent", "nodes")))
    )


def test_audit_packs_adjacent_ids_into_one_shuffle_row(spark, cost_of):
    nodes_df = spark.range(64_000).selectExpr("id", "id DIV 2 AS parent")
    cost = cost_of(lambda: tree_store(spark).apply("nodes", overwrite(nodes_df)))
    assert cost.result.count() == 64_000 and cost.shuffled_rows < 4_000


@pytest.mark.parametrize(
    "row, finding",
    [
        ((-1, 0), "repeated:id -1"),
        ((63, 0), "repeated:id 63"),
        ((70, 71), "parent 71"),
        ((70, -71), "parent -71"),
    ],
)
def test_audit_detects_single_violation_among_adjacent_ids(spark, row, finding):
    nodes_df = spark.createDataFrame(
        [*((n, n) for n in range(-70, 70)), row], "id bigint, parent bigint"
    )
    with pytest.raises(ConstraintViolation, match=finding):
        tree_store(spark).apply("nodes", overwrite(nodes_df))


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def write_shop_of_size(path, num_customers, **feeds):
    """Write a shop dataset in which each customer has a unique address and one order with two lines for soap."""
    return shops.write_shop(
        path,
        oltp_lookups=shops.BASIC_LOOKUPS,
        oltp_users=[
            shops.user(n, f"user{n}", address_line=f"{n} Mill Row")
            for n in range(num_customers)
        ],
        oltp_products=[
            shops.product(1, "soap", "2.50"),
            shops.product(2, "towel", "4"),
        ],
        oltp_orders=[shops.order(n, n, MAY, "7.50") for n in range(num_customers)],
        oltp_order_details=shops.lines(
            *((n, 1, quantity) for n in range(num_customers) for quantity in (1, 2))
        ),
        **feeds,
    )


def test_repricing_does_not_shuffle_other_orders_in_same_month(
    spark, source, cost_of, no_broadcasts
):
    db = Database(spark)
    create_tables(
        db,
        Snapshot(spark, write_shop_of_size(source, 2000)),
        ["products", "orders", "order_details"],
    )
    db.apply(
        "products",
        overwrite(
            db["products"].selectExpr("* EXCEPT (price)", "3 AS price"), audit=False
        ),
    )
    lines_df = db["order_details"].filter("order_id = 7")
    cost = cost_of(
        lambda: db.apply("orders", reprice_orders_of(lines_df, db, shops.NOV))
    )
    expected = [
        (n, "9.00", shops.NOV) if n == 7 else (n, "7.50", None) for n in range(2000)
    ]
    assert_rows_equal(
        cost.result, expected, "order_id", "string(total_amount)", "priced_at"
    )
    assert cost.shuffled_rows < 100


def test_millions_of_narrow_rows_are_not_coalesced_into_one_partition(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"})
    df = spark.range(3_000_000).selectExpr("xxhash64(id) AS key").repartition("key")
    partition_counts = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    )
    assert max(row["count"] for row in partition_counts) < 2_000_000


def test_stored_ids_take_less_than_three_bytes_each(spark, tmp_path):
    save_table(spark.range(100_000, numPartitions=1), "ids", str(tmp_path))
    assert (
        0 < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 300_000
    )


def test_category_rollup_does_not_hash_aggregate_by_order_id(spark, source, cost_of):
    source_dir = shops.write_shop(
        source,
        oltp_lookups=[
            shops.lookup(n, "category", str(n), parent)
            for n, parent in [(1, None), (2, 1), (3, 1), (4, 3)]
        ],
        oltp_products=[
            shops.product(n, str(n), "10", category_id=n) for n in (1, 2, 3)
        ],
        oltp_order_details=shops.lines(
            (1, 2, 1), (1, 2, 1), (1, 3, 3), (2, 1, 4), (2, 3, 5)
        ),
    )
    cost = cost_of(category_revenue_rollup(spark, source_dir).drop("name").collect)
    assert sorted(cost.result) == [
        (1, 40, 140, 14, 2),
        (2, 20, 20, 2, 1),
        (3, 80, 80, 8, 2),
        (4, 0, 0, 0, 0),
    ]
    assert cost.hashed_keys and not any("order_id" in keys for keys in cost.hashed_keys)


def test_user_update_shuffles_only_keys_of_unchanged_users(
    spark, source, cost_of, no_broadcasts
):
    source_dir = write_shop_of_size(
        source, 2000, feed_users=[shops.feed_user(shops.NOV, "user7", first_name="Bo")]
    )
    cost = cost_of(OperationalLoad(spark, source_dir, goals=["users"]).run)
    expected = [
        (7, "Bo", "1 Mill Row") if n == 7 else (n, "Ada", f"{n} Mill Row")
        for n in range(2000)
    ]
    assert_rows_equal(
        cost.result["customers"], expected, "user_id", "first_name", "address_line"
    )
    assert cost.shuffled_rows < 1.5 * 2000


def test_listing_a_recovered_line_does_not_shuffle_all_orders(
    spark, source, cost_of, no_broadcasts
):
    source_dir = shops.write_shop(
        source,
        oltp_lookups=shops.BASIC_LOOKUPS,
        oltp_users=[shops.user(1, "ann")],
        oltp_products=[shops.product(1, "soap")],
        oltp_orders=[
            shops.order(n, 1, MAY.replace(microsecond=n)) for n in range(1, 2001)
        ],
        feed_order_details=[shops.feed_order_line(shops.NOV, "ann", MAY, "soap")],
        feed_orders=[shops.feed_order(shops.DEC, "ann", MAY)],
    )
    cost = cost_of(
        retry_quarantined_rows(spark, source_dir)
        .select("feed", "email", "created_at", "sku")
        .collect
    )
    assert cost.result == [("order_details", "ann", MAY, "soap")]
    assert cost.shuffled_rows < 100
