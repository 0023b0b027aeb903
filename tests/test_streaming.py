from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import shops
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.shops import (
    DEC,
    JAN,
    NOV,
    raw_csv_rows,
    write_csv_delivery,
    feed_order_line,
    feed_order,
    feed_user,
)
from tillhouse.model.feeds import RAW_LINES, delivery_table
from tillhouse.sources.csv_files import read_raw_line_stream
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.store import TableStore
from tillhouse.streaming import batches, latest, line_match, orders, replay, sql
from tillhouse.streaming.batches import read_parquet_stream

NOON = datetime(2025, 10, 5, 12)


class Inbox:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, folder, table):
        self.folder, self.table = folder, table
        folder.mkdir()
        self.stream = read_parquet_stream(spark, str(folder), table)

    def drop(self, *rows):
        shops.write_table(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.table,
            rows,
        )
        return self.stream


@pytest.fixture
def db(spark, source):
    return Snapshot(
        spark,
        shops.write_shop(
            source,
            oltp_users=[shops.user(1, "ann")],
            oltp_products=[shops.product(1, "soap")],
        ),
    )


def test_customer_upsert_does_not_overwrite_newer_row_with_older(
    spark, db, tmp_path, target
):
    inbox = Inbox(spark, tmp_path / "in", delivery_table("users"))
    store = TableStore(spark, target, latest.CUSTOMER_TABLES)
    for rows in (
        [feed_user(DEC, "bob", city="Newest", row_id=9)],
        [
            feed_user(DEC, "bob", city="Older", row_id=8),
            feed_user(NOV, "bob", row_id=99),
            feed_user(JAN, "bob", city=None),
        ],
    ):
        latest.start_customer_upsert(inbox.drop(*rows), db, store).awaitTermination()
    assert_rows_equal(
        store["customers"],
        [("ann", "Arn", None, 0), ("bob", "Newest", DEC, 3)],
        "email",
        "city",
        "load_ts",
        "rows_seen",
    )
    assert_rows_equal(store.quarantine(), [("missing:city",)], "reason")


def test_property_stream_handles_out_of_order_files(spark, tmp_path, target):
    inbox = Inbox(spark, tmp_path / "in", RAW_LINES)
    store = TableStore(spark, target, latest.PROPERTY_TABLES)
    # The second file's last line is intentionally malformed.
    for file_rows in (
        raw_csv_rows(DEC, "product_properties", "S,Size,L"),
        raw_csv_rows(NOV, "product_properties", "S,Size,M", 'S,"'),
    ):
        latest.start_property_files(inbox.drop(*file_rows), store).awaitTermination()
    assert_rows_equal(
        store["properties"].drop("row_id", "place"), [("S", "Size", "L", DEC, 2)]
    )
    assert_rows_equal(
        store.quarantine(),
        [(file_rows[0]["file_name"], 3, "quoting")],
        "file_name",
        "line_no",
        "reason",
    )


def test_csv_files_are_ingested_incrementally(spark, source, target):
    store = TableStore(spark, target, latest.PROPERTY_TABLES)
    for name, records in [
        ("b.csv", ["S,Size,L", "S", "S,Size,XL"]),
        ("a.csv", ["S,Size,M"] * 5),
    ]:
        write_csv_delivery(
            source, "product_properties", *records, name=name, line_end="\r\n"
        )
        lines = read_raw_line_stream(spark, str(source), "product_properties")
        latest.start_property_files(lines, store).awaitTermination()
    assert_rows_equal(
        store["properties"],
        [("XL", NOV, 7)],
        "property_value",
        "load_ts",
        "records_seen",
    )
    assert_rows_equal(
        store.quarantine(),
        [("product_properties/2025-11-01T020000/b.csv", 3)],
        "file_name",
        "line_no",
    )


def test_retry_of_partially_published_batch_does_not_double_count(
    spark, db, tmp_path, target
):
    class FailingStore(TableStore):
        def publish(self, name, *args):
            if name == "daily_revenue":
                raise OSError("power cut")
            super().publish(name, *args)

    inbox = Inbox(spark, tmp_path / "in", delivery_table("order_details"))
    line = feed_order_line(NOV, "ann", NOON, "soap", 2)
    with pytest.raises(StreamingQueryException, match="power cut"):
        orders.start_daily_revenue(
            inbox.drop(line), db, FailingStore(spark, target, orders.REVENUE_TABLES)
        ).awaitTermination()
    store = TableStore(spark, target, orders.REVENUE_TABLES)
    assert (store["counted_lines"].count(), store["daily_revenue"].count()) == (1, 0)

    orders.start_daily_revenue(
        inbox.drop(line, feed_order_line(JAN, "ann", NOON, "soap", 3)), db, store
    ).awaitTermination()
    assert_rows_equal(store["daily_revenue"], [(NOON.date(), 31, 2, 5, 50)])


def test_order_intake_compacts_table_and_keeps_first_row_per_key(
    spark, db, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(batches, "MAX_PARTS", 1)
    inbox = Inbox(spark, tmp_path / "in", delivery_table("orders"))
    store = TableStore(spark, target, orders.INTAKE_TABLES)
    old_created_at = datetime(1999, 1, 1)
    for rows in (
        [feed_order(NOV, "ann", NOON), feed_order(NOV, None, NOON)],
        [
            feed_order(JAN, "ann", NOON, order_status_name="Changed"),
            feed_order(JAN, "stranger", old_created_at),
        ],
    ):
        query = orders.start_order_intake(
            inbox.drop(*rows), db, store, {"processingTime": "0 seconds"}
        )
        query.processAllAvailable()
        query.stop()
    assert_rows_equal(
        store["new_orders"],
        [(NOON, 1, "New"), (old_created_at, None, "New")],
        "created_at",
        "user_id",
        "order_status_name",
    )
    assert_rows_equal(store.quarantine(), [("missing_key",)], "reason")
    assert len(store.version("new_orders").parts) == 1


@pytest.mark.parametrize(
    ("feed", "start", "tables", "result", "statement"),
    [
        (
            "products",
            latest.start_price_changes,
            latest.PRICE_TABLES,
            "price_changes",
            sql.STREAM_PRICE_CHANGES_SQL,
        ),
        (
            "orders",
            orders.start_promotion_usage,
            orders.USAGE_TABLES,
            "promotion_usage",
            sql.STREAM_PROMOTION_USAGE_SQL,
        ),
        (
            "orders",
            orders.start_order_intake,
            orders.INTAKE_TABLES,
            "new_orders",
            sql.STREAM_ORDER_INTAKE_SQL,
        ),
    ],
    ids=["prices", "usage", "intake"],
)
def test_single_batch_of_all_deliveries_matches_reference_sql(
    spark, awkward_shop, tmp_path, feed, start, tables, result, statement
):
    Feeds(spark, awkward_shop).unchecked(feed).write.parquet(str(tmp_path / "in"))
    store = TableStore(spark, str(tmp_path / "out"), tables)
    start(
        read_parquet_stream(spark, str(tmp_path / "in"), delivery_table(feed)),
        Snapshot(spark, awkward_shop),
        store,
    ).awaitTermination()
    assert_matches_sql(store[result], awkward_shop, statement)


def test_replay_into_same_target_is_idempotent(spark, source, target):
    folder = shops.write_shop(
        source,
        feed_users=[
            feed_user(NOV, "ann"),
            feed_user(NOV + timedelta(microseconds=10), "ann"),
        ],
    )
    for _ in range(2):
        assert_rows_equal(
            replay.stream_customer_upsert(spark, folder, target), [(2,)], "rows_seen"
        )
    assert len(list(Path(target, "landing", "users").iterdir())) == 2


def test_unmatched_lines_are_emitted_and_evicted_after_35_days(
    spark, tmp_path, target, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})
    line_inbox = Inbox(spark, tmp_path / "lines", delivery_table("order_details"))
    order_inbox = Inbox(spark, tmp_path / "orders", delivery_table("orders"))
    cutoff_ts = NOV + timedelta(35)
    future_ts = NOV + timedelta(200)

    def run_stream(new_lines, new_orders):
        query = line_match.start_line_match(
            line_inbox.drop(*new_lines), order_inbox.drop(*new_orders), target, salts=2
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    run_stream(
        [feed_order_line(NOV, email, NOON, "soap") for email in ("just", "late")], []
    )
    assert line_match.read_matches(spark, target).isEmpty()
    state_row_count = run_stream(
        [feed_order_line(future_ts, "waits", NOON, "soap")],
        [
            feed_order(cutoff_ts, "just", NOON),
            feed_order(cutoff_ts + timedelta.resolution, "late", NOON),
            feed_order(future_ts, "x", NOON),
        ],
    )
    assert_rows_equal(
        line_match.read_matches(spark, target),
        [("just", cutoff_ts), ("late", None)],
        "email",
        "order_load_ts",
    )
    assert state_row_count == 1 + 2


def test_line_match_resumes_from_checkpoint(spark, tmp_path, target, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    lines = [
        feed_order_line(NOV, "ann", NOON, "soap"),
        feed_order_line(DEC, "bob", NOON, "comb"),
    ]
    first_source = shops.write_shop(
        tmp_path / "a",
        feed_order_details=lines[:1],
        feed_orders=[feed_order(NOV, "x", NOON)],
    )
    assert_rows_equal(
        replay.stream_order_line_match(spark, first_source, target),
        [("ann", None)],
        "email",
        "order_load_ts",
    )
    second_source = shops.write_shop(
        tmp_path / "b",
        feed_order_details=lines,
        feed_orders=[feed_order(DEC, "ann", NOON)],
    )
    matched = replay.stream_order_line_match(spark, second_source, target)
    assert_rows_equal(matched, [("ann", DEC), ("bob", None)], "email", "order_load_ts")
    with pytest.raises(ValueError, match="salts"):
        replay.stream_order_line_match(spark, second_source, target, salts=9)
    with pytest.raises(ValueError, match="has changed"):
        replay.stream_order_line_match(
            spark,
            shops.write_shop(tmp_path / "c", feed_order_details=lines * 2),
            target,
        )


def test_single_delivery_is_replayed_in_order_across_batches(spark, source, target):
    rows = [
        feed_order(NOV, "ann", NOON, order_status_name=str(row_id), row_id=row_id)
        for row_id in (4, 3, 1, 2)
    ]
    ingested = replay.stream_order_intake(
        spark, shops.write_shop(source, feed_orders=rows), target
    )
    assert_rows_equal(ingested, [("1",)], "order_status_name")
    assert TableStore(spark, target, orders.INTAKE_TABLES).version(
        "new_orders"
    ).progress == {"batch": 1}


def test_single_row_batch_rewrites_one_bucket(spark, source, tmp_path, target):
    db = Snapshot(
        spark,
        shops.write_shop(source, oltp_users=[shops.user(n, str(n)) for n in range(12)]),
    )
    inbox = Inbox(spark, tmp_path / "in", delivery_table("users"))
    store = TableStore(spark, target, latest.CUSTOMER_TABLES)
    latest.start_customer_upsert(
        inbox.drop(feed_user(NOV, "7", city="Bree")), db, store
    ).awaitTermination()
    assert (
        len(store.superseded_folders("customers")) == 1 < len(store.paths("customers"))
    )
    assert_rows_equal(
        store["customers"].groupBy("city").count(), [("Arn", 11), ("Bree", 1)]
    )


def test_single_line_batch_rewrites_one_monthly_revenue_partition(
    spark, db, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(batches, "MAX_PARTS", 2)
    inbox = Inbox(spark, tmp_path / "in", delivery_table("order_details"))
    store = TableStore(spark, target, orders.REVENUE_TABLES)
    april_ts = datetime(2025, 4, 1)

    def run_stream(*timestamps, quantity):
        lines = [
            feed_order_line(NOV, "ann", created_at, "soap", quantity)
            for created_at in timestamps
        ]
        orders.start_daily_revenue(inbox.drop(*lines), db, store).awaitTermination()

    run_stream(april_ts, NOON, quantity=1)
    run_stream(NOON, quantity=2)
    run_stream(april_ts, quantity=1)
    assert [
        Path(folder).name for folder in store.superseded_folders("daily_revenue")
    ] == ["section=202510"]
    run_stream(april_ts, quantity=4)
    assert len(store.version("counted_lines").parts) == 1
    assert_rows_equal(
        store["daily_revenue"],
        [(april_ts.date(), 5), (NOON.date(), 3)],
        "order_date",
        "total_quantity",
    )
