from datetime import datetime

from tests import shops
from tests.comparing import assert_rows_equal
from tests.shops import DEC, NOV, raw_csv_rows, feed_order, feed_product, feed_user
from tillhouse.model.feeds import TYPED_FEEDS, delivery_table
from tillhouse.quality.feed_checks import delivery_gate
from tillhouse.quality.load_review import quarantine_summary
from tillhouse.sources.store import TableStore


def test_delivery_gate_publishes_whole_deliveries_and_reports_every_violation(
    spark, source, target
):
    users = [
        *(feed_user(NOV, email) for email in ("fine", "twice", "twice")),
        feed_user(NOV, "twice", city=None, phone_number="1" * 16),
        feed_user(DEC, "twice", phone_number="😀" * 15),
    ]
    source_dir = shops.write_shop(
        source, feed_users=users, feed_products=[feed_product(NOV, "soap")] * 2
    )
    assert_rows_equal(
        delivery_gate(spark, source_dir, target),
        [
            ("feed_users", NOV, 4, 0, 1, 1, False),
            ("feed_users", DEC, 1, 0, 0, 0, True),
            ("feed_products", NOV, 2, 0, 0, 0, True),
        ],
    )
    store = TableStore(
        spark, target, {name: delivery_table(name) for name in TYPED_FEEDS}
    )
    assert_rows_equal(store["users"], [(5, DEC)], "row_id", "load_ts")
    assert store["products"].count() == 2
    expected = [
        (2, "repeated_key"),
        (3, "repeated_key"),
        (4, "too_long:phone_number,missing:city"),
    ]
    assert_rows_equal(store.quarantine(), expected, "row_id", "reason")


def test_quarantine_summary_reports_rejected_and_delivered_counts(spark, source):
    order_ts = datetime(2025, 10, 5, 12)
    source_dir = shops.write_shop(
        source,
        feed_users=[feed_user(DEC, "ann")],
        feed_orders=[
            feed_order(NOV, "ann", order_ts),
            feed_order(NOV, "bob", order_ts),
            feed_order(DEC, "ann", order_ts),
        ],
        # Two of these CSV lines intentionally have the wrong number of fields.
        feed_csv=raw_csv_rows(DEC, "brands", "Good,", "Short", "Long,,"),
    )
    summary_df = quarantine_summary(spark, source_dir)
    assert_rows_equal(
        summary_df.drop("example"),
        [("orders", NOV, "unknown_user", 2, 2), ("brands", DEC, "field_count", 2, 3)],
    )
    assert_rows_equal(summary_df.filter("feed = 'brands'"), [("Long,,",)], "example")
