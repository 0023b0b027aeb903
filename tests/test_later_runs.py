"""Tests that subsequent runs neither lose data nor repeat completed work."""

import json
from datetime import datetime, timedelta
from itertools import count

import pytest

from tests import shops
from tests.comparing import assert_rows_equal, collect_rows
from tests.shops import (
    DEC,
    NOV,
    OCT,
    write_csv_delivery,
    feed_order_line,
    feed_order,
    feed_user,
)
from tillhouse.plans.operational import OperationalLoad
from tillhouse.plans.retry import retry_quarantined_rows
from tillhouse.plans.warehouse import warehouse_refresh
from tillhouse.reports import jobs as reports
from tillhouse.reports.warehouse import (
    publish_performance_view,
    sales_by_product_version,
)
from tillhouse.warehouse.extract import Warehouse

MAY = datetime(2025, 5, 5)
JUNE = datetime(2025, 6, 6)
ONE_SALE = {
    "oltp_lookups": shops.BASIC_LOOKUPS,
    "oltp_promotions": [shops.promotion(1, "TEN", "10")],
    "oltp_users": [shops.user(1, "ann")],
    "oltp_products": [shops.product(1, "soap"), shops.product(2, "comb")],
    "oltp_orders": [shops.order(1, 1, MAY, "10", promotion_id=1)],
    "oltp_order_details": shops.lines((1, 1, 1), (1, 77, 2), (1, 77, 3)),
}


@pytest.fixture
def shop(tmp_path):
    counter = count()
    return lambda **tables: shops.write_shop(
        tmp_path / f"source-{next(counter)}", **tables
    )


@pytest.mark.parametrize(
    ("feed", "name"), [("promotions", "part.csv"), ("brands", "second.csv")]
)
def test_late_feed_or_file_for_finished_delivery_raises(
    spark, source, target, feed, name
):
    write_csv_delivery(source, "brands", "Plain,")
    OperationalLoad(spark, str(source), target, ["brands", "promotions"]).run()
    write_csv_delivery(source, feed, "Late,", name=name)
    with pytest.raises(ValueError, match=f"cannot take {feed} of 2025-11-01"):
        OperationalLoad(spark, str(source), target, ["brands", "promotions"]).run()


def test_changed_snapshot_updates_views_and_dimension_history(spark, shop, target):
    reports.combined_performance(spark, shop(**ONE_SALE), target, database="following")
    wh = Warehouse(spark, target)
    publish_performance_view(wh)
    quarantined_lines = [
        json.loads(record) for (record,) in collect_rows(wh.quarantine(), "record")
    ]
    assert sorted(
        (line["order_detail_id"], line["quantity"]) for line in quarantined_lines
    ) == [(2, 2), (3, 3)]

    changes = {
        "oltp_lookups": [
            *shops.BASIC_LOOKUPS[:-1],
            shops.lookup(41, "brand", "Renamed"),
        ],
        "oltp_products": [
            shops.product(1, "corrected", "12"),
            shops.product(3, "comb"),
            shops.product(4, "soap"),
        ],
        "oltp_orders": [*ONE_SALE["oltp_orders"], shops.order(2, 1, JUNE, "24")],
        "oltp_order_details": shops.lines((1, 1, 1), (2, 1, 2)),
    }
    warehouse_refresh(spark, shop(**ONE_SALE | changes), target, load_ts=NOV)
    for view in ("combined_performance", "following.combined_performance"):
        assert_rows_equal(
            spark.table(view), [(1, 10), (2, 24)], "order_id", "revenue_per_order"
        )
    versions_df = (
        sales_by_product_version(wh)
        .filter("brand_name = 'Renamed'")
        .drop("brand_name", "category_name")
    )
    unsold_versions = [(3, OCT, None, 10, 0, 0), (4, NOV, None, 10, 0, 0)]
    assert_rows_equal(
        versions_df,
        [(1, OCT, NOV, 10, 1, 10), (1, NOV, None, 12, 2, 24), *unsold_versions],
    )


def test_warehouse_reports_reuse_stored_fact_tables(spark, shop, target):
    source = shop(**ONE_SALE)
    for report in (
        reports.revenue_by_payment_method_olap,
        reports.average_discount_olap,
    ):
        first_run_rows = collect_rows(report(spark, source, target))
        assert (
            len(first_run_rows) == 1
            and collect_rows(report(spark, f"{source}-gone", target)) == first_run_rows
        )
    assert_rows_equal(
        reports.promotion_effectiveness_olap(spark, f"{source}-gone", target),
        [("TEN", 1, 1, 10, 1, "Active")],
    )


def test_fallback_is_configurable_and_orders_in_same_second_stay_distinct(
    spark, shop, target
):
    timestamps = [JUNE, JUNE + timedelta(microseconds=1)]
    source = shop(
        **ONE_SALE,
        feed_orders=[
            feed_order(NOV, "ann", ts, payment_method_name="Shells")
            for ts in timestamps
        ],
    )
    with pytest.raises(ValueError, match="Beads"):
        OperationalLoad(
            spark, source, target, ["orders"], fallbacks={"payment_method": "Beads"}
        ).run()
    db = OperationalLoad(
        spark, source, target, ["orders"], fallbacks={"payment_method": "Cash"}
    ).run()
    assert_rows_equal(
        db["orders"],
        [(MAY, 1), (timestamps[0], 2), (timestamps[1], 2)],
        "created_at",
        "payment_method_id",
    )
