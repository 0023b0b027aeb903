from datetime import date

import pytest
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows, run_sql
from tests.shops import DEC, NOV, feed_user
from tillhouse.model.warehouse import TABLES
from tillhouse.plans.backfill import Backfill
from tillhouse.plans.sql import FEEDS_TO_REPORTS_RUN_SQL
from tillhouse.plans.warehouse import load_snapshot
from tillhouse.reports import jobs as reports
from tillhouse.reports import sql
from tillhouse.reports.control import sales_by_load
from tillhouse.reports.warehouse import average_discount


def test_snapshot_reload_is_idempotent(spark, awkward_shop, target):
    wh = load_snapshot(spark, awkward_shop, target)
    rows_before = {name: collect_rows(wh[name].drop("action")) for name in TABLES}
    quarantined = collect_rows(wh.quarantine())
    load_snapshot(spark, awkward_shop, target)
    for name, rows in rows_before.items():
        assert_rows_equal(wh[name].drop("action"), rows)
        assert len({row[0] for row in rows}) == len(rows) > 0
    assert_rows_equal(wh.quarantine(), quarantined)
    assert {row[2] for row in quarantined} == {
        *(
            "missing:created_at",
            "unknown_user",
            "unknown_payment_method",
            "unknown_order_status",
        ),
        *("no_sale", "unknown_product"),
    }


def test_backfill_resolves_each_sale_as_of_its_delivery(spark, awkward_shop):
    assert_matches_sql(
        sales_by_load(Backfill(spark, awkward_shop).sales()),
        awkward_shop,
        FEEDS_TO_REPORTS_RUN_SQL,
    )


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (
            reports.revenue_by_payment_method_oltp,
            sql.REVENUE_BY_PAYMENT_METHOD_OLTP_SQL,
        ),
        (
            reports.revenue_by_payment_method_olap,
            sql.REVENUE_BY_PAYMENT_METHOD_OLAP_SQL,
        ),
        (reports.average_discount_oltp, sql.AVERAGE_DISCOUNT_OLTP_SQL),
        (reports.average_discount_olap, sql.AVERAGE_DISCOUNT_OLAP_SQL),
    ],
    ids=["revenue_oltp", "revenue_olap", "discount_oltp", "discount_olap"],
)
def test_ranked_reports_are_sorted_descending(spark, sample_shop, report, statement):
    assert (
        collect_rows(report(spark, sample_shop)) == run_sql(sample_shop, statement)[1]
    )
