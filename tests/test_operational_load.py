from datetime import datetime

import pytest

from tests import shops
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.shops import DEC, NOV, raw_csv_rows, feed_order_line, feed_order, feed_user
from tillhouse.model.feeds import FEEDS
from tillhouse.model.operational import TABLES
from tillhouse.operators.merge import union_by_name
from tillhouse.plans.operational import CONTROL_AMOUNTS, OperationalLoad
from tillhouse.plans.sql import OPERATIONAL_LOAD_SQL
from tillhouse.reports.control import compute_control_totals
from tillhouse.sources.database import Database
from tillhouse.sources.feeds import Feeds
from tillhouse.sources.snapshot import EXPORTED_TABLES, Snapshot


@pytest.fixture(scope="module")
def caught_up(spark, awkward_shop):
    return OperationalLoad(spark, awkward_shop).run(catch_up=True)


def test_catch_up_load_matches_sequential_loads(spark, caught_up, awkward_shop):
    assert_matches_sql(
        compute_control_totals(caught_up, TABLES, CONTROL_AMOUNTS),
        awkward_shop,
        OPERATIONAL_LOAD_SQL,
    )
    assert_rows_equal(
        caught_up["finished_deliveries"],
        [(load_ts,) for load_ts in Feeds(spark, awkward_shop).deliveries()],
    )


def test_as_of_read_of_unpublished_version_raises(spark, caught_up, awkward_shop):
    with pytest.raises(LookupError, match="together with later ones"):
        Database(
            spark, caught_up.root, as_of=Feeds(spark, awkward_shop).deliveries()[0]
        )["users"]


@pytest.mark.parametrize("name", TABLES)
def test_existing_ids_are_preserved_and_new_ids_are_higher(
    spark, caught_up, awkward_shop, name
):
    table = TABLES[name]
    has_existing_ids = name in EXPORTED_TABLES and name != "addresses"
    existing_rows = (
        collect_rows(Snapshot(spark, awkward_shop)[name], table.id, *table.key)
        if has_existing_ids
        else []
    )
    loaded_rows = collect_rows(caught_up[name], table.id, *table.key)
    inserted_rows = set(loaded_rows) - set(existing_rows)
    assert len({row[0] for row in loaded_rows}) == len(loaded_rows)
    assert min(row[0] for row in inserted_rows) > max(
        (row[0] for row in existing_rows), default=0
    )
    assert not table.key or {row[1:] for row in inserted_rows}.isdisjoint(
        row[1:] for row in existing_rows
    )


def test_every_invalid_row_is_quarantined_once(spark, caught_up, awkward_shop):
    feeds = Feeds(spark, awkward_shop)
    invalid_df = union_by_name(
        feeds[name]
        .filter("reason IS NOT NULL")
        .selectExpr(f"'{name}' AS source", "load_ts", "reason")
        for name in FEEDS
        if name != "order_details_archive"
    )
    assert_rows_equal(
        caught_up.quarantine().filter("reason NOT LIKE 'unknown%'"),
        collect_rows(invalid_df),
        *invalid_df.columns,
    )


def test_interrupted_run_exposes_only_published_tables_and_resumes(
    spark, source, target
):
    first_ts = datetime(2025, 10, 2)
    second_ts = datetime(2025, 11, 2)
    source_dir = shops.write_shop(
        source,
        oltp_lookups=shops.BASIC_LOOKUPS,
        oltp_users=[shops.user(1, "ann")],
        oltp_products=[shops.product(1, "soap")],
        feed_orders=[
            feed_order(NOV, "ann", first_ts),
            feed_order(DEC, "ann", second_ts),
        ],
        feed_order_details=[
            feed_order_line(NOV, "ann", first_ts, "soap"),
            *[feed_order_line(DEC, "ann", second_ts, "soap", 2)] * 2,
        ],
    )

    def inject_failure(step, deliveries):
        if (step.name, deliveries) == ("order_details", [DEC]):
            raise OSError("power cut")

    with pytest.raises(OSError, match="power cut"):
        OperationalLoad(spark, source_dir, target).run(before_publish=inject_failure)
    db = Database(spark, target)
    orders = collect_rows(db["orders"], "order_id", "created_at")
    lines = collect_rows(db["order_details"])
    assert (len(orders), len(lines)) == (2, 1)
    assert_rows_equal(db["finished_deliveries"], [(NOV,)])

    resumed_steps = []
    OperationalLoad(spark, source_dir, target).run(
        before_publish=lambda step, deliveries: resumed_steps.append(step.name)
    )
    assert resumed_steps == ["order_details", "order_totals", "finished_deliveries"]
    assert_rows_equal(db["orders"], orders, "order_id", "created_at")
    assert_rows_equal(db["orders"], [(10,), (40,)], "total_amount")
    assert (
        set(lines) < set(collect_rows(db["order_details"]))
        and db["order_details"].count() == 3
    )


def test_invalid_arguments_raise(spark, awkward_shop, tmp_path):
    with pytest.raises(FileNotFoundError):
        OperationalLoad(spark, str(tmp_path / "typo"))
    with pytest.raises(ValueError, match="no such steps"):
        OperationalLoad(spark, awkward_shop, goals=["user"])
