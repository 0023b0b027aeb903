"""Tests for analytics jobs that a single SQL query cannot verify: account linking and approximate aggregates."""

import string

import pytest

from tests import shops
from tests.comparing import assert_rows_equal, collect_rows, run_sql
from tillhouse.analytics import estimates
from tillhouse.analytics.customers import linked_accounts

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(params=["awkward_shop", "large_shop", "empty"])
def shop(request, source):
    return (
        shops.write_shop(source)
        if request.param == "empty"
        else request.getfixturevalue(request.param)
    )


def assert_close_counts(actual_df, exact_rows):
    """Assert that the last column is within max(5%, 2) of the exact count and all other columns match."""
    approx_counts, exact_counts = (
        {row[:-1]: row[-1] for row in rows}
        for rows in (collect_rows(actual_df), exact_rows)
    )
    assert approx_counts.keys() == exact_counts.keys()
    assert all(
        abs(approx_counts[key] - count) <= max(0.05 * count, 2)
        for key, count in exact_counts.items()
    )


def groups_by_union_find(folder):
    _, users = run_sql(
        folder, "SELECT * EXCLUDE (first_name, last_name) FROM oltp_users"
    )
    parents = {user[0]: user[0] for user in users}
    first_user_by_key = {}

    def find(user_id):
        while parents[user_id] != user_id:
            user_id = parents[user_id]
        return user_id

    for user_id, email, phone, *address in users:
        for match_key in filter(
            None,
            [("email", email.strip(" ").translate(ASCII_LOWER)), phone, tuple(address)],
        ):
            min_root, max_root = sorted(
                [find(user_id), find(first_user_by_key.setdefault(match_key, user_id))]
            )
            parents[max_root] = min_root
    groups = [find(user_id) for user_id in parents]
    return [
        (user_id, group, groups.count(group)) for user_id, group in zip(parents, groups)
    ]


def test_linked_accounts_match_union_find(spark, sample_shop):
    assert_rows_equal(
        linked_accounts(spark, sample_shop), groups_by_union_find(sample_shop)
    )


def test_email_matching_ignores_only_ascii_case_and_surrounding_spaces(spark, source):
    emails = ["a@x", " A@X ", "\ta@x", "é@x", "É@x", "1"]
    users = [
        shops.user(n, email, address_line=str(n), phone_number="")
        for n, email in enumerate(emails)
    ]
    users += [
        shops.user(6, "b", phone_number="1"),
        shops.user(7, "c"),
        shops.user(8, "d", state=""),
    ]
    expected = [
        (0, 0, 2),
        (1, 0, 2),
        (6, 6, 2),
        (7, 6, 2),
        *((n, n, 1) for n in (2, 3, 4, 5, 8)),
    ]
    assert_rows_equal(
        linked_accounts(spark, shops.write_shop(source, oltp_users=users)), expected
    )


def test_approx_promotion_reach_is_within_tolerance(spark, shop):
    _, exact_rows = run_sql(
        shop,
        """SELECT code, date_trunc('month', created_at)::DATE AS month, count(*), count(DISTINCT user_id)
           FROM oltp_orders JOIN oltp_promotions USING (promotion_id) WHERE created_at IS NOT NULL
           GROUP BY GROUPING SETS ((code, month), (code))""",
    )
    assert_close_counts(estimates.approx_promotion_reach(spark, shop), exact_rows)


def test_approx_active_customers_is_within_tolerance(spark, shop):
    _, exact_rows = run_sql(
        shop,
        """WITH orders AS (SELECT user_id, created_at::DATE AS day FROM oltp_orders),
           days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS today FROM orders)
           SELECT today, count(user_id), count(DISTINCT user_id)
           FROM days LEFT JOIN orders ON day BETWEEN today - 29 AND today GROUP BY today""",
    )
    assert_close_counts(estimates.approx_active_customers(spark, shop), exact_rows)


def test_approx_quantiles_are_observed_totals_within_rank_tolerance(spark, shop):
    _, exact_rows = run_sql(
        shop,
        """SELECT date_trunc('month', created_at)::DATE, name, list(total_amount) FROM oltp_orders
           JOIN oltp_lookups ON lookup_id = payment_method_id AND kind = 'payment_method'
           WHERE created_at IS NOT NULL GROUP BY ALL""",
    )
    totals_by_group = {(month, method): totals for month, method, totals in exact_rows}
    for month, method, count, *values in collect_rows(
        estimates.approx_order_value_quantiles(spark, shop)
    ):
        totals = totals_by_group.pop((month, method))
        assert count == len(totals) and values == sorted(values)
        for quantile, value in zip([0.5, 0.9, 0.99], values):
            assert value in totals
            assert sum(total < value for total in totals) <= (quantile + 0.005) * count
            assert sum(total <= value for total in totals) >= (quantile - 0.005) * count
    assert not totals_by_group


def assert_best_sellers(spark, folder):
    counts = dict(
        run_sql(
            folder, "SELECT product_id, count(*) FROM oltp_order_details GROUP BY ALL"
        )[1]
    )
    num_lines = sum(counts.values())
    actual = collect_rows(estimates.approx_best_sellers(spark, folder))
    assert {
        product for product, count in counts.items() if count >= 0.005 * num_lines
    } <= {row[0] for row in actual}
    for product, estimate, total in actual:
        assert (
            total == num_lines
            and counts[product] >= 0.003 * num_lines
            and abs(estimate - counts[product]) <= 0.001 * num_lines
        )


def test_approx_best_sellers_finds_heavy_hitters(spark, shop):
    assert_best_sellers(spark, shop)


def test_approx_best_sellers_handles_more_products_than_counters(spark, source):
    product_ids = [
        -1 if n % 190 == 0 else -2 if n % 350 == 1 else n for n in range(150_000)
    ]
    assert_best_sellers(
        spark,
        shops.write_shop(
            source, oltp_order_details=shops.lines(*((1, n, 1) for n in product_ids))
        ),
    )
