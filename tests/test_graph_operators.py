import itertools
import random
from collections import Counter

import pytest

from tests.comparing import assert_rows_equal, collect_rows
from tillhouse.operators.components import connected_components
from tillhouse.operators.hierarchy import compute_attach_times, resolve_ancestors
from tillhouse.operators.itemsets import frequent_itemsets


def test_resolve_ancestors_handles_deep_chains_cycles_and_missing_parents(spark):
    parents = {
        0: None,
        **{n: n - 1 for n in range(1, 150)},
        200: 999,
        201: 200,
        300: 301,
        301: 302,
        302: 300,
        303: 300,
    }
    expected = []
    for node in parents:
        path, current = [], node
        while current in parents and current not in path:
            path, current = [current, *path], parents[current]
        state = (
            "rooted"
            if current is None
            else "cyclic" if current in parents else "broken"
        )
        expected.append((node, state, sorted(path) if state == "cyclic" else path))

    nodes_df = spark.createDataFrame(
        [(node, parent, "name") for node, parent in parents.items()],
        "n long, up long, name string",
    )
    ancestors_expr = "IF(state = 'cyclic', array_sort(lineage.id), lineage.id)"
    assert_rows_equal(
        resolve_ancestors(nodes_df, "n", "up", "name"),
        expected,
        "n",
        "state",
        ancestors_expr,
    )


@pytest.mark.parametrize("seed", range(3))
def test_attach_times_match_fixed_point_iteration(spark, seed):
    rng = random.Random(seed)
    edges = [
        (rng.randrange(60), rng.choice([None, None, *range(60)]), rng.randrange(3))
        for _ in range(130)
    ]
    edges += [
        (100, None, 0),
        *((n + 1, n, n // 130) for n in range(100, 170)),
        (171, 170, 0),
    ]
    attach_times = {}
    for current_time in range(3):
        for _ in edges:
            for node, parent, time in edges:
                if time == current_time and (parent is None or parent in attach_times):
                    attach_times.setdefault(node, current_time)
    assert_rows_equal(
        compute_attach_times(
            spark.createDataFrame(edges, "node int, parent int, time int")
        ),
        attach_times.items(),
    )


def test_connected_components_handles_path_star_and_cycle_graphs(spark):
    expected = [list(range(0, 400)), list(range(1000, 3000)), [-(2**63), 2**63 - 1, -1]]
    edges = [
        *itertools.pairwise(expected[0]),
        *((node, 2000) for node in expected[1]),
        *itertools.permutations(expected[2], 2),
        (5000, 5000),
    ]
    nodes_by_component = {}
    for node, component in collect_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize("bulk_size", [3, 100])
def test_frequent_itemsets_match_brute_force(spark, bulk_size):
    rng = random.Random(bulk_size)
    baskets = [
        sorted(rng.sample(range(14), rng.choice([1, 2, 3, 3, 4, 6, 9, 14])))
        for _ in range(24)
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    items_df = spark.createDataFrame(rows, "basket long, item long")
    for size, itemsets_df in enumerate(
        frequent_itemsets(items_df, 6, 4, bulk_size), start=1
    ):
        counts = Counter(
            subset
            for basket in baskets
            for subset in itertools.combinations(basket, size)
        )
        expected = [(subset, count) for subset, count in counts.items() if count >= 6]
        assert expected
        assert_rows_equal(itemsets_df, expected)


def test_counts_large_baskets_without_enumerating_all_pairs(spark):
    # Enumerating pairs in the four large baskets would produce 20 billion rows. Each item is also in one two-item basket.
    large_baskets_df = spark.range(100_000).selectExpr(
        "explode(array(-1L, -2L, -3L, -4L)) AS basket", "id AS item"
    )
    items_df = large_baskets_df.unionByName(
        spark.range(100_000).selectExpr("id DIV 2 AS basket", "id AS item")
    )
    _, pairs_df = frequent_itemsets(items_df, 5, 2)
    assert_rows_equal(
        pairs_df,
        [(50_000, True)],
        "count(*)",
        "every(baskets = 5 AND items[1] = items[0] + 1)",
    )
