import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    mutate_text,
    random_text,
    words,
)
from tillhouse.llm import jobs, sql, voronoi
from tillhouse.llm.components import find_components
from tillhouse.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tillhouse.llm.shingles import build_profiles, shingle_sets


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return (
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width, 0) + 1)
        }
        if tokens
        else set()
    )


def find_similar_pairs(sets, percent):
    pairs = (
        (i, j, len(a & b), len(a) + len(b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    )
    return [
        (i, j)
        for i, j, overlap, total_size in pairs
        if overlap and 100 * overlap >= percent * (total_size - overlap)
    ]


def brute_force_near_duplicates(rows, width, percent):
    sets = [shingles(text, width) for _, text in rows]
    groups, degrees = list(range(len(rows))), Counter()
    for i, j in find_similar_pairs(sets, percent):
        degrees.update([i, j])
        groups = [groups[i] if group == groups[j] else group for group in groups]
    for i, (doc_id, _) in enumerate(rows):
        member_ids = [
            row[0]
            for row, group in zip(rows, groups)
            if group == groups[i] and row[0] is not None
        ]
        yield doc_id, len(sets[i]), min(member_ids, default=None), degrees[i]


def make_near_duplicate_chain(seed, count):
    """Generate texts that are near duplicates of their neighbours only, so that pivots can partition them."""
    return [
        " ".join(words(seed, 3 * count + 60)[3 * n : 3 * n + 60]) for n in range(count)
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.integers(0, 10**6),
    st.integers(1, 70),
    st.integers(1, 5),
    st.sampled_from([20, 50, 80, 90, 100]),
)
def test_similar_sets_share_a_signature_after_pruning(seed, length, width, percent):
    texts = [
        mutate_text(random_text(seed, length + n % 7), n, n % 3) for n in range(20)
    ] + [None]
    sets = [shingles(text, width) for text in texts]
    profiles = build_profiles(shingle_sets(pa.array(texts), width), percent).to_pylist()
    assert [profile["n_shingles"] for profile in profiles] == [
        len(shingle_set) for shingle_set in sets
    ]
    for pair in find_similar_pairs(sets, percent):
        pair_probes = [profiles[i]["probes"] for i in pair]
        frequencies = Counter(
            signature
            for probes in pair_probes
            for probe in probes
            for signature in probe["signatures"]
        )
        retained_signatures = [
            {
                s
                for probe in probes
                for s in sorted(
                    probe["signatures"], key=lambda s: (-frequencies[s], s)
                )[probe["spare"] :]
            }
            for probes in pair_probes
        ]
        assert retained_signatures[0] & retained_signatures[1]


def test_pivots_reduce_comparisons_without_missing_matches(monkeypatch):
    texts = make_near_duplicate_chain("pivots", 400)
    comparison_counts = []
    original_overlap = voronoi.Region._overlap
    monkeypatch.setattr(
        voronoi.Region,
        "_overlap",
        lambda *args: comparison_counts.append(len(args[2])) or original_overlap(*args),
    )
    sets = shingle_sets(pa.array(texts), 3).to_arrow()
    constant_columns = {
        "island": [0] * 400,
        "region": [0] * 400,
        "copies": [1] * 400,
        "role": [voronoi.HOME] * 400,
    }
    table = pa.table(
        {
            "node": range(400),
            "shingles": sets,
            "n_shingles": sets.value_lengths(),
            **constant_columns,
        }
    )
    result = voronoi.Region(table.slice(0, 120), 90).join()
    expected = list(brute_force_near_duplicates(list(enumerate(texts[:120])), 3, 90))
    assert list(zip(*result.select(["root", "links"]).to_pydict().values())) == [
        row[2:] for row in expected
    ]
    assert sum(comparison_counts) < 0.6 * 120 * 119 / 2


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_oversized_regions_are_split_or_tiled(spark, many_partitions, width, percent):
    dense_cluster = [
        mutate_text(random_text("crowd", 150), n, n % 4) for n in range(120)
    ]
    boilerplate = [
        f"{random_text('footer', 100)} {random_text(n, n % 30)}" for n in range(90)
    ]
    rows = list(
        enumerate(
            make_near_duplicate_chain("divided", 150) + dense_cluster + boilerplate
        )
    )
    random.Random(0).shuffle(rows)
    result_df = find_near_duplicates(
        make_documents_df(spark, rows),
        width,
        percent,
        task_shingles=12 * voronoi.MIN_WEIGHT,
    )
    assert_rows_equal(
        result_df.drop("text_hash"), brute_force_near_duplicates(rows, width, percent)
    )


def test_edge_case_rows_and_threshold_boundary_match_brute_force(spark, either_join):
    rows = [
        (1, random_text(1, 12)),
        (2, random_text(1, 11)),
        (3, random_text(2, 11)),
        (4, random_text(2, 10)),
        (5, "ONE"),
        (6, "one one"),
    ]
    rows += [
        (7, "É x"),
        (8, "é x"),
        (9, random_text("no id")),
        (10, LONG_TEXT + " end"),
        (None, "a b"),
        (None, "A\tB"),
    ]
    expected = list(brute_force_near_duplicates(rows + EDGE_CASE_ROWS, 3, 90))
    assert [row[2] for row in expected[:4]] == [1, 1, 3, 4]
    assert_rows_equal(
        find_near_duplicates(
            make_documents_df(spark, rows + EDGE_CASE_ROWS), 3, 90
        ).drop("text_hash"),
        expected,
    )


@pytest.mark.parametrize("finish_edges", [200, 10_000])
def test_chains_form_components_with_or_without_contraction(spark, finish_edges):
    nodes = random.Random(0).sample(range(10**12), 900)
    edges = spark.createDataFrame(list(zip(nodes, nodes[3:])), "a bigint, b bigint")
    component_by_node = dict(find_components(edges, finish_edges).collect())
    assert [component_by_node[node] for node in nodes] == [
        component_by_node[node] for node in nodes[:3]
    ] * 300
    assert len(set(component_by_node.values())) == 3


def test_star_graph_exceeding_task_limit_forms_one_component(spark):
    star_edges = spark.range(1, 1000).selectExpr("0L AS a", "id AS b")
    disjoint_edges = spark.range(1000, 1200, 2).selectExpr("id AS a", "id + 1 AS b")
    component_by_node = dict(
        find_components(star_edges.union(disjoint_edges), finish_edges=150).collect()
    )
    assert Counter(Counter(component_by_node.values()).values()) == {1000: 1, 2: 100}
    assert all(
        component_by_node[node] == component_by_node[node + 1]
        for node in range(1000, 1200, 2)
    )


def test_keeps_one_row_per_duplicate_group(spark):
    rows = (
        [(n, mutate_text(random_text("kept", 300), n, 1)) for n in (3, 1, 2)]
        + [(4, random_text("no id"))]
        + EDGE_CASE_ROWS
    )
    docs = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df,
        set(rows) - {rows[0], rows[2], (None, random_text("no id"))},
        "doc_id",
        "text",
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(assert_job_matches_sql):
    assert_job_matches_sql(jobs.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS_SQL)
