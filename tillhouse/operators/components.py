"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.session import checkpoint, checkpoint_with_aggregates


def connected_components(
    edges: DataFrame,
    small_graph_solver: Callable[[DataFrame], DataFrame] | None = None,
    max_solver_edges: int = 0,
) -> DataFrame:
    """Label each non-isolated `node` in `edges` (bigint columns `a`, `b`) with a representative of its `component`.

    Each iteration merges every node into the node with the lowest hash among itself and its neighbours. The
    graph shrinks by a constant factor per iteration regardless of its shape, so long chains converge in a
    logarithmic number of iterations. The minimum is an aggregate, so high-degree nodes do not cause task skew.

    To skip the last iterations, `small_graph_solver` labels the rest once at most `max_solver_edges` edges remain.
    """
    contractions: list[DataFrame] = []
    while True:
        edges = (
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges, stats = checkpoint_with_aggregates(edges, edges="count(*)")
        if not stats["edges"]:
            break
        if stats["edges"] <= max_solver_edges:
            contractions.append(checkpoint(small_graph_solver(edges)))
            break
        contraction = checkpoint(_min_hash_neighbours(edges, seed=len(contractions)))
        contractions.append(contraction)
        for endpoint in ("a", "b"):
            edges = lookup(
                edges,
                contraction,
                {endpoint: "node"},
                f"component AS merged_{endpoint}",
            )
        edges = edges.selectExpr("merged_a AS a", "merged_b AS b")

    components = edges.selectExpr("a AS node", "b AS component").filter("false")
    for contraction in reversed(contractions):
        resolved = lookup(
            contraction, components, {"component": "node"}, "component AS final"
        )
        components = resolved.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS candidate"
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS component")
    )
