"""Traverse parent-child hierarchies of any depth.

Both operators use pointer jumping: each iteration replaces an ancestor pointer with that ancestor's own pointer,
doubling the distance covered. A path of n edges takes about log2(n) iterations, and cycles are handled safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.session import checkpoint_with_aggregates


def resolve_ancestors(
    nodes: DataFrame, id_col: str, parent_col: str, label_col: str
) -> DataFrame:
    """Return each node's id, label, `state` and `lineage`: the (id, label) pairs from its top ancestor down to itself.

    `state` is 'rooted' if the path ends at a node without a parent, 'broken' if it ends at a parent id that
    does not exist, and 'cyclic' if it reaches a cycle. Each ancestor is listed once, even in a cycle.
    """
    paths = nodes.selectExpr(
        f"{id_col} AS id",
        f"{label_col} AS label",
        f"{parent_col} AS next",
        f"IF({parent_col} IS NULL, 'rooted', NULL) AS state",
        f"array(struct({id_col} AS id, {label_col} AS label)) AS lineage",
    )
    previous_progress = None
    while True:
        paths, progress = checkpoint_with_aggregates(
            paths, open="count_if(state IS NULL)", found="sum(size(lineage))"
        )
        if not progress["open"] or progress == previous_progress:
            return paths.selectExpr(
                f"id AS {id_col}",
                f"label AS {label_col}",
                "coalesce(state, 'cyclic') AS state",
                "lineage",
            )
        previous_progress = progress
        with_ancestor = lookup(
            paths.filter("state IS NULL"),
            paths,
            {"next": "id"},
            "struct(next, state, lineage) AS up",
        )
        paths = with_ancestor.selectExpr(
            "id",
            "label",
            "up.next AS next",
            "IF(up IS NULL, 'broken', up.state) AS state",
            "IF(up IS NULL, lineage, array_union(up.lineage, lineage)) AS lineage",
        ).unionByName(paths.filter("state IS NOT NULL"))


def compute_attach_times(edges: DataFrame) -> DataFrame:
    """Return the time each `node` first connects to a root, as `attached_at`. Unconnected nodes are omitted.

    `edges` has columns `node`, `parent` and `time`. An edge with a null parent attaches its node as a root at that
    time. Any other edge attaches its node only if the parent is attached by then, through edges of the same or an
    earlier time. A node may have several edges.
    """
    # A path attaches its node at `time`, provided that its topmost ancestor `parent` is attached by `deadline`.
    paths = edges.selectExpr("node", "parent", "time", "time AS deadline").distinct()
    previous_attached_count = None
    while True:
        paths, progress = checkpoint_with_aggregates(
            paths, open="count(parent)", attached="count_if(parent IS NULL)"
        )
        rooted_paths = paths.filter("parent IS NULL")
        if not progress["open"] or progress["attached"] == previous_attached_count:
            return rooted_paths.groupBy("node").agg(F.min("time").alias("attached_at"))
        previous_attached_count = progress["attached"]
        ancestor_paths = paths.selectExpr("struct(node, parent, time, deadline) AS up")
        extended_paths = paths.join(
            ancestor_paths, F.expr("parent = up.node AND up.time <= deadline")
        ).selectExpr(
            "node",
            "up.parent AS parent",
            "time",
            "IF(up.parent IS NULL, time, up.deadline) AS deadline",
        )
        paths = rooted_paths.unionByName(extended_paths).distinct()
