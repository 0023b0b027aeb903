"""Connected components that replace the final iterations with a single NumPy task once the graph is small enough."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import ship_library
from tillhouse.operators.components import connected_components

MAX_LOCAL_EDGES = 500_000


def find_components(edges: DataFrame, finish_edges: int = MAX_LOCAL_EDGES) -> DataFrame:
    """Run `connected_components`, finishing in one task once the contracted graph has at most `finish_edges` edges."""
    ship_library(edges.sparkSession)

    def label_in_single_task(remaining_edges: DataFrame) -> DataFrame:
        return remaining_edges.coalesce(1).mapInArrow(
            _label_components, "node bigint, component bigint"
        )

    return connected_components(edges, label_in_single_task, finish_edges)


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
