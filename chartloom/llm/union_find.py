"""Find connected components with union-find within each task, then merge across tasks."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartloom.operators.components import connected_components
from chartloom.workspace import Store

EDGE_SCHEMA = "node long, parent long"

# One million edges at Spark's default Arrow batch size.
_BATCHES_PER_FOREST = 100


def find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``n_nodes - 1``.

    Each iteration applies all unions at once, larger root under smaller, then compresses all paths.
    """
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parent


def to_edge_batch(nodes: np.ndarray, parents: np.ndarray) -> pa.RecordBatch:
    """Build a record batch matching ``EDGE_SCHEMA``, excluding self-loops."""
    is_edge = nodes != parents
    return pa.record_batch({"node": nodes[is_edge], "parent": parents[is_edge]})


def _reduce_to_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_FOREST):
        edges = pa.Table.from_batches(batch_group)
        endpoints = np.concatenate(
            [edges["node"].to_numpy(), edges["parent"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        yield to_edge_batch(
            nodes, nodes[find_roots(len(nodes), *node_indices.reshape(2, -1))]
        )


def find_connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each connected ``node`` to its ``parent``, the smallest node in its component.

    Each task reduces its edges to a forest, and the forests are then merged by shuffles. Edges are
    partitioned by their larger endpoint, so edges to a huge component's hub spread over all tasks.
    """
    return connected_components(
        edges.repartition("node").mapInArrow(_reduce_to_forests, EDGE_SCHEMA), store
    )
