"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.llm.blocks import mix64
from chalkline.runtime import checkpoint_with_metric

EDGE_SCHEMA = "node bigint, parent bigint"
# Limits how many edges a task contracts at once.
CHUNK_LINKS = 1 << 19

_log = logging.getLogger(__name__)


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``node`` and its component's ``root`` for every non-root node in the graph.

    ``edges`` is the output of ``spanning_edges``: each points from a ``node`` to a ``parent`` that
    comes earlier in a fixed random order. Edges are repartitioned by node and contracted within
    tasks until no node has multiple parents. A node gets at most one parent per contracted chunk,
    so even a high-degree node in a huge component causes no skew. The random order keeps the trees
    shallow, and pointer jumping flattens them.
    """
    merged = True
    while merged:
        partitioned = (
            edges.select("node", "parent")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        contracted = partitioned.mapInArrow(
            _contract_edges, f"{EDGE_SCHEMA}, was_root boolean"
        )
        edges, merged = checkpoint_with_metric(contracted, "count_if(was_root)")
        _log.info("Merged %s trees", merged)

    jumped = True
    while jumped:
        parent_edges = edges.selectExpr("node AS parent", "parent AS grandparent").hint(
            "merge"
        )
        compressed = edges.join(parent_edges, "parent", "left").selectExpr(
            "node",
            "nvl(grandparent, parent) AS parent",
            "grandparent IS NOT NULL AS jumped",
        )
        edges, jumped = checkpoint_with_metric(compressed, "count_if(jumped)")
    return edges.selectExpr("node", "parent AS root")


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest that links each non-root node to its root (the lowest hash)."""
    endpoints = np.concatenate([src, dst])
    _, first_indices, edges = np.unique(
        mix64(endpoints), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_by_node(batches):
        children = chunk["node"].to_numpy()
        nodes, parents = spanning_edges(children, chunk["parent"].to_numpy())
        was_root = ~np.isin(nodes, children)
        yield pa.record_batch({"node": nodes, "parent": parents, "was_root": was_root})


def _chunk_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield size-bounded chunks of sorted edges, keeping each node's edges in the same chunk."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= CHUNK_LINKS:
            chunk = pa.Table.from_batches(buffered)
            split_index = int(
                np.searchsorted(chunk["node"].to_numpy(), chunk["node"][-1].as_py())
            )
            yield chunk.slice(0, split_index)
            buffered = chunk.slice(split_index).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
