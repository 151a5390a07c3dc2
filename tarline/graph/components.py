"""Connected components by iterative graph contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarline.graph.blocks import group_by_block, count_blocks, assign_blocks
from tarline.runtime import materialize


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each node's component, given undirected ``src``-``dst`` edges."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root


def _contract_block(edges: pa.Table) -> pa.Table:
    """Map each node in a block to the minimum node id reachable within that block."""
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["other"].to_numpy()], return_inverse=True
    )
    root = find_component_roots(len(nodes), *endpoints.reshape(2, -1))
    return pa.table(
        {
            "node": nodes,
            "root": nodes[root],
            "block": pa.repeat(edges["block"][0], len(nodes)),
        }
    )


def connected_components(
    edges: DataFrame, num_blocks: int, block_rows: int
) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node id reachable from it.

    ``edges`` has the columns (node, other, block). Each block is contracted to its local roots.
    A node with different roots in two blocks adds an edge between those roots, and these edges
    form the much smaller graph for the next iteration.
    """
    edges = edges.select("node", "other", "block").filter(
        F.col("node") != F.col("other")
    )
    levels = []
    while True:
        roots = materialize(
            group_by_block(edges, num_blocks).applyInArrow(
                _contract_block, "node long, root long, block int"
            )
        )
        if num_blocks == 1:
            break
        root_bounds = roots.groupBy("node").agg(
            F.min("root").alias("component"), F.max("root").alias("last")
        )
        levels.append(root_bounds.drop("last"))
        conflicting_roots = roots.join(
            root_bounds.filter(F.col("component") < F.col("last")), "node"
        ).filter(F.col("root") > F.col("component"))
        edges = materialize(
            conflicting_roots.select("root", "component", "block")
            .toDF(*edges.columns)
            .distinct()
        )
        num_blocks = count_blocks(edges.count(), block_rows)
        edges = assign_blocks(edges, ["block", "node", "other"], num_blocks)

    labels = roots.select("node", F.col("root").alias("component"))
    for level in reversed(levels):
        joined = level.join(labels.toDF("component", "merged"), "component", "left")
        labels = joined.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return labels
