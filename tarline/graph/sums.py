"""Evaluate dependent sums over a directed acyclic graph (DAG)."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarline.graph.blocks import RowIndex, group_by_block, count_blocks, assign_blocks
from tarline.operators.scale import prepare_for_skew_join
from tarline.runtime import materialize

# Maps node IDs and the sums of their terms to the nodes' final values.
SumTransform = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _resolve_block_sums(terms: pa.Table, transform: SumTransform) -> pa.Table:
    """Compute the value of each node whose terms are all present and resolvable in this block."""
    ids, first_term_idx, node_idx = np.unique(
        terms["node"].to_numpy(), return_index=True, return_inverse=True
    )
    source_idx = (
        pc.index_in(terms["source"], pa.array(ids)).fill_null(len(ids)).to_numpy()
    )
    terms_by_source = RowIndex(source_idx, len(ids))
    is_constant = terms["source"].is_null().to_numpy()
    num_pending = terms["terms"].to_numpy()[first_term_idx] - np.bincount(
        node_idx[is_constant], minlength=len(ids)
    )
    values = np.bincount(node_idx, terms["amount"].fill_null(0).to_numpy())

    ready = np.flatnonzero(num_pending == 0)
    while len(ready):
        values[ready] = transform(ids[ready], values[ready])
        _, term_idx = terms_by_source.rows(ready)
        np.add.at(values, node_idx[term_idx], values[source_idx[term_idx]])
        np.subtract.at(num_pending, node_idx[term_idx], 1)
        ready = np.unique(node_idx[term_idx][num_pending[node_idx[term_idx]] == 0])
    return pa.table({"node": ids[num_pending == 0], "value": values[num_pending == 0]})


def resolve_sums(
    terms: DataFrame,
    blocks: int,
    block_rows: int,
    transform: SumTransform = lambda nodes, sums: sums,
) -> DataFrame:
    """Compute the ``value`` of each ``node`` by applying ``transform`` to the sum of its terms.

    A term is a row with ``block``, ``node`` and either a constant ``amount`` or a ``source`` node
    that supplies its value. Each block resolves what it can locally. Spark then substitutes those
    values into the remaining terms and aggregates them, so a node may have any number of terms.
    """
    resolved_dfs = []
    while True:
        term_counts = terms.groupBy("node").agg(F.count("*").alias("terms"))
        terms_with_counts = terms.join(prepare_for_skew_join(term_counts), "node")
        values = materialize(
            group_by_block(terms_with_counts, blocks).applyInArrow(
                lambda block: _resolve_block_sums(block, transform),
                "node long, value double",
            )
        )
        resolved_dfs.append(values)
        pending_terms = terms.join(values, "node", "left_anti").join(
            values.toDF("source", "value"), "source", "left"
        )
        terms = materialize(
            pending_terms.groupBy(
                "node", F.when(F.col("value").isNull(), F.col("source")).alias("source")
            ).agg(
                F.sum(F.coalesce("value", "amount")).alias("amount"),
                F.min("block").alias("block"),
            )
        )
        if (num_remaining := terms.count()) == 0:
            return reduce(DataFrame.union, resolved_dfs)
        if len(resolved_dfs) > 1 and values.isEmpty():
            raise ValueError(
                "The terms form a cycle or name a source that has no terms."
            )
        blocks = count_blocks(num_remaining, block_rows)
        terms = materialize(assign_blocks(terms, ["block", "node", "source"], blocks))
