"""Iterative message passing between the blocks of a network until convergence.

A block's only state is a log of *bundles*: values of one kind and one search for a subset of its
roads or junctions. Each superstep writes only its changes, activates only the blocks with incoming
messages, and reads only the earlier supersteps in which those blocks were active.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from enum import IntEnum

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tarline.graph.blocks import group_by_block
from tarline.runtime import intermediate_path, materialize


class BundleKind(IntEnum):
    """The type of message or state stored in a bundle."""

    NEWS = 0
    MAIL = 1
    ROAD_ROUTES = 2
    JUNCTION_ROUTES = 3
    ROUTES_IN = 4
    SHARES_BEYOND = 5


_VALUES = {"node": pa.int64(), "value": pa.float64(), "hops": pa.int32()}
_BUNDLES = pa.schema(
    dict.fromkeys(["block", "search", "kind"], pa.int32())
    | {name: pa.list_(dtype) for name, dtype in _VALUES.items()}
)
_STORED = from_arrow_schema(_BUNDLES)

# Takes a block's links and bundles and returns new bundles.
StepFunction = Callable[[pa.Table, pa.Table], Iterable[dict]]


def explode_bundles(bundles: DataFrame, kind: BundleKind) -> DataFrame:
    """Explode bundles of the given kind into (block, search, node, value, hops) rows."""
    filtered = bundles.where(F.col("kind") == int(kind))
    return filtered.select("block", "search", F.inline(F.arrays_zip(*_VALUES)))


def build_messages(updates: DataFrame) -> DataFrame:
    """Wrap ``explode_bundles``-style rows as ``MAIL`` for junction ``node`` in each ``block``."""
    values = [F.array(name).alias(name) for name in _VALUES]
    return updates.select(
        "block", "search", F.lit(int(BundleKind.MAIL)).alias("kind"), *values
    )


def apply_per_block(
    links: DataFrame,
    bundles: DataFrame,
    blocks: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup links and bundles by block and apply ``func`` to each block."""
    # Both sides may derive from links; toDF assigns new column ids to avoid self-join ambiguity.
    cogrouped = group_by_block(links, blocks).cogroup(
        group_by_block(bundles.toDF(*bundles.columns), blocks)
    )
    return cogrouped.applyInArrow(
        lambda block_links, block_bundles: func(block_links, block_bundles), schema
    )


def run_message_passing(
    links: DataFrame,
    inbox: DataFrame,
    blocks: int,
    step: StepFunction,
    static_state: DataFrame | None = None,
) -> DataFrame:
    """Run ``step`` from the initial ``inbox`` until convergence and return all emitted bundles.

    Outgoing ``NEWS`` for a junction is delivered as ``MAIL`` to the other blocks that share it.
    Each block also receives its rows of ``static_state``, or of the log if that is not provided.
    """
    spark, blocks_by_path = links.sparkSession, {}

    def process_block(block_links: pa.Table, bundles: pa.Table) -> pa.Table:
        new_bundles = step(block_links, bundles) if bundles.num_rows else ()
        rows = [
            {"block": block_links["block"][0].as_py(), **bundle}
            for bundle in new_bundles
        ]
        return pa.Table.from_pylist(rows, _BUNDLES)

    def read_log(paths: Iterable[str]) -> DataFrame:
        return spark.read.schema(_STORED).parquet(*paths)

    def run_superstep(inbox: DataFrame, active_blocks: set[int]) -> DataFrame:
        is_active = (
            F.col("block").isin(active_blocks)
            if len(active_blocks) < blocks
            else F.lit(True)
        )
        state_paths = [
            path
            for path, block_ids in blocks_by_path.items()
            if block_ids & active_blocks
        ]
        if static_state is not None or state_paths:
            state = read_log(state_paths) if static_state is None else static_state
            inbox = inbox.unionByName(
                state.where(is_active & (F.col("kind") != int(BundleKind.NEWS)))
            )
        path = intermediate_path(spark)
        apply_per_block(
            links.where(is_active), inbox, len(active_blocks), process_block, _STORED
        ).write.parquet(path)
        blocks_by_path[path] = active_blocks
        return read_log([path])

    new_bundles = run_superstep(inbox, set(range(blocks)))
    if blocks > 1:
        boundary_links = links.where("on_edge").select(
            F.col("junction").alias("node"), "block"
        )
        routing_table = materialize(boundary_links.distinct())
        while True:
            outgoing = explode_bundles(new_bundles, BundleKind.NEWS).withColumnRenamed(
                "block", "sender"
            )
            updates = outgoing.join(routing_table, "node").where("block != sender")
            if not (
                active_blocks := {
                    block for (block,) in updates.select("block").distinct().collect()
                }
            ):
                break
            new_bundles = run_superstep(build_messages(updates), active_blocks)
    return read_log(blocks_by_path)
