"""Partition a road network into blocks and find the junctions between its roads."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tarline.operators.scale import prepare_for_skew_join
from tarline.runtime import ship_package

BLOCK_ROWS = 100_000


def count_blocks(num_rows: int, block_rows: int) -> int:
    """Return the number of blocks needed for ``num_rows`` rows, with a minimum of one."""
    return max(math.ceil(num_rows / block_rows), 1)


def assign_blocks(
    df: DataFrame, order: Sequence[Column | str], num_blocks: int
) -> DataFrame:
    """Range-partition rows by ``order`` into similarly sized blocks and set ``block``."""
    if num_blocks == 1:
        return df.withColumn("block", F.lit(0))
    return df.repartitionByRange(num_blocks, *order).withColumn(
        "block", F.spark_partition_id()
    )


def group_by_block(df: DataFrame, num_blocks: int) -> GroupedData:
    """Group rows by ``block``, with one task per block."""
    ship_package(df.sparkSession)
    return df.repartitionById(num_blocks, "block").groupBy("block")


def build_junction_links(
    vertices: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build ``road``-to-``junction`` links for vertices shared by multiple roads.

    Roads connect only if they match on ``group_cols``. Each link includes its junction's
    ``first_road``, ``degree`` and ``on_edge`` flag (true on a block boundary). Roads are linked
    to junctions rather than to each other, so a junction of n roads needs only n rows.
    """
    join_keys = [*group_cols, "x", "y"]
    junctions = vertices.groupBy(join_keys).agg(
        F.min("vertex").alias("junction"),
        F.min("road").alias("first_road"),
        F.max("road").alias("last_road"),
        F.count("*").alias("degree"),
        (F.min("block") < F.max("block")).alias("on_edge"),
    )
    shared_junctions = junctions.filter(F.col("first_road") < F.col("last_road"))
    road_cols = ("road", "block", "metres", "label")
    junction_cols = ("junction", "first_road", "degree", "on_edge")
    return vertices.join(prepare_for_skew_join(shared_junctions), join_keys).select(
        *road_cols, *junction_cols
    )


class RowIndex:
    """Index of a block's rows by a dense integer key from 0 to ``size`` - 1."""

    def __init__(self, keys: np.ndarray, size: int) -> None:
        self.order = np.argsort(keys, kind="stable")
        self.starts = np.searchsorted(keys[self.order], np.arange(size + 1))

    def rows(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in ``keys`` and the row index for every matching row."""
        ends = self.starts[keys + 1]
        counts = ends - self.starts[keys]
        key_positions = np.repeat(np.arange(len(keys)), counts)
        return (
            key_positions,
            self.order[
                (ends - counts.cumsum())[key_positions] + np.arange(len(key_positions))
            ],
        )
