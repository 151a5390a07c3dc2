"""Group linked rows into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarline.graph.blocks import BLOCK_ROWS, count_blocks, assign_blocks
from tarline.graph.components import connected_components
from tarline.runtime import materialize


def with_component_id(
    df: DataFrame, links: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``component_id``, the minimum id reachable from a row's ``id`` via links (id, other).

    Edges are contracted in blocks of ``block_rows``, so components can be arbitrarily large.
    """
    renamed = links.select(F.col("id").alias("node"), "other")
    edges = materialize(renamed.filter(F.col("node") != F.col("other")))
    num_blocks = count_blocks(edges.count(), block_rows)
    components = connected_components(
        assign_blocks(edges, ["other", "node"], num_blocks), num_blocks, block_rows
    )
    joined = df.join(components.toDF("id", "component_id"), "id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "id"))
