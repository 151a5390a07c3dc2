"""Betweenness centrality: shortest-path trips through each road, split evenly among tied paths.

Implements Brandes' algorithm (2001). After the search, a forward pass counts the shortest paths to
each road, and a backward pass accumulates dependencies: each onward path contributes one trip
divided by the path count of its destination. Both passes are linear, so blocks propagate increments
as they arrive without waiting for each other. Counts are stored in log space because they overflow
a double on a regular grid.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarline.graph.exchange import BundleKind, run_message_passing, apply_per_block
from tarline.graph.paths import (
    LINK_COLUMNS,
    Block,
    Routes,
    search_routes,
    build_initial_messages,
)


def _log_totals(routes: Routes, bundles: pa.Table, kind: BundleKind) -> np.ndarray:
    totals = np.full(routes.size, -np.inf)
    np.logaddexp.at(totals, *routes.unpack(bundles, kind)[:2])
    return totals


def _shortest_arcs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tail, head and depth of each arc in the shortest-path DAG.

    Junction slots are numbered after the road slots.
    """
    roads, junctions = block.roads, block.junctions
    road, search_idx, link_idx = roads.leave(
        np.flatnonzero(np.isfinite(roads.distance))
    )
    junction = junctions.slot(search_idx, link_idx)
    road_distance = roads.distance[road]
    junction_distance = junctions.distance[junction]
    hop_delta = roads.hops[road] - junctions.hops[junction]
    enters_road = (hop_delta == 1) & (
        junction_distance + block.metres[link_idx] == road_distance
    )
    in_dag = enters_road | (hop_delta == 0) & (junction_distance == road_distance)

    road = road[in_dag]
    junction = junction[in_dag] + roads.size
    enters_road = enters_road[in_dag]
    depths = 2 * roads.hops[road] - enters_road
    return (
        np.where(enters_road, junction, road),
        np.where(enters_road, road, junction),
        depths,
    )


def _propagate_totals(
    kind: BundleKind, links: pa.Table, bundles: pa.Table
) -> Iterator[dict]:
    """Accumulate a block's incoming values forward or backward along its shortest paths."""
    block = Block(links, bundles)
    tails, heads, depths = _shortest_arcs(block)
    if kind == BundleKind.SHARES_BEYOND:
        tails, heads, depths = heads, tails, -depths
    order = np.argsort(depths)
    tails, heads = tails[order], heads[order]

    log_path_counts = _log_totals(block.roads, bundles, BundleKind.ROUTES_IN)
    log_weights = np.where(np.isfinite(log_path_counts), -log_path_counts, -np.inf)
    inputs = np.concatenate(
        [log_weights, _log_totals(block.junctions, bundles, BundleKind.MAIL)]
    )[tails]
    totals = np.full(block.roads.size + block.junctions.size, -np.inf)
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(depths[order])) + 1, len(order)]
    ):
        outgoing = np.logaddexp(totals[tails[start:stop]], inputs[start:stop])
        np.logaddexp.at(totals, heads[start:stop], outgoing)

    road_totals, junction_totals = np.split(totals, [block.roads.size])
    yield from block.roads.pack(kind, road_totals, np.isfinite(road_totals))
    yield from block.junctions.pack(
        BundleKind.NEWS, junction_totals, np.isfinite(junction_totals) & block.on_edge
    )


def _count_traversals(links: pa.Table, bundles: pa.Table) -> pa.Table:
    roads = Routes(np.unique(bundles["search"]), links["road"].to_numpy())
    log_counts = sum(
        _log_totals(roads, bundles, kind)
        for kind in (BundleKind.ROUTES_IN, BundleKind.SHARES_BEYOND)
    )
    counts = np.exp(log_counts).reshape(-1, len(roads.nodes))
    return pa.table(
        {"road": roads.nodes, "passes": counts.sum(0), "squares": (counts**2).sum(0)}
    )


def trips_through(links: DataFrame, sources: DataFrame, num_blocks: int) -> DataFrame:
    """Return the sum and sum of squares, across searches, of the trips through each ``road``.

    Each search makes one trip from its source to every road. Arguments are the same as for
    ``shortest_routes``. Links must be distinct, and lengths must be integers so ties are exact.
    """
    links = links.select(*LINK_COLUMNS)
    routes = search_routes(links, sources, num_blocks)
    path_counts = run_message_passing(
        links,
        build_initial_messages(links, sources),
        num_blocks,
        partial(_propagate_totals, BundleKind.ROUTES_IN),
        routes,
    )
    dependencies = run_message_passing(
        links,
        path_counts,
        num_blocks,
        partial(_propagate_totals, BundleKind.SHARES_BEYOND),
        routes,
    )
    schema = "road long, passes double, squares double"
    traversals = apply_per_block(
        links, path_counts.union(dependencies), num_blocks, _count_traversals, schema
    )
    return traversals.groupBy("road").agg(
        *[F.sum(name).alias(name) for name in ("passes", "squares")]
    )
