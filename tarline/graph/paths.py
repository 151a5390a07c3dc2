"""Multi-source shortest paths over a block-partitioned road graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarline.graph.blocks import RowIndex
from tarline.graph.exchange import (
    BundleKind,
    run_message_passing,
    build_messages,
    explode_bundles,
)

# Reserved search ID that ignores road lengths and therefore minimizes the hop count.
FEWEST_HOPS = -1
LINK_COLUMNS = ("block", "road", "metres", "junction", "on_edge")

_NO_HOPS = np.iinfo(np.int32).max - 1


class Routes:
    """Best known routes to a block's roads or junctions, with one slot per (search, node)."""

    def __init__(self, searches: np.ndarray, link_node_ids: np.ndarray) -> None:
        self.searches = searches
        self.nodes, self.of_link = np.unique(link_node_ids, return_inverse=True)
        self.links = RowIndex(self.of_link, len(self.nodes))
        self.size = len(searches) * len(self.nodes)
        self.distance = np.full(self.size, np.inf)
        self.hops = np.full(self.size, _NO_HOPS, np.int32)
        self.changed = np.zeros(self.size, bool)

    def slot(self, search_idx: np.ndarray, link_idx: np.ndarray) -> np.ndarray:
        """Return the slot of each link's node in the corresponding search."""
        return search_idx * len(self.nodes) + self.of_link[link_idx]

    def leave(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the source slot, search index and link index of each outgoing link."""
        search_idx, node_idx = np.divmod(slots, len(self.nodes))
        source_idx, link_idx = self.links.rows(node_idx)
        return slots[source_idx], search_idx[source_idx], link_idx

    def partners(self) -> np.ndarray:
        """Map each link to its node's other link, or to -1 if the node's degree is not 2."""
        offsets = self.links.starts[:-1][np.diff(self.links.starts) == 2]
        first = self.links.order[offsets]
        second = self.links.order[offsets + 1]
        partners = np.full(len(self.of_link), -1)
        partners[first], partners[second] = second, first
        return partners

    def improve(
        self, slots: np.ndarray, distance: np.ndarray, hops: np.ndarray
    ) -> np.ndarray:
        """Relax the slots with candidate routes and return the distinct slots that improved."""
        current = self.distance[slots]
        improved = (distance < current) | (distance == current) & (
            hops < self.hops[slots]
        )
        slots = slots[improved]
        distance = distance[improved]
        hops = hops[improved].astype(np.int32)
        np.minimum.at(self.distance, slots, distance)
        is_shortest = distance == self.distance[slots]
        self.hops[slots], self.changed[slots] = _NO_HOPS, True
        np.minimum.at(self.hops, slots[is_shortest], hops[is_shortest])
        slots.sort()
        return np.concatenate([slots[:1], slots[1:][slots[1:] != slots[:-1]]])

    def unpack(
        self, bundles: pa.Table, kind: BundleKind
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flatten the bundles of the given kind into slot, value and hop arrays."""
        bundles = bundles.filter(pc.equal(bundles["kind"], int(kind)))
        node_ids, values, hops = (
            pc.list_flatten(bundles[name]).to_numpy()
            for name in ("node", "value", "hops")
        )
        sizes = pc.list_value_length(bundles["node"]).to_numpy()
        search_idx = np.repeat(
            np.searchsorted(self.searches, bundles["search"].to_numpy()), sizes
        )
        return (
            search_idx * len(self.nodes) + np.searchsorted(self.nodes, node_ids),
            values,
            hops,
        )

    def pack(
        self, kind: BundleKind, values: np.ndarray, mask: np.ndarray
    ) -> Iterator[dict]:
        """Yield the values of the slots selected by ``mask``, as one bundle per search."""
        for search_idx, search_id in enumerate(self.searches):
            offset = search_idx * len(self.nodes)
            if len(node_idx := np.flatnonzero(mask[offset : offset + len(self.nodes)])):
                payload = {
                    "value": values[offset + node_idx],
                    "hops": self.hops[offset + node_idx],
                }
                yield {
                    "search": search_id,
                    "kind": kind,
                    "node": self.nodes[node_idx],
                    **payload,
                }


class Block:
    """A block's links and the route state restored from its bundles."""

    def __init__(self, links: pa.Table, bundles: pa.Table) -> None:
        self.searches = np.unique(bundles["search"])
        self.metres = links["metres"].to_numpy()
        self.roads = Routes(self.searches, links["road"].to_numpy())
        self.junctions = Routes(self.searches, links["junction"].to_numpy())
        is_boundary = np.zeros(len(self.junctions.nodes), bool)
        is_boundary[self.junctions.of_link] = links["on_edge"].to_numpy()
        self.on_edge = np.tile(is_boundary, len(self.searches))

        self.junctions.improve(
            *self.junctions.unpack(bundles, BundleKind.JUNCTION_ROUTES)
        )
        self.arrive(
            self.roads.improve(*self.roads.unpack(bundles, BundleKind.ROAD_ROUTES))
        )

    def arrive(self, road_slots: np.ndarray) -> np.ndarray:
        """Propagate road routes to adjacent junctions and return the improved junction slots."""
        sources, search_idx, link_idx = self.roads.leave(road_slots)
        targets = self.junctions.slot(search_idx, link_idx)
        return self.junctions.improve(
            targets, self.roads.distance[sources], self.roads.hops[sources]
        )


class _Chains:
    """Non-branching chains of roads, contracted so that a search traverses each in one step.

    A link represents entering its road from its junction. Each link is indexed by the head link of
    its chain, with the cumulative ``metres`` and ``hops`` from there to the end of its own road.
    """

    def __init__(self, block: Block, terminals: np.ndarray) -> None:
        junction_idx = block.junctions.of_link
        road_partner = block.roads.partners()
        junction_partner = block.junctions.partners()
        is_terminal = np.zeros(len(block.junctions.nodes), bool)
        is_terminal[terminals] = is_terminal[
            junction_idx[(junction_partner < 0) | (road_partner < 0)]
        ] = True
        is_interior = ~is_terminal[junction_idx]

        head = np.where(
            is_interior, road_partner[junction_partner], np.arange(len(junction_idx))
        )
        metres = block.metres * is_interior
        hops = is_interior.astype(np.int64)
        for _ in range(len(junction_idx).bit_length()):
            if not is_interior[head].any():
                break
            metres = metres + metres[head]
            hops = hops + hops[head]
            head = head[head]
        self.metres = metres + block.metres[head]
        self.hops = hops + 1
        self.from_head = RowIndex(head, len(head))


def _search_block(links: pa.Table, bundles: pa.Table) -> Iterator[dict]:
    """Propagate incoming junction routes through one block until no route improves."""
    block = Block(links, bundles)
    roads = block.roads
    junctions = block.junctions
    is_weighted = block.searches != FEWEST_HOPS
    roads.changed[:] = junctions.changed[:] = False
    frontier = junctions.improve(*junctions.unpack(bundles, BundleKind.MAIL))
    yield from junctions.pack(
        BundleKind.JUNCTION_ROUTES, junctions.distance, junctions.changed
    )

    junctions.changed[:] = False
    chains = _Chains(block, frontier % len(junctions.nodes))
    while len(frontier):
        slots, search_idx, heads = junctions.leave(frontier)
        source_idx, link_idx = chains.from_head.rows(heads)
        slots = slots[source_idx]
        search_idx = search_idx[source_idx]
        distance = junctions.distance[slots] + np.where(
            is_weighted[search_idx], chains.metres[link_idx], 0
        )
        hops = junctions.hops[slots] + chains.hops[link_idx]
        frontier = block.arrive(
            roads.improve(roads.slot(search_idx, link_idx), distance, hops)
        )

    yield from roads.pack(BundleKind.ROAD_ROUTES, roads.distance, roads.changed)
    yield from junctions.pack(
        BundleKind.NEWS, junctions.distance, junctions.changed & block.on_edge
    )


def build_initial_messages(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Build zero-valued messages for each search's source junctions, in every block with them."""
    source_junctions = sources.select("search", "junction").distinct()
    recipients = source_junctions.join(
        links.select("junction", "block").distinct(), "junction"
    )
    initial_values = {"node": F.col("junction"), "value": F.lit(0.0), "hops": F.lit(0)}
    return build_messages(recipients.withColumns(initial_values))


def search_routes(links: DataFrame, sources: DataFrame, num_blocks: int) -> DataFrame:
    """Run the ``shortest_routes`` search and return the bundle log used to restore a ``Block``."""
    links = links.select(*LINK_COLUMNS)
    return run_message_passing(
        links, build_initial_messages(links, sources), num_blocks, _search_block
    )


def shortest_routes(links: DataFrame, sources: DataFrame, num_blocks: int) -> DataFrame:
    """Compute the ``distance`` and ``hops`` to every reachable ``road`` for each ``search``.

    ``links`` holds the junction links of the traversable roads. ``sources`` holds those of the
    source roads, with a ``search`` ID. A distance includes the destination road but excludes the
    source road. Ties on distance are broken by fewest hops.

    When a block improves the route to a boundary junction, it sends the update to the other blocks
    that share the junction. Only those blocks resume the search, until no route improves.
    """
    candidates = explode_bundles(
        search_routes(links, sources, num_blocks), BundleKind.ROAD_ROUTES
    )
    best_route = F.min(F.struct(F.col("value").alias("distance"), "hops")).alias("best")
    routes = candidates.groupBy("search", F.col("node").alias("road")).agg(best_route)
    return routes.select("search", "road", "best.*")
