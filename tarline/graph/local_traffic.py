"""Count shortest-path trips through each road (betweenness) for single-block components.

These components send no messages to other blocks, so one task runs the search and both passes of
Brandes' algorithm in memory, without writing or shuffling any paths.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tarline.graph.blocks import RowIndex, group_by_block

# Batch size in links times searches, small enough for a task's arrays to stay in the CPU cache.
BATCH_SLOTS = 300_000
_MIN_SEARCHES = 8
_UNREACHED = 2**62


def fits_one_block(num_roads: Column, length: Column, block_rows: int) -> Column:
    """Return whether a component fits in a block and path length and hops pack into one integer."""
    return (num_roads <= block_rows) & ((length + 1) * (num_roads + 2) < _UNREACHED / 4)


class _ComponentBatch:
    """A batch of complete components. A slot is the flat index ``node * num_searches + search``."""

    def __init__(self, links: pa.Table) -> None:
        self.roads, first_rows, self.road = np.unique(
            links["road"].to_numpy(), return_index=True, return_inverse=True
        )
        self.junctions, self.junction = np.unique(
            links["junction"].to_numpy(), return_inverse=True
        )
        self.of_road = RowIndex(self.road, len(self.roads))
        self.of_junction = RowIndex(self.junction, len(self.junctions))
        # Path cost is encoded as length * base + hops.
        self.base = links["component_roads"].to_numpy()[first_rows] + 2
        self.cost = (
            links["metres"].to_numpy()[first_rows].astype(np.int64) * self.base + 1
        )

    def _search(
        self, source_slots: np.ndarray, num_searches: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum cost from source junctions to each road and junction, per search."""
        road_costs = np.full(len(self.roads) * num_searches, _UNREACHED)
        junction_costs = np.full(len(self.junctions) * num_searches, _UNREACHED)
        last_writer = np.empty(max(len(road_costs), len(junction_costs)), np.int32)

        def relax(
            best_costs: np.ndarray, slots: np.ndarray, costs: np.ndarray
        ) -> np.ndarray:
            improved = np.flatnonzero(costs < best_costs[slots])
            slots = slots[improved]
            np.minimum.at(best_costs, slots, costs[improved])
            last_writer[slots] = improved
            return slots[last_writer[slots] == improved]

        junction_costs[source_slots], frontier = 0, source_slots
        while len(frontier):
            node = frontier // num_searches
            frontier_idx, link = self.of_junction.rows(node)
            road = self.road[link]
            search = (frontier - node * num_searches)[frontier_idx]
            costs = junction_costs[frontier][frontier_idx] + self.cost[road]
            frontier = relax(road_costs, road * num_searches + search, costs)

            node = frontier // num_searches
            frontier_idx, link = self.of_road.rows(node)
            slots = (
                self.junction[link] * num_searches
                + (frontier - node * num_searches)[frontier_idx]
            )
            frontier = relax(junction_costs, slots, road_costs[frontier][frontier_idx])
        return road_costs.reshape(-1, num_searches), junction_costs.reshape(
            -1, num_searches
        )

    def passes(self, source_slots: np.ndarray, num_searches: int) -> np.ndarray:
        """Return the trips through each road (its Brandes dependency) per search."""
        road_costs, junction_costs = self._search(source_slots, num_searches)
        hops = (road_costs % self.base[:, None]).ravel()
        hops = hops.astype(np.min_scalar_type(hops.max()))
        link_costs = road_costs[self.road]
        cost_delta = np.where(
            link_costs < _UNREACHED, link_costs - junction_costs[self.junction], -1
        )
        max_hops = int(hops[road_costs.ravel() < _UNREACHED].max())

        def group_by_hops(mask: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
            indices = np.flatnonzero(mask)
            link = indices // num_searches
            search = indices - link * num_searches
            road, junction = (
                self.road[link] * num_searches + search,
                self.junction[link] * num_searches + search,
            )
            depths = hops[road]
            order = np.argsort(depths, kind="stable")
            road, junction = road[order], junction[order]
            offsets = np.bincount(depths, minlength=max_hops + 1).cumsum().tolist()
            return [
                (road[start:stop], junction[start:stop])
                for start, stop in pairwise(offsets)
            ]

        def propagate_path_counts(
            src_log_counts: np.ndarray,
            dst_log_counts: np.ndarray,
            dst_slots: np.ndarray,
        ) -> np.ndarray:
            np.logaddexp.at(dst_log_counts, dst_slots, src_log_counts)
            return np.exp(src_log_counts - dst_log_counts[dst_slots])

        # Keep path counts in log space, since they can overflow a double.
        road_log_counts, junction_log_counts = (
            np.full(costs.size, -np.inf) for costs in (road_costs, junction_costs)
        )
        road_dependency = np.zeros(road_costs.size)
        junction_dependency = np.zeros(junction_costs.size)
        junction_log_counts[source_slots], levels = 0, []
        entry_links = group_by_hops(cost_delta == self.cost[self.road, None])
        exit_links = group_by_hops(cost_delta == 0)
        for (entry_road, entry_junction), (exit_road, exit_junction) in zip(
            entry_links, exit_links
        ):
            entry_fraction = propagate_path_counts(
                junction_log_counts[entry_junction], road_log_counts, entry_road
            )
            exit_fraction = propagate_path_counts(
                road_log_counts[exit_road], junction_log_counts, exit_junction
            )
            levels.append(
                (
                    entry_junction,
                    entry_road,
                    entry_fraction,
                    exit_road,
                    exit_junction,
                    exit_fraction,
                )
            )
        for (
            entry_junction,
            entry_road,
            entry_fraction,
            exit_road,
            exit_junction,
            exit_fraction,
        ) in reversed(levels):
            np.add.at(
                road_dependency,
                exit_road,
                exit_fraction * junction_dependency[exit_junction],
            )
            np.add.at(
                junction_dependency,
                entry_junction,
                entry_fraction * (road_dependency[entry_road] + 1),
            )
        return road_dependency.reshape(-1, num_searches)


def _count_batch_traversals(links: pa.Table) -> pa.Table:
    batch = _ComponentBatch(links)
    search = links["search"].fill_null(-1).to_numpy()
    total_searches = int(search.max()) + 1
    chunk_size = max(2 * BATCH_SLOTS // len(search), _MIN_SEARCHES)
    sums, sums_of_squares = np.zeros((2, len(batch.roads)))
    for offset in range(0, total_searches, chunk_size):
        num_searches = min(chunk_size, total_searches - offset)
        is_source = (search >= offset) & (search < offset + num_searches)
        traversals = batch.passes(
            batch.junction[is_source] * num_searches + search[is_source] - offset,
            num_searches,
        )
        sums += traversals.sum(1)
        sums_of_squares += (traversals**2).sum(1)
    return pa.table(
        {"road": batch.roads, "passes": sums, "squares": sums_of_squares}
    ).filter(sums > 0)


def _count_block_traversals(links: pa.Table) -> pa.Table:
    """Count a block's traversals in batches of complete, similarly sized components."""
    links = links.sort_by(
        [("component_roads", "ascending"), ("component", "ascending")]
    )
    component_starts = np.append(
        0, np.flatnonzero(np.diff(links["component"].to_numpy())) + 1
    )
    search_counts = np.maximum.accumulate(links["search"].fill_null(0).to_numpy()) + 1
    split_points = component_starts[1:][
        np.diff(search_counts.cumsum()[component_starts] // BATCH_SLOTS) > 0
    ]
    bounds = pairwise([0, *split_points, links.num_rows])
    return pa.concat_tables(
        _count_batch_traversals(links[start:stop]) for start, stop in bounds
    ).combine_chunks()


def count_local_trips(links: DataFrame, num_blocks: int) -> DataFrame:
    """Compute the same result as ``trips_through`` for components contained in one ``block``.

    ``links`` must be deduplicated and include ``component``, ``component_roads`` and, for source
    roads, a ``search`` index starting at 0 in each component. Roads with no trips are omitted.
    """
    columns = (
        "block",
        "component",
        "component_roads",
        "road",
        "metres",
        "junction",
        "search",
    )
    return group_by_block(links.select(*columns), num_blocks).applyInArrow(
        _count_block_traversals, "road long, passes double, squares double"
    )
