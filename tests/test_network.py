"""Validate single-block and multi-block network analysis against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from heapq import heappop, heappush

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarline.graph import exchange
from tarline.graph.blocks import build_junction_links
from tarline.graph.exchange import BundleKind, explode_bundles
from tarline.graph.paths import search_routes
from tarline.graph.sums import resolve_sums
from tarline.operators import criticality, network, propagation
from tarline.queries import network as queries
from tarline.queries.common import LATEST_PREDICTIONS, parsed_geometry_sql
from tests.building import line, prediction, predictions
from tests.comparing import assert_rows_equal, collect_rows, run_sql


class Roads:
    """In-memory reference network built from (id, country, metres, label, vertices) rows."""

    def __init__(self, rows: list[tuple]) -> None:
        self.rows = rows
        self.country, self.metres, self.label = (
            {row[0]: row[i] for row in rows} for i in (1, 2, 3)
        )
        roads_by_vertex = defaultdict(set)
        for osm_id, *_, vertices in rows:
            for vertex in vertices:
                roads_by_vertex[tuple(vertex[:2])].add(osm_id)
        self.touching = {
            osm_id: set().union(
                *(roads_by_vertex[tuple(vertex[:2])] for vertex in vertices)
            )
            - {osm_id}
            for osm_id, *_, vertices in rows
        }

    def on_spark(self, spark, block_rows: int) -> network.RoadNetwork:
        rows = [
            prediction(
                osm_id,
                country=country,
                length=metres,
                pred_class=label,
                geometry=line(*vertices),
            )
            for osm_id, country, metres, label, vertices in self.rows
        ]
        invalid = [
            prediction("way/point", geometry="POINT (0 0)"),
            prediction(None, geometry=line((0, 0), (1, 1))),
        ]
        return network.RoadNetwork.from_predictions(
            predictions(spark, *rows, *invalid), block_rows
        )

    def routes(self, sources, cost_fn, allowed=None) -> dict[str, tuple]:
        visited = {}
        queue = sorted((0, osm_id, None) for osm_id in sources)
        while queue:
            distance, osm_id, predecessor = heappop(queue)
            if osm_id not in visited:
                visited[osm_id] = (distance, predecessor)
                for neighbour in self.touching[osm_id]:
                    if (
                        neighbour not in visited
                        and neighbour not in sources
                        and (allowed is None or neighbour in allowed)
                    ):
                        heappush(
                            queue, (distance + cost_fn(neighbour), neighbour, osm_id)
                        )
        return visited

    def islands(self, osm_ids: set[str]) -> list[set[str]]:
        components, unvisited = [], set(osm_ids)
        while unvisited:
            components.append(set(self.routes({min(unvisited)}, lambda _: 1, osm_ids)))
            unvisited -= components[-1]
        return components

    def labelled(self, *labels: str) -> set[str]:
        return {osm_id for osm_id, label in self.label.items() if label in labels}

    def km(self, osm_ids) -> float:
        return sum(self.metres[osm_id] for osm_id in osm_ids) / 1000

    def distances_to_paved(self) -> list[tuple]:
        metres, hops = (
            self.routes(self.labelled("paved"), cost_fn)
            for cost_fn in (self.metres.get, lambda _: 1)
        )
        return [
            (
                (osm_id, float(metres[osm_id][0]), hops[osm_id][0])
                if osm_id in hops
                else (osm_id, None, None)
            )
            for osm_id in self.label
        ]

    def propagated(self) -> list[tuple]:
        labels, iteration = {
            osm_id: (self.label[osm_id], 0)
            for osm_id in self.labelled("paved", "unpaved")
        }, 0
        while True:
            iteration += 1
            votes = {
                osm_id: Counter(
                    labels[neighbour][0]
                    for neighbour in self.touching[osm_id]
                    if neighbour in labels
                )
                for osm_id in self.label.keys() - labels.keys()
            }
            new_labels = {
                osm_id: (
                    "paved" if counts["paved"] > counts["unpaved"] else "unpaved",
                    iteration,
                )
                for osm_id, counts in votes.items()
                if counts
            }
            if not new_labels:
                return [
                    (osm_id, *labels.get(osm_id, (None, None))) for osm_id in self.label
                ]
            labels |= new_labels

    def trips_through(self) -> Counter:
        trips = Counter()
        for source in self.label:
            tree = self.routes({source}, self.metres.get)
            descendant_counts = Counter()
            for osm_id, (_, predecessor) in reversed(tree.items()):
                descendant_counts[predecessor] += 1 + descendant_counts[osm_id]
                trips[osm_id] += descendant_counts[osm_id] / 2 * (osm_id != source)
        return trips


def generate_road_grid(
    rng: random.Random, size: int, labels: list, x0: int = 0, keep: float = 0.7
) -> list[tuple]:
    return [
        (
            f"way/{rng.random()}",
            rng.choice(["KE"] * 6 + ["TZ", None]),
            rng.uniform(1, 99),
            rng.choice(labels),
            [(x, y), (x + dx, y + dy)],
        )
        for x in range(x0, x0 + size)
        for y in range(size)
        for dx, dy in [(1, 0), (0, 1)]
        if rng.random() < keep
    ]


@pytest.fixture(scope="module")
def tangle() -> Roads:
    """Build two grids, a long unlabelled chain, hubs, duplicates, loops and zero-length roads."""
    rng = random.Random(3)
    rows = generate_road_grid(
        rng, 7, ["paved", "unpaved", "unpaved", None]
    ) + generate_road_grid(rng, 6, ["paved", "unpaved", "Paved", *[None] * 14], x0=20)
    rows += [
        (
            f"way/c{rng.random()}",
            "KE",
            float(step % 3),
            None,
            [(40 + step / 2, 5), (40.5 + step / 2, 5)],
        )
        for step in range(120)
    ]
    rows.append(
        ("way/start", "KE", 5.0, "paved", [(-0.0, 0), (39, 9), (40, 5), (39, 9)])
    )
    hubs = [(-50, -5), (-51, -5), (-52, -5), (100, 5)]
    for i in range(90):
        non_hub_vertices = [(-60 - rng.randrange(25), -9) for _ in range(2)]
        label = rng.choice(["paved", "unpaved", None]) if i < 30 else None
        rows.append(
            (
                f"way/h{i}",
                "KE",
                7.0,
                label,
                rng.sample(hubs[:2] if i < 30 else hubs, rng.randrange(3))
                + non_hub_vertices,
            )
        )
    return Roads(rows)


@pytest.fixture(scope="module", params=[10_000, 70], ids=["one block", "many blocks"])
def blocked(request, spark, tangle) -> network.RoadNetwork:
    return tangle.on_spark(spark, request.param)


def test_connected_components(tangle, blocked):
    components = tangle.islands(set(tangle.label))
    expected = [
        (osm_id, min(component), len(component), tangle.km(component))
        for component in components
        for osm_id in component
    ]
    assert_rows_equal(network.road_components(blocked), expected)


def test_paved_connectivity(tangle, blocked):
    expected = []
    for country in ("KE", "TZ"):
        paved = {
            osm_id
            for osm_id in tangle.labelled("paved")
            if tangle.country[osm_id] == country
        }
        components = tangle.islands(paved)
        largest_km = max(map(tangle.km, components))
        singleton_count = sum(len(c) == 1 for c in components)
        expected.append(
            (
                country,
                len(paved),
                len(components),
                singleton_count,
                tangle.km(paved),
                largest_km,
                largest_km / tangle.km(paved),
            )
        )
    assert_rows_equal(network.paved_connectivity(blocked), expected)


def test_paving_candidates(tangle, blocked):
    components = tangle.islands(tangle.labelled("paved"))
    expected = []
    for osm_id in tangle.labelled("unpaved"):
        adjacent_km = sorted(
            tangle.km(c) for c in components if c & tangle.touching[osm_id]
        )
        if len(adjacent_km) > 1:
            expected.append(
                (
                    osm_id,
                    tangle.country[osm_id],
                    tangle.metres[osm_id],
                    len(adjacent_km),
                    sum(adjacent_km),
                    sum(adjacent_km[:-1]),
                )
            )
    assert expected
    assert_rows_equal(network.paving_candidates(blocked), expected)


def test_distance_to_paved(tangle, blocked):
    assert_rows_equal(network.distance_to_paved(blocked), tangle.distances_to_paved())


@pytest.mark.parametrize("busy_degree", [3, propagation.HUB_DEGREE_THRESHOLD])
def test_propagation_counts_each_neighbour_once(tangle, blocked, busy_degree):
    expected = tangle.propagated()
    assert max(iteration or 0 for *_, iteration in expected) > 50
    assert_rows_equal(propagation.propagate_surface(blocked, busy_degree), expected)


@pytest.mark.parametrize("tables", ["awkward_tables", "sample_tables"])
def test_route_queries_on_full_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""SELECT osm_id, country, if(isfinite(length) AND length > 0, length, 0),
        label, vertices FROM {parsed_geometry_sql(LATEST_PREDICTIONS)} WHERE shape IS NOT NULL"""
    roads = Roads(collect_rows(run_sql(sql, data_dir)))
    assert_rows_equal(
        queries.distance_to_paved(spark, data_dir), roads.distances_to_paved()
    )
    assert_rows_equal(queries.propagate_surface(spark, data_dir), roads.propagated())


@pytest.mark.parametrize("block_rows", [10_000, 15])
def test_critical_links_are_exact_when_every_road_is_sampled(spark, block_rows):
    rng = random.Random(5)
    roads = Roads(
        generate_road_grid(rng, 4, ["paved", "unpaved", "unpaved"])
        + generate_road_grid(rng, 3, ["unpaved"], x0=30, keep=0.4)
    )
    trips = roads.trips_through()
    total_trips = sum(
        len(component) * (len(component) - 1) / 2
        for component in roads.islands(set(roads.label))
    )
    ranked_ids = sorted(
        roads.labelled("unpaved"), key=lambda osm_id: (-trips[osm_id], osm_id)
    )
    ranked_df = criticality.rank_critical_unpaved_links(
        roads.on_spark(spark, block_rows), tolerance=0.07
    )
    expected = [
        (rank, osm_id, float(trips[osm_id]), trips[osm_id] / total_trips)
        for rank, osm_id in enumerate(ranked_ids, 1)
    ]
    assert_rows_equal(
        ranked_df.select("place", "osm_id", "trips", "trip_share"), expected
    )


def test_sampled_critical_links_are_within_tolerance(spark):
    rng = random.Random(7)
    bridge = ("way/bridge", "KE", 50.0, "unpaved", [(16, 3), (20, 3)])
    roads = Roads(
        [
            *generate_road_grid(rng, 16, ["unpaved"], keep=1),
            *generate_road_grid(rng, 16, ["unpaved"], x0=20, keep=1),
            bridge,
        ]
    )
    exact_trips = roads.trips_through()
    total_trips = len(roads.rows) * (len(roads.rows) - 1) / 2
    ranked_df = criticality.rank_critical_unpaved_links(roads.on_spark(spark, 100_000))
    osm_ids, shares, reported_errors = zip(
        *collect_rows(ranked_df.select("osm_id", "trip_share", "trip_share_error"))
    )
    exact_shares = np.array([exact_trips[osm_id] / total_trips for osm_id in osm_ids])
    abs_errors = np.abs(shares - exact_shares)
    assert (
        abs_errors[osm_ids.index("way/bridge")]
        < 0.25 * exact_trips["way/bridge"] / total_trips
    )
    assert np.corrcoef(shares, exact_shares)[0, 1] > 0.95
    assert (
        max(reported_errors) <= criticality.TOLERANCE
        and abs_errors.max() <= 2 * criticality.TOLERANCE
    )
    is_high_share = exact_shares > 0.05
    assert (
        np.mean(
            abs_errors[is_high_share] <= 3 * np.array(reported_errors)[is_high_share]
        )
        > 0.9
    )


@pytest.mark.parametrize("block_rows", [10_000, 5])
def test_trips_are_split_across_tied_shortest_paths(spark, block_rows):
    start_x = {"west": 0, "one": 1, "other": 1, "a": 2, "b": 2, "c": 2, "east": 3}
    rows = [
        (osm_id, "KE", 0.1, "unpaved", [(x, 0), (x + 1, 0)])
        for osm_id, x in start_x.items()
    ]
    ranked_df = criticality.rank_critical_unpaved_links(
        Roads(rows).on_spark(spark, block_rows), 0.125
    )
    trips = {
        "west": 0.0,
        "one": 2.0,
        "other": 2.0,
        "a": 1.0,
        "b": 1.0,
        "c": 1.0,
        "east": 0.0,
    }
    assert_rows_equal(ranked_df.select("osm_id", "trips"), trips.items())


def test_single_block_components_write_no_intermediate_routes(spark, monkeypatch):
    rng = random.Random(3)
    roads = Roads(
        generate_road_grid(rng, 5, ["unpaved"], keep=1)
        + generate_road_grid(rng, 4, ["unpaved"], x0=30)
    )

    def compute_trip_metrics(block_rows: int) -> np.ndarray:
        ranked_df = criticality.rank_critical_unpaved_links(
            roads.on_spark(spark, block_rows), 0.125
        )
        return np.array(
            ranked_df.orderBy("osm_id").select("trips", "trip_share_error").collect()
        )

    multi_block = compute_trip_metrics(30)
    monkeypatch.setattr(
        exchange, "intermediate_path", lambda _: pytest.fail("Routes are written.")
    )
    single_block = compute_trip_metrics(10_000)
    assert single_block[:, 0] == pytest.approx(multi_block[:, 0], abs=0.0011)
    assert single_block[:, 1] == pytest.approx(multi_block[:, 1], abs=1e-5)
    assert single_block.max(axis=0).all()


def test_handles_shortest_path_counts_exceeding_double_range(spark):
    segments = [(side, x) for side in "ab" for x in range(1100)]
    rows = [
        (f"{s}{x}", "KE", 1.0, "unpaved", [(x / 10, 0), ((x + 1) / 10, 0)])
        for s, x in segments
    ]
    ranked_df = criticality.rank_critical_unpaved_links(
        Roads(rows).on_spark(spark, 10_000), 0.01
    )
    trips = [(f"{side}{x}", 2.0 * x * (1099 - x)) for side, x in segments]
    assert_rows_equal(ranked_df.select("osm_id", "trips"), trips)


def test_multi_block_route_is_written_once(spark):
    rows = [
        (f"way/{x:03}", "KE", 1.0, None, [(x / 10, 0), ((x + 1) / 10, 0)])
        for x in range(200)
    ]
    chain = Roads(rows).on_spark(spark, 60)
    links_df = build_junction_links(chain.vertices)
    source_df = links_df.join(
        chain.roads.filter("osm_id = 'way/000'"), "road", "left_semi"
    )
    route_log = search_routes(
        links_df, source_df.withColumn("search", F.lit(0)), chain.blocks
    )
    assert (
        chain.blocks,
        explode_bundles(route_log, BundleKind.ROAD_ROUTES).count(),
    ) == (4, 200)


def test_vote_terms_scale_linearly_at_high_degree_junctions(spark):
    num_roads = 3400
    local_hub = (F.col("id") / 17).cast("long")
    links_df = spark.range(num_roads).select(
        F.col("id").alias("road"),
        F.lit(0).alias("block"),
        (F.col("id") % 2).alias("wave"),
        F.when(F.col("id") % 2 == 0, "paved").alias("label"),
        F.lit(True).alias("is_busy"),
        F.explode(F.array(F.lit(-1), F.lit(-2), local_hub)).alias("junction"),
    )
    links_df = links_df.withColumn(
        "degree", F.when(F.col("junction") < 0, num_roads).otherwise(17)
    )
    assert propagation._build_vote_terms(links_df).count() < 4 * num_roads


def test_resolve_sums_raises_on_cycle(spark):
    terms_df = spark.createDataFrame(
        [(0, 1, 2, None), (0, 2, 1, None)],
        "block int, node long, source long, amount double",
    )
    with pytest.raises(ValueError, match="cycle"):
        resolve_sums(terms_df, blocks=1, block_rows=10)
