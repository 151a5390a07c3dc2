"""Connectivity analysis of the road network built from predictions.

Two roads are adjacent if they share an endpoint or interior vertex. Roads that cross without a
shared vertex are not adjacent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarline.functions import geometry, globe
from tarline.functions.measures import is_finite, km
from tarline.functions.surface import PAVED, UNPAVED, model_first_label
from tarline.graph.blocks import (
    BLOCK_ROWS,
    count_blocks,
    assign_blocks,
    build_junction_links,
)
from tarline.graph.components import connected_components
from tarline.graph.paths import FEWEST_HOPS, shortest_routes
from tarline.operators.predictions import latest
from tarline.operators.scale import prepare_for_skew_join
from tarline.runtime import materialize


@dataclass(frozen=True)
class RoadNetwork:
    """A materialized ``vertices`` table with road ids, partitioned into spatial blocks."""

    vertices: DataFrame
    blocks: int
    block_rows: int

    @classmethod
    def from_predictions(
        cls, predictions: DataFrame, block_rows: int = BLOCK_ROWS
    ) -> RoadNetwork:
        """Build the network from the latest record for each road.

        Records without a valid line geometry are dropped. Invalid lengths default to 0.
        """
        wkt, length = F.col("geometry"), F.col("length")
        latest_records = latest(
            predictions,
            [
                "osm_id",
                "country",
                "osm_surface_class",
                "pred_class",
                "length",
                "geometry",
            ],
        )
        num_blocks = count_blocks(predictions.count(), block_rows)
        start = F.col("start")
        lines = latest_records.filter(geometry.is_valid_line_wkt(wkt)).withColumn(
            "start", geometry.first_vertex(wkt)
        )
        roads = assign_blocks(
            lines, [globe.z_order(start.x, start.y), "osm_id"], num_blocks
        ).select(
            F.monotonically_increasing_id().alias("road"),
            "block",
            "osm_id",
            "country",
            F.when(is_finite(length) & (length > 0), length)
            .otherwise(0.0)
            .alias("metres"),
            model_first_label().alias("label"),
            F.arrays_zip(
                geometry.x_coordinates(wkt).alias("x"),
                geometry.y_coordinates(wkt).alias("y"),
            ).alias("points"),
        )
        vertices = roads.select(
            "*", F.posexplode("points").alias("position", "point")
        ).select(
            "*", "point.x", "point.y", F.monotonically_increasing_id().alias("vertex")
        )
        return cls(
            materialize(vertices.drop("points", "point")), num_blocks, block_rows
        )

    @property
    def roads(self) -> DataFrame:
        """One row per ``road``, with its ``osm_id``, ``country``, ``metres`` and ``label``."""
        return self.vertices.filter(F.col("position") == 0).select(
            "road", "osm_id", "country", "metres", "label"
        )

    def with_components(self, roads: DataFrame, links: DataFrame) -> DataFrame:
        """Add each road's connected ``component`` from ``links``; isolated roads form their own."""
        edges = links.select("road", "first_road", "block").toDF(
            "node", "other", "block"
        )
        components = connected_components(edges, self.blocks, self.block_rows).toDF(
            "road", "component"
        )
        return roads.join(components, "road", "left").withColumn(
            "component", F.coalesce("component", "road")
        )


def has_label(label: str) -> Column:
    """Return a null-safe check that a road's label equals ``label``."""
    return F.col("label").eqNullSafe(label)


def road_components(network: RoadNetwork) -> DataFrame:
    """Return each road with its component's minimum id, road count and length in kilometres."""
    roads = network.with_components(
        network.roads, build_junction_links(network.vertices)
    )
    component_stats = roads.groupBy("component").agg(
        F.min("osm_id").alias("first_id"),
        F.count("*").alias("component_roads"),
        km("metres").alias("component_km"),
    )
    return roads.join(prepare_for_skew_join(component_stats), "component").select(
        "osm_id",
        F.col("first_id").alias("component"),
        "component_roads",
        "component_km",
    )


def paved_connectivity(network: RoadNetwork) -> DataFrame:
    """Summarize paved components per country, including the largest one's share of paved length."""
    is_paved_with_country = has_label(PAVED) & F.col("country").isNotNull()
    roads = network.with_components(
        network.roads.filter(is_paved_with_country),
        build_junction_links(
            network.vertices.filter(is_paved_with_country), ["country"]
        ),
    )
    component_stats = roads.groupBy("country", "component").agg(
        F.count("*").alias("roads"), F.sum("metres").alias("metres")
    )
    return component_stats.groupBy("country").agg(
        F.sum("roads").alias("paved_roads"),
        F.count("*").alias("islands"),
        F.count_if(F.col("roads") == 1).alias("lone_roads"),
        km("metres").alias("paved_km"),
        (F.max("metres") / 1000).alias("largest_km"),
        F.try_divide(F.max("metres"), F.sum("metres")).alias("largest_share"),
    )


def paving_candidates(network: RoadNetwork) -> DataFrame:
    """Find unpaved roads linking multiple paved components and the length paving would connect."""
    paved_vertices = network.vertices.filter(has_label(PAVED))
    paved_roads = network.with_components(
        network.roads.filter(has_label(PAVED)), build_junction_links(paved_vertices)
    )
    component_lengths = paved_roads.groupBy("component").agg(
        F.sum("metres").alias("island_m")
    )
    # All paved roads at a point share a component, so any of them can be used to look it up.
    point_components = (
        paved_vertices.groupBy("x", "y")
        .agg(F.min("road").alias("road"))
        .join(paved_roads.select("road", "component"), "road")
    )
    candidate_columns = ["osm_id", "country", "metres"]
    adjacent_components = (
        network.vertices.filter(has_label(UNPAVED))
        .join(point_components, ["x", "y"])
        .select(*candidate_columns, "component")
        .distinct()
    )
    gains = (
        adjacent_components.join(prepare_for_skew_join(component_lengths), "component")
        .groupBy(candidate_columns)
        .agg(
            F.count("*").alias("islands"),
            km("island_m").alias("joined_km"),
            ((F.sum("island_m") - F.max("island_m")) / 1000).alias("gained_km"),
        )
    )
    return gains.filter(F.col("islands") > 1).withColumnRenamed("metres", "road_m")


def distance_to_paved(network: RoadNetwork) -> DataFrame:
    """Compute each road's ``distance_m`` and ``hops`` to a paved road, minimized independently."""
    links = materialize(build_junction_links(network.vertices))
    sources = links.filter(has_label(PAVED)).withColumn(
        "search", F.explode(F.lit([0, FEWEST_HOPS]))
    )
    is_hop_search = F.col("search") == FEWEST_HOPS
    routes = (
        shortest_routes(links.filter(~has_label(PAVED)), sources, network.blocks)
        .groupBy("road")
        .agg(
            F.min(F.when(~is_hop_search, F.col("distance"))).alias("distance"),
            F.min(F.when(is_hop_search, F.col("hops"))).alias("hops"),
        )
    )
    return network.roads.join(routes, "road", "left").select(
        "osm_id",
        F.when(has_label(PAVED), 0.0).otherwise(F.col("distance")).alias("distance_m"),
        F.when(has_label(PAVED), 0).otherwise(F.col("hops")).alias("hops"),
    )
