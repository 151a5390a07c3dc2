"""Rank unpaved roads by estimated betweenness centrality."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarline.functions.surface import UNPAVED
from tarline.graph.blocks import count_blocks, build_junction_links
from tarline.graph.local_traffic import fits_one_block, count_local_trips
from tarline.graph.traffic import trips_through
from tarline.operators.network import RoadNetwork, has_label
from tarline.operators.scale import number_rows, prepare_for_skew_join, top_per_group
from tarline.runtime import materialize

TOLERANCE = 0.05
SEARCHES_PER_TASK = 16
# Longer roads are data errors. Their lengths are capped at this value to keep sums exact.
MAX_ROAD_LENGTH_M = 1e9


def rank_critical_unpaved_links(
    network: RoadNetwork, tolerance: float = TOLERANCE
) -> DataFrame:
    """Rank unpaved roads by the estimated share of all shortest paths that pass through them.

    A trip is the shortest path between two roads of a connected component, by length in
    millimetres and then by hop count. Paths that tie on both share the trip equally.

    Paths are computed from a sample of each component's roads to all its other roads. A road's
    share of the trips from one source is between 0 and 1, so 1 / (2 * tolerance)**2 sources keep
    the standard error of its share of the component's trips within ``tolerance``, regardless of
    component size. Components no larger than the sample are counted exactly.
    ``trip_share_error`` is the standard error estimated from the sample.
    """
    sample_size = max(math.ceil(round((2 * tolerance) ** -2, 6)), 2)
    links = materialize(build_junction_links(network.vertices))
    roads_with_components = network.with_components(network.roads, links)
    component_stats = roads_with_components.groupBy("component").agg(
        F.count("*").alias("component_roads"),
        F.bool_or(has_label(UNPAVED)).alias("has_unpaved"),
        fits_one_block(F.count("*"), F.sum(_millimetres()), network.block_rows).alias(
            "is_small"
        ),
    )
    roads = materialize(
        roads_with_components.join(prepare_for_skew_join(component_stats), "component")
    )
    size = F.col("component_roads").cast("double")
    needs_scoring = F.col("has_unpaved") & (size > 2)
    is_small = needs_scoring & F.col("is_small")
    is_large = needs_scoring & ~F.col("is_small")
    totals = roads.agg(
        F.sum((size - 1) / 2), F.count_if(is_small), F.count_if(is_large)
    )
    total_trips, small_component_rows, large_component_rows = totals.first()

    num_blocks = count_blocks(small_component_rows, network.block_rows)
    trip_counts = _count_small_component_trips(
        roads.filter(is_small), links, sample_size, num_blocks
    )
    if large_component_rows:
        trip_counts = trip_counts.union(
            _count_large_component_trips(
                network, roads.filter(is_large), links, sample_size
            )
        )
    num_sources = F.least(size, F.lit(sample_size))
    mean, mean_square = (
        F.coalesce(name, F.lit(0.0)) / num_sources for name in ("passes", "squares")
    )
    variance = F.try_divide(
        (mean_square - mean**2) * (1 - num_sources / size), num_sources - 1
    )
    # Divide by two because each trip is counted from both endpoints.
    trips = F.round(F.least(mean * size, (size - 1) * (size - 2)) / 2, 3)
    standard_error = F.sqrt(F.greatest(variance, F.lit(0.0))) * size / 2
    scored = (
        roads.filter(has_label(UNPAVED))
        .join(trip_counts, "road", "left")
        .select(
            "osm_id",
            "country",
            F.col("metres").alias("road_m"),
            "component_roads",
            trips.alias("trips"),
            (trips / (total_trips or 1)).alias("trip_share"),
            (F.round(standard_error, 3) / (total_trips or 1)).alias("trip_share_error"),
        )
    )
    return number_rows(scored, [], [F.desc("trips"), "osm_id"]).select(
        "place", *scored.columns
    )


def _millimetres() -> Column:
    return F.rint(F.least("metres", F.lit(MAX_ROAD_LENGTH_M)) * 1000)


def _sample_order() -> list[Column]:
    return [F.xxhash64("osm_id"), F.col("osm_id")]


def _count_small_component_trips(
    roads: DataFrame, links: DataFrame, sample_size: int, num_blocks: int
) -> DataFrame:
    """Hash-partition by component and count trips from up to ``sample_size`` roads in each."""
    num_blocks = max(num_blocks, roads.sparkSession.sparkContext.defaultParallelism)
    block = F.pmod(F.hash("component"), F.lit(num_blocks))
    search_id = (
        F.row_number().over(Window.partitionBy("component").orderBy(*_sample_order()))
        - 1
    )
    indexed_roads = roads.withColumns(
        {
            "block": block,
            "metres": _millimetres(),
            "search": F.when(search_id < sample_size, search_id),
        }
    )
    junctions = links.select("road", "junction").repartition("road").distinct()
    return materialize(
        count_local_trips(indexed_roads.join(junctions, "road"), num_blocks)
    )


def _count_large_component_trips(
    network: RoadNetwork, roads: DataFrame, links: DataFrame, sample_size: int
) -> DataFrame:
    """Count trips through each road from up to ``sample_size`` source roads per component.

    Searches run in batches of ``SEARCHES_PER_TASK``. Each batch (``lane``) has its own replica of
    the blocks.
    """
    num_blocks = network.blocks
    num_batches = math.ceil(sample_size / SEARCHES_PER_TASK)
    last_batch = (
        F.least("component_roads", F.lit(sample_size)) - 1
    ) / SEARCHES_PER_TASK
    batch_id = F.explode(F.sequence(F.lit(0), last_batch.cast("int")))
    component_links = links.join(roads.select("road", "component_roads"), "road")
    replicated_links = (
        component_links.dropDuplicates(["road", "junction"])
        .withColumn("lane", batch_id)
        .select(
            (F.col("lane") * num_blocks + F.col("block")).alias("block"),
            "lane",
            "road",
            _millimetres().alias("metres"),
            (F.col("junction") * num_batches + F.col("lane")).alias("junction"),
            "on_edge",
        )
    )
    replicated_links = materialize(replicated_links)

    sampled = top_per_group(roads, ["component"], _sample_order(), sample_size)
    search_id = F.col("place") - 1
    searches = sampled.select(
        "road", (search_id / SEARCHES_PER_TASK).cast("int"), search_id
    )
    sources = materialize(
        replicated_links.join(searches.toDF("road", "lane", "search"), ["road", "lane"])
    )
    return materialize(
        trips_through(replicated_links, sources, num_blocks * num_batches)
    )
