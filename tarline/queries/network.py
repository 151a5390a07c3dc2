"""Graph queries on the road network built from the current predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarline.operators import criticality, network, propagation
from tarline.queries.common import (
    LATEST_PREDICTIONS,
    current_predictions,
    parsed_geometry_sql,
)


def _network(spark: SparkSession, data_dir: str) -> network.RoadNetwork:
    return network.RoadNetwork.from_predictions(current_predictions(spark, data_dir))


def _components_sql(road_filter: str, edge_filter: str = "true") -> str:
    return f"""
WITH RECURSIVE roads AS (
    SELECT osm_id, country, label, xs, ys,
        if(isfinite(length) AND length > 0, length, 0) AS metres
    FROM {parsed_geometry_sql(LATEST_PREDICTIONS)} WHERE shape IS NOT NULL),
points AS (SELECT osm_id, country, label, unnest(xs) AS x, unnest(ys) AS y FROM roads),
member_points AS (FROM points WHERE {road_filter}),
touching AS (
    SELECT DISTINCT a.osm_id AS one, b.osm_id AS other
    FROM member_points a JOIN member_points b USING (x, y) WHERE {edge_filter}),
reach AS (
    SELECT osm_id, osm_id AS origin FROM roads WHERE {road_filter}
    UNION SELECT other, origin FROM reach JOIN touching ON osm_id = one AND origin < other),
members AS (
    FROM roads JOIN (SELECT osm_id, min(origin) AS component FROM reach GROUP BY 1) USING (osm_id))
"""


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each road to its connected component to identify isolated roads."""
    return network.road_components(_network(spark, data_dir))


ROAD_COMPONENTS_SQL = f"""{_components_sql("true")}
SELECT osm_id, component, count(*) OVER w AS component_roads,
    sum(metres) OVER w / 1000 AS component_km
FROM members WINDOW w AS (PARTITION BY component)"""


def paved_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fragmentation of each country's paved network."""
    return network.paved_connectivity(_network(spark, data_dir))


PAVED_CONNECTIVITY_SQL = f"""
{_components_sql("label = 'paved' AND country IS NOT NULL", "a.country = b.country")}
SELECT country, sum(n)::BIGINT AS paved_roads, count(*) AS islands,
    count(*) FILTER (n = 1) AS lone_roads, sum(m) / 1000 AS paved_km, max(m) / 1000 AS largest_km,
    largest_km / nullif(paved_km, 0) AS largest_share
FROM (SELECT country, component, count(*) AS n, sum(metres) AS m FROM members GROUP BY 1, 2)
GROUP BY 1"""


def paving_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unpaved roads that would connect separate paved components if paved."""
    return network.paving_candidates(_network(spark, data_dir))


PAVING_CANDIDATES_SQL = f"""{_components_sql("label = 'paved'")},
touched AS (
    SELECT DISTINCT u.osm_id, component FROM points u
    JOIN member_points p USING (x, y) JOIN members m ON m.osm_id = p.osm_id
    WHERE u.label = 'unpaved')
SELECT osm_id, country, metres AS road_m, count(*) AS islands, sum(m) / 1000 AS joined_km,
    (sum(m) - max(m)) / 1000 AS gained_km
FROM touched JOIN roads USING (osm_id)
JOIN (SELECT component, sum(metres) AS m FROM members GROUP BY 1) USING (component)
GROUP BY 1, 2, 3 HAVING count(*) > 1"""


def distance_to_paved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network distance from each road to the nearest paved road."""
    return network.distance_to_paved(_network(spark, data_dir))


def propagate_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer surfaces for unlabelled roads by propagating labels from adjacent roads."""
    return propagation.propagate_surface(_network(spark, data_dir))


def critical_unpaved_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unpaved roads by the estimated share of shortest paths that pass through them."""
    return criticality.rank_critical_unpaved_links(_network(spark, data_dir))
