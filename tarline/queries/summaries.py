"""Queries that summarize paved road length and the coverage and quality of surface labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarline.operators import summaries
from tarline.queries.common import (
    ENRICHED,
    LATEST_PREDICTIONS,
    COUNTRY_TOKENS,
    current_predictions,
    enriched_rows,
    km_sql,
    parsed_geometry_sql,
    tables,
)

_KM_BY_LABEL = f"""count(*) AS roads, {km_sql("length")} AS total_km,
    {km_sql("length", "label = 'paved'")} AS paved_km,
    {km_sql("length", "label = 'unpaved'")} AS unpaved_km"""


def surface_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up paved share and kilometres at global, continent, country and urban/rural levels."""
    return summaries.surface_rollup(current_predictions(spark, data_dir))


SURFACE_ROLLUP_SQL = f"""
SELECT (3 - grouping(continent) - grouping(country) - grouping(setting))::INTEGER AS depth,
    continent, country, setting, {_KM_BY_LABEL},
    paved_km / nullif(paved_km + unpaved_km, 0) AS paved_share
FROM (SELECT *, CASE urban WHEN 1 THEN 'urban' WHEN 0 THEN 'rural' ELSE 'unknown' END AS setting
      FROM {LATEST_PREDICTIONS})
GROUP BY ROLLUP (continent, country, setting) HAVING count(*) > 0"""


def surface_by_highway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare OSM-priority and model-priority paved kilometres by country and highway type."""
    return summaries.surface_by_highway(enriched_rows(spark, data_dir))


SURFACE_BY_HIGHWAY_SQL = f"""
SELECT export_country, highway, count(*) AS road_rows, {km_sql("osm_length")} AS total_km,
    {km_sql("osm_length", "a = 'paved'")} AS paved_osm_km,
    {km_sql("osm_length", "b = 'paved'")} AS paved_dl_km,
    {km_sql("osm_length", "a = 'paved' AND b = 'unpaved' OR a = 'unpaved' AND b = 'paved'")}
        AS disputed_km
FROM (SELECT *, combined_surface_osm_priority AS a, combined_surface_DL_priority AS b
      FROM {ENRICHED})
GROUP BY 1, 2"""


def urban_area_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 urban areas per country by unpaved road length."""
    return summaries.urban_area_ranking(current_predictions(spark, data_dir))


URBAN_AREA_RANKING_SQL = f"""
WITH towns AS (
    SELECT country, urban_area, count(*) AS roads, sum(floor(length))::BIGINT AS total_m,
        (sum(floor(length)) FILTER (label = 'unpaved'))::BIGINT AS unpaved_m
    FROM {LATEST_PREDICTIONS}
    WHERE urban = 1 AND country IS NOT NULL AND urban_area IS NOT NULL
        AND isfinite(length) AND length >= 0
    GROUP BY 1, 2)
SELECT country,
    (row_number() OVER (PARTITION BY country ORDER BY unpaved_m DESC, urban_area))::INTEGER
        AS place,
    urban_area, roads, total_m, unpaved_m
FROM towns WHERE unpaved_m > 0 QUALIFY place <= 10"""


def model_map_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate model predictions against OSM surface classes for each country."""
    return summaries.model_map_agreement(current_predictions(spark, data_dir))


MODEL_MAP_AGREEMENT_SQL = f"""
WITH roads AS (
    SELECT country, length, osm_surface_class = 'paved' AS truth, pred_class = 'paved' AS guess
    FROM {LATEST_PREDICTIONS}
    WHERE osm_surface_class IN ('paved', 'unpaved') AND pred_class IN ('paved', 'unpaved'))
SELECT country, count(*) FILTER (truth AND guess) AS both_paved,
    count(*) FILTER (NOT truth AND NOT guess) AS both_unpaved,
    count(*) FILTER (guess AND NOT truth) AS model_only_paved,
    count(*) FILTER (truth AND NOT guess) AS map_only_paved,
    count(*) FILTER (truth = guess) / count(*) AS accuracy,
    both_paved / nullif(count(*) FILTER (guess), 0) AS paved_precision,
    both_paved / nullif(count(*) FILTER (truth), 0) AS paved_recall,
    1 - count(*) * count(*) FILTER (truth <> guess) / nullif(
        count(*) FILTER (truth) * count(*) FILTER (NOT guess)
        + count(*) FILTER (guess) * count(*) FILTER (NOT truth), 0) AS kappa,
    {km_sql("length", "truth <> guess")} AS disputed_km
FROM roads GROUP BY 1"""


def label_source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each country's roads by surface label source: OSM, the model, both or neither."""
    return summaries.label_sources(enriched_rows(spark, data_dir))


LABEL_SOURCE_BREAKDOWN_SQL = f"""
SELECT export_country,
    CASE WHEN mapped AND modelled THEN if(osm_surface_class = pred_class, 'agree', 'conflict')
        WHEN mapped THEN 'map_only' WHEN modelled THEN 'model_only' ELSE 'neither' END
        AS label_source,
    count(*) AS road_rows, count(*) / sum(count(*)) OVER (PARTITION BY export_country) AS row_share,
    {km_sql("osm_length")} AS km, {km_sql("predicted_length")} AS seen_km
FROM (SELECT *, osm_surface_class IN ('paved', 'unpaved') AS mapped,
          pred_class IN ('paved', 'unpaved') AS modelled FROM {ENRICHED})
GROUP BY 1, 2"""


def imagery_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report imagery age and the number of roads edited since capture, by country and year."""
    return summaries.imagery_age(current_predictions(spark, data_dir))


IMAGERY_AGE_SQL = f"""
SELECT country, year(mean_timestamp)::INTEGER AS image_year, count(*) AS roads,
    count(*) FILTER (changeset_timestamp > mean_timestamp) AS edited_since,
    {km_sql("predicted_length")} AS seen_km,
    median((delivered_at::DATE - mean_timestamp::DATE)::DOUBLE) AS median_age_days
FROM {LATEST_PREDICTIONS} WHERE pred_class IS NOT NULL GROUP BY 1, 2"""


def mapping_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top 100 roads without a surface tag, ranked by predicted length."""
    return summaries.mapping_candidates(
        current_predictions(spark, data_dir), tables(spark, data_dir).osm_elements()
    )


MAPPING_CANDIDATES_SQL = f"""
SELECT country,
    (row_number() OVER (PARTITION BY country ORDER BY predicted_length DESC, osm_id))::INTEGER
        AS place,
    osm_id, pred_class, predicted_length,
    (SELECT min(tags['name']) FROM osm_elements e WHERE e.osm_id = r.osm_id) AS name
FROM {LATEST_PREDICTIONS} r
WHERE country IS NOT NULL AND osm_tags_surface IS NULL AND pred_class IN ('paved', 'unpaved')
    AND isfinite(predicted_length) AND predicted_length > 0
    AND NOT EXISTS (FROM osm_elements e WHERE e.osm_id = r.osm_id AND tags['surface'] IS NOT NULL)
QUALIFY place <= 100"""


def border_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the roads shared by each pair of countries."""
    return summaries.border_roads(current_predictions(spark, data_dir))


BORDER_ROADS_SQL = f"""
WITH coded AS (SELECT osm_id, length, label, unnest({COUNTRY_TOKENS}) AS code FROM {LATEST_PREDICTIONS})
SELECT a.code AS country_a, b.code AS country_b, count(*) AS roads, {km_sql("a.length")} AS km,
    {km_sql("a.length", "a.label = 'unpaved'")} AS unpaved_km
FROM coded a JOIN coded b ON a.osm_id = b.osm_id AND a.code < b.code GROUP BY 1, 2"""


def surface_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paved and unpaved kilometres by map tile at three zoom levels."""
    return summaries.surface_tiles(current_predictions(spark, data_dir))


SURFACE_TILES_SQL = f"""
SELECT zoom, floor((x + 180) / 360 * 2 ** zoom)::INTEGER AS tile_x,
    floor((1 - ln(tan(radians(y)) + 1 / cos(radians(y))) / pi()) / 2 * 2 ** zoom)::INTEGER
        AS tile_y,
    {_KM_BY_LABEL}
FROM (SELECT length, label, unnest([6, 10, 14]) AS zoom,
          (list_min(xs) + list_max(xs)) / 2 AS x, (list_min(ys) + list_max(ys)) / 2 AS y
      FROM {parsed_geometry_sql(LATEST_PREDICTIONS)})
WHERE x >= -180 AND x < 180 AND abs(y) <= 85 GROUP BY 1, 2, 3"""


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample up to 20 predictions per country and class for manual review."""
    return summaries.review_sample(current_predictions(spark, data_dir))


REVIEW_SAMPLE_SQL = f"""
SELECT osm_id, country, pred_class,
    (row_number() OVER (PARTITION BY country, pred_class ORDER BY sha256(osm_id)))::INTEGER
        AS place,
    count(*) OVER (PARTITION BY country, pred_class) AS stratum_roads,
    stratum_roads / least(stratum_roads, 20) AS weight
FROM {LATEST_PREDICTIONS} WHERE country IS NOT NULL AND pred_class IN ('paved', 'unpaved')
QUALIFY place <= 20"""
