"""Shared input loaders and SQL fragments for the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarline.operators.enrich import enrich_roads
from tarline.operators.exports import select_export_roads
from tarline.operators.predictions import current
from tarline.schemas import PREDICTIONS
from tarline.sources.inputs import Inputs

tables = Inputs.in_folder


def current_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current model's predictions."""
    return current(tables(spark, data_dir).predictions())


def export_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the roads from each country's selected export file."""
    return select_export_roads(tables(spark, data_dir).road_exports())


def enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched export roads without writing any output."""
    surface_classes = tables(spark, data_dir).surface_classes()
    return enrich_roads(
        export_roads(spark, data_dir),
        current_predictions(spark, data_dir),
        surface_classes,
    )


def km_sql(metres: str, where: str = "true") -> str:
    """Build SQL that sums lengths in metres, ignoring NaN, and converts to kilometres."""
    return (
        f"coalesce(sum({metres}) FILTER (NOT isnan({metres}) AND ({where})), 0) / 1000"
    )


def metrics_sql(length: str, label: str, surface: str) -> str:
    """Build SQL for the five road length metrics, in kilometres."""
    return f"""
        {km_sql(length)} AS total_road_length,
        {km_sql(length, f"{label} = 'unpaved'")} AS total_unpaved_length,
        {km_sql(length, f"{label} = 'paved'")} AS total_paved_length,
        {km_sql(length, f"{label} IS NULL")} AS total_missing_length,
        {km_sql("predicted_length", f"{surface} IS NULL")} AS provided_length"""


def latest_sql(predictions: str) -> str:
    """Build SQL for the latest row per road, with a ``label`` preferring the model over OSM."""
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in ["delivered_at", *PREDICTIONS.names]
    )
    return f"""(
    SELECT *, coalesce(pred_class, osm_surface_class) AS label FROM {predictions}
    WHERE osm_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY osm_id ORDER BY {order_by}) = 1)"""


CURRENT_PREDICTIONS = (
    "(FROM predictions WHERE source_file GLOB 'predictions_updated_*.parquet')"
)
DELIVERED_PREDICTIONS = (
    "(FROM predictions WHERE source_file GLOB 'predictions_*.parquet')"
)
PREVIOUS_PREDICTIONS = f"(FROM {DELIVERED_PREDICTIONS} WHERE NOT source_file GLOB 'predictions_updated_*.parquet')"
LATEST_PREDICTIONS = latest_sql(CURRENT_PREDICTIONS)
COUNTRY_TOKENS = "list_distinct(regexp_extract_all(upper(country_iso_a3), '[A-Z]+'))"
PREDICTION_NUMBER = "TRY_CAST(regexp_extract(osm_id, '/([0-9]+)$', 1) AS BIGINT)"
EXPORT_NUMBER = r"""CASE WHEN regexp_full_match(osm_id, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
    THEN TRY_CAST(osm_id AS BIGINT) END"""
PUBLISHED_METRICS = metrics_sql("osm_length", "combined_surface_DL_priority", "surface")

PREDICTION_PROJECTION = f"""
    continent, country AS country_iso_a2, country_iso_a3, urban, urban_area,
    {PREDICTION_NUMBER} AS osm_id, osm_tags_highway, osm_tags_surface, osm_surface_class,
    osm_surface, pred_class, pred_label, combined_surface_osm_priority,
    combined_surface_dl_priority AS "combined_surface_DL_priority",
    changeset_timestamp AS osm_changeset_timestamp, mean_timestamp AS "DL_mean_timestamp",
    if(isnan(length), NULL, length) AS osm_length,
    if(isnan(predicted_length), NULL, predicted_length) AS predicted_length,
    n_of_predictions_used"""
COUNTRY_PREDICTIONS = f"(SELECT unnest({COUNTRY_TOKENS}) AS export_country, {PREDICTION_PROJECTION} FROM {CURRENT_PREDICTIONS})"

EXPORT_FILES = r"""(
    SELECT file_name,
        CASE WHEN starts_with(file_name, 'export_')
            THEN nullif(regexp_extract(lower(file_name), '\.(geojson|gpkg|shp|kml)$', 1), '')
        END AS format,
        CASE WHEN format IS NOT NULL
            THEN nullif(upper(regexp_extract(file_name, '(?s)^export_(.*?)_roads_lines_', 1)), '')
        END AS export_country,
        count(*) AS road_rows
    FROM road_exports GROUP BY file_name)"""
SELECTED_EXPORT_FILES = f"""(
    SELECT export_country, min(file_name) AS file_name FROM {EXPORT_FILES}
    WHERE export_country IS NOT NULL GROUP BY export_country)"""
ROADS = f"""(
    SELECT *, {EXPORT_NUMBER} AS osm_number
    FROM road_exports JOIN {SELECTED_EXPORT_FILES} USING (file_name))"""


def enriched_sql(roads: str, country_predictions: str) -> str:
    """Build SQL for enriched rows, leaving the export geometry unchanged."""
    return f"""(
    WITH p AS {country_predictions},
    r AS (SELECT *, export_country IN (SELECT export_country FROM p) AS predicted FROM {roads})
    SELECT r.export_country, r.feature_id, p.continent, p.country_iso_a2, p.country_iso_a3, p.urban,
        p.urban_area, if(predicted, p.osm_id, r.osm_number) AS osm_id, r.osm_type,
        coalesce(p.osm_tags_highway, r.highway) AS highway,
        coalesce(p.osm_tags_surface, r.surface) AS surface, r.smoothness,
        coalesce(p.osm_surface_class, c.surface_class) AS osm_surface_class,
        p.pred_class, p.pred_label,
        coalesce(p.combined_surface_osm_priority, p.osm_surface_class, c.surface_class,
            p.pred_class) AS combined_surface_osm_priority,
        coalesce(p.pred_class, p.osm_surface_class, c.surface_class)
            AS "combined_surface_DL_priority",
        p.osm_changeset_timestamp, p."DL_mean_timestamp", p.osm_length, p.predicted_length,
        p.n_of_predictions_used, r.name, r.name_en, r.width, r.lanes, r.oneway, r.bridge, r.layer,
        r.source, r.geometry, r.file_name
    FROM r
    LEFT JOIN p ON p.export_country = r.export_country AND p.osm_id = r.osm_number
    LEFT JOIN surface_classes c ON c.surface = if(predicted, r.surface, NULL))"""


ENRICHED = enriched_sql(ROADS, COUNTRY_PREDICTIONS)

# Validate WKT by structure only: uppercase the text and replace every number with 0.
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(E[+-]?[0-9]+)?"
_WKT_STRUCTURE = rf"""trim(regexp_replace(regexp_replace(regexp_replace(
    upper(geometry), '{_NUMBER_PATTERN}', '0', 'g'), '\s*([(),])\s*', '\1', 'g'), '\s+', ' ', 'g'))"""
_FLAT = r"\(0 0(,0 0)+\)"
_HIGH = r"\(0 0 0(,0 0 0)+\)"
IS_PARSEABLE = rf"""coalesce(regexp_full_match({_WKT_STRUCTURE},
    'LINESTRING({_FLAT}|( ?Z)?{_HIGH})'
    || '|MULTILINESTRING(\({_FLAT}(,{_FLAT})*\)|( ?Z)?\({_HIGH}(,{_HIGH})*\))'), false)"""
IS_EMPTY = f"regexp_full_match({_WKT_STRUCTURE}, '(MULTI)?LINESTRING( ?Z)? EMPTY')"
LINES = rf"""CASE WHEN {IS_PARSEABLE} THEN list_transform(
    regexp_extract_all(geometry, '\(([^()]+)\)', 1),
    lambda l: list_transform(string_split(l, ','), lambda p: regexp_extract_all(p, '\S+'))) END"""


def parsed_geometry_sql(relation: str) -> str:
    """Build SQL that adds ``shape``, ``vertices``, ``xs`` and ``ys`` for parseable linestrings."""
    return f"""(
    SELECT *, flatten(shape) AS vertices,
        list_transform(flatten(shape), lambda v: v[1]) AS xs,
        list_transform(flatten(shape), lambda v: v[2]) AS ys
    FROM (SELECT *, CAST({LINES} AS DOUBLE[][][]) AS shape FROM {relation}))"""


# Round half to even using integer arithmetic in units of 10^-18 degrees.
_UNSCALED_VALUE = "abs(replace(n::DECIMAL(38, 18)::VARCHAR, '.', '')::HUGEINT)"
_MILLIONTHS = f"(({_UNSCALED_VALUE} + 499999999999 + {_UNSCALED_VALUE} // 1000000000000 % 2) // 1000000000000)"
_ROUNDED_COORDINATE = f"""rtrim(rtrim(((if(n LIKE '-%', -1, 1) * {_MILLIONTHS})::DECIMAL(30, 0)
    * 0.000001)::VARCHAR, '0'), '.')"""
_GEOMETRY_TYPE = "if(upper(geometry) LIKE '%MULTI%', 'MULTILINESTRING', 'LINESTRING')"
ROUNDED_GEOMETRY = f"""CASE WHEN {IS_EMPTY} THEN {_GEOMETRY_TYPE} || ' EMPTY' ELSE
    {_GEOMETRY_TYPE} || if(len(({LINES})[1][1]) = 3, ' Z ', ' ') || if({_GEOMETRY_TYPE} = 'LINESTRING', '(', '((')
    || array_to_string(list_transform({LINES}, lambda line: array_to_string(list_transform(line,
        lambda point: array_to_string(list_transform(point, lambda n: {_ROUNDED_COORDINATE}), ' ')), ', ')),
        '), (')
    || if({_GEOMETRY_TYPE} = 'LINESTRING', ')', '))') END"""
