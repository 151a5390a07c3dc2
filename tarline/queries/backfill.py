"""Queries for the end-to-end backfill and its individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarline.functions.measures import km
from tarline.functions.surface import PAVED
from tarline.operators import backfill
from tarline.operators.backfill import PUBLISHED_TAGS
from tarline.operators.stats import LABEL_COLUMN
from tarline.plans import backfill as jobs
from tarline.queries.common import (
    SELECTED_EXPORT_FILES,
    CURRENT_PREDICTIONS,
    DELIVERED_PREDICTIONS,
    PREDICTION_NUMBER,
    current_predictions,
    km_sql,
    tables,
)
from tarline.runtime import new_temp_path
from tarline.settings import SMALL_COUNTRIES, UNITED_STATES, Backfill

_TAG_COLUMNS = ", ".join(f"tags['{tag}'] AS {tag}" for tag in PUBLISHED_TAGS)
_ELEMENTS = f"(SELECT osm_id, osm_type, {_TAG_COLUMNS} FROM osm_elements)"
_WAY_KEYS = f"(SELECT 'way/' || {PREDICTION_NUMBER} FROM {CURRENT_PREDICTIONS})"


def _backfill_sql(predictions_sql: str, countries_sql: str) -> str:
    return f"""
WITH p AS (
    SELECT *, {PREDICTION_NUMBER} AS osm_number
    FROM {predictions_sql} JOIN ({countries_sql}) m(country, output_country) USING (country)),
e AS (
    FROM {_ELEMENTS}
    JOIN (SELECT DISTINCT country, 'way/' || osm_number AS osm_id FROM p) USING (osm_id))
SELECT output_country, continent, country AS country_iso_a2, country_iso_a3, urban, urban_area,
    osm_number AS osm_id, osm_type, osm_tags_highway AS highway, osm_tags_surface AS surface,
    smoothness, osm_surface_class, pred_class, pred_label, combined_surface_osm_priority,
    combined_surface_dl_priority AS "combined_surface_DL_priority",
    changeset_timestamp AS osm_changeset_timestamp, mean_timestamp AS dl_mean_timestamp,
    if(isnan(length), NULL, length) AS osm_length,
    if(isnan(predicted_length), NULL, predicted_length) AS predicted_length,
    n_of_predictions_used, name, width, lanes, oneway, bridge, layer, source, geometry
FROM p LEFT JOIN e USING (country, osm_id)"""


def _publish(spark: SparkSession, data_dir: str, config: Backfill) -> DataFrame:
    inputs = tables(spark, data_dir)
    return jobs.publish_backfill(
        inputs.predictions(),
        inputs.osm_elements(),
        config,
        new_temp_path(spark, "backfilled"),
    )


def backfill_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish Tajikistan and Kosovo from current predictions and raw OSM tags."""
    return _publish(spark, data_dir, SMALL_COUNTRIES)


BACKFILL_ROADS_SQL = _backfill_sql(
    CURRENT_PREDICTIONS, "VALUES ('TJ', 'TJK'), ('XK', 'XKK')"
)


def backfill_usa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the United States from older and current predictions and raw OSM tags."""
    return _publish(spark, data_dir, UNITED_STATES)


BACKFILL_USA_SQL = _backfill_sql(DELIVERED_PREDICTIONS, "VALUES ('US', 'USA')")


def backfill_missing_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all known countries without an export into one table; return per-country metrics."""
    inputs = tables(spark, data_dir)
    roads = jobs.backfill_missing_countries(
        inputs.predictions(),
        inputs.osm_elements(),
        inputs.road_exports(),
        inputs.country_codes(),
        new_temp_path(spark, "backfilled"),
    )
    return roads.groupBy("output_country").agg(
        F.count("*").alias("road_rows"),
        F.count("osm_type").alias("typed_rows"),
        F.count("name").alias("named_rows"),
        km("osm_length").alias("total_road_length"),
        km("osm_length", F.col(LABEL_COLUMN) == PAVED).alias("total_paved_length"),
    )


_MISSING_COUNTRIES = f"""
    FROM (FROM country_codes UNION SELECT 'XK', 'XKK')
    WHERE alpha3 NOT IN (SELECT export_country FROM {SELECTED_EXPORT_FILES})"""
BACKFILL_MISSING_COUNTRIES_SQL = f"""
SELECT output_country, count(*) AS road_rows, count(osm_type) AS typed_rows,
    count(name) AS named_rows, {km_sql("osm_length")} AS total_road_length,
    {km_sql("osm_length", f"{LABEL_COLUMN} = 'paved'")} AS total_paved_length
FROM ({_backfill_sql(CURRENT_PREDICTIONS, _MISSING_COUNTRIES)}) GROUP BY 1"""


def backfill_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a backfill would publish for every known country."""
    inputs = tables(spark, data_dir)
    country_codes = inputs.country_codes().toDF("country", "output_country")
    return backfill.backfill_roads(
        current_predictions(spark, data_dir).join(country_codes, "country"),
        inputs.osm_elements(),
    )


BACKFILL_LAYOUT_SQL = _backfill_sql(CURRENT_PREDICTIONS, "FROM country_codes")


def configured_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current predictions for the configured backfill countries, with their output code."""
    countries = {**SMALL_COUNTRIES.countries, **UNITED_STATES.countries}
    predictions = backfill.filter_by_countries(
        current_predictions(spark, data_dir), countries
    )
    return predictions.select("output_country", "country", "osm_id", "source_file")


CONFIGURED_COUNTRIES_SQL = f"""
SELECT output_country, country, osm_id, source_file FROM {CURRENT_PREDICTIONS}
JOIN (VALUES ('TJ', 'TJK'), ('XK', 'XKK'), ('US', 'USA')) m(country, output_country) USING (country)
"""


def scan_osm_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, type and published tags of every raw OSM element."""
    return backfill.extract_element_tags(tables(spark, data_dir).osm_elements())


SCAN_OSM_SOURCE_SQL = f"SELECT * FROM {_ELEMENTS}"


def extract_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published tags of every OSM way that has a current prediction."""
    return backfill.filter_predicted_ways(
        scan_osm_source(spark, data_dir), current_predictions(spark, data_dir)
    )


EXTRACT_TAGS_SQL = f"SELECT * FROM {_ELEMENTS} WHERE osm_id IN {_WAY_KEYS}"


def semi_join_osm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and type of each OSM element referenced by a current prediction."""
    return extract_tags(spark, data_dir).select("osm_id", "osm_type")


SEMI_JOIN_OSM_SQL = (
    f"SELECT osm_id, osm_type FROM osm_elements WHERE osm_id IN {_WAY_KEYS}"
)


def join_predictions_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join current predictions to the type and tags of their OSM ways."""
    joined = backfill.with_way_tags(
        current_predictions(spark, data_dir), tables(spark, data_dir).osm_elements()
    )
    return joined.select("osm_id", "source_file", "osm_type", *PUBLISHED_TAGS)


JOIN_PREDICTIONS_TAGS_SQL = f"""
SELECT * FROM (SELECT osm_id, source_file FROM {CURRENT_PREDICTIONS})
LEFT JOIN ({EXTRACT_TAGS_SQL}) USING (osm_id)"""
