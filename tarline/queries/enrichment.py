"""Queries for the end-to-end enrichment pipeline and its individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarline import storage
from tarline.operators.enrich import join_roads_to_predictions, predicted
from tarline.operators.predictions import distinct_export_countries
from tarline.operators.scale import prepare_lookup
from tarline.operators.stats import LABEL_COLUMN, road_stats
from tarline.plans import enrich
from tarline.queries.catalog import ingest_into
from tarline.queries.common import (
    ENRICHED,
    PUBLISHED_METRICS,
    ROADS,
    ROUNDED_GEOMETRY,
    COUNTRY_PREDICTIONS,
    current_predictions,
    enriched_rows,
    export_roads,
    tables,
)
from tarline.runtime import new_temp_path


def enrich_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every country's export to the predictions, publish the files and return their rows."""
    inputs = tables(spark, data_dir)
    roads = enrich.publish_enriched(
        inputs.road_exports(),
        inputs.predictions(),
        inputs.surface_classes(),
        new_temp_path(spark, "enriched"),
    )
    return roads.drop("file_name", "crs", "geometry_status")


ENRICH_ROADS_SQL = f"""
SELECT * EXCLUDE (file_name, geometry), {ROUNDED_GEOMETRY} AS geometry FROM {ENRICHED}"""


def enrich_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the latest exports, write enriched files and return each country's status."""
    return ingest_and_enrich(spark, data_dir, new_temp_path(spark, "enriched-files"))


def ingest_and_enrich(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Ingest and enrich exports, writing to ``downloads`` and ``enriched`` under ``output_dir``."""
    inputs = tables(spark, data_dir)
    ingest_into(spark, data_dir, output_dir)
    return enrich.enrich_export_files(
        storage.join(output_dir, "downloads"),
        inputs.predictions(),
        inputs.surface_classes(),
        storage.join(output_dir, "enriched"),
    )


def enriched_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute paved, unpaved and unlabelled road kilometres per country without writing files."""
    return road_stats(enriched_rows(spark, data_dir))


ENRICHED_COUNTRY_STATS_SQL = f"""
SELECT lower(export_country) AS country, {PUBLISHED_METRICS} FROM {ENRICHED} GROUP BY 1"""


def join_roads_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join export roads to predictions, returning the class and length of each match."""
    joined = join_roads_to_predictions(
        export_roads(spark, data_dir), current_predictions(spark, data_dir)
    )
    prediction_cols = [
        predicted(name).alias(name)
        for name in ("country_iso_a3", "pred_class", "osm_length")
    ]
    return joined.select("export_country", "feature_id", "osm_number", *prediction_cols)


JOIN_ROADS_PREDICTIONS_SQL = f"""
SELECT r.export_country, feature_id, osm_number, country_iso_a3, pred_class, osm_length
FROM {ROADS} r
LEFT JOIN {COUNTRY_PREDICTIONS} p ON p.export_country = r.export_country AND p.osm_id = r.osm_number"""


def override_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's highway and surface tags, preferring prediction over export values."""
    return enriched_rows(spark, data_dir).select("feature_id", "highway", "surface")


OVERRIDE_TAGS_SQL = f"SELECT feature_id, highway, surface FROM {ENRICHED}"


def surface_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's OSM surface class."""
    return enriched_rows(spark, data_dir).select("feature_id", "osm_surface_class")


SURFACE_CLASS_SQL = f"SELECT feature_id, osm_surface_class FROM {ENRICHED}"


def surface_osm_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's surface label, with OSM taking precedence over the model."""
    return enriched_rows(spark, data_dir).select(
        "feature_id", "combined_surface_osm_priority"
    )


SURFACE_OSM_PRIORITY_SQL = (
    f"SELECT feature_id, combined_surface_osm_priority FROM {ENRICHED}"
)


def surface_dl_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's surface label, with the model taking precedence over OSM."""
    return enriched_rows(spark, data_dir).select("feature_id", LABEL_COLUMN)


SURFACE_DL_PRIORITY_SQL = f"SELECT feature_id, {LABEL_COLUMN} FROM {ENRICHED}"


def enriched_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched rows in published column order, with the export geometry unchanged."""
    return enriched_rows(spark, data_dir).drop("file_name", "crs")


ENRICHED_LAYOUT_SQL = f"SELECT * EXCLUDE (file_name) FROM {ENRICHED}"


def pad_unpredicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published rows for countries without any predictions."""
    countries = prepare_lookup(
        distinct_export_countries(current_predictions(spark, data_dir))
    )
    return enriched_layout(spark, data_dir).join(
        countries, "export_country", "left_anti"
    )


PAD_UNPREDICTED_SQL = f"""
{ENRICHED_LAYOUT_SQL} WHERE export_country NOT IN (SELECT export_country FROM {COUNTRY_PREDICTIONS})"""
