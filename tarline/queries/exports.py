"""Queries that select, load and parse road exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarline.functions import geometry
from tarline.functions.ids import export_number
from tarline.functions.names import DEFAULT_NAMING, EXPORT_FORMATS
from tarline.operators.exports import manifest
from tarline.operators.quality import attribute_profile
from tarline.operators.scale import repartition_if_small
from tarline.operators.shapes import describe_geometry, with_outline
from tarline.plans.ingest import load_exports
from tarline.queries.common import (
    EXPORT_FILES,
    EXPORT_NUMBER,
    IS_EMPTY,
    ROUNDED_GEOMETRY,
    parsed_geometry_sql,
    tables,
)
from tarline.runtime import new_temp_path
from tarline.sources.exports import scan_export_archives
from tarline.sources.scan import attribute

_FILE_KEYS = ["download_url", "member"]


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each downloaded file with its format, country and selection status."""
    exports = tables(spark, data_dir).road_exports()
    return manifest(exports.groupBy("file_name").agg(F.count("*").alias("road_rows")))


EXPORT_MANIFEST_SQL = f"""
SELECT file_name, format, export_country,
    CASE WHEN format IS NULL THEN 'unsupported' WHEN export_country IS NULL THEN 'no_country'
        WHEN file_name = min(file_name) OVER (PARTITION BY export_country) THEN 'chosen'
        ELSE 'superseded' END AS status,
    road_rows
FROM {EXPORT_FILES}"""


def export_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export road with the country parsed from its file name."""
    country = DEFAULT_NAMING.export_country(F.col("file_name")).alias("export_country")
    return (
        tables(spark, data_dir)
        .road_exports()
        .select("feature_id", "file_name", country)
    )


EXPORT_COUNTRY_SQL = f"""
SELECT feature_id, file_name, export_country FROM road_exports JOIN {EXPORT_FILES} USING (file_name)
"""


def lenient_id_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export road's raw and numeric OSM ID."""
    numeric_id = export_number(F.col("osm_id")).alias("osm_number")
    return (
        tables(spark, data_dir)
        .road_exports()
        .select("feature_id", "osm_id", numeric_id)
    )


LENIENT_ID_CAST_SQL = (
    f"SELECT feature_id, osm_id, {EXPORT_NUMBER} AS osm_number FROM road_exports"
)


def _load(spark: SparkSession, data_dir: str, formats: Sequence[str]) -> DataFrame:
    scan = scan_export_archives(tables(spark, data_dir).export_archives(), formats)
    return load_exports(scan, new_temp_path(spark, "exports"))


def _read_format(spark: SparkSession, data_dir: str, file_format: str) -> DataFrame:
    attribute_names = ("osm_id", "highway", "surface", "name", "name:en")
    return with_outline(_load(spark, data_dir, [file_format])).select(
        *_FILE_KEYS,
        "position",
        *[attribute(name).alias(name.replace(":", "_")) for name in attribute_names],
        F.size("attributes").alias("attributes"),
        "crs",
        "lines",
        "points",
        "start_x",
        "start_y",
        "end_x",
        "end_y",
        F.when(F.col("points") > 0, F.col("geometry")).alias("geometry"),
    )


def read_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives' GeoJSON exports into a road table and describe each feature."""
    return _read_format(spark, data_dir, "geojson")


def read_gpkg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives' GeoPackage exports into a road table and describe each feature."""
    return _read_format(spark, data_dir, "gpkg")


def read_shapefile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives' Shapefile exports into a road table and describe each feature."""
    return _read_format(spark, data_dir, "shp")


def read_kml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives' KML exports into a road table and describe each feature."""
    return _read_format(spark, data_dir, "kml")


def union_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports of all formats into one road table and profile its attributes."""
    return attribute_profile(_load(spark, data_dir, EXPORT_FORMATS), _FILE_KEYS)


def _geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        tables(spark, data_dir).road_exports().select("feature_id", "geometry")
    )


def geometry_to_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each export road's geometry to GeoJSON, with its type, size and bounding box."""
    return describe_geometry(_geometries(spark, data_dir)).drop("geometry")


def geometry_from_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export road's WKT and return its geometry type, size and bounding box."""
    return geometry_to_geojson(spark, data_dir).drop("geojson")


GEOMETRY_FROM_WKT_SQL = f"""
SELECT feature_id,
    CASE WHEN geometry IS NULL THEN 'missing' WHEN shape IS NOT NULL THEN 'ok'
        WHEN {IS_EMPTY} THEN 'empty' ELSE 'rejected' END AS status,
    CASE WHEN shape IS NOT NULL
        THEN if(geometry ILIKE '%multi%', 'MultiLineString', 'LineString') END AS geometry_type,
    len(vertices[1]) = 3 AS has_z, len(shape)::INTEGER AS lines, len(vertices)::INTEGER AS points,
    list_min(xs) AS min_x, list_min(ys) AS min_y, list_max(xs) AS max_x, list_max(ys) AS max_y
FROM {parsed_geometry_sql("road_exports")}"""


def geometry_to_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived export feature's geometry as WKT at the published precision."""
    features = scan_export_archives(
        tables(spark, data_dir).export_archives()
    ).features()
    return features.select(
        *_FILE_KEYS,
        "position",
        geometry.normalized(F.col("geometry")).alias("geometry"),
    )


def geometry_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export road's geometry as normalized WKT at the published precision."""
    normalized = _geometries(spark, data_dir).withColumn(
        "geometry", geometry.normalized(F.col("geometry"))
    )
    return with_outline(normalized).select("feature_id", "geometry", "points")


GEOMETRY_ROUND_TRIP_SQL = f"""
SELECT feature_id, {ROUNDED_GEOMETRY} AS geometry, coalesce(len(vertices), 0)::INTEGER AS points
FROM {parsed_geometry_sql("road_exports")}"""
