"""Queries that write per-country files, read them back and summarize their contents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarline.functions.measures import total
from tarline.functions.names import DEFAULT_NAMING
from tarline.operators.exports import select_export_files
from tarline.operators.shapes import with_outline
from tarline.queries.common import (
    SELECTED_EXPORT_FILES,
    ROADS,
    export_roads,
    parsed_geometry_sql,
    tables,
)
from tarline.runtime import new_temp_path
from tarline.schemas import EXPORT_ATTRIBUTES, EXPORT_EXTRAS
from tarline.sinks.road_files import FORMATS, FileLayout, replace_road_files
from tarline.sources.folders import list_files
from tarline.sources.scan import attribute, scan_archives, scan_files

# Each part file holds at most ceil(total roads / TARGET_TOTAL_PARTS) rows.
TARGET_TOTAL_PARTS = 200

_ATTRIBUTES = ("feature_id", *EXPORT_ATTRIBUTES, *EXPORT_EXTRAS)
_STEM = "'pub_' || lower(export_country) || '_roadsurface_lines'"


def published_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export country's published file name, without the extension."""
    stem = DEFAULT_NAMING.published_stem(F.col("export_country")).alias(
        "published_name"
    )
    return select_export_files(tables(spark, data_dir).road_exports()).select(
        "export_country", stem
    )


PUBLISHED_NAME_SQL = (
    f"SELECT export_country, {_STEM} AS published_name FROM {SELECTED_EXPORT_FILES}"
)


def _write_and_summarize(
    spark: SparkSession, data_dir: str, layout: FileLayout, *extra_aggs: Column
) -> DataFrame:
    output_dir = new_temp_path(spark, "published")
    replace_road_files(export_roads(spark, data_dir), output_dir, _ATTRIBUTES, layout)
    scan = scan_files(list_files(spark, output_dir), columns=["name", "surface"])
    return scan.transform(with_outline).files(
        F.count_if(F.col("position").isNotNull() & (F.col("points") == 0)).alias(
            "without_points"
        ),
        total("points").alias("points"),
        total(F.length(attribute("name"))).alias("name_chars"),
        F.min("min_x").alias("min_x"),
        F.min("min_y").alias("min_y"),
        F.max("max_x").alias("max_x"),
        F.max("max_y").alias("max_y"),
        *extra_aggs,
    )


def write_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one GeoJSON FeatureCollection per country and summarize each file."""
    null_surfaces = (F.count("position") - F.count(attribute("surface"))).alias(
        "null_surfaces"
    )
    file_stats = _write_and_summarize(
        spark, data_dir, FileLayout(("geojson",)), null_surfaces
    )
    return file_stats.select(
        "file_name",
        "features",
        "without_points",
        "points",
        "null_surfaces",
        "name_chars",
        "min_x",
        "max_y",
    )


WRITE_GEOJSON_SQL = f"""
SELECT {_STEM} || '.geojson' AS file_name, count(*) AS features,
    count(*) - count(shape) AS without_points, coalesce(sum(len(vertices)), 0)::BIGINT AS points,
    count(*) - count(surface) AS null_surfaces,
    coalesce(sum(length(name)), 0)::BIGINT AS name_chars,
    min(list_min(xs)) AS min_x, max(list_max(ys)) AS max_y
FROM {parsed_geometry_sql(ROADS)} GROUP BY export_country"""


def write_gpkg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one GeoPackage per country in its source CRS and summarize each file."""
    file_stats = _write_and_summarize(
        spark, data_dir, FileLayout(("gpkg",)), F.count_if("has_z").alias("z_features")
    )
    count_cols = ("features", "without_points", "z_features", "points", "name_chars")
    return file_stats.select(
        "file_name", "crs", *count_cols, "min_x", "min_y", "max_x", "max_y"
    )


WRITE_GPKG_SQL = f"""
SELECT {_STEM} || '.gpkg' AS file_name,
    min(crs) FILTER (regexp_full_match(crs, 'EPSG:[0-9]+')) AS crs, count(*) AS features,
    count(*) - count(shape) AS without_points, count(*) FILTER (len(vertices[1]) = 3) AS z_features,
    coalesce(sum(len(vertices)), 0)::BIGINT AS points,
    coalesce(sum(length(name)), 0)::BIGINT AS name_chars,
    min(list_min(xs)) AS min_x, min(list_min(ys)) AS min_y,
    max(list_max(xs)) AS max_x, max(list_max(ys)) AS max_y
FROM {parsed_geometry_sql(ROADS)} GROUP BY export_country"""


def _write_archives(roads: DataFrame, layout: FileLayout) -> DataFrame:
    spark = roads.sparkSession
    output_dir = new_temp_path(spark, "published")
    output_files = replace_road_files(
        roads, output_dir, _ATTRIBUTES, layout, order_by="feature_id"
    )
    scan = scan_archives(
        list_files(spark, output_dir),
        FORMATS,
        key="file_name",
        columns=["feature_id"],
        geometry=False,
    )
    feature_id = attribute("feature_id").cast("long")
    member_stats = scan.files(
        F.min(feature_id).alias("first_feature_id"),
        F.max(feature_id).alias("last_feature_id"),
    )
    file_parts = output_files.select(
        "file_name", F.col("country").alias("export_country"), "piece"
    )
    return member_stats.join(file_parts, "file_name").select(
        "file_name",
        "member",
        "export_country",
        "piece",
        "features",
        "first_feature_id",
        "last_feature_id",
    )


def _archives_sql(rows_per_file: str) -> str:
    return f"""
WITH cut AS (
    SELECT export_country, feature_id,
        (row_number() OVER (PARTITION BY export_country ORDER BY feature_id) - 1)
            // ({rows_per_file}) + 1 AS piece
    FROM {ROADS}),
pieces AS (
    SELECT export_country, piece::INTEGER AS piece, count(*) AS features,
        min(feature_id) AS first_feature_id, max(feature_id) AS last_feature_id,
        {_STEM} || if(count(*) OVER (PARTITION BY export_country) > 1, '_' || piece, '') AS stem
    FROM cut GROUP BY export_country, piece)
SELECT member || '.zip' AS file_name, *
FROM (SELECT stem || unnest(['.geojson', '.gpkg']) AS member, * EXCLUDE (stem) FROM pieces)"""


def write_zipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two single-file ZIP archives per country, one per format, and summarize each."""
    return _write_archives(export_roads(spark, data_dir), FileLayout(zipped=True))


WRITE_ZIPPED_SQL = _archives_sql("count(*) OVER ()")


def write_split_zipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish large countries as numbered, zipped parts with a row limit and summarize each."""
    roads = export_roads(spark, data_dir)
    rows_per_file = max(math.ceil(roads.count() / TARGET_TOTAL_PARTS), 1)
    return _write_archives(roads, FileLayout(zipped=True, rows_per_file=rows_per_file))


WRITE_SPLIT_ZIPPED_SQL = _archives_sql(
    f"ceil(count(*) OVER () / {TARGET_TOTAL_PARTS})::BIGINT"
)
