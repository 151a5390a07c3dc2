"""Queries that convert, compare and describe road files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarline import storage
from tarline.functions.names import DEFAULT_NAMING
from tarline.plans.files import compare_format_variants, convert_files, describe_files
from tarline.queries.common import tables
from tarline.queries.enrichment import ingest_and_enrich
from tarline.runtime import new_temp_path
from tarline.sources.exports import scan_export_archives
from tarline.sources.folders import list_files, locate_files
from tarline.sources.published import deduplicate_files
from tarline.sources.scan import scan_files


def convert_road_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all exports and published files to both formats and profile the output columns."""
    inputs = tables(spark, data_dir)
    output_dir = new_temp_path(spark, "converted")
    exports = scan_export_archives(inputs.export_archives())
    conversions = convert_files(
        [exports, scan_files(deduplicate_files(inputs.published_files()))], output_dir
    )
    output_files = locate_files(
        conversions.select(F.col("converted").alias("file_name")), output_dir
    )
    profile = scan_files(output_files, geometry=False).column_profile()
    populated_columns = profile.filter("filled > 0").withColumnRenamed(
        "file_name", "converted"
    )
    return populated_columns.join(conversions, "converted").select(
        "download_url",
        "file_name",
        F.substring_index("converted", ".", -1).alias("format"),
        "attribute",
        "value_type",
        "filled",
        "total",
    )


def compare_format_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether format variants skipped by the statistics have the same roads as those used."""
    return compare_format_variants(tables(spark, data_dir).published_files())


def describe_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest exports and return catalog metadata for each country's GeoPackage."""
    output_dir = new_temp_path(spark, "enriched-files")
    statuses = ingest_and_enrich(spark, data_dir, output_dir)
    file_name = F.concat(
        DEFAULT_NAMING.published_stem(F.col("export_country")), F.lit(".gpkg.zip")
    )
    published = list_files(spark, storage.join(output_dir, "enriched", "files"))
    metadata = describe_files(
        published.filter(F.col("file_name").endswith(".gpkg.zip"))
    )
    countries = statuses.select("export_country", file_name.alias("file_name"))
    return countries.join(metadata, "file_name").select(
        "export_country", *metadata.columns
    )
