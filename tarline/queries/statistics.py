"""Queries on the files of a published release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarline import storage
from tarline.operators.stats import LABEL_COLUMN, METRICS, sum_file_stats
from tarline.plans.coverage import report_country_stats
from tarline.queries.common import tables
from tarline.queries.enrichment import (
    ENRICHED_COUNTRY_STATS_SQL,
    enriched_country_stats,
)
from tarline.runtime import new_temp_path
from tarline.settings import STATS_FILE
from tarline.sinks.reports import write_csv
from tarline.sources import published
from tarline.sources.reports import read_country_totals, read_csv


def published_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the country and piece from each file name; both are null for an unrecognized name."""
    return (
        tables(spark, data_dir)
        .published_files()
        .select("file_name")
        .withColumns(published.file_key_columns())
    )


_PUBLISHED_NAME_PATTERN = "'^pub_(.*?)_roadsurface_lines(?:_([0-9]+))?'"
PUBLISHED_IDENTIFIER_SQL = f"""
SELECT file_name,
    CASE WHEN regexp_matches(file_name, {_PUBLISHED_NAME_PATTERN})
        THEN lower(regexp_extract(file_name, {_PUBLISHED_NAME_PATTERN}, 1)) END AS country,
    nullif(regexp_extract(file_name, {_PUBLISHED_NAME_PATTERN}, 2), '') AS piece
FROM published_files"""


def dedupe_published_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate published files, keeping one per country and piece."""
    return published.deduplicate_file_names(tables(spark, data_dir).published_files())


DEDUPE_PUBLISHED_FILES_SQL = f"""
SELECT country, piece, file_name FROM ({PUBLISHED_IDENTIFIER_SQL}) WHERE country IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country, piece ORDER BY file_name) = 1"""


def scan_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all published roads, deduplicating files that exist in multiple formats."""
    columns = [
        "osm_id",
        "surface",
        "name",
        LABEL_COLUMN,
        "osm_length",
        "predicted_length",
        "DL_mean_timestamp",
    ]
    roads = published.read_published(tables(spark, data_dir).published_files(), columns)
    return roads.withColumnRenamed("DL_mean_timestamp", "mean_timestamp")


def file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published file's read status and kilometres to reveal corrupt or partial ones."""
    return published.compute_file_metrics(tables(spark, data_dir).published_files())


def total_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total road length in kilometres for each published file."""
    return file_stats(spark, data_dir).select("country", "piece", "total_road_length")


def length_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpaved, paved and unlabelled kilometres for each published file."""
    length_columns = (
        "total_unpaved_length",
        "total_paved_length",
        "total_missing_length",
    )
    return file_stats(spark, data_dir).select("country", "piece", *length_columns)


def provided_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kilometres per published file for which only the model provides a surface."""
    return file_stats(spark, data_dir).select("country", "piece", "provided_length")


def country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate file statistics by country, including total and unreadable file counts."""
    return sum_file_stats(file_stats(spark, data_dir))


def country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kilometres per country from the published files, and also write them as CSV."""
    path = storage.join(new_temp_path(spark, "stats"), STATS_FILE)
    return report_country_stats(tables(spark, data_dir).published_files(), path)


def _write_stats_file(spark: SparkSession, data_dir: str) -> str:
    path = storage.join(new_temp_path(spark, "stats"), STATS_FILE)
    write_csv(enriched_country_stats(spark, data_dir), path)
    return path


def write_stats_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched export statistics to a single CSV file and read it back in full."""
    stats_df = read_csv(spark, _write_stats_file(spark, data_dir))
    return stats_df.withColumns(
        {metric: F.col(metric).cast("double") for metric in METRICS}
    )


WRITE_STATS_CSV_SQL = ENRICHED_COUNTRY_STATS_SQL


def scan_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a statistics file and read its country totals with the reader used by the audit."""
    return read_country_totals(spark, _write_stats_file(spark, data_dir))


SCAN_COUNTRY_STATS_SQL = (
    f"SELECT country, total_road_length FROM ({ENRICHED_COUNTRY_STATS_SQL})"
)
